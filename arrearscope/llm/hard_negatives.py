"""Hard negatives: vectors of other labels that score close to an anchor's positives.

Every vector is rotated, scaled to length one and kept as one bit a dimension,
with the cosine between it and the vector that its bits stand for. Popcounts
against the bits of an anchor's coordinates estimate each inner product. The
part of a vector that its code leaves out is at right angles to the code, so by
the inequality of Cauchy and Schwarz it can shift the product by a known amount
at most. Only vectors whose interval can reach the wanted scores are scored, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.llm.nearest import rotation
from arrearscope.llm.shared import stored
from arrearscope.llm.vectors import matrix, usable_vectors

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 30, 90
ANCHOR_STEP = 100
#: Bits that an anchor's coordinates are rounded to.
PLANES = 6
#: Vectors and anchors that one task compares.
VECTOR_ROWS, ANCHOR_ROWS = 8192, 4096


@dataclass(frozen=True)
class Codes:
    """One-bit codes of rotated vectors, with what the codes leave out."""

    bits: np.ndarray  # 64 dimensions a word
    length: np.ndarray
    cosine: np.ndarray  # between a vector and what its code stands for

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray) -> Codes:
        rotated = vectors @ turn
        length = np.linalg.norm(rotated, axis=1)
        cosine = np.abs(rotated).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(rotated.shape[1])
        return cls(pack_bits(rotated > 0), length, np.minimum(cosine, 1))

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of all vectors with an anchor, which is rotated already.

        The anchor is rounded to steps; what rounding takes away widens the
        bounds too.
        """
        width, squared = len(anchor), anchor @ anchor
        low, step = anchor.min(), np.ptp(anchor) / ((1 << PLANES) - 1) or 1.0
        steps = np.rint((anchor - low) / step).astype(np.int64)
        planes = pack_bits((steps >> np.arange(PLANES)[:, None] & 1) == 1)
        common = np.bitwise_count(self.bits[:, None, :] & planes[None, :, :]).sum(axis=2, dtype=np.int64) @ (1 << np.arange(PLANES))
        ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        along = (low * (2 * ones - width) + step * (2 * common - steps.sum())) / np.sqrt(width)
        lost = np.abs(anchor - low - step * steps).sum() / np.sqrt(width)
        across = np.sqrt(np.maximum(squared - np.square(np.maximum(np.abs(along) - lost, 0)), 0))
        doubt = self.length * (self.cosine * lost + np.sqrt(1 - self.cosine**2) * across) + 1e-9 * (1 + self.length * np.sqrt(squared))
        middle = self.length * self.cosine * along
        return middle - doubt, middle + doubt


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit words."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


def candidates(low: np.ndarray, high: np.ndarray, least: float, most: float, count: int) -> np.ndarray:
    """Which intervals can hold one of the ``count`` highest scores from ``least`` to ``most``."""
    sure = low[(low >= least) & (high <= most)]
    if len(sure) >= count:
        least = max(least, np.partition(sure, -count)[-count])
    return (high >= least) & (low <= most)


def compare(vectors: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best vectors for each anchor and each of its ``wanted`` ranges of scores.

    ``anchors`` has ``anchor_id``, ``label``, ``vector`` and ``wanted``, an array
    of the positives' ``vec_id`` and ``score``; null scores want all. Vectors
    and anchors meet in blocks. Returns ``anchor_id``, ``positive_id``,
    ``positive_score``, ``vec_id`` and ``score``.
    """
    parts, blocks = 1 + vectors.count() // VECTOR_ROWS, 1 + anchors.count() // ANCHOR_ROWS

    def spread(table: DataFrame, key: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row in its own part, once for each part of the other side."""
        placed = table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_count)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        ids, labels, rows = held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"])
        out = []
        if len(held) and len(asking):
            turn = rotation(rows.shape[1])
            codes, pointed = Codes.of(rows, turn), matrix(asking["vector"])
            for place, anchor in enumerate(asking.drop_columns("vector").to_pylist()):
                low, high = codes.intervals(pointed[place] @ turn)
                allowed = np.flatnonzero(((labels == anchor["label"]) == same_label) & (ids != anchor["anchor_id"]))
                wanted = [(p["vec_id"], p["score"]) for p in anchor["wanted"]]
                bounds = [(-np.inf, np.inf) if score is None else (score * LEAST / 100 - 1e-6, score * MOST / 100 + 1e-6) for _, score in wanted]
                near = allowed[np.logical_or.reduce([candidates(low[allowed], high[allowed], *own, count) for own in bounds])]
                scores = np.rint(rows[near] @ pointed[place]).astype(np.int64)
                for positive, score in wanted:
                    fits = np.arange(len(near)) if score is None else np.flatnonzero((LEAST * score <= 100 * scores) & (100 * scores <= MOST * score))
                    best = fits[np.lexsort((ids[near[fits]], -scores[fits]))[:count]]
                    out += [(anchor["anchor_id"], positive, score, ids[near[hit]], scores[hit]) for hit in best]
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        return pa.table([pa.array(column, pa.int64()) for column in (zip(*out) if out else [[]] * 5)], names)

    held = spread(vectors, "vec_id", "part", parts, "block", blocks).groupBy("part", "block")
    asking = spread(anchors, "anchor_id", "block", blocks, "part", parts).groupBy("part", "block")
    found = held.cogroup(asking).applyInArrow(search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor its closest vectors of the same label, and for each of these the hardest of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` of whole numbers (as
    doubles), ``anchors`` has ``anchor_id``, ``label`` and ``vector``. Scores are
    inner products; ties go to the smaller id. A negative scores at least
    ``LEAST`` and at most ``MOST`` percent of the positive, which leaves out
    mislabelled doubles of the anchor. A vector with the anchor's own id takes no
    part. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``, and no row for a
    positive without such a negative. Rows with one ``vec_id`` count one by one,
    equal positives once. Sums beyond 2 ** 53 are rounded as doubles are.
    """
    everything = F.array(F.struct(F.lit(None).cast("long").alias("vec_id"), F.lit(None).cast("long").alias("score")))
    close = compare(vectors, anchors.withColumn("wanted", everything), True, positives)
    wanted = close.groupBy("anchor_id").agg(F.collect_set(F.struct("vec_id", "score")).alias("wanted"))  # at most ``positives``
    found = compare(vectors, stored(anchors.join(wanted, "anchor_id"), "anchors"), False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored in whole steps of 1/256.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; rows without a
    label or a usable vector take no part.
    """
    labelled = embeddings.where(F.col("label").isNotNull())
    vectors = stored(usable_vectors(labelled, lambda x: F.floor(x * SCALE).cast("double"), "label"), "vectors")
    anchors = vectors.where(F.col("vec_id") % ANCHOR_STEP == 0).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    return hard_negatives(vectors, anchors.select("anchor_id", "row.*"))
