"""What the vector searches share: usable vectors, lists around centres, and the best hits.

Vectors are dealt to lists by their nearest centre. Centres are few, whatever
the table's size; a list with many rows is cut into parts, and many queries
into blocks, so that no task holds more than a bounded number of either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.llm.shared import stored

MOST_LISTS = 256
LIST_ROWS = 4096
QUERY_ROWS = 16384


def usable_vectors(table: DataFrame, value: Callable[[Column], Column] = lambda x: x, *others: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, are left out. Shorter vectors are filled up with
    zeros, which changes no inner product. ``value`` maps every component.
    ``others`` names further columns to keep.
    """
    doubles = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *others)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = doubles.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    width = good.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat(F.transform("vector", value), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    return good.select("vec_id", padded.alias("vector"), *others)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def sample(vectors: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the rows of at most so many vectors, picked by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow()
    return rows["vec_id"].to_numpy(), matrix(rows["vector"])


def few_at_a_time(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that a table of products with all members of a sample stays small."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)


@dataclass(frozen=True)
class Sphere:
    """Turns a search for the largest inner product into one for the smallest distance.

    One more coordinate gives every vector the length of the longest; queries
    have zero there. The squared distance is then the query's squared length
    plus that of the longest vector, less twice the inner product.
    """

    squared: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.squared - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.column_stack([vectors, rest])

    def distances(self, queries: np.ndarray, lifted: np.ndarray) -> np.ndarray:
        """From each query, as it is, to each lifted vector."""
        lengths = np.einsum("ij,ij->i", queries, queries) + self.squared
        return np.sqrt(np.maximum(lengths[:, None] - 2 * queries @ lifted[:, :-1].T, 0))

    @classmethod
    def around(cls, vectors: DataFrame) -> Sphere:
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        return cls(float(vectors.agg(F.max(squares)).first()[0] or 1.0) * (1 + 1e-12))


def gaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The distance of each row on the left to each on the right."""
    squares = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum("ij,ij->i", right, right)[None, :]
    return np.sqrt(np.maximum(squares - 2 * left @ right.T, 0))


def deal_to_lists(vectors: DataFrame, centres: np.ndarray, sphere: Sphere) -> tuple[DataFrame, dict[int, tuple[int, float]]]:
    """Adds each vector's ``list`` and ``part``; also returns the parts and the radius of each list."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distance = gaps(sphere.lift(matrix(batch["vector"])), centres)
                own = distance.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(own.astype(np.int32)), pa.array(distance.min(axis=1))],
                    ["vec_id", "vector", "list", "distance"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    dealt = stored(vectors.mapInArrow(nearest, f"vec_id {kind}, vector array<double>, list int, distance double"), "lists")
    lists = {row.list: (1 + row.rows // LIST_ROWS, row.radius) for row in dealt.groupBy("list").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).collect()}
    parts = F.element_at(F.array(*[F.lit(lists.get(number, (1, 0.0))[0]) for number in range(len(centres))]), F.col("list") + 1)
    return dealt.select("vec_id", "vector", "list", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part")), lists


class Best:
    """The highest scores of each query so far; ties go to the smaller id.

    Places start with the score that the query's last hit reaches at least, and
    with no id. Lower scores never take a place.
    """

    NONE = np.iinfo(np.int64).max

    def __init__(self, least: np.ndarray, most: int):
        self.scores = np.repeat(least[:, None], most, axis=1)
        self.ids = np.full(self.scores.shape, self.NONE)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of some queries against vectors; minus infinity marks those to leave out."""
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), ids.shape[-1]))], axis=1)
        ids[np.isneginf(scores)] = self.NONE
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def sure_scores(queries: np.ndarray, members: np.ndarray, most: int) -> np.ndarray:
    """A score that each query's last hit reaches, judged by some members of the table.

    One of them can be the query itself, so one more than ``most`` must reach
    it. A little room is left for rounding; too few members promise nothing.
    """
    if len(members) <= most:
        return np.full(len(queries), -np.inf)
    reached = np.partition(queries @ members.T, -most - 1, axis=1)[:, -most - 1]
    return reached - 1e-9 * (1 + np.abs(reached))


def search_lists(
    dealt: DataFrame,
    routed: DataFrame,
    lists: dict[int, tuple[int, float]],
    queries: int,
    search: Callable[[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Best],
    most: int,
    spare: DataFrame | None = None,
) -> DataFrame:
    """Runs ``search(list, query ids, queries, least scores, vector ids, vectors)`` where a query was sent.

    ``routed`` has ``query_id``, ``vector``, ``list`` and ``least``, a score that
    the query's last hit reaches. Merges the hits of all lists. Where they are
    fewer than ``most``, those in ``spare`` (``query_id``, ``vec_id``, ``score``)
    fill the empty places; an id then counts once. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``.
    """
    blocks = 1 + queries // QUERY_ROWS
    parts = F.element_at(F.array(*[F.lit(lists.get(number, (1, 0.0))[0]) for number in range(max(lists, default=0) + 1)]), F.col("list") + 1)
    asked = routed.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    held = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def hits(key: tuple, vectors: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(vectors) or not len(asking):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        vectors, query_ids = vectors.sort_by("vec_id"), asking["query_id"].to_numpy()
        best = search(key[0].as_py(), query_ids, matrix(asking["vector"]), asking["least"].to_numpy(), vectors["vec_id"].to_numpy(), matrix(vectors["vector"]))
        query, place = np.nonzero(best.ids != Best.NONE)
        return pa.table([pa.array(query_ids[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])], names)

    keys = ["list", "part", "block"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(hits, "query_id long, vec_id long, score double")
    own = Window.partitionBy("query_id")
    if spare is not None:
        found = found.withColumn("spare", F.lit(False)).unionByName(spare.withColumn("spare", F.lit(True)))
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.min("spare").alias("spare"))
        found = found.withColumn("place", F.row_number().over(own.orderBy("spare", F.desc("score"), "vec_id"))).where(F.col("place") <= most)
    rank = F.row_number().over(own.orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def every_nth(vectors: DataFrame, step: int) -> DataFrame:
    """The vectors whose id is divisible by ``step``, once for each id, as queries."""
    return vectors.where(F.col("vec_id") % step == 0).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
