"""Approximate nearest neighbours with an adaptive scan of rotated dimensions.

Vectors lie in lists around k-means centres; a query probes the lists nearest
to it. After a random rotation, the first dimensions of a difference estimate
the whole distance. Each list is therefore scanned in blocks of columns: after
every block a test drops the candidates whose partial distance already makes a
place among the hits unlikely; a sample of the table tells beforehand what the
hits must reach. Only survivors are compared in full, and their
scores are computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.vectors import (
    LIST_ROWS, MOST_LISTS, Best, Sphere, deal_to_lists, every_nth, few_at_a_time, gaps, matrix, sample, search_lists, sure_scores, usable_vectors,
)

HITS = 20
QUERY_STEP = 20
#: Centres are fitted on at most so many vectors; every vector is then indexed.
TRAINING_ROWS = 8192
#: Share of the lists that each query probes.
PROBED = 0.75
COLUMNS = 16
#: Standard deviations by which an estimate must exceed the limit before a candidate is dropped.
DOUBT = 2.1


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """K-means centres of some vectors."""
    centres = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        own = gaps(vectors, centres).argmin(axis=1)
        for number in np.unique(own):
            centres[number] = vectors[own == number].mean(axis=0)
    return centres


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]


def scan(query: np.ndarray, blocks: list[np.ndarray], limit: float) -> np.ndarray:
    """The rows whose distance may be within the limit, judged block by block.

    Over ``d`` of ``width`` rotated dimensions the scaled partial distance
    scatters around the whole one by about ``1 / sqrt(d)``.
    """
    width, seen = len(query), 0
    rows, partial = np.arange(len(blocks[0])), np.zeros(len(blocks[0]))
    for block in blocks:
        part = block if len(rows) == len(block) else block[rows]
        partial = partial + np.square(part - query[seen : seen + block.shape[1]]).sum(axis=1)
        seen += block.shape[1]
        doubt = 1 + DOUBT / np.sqrt(seen) if seen < width else 1 + 1e-9
        kept = partial * (width / seen) <= limit * doubt**2
        rows, partial = rows[kept], partial[kept]
    return rows


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = HITS, probed: float = PROBED) -> DataFrame:
    """For each query about the ``most`` vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, ``queries`` has ``query_id`` and
    ``vector``. A vector with the query's own id is no candidate; ties go to
    the smaller ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product of the original vectors; a repeated
    ``vec_id`` counts once. ``probed`` is
    the share of lists to search: more finds more.
    """
    sphere, rows = Sphere.around(vectors), vectors.count()
    training_ids, training = sample(vectors, TRAINING_ROWS)
    count = min(MOST_LISTS, 1 + rows // LIST_ROWS)
    centres = fit_centres(sphere.lift(training), count) if len(training) else np.zeros((1, 2))
    dealt, lists = deal_to_lists(vectors, centres, sphere)
    probes, turned = int(np.ceil(probed * count)), rotation(centres.shape[1])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            asking = matrix(batch["vector"])
            distance = gaps(np.column_stack([asking, np.zeros(len(asking))]), centres)
            near = np.argsort(distance, axis=1, kind="stable")[:, :probes]
            sure = sure_scores(asking, training, most)
            query = np.repeat(np.arange(len(asking)), probes)
            columns = [batch["query_id"].take(query), batch["vector"].take(query), pa.array(near.ravel().astype(np.int32)), pa.array(sure[query])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vector", "list", "least"])

    def sampled_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best members of the sample, for queries whose lists hold too few hits."""
        for batch in few_at_a_time(batches):
            query_ids, asking = batch["query_id"].to_numpy(), matrix(batch["vector"])
            scores = np.where(query_ids[:, None] == training_ids[None, :], -np.inf, asking @ training.T)
            best = Best(np.full(len(asking), -np.inf), most)
            best.offer(np.arange(len(asking)), scores, training_ids)
            query, place = np.nonzero(best.ids != Best.NONE)
            columns = [pa.array(query_ids[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def search(_: int, query_ids: np.ndarray, asking: np.ndarray, least: np.ndarray, ids: np.ndarray, held: np.ndarray) -> Best:
        best = Best(least, most)
        spread = sphere.lift(held) @ turned
        blocks = [np.ascontiguousarray(spread[:, at : at + COLUMNS]) for at in range(0, spread.shape[1], COLUMNS)]
        pointed = np.column_stack([asking, np.zeros(len(asking))]) @ turned
        lengths = np.einsum("ij,ij->i", asking, asking) + sphere.squared
        for row, query in enumerate(asking):
            rows = scan(pointed[row], blocks, lengths[row] - 2 * least[row])
            scores = np.where(ids[rows] == query_ids[row], -np.inf, held[rows] @ query)
            best.offer(np.array([row]), scores[None, :], ids[rows])
        return best

    queries = queries.select(F.col("query_id").cast("long").alias("query_id"), "vector")
    spare = queries.mapInArrow(sampled_hits, "query_id long, vec_id long, score double") if len(training) else None
    routed = queries.mapInArrow(route, "query_id long, vector array<double>, list int, least double")
    return search_lists(dealt, routed, lists, queries.count(), search, most, spare)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the twenty most similar embeddings of every twentieth one; zero vectors resemble nothing."""
    vectors = usable_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    return nearest_neighbours(vectors, every_nth(vectors, QUERY_STEP))
