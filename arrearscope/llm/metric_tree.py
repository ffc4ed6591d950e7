"""Exact search for the largest inner products with a metric tree.

The tree has a root of routing vectors, a node for each, and pages in every
node. Each page keeps its pivot, the radius that covers its vectors, and the
distances of its pivot to the node's centre and of its vectors to the pivot.
By the triangle inequality these stored distances rule out nodes, pages and
vectors before any distance to them is computed. A query visits pages in the
order of how near they can be, and stops when no page can beat its hits.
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

PAGE_ROWS = 128
HITS = 5
QUERY_STEP = 50
#: Components are counted in steps of 1/256.
SCALE = 256


def reach(scores: np.ndarray, queries: np.ndarray, sphere: Sphere) -> np.ndarray:
    """How far from each query a vector with this score lies, with room for rounding."""
    squares = np.einsum("ij,ij->i", queries, queries) + sphere.squared
    return np.sqrt(np.maximum(squares - 2 * scores, 0)) + 1e-6 * np.sqrt(squares)


class Node:
    """The vectors of one node, dealt to pages by the nearest of some pivots among them."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, sphere: Sphere):
        lifted = sphere.lift(vectors)
        pivots = np.linspace(0, len(vectors) - 1, 1 + len(vectors) // PAGE_ROWS).astype(int)
        distance = gaps(lifted, lifted[pivots])
        page, nearest = distance.argmin(axis=1), distance.min(axis=1)
        order = np.lexsort((nearest, page))
        self.pivots, self.sphere = lifted[pivots], sphere
        self.to_centre = gaps(self.pivots, centre[None, :])[:, 0]
        self.rows = np.split(order, np.searchsorted(page[order], np.arange(1, len(pivots))))
        self.to_pivot = [nearest[rows] for rows in self.rows]
        self.radius = np.array([distances.max(initial=0) for distances in self.to_pivot])

    def search(self, best: Best, queries: np.ndarray, centre: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Improves the hits of all queries, each visiting its most promising page first."""
        to_centre = self.sphere.distances(queries, centre[None, :])
        least = np.abs(to_centre - self.to_centre[None, :]) - self.radius[None, :]
        order = np.argsort(least, axis=1)
        for turn in range(order.shape[1]):
            pages = order[:, turn]
            limits = reach(best.scores[:, -1], queries, self.sphere)
            open_ = least[np.arange(len(queries)), pages] <= limits
            if not open_.any():
                break
            for page in np.unique(pages[open_]):
                asking = np.flatnonzero(open_ & (pages == page))
                to_pivot = self.sphere.distances(queries[asking], self.pivots[page][None, :])[:, 0]
                near = to_pivot - self.radius[page] <= limits[asking]
                asking, to_pivot = asking[near], to_pivot[near]
                if not len(asking):
                    continue
                first = np.searchsorted(self.to_pivot[page], (to_pivot - limits[asking]).min())
                last = np.searchsorted(self.to_pivot[page], (to_pivot + limits[asking]).max(), side="right")
                rows = self.rows[page][first:last]
                scores = queries[asking] @ vectors[rows].T
                scores[query_ids[asking][:, None] == ids[rows][None, :]] = -np.inf
                best.offer(asking, scores, ids[rows])


def largest_products(vectors: DataFrame, queries: DataFrame, most: int = HITS) -> DataFrame:
    """For each query the ``most`` vectors with the largest inner products, found exactly.

    ``vectors`` has ``vec_id`` and ``vector``, ``queries`` has ``query_id`` and
    ``vector``. A vector with the query's own id is no candidate; ties go to
    the smaller ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; fewer rows where there are fewer candidates. Sums beyond
    2 ** 53 are rounded as doubles are.
    """
    sphere, rows = Sphere.around(vectors), vectors.count()
    _, routing = sample(vectors, min(MOST_LISTS, 1 + rows // LIST_ROWS))
    centres = sphere.lift(routing) if len(routing) else np.zeros((1, 2))
    dealt, lists = deal_to_lists(vectors, centres, sphere)
    radius = np.array([lists.get(number, (1, -np.inf))[1] for number in range(len(centres))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each query to the nodes that can hold one of its hits.

        The routing vectors are members of the table, so once there are more
        of them than hits, their scores already bound the last hit's.
        """
        for batch in few_at_a_time(batches):
            asking = matrix(batch["vector"])
            sure = sure_scores(asking, centres[:, :-1], most)
            near = sphere.distances(asking, centres) - radius[None, :] <= reach(sure, asking, sphere)[:, None]
            query, node = np.nonzero(near)
            columns = [batch["query_id"].take(query), batch["vector"].take(query), pa.array(node.astype(np.int32)), pa.array(sure[query])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vector", "list", "least"])

    def search(node: int, query_ids: np.ndarray, asking: np.ndarray, least: np.ndarray, ids: np.ndarray, held: np.ndarray) -> Best:
        best = Best(least, most)
        Node(held, centres[node], sphere).search(best, asking, centres[node], query_ids, ids, held)
        return best

    routed = queries.select(F.col("query_id").cast("long").alias("query_id"), "vector").mapInArrow(route, "query_id long, vector array<double>, list int, least double")
    return search_lists(dealt, routed, lists, queries.count(), search, most)


def closest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner products of whole steps of 1/256."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = usable_vectors(embeddings, lambda x: F.floor(x * SCALE).cast("double"))
    hits = largest_products(vectors, every_nth(vectors, QUERY_STEP))
    return hits.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
