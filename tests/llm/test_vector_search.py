"""Both vector searches against a plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrearscope.llm import metric_tree, nearest, vectors
from arrearscope.llm.metric_tree import largest_products
from arrearscope.llm.nearest import nearest_neighbours
from arrearscope.llm.vectors import every_nth, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, list int"


def plain_search(rows: dict[int, np.ndarray], step: int, most: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for query in (i for i in rows if i % step == 0):
        scores = sorted((-float(rows[query] @ x), i) for i, x in rows.items() if i != query)
        out[query] = [(i, -score) for score, i in scores[:most]]
    return out


def hits(found) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for row in sorted(found.collect()):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(out[row.query_id])
    return out


@pytest.fixture()
def small_lists(monkeypatch):
    """Lists, pages and query blocks small enough that small tables use several of each."""
    for module in (vectors, metric_tree, nearest):
        monkeypatch.setattr(module, "LIST_ROWS", 100)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 20)


def test_exact_search_with_ties_and_uneven_lengths(spark, small_lists):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    table = [(i, (centres[i % 6] * (1 + i % 3) + rng.normal(size=12) * 0.3).tolist(), "x", 0) for i in range(900)]
    table += [(1000 + i, centres[0].tolist(), None, None) for i in range(300)]
    scaled = usable_vectors(spark.createDataFrame(table, SCHEMA), lambda x: F.floor(x * 256).cast("double"))
    rows = {i: np.floor(np.array(x, np.float32).astype(float) * 256) for i, x, *_ in table}
    assert hits(largest_products(scaled, every_nth(scaled, 10), 5)) == plain_search(rows, 10, 5)


def test_approximate_search_finds_nine_of_ten(spark, medium_dir):
    table = usable_vectors(spark.read.parquet(f"{medium_dir}/embeddings.parquet"))
    rows = {row.vec_id: np.array(row.vector) for row in table.collect()}
    plain, found = plain_search(rows, 20, 20), hits(nearest_neighbours(table, every_nth(table, 20)))
    shared = [len({i for i, _ in plain[query]} & {i for i, _ in found[query]}) / 20 for query in plain]
    assert np.mean(shared) >= 0.9


def test_approximate_search_over_many_lists(spark, small_lists, monkeypatch):
    """The sample is a small part of the table, so the lists must find the neighbours."""
    monkeypatch.setattr(nearest, "TRAINING_ROWS", 150)
    rng = np.random.default_rng(8)
    table = [(i, rng.normal(size=64).tolist(), "x", 0) for i in range(3000)]
    usable = usable_vectors(spark.createDataFrame(table, SCHEMA))
    rows = {i: np.array(x, np.float32).astype(float) for i, x, *_ in table}
    plain, found = plain_search(rows, 50, 20), hits(nearest_neighbours(usable, every_nth(usable, 50)))
    shared = [len({i for i, _ in plain[query]} & {i for i, _ in found[query]}) / 20 for query in plain]
    assert np.mean(shared) >= 0.9
    assert {len(best) for best in found.values()} == {20}
    assert all(np.isclose(score, rows[query] @ rows[i]) for query, best in found.items() for i, score in best)


@pytest.mark.parametrize("search", [largest_products, nearest_neighbours])
def test_odd_vectors(spark, search):
    nan, inf = float("nan"), float("inf")
    table = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [2.0]), (8, [0.5, 0.5]), (None, [9.0, 9.0])]
    usable = usable_vectors(spark.createDataFrame([(i, x, None, None) for i, x in table], SCHEMA))
    assert hits(search(usable, every_nth(usable, 50), 3)) == {0: [(7, 2.0), (1, 0.5), (8, 0.5)]}
    empty = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert hits(search(empty, every_nth(empty, 50), 3)) == {}
