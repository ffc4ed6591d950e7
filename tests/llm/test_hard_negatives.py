"""Hard negatives against a plain comparison of all pairs, and the bounds that skip comparisons."""

from __future__ import annotations

import numpy as np
import pytest

from arrearscope.llm import hard_negatives
from arrearscope.llm.hard_negatives import Codes, candidates, embedding_negatives
from arrearscope.llm.nearest import rotation

SCHEMA = "vec_id long, embedding array<float>, label int, score string, part int"


def plain_negatives(table: list[tuple], step: int = 100) -> list[tuple]:
    rows = [(i, label, np.floor(np.array(x, np.float32).astype(float) * 256)) for i, x, label in table]
    out = []
    for anchor, label, x in (row for row in rows if row[0] % step == 0):
        scores = sorted((-int(x @ y), i, other == label) for i, other, y in rows if i != anchor)
        for positive_score, positive in [(-score, i) for score, i, same in scores if same][:5]:
            fits = [(-score, i) for score, i, same in scores if not same and 30 * positive_score <= -100 * score <= 90 * positive_score]
            out += [(anchor, positive, rank, i, positive_score, score) for rank, (score, i) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [5, 70])
def test_negatives_equal_a_plain_search(spark, monkeypatch, width):
    """With ties, close groups that the codes can tell apart, and several parts and blocks."""
    monkeypatch.setattr(hard_negatives, "VECTOR_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(8, width))
    table = [(i, (centres[i % 8] + rng.normal(size=width) * (i % 3) * 0.2).tolist(), int(rng.integers(0, 3))) for i in range(1000)]
    embeddings = spark.createDataFrame([(*row, "x", 7) for row in table], SCHEMA)
    assert sorted(tuple(row) for row in embedding_negatives(embeddings).collect()) == plain_negatives(table)


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(2)
    turn = rotation(70)
    rows = np.concatenate([rng.normal(size=(500, 70)), np.zeros((1, 70)), np.sign(rng.normal(size=(50, 70))) @ turn.T])
    codes = Codes.of(rows, turn)
    for anchor in (*rng.normal(size=(20, 70)), np.zeros(70), rows[510] * 3):
        low, high = codes.intervals(anchor @ turn)
        assert (low <= rows @ anchor).all() and (rows @ anchor <= high).all()
    low, high = codes.intervals(rows[510] * 3 @ turn)
    assert candidates(low, high, -np.inf, np.inf, 1).sum() < len(rows) / 2


def test_odd_rows(spark):
    nan = float("nan")
    odd = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (3, [0.5, 0.5], None), (4, None, 2), (5, [nan, 1.0], 2), (6, [None, 1.0], 2), (7, [0.8, 3.0], 2), (8, [0.95], 2), (None, [0.5, 0.5], 2)]
    found = embedding_negatives(spark.createDataFrame([(*row, None, None) for row in odd], SCHEMA)).collect()
    assert sorted(tuple(row) for row in found) == [(0, 1, 1, 7, 65536, 52224), (0, 1, 2, 2, 65536, 32768)]
    assert embedding_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
