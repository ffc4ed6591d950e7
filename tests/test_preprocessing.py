"""Fitted preprocessing: percentiles, scaling, vocabularies and one-hot flags."""

from __future__ import annotations

import math
import random

from arrearscope.operators import ordering


def brute_discrete(values, p):
    xs = sorted(values)
    n = len(xs)
    for v in xs:
        if sum(1 for x in xs if x <= v) >= p * n:
            return v


def test_discrete_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 30))) for _ in range(257)] + [("b", float(i)) for i in range(1, 101)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["pos"]): r["value"] for r in ordering.discrete_percentiles(df, ["g"], "v", [0.01, 0.5, 0.99]).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        for pos, p in enumerate([0.01, 0.5, 0.99]):
            assert got[(g, pos)] == brute_discrete(vals, p)


def test_bucketed_value_ranks_equal_plain_counts(spark):
    rng = random.Random(11)
    rows = [(f"g{rng.randint(0, 3)}", float(rng.choice([0, 0, 0, rng.randint(-50, 5000)]))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["v"]): (r["cnt"], r["cum_below"], r["cum_le"]) for r in ordering.value_ranks(df, ["g"], "v", buckets=16).collect()}
    for (g, v), (cnt, below, le) in got.items():
        same = [x for k, x in rows if k == g]
        assert cnt == same.count(v)
        assert below == sum(1 for x in same if x < v) and le == sum(1 for x in same if x <= v)
    assert len(got) == len(set(rows))


def test_column_percentiles_match_brute_force(spark, monkeypatch):
    """Brackets are narrowed several times, past frequent, equal and missing values and poor proposals."""
    monkeypatch.setattr(ordering, "FEW_VALUES", 5)
    rng = random.Random(8)
    rows = [(rng.gauss(0, 1), float(rng.choice([1, 1, 1, 2, 7])), None, rng.choice([None, -0.0, 0.0, 5.5, 1e300]), n % 97) for n in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e int")
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    for accuracy in (10, 1000):
        got = ordering.column_percentiles(df, list("abcde"), probs, accuracy)
        for place, name in enumerate("abcde"):
            values = sorted(row[place] for row in rows if row[place] is not None)
            expected = [values[max(math.ceil(p * len(values)), 1) - 1] for p in probs] if values else None
            assert got.get(name) == expected, (name, accuracy)
    assert ordering.column_percentiles(df.limit(0), ["a"], probs) == {}
