"""Common lines against a plain count of all lines."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from arrearscope.llm import common_lines
from arrearscope.llm.common_lines import BloomFilter, remove_common_lines

SPACE = " \t\n\v\f\r"


def plain_removal(rows: list[tuple], documents: int, keep_first: bool) -> list[tuple]:
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[line.strip(SPACE).translate(fold) for line in (text or "").split("\n")] for _, text in rows]
    counts = Counter(key for own in keys for key in set(own))
    first = {}
    for (doc_id, _), own in sorted(zip(rows, keys), key=lambda row: (row[0][0] is None, row[0][0] or 0)):
        for place, key in enumerate(own):
            first.setdefault(key, (doc_id, place))
    out = []
    for (doc_id, text), own in zip(rows, keys):
        lines = (text or "").split("\n")
        kept = [line for place, (line, key) in enumerate(zip(lines, own)) if not key or counts[key] < documents or (keep_first and first[key] == (doc_id, place))]
        out.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def removed(spark, rows: list[tuple], *arguments) -> list[tuple]:
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, line string, block int")
    return sorted((str(row.doc_id), row.n_lines, row.n_dropped, row.kept.decode()) for row in remove_common_lines(docs, *arguments).collect())


@pytest.mark.parametrize("keep_first", [False, True])
def test_removal_equals_a_plain_count(spark, monkeypatch, keep_first):
    """With many blocks and ranges; lines that few documents hold stay, also if one holds them often."""
    monkeypatch.setattr(common_lines, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(common_lines, "RANGE_BYTES", 5000)
    rng = random.Random(3)
    lines = [f"Line {n} É　" for n in range(40)] + ["", "  ", "ALL rights reserved", " all RIGHTS reserved\r", " x", "a\x85b", "Ünïcode", "ünïcode"]
    weights = [1 + 20 * (n % 7 == 0) for n in range(len(lines))]
    rows = [(i, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9)))) for i in range(300)]
    rows += [(400 + i, text) for i, text in enumerate([None, "", "\n", "\n\n", "often\n" * 50, "x" * 100_000 + "\nLine 0 É　"])]
    assert removed(spark, rows, 10, keep_first) == plain_removal(rows, 10, keep_first)


def test_odd_rows(spark):
    rows = [(None, "same"), (None, "same"), (5, "same"), (5, "same\nother"), (6, None)]
    assert removed(spark, rows, 4) == [("5", 1, 1, ""), ("5", 2, 1, "other"), ("6", 1, 0, ""), ("None", 1, 1, ""), ("None", 1, 1, "")]
    assert removed(spark, rows, 5) == sorted((str(i), len((text or "").split("\n")), 0, text or "") for i, text in rows)
    assert removed(spark, []) == []


def test_filter_forgets_nothing():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 20_000, np.uint64)
    known = BloomFilter(10_000)
    known.add(hashes[:10_000])
    assert known.has(hashes[:10_000]).all() and known.has(hashes[10_000:]).mean() < 0.03
    assert not BloomFilter(0).has(hashes).any()
