"""Repeated passages against a plain search, and the level family by itself."""

from __future__ import annotations

import random

import numpy as np

from arrearscope.llm.repeats import Levels, remove_repeats

SCHEMA = "doc_id long, text string, kept string, batch int"


def plain_removal(rows: list[tuple], length: int) -> list[tuple]:
    """Checks every window of every text against the texts of smaller ids."""
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        earlier = [(t or "").encode() for d, t, *_ in rows if d is not None and (doc_id is None or d < doc_id)]
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if any(data[at : at + length] in other for other in earlier):
                gone[at : at + length] = [True] * length
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        out.append((-1 if doc_id is None else doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def removal(spark, rows: list[tuple], **settings) -> list[tuple]:
    cut = remove_repeats(spark.createDataFrame(rows, SCHEMA), **settings).collect()
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut)


def test_matches_a_plain_search_on_overlapping_passages(spark):
    rng = random.Random(5)
    words = ["ab", "é", "aaa", "of the", "x", "zz zz", "\n", "ß1"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(1000), 70):
        parts = [rng.choice([rng.choice(passages), "".join(rng.choices("abcdé ", k=rng.randint(0, 90)))]) for _ in range(rng.randint(0, 6))]
        whole = "".join(parts)
        rows.append((doc_id, whole[rng.randint(0, 9) :], None, None))
    for length in (50, 9):
        assert removal(spark, rows, length=length, batch_bytes=2000) == plain_removal(rows, length)


def test_odd_rows(spark):
    rows = [
        (3, "", "x", 1), (1, None, None, None), (2, "short", None, 2), (7, "a" * 400, None, 2), (8, "a" * 60, None, 2), (9, "a" * 49, None, 2),
        (None, "a" * 55, None, None), (None, "b" * 55, None, None), (None, "b" * 55, None, None),
        (20, "repeated row of one document, which is longer than fifty bytes", None, None), (20, "repeated row of one document, which is longer than fifty bytes", None, None),
    ]
    assert removal(spark, rows) == plain_removal(rows, 50)


def test_long_texts_are_compared_whole(spark):
    long = "".join(random.Random(3).choices("abcdefgh ", k=300_000))
    rows = [(1, long, None, None), (2, "head" + long[100:299_000] + "tail", None, None)]
    assert removal(spark, rows) == [(1, 300_000, 0, 0, long.encode()), (2, 298_908, 298_900, 1, b"headtail")]


def test_empty_table(spark):
    assert removal(spark, []) == []


def test_levels_grow_geometrically_and_know_all_they_hold():
    levels, held = Levels(), set()
    rng = np.random.default_rng(1)
    for _ in range(40):
        new = np.setdiff1d(rng.integers(0, 5000, 30).astype(np.uint64), np.array(sorted(held), np.uint64))
        levels.add(new)
        held |= set(new.tolist())
        sizes = [len(level) for level in levels.arrays]
        assert all(older >= 2 * newer for older, newer in zip(sizes, sizes[1:]))
    asked = np.arange(5000, dtype=np.uint64)
    assert set(asked[levels.known(asked)].tolist()) == held
