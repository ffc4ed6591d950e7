"""Fingerprints, links at anchors and components against plain versions."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from arrearscope.llm import near_copies as module
from arrearscope.llm.near_copies import components, fingerprint_links, near_copies


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(signs: list[int]) -> list[int]:
    """For each fingerprint, the first position that it can reach in steps of at most three bits."""
    root = list(range(len(signs)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(signs):
            for j, b in enumerate(signs):
                if (a ^ b).bit_count() <= 3 and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_groups_match_a_plain_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = [rng.choice(["Été", "ab", "OF", "the", "x1", "İ", "zz"]) + str(rng.randint(0, 9)) for _ in range(rng.randint(0, 250))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            edited = list(base)
            if edited:
                edited[rng.randrange(len(edited))] = "changed"
            texts.append("\t ".join(edited))
    texts += [None, "", "  \n", "one", "one two", "ONE two", " ", "x " * 30_000]
    rows = [(i, text, "kept", i) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string, root string, first int")).collect()}
    signs = [plain_fingerprint(text) for text in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{sign:016x}" for sign in signs]
    assert [got[i].component_id for i in range(len(texts))] == plain_components(signs)


def test_no_link_within_three_bits_is_missed(spark):
    rng = random.Random(9)
    signs = [rng.getrandbits(64) for _ in range(40)]
    for sign in list(signs):
        for flips in range(1, 5):
            signs.append(sign ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
    signed = sorted({sign - (sign >> 63 << 64) for sign in signs})
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long")).collect()
    plain = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {(r.a, r.b) for r in links} == plain and len(links) == len(plain)


def test_rows_without_an_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = near_copies(spark.createDataFrame([(None, "same words here now"), (5, "same words here now"), (5, "same words here now"), (None, "alone")], schema)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert near_copies(spark.createDataFrame([], schema)).collect() == []


@pytest.fixture()
def plans(monkeypatch):
    """The plans of all tables that a job stores on its way."""
    seen = []
    plain = module.stored

    def noted(df, name):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, name)

    monkeypatch.setattr(module, "stored", noted)
    return seen


def test_no_table_passes_through_the_driver(spark, plans):
    chain = spark.createDataFrame([(n, n + 1) for n in range(9)], "a long, b long")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(n, 0) for n in range(1, 10)}
    groups = near_copies(spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "other words here")], "doc_id long, text string"))
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 6 and not any("Broadcast" in plan for plan in plans)
