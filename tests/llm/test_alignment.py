"""Token alignments against a plain computation over whole texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from arrearscope.llm import alignment
from arrearscope.llm.alignment import align_tokens, default_pieces
from arrearscope.llm.byte_pairs import byte_alphabet, default_tokenizer

TEXTS = [
    "The unbelievable house", "the house, the house", "  two  spaces ", " ", "  ", "a ", "\n\n  indented\n\tline\n", "naïve 日本語 😀😀 ﬁ", "", None, "low▁line",
    "x<|endoftext|> <s> y</s> <0x41>", "a\x00b \x1c c", "don't we'll 12,345.67", "word " * 500, "a" * 3000, "x" + " " * 5000 + "y", "The unbelievable house",
]


def plain_alignment(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    first, second, alphabet = Tokenizer.from_file(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=default_pieces()), byte_alphabet()
    first.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            rows.append((0, 0, 0, "", []))
            continue
        ends_a, ends_b = ([sum(map(len, own[: n + 1])) for n in range(len(own))] for own in (a_bytes, b_bytes))
        links = [(i, j) for i, j in zip(a, ends_a) if j in set(ends_b)]
        pairs = [(i, b[ends_b.index(end)]) for i, end in links]
        groups, start_a, start_b = [], 0, 0
        for _, end in links:
            stop_a, stop_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[start_a:stop_a])) + "|" + ",".join(map(str, b[start_b:stop_b])))
            start_a, start_b = stop_a, stop_b
        counts.update(pairs)
        rows.append((len(a), len(b), len(groups), ";".join(groups), pairs))
    return rows, counts


@pytest.mark.parametrize("fan_in", [256, 2])
def test_alignment_equals_the_plain_one(spark, monkeypatch, fan_in):
    """Also where merged runs must be merged again."""
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", " ", " house", "\n", "'s", "9", "é", "--", "ing"], k=25)) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, n_a string, run int").repartition(7)
    rows, counts = plain_alignment(texts)
    most = Counter()
    for (_, b), links in counts.items():
        most[b] = max(most[b], links)
    aligned, pairs = align_tokens(docs)
    got = {row.doc_id: tuple(row)[1:] for row in aligned.collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, n_groups, groups, own) in enumerate(rows):
        best = sum(counts[pair] == most[pair[1]] for pair in own)
        assert got[i] == (n_a, n_b, n_groups, len(own), groups, best, sum(counts[pair] for pair in own)), texts[i]
    assert {(row.first_id, row.second_id): (row.links, row.best) for row in pairs.collect()} == {pair: (links, links == most[pair[1]]) for pair, links in counts.items()}


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    aligned, pairs = align_tokens(spark.createDataFrame([], schema))
    assert aligned.collect() == [] and pairs.collect() == []
    aligned, pairs = align_tokens(spark.createDataFrame([(None, None), (1, "")], schema))
    assert sorted(tuple(row)[1:] for row in aligned.collect()) == [(0, 0, 0, 0, "", 0, 0)] * 2 and pairs.collect() == []
    aligned, _ = align_tokens(spark.createDataFrame([(1, "the"), (1, "the"), (None, "the")], schema))
    assert [(row.n_best, row.count_sum) for row in aligned.collect()] == [(1, 3)] * 3
