"""Packing keeps every id once, in order, without gaps or padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrearscope.llm.byte_pairs import default_tokenizer
from arrearscope.llm.packing import curve_places, hilbert_places, pack


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    places = hilbert_places(grid, bits)
    assert sorted(places) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_places_of_short_and_equal_texts():
    texts = [b"", b"ab", b"some text", b"some text"]
    places = curve_places(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert places[0] == places[1] and places[2] == places[3] != places[0]


def test_round_trip_of_all_pieces(spark):
    texts = ["", None, "word", "same text twice", "same text twice", "  wide   space \n\n x", "naïve café <|endoftext|> 1 2", *(f"number {i} " * (i * 7) for i in range(60))]
    rows = [(i if i != 9 else None, text, 0, "x") for i, text in enumerate(texts)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, start int, place string"), size=64).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, text, *_ in rows:
        parts = sorted(by_doc[doc_id], key=lambda piece: piece.start)
        ids = np.frombuffer(b"".join(piece.ids for piece in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [piece.start for piece in parts] == np.cumsum([0, *(piece.length for piece in parts)])[:-1].tolist()
        assert {piece.doc_tokens for piece in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda piece: piece.offset)
        total = sum(piece.length for piece in parts)
        assert [piece.offset for piece in parts] == np.cumsum([0, *(piece.length for piece in parts)])[:-1].tolist()
        assert total <= 64 and total & (total - 1) == 0


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
