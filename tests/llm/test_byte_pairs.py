"""Ids and decoded texts equal those of the tokenizers library, whatever the lexicon holds."""

from __future__ import annotations

import hashlib
import random

from tokenizers import Tokenizer

from arrearscope.llm.byte_pairs import Encoder, Lexicon, default_tokenizer, frequent_words, load_tokenizer, round_trip

TEXTS = [
    "", " ", "  ", "a  b", "a b  ", " x", "a\n \nb", "a \n b", "x<|endoftext|> y", "a  <|endoftext|>  b", "don't  we'll", "é ü　 x", "\x1c \x1c a",
    "a\xa0 b c", "1 2  3\t\t4", "x   y", "日本語 テスト  x", "😀😀 ퟿", "\n", "word " * 3000, "a" * 5000, "the the\nthe",
]


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(1)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode(): [rng.randint(0, 9)] * rng.randint(1, 3) for _ in range(400)}
    lexicon = Lexicon.compile(words)
    asked = [*words, b"zz", b"a" * 50, b"", b"ab\xc3"]
    places = Lexicon(lexicon.packed()).places(asked)
    for word, place in zip(asked, places):
        assert (place >= 0) == (word in words)
        assert place < 0 or lexicon.ids[lexicon.bounds[place] : lexicon.bounds[place + 1]].tolist() == words[word]
    endings = Lexicon.compile({stem + b"ing": [1] for stem in (b"go", b"sing", b"walk")})
    assert len(endings.final) < len(b"going" + b"singing" + b"walking")
    assert Lexicon.compile({}).places([b"a", b""]).tolist() == [-1, -1]


def test_encoder_equals_the_library():
    tokenizer, merge = Tokenizer.from_file(default_tokenizer()), load_tokenizer(default_tokenizer())[0].encode_ordinary
    lexicon = Lexicon.compile({word.encode(): merge(" " + word) for word in ("the", "word", "b", "c")})
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", " ", "\n", "'s", "9", "é", "--", "\t"], k=30)) for _ in range(500)]
    for encoder in (Encoder(default_tokenizer()), Encoder(default_tokenizer(), lexicon)):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.decode(ids.tolist()) == text


def test_long_white_space_is_cut_like_any_other():
    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), Encoder(default_tokenizer())
    long = [space * 2_000_000 for space in " \n"] + ["a" * 2_000_000]
    texts = [text for space in long for text in (space, f"a{space}b")]
    texts += [f"x{a * 700}{b}{c}" for a in " \n\t\u3000" for b in ("", " ", "\n", "\x1c", "\u3000") for c in ("", "b", "'s", "<|endoftext|>", "<|endoftext|>  ")]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_of_a_table(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, None, None, None), (3, "a  b", "x", 1)]
    got = round_trip(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, lang int")).collect()
    tokenizer, expected = Tokenizer.from_file(default_tokenizer()), []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((str(doc_id), len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(expected)
    assert round_trip(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_frequent_words_are_bounded(spark):
    docs = spark.createDataFrame([("a a a a b b b b c c d " + "e" * 40,)], "text string")
    assert sorted(frequent_words(docs, 3)) == ["a", "b", "c"]
    assert sorted(frequent_words(docs, 2)) == ["a", "b"]
    assert frequent_words(docs, 1) == []
