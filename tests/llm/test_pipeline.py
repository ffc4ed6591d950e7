"""The corpus pipeline end to end on odd documents."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from arrearscope.llm.byte_pairs import Encoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_what_is_clean(spark):
    rng = random.Random(4)
    words = {"en": "the house river and children often play there with friends today".split(), "de": "das Haus Fluss und die Kinder spielen dort oft mit Freunden".split()}
    texts = {i: " ".join(rng.choices(words[lang], k=80)) for i, lang in enumerate(["en", "de"] * 4)}
    shared = " ".join(f"shared{i}" for i in range(20))
    rows = [(i, text, ["en", "de"][i % 2], "s", len(text)) for i, text in texts.items()]
    rows += [(20, texts[0], "en", "s", 1), (20, texts[0], "en", "s", 1), (21, "12 34", "en", "s", 5), (22, None, "en", "s", None), (23, "", None, None, 0), (None, texts[1], "de", "s", 1)]
    rows += [(30, "the first è" + shared + "ü house and river", None, "s", 1), (31, "children \ufffd play é" + shared + "ö often, write to me@home.org", None, None, 1)]
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_id"]
        kept[name] = {row.doc_id: row for row in docs.collect()}
    assert set(kept["language"]) == {*texts, 20, 30, 31, None}
    assert len(kept["near_copies"]) == docs.count() == len(texts) + 2
    assert kept["repeated_passages"][30].text == rows[-2][1]
    assert kept["personal_data"][31].text == "children \ufffd play é often, write to <email>"
    assert kept["personal_data"][31].n_chars == len("children \ufffd play é often, write to <email>")
    assert all(kept["personal_data"][i].lang == ["en", "de"][i % 2] for i in texts)
    encoder, ids = Encoder(default_tokenizer()), {}
    for piece in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect()):
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert {i: encoder.decode(own[:-1]) for i, own in ids.items()} == {i: row.text for i, row in kept["personal_data"].items()}


def test_texts_stay_whatever_their_ids(spark):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(6)]
    ids = [None, None, 7, 7, 7, 8]
    rows = [(i, text, "en", "s", len(text)) for i, text in zip([*ids, 7, None], [*texts, texts[5], texts[2]])]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
    kept = docs.collect()
    assert sorted(row.text for row in kept) == sorted(texts)
    assert sorted(row.doc_id or 0 for row in kept) == [0, 0, 7, 7, 7, 7]
    encoder, ids = Encoder(default_tokenizer()), {}
    for piece in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("row_id", "start").collect():
        ids.setdefault((piece.row_id, piece.doc_id), []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert {key: encoder.decode(own[:-1]) for key, own in ids.items()} == {(row.row_id, row.doc_id): row.text for row in kept}


def test_unlabelled_texts_pass(spark):
    rows = [(1, "the house", None, "s", 9), (2, "дом", None, "s", 3), (3, "12 34", None, "s", 5), (4, None, None, "s", None), (5, "", None, "s", 0)]
    kept = corpus_pipeline.label_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((row.doc_id, row.text, row.lang) for row in kept) == [(1, "the house", None), (2, "дом", None)]


def test_empty_tables_pass_through(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "") if docs.columns[1] == "text" else docs
        assert docs.collect() == []


def test_first_copies_are_joined_without_the_driver(spark):
    rows = [(1, "a b c d", None, None, 7, 0), (2, "a b c d", None, None, 7, 1), (3, "other words here", None, None, 16, 2)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, f"{SCHEMA}, row_id long"), "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
