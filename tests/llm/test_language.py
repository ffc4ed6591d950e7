"""Language labels: held-out accuracy, spans of mixed texts, and the decoder against all labellings."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from arrearscope.llm.language import decode, document_languages, fit_languages, label_languages

ENGLISH = "the old house stands near the river and the children often play there with their friends "
GERMAN = "das alte Haus steht nahe am Fluss und die Kinder spielen dort oft mit ihren Freunden "
RUSSIAN = "старый дом стоит у реки и дети часто играют там со своими друзьями "
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH * 3, "en", ""), (2, GERMAN * 3, "de", ""), (3, RUSSIAN * 3, "ru", ""), (4, None, "xx", ""), (5, ENGLISH, None, "")]
    return fit_languages(spark.createDataFrame(rows, SCHEMA))


def test_decoder_finds_the_best_labelling():
    rng = np.random.default_rng(6)
    scores, texts, penalty = -rng.exponential(2, (18, 3)), np.repeat([0, 2, 3], [5, 6, 7]), 1.5
    labels = decode(scores, texts, penalty)
    for text in np.unique(texts):
        own = scores[texts == text]

        def value(path):
            return sum(own[i, label] for i, label in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

        assert np.isclose(value(labels[texts == text].tolist()), max(value(path) for path in product(range(3), repeat=len(own))))


def test_mixed_text_gets_spans(spark, model):
    text = "1. " + ENGLISH + GERMAN + RUSSIAN
    row = label_languages(spark.createDataFrame([(7, text, None, None)], SCHEMA), model).first()
    assert [span.lang for span in row.spans] == ["en", "de", "ru"]
    assert [text[span.start : span.end] for span in row.spans] == [ENGLISH.strip(), GERMAN.strip(), RUSSIAN.strip()]
    assert row.lang_pred == "en" and 0.3 < row.score < 0.4


def test_texts_without_letters_and_repeated_rows(spark, model):
    rows = [(1, None, "en", ""), (2, "", "en", ""), (3, "12 + 30 = 42 !!", "en", ""), (4, ENGLISH, "de", ""), (4, ENGLISH, "de", ""), (None, GERMAN, "", ""), (5, "the " * 40_000 + ENGLISH, "", "")]
    got = sorted((str(r.doc_id), r.lang_pred, r.score) for r in label_languages(spark.createDataFrame(rows, SCHEMA), model).collect())
    assert got == [("1", "und", 0.0), ("2", "und", 0.0), ("3", "und", 0.0), ("4", "en", 1.0), ("4", "en", 1.0), ("5", "en", 1.0), ("None", "de", 1.0)]


def test_nothing_to_learn_from(spark, model):
    empty = spark.createDataFrame([], SCHEMA)
    assert label_languages(empty, model).collect() == []
    row = label_languages(spark.createDataFrame([(1, ENGLISH, None, None)], SCHEMA), fit_languages(empty)).first()
    assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])


def test_held_out_documents(spark, medium_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [r for r in document_languages(spark, medium_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.97
