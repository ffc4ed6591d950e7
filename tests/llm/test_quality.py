"""Quality scores: held-out accuracy, and tables with little to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from arrearscope.llm.quality import document_quality, score_quality

DOCS = "doc_id long, text string, score string, statistics int"


def test_held_out_documents(spark, medium_dir):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = document_quality(spark, medium_dir).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]) > 0.95


def test_odd_texts_and_few_labels(spark):
    texts = [None, "", " \n ", "plain words in a row", "plain words in a row", "x" * 200_000]
    docs = spark.createDataFrame([(i if i else None, text, "", 0) for i, text in enumerate(texts)], DOCS)
    for labels, score in ([], 0.5), ([(3, 1), (4, 1), (5, None)], 1.0):
        table = spark.createDataFrame(labels, "doc_id long, label int")
        assert [r.score for r in score_quality(docs, table, F.lit(2)).collect()] == [score] * len(texts)
    assert score_quality(docs.limit(0), table, F.lit(2)).collect() == []
