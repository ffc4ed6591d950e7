"""Scores how likely a text is to be of good quality.

A few statistics describe every text: its length, the kinds of its
characters, and how much its words and word pairs repeat. Random Fourier
features turn them into a space where a linear model approximates one with a
Gaussian kernel. Each partition sums its part of the normal equations; their
ridge solution gives raw scores, which isotonic regression on labelled texts
that the fit has not seen turns into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.language import fold
from arrearscope.llm.shared import joined_bytes, slices, stored, text_bytes
from arrearscope.llm.vectors import matrix

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
GOOD_FROM = 0.3
#: Raw scores are calibrated in steps of this size.
SCORE_STEP = 0.002
#: Kinds of bytes: others, letters a-z, letters A-Z, digits, blanks, line ends, common marks, other marks, beyond ASCII.
BYTE_KINDS = 9


def byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for kind, members in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:'\"?-()"], start=1):
        kinds[list(members)] = kind
    kinds[[b for b in range(33, 127) if kinds[b] == 0]] = 7
    kinds[128:] = 8
    return kinds


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text, given as UTF-8 bytes."""
    data, bounds = joined_bytes(column)
    sizes, kinds = np.diff(bounds), byte_kinds()[data]
    counts = np.stack([np.diff(np.concatenate([[0], np.cumsum(kinds == kind)])[bounds]) for kind in range(BYTE_KINDS)], axis=1)
    shares = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    repeats = np.zeros((len(sizes), 4))
    for row, text in enumerate(column.to_pylist()):
        words = text.split()
        if words:
            lines = text.split(b"\n")
            pairs = len(set(zip(words, words[1:]))) + 1
            same = len(words) - 1 - sum(map(bytes.__ne__, words, words[1:]))
            repeats[row] = np.log1p(len(text) / len(words)), pairs / len(words), same / len(words), len(set(lines)) / len(lines)
    return np.column_stack([np.log1p(sizes), shares, repeats])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each text; a null text counts as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(list(statistics(part["text"])))], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(describe, f"doc_id {kind}, statistics array<double>")


@dataclass
class QualityModel:
    """Scaling of the statistics, weights of their Fourier features, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(3)
        directions = rng.standard_normal((len(self.mean), FOURIER_FEATURES)) / KERNEL_WIDTH
        waves = np.cos((statistics - self.mean) / self.scale @ directions + rng.uniform(0, 2 * np.pi, FOURIER_FEATURES))
        return np.column_stack([waves * np.sqrt(2 / FOURIER_FEATURES), np.ones(len(statistics))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.probability)


def with_raw_scores(described: DataFrame, model: QualityModel, calibrated: bool) -> DataFrame:
    """Adds a ``score``: the ridge model's own, or the calibrated one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = matrix(batch["statistics"])
                scores = model.score(rows) if calibrated else model.features(rows) @ model.weights
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in described.schema)
    return described.mapInArrow(score, f"{schema}, score double")


def fit_quality(fitted: DataFrame, calibrating: DataFrame) -> QualityModel:
    """Fits the ridge model on one labelled table and calibrates it on another.

    Both have ``statistics`` and ``label`` (0 or 1). Without labelled rows to
    calibrate on, every text gets the share of ones in ``fitted``, or a half.
    """
    width = len(statistics(pa.array([b""]))[0])
    at = [F.col("statistics")[i] for i in range(width)]
    moments = fitted.agg(*[F.avg(x) for x in at], *[F.stddev_pop(x) for x in at], F.avg("label")).first()
    mean, spread = (np.array([x or 0.0 for x in moments[i : i + width]]) for i in (0, width))
    share = 0.5 if moments[-1] is None else moments[-1]
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.array([share]))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This partition's sums of products of all features, the label being the last column."""
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            if len(batch):
                features = model.features(matrix(batch["statistics"]))
                total += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    sums = fitted.select("statistics", F.col("label").cast("double").alias("label")).mapInArrow(normal_equations, "cell long, total double")
    cells = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((FOURIER_FEATURES + 1) * (FOURIER_FEATURES + 2))
    total[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    total = total.reshape(FOURIER_FEATURES + 1, -1)
    rows = max(total[-1, -2], 1)
    model.weights = np.linalg.solve(total[:, :-1] / rows + RIDGE * np.eye(len(total)), total[:, -1] / rows)

    steps = F.round(F.col("score") / SCORE_STEP) * SCORE_STEP
    binned = with_raw_scores(calibrating, model, calibrated=False).groupBy(steps.alias("raw")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n"))
    binned = stored(binned, "calibration")
    if not binned.isEmpty():
        curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n").fit(binned)
        model.raw, model.probability = curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: Column) -> DataFrame:
    """Scores every text of ``docs(doc_id, text)`` with a model learnt from ``labels(doc_id, label)``.

    ``folds`` numbers the labelled rows from their ``doc_id``: 0 is never
    learnt from, 1 calibrates, all others fit. Returns ``doc_id`` and
    ``score``, from 0 to 1; null and empty texts are scored like any other.
    """
    described = stored(text_statistics(docs), "statistics")
    known = described.join(labels.where(F.col("label").isNotNull()), "doc_id").withColumn("fold", folds)
    model = fit_quality(known.where("fold > 1"), known.where("fold = 1").drop("fold"))
    return with_raw_scores(described, model, calibrated=True).select("doc_id", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four folds out of five."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, labels, fold("doc_id", 5))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
