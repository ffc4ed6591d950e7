"""Logistic regressions with an L2 penalty, several of them fitted by the same few jobs.

Each job sums the gradients and curvatures of all models over the rows; the
Newton steps that follow reach the optimum in about ten jobs. The results are
ordinary ``LogisticRegressionModel``s.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from py4j.java_gateway import JavaClass
from pyspark import SparkContext, StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class PenalisedLogistic:
    """Minimises the summed weighted log loss times ``C`` plus half the squared length of the coefficients.

    The intercept is not penalised, and inputs are taken as they are.
    """

    features_col: str
    label_col: str
    weight_col: str
    C: float
    max_iter: int
    tolerance: float = 1e-10

    def fit(self, train: DataFrame) -> LogisticRegressionModel:
        """Needs at least one row; labels are 0 or 1."""
        width = len(train.select(self.features_col).first()[0])
        return fit_regressions([(self, width)], train)[0]


class Descent:
    """A model's way to its optimum: the best point so far, and the one to try next. The intercept comes first."""

    def __init__(self, settings: PenalisedLogistic, width: int) -> None:
        self.settings = settings
        self.best = self.trial = np.zeros(width + 1)
        self.loss = np.inf
        self.done = False

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Takes the sums at the trial point and chooses the next one."""
        penalty = np.r_[0.0, np.full(len(self.trial) - 1, 1 / self.settings.C)]
        loss += (penalty * self.trial**2).sum() / 2
        if not loss <= self.loss + 1e-12 * abs(self.loss):
            self.trial = (self.best + self.trial) / 2  # the step went too far
            return
        gradient = gradient + penalty * self.trial
        step = np.linalg.lstsq(curvature + np.diag(penalty), gradient, rcond=None)[0]
        self.best, self.loss = self.trial, loss
        self.done = bool(gradient @ step <= self.settings.tolerance * max(1.0, loss))
        self.trial = self.best - step


def fit_regressions(models: Sequence[tuple[PenalisedLogistic, int]], train: DataFrame) -> list[LogisticRegressionModel]:
    """Fits several models to the same rows, each on as many leading features as it is given.

    All must name the same columns. Where only one label occurs there is no
    optimum; the models then always predict that label.
    """
    first = models[0][0]
    columns = [vector_to_array(first.features_col), F.col(first.label_col).cast("double"), F.col(first.weight_col).cast("double")]
    rows = train.select(*columns).rdd.mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    low, high = rows.map(lambda block: (block[1].min(), block[1].max())).reduce(lambda a, b: (min(a[0], b[0]), max(a[1], b[1])))
    if low == high:
        rows.unpersist()
        return [regression(np.r_[np.inf if high else -np.inf, np.zeros(width)]) for _, width in models]
    ways = [Descent(settings, width) for settings, width in models]
    for number in range(max(settings.max_iter for settings, _ in models)):
        trials = {at: way.trial for at, way in enumerate(ways) if not way.done and number < way.settings.max_iter}
        if not trials:
            break

        def summed(part: Iterable[tuple], trials: dict[int, np.ndarray] = trials) -> Iterator[tuple[int, list]]:
            sums = {}
            for inputs, label, weight in part:
                for at, trial in trials.items():
                    found = loss_sums(inputs[:, : len(trial)], label, weight, trial)
                    sums[at] = [a + b for a, b in zip(sums[at], found)] if at in sums else found
            yield from sums.items()

        for at, sums in rows.mapPartitions(summed).reduceByKey(lambda a, b: [x + y for x, y in zip(a, b)]).collect():
            ways[at].advance(*sums)
    rows.unpersist()
    return [regression(way.best) for way in ways]


def blocks(rows: Iterable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of features, label and weight as arrays of some thousand; each row of inputs begins with a 1."""
    rows = iter(rows)
    while some := list(islice(rows, BLOCK_ROWS)):
        features, label, weight = (np.array(column) for column in zip(*some))
        yield np.column_stack([np.ones(len(label)), features]), label, weight


def loss_sums(inputs: np.ndarray, label: np.ndarray, weight: np.ndarray, point: np.ndarray) -> list:
    """The weighted log loss at a point, its gradient and its matrix of second derivatives."""
    odds = inputs @ point
    p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    loss = (weight * (np.logaddexp(0, odds) - label * odds)).sum()
    return [loss, inputs.T @ (weight * (p - label)), (inputs * (weight * p * (1 - p))[:, None]).T @ inputs]


def regression(point: np.ndarray) -> LogisticRegressionModel:
    context = SparkContext._active_spark_context
    model_class = JavaClass("org.apache.spark.ml.classification.LogisticRegressionModel", context._gateway._gateway_client)
    return LogisticRegressionModel(model_class(f"LogisticRegression_{uuid.uuid4().hex[:12]}", _py2java(context, Vectors.dense(point[1:])), float(point[0])))
