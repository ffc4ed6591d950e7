"""Candidate classifiers on MLlib: class weights, feature ranking, specs, fits.

The four families keep their complexity tiers: L2 logistic regression (1),
random forest (2), gradient-boosted trees (3) and boosted trees on samples
of rows and columns (4). Fits read cached assembled vectors; independent fits are
submitted from a small thread pool so Spark schedules their jobs side by
side, as MLlib's own tuning does with ``parallelism``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearscope.operators.boosting import StochasticBoosting
from arrearscope.operators.logistic import PenalisedLogistic

WEIGHT = "class_weight"
FEATURES = "features"
TIERS = {"logistic_regression": 1, "random_forest": 2, "boosted_trees": 3, "stochastic_boosting": 4}


@dataclass(frozen=True)
class ClassCounts:
    n: int
    positives: int
    negatives: int

    def balanced(self, label: int) -> float:
        count = self.positives if label == 1 else self.negatives
        return self.n / (2 * count) if count else 0.0

    def boosted(self, label: int) -> float:
        return self.negatives / max(self.positives, 1) if label == 1 else 1.0


def class_counts(train: DataFrame, label: str = "label") -> ClassCounts:
    r = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q")).collect()[0]
    return ClassCounts(int(r["n"]), int(r["p"]), int(r["q"]))


def class_weight_table(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label: train count, balanced weight n / (2 n_label), boosted weight N / max(P, 1) for positives."""
    c = class_counts(train, label)
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("train_count"))
    return counts.select(
        "label",
        "train_count",
        (F.lit(float(c.n)) / (2 * F.col("train_count"))).alias("balanced_weight"),
        F.when(F.col("label") == 1, F.lit(c.boosted(1))).otherwise(F.lit(1.0)).alias("boosted_weight"),
    )


def with_weights(df: DataFrame, counts: ClassCounts, scheme: str, label: str = "label") -> DataFrame:
    if scheme == "balanced":
        w1, w0 = counts.balanced(1), counts.balanced(0)
    elif scheme == "boosted":
        w1, w0 = counts.boosted(1), counts.boosted(0)
    else:
        raise ValueError(scheme)
    return df.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(float(w1))).otherwise(F.lit(float(w0))))


def assemble(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Model vectors over ``columns``; model inputs are never NULL (scaled values
    are imputed, one-hot flags are 0 or 1)."""
    va = VectorAssembler(inputCols=list(columns), outputCol=FEATURES, handleInvalid="keep")
    return va.transform(df).select(*keep, FEATURES)


#: Partitions of the training rows. MLlib seeds its sampling per partition, so this number is part of a model's definition.
TRAINING_PARTITIONS = 4


def in_training_layout(df: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Deals rows to partitions by a hash of their loan and sorts them there.

    The same rows then give the same model, however the table was stored. The
    number of partitions never follows from the data. Each is one task of every
    training job, so a cluster should use about as many as it has cores.
    """
    return df.repartition(partitions, "loan_id").sortWithinPartitions("loan_id")


def first_features(df: DataFrame, count: int, width: int) -> DataFrame:
    """The same rows with the first ``count`` entries of their vectors."""
    if count == width:
        return df
    whole = df.withColumnRenamed(FEATURES, "all_features")
    return VectorSlicer(inputCol="all_features", outputCol=FEATURES, indices=list(range(count))).transform(whole).drop("all_features")


def probability_of_default_column() -> F.Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def candidate_probabilities(rows: DataFrame, candidates: Sequence[tuple[str, Model, int]], keep: Sequence[str]) -> DataFrame:
    """One row per loan and candidate, with the default probability that the candidate gives it.

    A candidate is a name, a model and the number of leading features that it
    reads. Each loan is read once for all of them.
    """
    for count in sorted({count for _, _, count in candidates}):
        rows = VectorSlicer(inputCol=FEATURES, outputCol=f"first_{count}", indices=list(range(count))).transform(rows)
    scores = []
    for at, (name, model, count) in enumerate(candidates):
        columns = {model.featuresCol: f"first_{count}", model.probabilityCol: f"probability_{at}", model.rawPredictionCol: "", model.predictionCol: ""}
        rows = model.transform(rows, columns)
        scores.append(F.struct(F.lit(name).alias("model_name"), vector_to_array(f"probability_{at}")[1].alias("default_probability")))
    return rows.select(*keep, F.inline(F.array(*scores)))


@dataclass(frozen=True)
class CandidateSpec:
    """One hyperparameter setting of one family."""

    base_model_name: str
    family: str
    params: dict = field(default_factory=dict)

    @property
    def tier(self) -> int:
        return TIERS[self.family]

    @property
    def weighting(self) -> str:
        return "boosted" if self.family in ("boosted_trees", "stochastic_boosting") else "balanced"

    def hyperparameters(self) -> str:
        return json.dumps(self.params, sort_keys=True)

    def estimator(self, counts: ClassCounts, seed: int):
        p = self.params
        if self.family == "logistic_regression":
            return PenalisedLogistic(FEATURES, "label", WEIGHT, p["C"], p["max_iter"])
        if self.family == "random_forest":
            return RandomForestClassifier(
                featuresCol=FEATURES,
                labelCol="label",
                weightCol=WEIGHT,
                numTrees=p["num_trees"],
                maxDepth=p["max_depth"],
                minInstancesPerNode=p["min_leaf"],
                seed=seed,
            )
        if self.family == "boosted_trees":
            return GBTClassifier(
                featuresCol=FEATURES,
                labelCol="label",
                weightCol=WEIGHT,
                maxIter=p["rounds"],
                maxDepth=p["max_depth"],
                stepSize=p["learning_rate"],
                maxBins=p["max_bins"],
                seed=seed,
            )
        if self.family == "stochastic_boosting":
            return StochasticBoosting(
                features_col=FEATURES,
                label_col="label",
                weight_col=WEIGHT,
                rounds=p["rounds"],
                max_depth=p["max_depth"],
                learning_rate=p["learning_rate"],
                row_sample=p["row_sample"],
                column_sample=p["column_sample"],
                seed=seed,
            )
        raise ValueError(self.family)


def candidate_specs() -> list[CandidateSpec]:
    """Three settings per family; leaf limits of the boosters appear as depths."""
    specs = []
    for c in (0.3, 1.0, 3.0):
        specs.append(CandidateSpec(f"logistic_regression_c{c:g}", "logistic_regression", {"C": c, "max_iter": 1000}))
    for trees, depth, leaf in ((40, 8, 10), (60, 10, 5), (80, 12, 5)):
        specs.append(
            CandidateSpec(
                f"random_forest_t{trees}_d{depth}_l{leaf}",
                "random_forest",
                {"num_trees": trees, "max_depth": depth, "min_leaf": leaf},
            )
        )
    for rate, rounds, leaves, depth in ((0.08, 30, 16, 4), (0.08, 45, 24, 5), (0.05, 60, 31, 5)):
        specs.append(
            CandidateSpec(
                f"boosted_trees_r{rate:g}_n{rounds}_leaves{leaves}",
                "boosted_trees",
                {"learning_rate": rate, "rounds": rounds, "max_leaves": leaves, "max_depth": depth, "l2": 0.1, "max_bins": 32},
            )
        )
    for rounds, depth, rate in ((40, 3, 0.05), (55, 4, 0.05), (70, 4, 0.03)):
        specs.append(
            CandidateSpec(
                f"stochastic_boosting_n{rounds}_d{depth}_r{rate:g}",
                "stochastic_boosting",
                {"rounds": rounds, "max_depth": depth, "learning_rate": rate, "row_sample": 0.85, "column_sample": 0.85},
            )
        )
    return specs


def feature_importance_ranking(train_vectors: DataFrame, columns: Sequence[str], counts: ClassCounts, seed: int) -> list[tuple[str, float, int]]:
    """Balanced random forest (30 trees, depth 8, leaf 10) importances, ranked; ties by name."""
    rf = RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol="label",
        weightCol=WEIGHT,
        numTrees=30,
        maxDepth=8,
        minInstancesPerNode=10,
        seed=seed,
    )
    model = rf.fit(with_weights(train_vectors, counts, "balanced"))
    imp = model.featureImportances.toArray()
    pairs = sorted(((columns[i], float(imp[i])) for i in range(len(columns))), key=lambda t: (-t[1], t[0]))
    return [(name, value, rank) for rank, (name, value) in enumerate(pairs, start=1)]


def feature_budgets(ranked: Sequence[str], budgets: Sequence[int] = (40, 60)) -> list[tuple[str, list[str]]]:
    """Top-n feature sets plus all features; budgets clipped to the total, repeats dropped."""
    total = len(ranked)
    sizes: list[int] = []
    for b in (*budgets, total):
        b = min(b, total)
        if b not in sizes:
            sizes.append(b)
    out = []
    for b in sizes:
        name = "all_features" if b == total else f"top_{b}_features"
        out.append((name, list(ranked[:b])))
    return out


def fit_all(jobs: Sequence[tuple], parallelism: int = 4) -> list:
    """Runs ``(callable, args...)`` jobs from a thread pool, keeping order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(job[0], *job[1:]) for job in jobs]
        return [f.result() for f in futures]
