"""Candidate learners on a planted signal, governance arithmetic and promotion rules."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from arrearscope.operators import boosting, logistic, metrics, training
from arrearscope.plans import modelling


def planted(spark, n=600):
    df = spark.range(n).select(
        (F.col("id") % 7 / 7.0).alias("a"),
        (F.col("id") * 37 % 11 / 11.0).alias("b"),
    )
    df = df.withColumn("label", ((F.col("a") + 0.3 * F.col("b")) > 0.6).cast("int"))
    df = df.withColumn("data_split", F.when(F.col("a") * 7 % 2 == 0, "train").otherwise("validation"))
    return training.assemble(df.withColumn("loan_id", F.col("a").cast("string")), ["a", "b"], ["loan_id", "data_split", "label"])


@pytest.mark.parametrize("family", ["random_forest", "boosted_trees", "stochastic_boosting", "logistic_regression"])
def test_learners_beat_chance_and_reload(spark, family, scratch):
    vec = planted(spark).cache()
    train = vec.where(F.col("data_split") == "train")
    counts = training.class_counts(train)
    spec = next(s for s in training.candidate_specs() if s.family == family)
    model = spec.estimator(counts, 42).fit(training.with_weights(train, counts, spec.weighting))
    val = vec.where(F.col("data_split") == "validation")
    p = training.probability_of_default_column()
    scored = model.transform(val).select("label", p.alias("p"), F.lit(1).alias("g"))
    auc = metrics.rank_metrics(scored, ["g"], "p", "label").collect()[0]["roc_auc"]
    assert auc > 0.5
    assert scored.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    path = os.path.join(scratch, "model")
    model.write().overwrite().save(path)
    loaded = modelling.MODEL_CLASSES[family].load(path)
    again = loaded.transform(val).select(p.alias("p")).collect()
    assert [r["p"] for r in again] == [r["p"] for r in model.transform(val).select(p.alias("p")).collect()]


def test_logistic_objective_matches_its_optimum(spark):
    vec = planted(spark, 300).where(F.col("data_split") == "train").cache()
    counts = training.class_counts(vec)
    spec = training.CandidateSpec("lr", "logistic_regression", {"C": 1.0, "max_iter": 1000})
    model = spec.estimator(counts, 42).fit(training.with_weights(vec, counts, "balanced"))
    rows = vec.select("features", "label").collect()
    w = {1: counts.balanced(1), 0: counts.balanced(0)}
    beta, b = list(model.coefficients.toArray()), model.intercept

    def grad():
        g = [x for x in beta]
        gb = 0.0
        for r in rows:
            z = b + sum(bi * xi for bi, xi in zip(beta, r["features"]))
            err = (1 / (1 + math.exp(-z)) - r["label"]) * w[r["label"]]
            for i, xi in enumerate(r["features"]):
                g[i] += err * xi
            gb += err
        return g, gb

    g, gb = grad()
    assert max(abs(x) for x in g) < 1e-3 and abs(gb) < 1e-3


def test_governance_example(spark):
    df = spark.createDataFrame([(0.636, 2, 40, 0.75)], "pr_auc double, simplicity_tier int, feature_count int, recall double")
    r = modelling.governance_columns(df).collect()[0]
    assert math.isclose(r["governance_score"], 0.629) and r["p0_pass"]


def test_feature_budgets_clip_and_dedupe():
    assert [(n, len(c)) for n, c in training.feature_budgets([f"f{i}" for i in range(50)])] == [("top_40_features", 40), ("all_features", 50)]
    assert [(n, len(c)) for n, c in training.feature_budgets([f"f{i}" for i in range(30)])] == [("all_features", 30)]


def test_no_candidate_passes_the_recall_gate(spark):
    rows = [("m", "validation", False, 0.9, 0.9, 0.5, 0.9), ("n", "test", True, 0.9, 0.9, 0.9, 0.9)]
    table = spark.createDataFrame(rows, "model_name string, dataset string, p0_pass boolean, governance_score double, pr_auc double, recall double, precision double")
    with pytest.raises(modelling.NoChampionError):
        modelling.select_champion_row(table)


def test_month_range_validation():
    assert modelling.month_starts("2024-11-01", "2025-01-01") == ["2024-11-01", "2024-12-01", "2025-01-01"]
    with pytest.raises(ValueError):
        modelling.month_starts("2024-11-02", "2025-01-01")
    with pytest.raises(ValueError):
        modelling.month_starts("2025-02-01", "2025-01-01")


def test_class_weights_table(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    got = {r["label"]: r for r in training.class_weight_table(df).collect()}
    assert got[1]["balanced_weight"] == 2.0 and math.isclose(got[0]["balanced_weight"], 4 / 6)
    assert got[1]["boosted_weight"] == 3.0 and got[0]["boosted_weight"] == 1.0


@pytest.mark.parametrize("family", ["random_forest", "logistic_regression"])
def test_champion_importances_are_normalised_and_ranked(spark, family, scratch):
    vec = planted(spark).where(F.col("data_split") == "train").cache()
    counts = training.class_counts(vec)
    spec = next(s for s in training.candidate_specs() if s.family == family)
    model = spec.estimator(counts, 42).fit(training.with_weights(vec, counts, spec.weighting))
    path = os.path.join(scratch, "champion")
    model.write().overwrite().save(path)
    champion = modelling.Champion(
        model_name="m", model_family=family, feature_set_name="all_features", features=["a_std", "b"],
        threshold=0.5, model_version="m@test", model_path=path, fingerprint="f", home=scratch,
    )
    rows = modelling.champion_importances(spark, champion).collect()
    assert sorted(r["feature_name"] for r in rows) == ["a", "b"]
    assert math.isclose(sum(r["importance"] for r in rows), 1.0)
    assert sorted(r["importance_rank"] for r in rows) == [1, 2]
    top = min(rows, key=lambda r: r["importance_rank"])
    assert top["importance"] == max(r["importance"] for r in rows)


def noisy(spark, columns=20, n=400):
    """Made-up rows in which every feature tells a little about the label."""
    df = spark.range(n, numPartitions=2).select(F.col("id").cast("string").alias("loan_id"), *((F.xxhash64("id", F.lit(c)) % 1000 / 1000.0).alias(f"x{c}") for c in range(columns)))
    df = df.withColumn("label", (sum(F.col(f"x{c}") for c in range(columns)) > 0).cast("int")).withColumn(training.WEIGHT, F.lit(1.0))
    return training.assemble(df, [f"x{c}" for c in range(columns)], ["loan_id", "label", training.WEIGHT]).cache()


def stochastic(**changes):
    settings = {"rounds": 6, "max_depth": 5, "learning_rate": 0.3, "row_sample": 0.85, "column_sample": 0.5, "seed": 42}
    return boosting.StochasticBoosting("features", "label", training.WEIGHT, **settings | changes)


def split_features(tree):
    return {int(n) for n in re.findall(r"feature (\d+)", tree.toDebugString)}


def test_each_tree_splits_on_its_own_sample_of_features(spark):
    rows = noisy(spark)
    model = stochastic().fit(rows)
    used = [split_features(tree) for tree in model.trees]
    assert all(0 < len(features) <= 10 for features in used)
    assert len(set().union(*used)) > 10
    assert len(model.featureImportances) == 20
    again = stochastic().fit(rows)
    assert [tree.toDebugString.split("\n", 1)[1] for tree in model.trees] == [tree.toDebugString.split("\n", 1)[1] for tree in again.trees]


def test_leaves_hold_newton_steps(spark):
    """With one feature that splits the rows in two, every leaf can be worked out by hand."""
    rows = [(0.0, 1, 2.0), (0.0, 0, 1.0), (0.0, 0, 1.0), (1.0, 1, 2.0), (1.0, 1, 2.0), (1.0, 0, 1.0)]
    df = training.assemble(spark.createDataFrame(rows, f"x double, label int, {training.WEIGHT} double"), ["x"], ["x", "label", training.WEIGHT])
    model = stochastic(rounds=3, max_depth=1, learning_rate=0.5, row_sample=1.0, column_sample=1.0).fit(df)
    got = {r["x"]: r["p"] for r in model.transform(df).select("x", training.probability_of_default_column().alias("p")).collect()}
    for side in (0.0, 1.0):
        odds = 0.0
        for _ in range(3):
            p = 1 / (1 + math.exp(-odds))
            mine = [(label, weight) for x, label, weight in rows if x == side]
            odds += 0.5 * sum(w * (y - p) for y, w in mine) / sum(w * p * (1 - p) for _, w in mine)
        assert math.isclose(got[side], 1 / (1 + math.exp(-odds)), rel_tol=1e-9)


def test_boosting_copes_with_labels_of_one_class(spark):
    rows = noisy(spark).withColumn("label", F.lit(0))
    model = stochastic(rounds=2).fit(rows)
    assert model.transform(rows).where(training.probability_of_default_column() >= 0.5).count() == 0
    assert len(model.featureImportances) == 20


def test_models_grown_side_by_side_share_their_jobs(spark):
    """Each is the model that it is when fitted alone, and more of them take no more jobs."""
    rows = noisy(spark)
    models = [(stochastic(rounds=3), 20), (stochastic(rounds=2, max_depth=3), 20), (stochastic(rounds=3, seed=7), 12)]

    def jobs(group, chosen):
        spark.sparkContext.setJobGroup(group, group)
        try:
            fitted = boosting.fit_side_by_side(chosen, rows)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return fitted, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    together, for_all = jobs("all-models", models)
    _, for_one = jobs("one-model", models[:1])
    assert 0 < for_all <= for_one + 1
    alone = [stochastic(rounds=3).fit(rows), stochastic(rounds=2, max_depth=3).fit(rows), stochastic(rounds=3, seed=7).fit(training.first_features(rows, 12, 20))]
    for one, other in zip(together, alone):
        assert [tree.toDebugString.split("\n", 1)[1] for tree in one.trees] == [tree.toDebugString.split("\n", 1)[1] for tree in other.trees]


def test_regressions_share_a_few_jobs_and_reach_their_optima(spark):
    """Each is the regression that MLlib finds alone."""
    rows = noisy(spark).withColumn("label", (F.hash("loan_id") % 3 == 0).cast("int"))
    chosen = [(logistic.PenalisedLogistic("features", "label", training.WEIGHT, C, 1000), width) for C, width in ((0.3, 20), (3.0, 20), (1.0, 12))]
    spark.sparkContext.setJobGroup("regressions", "regressions")
    try:
        fitted = logistic.fit_regressions(chosen, rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("regressions")) < 15
    for (settings, width), model in zip(chosen, fitted):
        alone = LogisticRegression(weightCol=training.WEIGHT, regParam=1 / (settings.C * 400), standardization=False, maxIter=1000, tol=1e-12)
        want = alone.fit(training.first_features(rows, width, 20))
        assert list(model.coefficients) == pytest.approx(list(want.coefficients), rel=1e-4, abs=1e-5)
        assert model.intercept == pytest.approx(want.intercept, rel=1e-4, abs=1e-5)


def test_regression_on_one_label_always_predicts_it(spark):
    for label in (0, 1):
        rows = noisy(spark, columns=3, n=50).withColumn("label", F.lit(label))
        model = logistic.PenalisedLogistic("features", "label", training.WEIGHT, 1.0, 100).fit(rows)
        assert model.transform(rows).where(training.probability_of_default_column() != label).count() == 0


def test_boosting_separates_a_rare_value_and_skewed_features(spark):
    """A flag set in few rows and a feature with a long tail both part the labels."""
    rows = spark.range(2000).select((F.col("id") % 50 == 0).cast("double").alias("flag"), F.exp(F.col("id") % 97 / 12.0).alias("tail"))
    rows = rows.withColumn("label", ((F.col("flag") == 1) | (F.col("tail") > 500)).cast("int")).withColumn(training.WEIGHT, F.lit(1.0))
    rows = training.assemble(rows, ["flag", "tail"], ["label", training.WEIGHT])
    model = stochastic(rounds=12, max_depth=2, row_sample=1.0, column_sample=1.0).fit(rows)
    wrong = model.transform(rows).where(F.col("prediction") != F.col("label")).select(vector_to_array("features")[0].alias("flag")).collect()
    assert all(r["flag"] == 0 for r in wrong)
    assert len(wrong) < 2000 / boosting.BINS  # a cut can miss by less than one bin


def test_candidates_score_loans_in_one_pass(spark):
    rows = noisy(spark, columns=6, n=200).repartition(2, "loan_id").persist()
    counts = training.class_counts(rows)
    candidates = []
    for family, width in (("logistic_regression", 6), ("random_forest", 3), ("boosted_trees", 6)):
        spec = next(s for s in training.candidate_specs() if s.family == family)
        spec = training.CandidateSpec(family, family, spec.params | ({"rounds": 2} if "rounds" in spec.params else {}))
        candidates.append((family, spec.estimator(counts, 42).fit(training.first_features(rows, width, 6)), width))
    scored = training.candidate_probabilities(rows, candidates, ["loan_id"])
    scans = [df._jdf.queryExecution().executedPlan().toString().count("InMemoryTableScan") for df in (rows, scored)]
    assert scans[0] == scans[1] > 0
    got = {(r.model_name, r.loan_id): r.default_probability for r in scored.collect()}
    p = training.probability_of_default_column().alias("p")
    want = {(name, r.loan_id): r.p for name, model, width in candidates for r in model.transform(training.first_features(rows, width, 6)).select("loan_id", p).collect()}
    assert got == want and len(got) == 600
