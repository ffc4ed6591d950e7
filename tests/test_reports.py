"""Reports, profiles and baselines on small tables worked out by hand."""

from __future__ import annotations

import math
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from arrearscope.operators import monitoring, training
from arrearscope.plans import datamart, modelling, surveillance
from arrearscope.plans.mart import LoanMart

MAY, JUNE, JULY = date(2024, 5, 1), date(2024, 6, 1), date(2024, 7, 1)


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def given(**tables) -> SimpleNamespace:
    """A mart that has just these tables."""
    return SimpleNamespace(**{name: (lambda *_, table=table: table) for name, table in tables.items()})


# --- profiles and splits ---------------------------------------------------------


def test_outliers_lie_beyond_the_fences(spark, monkeypatch):
    ages = spark.createDataFrame([(v,) for v in [*range(1, 12), 100, None]], "Age int")
    monkeypatch.setattr(datamart, "MOMENT_COLUMNS", {"attributes": ["Age"]})
    monkeypatch.setattr(datamart, "mart", lambda *_: given(silver=ages))
    assert rows(datamart.profile_iqr_outliers(spark, "")) == [("attributes", "Age", 12, 3.0, 9.0, 6.0, -6.0, 18.0, 1)]
    monkeypatch.setattr(datamart, "mart", lambda *_: given(silver=ages.limit(0)))
    assert rows(datamart.profile_iqr_outliers(spark, "")) == []


def test_split_counts_and_periods(spark, monkeypatch):
    loans = spark.createDataFrame([("a", "train", MAY), ("b", "train", JULY), ("c", "train", JULY), ("d", "oot", JUNE)], "loan_id string, data_split string, snapshot_date date")
    labels = spark.createDataFrame([("a", 1), ("b", 0)], "loan_id string, label int")
    monkeypatch.setattr(datamart, "mart", lambda *_: given(feature_store=loans, label_store=labels))
    assert rows(datamart.split_counts(spark, "")) == [("oot", 1, 0, None), ("train", 3, 2, 0.5)]
    assert rows(datamart.split_periods(spark, "")) == [("oot", JUNE, JUNE, 1, "Jun 2024"), ("train", MAY, JULY, 2, "May 2024-Jul 2024")]


def test_modelling_set_joins_labels_and_needs_every_split(spark):
    loans = [(split, split, MAY, float(n)) for n, split in enumerate(["train", "validation", "test", "oot"])] + [("pending", "train", MAY, 9.0)]
    frame = spark.createDataFrame(loans, "loan_id string, data_split string, snapshot_date date, Age_std double")
    labels = spark.createDataFrame([(split, n % 2) for n, split in enumerate(["train", "validation", "test", "oot"])], "loan_id string, label int")
    m = given(model_input_columns=["Age_std"], model_feature_store=frame, label_store=labels)
    assert rows(LoanMart.modelling_set(m)) == [("test", "test", MAY, 0, 2.0), ("train", "train", MAY, 0, 0.0), ("validation", "validation", MAY, 1, 1.0)]
    m = given(model_input_columns=["Age_std"], model_feature_store=frame, label_store=labels.where("loan_id != 'test'"))
    with pytest.raises(ValueError, match="empty splits: test"):
        LoanMart.modelling_set(m)


def test_audit_is_exported_as_csv(spark, small_dir):
    m = LoanMart(spark, small_dir)
    audit = m.audit()
    exported = spark.read.options(header=True, quote='"', escape="\\").csv(m.audit_csv_path())
    assert exported.columns == audit.columns and exported.count() == audit.count() > 0
    counts = {tuple(row) for row in audit.groupBy("data_file", "column_name", "rationale").count().collect()}
    assert {tuple(row) for row in exported.groupBy("data_file", "column_name", "rationale").count().collect()} == counts


# --- features -----------------------------------------------------------------------


def test_model_features_are_scaled_with_the_stored_statistics(spark, small_dir):
    m = LoanMart(spark, small_dir)
    stats = {row.feature_name: row for row in m.numeric_stats().collect()}
    for row in m.model_feature_store().limit(20).collect():
        for name in ("Age", "loan_amt", "Debt_to_Income_Ratio", "fe_7"):
            own, value = stats[name], row[name]
            capped = min(max(own.train_median if value is None else value, own.lower_cap), own.upper_cap)
            assert row[f"{name}_std"] == pytest.approx((capped - own.train_mean) / own.train_stddev)
        flags = [row[c] for c in m.model_input_columns() if c.startswith("Credit_Mix_")]
        assert sum(flags) == 1 and set(flags) <= {0, 1}


# --- baselines, drift and monitoring reports ----------------------------------------------


def test_baseline_of_a_small_train_set(spark):
    scored = [("train", n / 10, int(n > 8)) for n in range(1, 12)] + [("train", 0.2, None), ("validation", 0.9, 1), ("validation", 0.3, 1), ("validation", 0.8, 0)]
    b = monitoring.fit_baseline(spark.createDataFrame(scored, "data_split string, score double, label int"), "score", "label", 0.5)
    assert b.training_default_rate == pytest.approx(3 / 11) and b.baseline_recall == 0.5
    assert b.baseline_pr_auc == pytest.approx(0.5 * 1 + 0.5 * 2 / 3)
    assert len(b.cuts) == 9 and b.cuts == sorted(b.cuts) and sum(b.expected_shares) == pytest.approx(1)
    stored = monitoring.baseline_from_rows(monitoring.baseline_rows(spark, b).collect(), 0.5)
    assert stored == b


def test_feature_index_of_a_flag(spark):
    """Half of the train loans have the flag, three quarters of the later ones."""
    loans = [("train", MAY, float(n % 2)) for n in range(8)] + [("oot", JUNE, float(n % 4 > 0)) for n in range(8)]
    frame = spark.createDataFrame(loans, "data_split string, snapshot_date date, flag double")
    got = {row.data_split: row for row in monitoring.feature_drift(frame, ["flag"], F.col("data_split") == "train").collect()}
    index = -0.25 * math.log(0.5) + 0.25 * math.log(1.5)
    assert got["oot"].csi == pytest.approx(index) and got["oot"].drift_status == "significant_drift"
    assert got["train"].csi == 0 and (got["oot"].baseline_mean, got["oot"].current_mean) == (0.5, 0.75)


@pytest.fixture()
def monitored(spark, monkeypatch):
    """Two months of monitoring and of three features' drift."""
    names = ["observation_status", "monitoring_status", "data_drift_status", "performance_drift_status"]
    numbers = ["roc_auc", "pr_auc", "precision", "recall", "f1_score", "psi", "predicted_default_rate", "observed_default_rate"]
    model = [
        (MAY, "train", "in_sample_reference", "stable", "stable", "in_sample_reference", *[None] * 5, 0.0, 0.2, 0.3, 10),
        (MAY, "test", "observed", "watch", "stable", "watch", 0.71239, 0.5, 0.4, 0.8, 0.53333, 0.05, 0.2, 0.3, 5),
        (JUNE, "oot", "observed", "stable", "stable", "stable", 0.7, 0.6, 0.5, 0.9, 0.64286, 0.05, 0.25, 0.2, 7),
        (JULY, "oot", "observed", "significant_drift", "significant_drift", "stable", 0.7, 0.6, 0.5, 0.9, 0.64286, float("inf"), 0.25, None, 8),
    ]
    schema = "snapshot_date date, data_split string, " + ", ".join(f"{c} string" for c in names) + ", " + ", ".join(f"{c} double" for c in numbers) + ", record_count long"
    csi = [(MAY, "test", "a", 0.3, "significant_drift"), (JUNE, "oot", "a", 0.1, "watch"), (JULY, "oot", "a", 0.3, "significant_drift"), (JULY, "oot", "b", 0.5, "significant_drift"), (JULY, "oot", "c", 0.2, "watch"), (JULY, "oot", "d", None, "significant_drift")]
    frames = spark.createDataFrame(model, schema), spark.createDataFrame(csi, "snapshot_date date, data_split string, feature_name string, csi double, drift_status string")
    monkeypatch.setattr(surveillance, "_mart", lambda *_: None)
    monkeypatch.setattr(surveillance, "model_monitoring_frame", lambda _: frames[0])
    monkeypatch.setattr(surveillance, "feature_csi_frame", lambda _: frames[1])


def test_month_summary(spark, monitored):
    latest = surveillance.month_summary(spark, "").collect()
    assert [(r.snapshot_date, r.f1_score, r.psi, r.prediction_count, r.watch_features, r.significant_features) for r in latest] == [(JULY, 0.6429, None, 8, 1, 3)]
    may = {r.data_split: r for r in surveillance.month_summary(spark, "", "2024-05-01").collect()}
    assert (may["test"].roc_auc, may["test"].significant_features, may["train"].significant_features) == (0.7124, 1, 0)


def test_most_drifted_features(spark, monitored):
    assert [tuple(r)[2:5] for r in surveillance.top_drift_in_month(spark, "", k=3).orderBy("rank").collect()] == [(1, "b", 0.5), (2, "a", 0.3), (3, "c", 0.2)]
    assert [tuple(r) for r in surveillance.top_drift_overall(spark, "", k=2).orderBy("rank").collect()] == [(1, "b", 0.5, JULY), (2, "a", 0.3, MAY)]


def test_trend_and_alerts(spark, monitored):
    assert [tuple(r)[:5] for r in surveillance.monitoring_trend(spark, "").collect()] == [(JUNE, "oot", 0.9, 0.6, 0.05), (JULY, "oot", 0.9, 0.6, float("inf"))]
    alerts = {(r.snapshot_date, r.data_split): tuple(r)[2:] for r in surveillance.monitoring_alerts(spark, "").collect()}
    assert alerts[MAY, "test"] == (False, False, True, True, "escalate")
    assert alerts[JUNE, "oot"] == (False, False, False, False, "continue")
    assert alerts[JULY, "oot"] == (True, True, True, False, "investigate")


# --- model reports --------------------------------------------------------------------------


def test_reports_on_evaluated_candidates(spark, monkeypatch):
    candidates = [("f1_x", "forest", 40, 0.50, 0.9), ("f2_x", "forest", 60, 0.52, 0.6), ("l1_x", "logistic", 40, 0.51, 0.8), ("b1_x", "boosted", 60, 0.40, 0.7), ("b2_x", "boosted", 60, 0.40, 0.7)]
    table = [(name, family, n, dataset, 0.4, score, score + shift, recall, 0.3, recall >= 0.7) for name, family, n, score, recall in candidates for dataset, shift in (("validation", 0.01), ("test", 0.02))]
    schema = "model_name string, model_family string, feature_count int, dataset string, decision_threshold double, governance_score double, pr_auc double, recall double, precision double, p0_pass boolean"
    evaluation = spark.createDataFrame(table, schema)
    monkeypatch.setattr(modelling, "_mart", lambda *_: None)
    monkeypatch.setattr(modelling, "Trainer", lambda *_: given(train=(evaluation, None)))
    assert [r[:2] for r in rows(modelling.feature_elbow(spark, ""))] == [(40, "l1_x"), (60, "b1_x")]
    board = modelling.family_leaderboard(spark, "", k=2).orderBy("rank").collect()
    assert [(r["rank"], r.model_family, r.model_name) for r in board] == [(1, "forest", "f2_x"), (2, "logistic", "l1_x")]
    card = modelling.champion_scorecard(spark, "").collect()
    assert [tuple(r) for r in card] == [("l1_x", "logistic", 0.4, 0.8, pytest.approx(0.52), 0.51, 0.8, pytest.approx(0.53))]


def test_ranking_puts_the_telling_feature_first(spark):
    table = [("x", int(n % 10 > 6), float(n % 10), float(n % 3), 1.0, 1.0) for n in range(300)]
    frame = spark.createDataFrame(table, "loan_id string, label int, tells double, noise double, z double, y double")
    columns = ["z", "noise", "tells", "y"]
    ranked = training.feature_importance_ranking(training.assemble(frame, columns, ["loan_id", "label"]), columns, training.class_counts(frame), 42)
    assert [(name, rank) for name, _, rank in ranked] == [("tells", 1), ("noise", 2), ("y", 3), ("z", 4)]
    assert sum(value for _, value, _ in ranked) == pytest.approx(1) and ranked[2][1] == 0


def test_training_uses_the_partitions_it_is_given(spark, small_dir):
    m = LoanMart(spark, small_dir)
    usual, wide = modelling.Trainer(m), modelling.Trainer(m, partitions=6)
    assert usual.run != wide.run
    wide._vectors()
    assert wide.cached.rdd.getNumPartitions() == 6
    wide.cached.unpersist()


def test_training_rows_are_read_from_a_table_of_their_own(spark, small_dir):
    trainer = modelling.Trainer(LoanMart(spark, small_dir))
    trainer._vectors()
    files = trainer.cached.unpersist().inputFiles()
    assert files and all("/development_vectors/" in name for name in files)
