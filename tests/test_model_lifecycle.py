"""Sweep, promotion and monthly scoring end to end on the smallest shared tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from arrearscope.plans import modelling
from arrearscope.plans.mart import LoanMart


@pytest.fixture(scope="module", autouse=True)
def namespace_of_these_tests(spark):
    """Other tests deploy champions on the same tables; these two start without one and share theirs."""
    before = spark.conf.get("arrearscope.namespace")
    spark.conf.set("arrearscope.namespace", f"{before}-{uuid.uuid4().hex[:8]}")
    yield
    spark.conf.set("arrearscope.namespace", before)


def test_promotion_scoring_and_reruns(spark, small_dir):
    first = modelling.challenger_promotion(spark, small_dir).collect()
    assert [(r["promoted"], r["reason"]) for r in first] == [(True, "no_incumbent")]
    second = modelling.challenger_promotion(spark, small_dir).collect()
    assert [(r["promoted"], r["reason"]) for r in second] == [(True, "no_incumbent"), (False, "incumbent_kept")]
    assert second[1]["champion_name"] == second[0]["champion_name"]

    evaluation = modelling.champion_training(spark, small_dir)
    assert evaluation.count() == 72
    assert evaluation.where(F.col("dataset") == "validation").where(~F.col("used_for_champion_selection")).count() == 0

    m = LoanMart(spark, small_dir)
    month = m.model_feature_store().agg(F.max("snapshot_date")).collect()[0][0].isoformat()
    scored = modelling.monthly_batch_scoring(spark, small_dir, month=month)
    rows = scored.collect()
    assert rows and {r["snapshot_date"].isoformat() for r in rows} == {month}
    assert all(0.0 <= r["default_probability"] <= 1.0 for r in rows)
    assert all(r["predicted_label"] == int(r["default_probability"] >= r["decision_threshold"]) for r in rows)
    again = modelling.monthly_batch_scoring(spark, small_dir, month=month)
    assert again.count() == len(rows)
    assert modelling.read_predictions(m).count() == len(rows)


def test_backfill_reruns_without_duplicates(spark, small_dir):
    with pytest.raises(ValueError):
        modelling.monitoring_backfill(spark, small_dir, "2024-02-15", "2024-03-01")
    first = modelling.monitoring_backfill(spark, small_dir, "2024-01-01", "2024-03-01").collect()
    again = modelling.monitoring_backfill(spark, small_dir, "2024-01-01", "2024-03-01").collect()
    keys = [(r["snapshot_date"], r["data_split"]) for r in again]
    assert len(keys) == len(set(keys)) and sorted(keys) == sorted((r["snapshot_date"], r["data_split"]) for r in first)
    assert {r["snapshot_date"].isoformat() for r in again} <= {"2024-01-01", "2024-02-01", "2024-03-01"}
    statuses = {r["monitoring_status"] for r in again}
    assert statuses <= {"stable", "watch", "significant_drift"}
