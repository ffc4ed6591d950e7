"""Metrics and drift rules on hand-worked examples and brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from arrearscope.operators import drift, metrics, monitoring

FOUR = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def four_rows(spark):
    return spark.createDataFrame([("g", y, s) for y, s in FOUR], "g string, label int, score double")


def test_rank_metrics_four_rows(spark):
    r = metrics.rank_metrics(four_rows(spark), ["g"], "score", "label").collect()[0]
    assert math.isclose(r["roc_auc"], 0.75)
    assert math.isclose(r["pr_auc"], 0.8333333333333333)


def test_threshold_search_four_rows(spark):
    r = metrics.threshold_search(four_rows(spark), ["g"], "score", "label").collect()[0]
    assert r["threshold"] == 0.1 + 1 * 0.01 and math.isclose(r["f1_score"], 0.8) and r["meets_floor"]


def test_grid_is_binary64():
    assert metrics.threshold_grid()[33] == 0.43000000000000005


def test_zero_denominators_differ_between_metric_kinds(spark):
    df = spark.createDataFrame([("g", 1, 0.1), ("g", 0, 0.2)], "g string, label int, score double")
    tm = metrics.threshold_metrics(df, ["g"], "score", "label", 0.9).collect()[0]
    cm = metrics.confusion_matrix(df, ["g"], "score", "label", 0.9).collect()[0]
    assert tm["precision"] == 0.0 and cm["precision"] is None and cm["f1_score"] is None


def test_rank_metrics_match_brute_force(spark):
    rng = random.Random(3)
    rows = [("g", rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    r = metrics.rank_metrics(spark.createDataFrame(rows, "g string, label int, score double"), ["g"], "score", "label").collect()[0]
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(r["roc_auc"], auc, rel_tol=1e-12)
    ap, tp_prev = 0.0, 0
    for s in sorted({s for *_, s in rows}, reverse=True):
        tp = sum(1 for _, y, x in rows if y == 1 and x >= s)
        allk = sum(1 for *_, x in rows if x >= s)
        ap += (tp - tp_prev) / len(pos) * tp / allk
        tp_prev = tp
    assert math.isclose(r["pr_auc"], ap, rel_tol=1e-12)


@pytest.mark.parametrize(
    "values, cuts",
    [
        ([float(i) for i in range(1, 12)], [float(i) for i in range(2, 11)]),
        ([0.0, 1.0, 1.0], [0.5]),
        ([0.0] * 98 + [1.0, 2.0], [0.0]),
    ],
)
def test_drift_cuts(spark, values, cuts):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = drift.drift_cuts(df, ["g"], "v").collect()[0]["cuts"]
    assert [round(c, 12) for c in got] == cuts


def test_drift_cuts_without_values(spark):
    df = spark.createDataFrame([("g", None), ("g", float("nan"))], "g string, v double")
    assert drift.drift_cuts(df, ["g"], "v").collect() == []


def test_bin_shares_right_closed_and_dense(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", None), ("g", 2.0), ("g", 2.0), ("h", 9.0)], "g string, v double")
    out = drift.bin_shares(df, ["g"], "v", drift.cuts_literal([1.0, 5.0]), F.lit(3)).collect()
    got = {(r["g"], r["bin_index"]): (r["bin_count"], r["share"]) for r in out}
    assert got[("g", 0)] == (1, 1 / 3) and got[("g", 1)] == (2, 2 / 3) and got[("g", 2)] == (0, 0.0)
    assert got[("h", 0)] == (0, 0.0) and got[("h", 2)] == (1, 1.0)


def test_stability_index_examples(spark):
    actual = spark.createDataFrame([("g", 0, 0.5), ("g", 1, 0.5), ("h", 0, 0.0), ("h", 1, 1.0)], "g string, bin_index int, share double")
    expected = spark.createDataFrame([(0, 0.25), (1, 0.75)], "bin_index int, expected_share double")
    got = {r["g"]: r["index"] for r in drift.stability_index(actual, expected, ["g"]).collect()}
    assert math.isclose(got["g"], 0.274653, abs_tol=1e-6)
    same = drift.stability_index(
        spark.createDataFrame([("g", 0, 0.25), ("g", 1, 0.75)], "g string, bin_index int, share double"), expected, ["g"]
    ).collect()[0]["index"]
    assert same == 0.0


def test_drift_status_thresholds(spark):
    df = spark.createDataFrame([(0.0999,), (0.10,), (0.25,), (0.2501,), (None,)], "x double")
    assert [r[0] for r in df.select(drift.drift_status(F.col("x"))).collect()] == [
        "stable", "watch", "watch", "significant_drift", "significant_drift"
    ]


def test_performance_status_examples(spark):
    base = monitoring.Baseline([], [1.0], 0.3, 0.80, 0.65, 0.5)
    perf = spark.createDataFrame(
        [("m1", "x", "observed", 0.78, 0.64), ("m2", "x", "observed", 0.74, 0.64), ("m3", "x", "observed", 0.69, 0.64),
         ("m4", "x", "observed", 0.80, 0.54), ("m5", "x", "labels_pending", None, None)],
        "snapshot_date string, data_split string, observation_status string, recall double, pr_auc double",
    )
    got = {r[0]: r[2] for r in monitoring.performance_status(perf, base).collect()}
    assert got == {"m1": "stable", "m2": "watch", "m3": "significant_drift", "m4": "significant_drift", "m5": "labels_pending"}


def test_monthly_performance_pending_and_in_sample(spark):
    rows = [("2024-01-01", "oot", 0.2, 0), ("2024-01-01", "oot", 0.9, 0), ("2023-01-01", "train", 0.5, 1), ("2023-01-01", "train", 0.1, 0)]
    df = spark.createDataFrame(rows, "snapshot_date string, data_split string, score double, label int")
    out = {r["data_split"]: r for r in monitoring.monthly_performance(df, "score", "label", 0.5).collect()}
    assert out["oot"]["observation_status"] == "labels_pending" and out["oot"]["recall"] is None
    assert out["train"]["observation_status"] == "in_sample_reference"


def test_exposure_weighted_loss_matches_hand_sums(spark):
    rows = [("m", "oot", 0.2, 1000.0, 1), ("m", "oot", 0.5, 3000.0, 0), ("m", "oot", 0.9, 500.0, None), ("n", "oot", 0.1, 0.0, None)]
    df = spark.createDataFrame(rows, "snapshot_date string, data_split string, p double, amt double, label int")
    out = {r["snapshot_date"]: r for r in monitoring.exposure_weighted_loss(df, "amt", "p", "label").collect()}
    m = out["m"]
    assert (m["loan_count"], m["exposure"], m["labelled_exposure"], m["observed_default_amount"]) == (3, 4500.0, 4000.0, 1000.0)
    assert math.isclose(m["expected_default_amount"], 0.2 * 1000 + 0.5 * 3000 + 0.9 * 500)
    assert math.isclose(m["observed_loss_rate"], 0.25)
    n = out["n"]
    assert n["expected_loss_rate"] is None and n["observed_default_amount"] is None and n["observed_loss_rate"] is None


def test_all_zero_labels_are_pending_with_zero_observed_rate(spark):
    rows = [("2024-05-01", "oot", 0.2, 0), ("2024-05-01", "oot", 0.7, 0), ("2024-05-01", "oot", 0.9, None)]
    df = spark.createDataFrame(rows, "snapshot_date string, data_split string, score double, label int")
    base = monitoring.Baseline([0.5], [0.5, 0.5], 0.25, 0.8, 0.6, 0.5)
    row = monitoring.model_monitoring(df, "score", "label", base).collect()[0]
    assert row["observation_status"] == "labels_pending" and row["recall"] is None and row["roc_auc"] is None
    assert row["observed_default_rate"] == 0.0 and row["labelled_record_count"] == 2 and row["record_count"] == 3
    assert math.isclose(row["default_rate_shift"], -0.25)
    assert row["monitoring_status"] == row["data_drift_status"]
    assert row["performance_drift_status"] == "labels_pending"


def test_worst_status_ranks_statuses(spark):
    df = spark.createDataFrame([("stable", "watch"), ("significant_drift", "stable"), ("stable", None)], "a string, b string")
    got = [r[0] for r in df.select(drift.worst_status(F.col("a"), F.col("b"))).collect()]
    assert got == ["watch", "significant_drift", "stable"]


def test_calibration_bins_by_probability_range(spark):
    rows = [("m", "oot", 0.05, 0), ("m", "oot", 0.08, 1), ("m", "oot", 0.95, 1), ("m", "oot", 1.0, None), ("m", "oot", None, 1)]
    df = spark.createDataFrame(rows, "snapshot_date string, data_split string, p double, label int")
    got = {r["probability_bin"]: r for r in monitoring.calibration_bins(df, "p", "label").collect()}
    assert set(got) == {0, 9}
    low, high = got[0], got[9]
    assert (low["loan_count"], low["labelled_count"], low["observed_default_rate"]) == (2, 2, 0.5)
    assert math.isclose(low["mean_probability"], 0.065) and math.isclose(low["calibration_gap"], 0.435)
    assert (high["loan_count"], high["labelled_count"], high["observed_default_rate"]) == (2, 1, 1.0)
    assert (low["bin_lower"], low["bin_upper"], high["bin_upper"]) == (0.0, 0.1, 1.0)
