"""Dropped rows, loss curves and drift causes on small tables worked out by hand, and on whole sources."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from arrearscope.operators import cleaning, monitoring
from arrearscope.plans import datamart, surveillance
from arrearscope.plans.mart import LoanMart

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def test_every_dropped_row_has_its_reason(spark):
    schema = "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string, outcome string"
    rows = [
        ("c1", "Ann", "30", None, "Clerk", "2024-05-01", "a"),  # kept: cleans to the least values of its key
        ("c1 ", "Ann", "30_", None, "Clerk", "2024-05-01", "a"),
        ("c1 ", "Ann", "30_", None, "Clerk", "2024-05-01", "a"),
        ("c1", "Ann", "31", None, "Clerk", "2024-05-01", "a"),
        ("c1", "Ann", "30", None, "Clerk", "2024-06-01", "a"),
        (None, "Bob", "40", None, None, "2024-05-01", "a"),
        ("c2", "Bob", "40", None, None, "2024-13-01", "a"),
        ("c2", "Bob", "40", None, None, "2024-13-01", "a"),
    ]
    raw = spark.createDataFrame(rows, schema)
    keys = ["Customer_ID", "snapshot_date"]
    dropped = cleaning.dropped_rows(raw, cleaning.attributes_exprs(), keys, keys, cleaning.clean_attributes(raw))
    got = sorted((str(row.snapshot_date), row.outcome, row.repeats, row.raw.Age) for row in dropped.collect())
    assert got == [("2024-05-01", "conflict", 1, "31"), ("2024-05-01", "missing_key", 1, "40"), ("2024-05-01", "repeat", 2, "30_"), ("None", "missing_key", 2, "40")]


def test_outcomes_reconcile_with_sources_and_clean_tables(spark, medium_dir):
    m = LoanMart(spark, medium_dir)
    counts = datamart.rejected_row_quarantine(spark, medium_dir).collect()
    assert len({(row.source, row.snapshot_date, row.outcome) for row in counts}) == len(counts)
    for name in ("attributes", "financials", "clickstream", "lms"):
        own = [row for row in counts if row.source == name]
        assert sum(row.row_count for row in own) == m.source(name).count()
        assert sum(row.row_count for row in own if row.outcome == "kept") == m.silver(name).count()
    assert {row.outcome for row in counts if row.source == "clickstream"} == {"kept", "missing_key"}
    assert {row.outcome for row in counts if row.source == "financials"} == {"kept", "missing_key", "repeat", "conflict"}


def test_loss_curve_covers_the_arrears_curve(spark, small_dir):
    curve = {(row.vintage, row.mob): row for row in datamart.vintage_loss_curve(spark, small_dir).collect()}
    amounts = LoanMart(spark, small_dir).applications().where("loan_amt is null").count()
    arrears = {(row.vintage, row.mob) for row in datamart.vintage_dpd_curve(spark, small_dir).collect()}
    assert curve.keys() <= arrears and (amounts or curve.keys() == arrears)
    for (vintage, mob), row in curve.items():
        earlier = curve.get((vintage, mob - 1))
        assert earlier is None or (earlier.written_off_count <= row.written_off_count and earlier.loan_count == row.loan_count)


def test_each_cause_of_drift(spark):
    """Train values are 1 to 100; a missing one is filled with 50."""
    rows = []
    for n in range(100):
        value = float(n + 1)
        rows.append(("train", value, value, value, value))
        gap = None if n % 2 else value
        rows.append(("oot", value, gap, value + 80, None))
    columns = ["same", "gaps", "moved", "gone"]
    frame = spark.createDataFrame(rows, "data_split string, " + ", ".join(f"{c} double" for c in columns)).withColumn("snapshot_date", F.lit(MAY))
    frame = frame.withColumns({f"{c}_std": F.coalesce(F.col(c), F.lit(50.0)) for c in columns})
    drifted = monitoring.feature_drift(frame, [f"{c}_std" for c in columns], F.col("data_split") == "train", suffix="_std")
    got = {row.feature_name: row for row in monitoring.drift_causes(frame, columns, drifted).where("data_split = 'oot'").collect()}
    assert {name: row.cause for name, row in got.items()} == {"same": "none", "gaps": "missing_data", "moved": "changed_values", "gone": "missing_data"}
    assert got["gaps"].missing_share == 0.5 and got["gone"].missing_share == 1.0 and got["gone"].csi_present is None
    half = (0.5 - 1e-6) * math.log(0.5 / 1e-6) + (0.5 - 1) * math.log(0.5)
    assert got["gaps"].missing_index == pytest.approx(half) and got["gaps"].csi_present < 0.01
    assert got["moved"].missing_index == 0 and got["moved"].csi_present == pytest.approx(got["moved"].csi_all)


def test_causes_cover_every_monitored_feature(spark, small_dir):
    causes, csi = surveillance.drift_cause_report(spark, small_dir).collect(), surveillance.feature_csi(spark, small_dir).collect()
    assert sorted((r.snapshot_date, r.data_split, r.feature_name, r.csi_all) for r in causes) == sorted((r.snapshot_date, r.data_split, r.feature_name, r.csi) for r in csi)
    assert all(row.missing_index >= 0 and (row.csi_present is None or row.csi_present >= 0) for row in causes)
    assert all(row.csi_present == pytest.approx(row.csi_all, abs=1e-9) for row in causes if row.missing_index == 0 and row.missing_share == 0)
