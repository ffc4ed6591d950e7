"""Stored results follow rows that are corrected in a folder used before, and rows that are removed from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrearscope.operators import training
from arrearscope.plans import datamart, modelling
from arrearscope.plans.mart import LoanMart
from arrearscope.streaming import jobs

SOURCES = ["attributes", "financials", "clickstream", "lms"]


@pytest.fixture()
def one_candidate(monkeypatch):
    """A sweep of a single setting, which is enough to have a champion."""
    monkeypatch.setattr(training, "candidate_specs", lambda specs=training.candidate_specs: specs()[1:2])


def write(spark, source: str, folder: str, change=lambda name, rows: rows) -> None:
    for name in SOURCES:
        change(name, spark.read.parquet(f"{source}/{name}.parquet")).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def scores(df) -> dict:
    return {row.loan_id: row for row in df.collect()}


def test_jobs_agree_with_a_fresh_run_after_changes(spark, small_dir, scratch, one_candidate):
    write(spark, small_dir, scratch)
    first = scores(modelling.monthly_batch_scoring(spark, scratch))
    loans = datamart.silver_loans_month_upsert(spark, scratch).count()
    events = jobs.clickstream_monthly_stream(spark, scratch).agg(F.sum("event_count")).first()[0]
    labels = jobs.label_store_stream(spark, scratch).count()

    # One customer's credit profiles are corrected; later months are taken back.
    customer = next(row.Customer_ID for row in first.values() if row.snapshot_date.isoformat() < "2024-06-01")

    def change(name, rows):
        if name == "financials":
            hit = F.trim("Customer_ID") == customer
            rows = rows.withColumn("Outstanding_Debt", F.when(hit, "4999").otherwise(F.col("Outstanding_Debt"))).withColumn("Delay_from_due_date", F.when(hit, "62").otherwise(F.col("Delay_from_due_date")))
        return rows.where(~F.coalesce(F.trim("snapshot_date") >= "2024-06-01", F.lit(False)))

    write(spark, small_dir, scratch, change)
    m = LoanMart(spark, scratch)
    champion = modelling.deployed_champion(m)
    after = scores(modelling.champion_predictions(m, champion))
    assert after.keys() == scores(m.feature_store()).keys() and len(after) < len(first)
    again = {loan for loan, row in after.items() if row.prediction_created_at_utc != first[loan].prediction_created_at_utc}
    # Splits can move with the labels that are gone; every other untouched loan keeps its row.
    assert {loan for loan, row in after.items() if row.Customer_ID == customer} <= again
    assert again <= {loan for loan, row in after.items() if row.Customer_ID == customer or row.data_split != first[loan].data_split}
    calibrated = modelling.probability_calibration(spark, scratch).agg(F.sum("loan_count")).first()[0]
    assert calibrated == len(after) == modelling.expected_loss_by_vintage(spark, scratch).agg(F.sum("loan_count")).first()[0]
    fresh = scores(modelling.monthly_batch_scoring(spark, scratch))
    assert {loan: row.default_probability for loan, row in fresh.items()} == pytest.approx({loan: row.default_probability for loan, row in after.items()})

    upserted, clean = datamart.silver_loans_month_upsert(spark, scratch), m.silver("lms").select(*datamart.UPSERT_COLUMNS)
    assert upserted.exceptAll(clean).count() == clean.exceptAll(upserted).count() == 0 < loans - clean.count()
    assert jobs.clickstream_monthly_stream(spark, scratch).agg(F.sum("event_count")).first()[0] == m.silver("clickstream").count() < events
    assert jobs.label_store_stream(spark, scratch).count() == m.label_store().count() < labels
