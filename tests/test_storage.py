"""Landing, stored layers, month upserts and required-column checks."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from arrearscope.plans import datamart
from arrearscope.plans.mart import LoanMart
from arrearscope.sources import MissingColumnsError, check_required_columns, is_complete


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([("a",)], "Customer_ID string")
    with pytest.raises(MissingColumnsError, match="Name, Age"):
        check_required_columns(df, ["Customer_ID", "Name", "Age"], "attributes")


def test_ledger_month_delivery_rejects_other_months(spark, small_dir, scratch):
    raw = LoanMart(spark, small_dir).source("lms")
    month = raw.select(F.trim("snapshot_date")).where(F.col("trim(snapshot_date)") == "2023-03-01").limit(1).collect()
    assert month
    with pytest.raises(ValueError, match="other months"):
        datamart.upsert_loan_months(raw, os.path.join(scratch, "lms"), month="2023-03-01")
    only = raw.where(F.trim("snapshot_date") == "2023-03-01")
    datamart.upsert_loan_months(only, os.path.join(scratch, "lms"), month="2023-03-01")
    with pytest.raises(ValueError, match="empty"):
        datamart.upsert_loan_months(only.limit(0), os.path.join(scratch, "lms"), month="2023-04-01")


def test_month_by_month_upsert_equals_clean_ledger(spark, small_dir, scratch):
    m = LoanMart(spark, small_dir)
    raw = m.source("lms")
    path = os.path.join(scratch, "by_month")
    months = [r[0] for r in m.silver("lms").select(F.col("snapshot_date").cast("string")).distinct().collect()]
    for month in reversed(sorted(months)):
        delivery = raw.where(F.trim("snapshot_date") == month)
        datamart.upsert_loan_months(delivery, path, month=month)
    datamart.upsert_loan_months(raw.where(F.trim("snapshot_date") == months[0]), path, month=months[0])
    stored = datamart.read_loan_months(spark, path)
    expected = m.silver("lms").select(*datamart.UPSERT_COLUMNS)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_layers_are_reused_and_partial_writes_redone(spark, small_dir):
    m = LoanMart(spark, small_dir)
    first = m.silver("attributes").count()
    path = m.path("silver", "attributes")
    assert is_complete(spark, path)
    again = LoanMart(spark, small_dir)
    assert again.silver("attributes").count() == first
    partial = m.path("silver", "unfinished")
    spark.range(3).write.mode("overwrite").parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    built = again.stored("silver", "unfinished", lambda: spark.range(5))
    assert built.count() == 5


def test_landing_keeps_rows_and_counts_months(spark, small_dir):
    counts = datamart.raw_source_landing(spark, small_dir)
    totals = {r["source"]: r["n"] for r in counts.groupBy("source").agg(F.sum("row_count").alias("n")).collect()}
    m = LoanMart(spark, small_dir)
    assert totals == {name: m.source(name).count() for name in ["attributes", "financials", "clickstream", "lms"]}


def test_layered_refresh_counts_match_the_jobs(spark, small_dir):
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in datamart.medallion_refresh(spark, small_dir).collect()}
    assert counts[("silver", "attributes")] == datamart.silver_attributes(spark, small_dir).count()
    assert counts[("silver", "lms")] == datamart.silver_loans(spark, small_dir).count()
    assert counts[("silver", "cleaning_audit_log")] == datamart.cleaning_audit_export(spark, small_dir).count()
    assert counts[("gold", "label_store")] == datamart.label_store_build(spark, small_dir).count()
    assert counts[("gold", "feature_store")] == datamart.feature_store_build(spark, small_dir).count()
    assert counts[("gold", "model_feature_store")] == counts[("gold", "feature_store")]
    assert counts[("bronze", "clickstream")] == LoanMart(spark, small_dir).source("clickstream").count()
    again = {(r["layer"], r["table_name"]): r["row_count"] for r in datamart.medallion_refresh(spark, small_dir).collect()}
    assert again == counts


def test_header_csv_sources_read_back_as_text(spark, small_dir, scratch):
    from arrearscope.sources import read_csv_text

    raw = LoanMart(spark, small_dir).source("financials")
    path = os.path.join(scratch, "financials_csv")
    raw.write.option("header", True).csv(path)
    back = read_csv_text(spark, path, ["Customer_ID", "Annual_Income"], "financials")
    assert back.columns == raw.columns
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)
    # CSV has no NULL of its own: empty text and NULL both read back as NULL.
    blanked = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    assert back.exceptAll(blanked).count() == 0 and blanked.exceptAll(back).count() == 0
    with pytest.raises(MissingColumnsError, match="Nonexistent"):
        read_csv_text(spark, path, ["Customer_ID", "Nonexistent"], "financials")
