"""Physical plans: no Python evaluation, pruned scans, partitioned windows."""

from __future__ import annotations
from arrearscope.plans import datamart, surveillance
from arrearscope.plans.mart import LoanMart


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_and_feature_plans_stay_on_the_jvm(spark, small_dir):
    for df in [
        datamart.silver_loans(spark, small_dir),
        LoanMart(spark, small_dir).clean_frame("financials"),
        datamart.feature_store_build(spark, small_dir),
        surveillance.roc_auc(spark, small_dir),
    ]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_monthly_scans_prune_partitions(spark, small_dir):
    m = LoanMart(spark, small_dir)
    fs = m.feature_store()
    text = plan(fs.where("snapshot_date = date'2024-03-01'").select("loan_id"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert "ReadSchema: struct<loan_id:string>" in text


def test_split_ranking_plan_has_no_unpartitioned_window(spark, small_dir):
    from arrearscope.operators import splitting

    apps = LoanMart(spark, small_dir).applications().withColumn("label", plan_label())
    text = plan(splitting.stratified_split(apps))
    assert "Window" in text and "SinglePartition" not in text


def plan_label():
    from pyspark.sql import functions as F

    return (F.length("loan_id") % 2).cast("int")
