"""Delinquency, labels, applications and the split on hand-made ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from arrearscope.operators import splitting

LOANS = "loan_id string, Customer_ID string, loan_start_date date, tenure int, installment_num int, loan_amt double, due_amt double, paid_amt double, overdue_amt double, balance double, snapshot_date date"


# Loans, customers and amounts below are made up for the tests.

def d(s):
    return dt.date.fromisoformat(s)


def test_split_strata_sizes(spark):
    rows = []
    for i in range(10):
        rows.append((f"a{i}", d("2023-03-01"), d("2023-03-01"), 1))
    for i in range(5):
        rows.append((f"b{i}", d("2023-03-01"), d("2023-03-01"), 0))
    rows.append(("c0", None, d("2023-05-01"), None))
    rows.append(("old", d("2022-05-01"), d("2022-05-01"), 0))
    rows.append(("new", d("2024-05-01"), d("2024-05-01"), None))
    df = spark.createDataFrame(rows, "loan_id string, loan_start_date date, snapshot_date date, label int")
    out = splitting.stratified_split(df).collect()
    by = {}
    for r in out:
        by.setdefault(r["label"], []).append(r["data_split"])
    assert sorted(by[1]) == ["test"] + ["train"] * 8 + ["validation"]
    assert sorted(by[0]) == ["train"] * 4 + ["validation"]
    assert by[None].count("train") == 1 and by[None].count("oot") == 1
    assert "old" not in {r["loan_id"] for r in out}


def test_bucketed_ranks_equal_plain_window(spark):
    df = spark.range(0, 5000).select(
        F.concat(F.lit("L"), F.col("id").cast("string")).alias("loan_id"), (F.col("id") % 3).alias("label")
    ).withColumn("_h", F.xxhash64("loan_id"))
    ranked = splitting.exact_ranks(df, ["label"], "_h", "loan_id").select("loan_id", "split_rank")
    plain = df.select("loan_id", F.row_number().over(Window.partitionBy("label").orderBy("_h", "loan_id")).alias("split_rank"))
    assert sorted(ranked.collect()) == sorted(plain.collect())
