"""Clean tables and the audit on hand-made raw rows with repeats and dirt."""

from __future__ import annotations

from pyspark.sql import Row

from arrearscope.operators import cleaning
from arrearscope.plans import mart as mart_module

ATT = "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string"


# Names, customer ids and social security numbers below are made up for the tests.

def test_attributes_keep_smallest_row_per_key_null_last(spark):
    rows = [
        (" CUS_1 ", None, "40", "123-45-6789", "Lawyer", "2023-01-01"),
        ("CUS_1", "Bea", "41", "bad", "Chef", "2023-01-01"),
        ("CUS_1", "Bea", "39", "bad", "Chef", "2023-01-01"),
        ("CUS_2", "Al", "17", "111-22-3333", "_______", "2023-01-01"),
        ("CUS_2", "Al", "17", "111-22-3333", "_______", "2023-01-01"),
        ("_", "Ghost", "30", None, None, "2023-01-01"),
        ("CUS_3", "Cy", "23.9", None, "Civil_Engineer", "2023-13-01"),
        ("CUS_4", "Di", "100", None, "Civil_Engineer", "2023-02-01"),
    ]
    out = {(r["Customer_ID"], str(r["snapshot_date"])): r for r in cleaning.clean_attributes(spark.createDataFrame(rows, ATT)).collect()}
    assert set(out) == {("CUS_1", "2023-01-01"), ("CUS_2", "2023-01-01"), ("CUS_4", "2023-02-01")}
    assert out[("CUS_1", "2023-01-01")]["Age"] == 39 and out[("CUS_1", "2023-01-01")]["SSN"] is None
    assert out[("CUS_2", "2023-01-01")]["Age"] is None and out[("CUS_2", "2023-01-01")]["Occupation"] is None
    assert out[("CUS_4", "2023-02-01")]["Age"] == 100 and out[("CUS_4", "2023-02-01")]["Occupation"] == "Civil Engineer"


def test_first_per_key_ignores_input_order(spark):
    rows = [(k, v, w) for k in range(5) for v in (None, 3, 1, 2) for w in ("b", "a")]
    df = spark.createDataFrame(rows, "k int, v int, w string")
    a = sorted(cleaning.first_per_key(df, ["k"], ["v"]).collect())
    b = sorted(cleaning.first_per_key(df.repartition(7).orderBy("w"), ["k"], ["v"]).collect())
    assert a == b == [Row(k=k, v=1, w="a") for k in range(5)]


def test_audit_triggers(spark):
    rows = [
        ("CUS_1", "N", "23_", "123-45-6789", "Lawyer", "2023-01-01"),
        ("CUS_1", "N", "-500", "123-45-6789", "Lawyer", "2023-01-01"),
        ("CUS_1", "N", "abc", "000123456", "Civil_Engineer", "2023-01-01"),
        ("CUS_1", "N", None, None, None, "2023-01-01"),
    ]
    raw = spark.createDataFrame(rows, ATT)
    audit = cleaning.audit_changed_cells(raw, "attributes", mart_module.AUDIT_RULES["attributes"], cleaning.attributes_exprs())
    got = sorted((r["column_name"], r["original_value"], r["changed_to"], r["rationale"]) for r in audit.collect())
    assert got == [
        ("Age", "-500", "NULL", "out_of_range_or_unparseable"),
        ("Age", "abc", "NULL", "out_of_range_or_unparseable"),
        ("Occupation", "Civil_Engineer", "Civil Engineer", "normalised_text"),
        ("SSN", "000123456", "NULL", "invalid_format"),
    ]


def test_loans_keep_one_row_per_key_with_null_instalment_group(spark):
    cols = "loan_id string, Customer_ID string, loan_start_date string, tenure string, installment_num string, loan_amt string, due_amt string, paid_amt string, overdue_amt string, balance string, snapshot_date string"
    rows = [
        (" L1", "C1", "2023-01-01", "10", "3.0", "1,000", "100", "100", "0", "700", "2023-04-01"),
        ("L1", "C1", "2023-01-01", "10", "3", "1000", "100", "100", "0", "700", "2023-04-01"),
        ("L1", "C1", "2023-01-01", "10", None, "1000", "100", "100", "0", "700", "2023-04-01"),
        ("L1", "C1", "2023-01-01", "10", "", "1000", "100", "100", "0", "600", "2023-04-01"),
        ("L1", None, "2023-01-01", "10", "4", "1000", "100", "100", "0", "600", "2023-05-01"),
    ]
    out = cleaning.clean_loans(spark.createDataFrame(rows, cols), ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]).collect()
    assert sorted((r["installment_num"] is None, r["balance"]) for r in out) == [(False, 700.0), (True, 600.0)]
