"""Per-value cleaning expressions on hand-made texts, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrearscope import functions as fx


# Every text below is made up for the tests, including the malformed numbers, dates and identity numbers.

def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_numeric_tolerates_separators_and_tokens(spark):
    values = ["1,234.5_", "__10000__", "_", "nan", "NaN", "inf", "-inf", "abc", "", " 12 ", None, "1e400", "-3.5", "12d"]
    got = one_column(spark, values, fx.clean_numeric)
    assert got == [1234.5, 10000.0, None, None, None, None, None, None, None, 12.0, None, None, -3.5, None]


def test_clean_category_maps_placeholders_case_sensitively(spark):
    values = ["_______", "!@9#%8", "NM", "NA", "NULL", "Nan", " null ", "", "None", "Media_Manager", None, "a  b"]
    got = one_column(spark, values, fx.clean_category)
    assert got == [None, None, "NM", "NA", "NULL", "Nan", None, None, None, "Media_Manager", None, "a  b"]
    filled = one_column(spark, values, fx.fill_unknown)
    assert filled[0] == "Unknown" and filled[2] == "NM"


def test_display_text_and_ssn(spark):
    assert one_column(spark, ["Media_Manager", "_______"], fx.clean_display_text) == ["Media Manager", None]
    got = one_column(spark, ["000-12-3456", "000123456", "#X9!@&%Q", "??-??-????", " 123-45-6789 "], fx.valid_ssn)
    assert got == ["000-12-3456", None, None, None, "123-45-6789"]


def test_list_normalisation_and_count(spark):
    values = ["Auto Loan, and Home Loan", "A,B and C", "A , B", "Unlisted,  and  Personal Loan", None, "X AND Y"]
    norm = one_column(spark, values, fx.normalize_list_text)
    assert norm == ["Auto Loan, Home Loan", "A, B, C", "A, B", "Unlisted, Personal Loan", None, "X AND Y"]
    df = spark.createDataFrame([(v,) for v in norm], "x string")
    counts = [r[0] for r in df.select(fx.list_item_count("x")).collect()]
    assert counts == [2, 3, 2, 2, 0, 1]


def test_duration_months(spark):
    got = one_column(spark, ["10 Years and 9 Months", "1 Year", "NA", None, "3 Years", "0 Years and 1 Month"], fx.duration_months)
    assert got == [129, 12, 0, None, 36, 1]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (0.0, 5.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(fx.safe_ratio("a", "b")).collect()] == [None, None, 0.0, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-01", "2023-01-01"),
        (" 2023-02-01 ", "2023-02-01"),
        ("2023-13-01", None),
        ("01/06/2023", None),
        ("2023-02-30", None),
        ("", None),
        ("2024-00-01", None),
    ],
)
def test_iso_date(spark, text, expected):
    got = one_column(spark, [text], fx.iso_date)[0]
    assert (got.isoformat() if got else None) == expected


def test_event_month_reads_text_month(spark):
    values = ["2023-01-31 23:59:59.999999", "2023-02-01 00:00:00", "2023-02-30 10:00:00", "garbage", None, "2023-03-05 10:00:00.5"]
    got = [d.isoformat() if d else None for d in one_column(spark, values, fx.event_month)]
    assert got == ["2023-01-01", "2023-02-01", None, None, None, "2023-03-01"]


def _python_number(text):
    """Plain restatement of the number rule: trim, drop '_' and ',', then a plain
    decimal with optional exponent that is finite."""
    import math
    import re

    if text is None:
        return None
    s = text.strip(" ").replace("_", "").replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def test_clean_numeric_agrees_with_plain_rule_on_generated_texts(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Generated texts mix number characters with separators and stray letters.
    alphabet = st.sampled_from(list("0123456789.+-eE_, dxinfaNL"))
    texts = st.lists(st.text(alphabet, min_size=0, max_size=8), min_size=50, max_size=50)
    batches = []

    @settings(max_examples=6, deadline=None, derandomize=True)
    @given(texts)
    def collect(values):
        batches.append(values)

    collect()
    values = sorted({v for batch in batches for v in batch} | {"1e400", "-.5", "5.", "+1E+2", "1.2.3", "--1", "e5"})
    got = one_column(spark, values, fx.clean_numeric)
    for text, value in zip(values, got):
        assert value == _python_number(text), text


def test_clean_category_agrees_with_plain_rule_on_generated_texts(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Generated texts mix placeholder pieces, underscores, spaces and letters.
    pieces = st.sampled_from(["_", " ", "nan", "None", "null", "NULL", "!@9#%8", "a", "NM", "__", "x_y"])
    texts = st.lists(st.lists(pieces, max_size=4).map("".join), min_size=40, max_size=40)
    batches = []

    @settings(max_examples=5, deadline=None, derandomize=True)
    @given(texts)
    def collect(values):
        batches.append(values)

    collect()
    values = sorted({v for batch in batches for v in batch})
    placeholders = {"", "_", "!@9#%8", "nan", "None", "null"}

    def plain(text):
        t = text.strip(" ")
        return None if t in placeholders or set(t) == {"_"} else t

    got = one_column(spark, values, fx.clean_category)
    for text, value in zip(values, got):
        assert value == plain(text), text
