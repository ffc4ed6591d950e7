"""Cleaning operators: typed clean tables and the audit of changed cells.

Each clean table is one projection over its raw source (all rules in a
single ``select``), a key filter, and a deterministic one-row-per-key
reduction. The reduction is a grouped ``min`` over a struct so Spark can
combine rows map-side before the shuffle; a key that repeats many times
therefore never ships all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.functions import (
    clean_category,
    clean_display_text,
    clean_numeric,
    iso_date,
    normalize_list_text,
    null_outside,
    to_int,
    valid_ssn,
)

NULL_TEXT = "NULL"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending, NULL last).

    Columns outside the key and ``order`` break remaining ties, so the kept
    row never depends on input order or partitioning. NULL key parts form
    their own group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    for j, c in enumerate(rest):
        fields += [F.col(c).isNull().alias(f"rn{j}"), F.col(c).alias(f"r{j}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    picked = {c: F.col(f"_best.v{i}") for i, c in enumerate(order)}
    picked.update({c: F.col(f"_best.r{j}") for j, c in enumerate(rest)})
    return best.select(*[F.col(c) if c in keys else picked[c].alias(c) for c in df.columns])


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drops rows with a NULL key part."""
    return df.dropna(subset=list(keys))


def clean_numbers(columns: Sequence[str], ranges: Mapping[str, tuple[float, float]] | None = None) -> dict[str, Column]:
    """Cleaned double per column, nulled outside its inclusive range if given."""
    ranges = ranges or {}
    out = {}
    for c in columns:
        v = clean_numeric(c)
        if c in ranges:
            v = null_outside(v, *ranges[c])
        out[c] = v
    return out


def project(df: DataFrame, exprs: Mapping[str, Column], passthrough: bool = True) -> DataFrame:
    """Applies the cleaned expressions in one select, keeping column order.

    With ``passthrough`` the columns without a rule are kept unchanged.
    """
    cols = []
    for c in df.columns:
        if c in exprs:
            cols.append(exprs[c].alias(c))
        elif passthrough:
            cols.append(F.col(c))
    return df.select(*cols)


# --- the four clean tables -------------------------------------------------


def attributes_exprs() -> dict[str, Column]:
    age = to_int(null_outside(clean_numeric("Age"), 18, 100))
    return {
        "Customer_ID": clean_category("Customer_ID"),
        "snapshot_date": iso_date("snapshot_date"),
        "Name": clean_category("Name"),
        "Age": age,
        "SSN": valid_ssn("SSN"),
        "Occupation": clean_display_text("Occupation"),
    }


ATTRIBUTE_COLUMNS = ["Customer_ID", "snapshot_date", "Name", "Age", "SSN", "Occupation"]


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Typed demographics, one row per customer and month (exactly six columns)."""
    exprs = attributes_exprs()
    typed = raw.select(*[exprs[c].alias(c) for c in ATTRIBUTE_COLUMNS])
    keys = ["Customer_ID", "snapshot_date"]
    return first_per_key(require_keys(typed, keys), keys, ["Name", "Age", "SSN", "Occupation"])


def financials_exprs(measures: Sequence[str], categories: Sequence[str], ranges: Mapping[str, tuple[float, float]]) -> dict[str, Column]:
    exprs = {"Customer_ID": clean_category("Customer_ID"), "snapshot_date": iso_date("snapshot_date")}
    exprs.update(clean_numbers(measures, ranges))
    exprs.update({c: clean_category(c) for c in categories})
    exprs["Type_of_Loan"] = normalize_list_text("Type_of_Loan")
    return exprs


def clean_financials(
    raw: DataFrame,
    measures: Sequence[str],
    categories: Sequence[str],
    ranges: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """Typed credit profiles, one row per customer and month; extra columns kept."""
    exprs = financials_exprs(measures, categories, ranges)
    fixed = ["Customer_ID", "snapshot_date", *measures, "Type_of_Loan", *categories]
    extras = [c for c in raw.columns if c not in exprs]
    typed = raw.select(*[exprs[c].alias(c) for c in fixed], *extras)
    keys = ["Customer_ID", "snapshot_date"]
    return first_per_key(require_keys(typed, keys), keys, [c for c in typed.columns if c not in keys])


def clean_clickstream(raw: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Typed events; every event is kept, repeats included."""
    exprs = {"Customer_ID": clean_category("Customer_ID"), "snapshot_date": iso_date("snapshot_date")}
    exprs.update(clean_numbers(signals))
    fixed = [*signals, "Customer_ID", "snapshot_date"]
    extras = [c for c in raw.columns if c not in exprs]
    typed = raw.select(*[exprs[c].alias(c) for c in fixed], *extras)
    return require_keys(typed, ["Customer_ID", "snapshot_date"])


LOAN_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
]
LOAN_KEYS = ["loan_id", "installment_num", "snapshot_date"]


def loans_exprs(amounts: Sequence[str]) -> dict[str, Column]:
    exprs = {
        "loan_id": clean_category("loan_id"),
        "Customer_ID": clean_category("Customer_ID"),
        "loan_start_date": iso_date("loan_start_date"),
        "snapshot_date": iso_date("snapshot_date"),
        "tenure": to_int(clean_numeric("tenure")),
        "installment_num": to_int(clean_numeric("installment_num")),
    }
    exprs.update(clean_numbers(amounts))
    return exprs


def type_loans(raw: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Typed ledger rows with the required keys, before the per-key reduction."""
    exprs = loans_exprs(amounts)
    typed = raw.select(*[exprs[c].alias(c) for c in LOAN_COLUMNS])
    return require_keys(typed, ["loan_id", "Customer_ID", "snapshot_date"])


def dedupe_loans(typed: DataFrame) -> DataFrame:
    order = [c for c in LOAN_COLUMNS if c not in LOAN_KEYS]
    return first_per_key(typed, LOAN_KEYS, order)


def clean_loans(raw: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Typed ledger, one row per loan, instalment and month."""
    return dedupe_loans(type_loans(raw, amounts))


# --- rows that cleaning drops -----------------------------------------------

MISSING_KEY, REPEAT, CONFLICT, KEPT = "missing_key", "repeat", "conflict", "kept"


def dropped_rows(raw: DataFrame, exprs: Mapping[str, Column], required: Sequence[str], keys: Sequence[str], kept: DataFrame) -> DataFrame:
    """Every raw row that a clean table does not hold, with the reason.

    ``exprs`` are the clean table's columns, ``kept`` is that table. A row
    without one of the ``required`` columns has outcome ``missing_key``. Of the
    rows with one key the table keeps one; another is a ``repeat`` if it cleans
    to the same values and a ``conflict`` otherwise. Without ``keys`` only
    missing ones are dropped.

    Returns ``snapshot_date`` (cleaned), ``outcome``, ``repeats`` (how often the
    same raw row was dropped) and ``raw``, its text.
    """
    # Equal raw rows are one row from here on, so a row that was sent very often is no hot spot.
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("repeats"))
    rows = distinct.select(F.struct(*raw.columns).alias("raw"), "repeats", F.struct(*[v.alias(c) for c, v in exprs.items()]).alias("clean"))
    lacks_key = F.lit(False)
    for c in required:
        lacks_key |= F.col(f"clean.{c}").isNull()
    columns = [F.col("clean.snapshot_date"), "outcome", "repeats", "raw"]
    missing = rows.where(lacks_key).withColumn("outcome", F.lit(MISSING_KEY)).select(*columns)
    if not keys:
        return missing
    held = kept.select(F.struct(*exprs).alias("held"))
    same_key, same_values = F.lit(True), F.lit(True)
    for c in exprs:
        equal = F.col(f"clean.{c}").eqNullSafe(F.col(f"held.{c}"))
        same_key, same_values = (same_key & equal, same_values) if c in keys else (same_key, same_values & equal)
    judged = rows.where(~lacks_key).join(held, same_key).withColumn("outcome", F.when(same_values, REPEAT).otherwise(CONFLICT))
    # One of the rows that clean to the kept values is the kept row itself: the first by its text.
    first = F.row_number().over(Window.partitionBy(*[F.col(f"clean.{c}") for c in keys], "outcome").orderBy("raw")) == 1
    left = judged.withColumn("repeats", F.col("repeats") - (first & (F.col("outcome") == REPEAT)).cast("int"))
    return missing.unionByName(left.where(F.col("repeats") > 0).select(*columns))


# --- audit -----------------------------------------------------------------


@dataclass(frozen=True)
class AuditRule:
    """One audited column: ``nulled`` fires when a present raw value is cleaned
    to NULL, ``changed`` when the clean text differs from the trimmed raw text."""

    column: str
    kind: str
    rationale: str


def audit_changed_cells(raw: DataFrame, source: str, rules: Sequence[AuditRule], clean: Mapping[str, Column]) -> DataFrame:
    """One row per raw row and rule that fires, taken before any row is dropped.

    All rules of a source are evaluated in a single scan: each row carries an
    array of candidate audit entries and only the fired ones are expanded.
    """
    entries = []
    for rule in rules:
        raw_text = F.trim(F.col(rule.column))
        clean_text = clean[rule.column].cast("string")
        if rule.kind == "nulled":
            fired = raw_text.isNotNull() & clean[rule.column].isNull()
        elif rule.kind == "changed":
            fired = ~raw_text.eqNullSafe(clean_text)
        else:
            raise ValueError(f"unknown audit rule kind {rule.kind!r}")
        entries.append(
            F.struct(
                fired.alias("fired"),
                F.lit(rule.column).alias("column_name"),
                F.coalesce(raw_text, F.lit(NULL_TEXT)).alias("original_value"),
                F.coalesce(clean_text, F.lit(NULL_TEXT)).alias("changed_to"),
                F.lit(rule.rationale).alias("rationale"),
            )
        )
    fired = F.filter(F.array(*entries), lambda e: e["fired"])
    exploded = raw.select(
        F.trim("snapshot_date").alias("snapshot_date"),
        F.trim("Customer_ID").alias("Customer_ID"),
        F.inline(fired),
    )
    return exploded.select(
        F.lit(source).alias("data_file"),
        "snapshot_date",
        "Customer_ID",
        F.lit(None).cast("string").alias("loan_id"),
        "column_name",
        "original_value",
        "changed_to",
        "rationale",
    )


def audit_summary(audit: DataFrame) -> DataFrame:
    """Changed cells and distinct customers per source, column, rule and month."""
    return audit.groupBy("data_file", "column_name", "rationale", "snapshot_date").agg(
        F.count(F.lit(1)).alias("changed_cells"),
        F.countDistinct("Customer_ID").alias("distinct_customers"),
    )


def range_rule_report(df: DataFrame, table: str, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Per range-checked column: parsed values, values outside, kept extremes.

    One aggregate pass over the raw rows for all columns of a table.
    """
    aggs = []
    for c, (lo, hi) in ranges.items():
        v = clean_numeric(c)
        inside = F.when(v.between(lo, hi), v)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("parsed_count"),
                F.count_if(v.isNotNull() & ~v.between(lo, hi)).alias("out_of_range_count"),
                F.min(inside).alias("min_kept"),
                F.max(inside).alias("max_kept"),
            )
        )
    return df.agg(F.array(*aggs).alias("r")).select(F.lit(table).alias("table_name"), F.inline("r"))
