"""Column expressions that clean raw text values.

Every raw source column arrives as nullable text. These helpers turn one
column into one cleaned column and compose only built-in Spark functions,
so they stay inside whole-stage code generation and never depend on
session flags such as ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed texts (case-sensitive) that stand for "no value" in the sources.
PLACEHOLDERS = ("", "_", "!@9#%8", "nan", "None", "null")
# Plain decimal numbers, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Social security numbers as three digits, two digits and four digits.
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
# List separators rewritten to a comma and one space, applied in this order.
LIST_SEPARATORS = (r",\s+and\s+", r"\s+and\s+", r"\s*,\s*")
UNKNOWN = "Unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_placeholder(trimmed: Column) -> Column:
    """True when an already trimmed text is a placeholder (NULL stays NULL).

    "Only underscores" is tested by deleting underscores (no regex per value).
    """
    return trimmed.isin(*PLACEHOLDERS) | (F.translate(trimmed, "_", "") == "")


def clean_category(c: str | Column) -> Column:
    """Trimmed text, or NULL when missing or a placeholder."""
    t = F.trim(_col(c))
    return F.when(t.isNotNull() & ~is_placeholder(t), t)


def fill_unknown(c: str | Column) -> Column:
    """Cleaned category with NULL replaced by 'Unknown'."""
    return F.coalesce(clean_category(c), F.lit(UNKNOWN))


def clean_display_text(c: str | Column) -> Column:
    """Cleaned category with underscores shown as spaces."""
    return F.translate(clean_category(c), "_", " ")


def clean_numeric(c: str | Column) -> Column:
    """Number text to double: trims, drops every '_' and ',', NULL unless finite.

    Only digits, '.', signs and exponent marks may remain, so texts such as
    'inf', 'NaN' or '12d' are NULL; the cast rejects malformed arrangements
    of those characters. This accepts exactly ``NUMBER_PATTERN`` with two
    character deletions instead of a regex match per value.
    """
    s = F.translate(F.trim(_col(c)), "_,", "")
    v = s.try_cast("double")
    plain = F.translate(s, "0123456789.+-eE", "") == ""
    finite = F.abs(v) < F.lit(float("inf"))
    return F.when(plain & finite, v)


def to_int(c: Column) -> Column:
    """Double to integer, truncating toward zero; NULL when out of range."""
    return c.try_cast("int")


def null_outside(c: Column, low: float, high: float) -> Column:
    """Keeps values inside the inclusive range [low, high], else NULL."""
    return F.when(c.between(low, high), c)


def valid_ssn(c: str | Column) -> Column:
    """Cleaned text kept only when it has the ddd-dd-dddd form."""
    t = clean_category(c)
    return F.when(t.rlike(SSN_PATTERN), t)


def normalize_list_text(c: str | Column) -> Column:
    """Cleaned list text with every separator rewritten to ', '."""
    out = clean_category(c)
    for pattern in LIST_SEPARATORS:
        out = F.regexp_replace(out, pattern, ", ")
    return out


def list_item_count(c: str | Column) -> Column:
    """Items of a comma list after ' and ' becomes a comma; NULL counts 0."""
    c = _col(c)
    parts = F.split(F.regexp_replace(c, r"\s+and\s+", ","), ",")
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(parts)).cast("int")


def duration_months(c: str | Column) -> Column:
    """'10 Years and 9 Months' to 129; an absent part counts 0; NULL, and a span too long for an integer, is NULL."""

    def part(unit: str) -> Column:
        number = F.regexp_extract(_col(c), rf"(\d+)\s+{unit}s?", 1)
        return F.when(number == "", 0).otherwise(number.try_cast("bigint"))

    return F.try_add(F.try_multiply(part("Year"), F.lit(12)), part("Month")).try_cast("int")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Ratio that is NULL on a NULL side or a zero denominator."""
    return F.try_divide(_col(numerator), _col(denominator))
