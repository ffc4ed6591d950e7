"""Column expressions for the monthly time axis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """Trimmed 'YYYY-MM-DD' text to a date; anything else (or a bad day) is NULL.

    Ten characters with dashes at positions 5 and 8 leave only digits for the
    cast to check, so the shape test needs no regex per value.
    """
    t = F.trim(_col(c))
    shaped = (F.length(t) == 10) & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-")
    digits = F.translate(t, "0123456789", "") == "--"
    return F.when(shaped & digits, t.try_cast("date"))


def month_index(c: str | Column) -> Column:
    """Months since year 0, so that month gaps are plain differences."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def event_month(c: str | Column) -> Column:
    """First day of the month of a UTC event time text, NULL if unparseable.

    The month is read from the text itself, so the session time zone never
    shifts an event into a neighbouring month.
    """
    c = _col(c)
    valid = c.rlike(EVENT_TIME) & F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)).isNotNull()
    return F.when(valid, F.concat(F.substring(c, 1, 7), F.lit("-01")).try_cast("date"))


def month_label(c: str | Column) -> Column:
    """'Jan 2023' style label of a date."""
    return F.date_format(_col(c), "MMM yyyy")


def is_month_start(c: str | Column) -> Column:
    c = _col(c)
    return F.dayofmonth(c) == 1
