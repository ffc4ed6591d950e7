"""Per-value column expressions built from Spark's built-in functions."""

from arrearscope.functions.dates import event_month, iso_date, month_index, month_label
from arrearscope.functions.text import (
    PLACEHOLDERS,
    UNKNOWN,
    clean_category,
    clean_display_text,
    clean_numeric,
    duration_months,
    fill_unknown,
    list_item_count,
    normalize_list_text,
    null_outside,
    safe_ratio,
    to_int,
    valid_ssn,
)

__all__ = [
    "PLACEHOLDERS",
    "UNKNOWN",
    "clean_category",
    "clean_display_text",
    "clean_numeric",
    "duration_months",
    "event_month",
    "fill_unknown",
    "iso_date",
    "list_item_count",
    "month_index",
    "month_label",
    "normalize_list_text",
    "null_outside",
    "safe_ratio",
    "to_int",
    "valid_ssn",
]
