"""Readers and writers: raw text sources, stored Parquet tables, CSV export."""
from arrearscope.sources.raw import (
    MissingColumnsError,
    as_text,
    check_required_columns,
    land,
    landed_month_counts,
    read_csv_text,
    read_parquet_text,
    text_schema,
)
from arrearscope.sources.storage import (
    export_csv,
    is_complete,
    materialize,
    path_exists,
    qualified,
    read_table,
    source_files,
    source_state,
    storage_root,
    write_table,
)

__all__ = [
    "MissingColumnsError",
    "as_text",
    "check_required_columns",
    "export_csv",
    "is_complete",
    "land",
    "landed_month_counts",
    "materialize",
    "path_exists",
    "qualified",
    "read_csv_text",
    "read_parquet_text",
    "read_table",
    "source_files",
    "source_state",
    "storage_root",
    "text_schema",
    "write_table",
]
