"""Raw monthly sources: read as text, check the required columns, land them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arrearscope.sources.storage import read_table, write_table


class MissingColumnsError(ValueError):
    """A source lacks columns that the jobs require."""


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def as_text(df: DataFrame) -> DataFrame:
    """Every column as nullable text, in the source's order."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def check_required_columns(df: DataFrame, required: Sequence[str], source: str) -> DataFrame:
    """Fails naming every missing required column; extra columns are kept."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def read_csv_text(spark: SparkSession, path: str | list[str], required: Sequence[str], source: str) -> DataFrame:
    """Header CSV, a table or some of its files, read with every column as text and no type inference.

    Cells may be quoted, with inner quotes doubled, and may then hold line
    breaks. Empty cells are NULL; all others keep every character.
    """
    reader = spark.read.options(header=True, quote='"', escape='"', multiLine=True, inferSchema=False)
    columns = check_required_columns(reader.csv(path), required, source).columns
    return reader.schema(text_schema(columns)).csv(path)


def read_parquet_text(spark: SparkSession, path: str | list[str], required: Sequence[str], source: str) -> DataFrame:
    """Parquet export, a table or some of its files, read as text columns after the required-column check."""
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    check_required_columns(df, required, source)
    return as_text(df)


def land(df: DataFrame, path: str, partition_col: str = "snapshot_date") -> DataFrame:
    """Writes a source unchanged, partitioned by its raw month text.

    Earlier output at ``path`` is replaced. Returns a scan of the landed
    table with the source's column order. Empty and NULL month texts land in
    the same default partition and read back as NULL.
    """
    columns = df.columns
    write_table(df, path, partition_by=[partition_col])
    return read_table(df.sparkSession, path, schema=text_schema(columns), columns=columns)


def landed_month_counts(landed: DataFrame, source: str, partition_col: str = "snapshot_date") -> DataFrame:
    """Rows landed per raw month text of one source."""
    month = F.when(F.col(partition_col) != "", F.col(partition_col))
    return (
        landed.groupBy(month.alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(source).alias("source"), "snapshot_date", "row_count")
    )
