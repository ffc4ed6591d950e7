"""Order-independent content fingerprints of tables.

Each row is serialised to JSON (column names included, NULL fields left
out) and hashed twice with 64-bit xxHash under different salts. The sums of
the hashes, taken as exact decimals, and the row count do not depend on row
order or partitioning, count repeated rows by multiplicity, and change with
any added, removed or altered row except with negligible probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def content_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, row_count, content_hash (hex SHA-256 of the sums)."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    h1 = F.xxhash64(row).cast("decimal(38,0)")
    h2 = F.xxhash64(F.concat(row, F.lit("|salt"))).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("_s1"), F.sum(h2).alias("_s2"))
    digest = F.sha2(F.concat_ws(":", F.col("row_count").cast("string"), F.coalesce(F.col("_s1").cast("string"), F.lit("0")), F.coalesce(F.col("_s2").cast("string"), F.lit("0"))), 256)
    return agg.select(F.lit(name).alias("table_name"), "row_count", digest.alias("content_hash"))


def combine_fingerprints(parts: DataFrame) -> DataFrame:
    """Adds an 'all' row: summed row counts and a hash over the tables' hashes in name order."""
    combined = parts.agg(
        F.sum("row_count").alias("row_count"),
        F.sha2(F.concat_ws(",", F.array_sort(F.collect_list(F.concat_ws("=", "table_name", "content_hash")))), 256).alias("content_hash"),
    ).select(F.lit("all").alias("table_name"), "row_count", "content_hash")
    return parts.unionByName(combined)
