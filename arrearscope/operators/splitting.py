"""Label-stratified, hash-ordered development split and the out-of-time tail.

Ranking a whole stratum with one window would sort every loan of that
stratum in a single task. Instead the hash order is cut into buckets by
its top bits: rows are counted per (stratum, bucket), running totals over
that small table give each bucket's starting rank, and the exact rank is
finished by a window inside each bucket. The result equals the plain
window over the whole stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**12 buckets of the signed 64-bit hash, in hash order.
BUCKET_SHIFT = 52


def hash_order(loan_id: str = "loan_id"):
    """64-bit xxHash of the loan id (seed 42), read as a signed integer."""
    return F.xxhash64(F.col(loan_id))


def exact_ranks(df: DataFrame, strata: Sequence[str], order_hash: str, tiebreak: str) -> DataFrame:
    """Adds ``split_rank`` (1-based, by hash then tiebreak) and ``stratum_size``.

    ``order_hash`` must be a long column; its top bits form the buckets.
    """
    strata = list(strata)
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order_hash), BUCKET_SHIFT))
    sizes = bucketed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The offsets table holds at most 4096 rows per stratum.
    running = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = sizes.select(
        *strata,
        "_bucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("stratum_size"),
    )
    inner = Window.partitionBy(*strata, "_bucket").orderBy(order_hash, tiebreak)
    # NULL is a stratum of its own, so the join on strata must be NULL-safe.
    renamed = offsets.select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(strata)],
        F.col("_bucket").alias("_ob"),
        "_offset",
        "stratum_size",
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(strata)]
    cond.append(F.col("_bucket") == F.col("_ob"))
    ranked = bucketed.join(F.broadcast(renamed), cond, "inner").drop(*[f"_o{i}" for i in range(len(strata))], "_ob")
    ranked = ranked.withColumn("split_rank", F.col("_offset") + F.row_number().over(inner))
    return ranked.drop("_bucket", "_offset")


def stratified_split(
    loans: DataFrame,
    label: str = "label",
    development_year: int = 2023,
    oot_from_year: int = 2024,
    train_fraction: float = 0.8,
    validation_fraction: float = 0.9,
) -> DataFrame:
    """Assigns train / validation / test within each label stratum of the
    development year, and 'oot' to later years; earlier years get no row.

    ``loans`` needs loan_id, loan_start_date, snapshot_date and ``label``
    (NULL for unlabelled loans, which form their own stratum).
    """
    year = F.year(F.coalesce(F.col("loan_start_date"), F.col("snapshot_date")))
    base = loans.select("loan_id", year.alias("split_year"), F.col(label).alias("label"))
    dev = base.where(F.col("split_year") == development_year).withColumn("_h", hash_order())
    ranked = exact_ranks(dev, ["label"], "_h", "loan_id")
    position = (F.col("split_rank") - 1) / F.col("stratum_size")
    dev_split = ranked.select(
        "loan_id",
        "split_year",
        "label",
        F.when(position < train_fraction, "train")
        .when(position < validation_fraction, "validation")
        .otherwise("test")
        .alias("data_split"),
    )
    oot = base.where(F.col("split_year") >= oot_from_year).withColumn("data_split", F.lit("oot"))
    return dev_split.unionByName(oot)
