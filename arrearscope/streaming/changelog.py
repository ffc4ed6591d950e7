"""A keyed changelog sink for streaming aggregations.

Each micro-batch's updated rows are written into their own ``batch_id``
partition with dynamic overwrite, so a batch replayed after a failure
replaces its own partition instead of adding rows. The current table is the
latest version of each key across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.sources import path_exists


def batch_writer(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch into its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape is not None else batch
        (
            out.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def current_view(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], schema: str) -> DataFrame:
    """Latest row per key over all written batches."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    rest = [c for c in columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*columns)


def run_available(query_builder, checkpoint: str) -> None:
    """Runs a streaming query over everything available now, then stops.

    Progress lives in ``checkpoint``; a rerun after a stop resumes from it.
    """
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
