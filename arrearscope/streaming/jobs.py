"""Streaming versions of the monthly behaviour means and the label store.

Both read raw rows as a file stream in any order and batching, keep exact
running aggregates in Spark's state store, and write updated keys to a
changelog. After all rows have arrived the current view equals the batch
job over the whole table; a restart resumes from the checkpoint without
counting any row twice.

Neither stream uses a watermark: late rows are never dropped, so state is
kept per key for the life of the stream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.operators import cleaning
from arrearscope.operators.features import arrears
from arrearscope.plans import schema as S
from arrearscope.plans.mart import LoanMart
from arrearscope.sources import source_files, text_schema
from arrearscope.sources.storage import read_text_file, write_text_file
from arrearscope.streaming.changelog import batch_writer, current_view, run_available

MONTHLY_SCHEMA = "Customer_ID string, snapshot_date date, event_count long, " + ", ".join(f"{s} double" for s in S.SIGNALS)
LABEL_SCHEMA = (
    "loan_id string, Customer_ID string, snapshot_date date, label_observation_date date, label int, label_def string"
)


def _raw_stream(spark: SparkSession, path: str, columns: list[str], files_per_batch: int | None) -> DataFrame:
    """Raw rows as they arrive; a batch takes all files there are unless their number is limited."""
    reader = spark.readStream.schema(text_schema(columns))
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def table_glob(source_dir: str, name: str) -> str:
    """A path pattern matching only ``<name>.parquet`` (a file or a folder of parts).

    The file stream source watches folders; the one-alternative glob keeps it
    on this table when several tables share a folder.
    """
    return f"{source_dir}/{{{name}.parquet}}"


def _stream_home(m: LoanMart, name: str, source: str) -> tuple[str, str]:
    """Where a stream keeps its progress and its changes.

    A stream cannot take back rows. When files that it has read are gone or
    rewritten it starts anew in a folder of its own.
    """
    base = f"{m.home}/streams/{name}"
    known = json.loads(read_text_file(m.spark, f"{base}/files.json") or '{"run": 0, "files": {}}')
    files = source_files(m.spark, m.source_path(source))
    run = known["run"] + any(files.get(path) != state for path, state in known["files"].items())
    write_text_file(m.spark, f"{base}/files.json", json.dumps({"run": run, "files": files}))
    return f"{base}/{run}/checkpoint", f"{base}/{run}/changes"


def clickstream_monthly_stream_from(events: DataFrame, changes: str, checkpoint: str) -> None:
    """Runs the running per-customer monthly means over a raw event stream."""
    typed = cleaning.clean_clickstream(events, S.SIGNALS)
    aggs = [F.count(F.lit(1)).alias("event_count")]
    for s in S.SIGNALS:
        aggs += [F.sum(s).alias(f"{s}__sum"), F.count(s).alias(f"{s}__n")]
    running = typed.groupBy("Customer_ID", "snapshot_date").agg(*aggs)

    def shape(batch: DataFrame) -> DataFrame:
        means = [F.when(F.col(f"{s}__n") > 0, F.col(f"{s}__sum") / F.col(f"{s}__n")).alias(s) for s in S.SIGNALS]
        return batch.select("Customer_ID", "snapshot_date", "event_count", *means)

    builder = running.writeStream.outputMode("update").foreachBatch(batch_writer(changes, shape))
    run_available(builder, checkpoint)


def clickstream_monthly_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-customer monthly signal means maintained as clickstream rows stream in."""
    m = LoanMart(spark, source_dir)
    columns = m.source("clickstream").columns
    checkpoint, changes = _stream_home(m, "clickstream_monthly", "clickstream")
    events = _raw_stream(spark, table_glob(m.source_dir, "clickstream"), columns, files_per_batch)
    clickstream_monthly_stream_from(events, changes, checkpoint)
    cols = ["Customer_ID", "snapshot_date", "event_count", *S.SIGNALS]
    return current_view(spark, changes, ["Customer_ID", "snapshot_date"], cols, MONTHLY_SCHEMA)


def _ordered(cols: list[str]) -> list[Column]:
    """Struct fields ordering rows by ``cols`` ascending with NULL last."""
    out = []
    for i, c in enumerate(cols):
        out += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(c)]
    return out


def label_store_stream_from(rows: DataFrame, changes: str, checkpoint: str, end_date: str = S.DEFAULT_APPLICATION_END) -> None:
    """Runs the incremental label store over a raw ledger stream.

    Per loan the state keeps the application row (earliest instalment-0
    month in range) and the earliest instalment-6 row, both as running
    minima, so a later-arriving row that changes either revises the label.
    """
    typed = cleaning.type_loans(rows, S.LOAN_AMOUNTS)
    is_app = (F.col("installment_num") == 0) & (F.col("snapshot_date") <= F.lit(end_date).cast("date"))
    is_obs = F.col("installment_num") == S.LABEL_MOB
    app = F.struct(F.col("snapshot_date").alias("snapshot_date"), *_ordered(["Customer_ID", "loan_start_date", "tenure", "loan_amt"]))
    obs = F.struct(
        F.col("snapshot_date").alias("snapshot_date"),
        *_ordered(["Customer_ID", "loan_start_date", "tenure", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]),
    )
    state = typed.groupBy("loan_id").agg(
        F.min(F.when(is_app, app)).alias("app"),
        F.min(F.when(is_obs, obs)).alias("obs"),
    )

    def shape(batch: DataFrame) -> DataFrame:
        done = batch.where(F.col("app").isNotNull() & F.col("obs").isNotNull())
        snap = F.col("obs.snapshot_date")
        dpd = arrears(F.col("obs.due_amt"), F.col("obs.overdue_amt"), snap).dpd
        return done.select(
            "loan_id",
            F.col("app.Customer_ID").alias("Customer_ID"),
            F.col("app.snapshot_date").alias("snapshot_date"),
            snap.alias("label_observation_date"),
            (dpd >= S.LABEL_DPD).cast("int").alias("label"),
            F.lit(S.LABEL_DEF).alias("label_def"),
        )

    builder = state.writeStream.outputMode("update").foreachBatch(batch_writer(changes, shape))
    run_available(builder, checkpoint)


def label_store_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Default labels emitted incrementally as ledger rows arrive, upserted by loan."""
    m = LoanMart(spark, source_dir)
    columns = m.source("lms").columns
    checkpoint, changes = _stream_home(m, "label_store", "lms")
    rows = _raw_stream(spark, table_glob(m.source_dir, "lms"), columns, files_per_batch)
    label_store_stream_from(rows, changes, checkpoint)
    cols = ["loan_id", "Customer_ID", "snapshot_date", "label_observation_date", "label", "label_def"]
    return current_view(spark, changes, ["loan_id"], cols, LABEL_SCHEMA)
