"""Where stored tables live, and how they are written and read back.

Every stored table is a Parquet folder. A folder counts as complete only
when Spark's commit marker ``_SUCCESS`` is present, so a write that was
stopped midway is redone on the next run instead of being read half-done.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: the session's ``spark.checkpoint.dir``.

    A cluster must name a shared folder there. Only a local-mode session
    without the setting gets a fresh folder of its own (one per Spark
    application), which is also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="arrearscope-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/checkpoints")
    return _LOCAL_ROOTS[app]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same from every working directory."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def plain_path(spark: SparkSession, address: str) -> str:
    """A file's address, in which special characters are escaped, as a path."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(address)).toString()


def source_files(spark: SparkSession, path: str) -> dict[str, str]:
    """A table's files, each with its size and modification time; none where the table is missing."""
    fs, hpath = _fs_path(spark, path)
    files, folders = {}, [hpath] if fs.exists(hpath) else []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                files[status.getPath().toString()] = f"{status.getLen()}|{status.getModificationTime()}"
    return files


def source_state(spark: SparkSession, path: str) -> str:
    """A digest of a table's files: their paths, sizes and modification times.

    It changes whenever files are added, removed or rewritten. A missing
    table has a state of its own.
    """
    files = source_files(spark, path)
    return hashlib.sha1("\n".join(sorted(f"{name}|{state}" for name, state in files.items())).encode()).hexdigest()[:12]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of a folder's files and folders; none where it is missing."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a finished write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file (used for table schema sidecars)."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file that appears whole; fails where one is there already."""
    draft = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) or not fs.rename(_fs_path(spark, draft)[1], hpath):
        raise FileExistsError(f"{path} was written by another job")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """Deletes single files for good; only for files that the calling job has written itself."""
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        if not fs.delete(hpath, False):
            raise FileNotFoundError(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    if partition_by:
        # Rebalance on the partition values: adaptive execution merges small
        # partitions and splits skewed ones, so files stay few but no task
        # writes a whole hot partition alone.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrites a table and returns a fresh scan of it, cutting the lineage."""
    columns = df.columns
    schema = df.schema
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, schema=schema, columns=columns)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a header CSV folder; one file only on request."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
