"""Prepares a corpus of documents for training: from raw texts to packed token sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that
go on, with the columns ``doc_id``, ``text``, ``lang``, ``source``,
``n_chars`` and ``row_id``; the last one returns the pieces of token sequences.
The first stage gives every row its ``row_id``, by which later ones tell rows
apart: ids of documents may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.language import UNDETERMINED, fit_languages, label_languages
from arrearscope.llm.near_copies import near_copies
from arrearscope.llm.packing import pack
from arrearscope.llm.private_data import mask_private_data
from arrearscope.llm.repeats import remove_repeats
from arrearscope.llm.shared import stored


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Numbers the rows in the order of ``doc_id``, those without one last; rows with the same id keep their order."""
    order = [F.col("doc_id").asc_nulls_last(), F.col("row_id")]
    placed = docs.withColumn("row_id", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumn("row_id", F.monotonically_increasing_id())


def by_row(docs: DataFrame) -> DataFrame:
    """The texts under their ``row_id`` in place of the document's id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def label_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sets ``lang`` to the language that the text is in; texts in none (null, or without a letter) go.

    Where no text has a label to learn from, ``lang`` stays as it is.
    """
    model, docs = fit_languages(docs), with_row_ids(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    labelled = label_languages(rows, model).where(F.col("lang_pred") != UNDETERMINED)
    return labelled.select("doc_id.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    first = near_copies(by_row(docs)).where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(first.hint("merge"), "row_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that earlier documents hold; documents of which nothing is left go.

    A cut can split a character; what remains of it goes too.
    """
    cut = remove_repeats(by_row(docs), whole_characters=True).where("n_removed < n_bytes")
    text = cut.select(F.col("doc_id").alias("row_id"), F.col("kept").cast("string").alias("text"))
    return docs.drop("text").join(text, "row_id").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    masked = mask_private_data(docs.withColumnsRenamed({"doc_id": "given_id", "row_id": "doc_id"})).withColumnsRenamed({"doc_id": "row_id", "given_id": "doc_id"})
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs all documents into token sequences, neighbours in content together."""
    pieces = pack(docs.select(F.struct("doc_id", "row_id").alias("doc_id"), "text"))
    return pieces.select("doc_id.doc_id", *pieces.columns[1:], "doc_id.row_id")


STAGES = [
    ("language", label_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each is stored before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
