"""Packs documents into fixed-length token sequences, neighbours in content together.

Each text becomes a vector of hashed byte trigrams, which a fixed random
projection brings down to three dimensions. The Hilbert curve through that
space gives every document a place on a line on which close documents tend to
stay close. Spark range-sorts the documents by that place, and each partition
writes its tokens one after another into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.byte_pairs import Encoder, default_tokenizer
from arrearscope.llm.shared import joined_bytes, slices, text_bytes

SEQUENCE_TOKENS = 1024
#: The id that ends every document.
END_ID = 0
FEATURES = 256
DIMENSIONS = 3
CURVE_BITS = 20
#: Bytes of text that one partition packs.
PARTITION_BYTES = 16 << 20


def hashed_vectors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of hashed byte trigrams of each text, scaled to length one; short texts give zeros."""
    vectors = np.zeros((len(bounds) - 1, FEATURES))
    if len(data) > 2:
        hashed = data[:-2] * np.uint8(101) + data[1:-1] * np.uint8(57) + data[2:] * np.uint8(13)
        hashed ^= hashed >> np.uint8(4)
        for row, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if end - begin > 2:
                vectors[row] = np.bincount(hashed[begin : end - 2], minlength=FEATURES)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def projection() -> np.ndarray:
    """Three fixed random directions at right angles, each blind to the direction all texts share."""
    directions = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))
    return np.linalg.qr(directions - directions.mean(axis=0))[0]


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each cell of a grid with ``2 ** bits`` cells a side.

    Works from the largest cube to the smallest: in each, the lower bits of
    the coordinates are turned the way the curve runs there. Gray decoding and
    interleaving the bits then give the distance along the curve.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        side, lower = 1 << bit, (1 << bit) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] & side) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & lower)
            axes[axis] = axes[axis] ^ swap
            axes[0] = axes[0] ^ np.where(upper, lower, swap)
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    places = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | ((axis ^ turn) >> bit & 1)
    return places


def curve_places(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each text lies on the curve."""
    spots = hashed_vectors(data, bounds) @ projection()
    cells = np.clip((spots + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_places(cells, CURVE_BITS)


def along_the_curve(docs: DataFrame, partitions: int) -> DataFrame:
    """``docs(doc_id, text)`` in curve order over so many partitions; equal texts are neighbours."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [curve_places(*joined_bytes(part["text"])) for part in slices(batch, "text")]
            if places:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(places))], [*batch.schema.names, "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = docs.select("doc_id", text_bytes().alias("text")).mapInArrow(place, f"doc_id {kind}, text binary, place long")
    return placed.repartitionByRange(partitions, "place", "doc_id").sortWithinPartitions("place", "doc_id", "text")


def cut(position: int, total: int, size: int) -> tuple[int, int]:
    """Begin and end of the sequence that holds a position of a stream of ``total`` tokens.

    Full sequences come first; what remains at the end is cut at powers of
    two, largest first, so that no sequence needs padding.
    """
    full = total // size * size
    if position < full:
        begin = position // size * size
        return begin, begin + size
    begin, left = full, total - full
    while True:
        part = 1 << (left.bit_length() - 1)
        if position < begin + part:
            return begin, begin + part
        begin, left = begin + part, left - part


def pack(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all tokens of ``docs(doc_id, text)`` into sequences of at most ``size`` tokens.

    A document's tokens are its ids and one end id; it is cut wherever a
    sequence ends. Returns one row per piece: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text has only its end id. Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    tokenizer_file = tokenizer_file or default_tokenizer()
    text_size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_id = Encoder(tokenizer_file), TaskContext.get().partitionId() << 40
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        held: list[tuple] = []  # documents, or ends of documents, of the sequence that is not full yet
        number = 0

        def pieces(final: bool) -> Iterator[tuple]:
            """The pieces of all full sequences; at the end of the partition, of the rest too."""
            nonlocal held, number
            total = sum(len(ids) for _, _, _, ids in held)
            position, rest, last = 0, [], -1
            for doc_id, start, tokens, ids in held:
                at = 0
                while at < len(ids):
                    begin, end = cut(position, total, size)
                    if end - begin < size and not final:
                        rest.append((doc_id, start + at, tokens, ids[at:]))
                        break
                    number += begin != last and last >= 0
                    last = begin
                    stop = min(len(ids), at + end - position)
                    yield doc_id, start + at, stop - at, ids[at:stop].tobytes(), tokens, first_id + number, position - begin
                    position, at = position + stop - at, stop
            number += last >= 0
            held = rest

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            kinds[0] = batch.schema.field("doc_id").type
            for part in slices(batch, "text"):
                texts = [str(text, "utf-8") for text in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts)):
                    held.append((doc_id, 0, len(ids) + 1, np.append(ids, np.uint32(END_ID))))
                if rows := list(pieces(final=False)):
                    yield table(rows)
        if rows := list(pieces(final=True)):
            yield table(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return along_the_curve(docs, 1 + text_size // PARTITION_BYTES).mapInArrow(
        write,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def checked_pieces(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum (CRC-32) in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, packed into sequences of 1024 tokens."""
    return checked_pieces(pack(spark.read.parquet(f"{source_dir}/documents.parquet")))
