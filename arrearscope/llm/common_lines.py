"""Removes lines that many documents hold.

Only a short hash of each line goes to the task that owns its range of hashes.
Two Bloom filters there tell which hashes were seen once and which twice, in a
few bits each. What is not in the second is in one document only and needs no
further look. The suspected rest is confirmed by SHA-256 and counted exactly,
and its first occurrence is noted, before any line is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.shared import stored, text_bytes

#: A line goes if at least so many documents hold it.
DOCUMENTS = 10
#: Bytes of text in a block of documents, and bytes whose lines one pair of filters judges.
BLOCK_BYTES, RANGE_BYTES = 4 << 20, 64 << 20
#: Bits of a filter for each hash, and hashes added at a time.
FILTER_BITS, CHUNK = 16, 1 << 20


class BloomFilter:
    """A set of 64-bit hashes that never forgets one, but may know some it was never given."""

    def __init__(self, expected: int):
        self.bits = np.uint64(max(64, 1 << (expected * FILTER_BITS - 1).bit_length()) if expected else 64)
        self.words = np.zeros(int(self.bits) // 64, np.uint64)

    def places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The word and the bit of each hash, for two independent parts of it."""
        for part in (hashes, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)):
            place = part % self.bits
            yield place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))

    def add(self, hashes: np.ndarray) -> None:
        for word, bit in self.places(hashes):
            np.bitwise_or.at(self.words, word, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.words[word] & bit != 0 for word, bit in self.places(hashes)])


def keys_of(text: bytes | None) -> list[bytes]:
    """What each line is known by: without white space at its ends, A-Z in lower case."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def short_hash(key: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(key), "big", signed=True)


def hash_lines(docs: pa.Table) -> pa.Table:
    """The different lines of a block as hashes; those that several of its documents hold come twice."""
    once: set[bytes] = set()
    twice: set[bytes] = set()
    for text in docs["text"].to_pylist():
        keys = set(keys_of(text))
        twice |= keys & once
        once |= keys
    hashes = [short_hash(key) for keys in (once, twice) for key in keys if key]
    return pa.table({"block": pa.repeat(docs["block"][0], len(hashes)), "hash": pa.array(hashes, pa.int64())})


def suspect(lines: pa.Table) -> pa.Table:
    """The hashes of a range that seem to come more than once."""
    hashes = lines["hash"].to_numpy().view(np.uint64)
    once, twice = BloomFilter(len(hashes)), BloomFilter(len(hashes))
    for begin in range(0, len(hashes), CHUNK):
        distinct, count = np.unique(hashes[begin : begin + CHUNK], return_counts=True)
        twice.add(distinct[once.has(distinct) | (count > 1)])
        once.add(distinct)
    return lines.select(["block", "hash"]).filter(pa.array(twice.has(hashes)))


def confirm(docs: pa.Table, suspects: pa.Table) -> pa.Table:
    """How many documents of a block hold each suspected line, and where it comes first."""
    suspected, found = set(suspects["hash"].to_pylist()), {}
    docs = docs.sort_by("doc_id")
    for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
        own: dict[bytes, int] = {}
        for place, key in enumerate(keys_of(text)):
            own.setdefault(key, place)
        for key, place in own.items():
            if key in found:
                found[key][0] += 1
            elif key and short_hash(key) in suspected:
                found[key] = [1, doc_id, place]
    rows = [(short_hash(key), hashlib.sha256(key).digest(), *found[key]) for key in found]
    names, kinds = ["hash", "line", "documents", "doc_id", "place"], [pa.int64(), pa.binary(), pa.int64(), docs.schema.field("doc_id").type, pa.int32()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]
    return pa.table([pa.array(docs["block"].to_pylist()[:1] * len(rows), pa.int32()), *columns], ["block", *names])


def drop_lines(docs: pa.Table, common: pa.Table) -> pa.Table:
    """A block's texts without the common lines; where a line's first place is given, it stays there."""
    hashes = set(common["hash"].to_pylist())
    first = dict(zip(common["line"].to_pylist(), zip(common["doc_id"].to_pylist(), common["place"].to_pylist())))
    judged: dict[bytes, tuple | None] = {}
    rows = []
    for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
        kept = []
        for place, (line, key) in enumerate(zip((text or b"").split(b"\n"), keys_of(text))):
            if key not in judged:
                judged[key] = first.get(hashlib.sha256(key).digest()) if key and short_hash(key) in hashes else None
            if judged[key] is None or judged[key] == (doc_id, place):
                kept.append(line)
        rows.append((place + 1, place + 1 - len(kept), b"\n".join(kept)))
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 3, [pa.int64(), pa.int64(), pa.binary()])]
    return pa.table([docs["doc_id"], *columns], ["doc_id", "n_lines", "n_dropped", "kept"])


def remove_common_lines(docs: DataFrame, documents: int = DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Drops every line that at least so many documents hold.

    ``docs`` needs ``doc_id`` and ``text``. Lines end at line feeds; they are
    the same if they differ only in white space at their ends and in the case
    of A-Z. Blank lines always stay. With ``keep_first`` a line stays where it
    comes first: in the document with the smallest id, those without one last.
    Each row is a document, also where ids repeat.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_dropped`` and
    ``kept``, the other lines as bytes, joined by line feeds. A null text is one
    empty line. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = docs.schema["doc_id"].dataType.simpleString()
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)).cast("int")
    blocks = docs.select(block.alias("block"), "doc_id", text_bytes().alias("text")).groupBy("block")
    hashes = blocks.applyInArrow(hash_lines, "block int, hash long")
    ranges = hashes.withColumn("range", F.pmod("hash", F.lit(1 + size // RANGE_BYTES)))
    suspects = ranges.groupBy("range").applyInArrow(suspect, "block int, hash long")
    found = stored(blocks.cogroup(suspects.groupBy("block")).applyInArrow(confirm, f"block int, hash long, line binary, documents long, doc_id {kind}, place int"), "lines")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place")).alias("first")
    common = found.groupBy("line").agg(F.sum("documents").alias("documents"), first).where(F.col("documents") >= documents)
    place = F.col("first.place") if keep_first else F.lit(-1)
    dropped = found.select("block", "hash", "line").join(common, "line").select("block", "hash", "line", "first.doc_id", place.alias("place"))
    return blocks.cogroup(dropped.groupBy("block")).applyInArrow(drop_lines, f"doc_id {kind}, n_lines long, n_dropped long, kept binary")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents share."""
    kept = remove_common_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
