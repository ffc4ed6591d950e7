"""Near-copy detection with SimHash fingerprints and a covering code.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes
of its word shingles. Texts link when their fingerprints differ in few bits,
and linked texts form components.

Links are found at anchors instead of by comparing all pairs. Two fingerprints
that differ in at most three bits differ in at most one bit of their lower or
of their upper half. On the 31 low bits of a half, the codewords of the
Hamming code are the anchors: each value has one within one bit (the covering
radius), its home. A fingerprint is replicated to every anchor within radius
plus threshold, two bits, so that it meets each partner at the partner's home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arrearscope.llm.shared import slices, stored, text_bytes

HASH_SEED = 42
SHINGLE_WORDS = 3
#: Two halves of a fingerprint share at most three differing bits as one and two, or less.
MOST_BITS = 3


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> list[bytes]:
    """Runs of so many words, joined by spaces; a shorter text is one shingle, a blank one has none."""
    parts = text.lower().split()
    if len(parts) <= words:
        return [b" ".join(parts)] if parts else []
    return [b" ".join(run) for run in zip(*(parts[at:] for at in range(words)))]


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as a signed 64-bit integer."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` (long) of each text's lower-cased word shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                signs = []
                for text in part["text"]:
                    hashes = [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles(text.as_py(), words)]
                    signs.append(majority(np.array(hashes, np.uint64)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(signs, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(sign, f"doc_id {kind}, fingerprint long")


def flips_to_anchors(radius: int) -> list[list[int]]:
    """For each syndrome, the bit flips of up to ``radius`` positions that lead to a codeword.

    Position n (1 to 31) of the Hamming code is bit n - 1; the syndrome of a
    value is the exclusive or of its set positions.
    """
    flips: list[list[int]] = [[] for _ in range(32)]
    for size in range(radius + 1):
        for places in combinations(range(1, 32), size):
            syndrome = 0
            for place in places:
                syndrome ^= place
            flips[syndrome].append(sum(1 << (place - 1) for place in places))
    return flips


def anchors(half: Column, radius: int) -> Column:
    """Every codeword within ``radius`` bits of a 31-bit value, as an array."""
    checks = [sum(1 << (place - 1) for place in range(1, 32) if place >> bit & 1) for bit in range(5)]
    syndrome = F.lit(0)
    for bit, check in enumerate(checks):
        parity = F.bit_count(half.bitwiseAND(F.lit(check))).bitwiseAND(F.lit(1))
        syndrome = syndrome + parity * (1 << bit)
    table = F.array(*[F.array(*[F.lit(flip).cast("long") for flip in flips]) for flips in flips_to_anchors(radius)])
    return F.transform(F.element_at(table, syndrome + 1), lambda flip: half.bitwiseXOR(flip))


def fingerprint_links(signs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    low = F.col("fingerprint").bitwiseAND(F.lit(0x7FFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit(0x7FFFFFFF))

    def at_anchors(radius: int, name: str) -> DataFrame:
        # The sign of an anchor tells the halves apart: lower ones are 0 or more, upper ones negative.
        places = F.concat(anchors(low, radius), F.transform(anchors(high, radius), lambda anchor: -1 - anchor))
        return signs.select(F.col("fingerprint").alias(name), F.explode(places).alias("anchor"))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    met = at_anchors(1, "home").join(at_anchors(2, "guest").hint("merge"), "anchor").select(
        F.least("home", "guest").alias("a"), F.greatest("home", "guest").alias("b")
    )
    return met.where((F.col("a") < F.col("b")) & near).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Each round about
    halves the distances, and no node gathers its neighbours in one place.
    Merge joins keep the tables on the executors: compressed links look small
    enough to broadcast, and would pass through the driver in every round.
    """
    edges, before = stored(links.select("a", "b"), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least.hint("merge"), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups the texts of ``docs(doc_id, text)`` whose fingerprints chain together.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest ``doc_id`` that can be
    reached over links, its own included. Null, empty and blank texts have
    fingerprint zero and link like any other. Rows without a ``doc_id`` take
    part but never name a component; other columns are ignored.
    """
    signs = stored(fingerprints(docs, words), "fingerprints")
    distinct = signs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(distinct, most_bits))
    placed = distinct.join(roots.hint("merge"), distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    names = placed.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signs.join(names.hint("merge"), "fingerprint").select("doc_id", shown.alias("fingerprint"), "component_id")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-copy group of every document, by fingerprints of three-word shingles within three bits."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
