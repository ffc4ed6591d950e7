"""Removes passages that an earlier document already holds.

A passage repeats when a string of a given length also starts in a document
with a smaller id. Comparing all positions would move many times the corpus,
so positions are told apart in two steps.

1. Every window of that length is filed under its anchor: the smallest hash
   among the short strings inside it. Equal windows have equal anchors, and
   neighbouring windows mostly share one, so anchors are few. Those that occur
   in one document only are settled.
2. The text around the other anchors goes to the anchor's partition, one batch
   of documents after another. There each new batch gets a suffix array, which
   is merge-scanned against the arrays of earlier batches. These form a
   logarithmic family of levels: whenever two are about equal in size, they
   merge. Suffixes are ordered by a fingerprint of their first bytes, as many
   as a match needs, so that suffixes with a common start are neighbours.

Batches are ranges of document ids, so whatever an older level holds comes
from an earlier document. A window counts as known when its anchor's partition
and a 64-bit fingerprint agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arrearscope.llm.shared import joined_bytes, text_bytes

PASSAGE_BYTES = 50
#: Text of one batch of documents, which one task holds at a time.
BATCH_BYTES = 8 << 20
#: Positions hashed at a time, so that the work arrays fit a core's cache.
CHUNK = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit polynomial hash of every run of ``length`` bytes, from hashes of runs of 1, 2, 4, ... bytes."""
    power, size, shift = data.astype(np.uint64) + np.uint64(1), 1, int(BASE)
    total, covered = None, 0
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                count = len(data) - covered - size + 1
                total = total[:count] * np.uint64(shift) + power[covered : covered + count]
            covered += size
        if covered == length:
            return total
        power = power[:-size] * np.uint64(shift) + power[size:]
        size, shift = size * 2, shift * shift % 2**64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, window count and anchor of each run of neighbouring windows with one anchor, none across texts."""
    part = length // 2 + 1
    begins, counts, anchors = [], [], []
    # The last begin of a whole window in the text that holds each position.
    inside = np.repeat(bounds[1:], np.diff(bounds)) - length
    for at in range(0, len(data) - length + 1, CHUNK):
        piece = data[at : at + CHUNK + length - 1]
        least = smallest(mixed(fingerprints(piece, part)), length - part + 1)
        valid = np.arange(at, at + len(least)) <= inside[at : at + len(least)]
        turns = np.flatnonzero((least[1:] != least[:-1]) | (valid[1:] != valid[:-1])) + 1
        starts = np.concatenate([[0], turns])
        sizes = np.diff(starts, append=len(least))
        kept = valid[starts]
        begins.append(starts[kept] + at)
        counts.append(sizes[kept])
        anchors.append(mixed(least[starts[kept]]))
    if not begins:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    return np.concatenate(begins), np.concatenate(counts), np.concatenate(anchors)


def shelf(anchors: np.ndarray, shelves: int) -> np.ndarray:
    """The partition of each anchor, by its upper bits."""
    return ((anchors >> np.uint64(32)) * np.uint64(shelves) >> np.uint64(32)).astype(np.int64)


def by_shelf(shelves: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array and where it stands."""
    starts = np.flatnonzero(np.diff(shelves, prepend=-1))
    for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), len(shelves)]):
        yield int(shelves[begin]), slice(begin, end)


class Batch:
    """A batch of documents, in order of their ids, and the windows around anchors that others share."""

    def __init__(self, docs: pa.Table, length: int):
        self.docs = docs.sort_by([("doc_id", "ascending")]).combine_chunks()
        self.length = length
        self.data, self.bounds = joined_bytes(self.docs["text"].combine_chunks())
        ids = self.docs["doc_id"].fill_null(2**63 - 1).to_numpy()
        self.rank = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)
        self.begins, self.counts, self.anchors = anchored_runs(self.data, self.bounds, length)

    def ranks(self, begins: np.ndarray) -> np.ndarray:
        """The order of the documents that hold these positions; rows with one id are one document."""
        return self.rank[np.searchsorted(self.bounds, begins, side="right") - 1]

    def passages(self, shared: np.ndarray, shelves: int) -> tuple[list, dict[bytes, tuple]]:
        """Runs around shared anchors, and the first occurrence of each distinct text among them.

        An anchor is shared if other batches hold it (``shared``, sorted) or
        several documents of this one. The runs are (begin, windows, rank,
        text); each distinct text maps to its shelf and first rank, in the
        order of the documents.
        """
        order = np.argsort(self.anchors, kind="stable")
        anchors, ranks = self.anchors[order], self.ranks(self.begins)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else order
        ends = starts + np.diff(starts, append=len(anchors))
        groups = anchors[starts]
        held = groups & np.uint64(0xFFFFFFFF) | shelf(groups, shelves).astype(np.uint64) << np.uint64(32)
        at = np.minimum(np.searchsorted(shared, held), max(len(shared) - 1, 0))
        wanted = shared[at] == held if len(shared) else np.zeros(len(held), bool)
        wanted |= ranks[order[starts]] != ranks[order[ends - 1]]
        chosen = np.sort(order[np.repeat(wanted, ends - starts)])
        text, extra = self.data.tobytes(), self.length - 1
        runs, first = [], {}
        places = shelf(self.anchors[chosen], shelves).tolist()
        for begin, count, rank, place in zip(self.begins[chosen].tolist(), self.counts[chosen].tolist(), ranks[chosen].tolist(), places):
            passage = text[begin : begin + count + extra]
            runs.append((begin, count, rank, passage))
            first.setdefault(passage, (place, rank))
        return runs, first


def on_shelves(first: dict[bytes, tuple]) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """The distinct passages of each shelf and their ranks."""
    filed: dict[int, tuple[list, list]] = {}
    for passage, (place, rank) in first.items():
        passages, ranks = filed.setdefault(place, ([], []))
        passages.append(passage)
        ranks.append(rank)
    for place in sorted(filed):
        yield place, *filed[place]


class Levels:
    """A family of sorted arrays of known suffixes whose sizes grow geometrically."""

    def __init__(self):
        self.arrays: list[np.ndarray] = []

    def known(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of these sorted suffixes some level holds."""
        found = np.zeros(len(suffixes), bool)
        for level in self.arrays:
            found |= level[np.minimum(np.searchsorted(level, suffixes), len(level) - 1)] == suffixes
        return found

    def add(self, suffixes: np.ndarray) -> None:
        """Adds a sorted array as the newest level; levels of about equal size merge."""
        if len(suffixes):
            self.arrays.append(suffixes)
        while len(self.arrays) > 1 and len(self.arrays[-2]) < 2 * len(self.arrays[-1]):
            newest = self.arrays.pop()
            self.arrays[-1] = np.sort(np.concatenate([self.arrays[-1], newest]), kind="stable")


def repeated_windows(passages: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, levels: Levels, length: int) -> np.ndarray:
    """Which windows of a batch's passages an earlier document holds; then files them with the levels."""
    counts = sizes - length + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    suffixes = fingerprints(passages, length)[starts]
    order = np.argsort(suffixes, kind="stable")
    suffixes, owners = suffixes[order], np.repeat(ranks, counts)[order]
    begins = np.flatnonzero(np.concatenate([[True], suffixes[1:] != suffixes[:-1]]))
    distinct, times = suffixes[begins], np.diff(begins, append=len(suffixes))
    known = levels.known(distinct)
    repeated = np.zeros(len(order), bool)
    repeated[order] = np.repeat(known, times) | (owners > np.repeat(owners[begins], times))
    levels.add(distinct[~known])
    return repeated


#: Tables that travel between batches and shelves: anchors, passages, and which of their windows repeat.
ANCHORS = pa.schema([("shelf", pa.int32()), ("batch", pa.int32()), ("anchors", pa.binary())])
PASSAGES = pa.schema([("shelf", pa.int32()), ("batch", pa.int32()), ("texts", pa.binary()), ("sizes", pa.binary()), ("ranks", pa.binary())])
VERDICTS = pa.schema([("shelf", pa.int32()), ("batch", pa.int32()), ("repeated", pa.binary())])


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def file_anchors(number: int, batch: Batch, shelves: int) -> pa.Table:
    """A batch's anchors, for each shelf their lower 32 bits."""
    anchors = np.unique(batch.anchors)
    return table([(place, number, anchors[at].astype(np.uint32).tobytes()) for place, at in by_shelf(shelf(anchors, shelves))], ANCHORS)


def share_anchors(filed: pa.Table) -> pa.Table:
    """Of each batch's anchors on one shelf, those that other batches hold too."""
    held = [np.frombuffer(anchors, np.uint32) for anchors in filed["anchors"].to_pylist()]
    held = [np.unique(anchors) for anchors in held]
    anchors, batches = np.unique(np.concatenate(held), return_counts=True)
    shared = [own[batches[np.searchsorted(anchors, own)] > 1].tobytes() for own in held]
    return filed.select(["shelf", "batch"]).append_column("anchors", pa.array(shared, pa.binary()))


def known_elsewhere(answers: pa.Table) -> np.ndarray:
    """A batch's anchors that other batches hold, with their shelves, sorted."""
    held = [
        np.frombuffer(anchors, np.uint32).astype(np.uint64) | np.uint64(place << 32)
        for place, anchors in zip(answers["shelf"].to_pylist(), answers["anchors"].to_pylist())
        if anchors
    ]
    return np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)


def file_passages(number: int, batch: Batch, shared: np.ndarray, shelves: int) -> pa.Table:
    """The distinct texts around a batch's shared anchors, for each shelf in the order of the documents."""
    rows = []
    for place, texts, ranks in on_shelves(batch.passages(shared, shelves)[1]):
        sizes = np.fromiter(map(len, texts), np.int32, len(texts))
        rows.append((place, number, b"".join(texts), sizes.tobytes(), np.array(ranks, np.int32).tobytes()))
    return table(rows, PASSAGES)


def scan_levels(filed: pa.Table, length: int) -> pa.Table:
    """Takes one shelf's batches in order; says which windows earlier documents hold."""
    levels, rows = Levels(), []
    for row in filed.sort_by([("batch", "ascending")]).to_pylist():
        texts, sizes = np.frombuffer(row["texts"], np.uint8), np.frombuffer(row["sizes"], np.int32).astype(np.int64)
        repeated = repeated_windows(texts, sizes, np.frombuffer(row["ranks"], np.int32), levels, length)
        rows.append((row["shelf"], row["batch"], np.packbits(repeated).tobytes()))
    return table(rows, VERDICTS)


def with_split_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Marks all bytes of each UTF-8 character of which some are removed."""
    inner = (data[1:] & 0xC0) == 0x80  # the byte belongs to the same character as the one before it
    for _ in range(3):  # a character has at most four bytes
        removed[1:] |= removed[:-1] & inner
        removed[:-1] |= removed[1:] & inner
    return removed


def cut_batch(batch: Batch, answers: pa.Table, shelves: int, whole_characters: bool) -> pa.Table:
    """The batch's documents without what earlier documents hold."""
    runs, first = batch.passages(known_elsewhere(answers), shelves)
    verdicts = {place: bits for place, bits in zip(answers["shelf"].to_pylist(), answers["repeated"].to_pylist()) if bits}
    repeated_in = {}
    for place, texts, _ in on_shelves(first):
        repeated, at = np.unpackbits(np.frombuffer(verdicts[place], np.uint8)), 0
        for text in texts:
            count = len(text) - batch.length + 1
            repeated_in[text] = repeated[at : at + count]
            at += count
    hits = np.zeros(len(batch.data) + batch.length, np.int32)
    for begin, count, rank, text in runs:
        hits[begin + batch.length : begin + batch.length + count] = 1 if rank > first[text][1] else repeated_in[text]
    hits = np.cumsum(hits, dtype=np.int32)
    removed = hits[batch.length :] > hits[: -batch.length]
    if whole_characters:
        removed = with_split_characters(batch.data, removed)
    sizes = np.diff(batch.bounds)
    before = np.concatenate([[0], np.cumsum(removed)])
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    inner = batch.bounds[:-1][(sizes > 0)]
    begins[inner] = removed[inner]
    spans = np.concatenate([[0], np.cumsum(begins)])
    n_removed = np.diff(before[batch.bounds])
    kept = np.concatenate([[0], np.cumsum(sizes - n_removed)])
    left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(batch.data[~removed])])
    return pa.table({
        "doc_id": batch.docs["doc_id"],
        "n_bytes": pa.array(sizes),
        "n_removed": pa.array(n_removed),
        "n_spans": pa.array(np.diff(spans[batch.bounds])),
        "kept": left.cast(pa.binary()),
    })


def in_batches(docs: DataFrame, batches: int) -> DataFrame:
    """``batch``, ``doc_id`` and ``text`` as bytes, batches being ranges of ids with about equally many rows."""
    steps = [n / batches for n in range(1, batches)] or [0.5]
    edges = docs.agg(F.percentile_approx("doc_id", steps, 100 * (100 + batches))).first()[0] or [0]
    splits = [-np.inf, *sorted({float(edge) for edge in edges}), np.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="batch", handleInvalid="keep")
    placed = bucketizer.transform(docs.select("doc_id", F.col("doc_id").cast("double").alias("place"), text_bytes().alias("text")))
    return placed.select(F.col("batch").cast("int").alias("batch"), "doc_id", "text")


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, batch_bytes: int = BATCH_BYTES, whole_characters: bool = False) -> DataFrame:
    """Cuts from every text each byte of a passage that an earlier document holds.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, which is treated
    as UTF-8 bytes. A byte goes if it lies in a string of ``length`` bytes that
    also starts in a document with a smaller id; all strings are judged on the
    input. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept``, the
    remaining bytes. A null text counts as empty. Rows with one id are one
    document, rows without an id come after all others; other columns are
    ignored. With ``whole_characters`` the rest of a character that a cut would
    split goes too, so that ``kept`` is text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves = 1 + size // batch_bytes
    batches = in_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shelves).groupBy("batch")

    def anchors_of(key: tuple, docs: pa.Table) -> pa.Table:
        return file_anchors(key[0].as_py(), Batch(docs, length), shelves)

    def passages_of(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        return file_passages(key[0].as_py(), Batch(docs, length), known_elsewhere(answers), shelves)

    def scan(filed: pa.Table) -> pa.Table:
        return scan_levels(filed, length)

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        return cut_batch(Batch(docs, length), answers, shelves, whole_characters)

    anchors = batches.applyInArrow(anchors_of, from_arrow_schema(ANCHORS))
    shared = anchors.groupBy("shelf").applyInArrow(share_anchors, from_arrow_schema(ANCHORS))
    passages = batches.cogroup(shared.groupBy("batch")).applyInArrow(passages_of, from_arrow_schema(PASSAGES))
    verdicts = passages.groupBy("shelf").applyInArrow(scan, from_arrow_schema(VERDICTS))
    answers = shared.unionByName(verdicts, allowMissingColumns=True)
    return batches.cogroup(answers.groupBy("batch")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier documents hold."""
    cut = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
