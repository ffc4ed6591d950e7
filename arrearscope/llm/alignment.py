"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut each text; where a token of each ends at the same byte the
two are linked. How often a pair of ids is linked in the whole corpus tells how
well they match. Each run of documents leaves its pairs as compressed records,
sorted by the second tokenizer's id and dealt to partitions by it. Merging the
runs of a partition counts each pair; all pairs of one second id pass together,
which gives their highest count, and the counts return to the runs and from
there to the documents. A frequent pair is one record a run, however many
documents hold it.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import os
import re
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.byte_pairs import Encoder, default_tokenizer
from arrearscope.llm.shared import slices, stored, text_bytes

#: A word begins with the space before it; no token of either tokenizer reaches over that border.
WORD_BORDER = re.compile(r"(?<=\S)(?= )")
#: Characters of words that a worker remembers; a word longer than that is forgotten with the next batch.
REMEMBERED = 8 << 20
#: Bytes of text whose pairs form one run.
RUN_BYTES = 16 << 20
#: Partitions of the pairs, by the second tokenizer's id.
RADIX = 64
#: Runs that one task merges.
FAN_IN = 256
#: Records read from a compressed run at a time.
CHUNK = 1024
#: A pair is the second id times this, plus the first id.
SIDE = 1 << 32
COUNTED = np.dtype([("pair", "<i8"), ("links", "<i8")])
RATED = np.dtype([("pair", "<i8"), ("links", "<i8"), ("best", "<i8")])


def default_pieces() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The text that each piece stands for: a low line block is a space, ``<0x41>`` the byte 0x41."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]


class Aligner:
    """Links the tokens of texts, word by word; one serves a worker for all its tasks."""

    def __init__(self, first_file: str, second_file: str):
        self.first = Encoder(first_file)
        self.second = sentencepiece.SentencePieceProcessor(model_file=second_file)
        self.second_bytes = piece_bytes(self.second)
        self.space = self.second.piece_to_id("▁")
        self.known: dict[str, tuple | None] = {}
        self.size = 0

    def align(self, word: str, first: list[int], second: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """Tokens of each side, groups, their text and the linked pairs; None where a side alters the word."""
        first_bytes, second_bytes = [self.first.bytes_of[i] for i in first], [self.second_bytes[i] for i in second]
        if not b"".join(first_bytes) == b"".join(second_bytes) == word.encode():
            return None
        groups, pairs = [], array("q")
        a = b = begin_a = begin_b = ahead = 0  # bytes by which the first side is ahead
        while a < len(first) or b < len(second):
            if ahead <= 0:
                ahead += len(first_bytes[a])
                a += 1
            else:
                ahead -= len(second_bytes[b])
                b += 1
            if not ahead:
                groups.append(",".join(map(str, first[begin_a:a])) + "|" + ",".join(map(str, second[begin_b:b])))
                pairs.append(second[b - 1] * SIDE + first[a - 1])
                begin_a, begin_b = a, b
        return len(first), len(second), len(groups), ";".join(groups), pairs.tobytes()

    def align_texts(self, texts: list[str]) -> Iterator[list[tuple] | None]:
        """The aligned words of a space and each text; None for one that is empty or that a tokenizer alters."""
        cut = [WORD_BORDER.split(" " + text) if text else [] for text in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        words = [word for word in set().union(*cut) if word not in self.known]
        self.size += sum(map(len, words))
        # The model adds the first space itself, but not to an empty text.
        for word, second in zip(words, self.second.encode([word[1:] for word in words], num_threads=1)):
            self.known[word] = self.align(word, self.first.merge(word), second or [self.space])
        for own in cut:
            aligned = [self.known[word] for word in own]
            yield None if not own or None in aligned else aligned


@functools.lru_cache(maxsize=1)
def load_aligner(first_file: str, second_file: str) -> Aligner:
    return Aligner(first_file, second_file)


def counted(pairs: np.ndarray, links: np.ndarray | None = None) -> np.ndarray:
    """Each different pair once, in order, with the sum of its links."""
    distinct, place = np.unique(pairs, return_inverse=True)
    table = np.empty(len(distinct), COUNTED)
    table["pair"], table["links"] = distinct, np.bincount(place, links, len(distinct))
    return table


def packed(table: np.ndarray) -> bytes:
    return zstandard.compress(table.tobytes(), 1)


def unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def in_chunks(data: bytes) -> Iterator[tuple[int, int]]:
    """The records of a compressed run, a few at a time."""
    with zstandard.ZstdDecompressor().stream_reader(data) as reader:
        while part := reader.read(CHUNK * COUNTED.itemsize):
            yield from np.frombuffer(part, COUNTED).tolist()


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Merges sorted runs; each pair comes out once with all its links."""
    for pair, same in itertools.groupby(heapq.merge(*map(in_chunks, runs)), itemgetter(0)):
        yield pair, sum(links for _, links in same)


def rated(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Adds whether a pair has the most links among those of its second id."""
    for _, own in itertools.groupby(pairs, lambda record: record[0] // SIDE):
        own = list(own)  # at most one for each id of the first tokenizer
        most = max(links for _, links in own)
        yield from ((pair, links, links == most) for pair, links in own)


DOCUMENT_FIELDS = "n_a long, n_b long, n_groups long, n_links long, `groups` string"


def link_tokens(docs: DataFrame, first_file: str, second_file: str, digest: bool) -> DataFrame:
    """One row per document with its own pairs, and one per run and partition with the run's.

    The latter have a ``part``. Both kinds are written in one pass over the texts.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, run = load_aligner(first_file, second_file), TaskContext.get().partitionId() << 32
        pending, size, schema = [], 0, None

        def close() -> Iterator[pa.RecordBatch]:
            """The run's pairs, for each partition in the order of its second ids."""
            pairs = counted(np.concatenate([own["pair"] for own in pending]), np.concatenate([own["links"] for own in pending]))
            part = pairs["pair"] // SIDE % RADIX
            rows = [(place, packed(pairs[part == place])) for place in np.unique(part).tolist()]
            empty = [pa.nulls(len(rows), field.type) for field in schema]
            columns = dict(zip(schema.names, empty)) | {
                "run": pa.array([run] * len(rows), pa.int64()),
                "part": pa.array([place for place, _ in rows], pa.int32()),
                "pairs": pa.array([data for _, data in rows], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for words in aligner.align_texts([str(text, "utf-8") for text in part["text"].to_pylist()]):
                    if words is None:
                        rows.append((0, 0, 0, 0, "", b""))
                        continue
                    n_a, n_b, n_groups, groups, pairs = zip(*words)
                    joined = ";".join(groups)
                    own = counted(np.frombuffer(b"".join(pairs), np.int64))
                    pending.append(own)
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), int(own["links"].sum()), hashlib.sha256(joined.encode()).hexdigest() if digest else joined, packed(own)))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string(), pa.binary()])]
                places = [pa.array([run] * len(rows), pa.int64()), pa.nulls(len(rows), pa.int32())]
                out = pa.RecordBatch.from_arrays([part["doc_id"], *columns, *places], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "run", "part"])
                schema = out.schema
                yield out
                size += part["text"].nbytes
                if size >= RUN_BYTES:
                    if pending:
                        yield from close()
                    pending, size, run = [], 0, run + 1
        if pending:
            yield from close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(link, f"doc_id {kind}, {DOCUMENT_FIELDS}, pairs binary, run long, part int")


def count_pairs(runs: DataFrame) -> DataFrame:
    """All pairs of each ``part`` with their links and whether they are their second id's best.

    A task merges at most ``FAN_IN`` runs; where there are more, their merged
    runs are merged again.
    """

    def merge(table: pa.Table) -> pa.Table:
        merged = np.fromiter(merge_runs(table["pairs"].to_pylist()), COUNTED)
        return pa.table({"run": table["group"][:1], "part": table["part"][:1], "pairs": pa.array([packed(merged)], pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        merged = np.fromiter(rated(merge_runs(table["pairs"].to_pylist())), RATED)
        return pa.table({"part": table["part"][:1], "counts": pa.array([packed(merged)], pa.binary())})

    count = runs.select("run").distinct().count()
    while count > FAN_IN:
        count = -(-count // FAN_IN)
        grouped = runs.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(count)))
        runs = stored(grouped.groupBy("part", "group").applyInArrow(merge, "run long, part int, pairs binary"), "runs")
    return runs.groupBy("part").applyInArrow(finish, "part int, counts binary")


def rate_links(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Brings the counts of each run's pairs back to its documents."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for pairs, counts in zip(batch["pairs"].to_pylist(), batch["counts"].to_pylist()):
                table = unpacked(counts, RATED)
                found.append(packed(table[np.searchsorted(table["pair"], unpacked(pairs, COUNTED)["pair"])]))
            yield pa.RecordBatch.from_arrays([batch["run"], pa.array(found, pa.binary())], ["run", "counts"])

    def rate(docs: pa.Table, counts: pa.Table) -> pa.Table:
        table = np.concatenate([np.zeros(0, RATED), *(unpacked(data, RATED) for data in counts["counts"].to_pylist())])
        table = table[np.argsort(table["pair"])]
        rows = []
        for data in docs["pairs"].to_pylist():
            own = unpacked(data, COUNTED) if data else np.zeros(0, COUNTED)
            known = table[np.searchsorted(table["pair"], own["pair"])]
            rows.append((int(own["links"] @ known["best"]), int(own["links"] @ known["links"])))
        n_best, count_sum = zip(*rows) if rows else ((), ())
        return docs.drop_columns(["pairs", "run"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    runs = linked.where(F.col("part").isNotNull()).select("run", "part", "pairs")
    docs = linked.where(F.col("part").isNull()).drop("part")
    answers = runs.join(counts, "part").select("run", "pairs", "counts").mapInArrow(look_up, "run long, counts binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(rate, f"doc_id {kind}, {DOCUMENT_FIELDS}, n_best long, count_sum long")


def align_tokens(docs: DataFrame, first_file: str | None = None, second_file: str | None = None, digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Aligns the tokens of two tokenizers in every text of ``docs(doc_id, text)``.

    ``first_file`` is a byte-level tokenizer, which gets a space and the text;
    ``second_file`` a SentencePiece model that adds that space itself. Strings
    of special tokens in a text are plain text. Two tokens are linked where they
    end at the same byte; these places cut a text into groups.

    Returns two tables. The first has one row per input row: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (such
    as ``a1,a2|b1;a3|b2,b3`` in decimal ids, or its SHA-256 with ``digest``),
    ``n_best`` (links of pairs that no other pair of the same second id
    outnumbers) and ``count_sum`` (over the links, how many links in the corpus
    hold the same pair). A text that is null, empty or altered by a tokenizer has
    zeros and no groups. The second table has each pair's ``first_id``,
    ``second_id``, ``links`` and ``best``. Other columns are ignored.
    """
    linked = stored(link_tokens(docs, first_file or default_tokenizer(), second_file or default_pieces(), digest), "links")
    counts = stored(count_pairs(linked.where(F.col("part").isNotNull()).select("run", "part", "pairs")), "counts")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["counts"].to_pylist():
                table = unpacked(data, RATED)
                columns = [table["pair"] % SIDE, table["pair"] // SIDE, np.ascontiguousarray(table["links"]), table["best"] == 1]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["first_id", "second_id", "links", "best"])

    pairs = counts.select("counts").mapInArrow(spread, "first_id long, second_id long, links long, best boolean")
    return rate_links(linked, counts), pairs


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of both tokenizers align in every document, with a digest of the groups."""
    aligned, _ = align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
