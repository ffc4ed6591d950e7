"""Byte-pair encoding and decoding with a lexicon of frequent words.

The most frequent words of a corpus are encoded once and compiled into a
minimal acyclic automaton: words share prefixes and suffixes, and the number
of words passed on the way to a match is the word's place in a table of ids.
Executors memory-map the compiled file. Words outside the lexicon are merged
exactly, so the ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import atexit
import functools
import hashlib
import json
import os
import re
import shutil
import tempfile
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.shared import slices, stored, text_bytes

#: How a byte-level tokenizer cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space whose cut depends on more than one neighbour: three in a row, or two at the end.
WIDE_SPACE = re.compile(r"\s\s(?:\s|\Z)")
#: White space too long for the merger's splitter, whose memory grows with it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{512,}")
LEXICON_WORDS = 50_000
LONGEST_WORD = 32
#: Words whose ids a task remembers between batches.
REMEMBERED_WORDS = 600_000


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a tokenizer file's byte strings, and those of its special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}, special


@functools.lru_cache(maxsize=4)
def load_merger(path: str, pattern: str) -> tiktoken.Encoding:
    """Merges the bytes of each piece that the pattern cuts a text into."""
    ranks, special = load_vocabulary(path)
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def load_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The exact merger of a tokenizer file, and the bytes of each id."""
    ranks, special = load_vocabulary(path)
    by_id = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
    return load_merger(path, WORD_PATTERN), [by_id.get(i, b"") for i in range(max(by_id) + 1)]


class Lexicon:
    """Minimal acyclic automaton over the bytes of words, with the ids of each word.

    One int32 array holds everything: five counts, then for each edge its key
    (state * 256 + byte), target state and words passed, then for each state
    whether a word ends there, then the bounds of each word's ids and the ids.
    """

    def __init__(self, packed: np.ndarray):
        self.longest, self.root, edges, states, words = (int(n) for n in packed[:5])
        sizes = [5, edges, edges, edges, states, words + 1]
        _, self.keys, self.targets, self.passed, self.final, self.bounds, self.ids = np.split(packed, np.cumsum(sizes))

    @classmethod
    def compile(cls, ids_of: dict[bytes, Sequence[int]]) -> Lexicon:
        words = sorted(ids_of)
        states: dict[tuple, int] = {}

        def state(begin: int, end: int, depth: int) -> int:
            """The state reached by the prefix that words[begin:end] share; equal continuations share it."""
            final = begin < end and len(words[begin]) == depth
            begin += final
            edges = []
            while begin < end:
                byte = words[begin][depth]
                stop = bisect_right(words, byte, begin, end, key=lambda word: word[depth])
                edges.append((byte, state(begin, stop, depth + 1)))
                begin = stop
            return states.setdefault((final, tuple(edges)), len(states))

        root = state(0, len(words), 0)
        below: list[int] = []
        keys, targets, passed = [], [], []
        for number, (final, edges) in enumerate(states):
            count = int(final)
            for byte, target in edges:
                keys.append(number * 256 + byte)
                targets.append(target)
                passed.append(count)
                count += below[target]
            below.append(count)
        bounds = np.cumsum([0, *(len(ids_of[word]) for word in words)])
        head = [max(map(len, words), default=0), root, len(keys), len(states), len(words)]
        ids = [i for word in words for i in ids_of[word]]
        return cls(np.concatenate([head, keys, targets, passed, [final for final, _ in states], bounds, ids]).astype(np.int32))

    def packed(self) -> np.ndarray:
        head = [self.longest, self.root, len(self.keys), len(self.final), len(self.bounds) - 1]
        return np.concatenate([np.array(head, np.int32), self.keys, self.targets, self.passed, self.final, self.bounds, self.ids])

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the lexicon, or -1; all words walk the automaton together, a byte at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths <= self.longest)
        done = []
        for depth in range(self.longest + 1):
            ended = lengths[alive] == depth
            done.append(alive[ended][self.final[state[alive[ended]]] == 1])
            alive = alive[~ended]
            if not len(alive) or not len(self.keys):
                break
            keys = state[alive] * 256 + text[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            there = self.keys[edge] == keys
            alive, edge = alive[there], edge[there]
            state[alive] = self.targets[edge]
            place[alive] += self.passed[edge]
        found = np.full(len(words), -1)
        hits = np.concatenate(done) if done else alive
        found[hits] = place[hits]
        return found


class Encoder:
    """Turns texts into ids and back; holds the words seen lately, so one serves a whole task."""

    def __init__(self, tokenizer_file: str, lexicon: Lexicon | None = None):
        self.exact, self.bytes_of = load_tokenizer(tokenizer_file)
        self.one_piece = load_merger(tokenizer_file, "(?s).+")
        self.special = load_vocabulary(tokenizer_file)[1]
        self.specials = re.compile("(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")")
        self.lexicon = lexicon
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of words that follow a space."""
        if self.lexicon:
            places = self.lexicon.places([word.encode() for word in words])
            bounds, ids = self.lexicon.bounds, self.lexicon.ids
            for at in np.flatnonzero(places >= 0).tolist():
                self.known[words[at]] = ids[bounds[places[at]] : bounds[places[at] + 1]].tobytes()
            words = [words[at] for at in np.flatnonzero(places < 0).tolist()]
        merge = self.exact.encode_ordinary
        self.known.update((word, array("I", merge(" " + word)).tobytes()) for word in words)

    def merge(self, text: str) -> list[int]:
        """The ids of a text in which nothing is a special token.

        Long white space is cut here as the pattern would cut it: its last
        character belongs to what follows.
        """
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self.exact.encode_ordinary(text[at : space.start()])
            ids += self.one_piece.encode_ordinary(text[space.start() : end])
            at = end
        return ids + self.exact.encode_ordinary(text[at:])

    def merge_whole(self, text: str) -> np.ndarray:
        """The ids of a text, special tokens included."""
        parts = self.specials.split(text)
        ids = [[self.special[part]] if place % 2 else self.merge(part) for place, part in enumerate(parts)]
        return np.array([i for own in ids for i in own], np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.

        A space before a word always begins a new piece for the merger, so
        texts are cut at spaces and each distinct word is merged once. Texts
        with wide white space or special tokens are merged whole.
        """
        whole = [bool(WIDE_SPACE.search(text)) or any(s in text for s in self.special) for text in texts]
        cut = [[] if alone else text.split(" ") for text, alone in zip(texts, whole)]
        words = set().union(*(parts[1:] for parts in cut))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn([word for word in words if word not in self.known])
        known, out = self.known, []
        for text, parts, alone in zip(texts, cut, whole):
            if alone:
                out.append(self.merge_whole(text))
            else:
                first = np.array(self.exact.encode_ordinary(parts[0]), np.uint32).tobytes()
                out.append(np.frombuffer(first + b"".join([known[word] for word in parts[1:]]), np.uint32))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent space-separated words of all texts, counted over the whole table.

    Words are classed by the size of their counts, and the highest classes
    that hold at most ``most`` words together are taken, so that the driver
    never receives more. Words over 32 bytes are left to the merger.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.octet_length("word").between(1, LONGEST_WORD))
    counts = words.groupBy("word").count().select("word", F.floor(8 * F.log2("count")).alias("size"))
    counts = stored(counts, "words")
    sizes = counts.groupBy("size").count().orderBy(F.desc("size")).collect()
    taken = np.searchsorted(np.cumsum([row["count"] for row in sizes]), most, side="right")
    if not taken:
        return []
    return [row.word for row in counts.where(F.col("size") >= sizes[taken - 1]["size"]).collect()]


def publish_lexicon(spark: SparkSession, words: list[str], tokenizer_file: str) -> str:
    """Compiles words to a file that Spark copies to every executor; returns the file's name there."""
    merge = load_tokenizer(tokenizer_file)[0].encode_ordinary
    lexicon = Lexicon.compile({word.encode(): merge(" " + word) for word in words})
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    path = os.path.join(folder, os.path.basename(folder) + ".npy")
    np.save(path, lexicon.packed())
    spark.sparkContext.addFile(os.path.abspath(path))
    return os.path.basename(path)


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encodes every text of ``docs(doc_id, text)``, decodes it again and digests both.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` of
    the decimal ids joined by commas and ``decoded_sha256`` of the decoded
    text. A null text counts as empty; other columns are ignored.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    docs = docs.select("doc_id", "text")
    name = publish_lexicon(docs.sparkSession, frequent_words(docs), tokenizer_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))
        decimal = [b"%d" % i for i in range(len(encoder.bytes_of))]
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for ids in encoder.encode([str(t, "utf-8") for t in part["text"].to_pylist()]):
                    ids = ids.tolist()
                    joined = b",".join([decimal[i] for i in ids])
                    rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
                counts, encoded, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of its decoded text."""
    return round_trip(spark.read.parquet(f"{source_dir}/documents.parquet"))
