"""Finds the language of texts, and of spans within mixed texts.

A word is a run of letters of one script. The script narrows the languages
that come into question; letter trigrams, counted per language over labelled
texts, score each of them for every word. Viterbi decoding then labels all
words of a text together: changing the language costs a penalty, so a single
odd word does not break a span, while a passage in another language does.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.shared import slices, text_bytes

BUCKETS = 1 << 16
#: Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
#: The most that one word can count against a language.
WORD_LIMIT = 10.0
#: Share of a language's letters from which a script belongs to it.
SCRIPT_SHARE = 0.02
UNDETERMINED = "und"
#: First code points of Unicode's script ranges; a name can own several.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "syriac"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
    (0xD7B0, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0x10000, "other"),
]
SCRIPTS = list(dict.fromkeys(name for _, name in SCRIPT_RANGES))


@functools.lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter, and its script counted from 1; both 0 if it is no letter."""
    letters = np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)
    starts = np.array([start for start, _ in SCRIPT_RANGES])
    owner = np.array([SCRIPTS.index(name) + 1 for _, name in SCRIPT_RANGES], np.uint8)
    scripts = owner[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
    return letters, np.where(letters > 0, scripts, 0).astype(np.uint8)


@dataclass
class Words:
    """The words of several texts: where each begins and ends, its text and script, and its trigrams."""

    texts: list[str]

    def __post_init__(self):
        letters, scripts = letter_tables()
        sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts)) + 1
        codes = np.frombuffer("\0".join([*self.texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.begins_of_texts = np.cumsum(sizes) - sizes
        script = scripts[codes]
        turns = np.flatnonzero(np.diff(script, prepend=0, append=0))
        starts, ends = turns[:-1], turns[1:]
        kept = script[starts] > 0 if len(turns) else starts > 0
        self.starts, self.ends = starts[kept], ends[kept]
        self.scripts = script[self.starts]
        self.text = np.searchsorted(self.begins_of_texts, self.starts, side="right") - 1
        folded = np.concatenate([[0], letters[codes], [0]]).astype(np.uint32)
        hashed = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA6B) + folded[2:] * np.uint32(0xC2B2AE35)
        # One entry for each letter, in the order of the words; other characters only mark the ends of words.
        self.trigrams = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[script > 0]
        self.letters = self.ends - self.starts


@dataclass
class LanguageModel:
    """Log-likelihoods of trigrams (bucket, language), and which scripts each language uses."""

    languages: list[str]
    likelihood: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """For each word and language a score up to 0, the best language having 0."""
        firsts = np.cumsum(words.letters) - words.letters
        scores = np.add.reduceat(self.likelihood[words.trigrams], firsts, axis=0)
        scores = np.where(self.uses[words.scripts], scores, -np.inf)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)


def decode(scores: np.ndarray, texts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, the words of each text being decoded as one chain.

    ``scores`` has a row for each word and ``texts`` the sorted number of its
    text. All texts advance together, the longest first.
    """
    firsts = np.flatnonzero(np.diff(texts, prepend=-1))
    lengths = np.diff(firsts, append=len(texts))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    best, changed = np.zeros(len(texts), np.int64), np.zeros(scores.shape, bool)
    total = np.zeros((len(firsts), scores.shape[1]))
    for step, count in enumerate(running.tolist()):
        at = firsts[:count] + step
        if step:
            top = total[:count].max(axis=1, keepdims=True) - penalty
            changed[at] = total[:count] < top
            total[:count] = np.maximum(total[:count], top)
        total[:count] += scores[at]
        best[at] = total[:count].argmax(axis=1)
    labels = best.copy()
    for step in range(len(running) - 1, 0, -1):
        at = firsts[: running[step]] + step
        labels[at - 1] = np.where(changed[at, labels[at]], best[at - 1], labels[at])
    return labels


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns from all rows of ``docs(text, lang)`` that have both.

    Counts are summed in Spark; the driver receives one number for each
    language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                words, languages = Words([str(text, "utf-8") for text in part["text"].to_pylist()]), np.array(part["lang"].to_pylist())
                by_word = languages[words.text]
                for language in np.unique(by_word):
                    own = by_word == language
                    held = counts.setdefault(str(language), np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                    held[:BUCKETS] += np.bincount(words.trigrams[np.repeat(own, words.letters)], minlength=BUCKETS)
                    held[BUCKETS:] += np.bincount(words.scripts[own], words.letters[own], len(SCRIPTS) + 1).astype(np.int64)
        for language, held in counts.items():
            buckets = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(buckets)), pa.array(buckets.astype(np.int32)), pa.array(held[buckets])], ["lang", "bucket", "n"])

    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(text_bytes().alias("text"), "lang")
    table = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counts[table["bucket"].to_numpy(), np.searchsorted(languages, table["lang"].to_pylist()) if languages else []] = table["n"].to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    uses[~uses.any(axis=1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), uses)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each text of ``docs(doc_id, text)``, and its spans.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the share of letters that lie
    in spans of that language) and ``spans`` (``start`` and ``end`` in code
    points, and ``lang``). Texts that are null or have no letter get ``und``,
    zero and no spans, and so do all texts if the model has no language.
    """
    names = np.array([*model.languages, UNDETERMINED])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words([str(text, "utf-8") for text in part["text"].to_pylist()])
                count, width = len(part), max(1, len(model.languages))
                if len(words.starts) and model.languages:
                    labels = decode(model.word_scores(words), words.text)
                else:
                    labels, words = np.zeros(0, np.int64), Words([""] * count)
                letters = np.bincount(words.text * width + labels, words.letters, count * width).reshape(count, width)
                total = letters.sum(axis=1)
                main = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
                begins = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                ends = np.append(begins[1:], len(labels))[: len(begins)] - 1
                base = words.begins_of_texts[words.text[begins]]
                fields = [pa.array(words.starts[begins] - base), pa.array(words.ends[ends] - base), pa.array(names[labels[begins]], pa.string())]
                offsets = np.searchsorted(words.text[begins], np.arange(count + 1)).astype(np.int32)
                spans = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(span)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names[main], pa.string()), pa.array(letters.max(axis=1) / np.maximum(total, 1)), spans],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    )


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row by a checksum of its id; null for rows without one."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three folds out of four."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(True))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
