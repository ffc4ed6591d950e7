"""Finds personal data by fixed forms, and further identifiers by their context.

E-mail and IP addresses, card numbers and phone numbers have forms that a
pattern and a check can tell. They also serve as seeds: the words around them
are contexts in which identifiers stand. Contexts and the strings found in
them form a graph. A context is trusted as far as its strings are, and a
string as far as its best context; a few rounds spread the trust from the
seeds. Strings that look like identifiers and stand in a highly trusted
context are personal data too, though no fixed form fits them.

Everything runs as DataFrame expressions on the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.llm.shared import stored

ROUNDS = 3
#: Distinct strings that a context needs before it counts.
LEAST_STRINGS = 5
TRUSTED_FROM = 0.9
#: Characters kept on either side of a string as its context.
CONTEXT = 48


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Every second digit from the right counts double, less nine above nine; the sum must end in zero."""
    number = digits(match)

    def worth(place: Column) -> Column:
        digit = F.substr(number, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, place: total + worth(place))
    return total % 10 == 0


def small_parts(match: Column) -> Column:
    """Each dotted part is at most 255."""
    return ~match.rlike("(?:^|\\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


@dataclass(frozen=True)
class Form:
    """A kind of string: its pattern, a character without which it cannot occur, and a check of whole matches.

    Patterns start only where a run of their characters starts or the last
    match ended, and never give back what they took, so that long runs cost
    no more than their length.
    """

    kind: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] = lambda match: F.lit(True)


BASE_FORMS = [
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Form("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]\\.[0-9]", small_parts),
    Form("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", "[0-9]", passes_luhn),
    Form("phone", r"\+[0-9][ ().0-9-]+[0-9]", "\\+[0-9]", lambda match: F.length(digits(match)).between(9, 15)),
]
KINDS = [form.kind for form in BASE_FORMS]
#: A run of letters, digits, hyphens and single dots that has a digit.
CODE = r"(?=[A-Za-z_-]*+(?:\.[A-Za-z_-]++)*+\.?[0-9])[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)*+"
CODE_STARTS = r"(?<![A-Za-z0-9_-])(?<![A-Za-z0-9_-]\.)"
#: Account, passport or customer numbers and the like; their context tells them from other numbers.
IDENTIFIER = Form("id", CODE_STARTS + CODE, "[0-9]")
#: The same written in groups, with single spaces or brackets between them; a few capitals may come first or last.
GROUPED = Form(
    "grouped",
    CODE_STARTS + r"(?:[A-Z]{1,3} )?[(\[]?" + CODE + r"(?:(?:[)\]] ?[(\[]?| [(\[]?|[(\[])" + CODE + r")++(?: [A-Z]{1,3}(?![A-Za-z0-9_-]))?",
    "[0-9]",
)


def row_key() -> Column:
    """Rows with the same id and text have the same findings and share a key."""
    return F.xxhash64("doc_id", "text")


def occurrences(docs: DataFrame, forms: list[Form]) -> DataFrame:
    """Every string of the given forms, with its place in code points and what stands around it.

    Matches are leftmost and do not overlap within a kind; those that fail
    their form's check are dropped.
    """
    hits = F.array(*[
        F.struct(
            F.lit(form.kind).alias("kind"),
            F.lit(form.pattern).alias("pattern"),
            F.when(F.col("text").rlike(form.needs), F.regexp_extract_all("text", F.lit(form.pattern), F.lit(0))).alias("matches"),
        )
        for form in forms
    ])
    found = docs.select("doc_id", row_key().alias("key"), "text", F.explode(F.filter(hits, lambda hit: F.size(hit.matches) > 0)).alias("hit"))
    cut = found.select("doc_id", "key", "hit.kind", "hit.matches", F.split("text", F.col("hit.pattern"), -1).alias("pieces"))
    parts = cut.select("doc_id", "key", "kind", F.posexplode(F.arrays_zip("pieces", "matches")).alias("place", "part"))
    small = parts.select(
        "doc_id", "key", "kind", "place",
        F.col("part.matches").alias("match"),
        F.length("part.pieces").alias("gap"),
        F.right("part.pieces", F.lit(CONTEXT)).alias("before"),
        F.left("part.pieces", F.lit(CONTEXT)).alias("next"),
    ).distinct()
    in_order = Window.partitionBy("doc_id", "key", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = small.withColumn("end", end).withColumn("after", F.lead("next").over(in_order)).where(F.col("match").isNotNull())
    valid = F.lit(True)
    for form in forms:
        valid = valid & F.when(F.col("kind") == form.kind, form.check(F.col("match"))).otherwise(True)
    return placed.where(valid).select("doc_id", "key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after")


def in_contexts(found: DataFrame) -> DataFrame:
    """Each string with the contexts it stands in: the two words before it, and the words on both sides."""
    before = F.regexp_extract(F.lower("before"), r"(\S+\s+\S+)\s*$", 1)
    last, first = F.regexp_extract(F.lower("before"), r"(\S+)\s*$", 1), F.regexp_extract(F.lower("after"), r"^\s*(\S+)", 1)
    both = F.when((last != "") & (first != ""), F.concat(last, F.lit(" _ "), first))
    contexts = F.filter(F.array(F.when(before != "", F.concat(before, F.lit(" _"))), both), lambda context: context.isNotNull())
    return found.withColumn("context", F.explode(contexts))


def trusted_contexts(seeds: DataFrame, others: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Scores contexts by the trust in their strings, which in turn follows from their contexts.

    Returns ``context`` and ``trust`` of those with at least ``LEAST_STRINGS``
    distinct strings and a trust of ``TRUSTED_FROM`` or more.
    """
    pairs = in_contexts(seeds.withColumn("seed", F.lit(1.0)).unionByName(others.withColumn("seed", F.lit(0.0))))
    edges = stored(pairs.groupBy("context", "match").agg(F.max("seed").alias("seed")), "contexts")
    strings = edges.select("context", "match", "seed", F.col("seed").alias("trust"))
    for turn in range(rounds):
        scores = strings.groupBy("context").agg(F.avg("trust").alias("score"), F.count("*").alias("strings"), F.max("seed").alias("seeded"))
        scores = scores.where(F.col("strings") >= LEAST_STRINGS)
        if turn == rounds - 1:
            return scores.where(F.col("score") >= TRUSTED_FROM).select("context", F.col("score").alias("trust"))
        best = edges.join(scores, "context").groupBy("match").agg(F.max("score").alias("best"))
        strings = edges.join(best, "match", "left").select("context", "match", "seed", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("trust"))
        strings = stored(strings, "contexts")
    raise ValueError("rounds must be at least 1")


def outside_seeds(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """The other strings without those that overlap a seed."""
    taken = seeds.select("doc_id", "key", F.col("start").alias("from"), F.col("end").alias("to"))
    overlap = others["key"].eqNullSafe(taken["key"]) & others["doc_id"].eqNullSafe(taken["doc_id"]) & (others["start"] < taken["to"]) & (taken["from"] < others["end"])
    return others.join(taken, overlap, "left_anti")


def outside_groups(others: DataFrame) -> DataFrame:
    """Strings written in groups as a whole, and the single ones that are in no group."""
    so_far = Window.partitionBy("doc_id", "key").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    grouped = F.col("kind") == GROUPED.kind
    reach = others.withColumn("reach", F.max(F.when(grouped, F.col("end"))).over(so_far))
    return reach.where(grouped | F.col("reach").isNull() | (F.col("reach") <= F.col("start"))).drop("reach").withColumn("kind", F.lit(IDENTIFIER.kind))


def find_private_data(docs: DataFrame) -> DataFrame:
    """All personal data in the texts of ``docs(doc_id, text)``.

    Returns one row per distinct pair of id and text that has any: ``doc_id``,
    ``key`` (see ``row_key``) and ``found``, an array of ``start``, ``place``
    (the order of kinds), ``kind`` and ``end``, sorted. Places count code
    points, the end is exclusive. Strings known by their context alone have
    the kind ``id``. Null and empty texts hold nothing.
    """
    strings = stored(occurrences(docs.select("doc_id", "text"), [*BASE_FORMS, IDENTIFIER, GROUPED]), "strings")
    seeds = strings.where(F.col("kind").isin(KINDS))
    others = stored(outside_groups(outside_seeds(seeds, strings.where(~F.col("kind").isin(KINDS)))), "others")
    contexts = trusted_contexts(seeds, others)
    unseen = in_contexts(others).join(contexts, "context", "left_semi").drop("context").distinct()
    order = F.array_position(F.array(*[F.lit(kind) for kind in [*KINDS, IDENTIFIER.kind]]), F.col("kind"))
    spans = seeds.unionByName(unseen).groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", order.alias("place"), "kind", "end")).alias("found"))
    return spans.withColumn("found", F.sort_array("found"))


def with_findings(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``found`` of ``find_private_data``, empty where there is nothing."""
    found = find_private_data(docs).withColumnsRenamed({"doc_id": "found_in", "key": "found_key"})
    # The key is a column of its own before the join, so that texts move only where they are used later.
    keyed = docs.withColumn("row_key", row_key())
    same = (F.col("row_key") == F.col("found_key")) & keyed["doc_id"].eqNullSafe(F.col("found_in"))
    joined = keyed.join(found, same, "left").drop("found_in", "found_key", "row_key")
    return joined.withColumn("found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in angle brackets.

    Of overlapping ones the first is replaced as far as it goes, and the rest
    with it. All other columns stay; a null text stays null.
    """
    spot = "struct<at: int, parts: array<string>>"
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("parts")).cast(spot)

    def replace(done: Column, span: Column) -> Column:
        fresh = span.start.cast("int") + 1 >= done.at
        gap = F.substr("text", done.at, span.start.cast("int") + 1 - done.at)
        parts = F.when(fresh, F.concat(done.parts, F.array(gap, F.concat(F.lit("<"), span.kind, F.lit(">"))))).otherwise(done.parts)
        return F.struct(F.greatest(done.at, span.end.cast("int") + 1).alias("at"), parts.alias("parts"))

    masked = F.aggregate("found", start, replace, lambda done: F.concat(F.array_join(done.parts, ""), F.substr("text", done.at)))
    found = with_findings(docs)
    return found.withColumn("text", F.when(F.size("found") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)


def count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    base = F.filter("found", lambda span: span.kind != IDENTIFIER.kind)
    return with_findings(docs).select("doc_id", *map(count_of, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
