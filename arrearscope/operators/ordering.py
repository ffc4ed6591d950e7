"""Exact order statistics over grouped values.

Values are first reduced to distinct (group, value) counts with map-side
partial aggregation; exact cumulative counts then come from bucketed
windows over those distinct values (no group is sorted in one task), and
any rank is answered by a join of the small targets table on the group with
a range condition. Discrete percentiles per group, interpolated quantiles and
the rank-based metrics all build on these running sums.

Percentiles of whole columns need no order of all values: ``column_percentiles``
narrows a bracket around each of them until few values are left in it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


RANK_BUCKETS = 64
#: A bracket with at most so many values is sorted on the driver.
FEW_VALUES = 1000


def running_sums(
    counts: DataFrame, groups: Sequence[str], value: str, sums: Sequence[str], buckets: int = RANK_BUCKETS
) -> DataFrame:
    """Adds ``<c>_below``: the sum of column ``c`` over rows of the group with a
    smaller ``value``, for every column in ``sums``.

    ``counts`` must hold one row per (group, value). The running sums are exact
    but never sort a whole group in one task: approximate quantiles of each
    group's distinct values cut it into ``buckets`` ordered ranges, bucket
    totals give offsets over a table of ``groups x buckets`` rows, and the sum
    is finished by a window inside each range. Bounds and offsets are broadcast,
    having one and ``buckets`` rows per group however many values there are; a
    join on the group alone would send all values of a group to one task.
    """
    groups = list(groups)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*groups).agg(F.percentile_approx(value, probs, 10000).alias("_bounds"))
    keyed = counts.join(F.broadcast(bounds), groups, "inner")
    keyed = keyed.withColumn("_b", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))).drop("_bounds")
    totals = keyed.groupBy(*groups, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    inner = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.join(F.broadcast(offsets), [*groups, "_b"], "inner")
    below = [(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inner), F.lit(0))).alias(f"{c}_below") for c in sums]
    return ranked.select(*counts.columns, *below)


def value_ranks(df: DataFrame, groups: Sequence[str], value: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Distinct values per group with ``cnt``, ``cum_below`` and ``cum_le``.

    NULL values are left out. A value repeated on a third of all rows is a
    single distinct row here, so no task holds more than its share of
    distinct values.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_sums(counts, groups, value, ["cnt"], buckets)
    return ranked.select(
        *groups, value, "cnt", (F.col("cnt_below") + F.col("cnt")).alias("cum_le"), F.col("cnt_below").alias("cum_below")
    )


def group_sizes(ranks: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Non-NULL value count and distinct value count per group."""
    return ranks.groupBy(*groups).agg(
        F.sum("cnt").alias("n"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def order_statistics(ranks: DataFrame, groups: Sequence[str], value: str, targets: DataFrame) -> DataFrame:
    """Value at 1-based rank ``k`` for every target row (groups..., k, ...).

    The targets table is broadcast: it has a few ranks per group. Each distinct
    value row meets only its own group's targets.
    """
    groups = list(groups)
    r = ranks.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col(value).alias("_value"),
        F.col("cum_below").alias("_below"),
        F.col("cum_le").alias("_le"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    cond += [F.col("_below") < F.col("k"), F.col("k") <= F.col("_le")]
    joined = F.broadcast(targets).join(r, cond, "inner")
    return joined.select(*targets.columns, F.col("_value").alias("value"))


def discrete_percentile_targets(sizes: DataFrame, groups: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Ranks of the smallest values with at least ``p * n`` values at or below."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    exploded = sizes.select(*groups, "n", F.posexplode(probs).alias("pos", "p"))
    return exploded.withColumn("k", F.greatest(F.ceil(F.col("p") * F.col("n")), F.lit(1)).cast("long"))


def discrete_percentiles(df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float]) -> DataFrame:
    """Per group and p: the smallest value v with count(x <= v) >= p * n."""
    ranks = value_ranks(df, groups, value)
    sizes = group_sizes(ranks, groups)
    targets = discrete_percentile_targets(sizes, groups, probabilities)
    return order_statistics(ranks, groups, value, targets).select(*groups, "pos", "p", "value")


def interpolated_quantiles(ranks: DataFrame, sizes: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles ``x_j + f (x_(j+1) - x_j)``, ``j + f = (n - 1) p``.

    Returns (groups..., pos, p, q).
    """
    groups = list(groups)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    base = sizes.where(F.col("n") > 0).select(*groups, "n", F.posexplode(probs).alias("pos", "p"))
    base = base.withColumn("h", (F.col("n") - 1) * F.col("p")).withColumn("j", F.floor("h"))
    lo = base.select(*groups, "pos", "p", "h", "j", (F.col("j") + 1).alias("k"), F.lit("lo").alias("side"))
    hi = base.select(
        *groups, "pos", "p", "h", "j", F.least(F.col("j") + 2, F.col("n")).alias("k"), F.lit("hi").alias("side")
    )
    stats = order_statistics(ranks, groups, value, lo.unionByName(hi))
    pivot = stats.groupBy(*groups, "pos", "p", "h", "j").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("x_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("x_hi"),
    )
    frac = F.col("h") - F.col("j")
    q = F.when(frac == 0, F.col("x_lo")).otherwise(F.col("x_lo") + frac * (F.col("x_hi") - F.col("x_lo")))
    return pivot.select(*groups, "pos", "p", q.alias("q"))


@dataclass
class Bracket:
    """A range of a column's values that holds the one with a certain rank."""

    column: str
    rank: int
    low: float
    high: float
    below: int  # values smaller than ``low``
    inside: int

    def holds(self, low: float | None = None, high: float | None = None) -> Column:
        return F.col(self.column).between(F.lit(self.low if low is None else low), F.lit(self.high if high is None else high))

    def is_narrow(self) -> bool:
        return self.low == self.high or self.inside <= FEW_VALUES


def narrow(df: DataFrame, brackets: Sequence[Bracket], accuracy: int) -> None:
    """Cuts each bracket down to about ``4 / accuracy`` of its values, in two passes for all.

    Approximate quantiles inside a bracket propose bounds; exact counts tell on
    which side of them the rank lies, so a poor proposal costs a round but no
    exactness.
    """
    sketches = []
    for b in brackets:
        p = (b.rank - b.below) / b.inside
        bounds = [max(p - 2 / accuracy, 0.0), p, min(p + 2 / accuracy, 1.0)]
        sketches.append(F.percentile_approx(F.when(b.holds(), F.col(b.column)), bounds, accuracy))
    found = df.agg(*[s.alias(f"b{i}") for i, s in enumerate(sketches)]).first()
    # Where a few frequent values fill a bracket, the middle value alone is split off.
    proposed = [(low, high) if (low, high) != (b.low, b.high) else (middle, middle) for b, (low, middle, high) in zip(brackets, found)]
    counts = []
    for b, (low, high) in zip(brackets, proposed):
        inside = b.holds() & (F.col(b.column) < low), b.holds(low, high)
        counts += [F.count_if(c) for c in inside]
    found = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    for i, (b, (low, high)) in enumerate(zip(brackets, proposed)):
        before, between = found[2 * i], found[2 * i + 1]
        if b.rank <= b.below + before:
            b.high, b.inside = math.nextafter(low, -math.inf), before
        elif b.rank <= b.below + before + between:
            b.low, b.high, b.below, b.inside = low, high, b.below + before, between
        else:
            b.low, b.below, b.inside = math.nextafter(high, math.inf), b.below + before + between, b.inside - before - between


def column_percentiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 1000) -> dict[str, list[float]]:
    """Per column and p: the smallest value v with count(x <= v) >= p * n, over its non-NULL values.

    Brackets start as whole columns. No value is shuffled before its bracket
    holds few others or equal ones only; columns without values are left out.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sizes = values.agg(*[F.struct(F.count(c), F.min(c), F.max(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    brackets = [
        Bracket(c, max(math.ceil(p * n), 1), low, high, 0, n) for c, (n, low, high) in zip(columns, sizes) if n for p in probabilities
    ]
    while wide := [b for b in brackets if not b.is_narrow()]:
        narrow(values, wide, accuracy)
    entries = [F.struct(F.lit(i).alias("i"), F.when(b.holds(), F.col(b.column)).alias("v")) for i, b in enumerate(brackets) if b.low < b.high]
    held: dict[int, list[tuple[float, int]]] = {}
    if entries:
        left = values.select(F.inline(F.filter(F.array(*entries), lambda e: e["v"].isNotNull())))
        for row in left.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n")).collect():
            held.setdefault(row["i"], []).append((row["v"], row["n"]))
    out: dict[str, list[float]] = {}
    for i, b in enumerate(brackets):
        place, value = b.below, b.low
        for value, count in sorted(held.get(i, [])):
            place += count
            if place >= b.rank:
                break
        out.setdefault(b.column, []).append(value)
    return out
