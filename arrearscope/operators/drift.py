"""Population drift: bin cuts from a baseline, bin shares, stability index, status.

PSI is the stability index of a model score; CSI is the same index of one
feature. Cuts are fitted per feature on the baseline population and are a
few values per feature, so they travel to executors as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearscope.operators.ordering import group_sizes, interpolated_quantiles, value_ranks

QUANTILES = [i / 10 for i in range(11)]
EPSILON = 1e-6
STABLE, WATCH, SIGNIFICANT = "stable", "watch", "significant_drift"
STATUS_RANK = {STABLE: 0, WATCH: 1, SIGNIFICANT: 2}


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def drift_cuts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Interior bin cuts per group from the finite values, as (groups..., cuts array).

    No values give no cuts; at most two distinct values give the cut 0.5;
    otherwise the distinct interpolated deciles without the first and last,
    or the median alone when fewer than three distinct deciles exist.
    Groups without values are absent.
    """
    groups = list(groups)
    vals = df.where(finite(F.col(value))).select(*groups, F.col(value).cast("double").alias("_v"))
    ranks = value_ranks(vals, groups, "_v")
    sizes = group_sizes(ranks, groups)
    qs = interpolated_quantiles(ranks, sizes, groups, "_v", QUANTILES)
    collected = qs.groupBy(*groups).agg(F.array_sort(F.collect_list(F.struct("pos", "q"))).alias("_qs"))
    deciles = F.transform(F.col("_qs"), lambda s: s["q"])
    median = F.filter(F.col("_qs"), lambda s: s["pos"] == 5)[0]["q"]
    joined = sizes.join(collected, groups, "left")
    uniq = F.array_sort(F.array_distinct(deciles))
    cuts = (
        F.when(F.col("distinct_values") <= 2, F.array(F.lit(0.5)))
        .when(F.size(uniq) < 3, F.array(median))
        .otherwise(F.slice(uniq, 2, F.size(uniq) - 2))
    )
    return joined.select(*groups, cuts.alias("cuts"))


def collect_cuts(cuts: DataFrame, key: str) -> dict[str, list[float]]:
    """Cuts per key on the Spark driver; bounded by keys times ten values."""
    return {r[key]: list(r["cuts"]) for r in cuts.collect()}


def bin_index(value: Column, cuts: Column) -> Column:
    """Right-closed bins: index = number of cuts strictly below the value."""
    return F.size(F.filter(cuts, lambda c: c < value))


def cuts_literal(cuts: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")


def cuts_by_key_literal(cuts: Mapping[str, Sequence[float]]) -> Column:
    """A literal map from key to its cuts, looked up per row."""
    if not cuts:
        return F.create_map().cast("map<string,array<double>>")
    entries = []
    for k, v in cuts.items():
        entries += [F.lit(k), cuts_literal(v)]
    return F.create_map(*entries)


def bin_shares(df: DataFrame, groups: Sequence[str], value: str, cuts: Column, bins: Column) -> DataFrame:
    """Count and share of non-missing values per group and bin, empty bins kept.

    ``cuts`` gives each row its cut array; ``bins`` its bin count (cuts + 1).
    Densifying runs on the per-group map of at most ``bins`` entries, so no
    join against a generated bin list is needed.
    """
    groups = list(groups)
    vals = df.where(finite(F.col(value))).select(
        *groups, bin_index(F.col(value), cuts).alias("bin_index"), bins.alias("_bins")
    )
    counts = vals.groupBy(*groups, "bin_index", "_bins").agg(F.count(F.lit(1)).alias("bin_count"))
    per_group = counts.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("bin_index", "bin_count"))).alias("_m"),
        F.max("_bins").alias("_bins"),
        F.sum("bin_count").alias("_total"),
    )
    dense = per_group.select(
        *groups, "_m", "_total", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin_index")
    )
    count = F.coalesce(F.try_element_at(F.col("_m"), F.col("bin_index")), F.lit(0)).cast("long")
    return dense.select(
        *groups,
        F.col("bin_index").cast("int").alias("bin_index"),
        count.alias("bin_count"),
        (count / F.col("_total")).alias("share"),
    )


def stability_index(actual: DataFrame, expected: DataFrame, groups: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``sum((a - e) ln(a / e))`` per group over bins, shares floored at 1e-6.

    ``actual`` has (groups..., keys..., bin_index, share); ``expected`` has
    (keys..., bin_index, expected_share). Bins missing on either side count
    as share 0 before flooring.
    """
    keys = list(keys)
    exp = expected.select(*keys, "bin_index", F.col("expected_share").alias("_e"))
    j = actual.join(exp, [*keys, "bin_index"], "left")
    a = F.greatest(F.coalesce(F.col("share"), F.lit(0.0)), F.lit(EPSILON))
    e = F.greatest(F.coalesce(F.col("_e"), F.lit(0.0)), F.lit(EPSILON))
    return j.groupBy(*groups).agg(F.sum((a - e) * F.log(a / e)).alias("index"))


def drift_status(index: Column) -> Column:
    """Below 0.10 stable, up to 0.25 watch, above significant; NULL is significant."""
    return (
        F.when(index.isNull(), F.lit(SIGNIFICANT))
        .when(index < 0.10, F.lit(STABLE))
        .when(index <= 0.25, F.lit(WATCH))
        .otherwise(F.lit(SIGNIFICANT))
    )


def worst_status(*statuses: Column) -> Column:
    """The worst known status (stable < watch < significant_drift), default stable."""
    rank = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    names = F.array(*[F.lit(k) for k in sorted(STATUS_RANK, key=STATUS_RANK.get)])
    worst = F.greatest(*[F.coalesce(F.try_element_at(rank, s), F.lit(0)) for s in statuses], F.lit(0))
    return F.element_at(names, worst + 1)
