"""Classification metrics over scored populations, for any grouping.

Every metric takes group columns, so one job evaluates every candidate
model, data split or month at once.

Rank metrics (ROC-AUC, average precision) need, for every distinct score,
the positives and negatives scored below it. Sorting a whole group in one
task would not scale, so the running counts come from
``ordering.running_sums``: approximate-quantile buckets of the distinct
scores, exact offsets per bucket, and a window inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.operators.ordering import running_sums

DEFAULT_RECALL_FLOOR = 0.70


def threshold_grid(start: float = 0.1, step: float = 0.01, count: int = 81) -> list[float]:
    """Thresholds ``start + i * step`` computed in binary64, i = 0..count-1."""
    return [start + i * step for i in range(count)]


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _ratio_or_null(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def f1_from(precision: Column, recall: Column, zero_when_undefined: bool = True) -> Column:
    den = precision + recall
    f1 = 2 * precision * recall / den
    if zero_when_undefined:
        return F.when(den != 0, f1).otherwise(F.lit(0.0))
    return F.when(den != 0, f1)


def confusion_counts(df: DataFrame, groups: Sequence[str], score: str, label: str, threshold: float | Column) -> DataFrame:
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= thr
    pos = F.col(label) == 1
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pos).alias("positive_count"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def threshold_metrics(df: DataFrame, groups: Sequence[str], score: str, label: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 at ``score >= threshold``; each 0 on a zero denominator."""
    c = confusion_counts(df, groups, score, label, threshold)
    precision = _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *groups,
        "row_count",
        "positive_count",
        F.lit(float(threshold)).alias("threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn("f1_score", f1_from(F.col("precision"), F.col("recall")))


def confusion_matrix(df: DataFrame, groups: Sequence[str], score: str, label: str, threshold: float) -> DataFrame:
    """Confusion counts and rates; precision, recall and F1 are NULL on a zero denominator."""
    c = confusion_counts(df, groups, score, label, threshold)
    precision = _ratio_or_null(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn"))
    rows = F.col("row_count")
    return c.select(
        *groups,
        "tn",
        "fp",
        "fn",
        "tp",
        precision.alias("precision"),
        recall.alias("recall"),
        f1_from(precision, recall, zero_when_undefined=False).alias("f1_score"),
        ((F.col("tp") + F.col("fp")) / rows).alias("predicted_rate"),
        ((F.col("tp") + F.col("fn")) / rows).alias("observed_rate"),
    )


def score_label_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per group and distinct score (map-side combined)."""
    return df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def ranked_score_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group and distinct score: pos, neg, and positives/negatives scored strictly lower.

    Also carries the group totals ``_tot_pos`` and ``_tot_neg``. The running
    counts come from quantile-bucketed windows, so no group's scores are
    sorted in one task however they are distributed.
    """
    groups = list(groups)
    counts = score_label_counts(df.where(F.col(score).isNotNull()), groups, score, label)
    ranked = running_sums(counts, groups, score, ["pos", "neg"])
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_tot_pos"), F.sum("neg").alias("_tot_neg"))
    return ranked.join(totals, groups, "inner").select(
        *groups, score, "pos", "neg", "_tot_pos", "_tot_neg", "pos_below", "neg_below"
    )


def rank_metrics(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """ROC-AUC (ties count half) and average precision per group.

    Both are NULL when a group lacks positives or negatives. Average
    precision sums, over distinct scores from the top, recall gain times
    precision at that score; tied scores form one step.
    """
    r = ranked_score_counts(df, groups, score, label)
    P, N = F.col("_tot_pos"), F.col("_tot_neg")
    above_pos = P - F.col("pos_below")
    above_all = P + N - F.col("pos_below") - F.col("neg_below")
    agg = r.groupBy(*groups).agg(
        F.first("_tot_pos").alias("_P"),
        F.first("_tot_neg").alias("_N"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * above_pos / above_all).otherwise(0.0)).alias("_ap_num"),
    )
    P, N = F.col("_P"), F.col("_N")
    defined = (P > 0) & (N > 0)
    return agg.select(
        *groups,
        (P + N).alias("row_count"),
        P.alias("positive_count"),
        F.when(defined, F.col("_auc_num") / (P * N)).alias("roc_auc"),
        F.when(defined, F.col("_ap_num") / P).alias("pr_auc"),
    )


def threshold_search(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    label: str,
    grid: Sequence[float] | None = None,
    recall_floor: float = DEFAULT_RECALL_FLOOR,
) -> DataFrame:
    """Best grid threshold per group: highest F1 among points meeting the recall
    floor (all points if none does), then precision, recall, lowest threshold.

    Rows are reduced to counts per grid cell (the last threshold each score
    reaches) before a cumulative pass, so the cost is one aggregate.
    """
    groups = list(groups)
    grid = list(grid) if grid is not None else threshold_grid()
    grid_arr = F.array(*[F.lit(float(t)) for t in grid])
    counts = score_label_counts(df, groups, score, label)
    cell = F.size(F.filter(grid_arr, lambda t: t <= F.col(score))) - 1
    cells = counts.groupBy(*groups, cell.alias("cell")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = cells.groupBy(*groups).agg(F.sum("pos").alias("_tot_pos"))
    reached = cells.where(F.col("cell") >= 0).select(*groups, "pos", "neg", F.explode(F.sequence(F.lit(0), F.col("cell"))).alias("i"))
    per_point = reached.groupBy(*groups, "i").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    floor_point = totals.select(*groups, F.lit(0).alias("i"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    points = per_point.unionByName(floor_point).join(totals, groups, "inner")
    precision = _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio_or_zero(F.col("tp"), F.col("_tot_pos"))
    scored = points.select(
        *groups,
        F.element_at(grid_arr, F.col("i") + 1).alias("threshold"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn("f1_score", f1_from(F.col("precision"), F.col("recall")))
    scored = scored.withColumn("meets_floor", F.col("recall") >= F.lit(float(recall_floor)))
    order = Window.partitionBy(*groups).orderBy(
        F.desc("meets_floor"), F.desc("f1_score"), F.desc("precision"), F.desc("recall"), F.asc("threshold")
    )
    best = scored.withColumn("_rk", F.row_number().over(order)).where(F.col("_rk") == 1)
    return best.select(*groups, "threshold", "precision", "recall", "f1_score", "meets_floor")
