"""Monthly monitoring of a scored population against its training baseline.

Input is one row per scored loan with its month, split, score and label
(NULL while pending). Every output is grouped by month **and** split, since
a development month mixes train, validation and test loans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearscope.operators import drift, metrics

GROUPS = ["snapshot_date", "data_split"]
IN_SAMPLE = "in_sample_reference"
OBSERVED = "observed"
PENDING = "labels_pending"


@dataclass(frozen=True)
class Baseline:
    """What later months are compared with (all small, fitted state)."""

    cuts: list[float]
    expected_shares: list[float]
    training_default_rate: float | None
    baseline_recall: float | None
    baseline_pr_auc: float | None
    threshold: float


def fit_baseline(scored: DataFrame, score: str, label: str, threshold: float) -> Baseline:
    """Score bins and shares of the train loans, train default rate, and the
    validation recall and average precision at ``threshold``."""
    train = scored.where(F.col("data_split") == "train")
    cut_rows = drift.drift_cuts(train.withColumn("_all", F.lit("all")), ["_all"], score).collect()
    cuts = list(cut_rows[0]["cuts"]) if cut_rows else []
    shares = drift.bin_shares(
        train.withColumn("_all", F.lit("all")), ["_all"], score, drift.cuts_literal(cuts), F.lit(len(cuts) + 1)
    ).collect()
    expected = [0.0] * (len(cuts) + 1)
    for r in shares:
        expected[r["bin_index"]] = r["share"]
    rate = train.where(F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).collect()[0][0]
    val = scored.where((F.col("data_split") == "validation") & F.col(label).isNotNull())
    tm = metrics.threshold_metrics(val.withColumn("_all", F.lit(1)), ["_all"], score, label, threshold).collect()
    rm = metrics.rank_metrics(val.withColumn("_all", F.lit(1)), ["_all"], score, label).collect()
    return Baseline(
        cuts=cuts,
        expected_shares=expected,
        training_default_rate=None if rate is None else float(rate),
        baseline_recall=tm[0]["recall"] if tm else None,
        baseline_pr_auc=rm[0]["pr_auc"] if rm else None,
        threshold=threshold,
    )


def baseline_rows(spark, baseline: Baseline) -> DataFrame:
    """One row per score bin with the scalar baselines repeated."""
    rows = []
    for i, share in enumerate(baseline.expected_shares):
        upper = baseline.cuts[i] if i < len(baseline.cuts) else None
        rows.append(
            (i, upper, float(share), baseline.training_default_rate, baseline.baseline_recall, baseline.baseline_pr_auc)
        )
    return spark.createDataFrame(
        rows,
        "bin_index int, upper_cut double, expected_share double, training_default_rate double, "
        "baseline_recall double, baseline_pr_auc double",
    )


def baseline_from_rows(rows, threshold: float) -> Baseline:
    """Rebuilds a baseline from its stored bin rows."""
    rows = sorted(rows, key=lambda r: r["bin_index"])
    return Baseline(
        cuts=[r["upper_cut"] for r in rows if r["upper_cut"] is not None],
        expected_shares=[r["expected_share"] for r in rows],
        training_default_rate=rows[0]["training_default_rate"] if rows else None,
        baseline_recall=rows[0]["baseline_recall"] if rows else None,
        baseline_pr_auc=rows[0]["baseline_pr_auc"] if rows else None,
        threshold=threshold,
    )


def expected_frame(spark, baseline: Baseline) -> DataFrame:
    return spark.createDataFrame(
        [(i, float(s)) for i, s in enumerate(baseline.expected_shares)], "bin_index int, expected_share double"
    )


def score_bins(scored: DataFrame, score: str, baseline: Baseline, groups: Sequence[str] = GROUPS) -> DataFrame:
    cuts = drift.cuts_literal(baseline.cuts)
    return drift.bin_shares(scored, groups, score, cuts, F.lit(len(baseline.cuts) + 1))


def score_psi(scored: DataFrame, score: str, baseline: Baseline, groups: Sequence[str] = GROUPS) -> DataFrame:
    """PSI of each group's score distribution against the train shares, with status."""
    groups = list(groups)
    actual = score_bins(scored, score, baseline, groups)
    psi = drift.stability_index(actual, expected_frame(scored.sparkSession, baseline), groups)
    counts = scored.where(drift.finite(F.col(score))).groupBy(*groups).agg(F.count(F.lit(1)).alias("record_count"))
    return counts.join(psi, groups, "left").select(
        *groups, "record_count", F.col("index").alias("psi"), drift.drift_status(F.col("index")).alias("data_drift_status")
    )


def monthly_performance(scored: DataFrame, score: str, label: str, threshold: float, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Observation status and metrics per group; metrics only for observed groups."""
    groups = list(groups)
    counts = scored.groupBy(*groups).agg(
        F.count(F.col(label)).alias("labelled_record_count"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    labelled = scored.where(F.col(label).isNotNull())
    tm = metrics.threshold_metrics(labelled, groups, score, label, threshold).select(*groups, "precision", "recall", "f1_score")
    rm = metrics.rank_metrics(labelled, groups, score, label).select(*groups, "roc_auc", "pr_auc")
    status = (
        F.when(F.col("data_split") == "train", F.lit(IN_SAMPLE))
        .when((F.col("_pos") > 0) & (F.col("_neg") > 0), F.lit(OBSERVED))
        .otherwise(F.lit(PENDING))
    )
    joined = counts.withColumn("observation_status", status).join(tm, groups, "left").join(rm, groups, "left")
    observed = F.col("observation_status") == OBSERVED
    return joined.select(
        *groups,
        "observation_status",
        "labelled_record_count",
        *[F.when(observed, F.col(c)).alias(c) for c in ["roc_auc", "pr_auc", "precision", "recall", "f1_score"]],
    )


def performance_status(perf: DataFrame, baseline: Baseline, recall_floor: float = 0.70, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Grades observed groups against the validation baseline; others keep their status."""
    rec, pr = F.col("recall"), F.col("pr_auc")
    base_rec = F.lit(baseline.baseline_recall).cast("double")
    base_pr = F.lit(baseline.baseline_pr_auc).cast("double")
    graded = (
        F.when((rec < recall_floor) | (pr < base_pr - 0.10), F.lit(drift.SIGNIFICANT))
        .when((rec < base_rec - 0.05) | (pr < base_pr - 0.05), F.lit(drift.WATCH))
        .otherwise(F.lit(drift.STABLE))
    )
    status = F.when(F.col("observation_status") == OBSERVED, graded).otherwise(F.col("observation_status"))
    return perf.select(*groups, status.alias("performance_drift_status"))


def default_rate_shift(scored: DataFrame, score: str, label: str, baseline: Baseline, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Predicted rate over all rows, observed rate over labelled rows, and its shift."""
    groups = list(groups)
    train_rate = F.lit(baseline.training_default_rate).cast("double")
    agg = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count(F.col(label)).alias("labelled_record_count"),
        F.avg((F.col(score) >= F.lit(float(baseline.threshold))).cast("double")).alias("predicted_default_rate"),
        F.avg(F.col(label).cast("double")).alias("observed_default_rate"),
    )
    return agg.select(
        *groups,
        "record_count",
        "labelled_record_count",
        "predicted_default_rate",
        "observed_default_rate",
        train_rate.alias("training_default_rate"),
        (F.col("observed_default_rate") - train_rate).alias("default_rate_shift"),
    )


MONITORING_COLUMNS = [
    "snapshot_date",
    "data_split",
    "observation_status",
    "record_count",
    "labelled_record_count",
    "predicted_default_rate",
    "observed_default_rate",
    "training_default_rate",
    "default_rate_shift",
    "psi",
    "data_drift_status",
    "performance_drift_status",
    "monitoring_status",
    "roc_auc",
    "pr_auc",
    "precision",
    "recall",
    "f1_score",
]


def model_monitoring(scored: DataFrame, score: str, label: str, baseline: Baseline, groups: Sequence[str] = GROUPS) -> DataFrame:
    """One monitoring row per group: drift, performance and default-rate shift.

    The overall status is the score-drift status unless the group is
    observed, in which case it is the worse of drift and performance.
    """
    groups = list(groups)
    scored = scored.where(drift.finite(F.col(score)))
    psi = score_psi(scored, score, baseline, groups).drop("record_count")
    perf = monthly_performance(scored, score, label, baseline.threshold, groups)
    status = performance_status(perf, baseline, groups=groups)
    shift = default_rate_shift(scored, score, label, baseline, groups).drop("labelled_record_count")
    j = shift.join(psi, groups, "left").join(perf, groups, "left").join(status, groups, "left")
    overall = F.when(F.col("observation_status") != OBSERVED, F.col("data_drift_status")).otherwise(
        drift.worst_status(F.col("data_drift_status"), F.col("performance_drift_status"))
    )
    return j.withColumn("monitoring_status", overall).select(*groups, *MONITORING_COLUMNS[2:])


def _display_names(features: Sequence[str], suffix: str) -> dict[str, str]:
    return {f: (f[: -len(suffix)] if suffix and f.endswith(suffix) else f) for f in features}


def fit_feature_baseline(base: DataFrame, features: Sequence[str], suffix: str = "_std") -> DataFrame:
    """Per feature: train cuts, expected bin shares and population moments.

    One row per feature and bin: feature_name (without ``suffix``), cuts,
    bin_index, expected_share, baseline_mean, baseline_stddev.
    """
    names = _display_names(features, suffix)
    long = base.select(*[F.col(f).cast("double").alias(names[f]) for f in features]).unpivot(
        [], [names[f] for f in features], "feature_name", "value"
    )
    cuts = drift.collect_cuts(drift.drift_cuts(long, ["feature_name"], "value"), "feature_name")
    cut_map = drift.cuts_by_key_literal(cuts)
    row_cuts = F.coalesce(F.try_element_at(cut_map, F.col("feature_name")), F.array().cast("array<double>"))
    shares = drift.bin_shares(long, ["feature_name"], "value", row_cuts, F.size(row_cuts) + 1)
    fin = F.when(drift.finite(F.col("value")), F.col("value"))
    moments = long.groupBy("feature_name").agg(
        F.avg(fin).alias("baseline_mean"), F.stddev_pop(fin).alias("baseline_stddev")
    )
    out = moments.join(shares, "feature_name", "left").select(
        "feature_name",
        F.coalesce(F.try_element_at(cut_map, F.col("feature_name")), F.array().cast("array<double>")).alias("cuts"),
        "bin_index",
        F.col("share").alias("expected_share"),
        "baseline_mean",
        "baseline_stddev",
    )
    return out


def feature_drift_against(
    values: DataFrame,
    features: Sequence[str],
    baseline: DataFrame,
    groups: Sequence[str] = GROUPS,
    suffix: str = "_std",
) -> DataFrame:
    """Stability index per group and feature against a fitted feature baseline.

    Output: groups, feature_name, value_count (finite values), csi,
    drift_status and the baseline and current population moments.
    """
    groups = list(groups)
    names = _display_names(features, suffix)
    long = values.select(*groups, *[F.col(f).cast("double").alias(names[f]) for f in features]).unpivot(
        groups, [names[f] for f in features], "feature_name", "value"
    )
    cuts = {r["feature_name"]: list(r["cuts"]) for r in baseline.select("feature_name", "cuts").distinct().collect()}
    cut_map = drift.cuts_by_key_literal(cuts)
    row_cuts = F.coalesce(F.try_element_at(cut_map, F.col("feature_name")), F.array().cast("array<double>"))
    actual = drift.bin_shares(long, [*groups, "feature_name"], "value", row_cuts, F.size(row_cuts) + 1)
    expected = baseline.where(F.col("bin_index").isNotNull()).select("feature_name", "bin_index", "expected_share")
    index = drift.stability_index(actual, expected, [*groups, "feature_name"], ["feature_name"])
    fin = F.when(drift.finite(F.col("value")), F.col("value"))
    cur = long.groupBy(*groups, "feature_name").agg(
        F.count(fin).alias("value_count"), F.avg(fin).alias("current_mean"), F.stddev_pop(fin).alias("current_stddev")
    )
    moments = baseline.select("feature_name", "baseline_mean", "baseline_stddev").distinct()
    out = cur.join(index, [*groups, "feature_name"], "left").join(moments, ["feature_name"], "left")
    return out.select(
        *groups,
        "feature_name",
        "value_count",
        F.col("index").alias("csi"),
        drift.drift_status(F.col("index")).alias("drift_status"),
        "baseline_mean",
        "current_mean",
        "baseline_stddev",
        "current_stddev",
    )


def feature_drift(
    values: DataFrame,
    features: Sequence[str],
    baseline_filter,
    groups: Sequence[str] = GROUPS,
    suffix: str = "",
) -> DataFrame:
    """Stability index per group and feature against the rows ``baseline_filter`` selects."""
    base = fit_feature_baseline(values.where(baseline_filter), features, suffix)
    return feature_drift_against(values, features, base, groups, suffix)


def missing_shares(values: DataFrame, features: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Per group and feature, how many rows there are and how many lack the feature's value; one pass for all."""
    groups = list(groups)
    counts = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array(*[F.struct(F.lit(f).alias("feature_name"), F.count_if(F.col(f).isNull()).alias("missing_count")) for f in features]).alias("_m"),
    )
    return counts.select(*groups, "row_count", F.inline("_m"))


def drift_causes(values: DataFrame, features: Sequence[str], drifted: DataFrame, groups: Sequence[str] = GROUPS, suffix: str = "_std") -> DataFrame:
    """Tells drift that comes from missing values apart from drift of the values themselves.

    ``values`` has each feature as observed and, under its name with
    ``suffix``, as the model sees it, with missing values filled in. ``drifted``
    has the ``csi`` of the latter per group. Two more indexes against the train
    rows split it: one over having the value or not, one over the values of
    rows that have it, with cuts from such train rows.
    """
    groups = list(groups)
    missing = missing_shares(values, features, groups)
    train = missing.where(F.col("data_split") == "train").groupBy("feature_name").agg(F.sum("row_count").alias("_n"), F.sum("missing_count").alias("_m"))
    floor = F.lit(drift.EPSILON)
    index = F.lit(0.0)
    for share, expected in (
        (F.col("missing_share"), F.try_divide("_m", "_n")),
        (1 - F.col("missing_share"), 1 - F.try_divide("_m", "_n")),
    ):
        a, e = F.greatest(share, floor), F.greatest(F.coalesce(expected, F.lit(0.0)), floor)
        index = index + (a - e) * F.log(a / e)
    observed = values.select(*groups, *[F.when(F.col(f).isNotNull(), F.col(f + suffix)).alias(f + suffix) for f in features])
    present = feature_drift(observed, [f + suffix for f in features], F.col("data_split") == "train", groups, suffix)
    keys = [*groups, "feature_name"]
    joined = (
        drifted.select(*keys, F.col("csi").alias("csi_all"))
        .join(missing.withColumn("missing_share", F.col("missing_count") / F.col("row_count")), keys)
        .join(F.broadcast(train), "feature_name", "left")  # one row per feature
        .join(present.select(*keys, "value_count", "csi"), keys, "left")
    )
    both = (F.col("value_count") > 0) & (F.col("_n") > F.col("_m"))
    out = joined.select(*keys, "missing_share", index.alias("missing_index"), "csi_all", F.when(both, F.col("csi")).alias("csi_present"))
    cause = (
        F.when(F.col("csi_all") < 0.10, "none")
        .when(F.col("csi_present").isNull() | (F.col("missing_index") > F.col("csi_present")), "missing_data")
        .otherwise("changed_values")
    )
    return out.withColumn("cause", cause)


def exposure_weighted_loss(scored: DataFrame, amount: str, probability: str, label: str, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Exposure, expected defaulted amount (probability times amount) and, for
    labelled loans, the observed defaulted amount, per group."""
    groups = list(groups)
    amt = F.col(amount)
    labelled = F.col(label).isNotNull()
    agg = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(amt).alias("exposure"),
        F.sum(F.col(probability) * amt).alias("expected_default_amount"),
        F.sum(F.when(labelled, amt)).alias("labelled_exposure"),
        F.sum(F.when(F.col(label) == 1, amt).when(labelled, F.lit(0.0))).alias("observed_default_amount"),
    )
    return agg.select(
        *groups,
        "loan_count",
        "exposure",
        "expected_default_amount",
        F.when(F.col("exposure") != 0, F.col("expected_default_amount") / F.col("exposure")).alias("expected_loss_rate"),
        "labelled_exposure",
        "observed_default_amount",
        F.when(F.col("labelled_exposure") != 0, F.col("observed_default_amount") / F.col("labelled_exposure")).alias(
            "observed_loss_rate"
        ),
    )


def calibration_bins(scored: DataFrame, probability: str, label: str, bins: int = 10, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Reliability table: per group and equal-width probability bin, the mean
    predicted probability beside the observed default rate of labelled loans.

    Bins are fixed ranges of the probability itself ([0, 0.1), ..., [0.9, 1]),
    so no ordering of the loans is needed.
    """
    groups = list(groups)
    b = F.least(F.greatest(F.floor(F.col(probability) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    rows = scored.where(F.col(probability).isNotNull()).withColumn("probability_bin", b)
    agg = rows.groupBy(*groups, "probability_bin").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.avg(probability).alias("mean_probability"),
        F.count(F.col(label)).alias("labelled_count"),
        F.avg(F.col(label).cast("double")).alias("observed_default_rate"),
    )
    return agg.select(
        *groups,
        "probability_bin",
        (F.col("probability_bin") / F.lit(float(bins))).alias("bin_lower"),
        ((F.col("probability_bin") + 1) / F.lit(float(bins))).alias("bin_upper"),
        "loan_count",
        "mean_probability",
        "labelled_count",
        "observed_default_rate",
        (F.col("observed_default_rate") - F.col("mean_probability")).alias("calibration_gap"),
    )
