"""Drift, performance and report jobs over a deterministic delay score.

The delay score ranks loans by how late the applicant paid before the
application: ``min(max(Delay_from_due_date, 0), 70) / 70``. It needs no
fitted model, so every monitoring and report job can run, and be checked
exactly, before any model exists. The same operators run on the deployed
champion's probabilities in ``plans.modelling``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.operators import drift, metrics, monitoring
from arrearscope.plans import schema as S
from arrearscope.plans.mart import LoanMart

DECISION_THRESHOLD = metrics.threshold_grid()[33]
SCORE = "score"


def delay_score() -> F.Column:
    return F.least(F.greatest(F.col("Delay_from_due_date"), F.lit(0.0)), F.lit(70.0)) / F.lit(70.0)


def scored_loans(m: LoanMart) -> DataFrame:
    """Feature-store loans with a delay score, left-joined to their labels.

    Stored once per mart: every monitoring job scans this narrow table
    instead of re-joining the feature and label stores.
    """

    def build() -> DataFrame:
        fs = m.feature_store().select("loan_id", "snapshot_date", "data_split", delay_score().alias(SCORE))
        labels = m.label_store().select("loan_id", "label")
        return fs.where(F.col(SCORE).isNotNull()).join(labels, "loan_id", "left")

    return m.stored("gold", "delay_scores", build, partition_by=["snapshot_date"])


def labelled_loans(m: LoanMart) -> DataFrame:
    return scored_loans(m).where(F.col("label").isNotNull())


def baseline_table(m: LoanMart) -> DataFrame:
    def build() -> DataFrame:
        b = monitoring.fit_baseline(scored_loans(m), SCORE, "label", DECISION_THRESHOLD)
        return monitoring.baseline_rows(m.spark, b)

    return m.stored("models", "drift_baseline/delay_score", build)


def baseline(m: LoanMart) -> monitoring.Baseline:
    return monitoring.baseline_from_rows(baseline_table(m).collect(), DECISION_THRESHOLD)


def _mart(spark: SparkSession, source_dir: str) -> LoanMart:
    return LoanMart(spark, source_dir)


# --- metrics ---------------------------------------------------------------


def threshold_metrics(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 of the delay score at a fixed threshold, per split."""
    return metrics.threshold_metrics(labelled_loans(_mart(spark, source_dir)), ["data_split"], SCORE, "label", threshold)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC of the delay score per split, ties counting half."""
    r = metrics.rank_metrics(labelled_loans(_mart(spark, source_dir)), ["data_split"], SCORE, "label")
    return r.select("data_split", "row_count", "positive_count", "roc_auc")


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average precision (reported as PR-AUC) of the delay score per split."""
    r = metrics.rank_metrics(labelled_loans(_mart(spark, source_dir)), ["data_split"], SCORE, "label")
    return r.select("data_split", "row_count", "positive_count", "pr_auc")


def threshold_search(spark: SparkSession, source_dir: str, recall_floor: float = 0.70) -> DataFrame:
    """Grid threshold maximising F1 under a recall floor, per split."""
    return metrics.threshold_search(labelled_loans(_mart(spark, source_dir)), ["data_split"], SCORE, "label", recall_floor=recall_floor)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly confusion matrix of labelled loans at the decision threshold."""
    m = _mart(spark, source_dir)
    fs = m.feature_store().select("loan_id", "snapshot_date", "data_split", delay_score().alias(SCORE))
    labels = m.label_store().select("loan_id", "snapshot_date", "label")
    j = fs.where(F.col(SCORE).isNotNull()).join(labels, ["loan_id", "snapshot_date"], "inner")
    return metrics.confusion_matrix(j, ["snapshot_date", "data_split"], SCORE, "label", DECISION_THRESHOLD)


# --- drift -----------------------------------------------------------------


def drift_bin_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score bin cuts from the train loans, one row per cut."""
    b = baseline(_mart(spark, source_dir))
    return spark.createDataFrame([(i + 1, float(c)) for i, c in enumerate(b.cuts)], "cut_index int, cut double")


def bin_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's and split's scores per drift bin, empty bins included."""
    m = _mart(spark, source_dir)
    return monitoring.score_bins(scored_loans(m), SCORE, baseline(m)).select(
        "snapshot_date", "data_split", "bin_index", "bin_count", "share"
    )


def score_psi(spark: SparkSession, source_dir: str) -> DataFrame:
    """PSI of each month's and split's scores against the train population."""
    m = _mart(spark, source_dir)
    return monitoring.score_psi(scored_loans(m), SCORE, baseline(m))


def drift_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training baselines: score bins and shares, default rate, validation recall and PR-AUC.

    Stored under the version of the score it belongs to.
    """
    return baseline_table(_mart(spark, source_dir))


def monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed performance per month and split once labels exist."""
    m = _mart(spark, source_dir)
    return monitoring.monthly_performance(scored_loans(m), SCORE, "label", DECISION_THRESHOLD)


def performance_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed months graded against the validation baseline."""
    m = _mart(spark, source_dir)
    perf = monitoring.monthly_performance(scored_loans(m), SCORE, "label", DECISION_THRESHOLD)
    return monitoring.performance_status(perf, baseline(m))


def default_rate_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted and observed default rates per month and split, and the shift from train."""
    m = _mart(spark, source_dir)
    return monitoring.default_rate_shift(scored_loans(m), SCORE, "label", baseline(m))


def model_monitoring_frame(m: LoanMart) -> DataFrame:
    return m.stored(
        "gold", "delay_score_monitoring", lambda: monitoring.model_monitoring(scored_loans(m), SCORE, "label", baseline(m))
    )


def model_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """One monitoring row per month and split with an overall status."""
    return model_monitoring_frame(_mart(spark, source_dir))


def feature_csi_frame(m: LoanMart) -> DataFrame:
    def build() -> DataFrame:
        mfs = m.model_feature_store()
        std = [f"{c}_std" for c in S.NUMERIC_FEATURES]
        out = monitoring.feature_drift(mfs, std, F.col("data_split") == "train", suffix="_std")
        return out.drop("value_count")

    return m.stored("gold", "feature_csi", build)


def feature_csi(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSI of every scaled numeric feature per month and split against train."""
    return feature_csi_frame(_mart(spark, source_dir))


def drift_cause_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each drifted feature drifted because its source had gaps or because applicants changed."""
    m = _mart(spark, source_dir)
    return monitoring.drift_causes(m.model_feature_store(), S.NUMERIC_FEATURES, feature_csi_frame(m))


def clickstream_signal_drift(spark: SparkSession, source_dir: str, baseline_year: int = 2023) -> DataFrame:
    """Stability of each behaviour signal's monthly customer means against the baseline year."""
    monthly = _mart(spark, source_dir).clickstream_monthly()
    out = monitoring.feature_drift(monthly, S.SIGNALS, F.year("snapshot_date") == baseline_year, groups=["snapshot_date"])
    return out.select("snapshot_date", "feature_name", F.col("value_count").alias("customer_months"), F.col("csi").alias("psi"), "drift_status")


# --- reports ---------------------------------------------------------------


def _pick_month(df: DataFrame, month: str | None):
    months = df.select("snapshot_date").distinct()
    if month is not None:
        hit = months.where(F.col("snapshot_date") == F.lit(month).cast("date")).limit(1).collect()
        if hit:
            return hit[0][0]
    latest = months.agg(F.max("snapshot_date")).collect()[0][0]
    return latest


def _round4(c: str) -> F.Column:
    return F.when(drift.finite(F.col(c)), F.round(F.col(c), 4)).alias(c)


def month_summary(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    """Headline figures for one month (the latest when absent): statuses, rounded metrics, drifting features."""
    m = _mart(spark, source_dir)
    mon = model_monitoring_frame(m)
    picked = _pick_month(mon, month)
    csi = feature_csi_frame(m).where(F.col("snapshot_date") == F.lit(picked))
    counts = csi.groupBy("snapshot_date", "data_split").agg(
        F.count_if(F.col("drift_status") == drift.WATCH).alias("watch_features"),
        F.count_if(F.col("drift_status") == drift.SIGNIFICANT).alias("significant_features"),
    )
    rows = mon.where(F.col("snapshot_date") == F.lit(picked))
    j = rows.join(counts, ["snapshot_date", "data_split"], "left")
    return j.select(
        "snapshot_date",
        "data_split",
        "monitoring_status",
        "data_drift_status",
        "performance_drift_status",
        *[_round4(c) for c in ["roc_auc", "pr_auc", "precision", "recall", "f1_score", "psi"]],
        F.col("record_count").alias("prediction_count"),
        F.coalesce("watch_features", F.lit(0)).cast("long").alias("watch_features"),
        F.coalesce("significant_features", F.lit(0)).cast("long").alias("significant_features"),
    )


def top_drift_in_month(spark: SparkSession, source_dir: str, month: str | None = None, k: int = 15) -> DataFrame:
    """The month's most drifted features by CSI, per split (the latest month when absent)."""
    csi = feature_csi_frame(_mart(spark, source_dir))
    picked = _pick_month(csi, month)
    rows = csi.where(F.col("snapshot_date") == F.lit(picked))
    w = Window.partitionBy("data_split").orderBy(F.desc_nulls_last("csi"), F.asc("feature_name"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("snapshot_date", "data_split", F.col("rank").cast("int"), "feature_name", "csi", "drift_status")


def top_drift_overall(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Features whose worst monthly CSI is highest over the whole history."""
    csi = feature_csi_frame(_mart(spark, source_dir))
    worst = csi.groupBy("feature_name").agg(F.max("csi").alias("max_csi"))
    first = (
        csi.join(worst, "feature_name")
        .where(F.col("csi") == F.col("max_csi"))
        .groupBy("feature_name")
        .agg(F.min("snapshot_date").alias("worst_month"))
    )
    j = worst.join(first, "feature_name", "left")
    w = Window.orderBy(F.desc_nulls_last("max_csi"), F.asc("feature_name"))
    # One row per feature: the ordering window spans a table bounded by the feature count.
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "feature_name", "max_csi", "worst_month")


def monitoring_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deployed-period (out-of-time) months, or validation and test when there are none."""
    mon = model_monitoring_frame(_mart(spark, source_dir))
    oot = mon.where(F.col("data_split") == "oot")
    kept = oot if oot.limit(1).count() > 0 else mon.where(F.col("data_split").isin("validation", "test"))
    return kept.select(
        "snapshot_date", "data_split", "recall", "pr_auc", "psi", "predicted_default_rate", "observed_default_rate"
    ).orderBy("snapshot_date", "data_split")


def alerts_frame(mon: DataFrame, csi: DataFrame) -> DataFrame:
    sig = (
        csi.where(F.col("drift_status") == drift.SIGNIFICANT)
        .select("snapshot_date", "data_split")
        .distinct()
        .withColumn("csi_significant", F.lit(True))
    )
    j = mon.join(sig, ["snapshot_date", "data_split"], "left")
    psi_watch = F.coalesce(F.col("psi") > 0.10, F.lit(False))
    psi_sig = F.coalesce(F.col("psi") > 0.25, F.lit(False))
    csi_sig = F.coalesce(F.col("csi_significant"), F.lit(False))
    perf = F.coalesce(F.col("performance_drift_status") != drift.STABLE, F.lit(True))
    action = F.when(perf, "escalate").when(psi_watch | psi_sig | csi_sig, "investigate").otherwise("continue")
    return j.select(
        "snapshot_date",
        "data_split",
        psi_watch.alias("psi_watch"),
        psi_sig.alias("psi_significant"),
        csi_sig.alias("csi_significant"),
        perf.alias("performance_alert"),
        action.alias("action"),
    )


def monitoring_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computed alert flags and the recommended action per monitored month and split."""
    m = _mart(spark, source_dir)
    return alerts_frame(model_monitoring_frame(m), feature_csi_frame(m))
