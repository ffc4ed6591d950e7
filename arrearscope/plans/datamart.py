"""Data-mart jobs: landing, cleaning, audit, profiling, labels and features.

Each job takes the Spark session and the folder holding the raw sources
(``attributes``, ``financials``, ``clickstream``, ``lms`` as Parquet) and
returns a DataFrame. Jobs that produce a layer table store it through
``LoanMart`` and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.functions import (
    clean_category,
    clean_display_text,
    clean_numeric,
    duration_months,
    event_month,
    fill_unknown,
    iso_date,
    list_item_count,
    month_index,
    normalize_list_text,
    to_int,
    valid_ssn,
)
from arrearscope.operators import cleaning, features, preprocessing
from arrearscope.plans import schema as S
from arrearscope.plans.mart import LoanMart
from arrearscope.sources import MonthTable, landed_month_counts


def mart(spark: SparkSession, source_dir: str, **kwargs) -> LoanMart:
    return LoanMart(spark, source_dir, **kwargs)


# --- landing and clean tables ------------------------------------------------


def raw_source_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the four raw sources unchanged, month-partitioned; rows per raw month."""
    m = mart(spark, source_dir, rebuild=True, from_bronze=True)
    counts = None
    for name in S.SOURCES:
        landed = m.bronze(name)
        c = landed_month_counts(landed, name)
        counts = c if counts is None else counts.unionByName(c)
    return counts


def landed_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the four sources and measures every column, to reconcile it with what was delivered.

    Per source and column: rows, cells with a value, different values and
    characters over all cells.
    """
    m = mart(spark, source_dir, rebuild=True, from_bronze=True)
    out = None
    for name in S.SOURCES:
        landed = m.bronze(name)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in landed.columns]))
        values = landed.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
        counts = values.groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("value_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("character_count"),
        )
        counts = counts.select(F.lit(name).alias("source"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def silver_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean demographics, one typed row per customer and month."""
    return mart(spark, source_dir).silver("attributes")


def silver_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean credit profiles, one typed row per customer and month."""
    return mart(spark, source_dir).silver("financials")


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean clickstream events, every event kept."""
    return mart(spark, source_dir).silver("clickstream")


def silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean loan ledger, one typed row per loan, instalment and month."""
    return mart(spark, source_dir).silver("lms")


def cleaning_audit_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every nulled or rewritten cell of attributes and financials (also exported as CSV)."""
    return mart(spark, source_dir).audit()


def audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed cells and distinct customers per source, column, rule and month."""
    return cleaning.audit_summary(mart(spark, source_dir).audit())


def clean_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 financial measures as doubles, per raw row."""
    raw = mart(spark, source_dir).source("financials")
    return raw.select("Customer_ID", "snapshot_date", *[clean_numeric(c).alias(c) for c in S.FINANCIAL_MEASURES])


def clean_category_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial categoricals with placeholders as NULL, and a variant filled with 'Unknown'."""
    raw = mart(spark, source_dir).source("financials")
    cols = []
    for c in ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour", "Credit_History_Age"]:
        cols += [clean_category(c).alias(c), fill_unknown(c).alias(f"{c}_filled")]
    return raw.select("Customer_ID", "snapshot_date", *cols)


def attributes_text_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity and display texts of demographics, per raw row."""
    raw = mart(spark, source_dir).source("attributes")
    return raw.select(
        clean_category("Customer_ID").alias("Customer_ID"),
        "snapshot_date",
        clean_category("Name").alias("Name"),
        valid_ssn("SSN").alias("SSN"),
        valid_ssn("SSN").isNotNull().alias("ssn_valid"),
        clean_display_text("Occupation").alias("Occupation"),
    )


def range_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed values outside each range rule, with the kept extremes."""
    m = mart(spark, source_dir)
    return cleaning.range_rule_report(m.source("attributes"), "attributes", S.ATTRIBUTE_RANGES).unionByName(
        cleaning.range_rule_report(m.source("financials"), "financials", S.FINANCIAL_RANGES)
    )


def loan_type_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw loan-type lists with their normalised text and item count."""
    raw = mart(spark, source_dir).source("financials")
    counts = raw.groupBy(F.col("Type_of_Loan").alias("raw_text")).agg(F.count(F.lit(1)).alias("row_count"))
    norm = normalize_list_text("raw_text")
    return counts.select(
        "raw_text",
        norm.alias("normalized_text"),
        list_item_count(norm).alias("item_count"),
        "row_count",
    )


def rejected_row_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source, month and outcome of cleaning; the rows not kept are stored as they came."""
    m = mart(spark, source_dir)
    out = None
    for name in S.SOURCES:
        dropped = m.quarantine(name).groupBy("snapshot_date", "outcome").agg(F.sum("repeats").alias("row_count"))
        kept = m.silver(name).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count")).withColumn("outcome", F.lit(cleaning.KEPT))
        counts = dropped.unionByName(kept).select(F.lit(name).alias("source"), "snapshot_date", "outcome", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


# --- profiling ---------------------------------------------------------------


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw source and column: rows, and values that are NULL or blank."""
    m = mart(spark, source_dir)
    out = None
    for name in S.SOURCES:
        raw = m.source(name)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c).isNull() | (F.trim(F.col(c), F.lit(" \t\n\r\f\v")) == "")).alias("missing_count"),
            )
            for c in raw.columns
        ]
        prof = raw.agg(F.count(F.lit(1)).alias("row_count"), F.array(*entries).alias("cols")).select(
            F.lit(name).alias("table_name"), "row_count", F.inline("cols")
        )
        prof = prof.select(
            "table_name",
            "column_name",
            "row_count",
            "missing_count",
            F.when(F.col("row_count") > 0, F.col("missing_count") / F.col("row_count")).alias("missing_share"),
        )
        out = prof if out is None else out.unionByName(prof)
    return out


def duplicate_keys(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned keys that occur more than once; with ``strict`` any repeat fails the job."""
    m = mart(spark, source_dir)
    specs = [
        ("attributes", {"Customer_ID": clean_category("Customer_ID"), "snapshot_date": F.col("_snap")}),
        ("financials", {"Customer_ID": clean_category("Customer_ID"), "snapshot_date": F.col("_snap")}),
        (
            "lms",
            {
                "loan_id": clean_category("loan_id"),
                "installment_num": to_int(clean_numeric("installment_num")),
                "snapshot_date": F.col("_snap"),
            },
        ),
    ]
    out = None
    for name, keys in specs:
        raw = m.source(name)
        raw_cols = raw.columns
        typed = raw.withColumn("_snap", iso_date("snapshot_date")).select(
            *[v.alias(f"k_{k}") for k, v in keys.items()], *raw_cols
        )
        key_cols = [f"k_{k}" for k in keys]
        typed = typed.dropna(subset=key_cols)
        # Find repeated keys on the narrow key columns first; only their rows are
        # then compared in full to count distinct raw rows.
        repeated = typed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        rows = typed.join(repeated.select(*key_cols), key_cols, "left_semi")
        distinct_rows = rows.groupBy(*key_cols, *raw_cols).agg(F.count(F.lit(1)).alias("_n"))
        dup = distinct_rows.groupBy(*key_cols).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        dup = dup.select(
            F.lit(name).alias("table_name"),
            (F.col("k_Customer_ID") if "Customer_ID" in keys else F.lit(None).cast("string")).alias("Customer_ID"),
            (F.col("k_loan_id") if "loan_id" in keys else F.lit(None).cast("string")).alias("loan_id"),
            (F.col("k_installment_num") if "installment_num" in keys else F.lit(None).cast("int")).alias("installment_num"),
            F.col("k_snapshot_date").alias("snapshot_date"),
            "occurrences",
            "distinct_rows",
        )
        out = dup if out is None else out.unionByName(dup)
    if strict and out.limit(1).count() > 0:
        raise ValueError("repeated keys found in the raw sources")
    return out


MOMENT_COLUMNS = {
    "attributes": ["Age"],
    "financials": S.FINANCIAL_MEASURES,
    "clickstream": S.SIGNALS,
    "lms": ["tenure", "installment_num", *S.LOAN_AMOUNTS],
}


def profile_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every numeric clean column."""
    m = mart(spark, source_dir)
    out = None
    for name, cols in MOMENT_COLUMNS.items():
        df = m.silver(name)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("non_null_count"),
                F.avg(F.col(c).cast("double")).alias("mean"),
                F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
            )
            for c in cols
        ]
        prof = df.agg(F.array(*entries).alias("cols")).select(F.lit(name).alias("table_name"), F.inline("cols"))
        out = prof if out is None else out.unionByName(prof)
    return out


IQR_SCHEMA = (
    "table_name string, column_name string, non_null_count long, q1 double, q3 double, iqr double, "
    "lower_fence double, upper_fence double, outlier_count long"
)


def profile_iqr_outliers(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, 1.5 IQR fences and strict outlier counts per numeric clean column.

    Quartiles of all columns come from one ``percentile_approx`` pass; the
    fences then return as literals for a single counting pass.
    """
    m = mart(spark, source_dir)
    out = None
    for name, cols in MOMENT_COLUMNS.items():
        df = m.silver(name)
        q = df.agg(
            *[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
        ).collect()[0]
        fences = {}
        for i, c in enumerate(cols):
            qs = q[f"q{i}"]
            if qs is None or qs[0] is None:
                continue
            q1, q3 = float(qs[0]), float(qs[1])
            iqr = q3 - q1
            fences[c] = (q1, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
        if not fences:
            continue
        entries = []
        for c, (q1, q3, iqr, lo, hi) in fences.items():
            v = F.col(c).cast("double")
            entries.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count(v).alias("non_null_count"),
                    F.lit(q1).alias("q1"),
                    F.lit(q3).alias("q3"),
                    F.lit(iqr).alias("iqr"),
                    F.lit(lo).alias("lower_fence"),
                    F.lit(hi).alias("upper_fence"),
                    F.count_if((v < lo) | (v > hi)).alias("outlier_count"),
                )
            )
        prof = df.agg(F.array(*entries).alias("cols")).select(F.lit(name).alias("table_name"), F.inline("cols"))
        out = prof if out is None else out.unionByName(prof)
    return spark.createDataFrame([], IQR_SCHEMA) if out is None else out


# --- behaviour and coverage -------------------------------------------------


def clickstream_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event count and mean of each signal per customer and filing month."""
    return mart(spark, source_dir).clickstream_monthly()


def clickstream_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clickstream month: events, customers, top customer's share, applicant coverage."""
    m = mart(spark, source_dir)
    monthly = m.clickstream_monthly()
    per_month = monthly.groupBy("snapshot_date").agg(
        F.sum("event_count").alias("event_count"),
        F.count(F.lit(1)).alias("customer_count"),
        F.max("event_count").alias("_top"),
    )
    att = m.silver("attributes").select("Customer_ID", "snapshot_date")
    seen = monthly.select("Customer_ID", "snapshot_date", F.lit(1).alias("_seen"))
    cover = (
        att.join(seen, ["Customer_ID", "snapshot_date"], "left")
        .groupBy("snapshot_date")
        .agg(F.avg(F.coalesce(F.col("_seen"), F.lit(0)).cast("double")).alias("applicant_coverage"))
    )
    return per_month.join(cover, "snapshot_date", "left").select(
        "snapshot_date",
        "event_count",
        "customer_count",
        (F.col("_top") / F.col("event_count")).alias("top_customer_share"),
        "applicant_coverage",
    )


def late_clickstream_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events filed under a later (or earlier) month than the one they happened in."""
    ev = mart(spark, source_dir).silver("clickstream")
    em = event_month("event_time")
    gap = month_index("snapshot_date") - month_index(em)
    flagged = ev.select("snapshot_date", em.alias("_em"), gap.alias("_gap"))
    return flagged.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("_gap") > 0).alias("late_count"),
        F.count_if(F.col("_gap") < 0).alias("early_count"),
        F.count_if(F.col("_em").isNull()).alias("unknown_count"),
        (F.count_if(F.col("_gap") > 0) / F.count(F.lit(1))).alias("late_share"),
        F.coalesce(F.max(F.when(F.col("_gap") > 0, F.col("_gap"))), F.lit(0)).cast("int").alias("max_lateness_months"),
    )


def feature_join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application month, the share of loans matching each same-month profile source."""
    m = mart(spark, source_dir)
    keys = ["Customer_ID", "snapshot_date"]
    apps = m.applications().select("loan_id", *keys)
    flags = (
        apps.join(m.silver("attributes").select(*keys, F.lit(1).alias("_a")), keys, "left")
        .join(m.silver("financials").select(*keys, F.lit(1).alias("_f")), keys, "left")
        .join(m.clickstream_monthly().select(*keys, F.lit(1).alias("_c")), keys, "left")
    )
    a, f, c = (F.col(x).isNotNull() for x in ("_a", "_f", "_c"))
    n = F.count(F.lit(1))
    return flags.groupBy("snapshot_date").agg(
        n.alias("loan_count"),
        (F.count_if(a) / n).alias("attributes_share"),
        (F.count_if(f) / n).alias("financials_share"),
        (F.count_if(c) / n).alias("clickstream_share"),
        (F.count_if(a & f & c) / n).alias("all_share"),
    )


# --- loans, labels and features ----------------------------------------------


def loan_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months on book, missed instalments, first missed date and days past due per ledger row."""
    d = mart(spark, source_dir).delinquency()
    return d.select("loan_id", "installment_num", "snapshot_date", "mob", "installments_missed", "first_missed_date", "dpd")


def loan_applications(
    spark: SparkSession, source_dir: str, start_date: str | None = None, end_date: str | None = S.DEFAULT_APPLICATION_END
) -> DataFrame:
    """One application row per loan within the inclusive month range."""
    return features.loan_applications(mart(spark, source_dir).silver("lms"), start_date, end_date)


def label_store_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default label per loan: 30+ days past due at the sixth instalment month."""
    return mart(spark, source_dir).label_store().select(
        "loan_id", "Customer_ID", "snapshot_date", "label_observation_date", "label", "label_def"
    )


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label-stratified hash-ordered development split, out-of-time from 2024."""
    return mart(spark, source_dir).split_assignments()


def monthly_default_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application month: applications, labelled, defaults, default rate, pending."""
    m = mart(spark, source_dir)
    apps = m.applications().select("loan_id", "snapshot_date")
    labels = m.label_store().select("loan_id", "label")
    j = apps.join(labels, "loan_id", "left")
    agg = j.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("application_count"),
        F.count("label").alias("labelled_count"),
        F.count_if(F.col("label") == 1).alias("default_count"),
    )
    return agg.select(
        "snapshot_date",
        "application_count",
        "labelled_count",
        "default_count",
        F.when(F.col("labelled_count") > 0, F.col("default_count") / F.col("labelled_count")).alias("default_rate"),
        (F.col("application_count") - F.col("labelled_count")).alias("pending_count"),
    )


def vintage_dpd_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vintage and month on book: loans, share in arrears, share 30+ days past due."""
    m = mart(spark, source_dir)
    apps = m.applications().select("loan_id", F.col("snapshot_date").alias("vintage"))
    d = m.delinquency().where(F.col("mob").isNotNull()).select("loan_id", "mob", "dpd")
    per_loan = d.join(apps, "loan_id", "inner").groupBy("vintage", "mob", "loan_id").agg(F.max("dpd").alias("dpd"))
    n = F.count(F.lit(1))
    return per_loan.groupBy("vintage", "mob").agg(
        n.alias("loan_count"),
        (F.count_if(F.col("dpd") > 0) / n).alias("arrears_share"),
        (F.count_if(F.col("dpd") >= 30) / n).alias("dpd30_share"),
    )


def vintage_loss_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vintage and month on book, the share of the lent amount written off so far at 90 days past due."""
    m = mart(spark, source_dir)
    return features.loss_curve(m.delinquency(), m.applications())


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows whose instalment number, balance or overdue amount does not follow from the row before."""
    return features.ledger_breaks(mart(spark, source_dir).silver("lms"))


def credit_history_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit history age text as a number of months, per clean credit profile."""
    fin = mart(spark, source_dir).silver("financials")
    return fin.select(
        "Customer_ID", "snapshot_date", "Credit_History_Age", duration_months("Credit_History_Age").alias("Credit_History_Months")
    )


def financial_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affordability ratios per application from the same month's credit profile."""
    m = mart(spark, source_dir)
    apps = m.applications()
    fin = features.financial_features(m.silver("financials"))
    j = features.loan_to_income(apps.join(fin, ["Customer_ID", "snapshot_date"], "left"))
    return j.select("loan_id", *S.RATIO_COLUMNS)


def feature_store_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leakage-safe application-time features per loan with its data split."""
    return mart(spark, source_dir).feature_store().select(*S.FEATURE_STORE_COLUMNS)


def split_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, labelled loans and default rate per data split."""
    m = mart(spark, source_dir)
    j = m.feature_store().select("loan_id", "data_split").join(m.label_store().select("loan_id", "label"), "loan_id", "left")
    return (
        j.groupBy("data_split")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.count("label").alias("labelled_count"),
            F.avg(F.col("label").cast("double")).alias("default_rate"),
        )
        .orderBy("data_split")
    )


def split_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last month, month count and a readable period label per split."""
    fs = mart(spark, source_dir).feature_store()
    agg = fs.groupBy("data_split").agg(
        F.min("snapshot_date").alias("first_month"),
        F.max("snapshot_date").alias("last_month"),
        F.countDistinct("snapshot_date").alias("month_count"),
    )
    first = F.date_format("first_month", "MMM yyyy")
    last = F.date_format("last_month", "MMM yyyy")
    label = F.when(F.col("first_month") == F.col("last_month"), first).otherwise(F.concat(first, F.lit("-"), last))
    return agg.select("data_split", "first_month", "last_month", "month_count", label.alias("period_label"))


# --- preprocessing ----------------------------------------------------------


def fit_numeric_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-feature median, caps (discrete percentiles), mean and deviation from train loans."""
    return mart(spark, source_dir).numeric_stats()


def fit_numeric_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As fit_numeric_stats with approximate quantiles of bounded rank error."""
    return mart(spark, source_dir).numeric_stats_approx()


def apply_numeric_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed, capped, standardised numeric features of every loan."""
    mfs = mart(spark, source_dir).model_feature_store()
    return mfs.select("loan_id", *[f"{c}_std" for c in S.NUMERIC_FEATURES])


def fit_category_vocab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-10 training vocabulary per categorical feature with Unknown, Other and safe names."""
    return mart(spark, source_dir).categorical_mappings().select("feature_name", "category_value", "encoded_column_name")


def apply_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan and categorical feature, the vocabulary entry whose one-hot flag is set."""
    m = mart(spark, source_dir)
    vocab = m.categorical_mappings().collect()
    return preprocessing.one_hot_long(m.feature_store(), vocab)


def model_feature_store_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature store plus train-fitted scaled and one-hot columns, every loan."""
    return mart(spark, source_dir).model_feature_store()


def modelling_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model inputs and labels of the train, validation and test loans."""
    return mart(spark, source_dir).modelling_set()


# --- the layered refresh --------------------------------------------------------


def medallion_refresh(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Rebuilds landing, clean tables, audit, labels, features and model features in order.

    Each layer reads the previous layer's stored output; a complete stored
    table is skipped unless ``rebuild`` is set, and a partly written one is
    redone. Returns the stored row count of every table.
    """
    m = mart(spark, source_dir, rebuild=rebuild, from_bronze=True)
    tables = []
    for name in S.SOURCES:
        tables.append(("bronze", name, m.bronze(name)))
    for name in S.SOURCES:
        tables.append(("silver", name, m.silver(name)))
    tables.append(("silver", "cleaning_audit_log", m.audit()))
    tables.append(("gold", "label_store", m.label_store()))
    tables.append(("gold", "feature_store", m.feature_store()))
    tables.append(("gold", "numeric_stats", m.numeric_stats()))
    tables.append(("gold", "categorical_mappings", m.categorical_mappings()))
    tables.append(("gold", "model_feature_store", m.model_feature_store()))
    rows = [(layer, name, df.count()) for layer, name, df in tables]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")



# --- monthly delivery of the ledger ------------------------------------------

UPSERT_COLUMNS = [
    "loan_id",
    "installment_num",
    "snapshot_date",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
]


def upsert_loan_months(raw: DataFrame, path: str, month: str | None = None) -> None:
    """Cleans a ledger delivery and replaces one month of the stored ledger, or all of it.

    With ``month`` the delivery must hold that month only: rows of another
    month are rejected and an empty delivery fails. Other stored months are
    never touched, and repeating a delivery leaves the table unchanged. Without
    it the delivery is the whole ledger, so months it lacks vanish.
    """
    clean = cleaning.clean_loans(raw, S.LOAN_AMOUNTS)
    if month is not None:
        target = F.lit(month).cast("date")
        if clean.where(F.col("snapshot_date") != target).limit(1).count() > 0:
            raise ValueError(f"delivery for {month} holds rows of other months")
        if clean.limit(1).count() == 0:
            raise ValueError(f"delivery for {month} is empty")
    MonthTable(raw.sparkSession, path).replace(clean.select(*UPSERT_COLUMNS), None if month is None else [month])


def read_loan_months(spark: SparkSession, path: str) -> DataFrame:
    return MonthTable(spark, path).read()


def silver_loans_month_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored clean ledger after upserting every delivered month once."""
    m = mart(spark, source_dir)
    path = f"{m.home}/silver/lms_by_month"
    upsert_loan_months(m.source("lms"), path)
    return read_loan_months(spark, path)


# --- portfolio roll rates -----------------------------------------------------

ARREARS_BUCKETS = [(0, "current"), (30, "1-29"), (60, "30-59"), (90, "60-89")]


def arrears_bucket(dpd: F.Column) -> F.Column:
    """Days-past-due band: current, 1-29, 30-59, 60-89 or 90+."""
    out = F.when(dpd <= 0, F.lit("current"))
    for upper, name in ARREARS_BUCKETS[1:]:
        out = out.when(dpd < upper, F.lit(name))
    return out.otherwise(F.lit("90+"))


def roll_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month movement of ledger loans between arrears bands.

    Each loan-month (its largest days past due that month) is paired with the
    same loan's previous calendar month; per month, the count of loans moving
    from each band to each band and that count's share of the loans starting
    in the band. The pairing is an equi-join on (loan, month), so a loan meets
    at most one earlier row.
    """
    d = mart(spark, source_dir).delinquency()
    per_month = d.groupBy("loan_id", "snapshot_date").agg(F.max("dpd").alias("dpd"))
    prev = per_month.select(
        "loan_id", F.add_months("snapshot_date", 1).alias("snapshot_date"), arrears_bucket(F.col("dpd")).alias("from_bucket")
    )
    pairs = per_month.join(prev, ["loan_id", "snapshot_date"], "inner").select(
        "snapshot_date", "from_bucket", arrears_bucket(F.col("dpd")).alias("to_bucket")
    )
    counts = pairs.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loan_count"))
    # The window spans one month's band pairs (at most 25 rows).
    start = F.sum("loan_count").over(Window.partitionBy("snapshot_date", "from_bucket"))
    return counts.withColumn("transition_share", F.col("loan_count") / start)
