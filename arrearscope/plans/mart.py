"""The loan data mart: raw sources to clean tables to feature and label stores.

``LoanMart`` stores each layer as a Parquet table under the session's
shared storage folder and reads it back, so every job reads the previous
layer's stored output instead of recomputing its lineage. A stored table is
reused while its write is complete; ``rebuild=True`` forces a fresh write,
and a write that was stopped midway is redone.

Derived tables are keyed by a digest of the code that builds them and by the
state of the source files below them, so neither older code nor older data is
ever served: new rows or a new month give new tables. What must outlive both
(models, registry, predictions, monitoring and stream progress) lies under a
path that depends on the source folder alone.
The session setting ``arrearscope.namespace`` (default ``default``)
separates independent runs that share one storage folder.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrearscope.operators import cleaning, features, preprocessing, splitting
from arrearscope.plans import schema as S
from arrearscope.sources import (
    export_csv,
    is_complete,
    land,
    path_exists,
    qualified,
    read_csv_text,
    read_parquet_text,
    read_table,
    source_state,
    storage_root,
    text_schema,
    write_table,
)
from arrearscope.sources.storage import read_text_file, write_text_file


def _code_digest() -> str:
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for p in sorted(p for part in ("functions", "operators", "plans", "sources") for p in (root / part).rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()
# Session setting that separates independent runs sharing one storage folder.
NAMESPACE_CONF = "arrearscope.namespace"

AUDIT_RULES = {
    "attributes": [
        cleaning.AuditRule("Age", "nulled", "out_of_range_or_unparseable"),
        cleaning.AuditRule("SSN", "nulled", "invalid_format"),
        cleaning.AuditRule("Occupation", "changed", "normalised_text"),
    ],
    "financials": [
        *[cleaning.AuditRule(c, "nulled", "out_of_range_or_unparseable") for c in S.FINANCIAL_RANGES],
        *[
            cleaning.AuditRule(c, "changed", "normalised_text")
            for c in ["Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
        ],
    ],
}


class LoanMart:
    """Builds and stores the mart's tables on demand.

    ``source_dir`` holds the four raw sources as ``<name>.parquet`` or header
    CSV (``<name>.csv``), each a file or a folder of files. With
    ``from_bronze`` the clean layer reads the landed raw tables instead of the
    sources themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        rebuild: bool = False,
        from_bronze: bool = False,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.rebuild = rebuild
        self.from_bronze = from_bronze
        base = (root or storage_root(spark)).rstrip("/")
        namespace = spark.conf.get(NAMESPACE_CONF, "default")
        key = hashlib.sha1(qualified(spark, self.source_dir).encode()).hexdigest()[:16]
        self.home = f"{base}/arrearscope/{namespace}/mart/{key}"
        self.states = {name: source_state(spark, self.source_path(name)) for name in S.SOURCES}
        self._tables: dict[str, DataFrame] = {}
        self._rebuilt: set[str] = set()

    # --- storage ---------------------------------------------------------

    def path(self, layer: str, name: str) -> str:
        """Where a derived table lies: one of a single source depends on that source's files only."""
        below = [self.states[name]] if layer in ("bronze", "silver") and name in self.states else list(self.states.values())
        key = hashlib.sha1("|".join([CODE_DIGEST, str(self.from_bronze), *below]).encode()).hexdigest()[:16]
        return f"{self.home}/tables/{key}/{layer}/{name}"

    def is_stored(self, layer: str, name: str) -> bool:
        path = self.path(layer, name)
        return is_complete(self.spark, path) and read_text_file(self.spark, path + "/_schema.json") is not None

    def stored(self, layer: str, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """The stored table, built and written first when missing or incomplete."""
        tag = f"{layer}/{name}"
        if tag in self._tables:
            return self._tables[tag]
        path = self.path(layer, name)
        fresh = self.rebuild and tag not in self._rebuilt
        if fresh or not self.is_stored(layer, name):
            df = build()
            write_table(df, path, partition_by)
            write_text_file(self.spark, path + "/_schema.json", json.dumps({"schema": df.schema.jsonValue(), "columns": df.columns}))
            self._rebuilt.add(tag)
        meta = json.loads(read_text_file(self.spark, path + "/_schema.json"))
        out = read_table(self.spark, path, schema=StructType.fromJson(meta["schema"]), columns=meta["columns"])
        self._tables[tag] = out
        return out

    # --- raw sources -----------------------------------------------------

    def source_path(self, name: str) -> str:
        """Where a source was delivered: as ``<name>.csv`` if there is one, else as ``<name>.parquet``."""
        csv = f"{self.source_dir}/{name}.csv"
        return csv if path_exists(self.spark, csv) else f"{self.source_dir}/{name}.parquet"

    def source(self, name: str, files: list[str] | None = None) -> DataFrame:
        """A raw source as text, or some of its files, after its required-column check."""
        path = self.source_path(name)
        read = read_csv_text if path.endswith(".csv") else read_parquet_text
        return read(self.spark, files or path, S.REQUIRED_COLUMNS[name], name)

    def bronze(self, name: str) -> DataFrame:
        """The landed raw source, partitioned by its raw month text."""
        tag = f"bronze/{name}"
        if tag in self._tables:
            return self._tables[tag]
        path = self.path("bronze", name)
        fresh = self.rebuild and tag not in self._rebuilt
        if fresh or not self.is_stored("bronze", name):
            raw = self.source(name)
            land(raw, path)
            write_text_file(self.spark, path + "/_schema.json", json.dumps({"schema": raw.schema.jsonValue(), "columns": raw.columns}))
            self._rebuilt.add(tag)
        meta = json.loads(read_text_file(self.spark, path + "/_schema.json"))
        out = read_table(self.spark, path, schema=text_schema(meta["columns"]), columns=meta["columns"])
        self._tables[tag] = out
        return out

    def raw(self, name: str) -> DataFrame:
        return self.bronze(name) if self.from_bronze else self.source(name)

    # --- clean layer -----------------------------------------------------

    def clean_frame(self, name: str, raw: DataFrame | None = None) -> DataFrame:
        raw = self.raw(name) if raw is None else raw
        if name == "attributes":
            return cleaning.clean_attributes(raw)
        if name == "financials":
            return cleaning.clean_financials(raw, S.FINANCIAL_MEASURES, S.FINANCIAL_CATEGORIES, S.FINANCIAL_RANGES)
        if name == "clickstream":
            return cleaning.clean_clickstream(raw, S.SIGNALS)
        if name == "lms":
            return cleaning.clean_loans(raw, S.LOAN_AMOUNTS)
        raise KeyError(name)

    def silver(self, name: str) -> DataFrame:
        return self.stored("silver", name, lambda: self.clean_frame(name))

    def quarantine(self, name: str) -> DataFrame:
        """The raw rows of a source that its clean table does not hold, with the reason."""

        def build() -> DataFrame:
            raw, clean = self.raw(name), self.silver(name)
            exprs = {
                "attributes": cleaning.attributes_exprs,
                "financials": lambda: cleaning.financials_exprs(S.FINANCIAL_MEASURES, S.FINANCIAL_CATEGORIES, S.FINANCIAL_RANGES),
                "clickstream": lambda: {"Customer_ID": cleaning.clean_category("Customer_ID"), "snapshot_date": cleaning.iso_date("snapshot_date")},
                "lms": lambda: cleaning.loans_exprs(S.LOAN_AMOUNTS),
            }[name]()
            if name == "financials":  # its clean table keeps the columns without a rule as they are
                exprs |= {c: F.col(c) for c in clean.columns if c not in exprs}
            required = ["loan_id", "Customer_ID", "snapshot_date"] if name == "lms" else ["Customer_ID", "snapshot_date"]
            keys = {"lms": cleaning.LOAN_KEYS, "clickstream": []}.get(name, ["Customer_ID", "snapshot_date"])
            return cleaning.dropped_rows(raw, exprs, required, keys, clean)

        return self.stored("silver", f"{name}_quarantine", build)

    def audit_frame(self) -> DataFrame:
        att = self.raw("attributes")
        fin = self.raw("financials")
        att_clean = cleaning.attributes_exprs()
        fin_clean = cleaning.financials_exprs(S.FINANCIAL_MEASURES, S.FINANCIAL_CATEGORIES, S.FINANCIAL_RANGES)
        return cleaning.audit_changed_cells(att, "attributes", AUDIT_RULES["attributes"], att_clean).unionByName(
            cleaning.audit_changed_cells(fin, "financials", AUDIT_RULES["financials"], fin_clean)
        )

    def audit(self) -> DataFrame:
        """The cleaning audit; also exported as a header CSV for manual review."""
        tag = "silver/cleaning_audit_log"
        exported = tag in self._tables
        out = self.stored("silver", "cleaning_audit_log", self.audit_frame)
        csv_path = self.path("silver", "cleaning_audit_log_csv")
        if not exported and (tag in self._rebuilt or not is_complete(self.spark, csv_path)):
            export_csv(out, csv_path)
        return out

    def audit_csv_path(self) -> str:
        return self.path("silver", "cleaning_audit_log_csv")

    # --- gold layer ------------------------------------------------------

    def delinquency(self) -> DataFrame:
        return features.loan_delinquency(self.silver("lms"))

    def applications(self) -> DataFrame:
        return self.stored("gold", "applications", lambda: features.loan_applications(self.silver("lms"), None, S.DEFAULT_APPLICATION_END))

    def label_store(self) -> DataFrame:
        return self.stored(
            "gold",
            "label_store",
            lambda: features.label_store(self.delinquency(), self.applications(), S.LABEL_MOB, S.LABEL_DPD, S.LABEL_DEF),
            partition_by=["snapshot_date"],
        )

    def clickstream_monthly(self) -> DataFrame:
        return self.stored("gold", "clickstream_monthly", lambda: features.clickstream_monthly(self.silver("clickstream"), S.SIGNALS))

    def split_assignments(self) -> DataFrame:
        def build() -> DataFrame:
            labels = self.label_store().select("loan_id", "label")
            apps = self.applications().join(labels, "loan_id", "left")
            return splitting.stratified_split(apps)

        return self.stored("gold", "split_assignments", build)

    def feature_store(self) -> DataFrame:
        def build() -> DataFrame:
            return features.feature_store(
                self.applications(),
                self.split_assignments(),
                self.silver("attributes"),
                self.silver("financials"),
                self.clickstream_monthly(),
                S.FEATURE_STORE_COLUMNS,
                S.OUTCOME_COLUMNS,
            )

        return self.stored("gold", "feature_store", build, partition_by=["data_split", "snapshot_date"])

    def train_features(self) -> DataFrame:
        return self.feature_store().where(F.col("data_split") == "train")

    def numeric_stats(self) -> DataFrame:
        return self.stored(
            "gold", "numeric_stats", lambda: preprocessing.fit_numeric_stats(self.train_features(), S.NUMERIC_FEATURES)
        )

    def numeric_stats_approx(self) -> DataFrame:
        return self.stored(
            "gold",
            "numeric_stats_approx",
            lambda: preprocessing.fit_numeric_stats(self.train_features(), S.NUMERIC_FEATURES, exact=False),
        )

    def categorical_mappings(self) -> DataFrame:
        return self.stored(
            "gold",
            "categorical_mappings",
            lambda: preprocessing.fit_category_vocab(self.train_features(), S.CATEGORICAL_FEATURES),
        )

    def model_feature_store(self) -> DataFrame:
        def build() -> DataFrame:
            fs = self.feature_store()
            stats = self.numeric_stats().collect()
            vocab = self.categorical_mappings().collect()
            out = preprocessing.apply_one_hot(preprocessing.apply_numeric_scaling(fs, stats), vocab)
            std = [f"{c}_std" for c in S.NUMERIC_FEATURES]
            onehot = sorted(r["encoded_column_name"] for r in vocab)
            rest = [c for c in fs.columns if c not in ("loan_id", "data_split")]
            out = out.select("loan_id", "data_split", *std, *rest, *onehot)
            return features.check_no_outcomes(out, S.OUTCOME_COLUMNS)

        return self.stored("gold", "model_feature_store", build, partition_by=["data_split", "snapshot_date"])

    def model_input_columns(self) -> list[str]:
        """The _std and one-hot columns, in name order."""
        vocab = [r["encoded_column_name"] for r in self.categorical_mappings().collect()]
        return sorted([f"{c}_std" for c in S.NUMERIC_FEATURES] + vocab)

    def modelling_set(self) -> DataFrame:
        """Model inputs joined to labels for the development splits; fails on an empty split."""
        inputs = self.model_input_columns()
        mfs = self.model_feature_store().where(F.col("data_split").isin(*S.DEVELOPMENT_SPLITS))
        labels = self.label_store().select("loan_id", "label")
        out = mfs.join(labels, "loan_id", "inner").select("loan_id", "data_split", "snapshot_date", "label", *inputs)
        counts = {r["data_split"]: r["n"] for r in out.groupBy("data_split").agg(F.count(F.lit(1)).alias("n")).collect()}
        empty = [s for s in S.DEVELOPMENT_SPLITS if not counts.get(s)]
        if empty:
            raise ValueError(f"modelling set has empty splits: {', '.join(empty)}")
        return out
