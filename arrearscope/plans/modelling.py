"""Model jobs: ranking, the candidate sweep, governance, promotion, scoring, monitoring.

Trained state outlives the mart's derived tables: each training run lives under
a content fingerprint of its inputs and a digest of the code, so retraining on
unchanged tables reuses the stored sweep, unless a fresh run is asked for. Promotion decisions are appended to a registry table;
the deployed champion is the latest decision's champion. Predictions and
monitoring tables are kept by month; each prediction carries a digest of the
inputs it was made from, so that only loans whose inputs changed are scored again.
"""

from __future__ import annotations

import functools
import json
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.operators import metrics, monitoring, preprocessing, training
from arrearscope.operators.boosting import fit_side_by_side
from arrearscope.operators.fingerprint import combine_fingerprints, content_fingerprint
from arrearscope.operators.logistic import fit_regressions
from arrearscope.plans import schema as S
from arrearscope.plans.mart import CODE_DIGEST, LoanMart
from arrearscope.sources import MonthTable, is_complete, materialize, read_table
from arrearscope.sources.storage import read_text_file, write_text_file

#: Session setting for the number of partitions that models are trained on.
PARTITIONS_CONF = "arrearscope.trainingPartitions"
RECALL_FLOOR = 0.70
TIER_PENALTY = 0.005
FEATURE_PENALTY = 0.00005
EVALUATION_COLUMNS = [
    "model_name",
    "base_model_name",
    "model_family",
    "feature_set_name",
    "feature_count",
    "dataset",
    "decision_threshold",
    "p0_minimum",
    "p0_pass",
    "simplicity_tier",
    "simplicity_penalty",
    "feature_count_penalty",
    "governance_score",
    "hyperparameters",
    "used_for_champion_selection",
    "roc_auc",
    "pr_auc",
    "precision",
    "recall",
    "f1_score",
]
MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
    "stochastic_boosting": GBTClassificationModel,
}


class NoChampionError(RuntimeError):
    """No candidate passes the recall gate, or no champion is deployed."""


@dataclass(frozen=True)
class Champion:
    model_name: str
    model_family: str
    feature_set_name: str
    features: list[str]
    threshold: float
    model_version: str
    model_path: str
    fingerprint: str
    home: str
    training_partitions: int = training.TRAINING_PARTITIONS

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> Champion:
        return Champion(**json.loads(text))

    def load_model(self):
        return MODEL_CLASSES[self.model_family].load(self.model_path)


def _mart(spark: SparkSession, source_dir: str) -> LoanMart:
    return LoanMart(spark, source_dir)


# --- governance (pure column arithmetic over evaluation rows) -----------------


def governance_columns(df: DataFrame) -> DataFrame:
    """Penalties, governance score and recall gate from tier, feature count and metrics."""
    simplicity = (F.col("simplicity_tier") - 1) * F.lit(TIER_PENALTY)
    feature_pen = F.col("feature_count") * F.lit(FEATURE_PENALTY)
    return df.withColumns(
        {
            "simplicity_penalty": simplicity,
            "feature_count_penalty": feature_pen,
            "governance_score": F.col("pr_auc") - simplicity - feature_pen,
            "p0_minimum": F.lit(RECALL_FLOOR),
            "p0_pass": F.coalesce(F.col("recall") >= F.lit(RECALL_FLOOR), F.lit(False)),
        }
    )


def selection_order() -> list:
    """Governance score, then PR-AUC, recall, precision, then model name."""
    return [
        F.desc_nulls_last("governance_score"),
        F.desc_nulls_last("pr_auc"),
        F.desc_nulls_last("recall"),
        F.desc_nulls_last("precision"),
        F.asc("model_name"),
    ]


def select_champion_row(evaluation: DataFrame):
    gated = evaluation.where((F.col("dataset") == "validation") & F.col("p0_pass"))
    rows = gated.orderBy(*selection_order()).limit(1).collect()
    if not rows:
        raise NoChampionError("no candidate passes the recall gate on validation")
    return rows[0]


# --- training inputs and the sweep -------------------------------------------


class Trainer:
    """Runs and stores one training sweep over a mart's modelling set.

    ``fresh`` names a run of its own, which trains anew even if a sweep over
    the same inputs is stored. ``partitions`` is the number of tasks that a
    training job can use at once. It is part of a model's definition, so runs
    with different numbers are different runs; without it the session setting
    ``arrearscope.trainingPartitions`` counts.
    """

    def __init__(self, m: LoanMart, parallelism: int | None = None, fresh: str = "", partitions: int | None = None) -> None:
        self.m = m
        self.fresh = fresh
        self.partitions = partitions or int(m.spark.conf.get(PARTITIONS_CONF, str(training.TRAINING_PARTITIONS)))
        self.spark = m.spark
        # Fits are chains of small jobs; a few more threads than cores keeps them busy
        # on small data, and on a cluster each fit already spans many tasks.
        self.parallelism = parallelism or min(16, max(4, m.spark.sparkContext.defaultParallelism * 3 // 2))
        self._fingerprint: str | None = None

    def fingerprints(self) -> DataFrame:
        tables = {
            "feature_store": self.m.feature_store(),
            "label_store": self.m.label_store(),
            "model_feature_store": self.m.model_feature_store(),
        }
        parts = [content_fingerprint(df, name) for name, df in tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return combine_fingerprints(out)

    def fingerprint(self) -> str:
        if self._fingerprint is None:
            fps = self.m.stored("models", "training_fingerprint", self.fingerprints)
            self._fingerprint = fps.where(F.col("table_name") == "all").collect()[0]["content_hash"]
        return self._fingerprint

    @property
    def run(self) -> str:
        """Names the run by its inputs, its code and, for a fresh one, itself."""
        layout = "" if self.partitions == training.TRAINING_PARTITIONS else f"p{self.partitions}"
        return "-".join(filter(None, [self.fingerprint()[:12], CODE_DIGEST[:6], layout, self.fresh]))

    @property
    def home(self) -> str:
        return f"{self.m.home}/models/runs/{self.run}"

    def modelling(self) -> tuple[DataFrame, list[str]]:
        inputs = self.m.model_input_columns()
        ms = self.m.modelling_set()
        return ms, inputs

    def ranking(self) -> DataFrame:
        def build() -> DataFrame:
            ms, inputs = self.modelling()
            train = ms.where(F.col("data_split") == "train")
            counts = training.class_counts(train)
            vec = training.assemble(train, inputs, ["loan_id", "label"])
            ranked = training.feature_importance_ranking(vec, inputs, counts, S.SEED)
            return self.spark.createDataFrame(ranked, "feature_name string, importance double, rank int")

        return self.m.stored("models", "feature_ranking", build)

    def budgets(self) -> list[tuple[str, list[str]]]:
        ranked = [r["feature_name"] for r in self.ranking().orderBy("rank").collect()]
        return training.feature_budgets(ranked)

    def budget_table(self) -> DataFrame:
        rank = {r["feature_name"]: r["rank"] for r in self.ranking().collect()}
        rows = [(name, len(cols), c, rank[c]) for name, cols in self.budgets() for c in cols]
        return self.spark.createDataFrame(rows, "feature_set_name string, feature_count int, feature_name string, rank int")

    def _vectors(self) -> dict[str, DataFrame]:
        """One vector per loan for each feature set.

        All inputs are cached once, in the order of their ranks; smaller sets
        are the first entries of that vector. They are stored first: a sweep
        plans thousands of small queries over them, each as long as what lies
        between them and a table.
        """
        ms, _ = self.modelling()
        budgets = self.budgets()
        ranked = max((columns for _, columns in budgets), key=len)
        whole = training.assemble(ms, ranked, ["loan_id", "data_split", "snapshot_date", "label"])
        stored = materialize(whole, f"{self.home}/development_vectors")
        self.cached = training.in_training_layout(stored, self.partitions).persist()
        return {name: training.first_features(self.cached, len(columns), len(ranked)) for name, columns in budgets}

    def fit_candidates(self, families: set[str] | None = None, names: set[str] | None = None):
        """Fits every spec on every feature set; returns [(spec, set name, features, model)].

        ``families`` or ``names`` restrict the fits to some candidates.
        """
        ms, _ = self.modelling()
        counts = training.class_counts(ms.where(F.col("data_split") == "train"))
        vectors = self._vectors()
        budgets = dict(self.budgets())
        wanted = [
            (spec, set_name, columns)
            for spec in training.candidate_specs()
            for set_name, columns in budgets.items()
            if (not families or spec.family in families) and (not names or f"{spec.base_model_name}__{set_name}" in names)
        ]
        # One chain of jobs serves all candidates of these families. Boosting rounds follow one another, so the longest chains start first.
        shared = {"stochastic_boosting": fit_side_by_side, "logistic_regression": fit_regressions}
        jobs = []
        for family, fit in shared.items():
            together = [candidate for candidate in wanted if candidate[0].family == family]
            if together:
                train = training.with_weights(self.cached.where(F.col("data_split") == "train"), counts, together[0][0].weighting)
                jobs.append((self._fit_together, fit, together, train, counts))
        for spec, set_name, columns in sorted(wanted, key=lambda candidate: -candidate[0].params.get("rounds", 0)):
            if spec.family not in shared:
                train = training.with_weights(vectors[set_name].where(F.col("data_split") == "train"), counts, spec.weighting)
                jobs.append((self._fit_one, spec, set_name, columns, train, counts))
        fitted = [candidate for some in training.fit_all(jobs, self.parallelism) for candidate in some]
        return fitted, vectors

    @staticmethod
    def _fit_one(spec, set_name, cols, train, counts):
        return [(spec, set_name, cols, spec.estimator(counts, S.SEED).fit(train))]

    @staticmethod
    def _fit_together(fit, candidates, train, counts):
        """Candidates that one chain of jobs can serve; each reads its leading features."""
        models = fit([(spec.estimator(counts, S.SEED), len(cols)) for spec, _, cols in candidates], train)
        return [(*candidate, model) for candidate, model in zip(candidates, models)]

    def scores(self, fitted) -> DataFrame:
        """Validation and test probabilities of every fitted candidate, one long table."""
        held_out = self.cached.where(F.col("data_split").isin("validation", "test"))
        candidates = [(f"{spec.base_model_name}__{set_name}", model, len(cols)) for spec, set_name, cols, model in fitted]
        scored = training.candidate_probabilities(held_out, candidates, ["loan_id", "data_split", "label"])
        return scored.select("model_name", "loan_id", "data_split", "label", "default_probability")

    def evaluate(self, scores: DataFrame, fitted) -> DataFrame:
        """72 evaluation rows: threshold chosen on validation, reused on test."""
        groups = ["model_name"]
        val = scores.where(F.col("data_split") == "validation")
        thr = metrics.threshold_search(val, groups, "default_probability", "label", recall_floor=RECALL_FLOOR).select(
            "model_name", F.col("threshold").alias("decision_threshold")
        )
        with_thr = scores.join(thr, "model_name", "inner")
        tm = metrics.confusion_counts(
            with_thr, ["model_name", "data_split", "decision_threshold"], "default_probability", "label", F.col("decision_threshold")
        )
        precision = F.when((F.col("tp") + F.col("fp")) != 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
        recall = F.when((F.col("tp") + F.col("fn")) != 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
        tm = tm.select("model_name", "data_split", "decision_threshold", precision.alias("precision"), recall.alias("recall"))
        tm = tm.withColumn("f1_score", metrics.f1_from(F.col("precision"), F.col("recall")))
        rm = metrics.rank_metrics(scores, ["model_name", "data_split"], "default_probability", "label").select(
            "model_name", "data_split", "roc_auc", "pr_auc"
        )
        meta = self.spark.createDataFrame(
            [
                (
                    f"{spec.base_model_name}__{set_name}",
                    spec.base_model_name,
                    spec.family,
                    set_name,
                    len(cols),
                    spec.tier,
                    spec.hyperparameters(),
                )
                for spec, set_name, cols, _m in fitted
            ],
            "model_name string, base_model_name string, model_family string, feature_set_name string, "
            "feature_count int, simplicity_tier int, hyperparameters string",
        )
        ev = tm.join(rm, ["model_name", "data_split"], "left").join(meta, "model_name", "inner")
        ev = ev.withColumnRenamed("data_split", "dataset").withColumn(
            "used_for_champion_selection", F.col("dataset") == "validation"
        )
        return governance_columns(ev).select(*EVALUATION_COLUMNS)

    def sweep(self) -> DataFrame:
        """The stored evaluation of all candidates, fitted first when absent.

        Their scores and coefficients are stored with it, and so is the best
        one as the champion, if any passes the recall gate.
        """
        home = self.home
        if is_complete(self.spark, f"{home}/evaluation") and is_complete(self.spark, f"{home}/candidate_scores"):
            return read_table(self.spark, f"{home}/evaluation", columns=EVALUATION_COLUMNS)
        fitted, vectors = self.fit_candidates()
        scores = materialize(self.scores(fitted), f"{home}/candidate_scores")
        materialize(logistic_coefficients(fitted, self.spark), f"{home}/logistic_coefficients")
        evaluation = materialize(self.evaluate(scores, fitted), f"{home}/evaluation").select(*EVALUATION_COLUMNS)
        try:
            self.store_champion(select_champion_row(evaluation), fitted, vectors)
        except NoChampionError:
            self.cached.unpersist()
        return evaluation

    def train(self) -> tuple[DataFrame, Champion]:
        """The stored sweep and its champion; fails when no candidate passes the recall gate."""
        evaluation = self.sweep()
        best = select_champion_row(evaluation)
        text = read_text_file(self.spark, f"{self.home}/champion.json")
        if text is not None:
            return evaluation, Champion.from_json(text)
        # A run that stopped between its evaluation and its champion fits that one again.
        return evaluation, self.store_champion(best, *self.fit_candidates(names={best["model_name"]}))

    def store_champion(self, best, fitted, vectors) -> Champion:
        """Stores the fitted model of an evaluation row, with its baselines and its preprocessing."""
        home = self.home
        meta_path = f"{home}/champion.json"
        spec, set_name, cols, model = next(f for f in fitted if f"{f[0].base_model_name}__{f[1]}" == best["model_name"])
        model_path = f"{home}/champion_model"
        model.write().overwrite().save(model_path)
        champion = Champion(
            model_name=best["model_name"],
            model_family=best["model_family"],
            feature_set_name=set_name,
            features=list(cols),
            threshold=float(best["decision_threshold"]),
            model_version=f"{best['model_name']}@{self.run}",
            model_path=model_path,
            fingerprint=self.fingerprint(),
            home=home,
            training_partitions=self.partitions,
        )
        self.store_baselines(champion, model, vectors[set_name])
        materialize(self.m.numeric_stats(), f"{home}/numeric_stats")
        materialize(self.m.categorical_mappings(), f"{home}/categorical_mappings")
        self.cached.unpersist()
        write_text_file(self.spark, meta_path, champion.to_json())
        return champion

    def store_baselines(self, champion: Champion, model, vectors: DataFrame) -> None:
        """Score baseline (train bins, train default rate, validation recall and
        PR-AUC) and per-feature train baselines, stored under the model's version."""
        dev = model.transform(vectors).select(
            "loan_id", "data_split", "snapshot_date", "label", training.probability_of_default_column().alias("default_probability")
        )
        b = monitoring.fit_baseline(dev, "default_probability", "label", champion.threshold)
        materialize(monitoring.baseline_rows(self.spark, b), f"{champion.home}/drift_baseline")
        mfs = self.m.model_feature_store().where(F.col("data_split") == "train")
        fb = monitoring.fit_feature_baseline(mfs, champion.features)
        materialize(fb, f"{champion.home}/feature_baseline")


def load_baseline(spark: SparkSession, champion: Champion) -> monitoring.Baseline:
    rows = read_table(spark, f"{champion.home}/drift_baseline").collect()
    return monitoring.baseline_from_rows(rows, champion.threshold)


# --- registry ----------------------------------------------------------------

REGISTRY_SCHEMA = (
    "decision_seq int, challenger_name string, challenger_version string, incumbent_name string, "
    "incumbent_version string, promoted boolean, reason string, champion_name string, champion_version string, "
    "champion_meta string, training_fingerprint string, decided_at_utc timestamp"
)
DECISION_COLUMNS = ["challenger_name", "incumbent_name", "promoted", "reason", "champion_name", "training_fingerprint"]


def registry_path(m: LoanMart) -> str:
    return f"{m.home}/models/registry"


def read_registry(m: LoanMart) -> DataFrame | None:
    path = registry_path(m)
    if not is_complete(m.spark, path):
        return None
    return m.spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def deployed_champion(m: LoanMart) -> Champion | None:
    reg = read_registry(m)
    if reg is None:
        return None
    rows = reg.orderBy(F.desc("decision_seq")).limit(1).collect()
    return Champion.from_json(rows[0]["champion_meta"]) if rows else None


def _tuple_metrics(row) -> tuple:
    return (
        bool(row["p0_pass"]),
        row["governance_score"] if row["governance_score"] is not None else float("-inf"),
        row["pr_auc"] if row["pr_auc"] is not None else float("-inf"),
        row["recall"] or 0.0,
        row["precision"] or 0.0,
    )


def _rounded(figures: tuple) -> tuple:
    """Metrics without the last digits, which depend on the order of summation."""
    return tuple(round(float(x), 9) for x in figures)


def score_incumbent(m: LoanMart, incumbent: Champion) -> tuple | None:
    """The incumbent's validation metrics on the current rows at its own threshold,
    or None when it cannot score the current features."""
    try:
        model = incumbent.load_model()
        current = champion_inputs(m, incumbent).where(F.col("data_split") == "validation")
        missing = set(incumbent.features) - set(current.columns)
    except (AnalysisException, Py4JJavaError, Py4JError):
        return None
    if missing:
        return None
    labelled = current.join(m.label_store().select("loan_id", "snapshot_date", "label"), ["loan_id", "snapshot_date"])
    val = training.assemble(labelled, incumbent.features, ["loan_id", "label"])
    scored = model.transform(val).select(
        "loan_id", "label", training.probability_of_default_column().alias("default_probability")
    )
    one = scored.withColumn("_g", F.lit(1))
    tm = metrics.threshold_metrics(one, ["_g"], "default_probability", "label", incumbent.threshold).collect()[0]
    rm = metrics.rank_metrics(one, ["_g"], "default_probability", "label").collect()[0]
    tier = training.TIERS[incumbent.model_family]
    pr = rm["pr_auc"]
    gov = None if pr is None else pr - TIER_PENALTY * (tier - 1) - FEATURE_PENALTY * len(incumbent.features)
    return (tm["recall"] >= RECALL_FLOOR, gov if gov is not None else float("-inf"), pr if pr is not None else float("-inf"), tm["recall"], tm["precision"])


def promote(m: LoanMart, evaluation: DataFrame, challenger: Champion, now: datetime | None = None) -> DataFrame:
    """Compares the challenger with the deployed incumbent and appends the decision."""
    incumbent = deployed_champion(m)
    ch_row = evaluation.where((F.col("model_name") == challenger.model_name) & (F.col("dataset") == "validation")).collect()[0]
    challenger_tuple = _tuple_metrics(ch_row)
    if incumbent is None:
        promoted, reason = True, "no_incumbent"
    else:
        inc = score_incumbent(m, incumbent)
        if inc is None:
            promoted, reason = True, "incompatible_incumbent"
        elif _rounded(challenger_tuple) > _rounded(inc):
            promoted, reason = True, "challenger_better"
        else:
            promoted, reason = False, "incumbent_kept"
    winner = challenger if promoted else incumbent
    reg = read_registry(m)
    seq = 1 if reg is None else (reg.agg(F.max("decision_seq")).collect()[0][0] or 0) + 1
    row = [
        (
            seq,
            challenger.model_name,
            challenger.model_version,
            incumbent.model_name if incumbent else None,
            incumbent.model_version if incumbent else None,
            promoted,
            reason,
            winner.model_name,
            winner.model_version,
            winner.to_json(),
            challenger.fingerprint,
            utc_time(now),
        )
    ]
    m.spark.createDataFrame(row, REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(registry_path(m))
    return read_registry(m)


def ensure_deployed(m: LoanMart) -> Champion:
    """The deployed champion; trains and promotes one first when none is deployed."""
    champion = deployed_champion(m)
    if champion is not None:
        return champion
    evaluation, challenger = Trainer(m).train()
    promote(m, evaluation, challenger)
    champion = deployed_champion(m)
    if champion is None:
        raise NoChampionError("no champion is deployed")
    return champion


# --- scoring and monitoring -----------------------------------------------------

PREDICTION_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "snapshot_date",
    "data_split",
    "model_name",
    "model_version",
    "default_probability",
    "decision_threshold",
    "predicted_label",
    "prediction_created_at_utc",
]


#: Digest of a loan's inputs, stored with its prediction.
INPUT_HASH = "input_hash"


def prediction_table(m: LoanMart) -> MonthTable:
    return MonthTable(m.spark, f"{m.home}/serving/predictions_by_month")


def utc_time(now: datetime | None) -> datetime:
    """A time, or the present one, in UTC without a zone; a time without a zone is taken as UTC."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).replace(tzinfo=None) if now.tzinfo else now


def _in_months(df: DataFrame, months: list[str] | None) -> DataFrame:
    return df if months is None else df.where(F.col("snapshot_date").isin(*[_month_literal(x) for x in months]))


def champion_inputs(m: LoanMart, champion: Champion) -> DataFrame:
    """The feature store, scaled and encoded as when the champion was trained.

    New loans can shift the statistics that the mart fits on its train split;
    a deployed model keeps the ones it has learnt with.
    """
    stats = read_table(m.spark, f"{champion.home}/numeric_stats").collect()
    vocabulary = read_table(m.spark, f"{champion.home}/categorical_mappings").collect()
    return preprocessing.apply_one_hot(preprocessing.apply_numeric_scaling(m.feature_store(), stats), vocabulary)


def _month_literal(month: str | date) -> F.Column:
    return F.lit(str(month)).cast("date")


def with_input_hash(inputs: DataFrame, champion: Champion) -> DataFrame:
    """Adds a digest of all that a prediction depends on or repeats.

    Inputs are rounded first: a mean can differ in its last digits between two
    builds of the same table.
    """
    values = [F.round(F.col(c).cast("double"), 9) for c in champion.features]
    return inputs.withColumn(INPUT_HASH, F.xxhash64("Customer_ID", "data_split", *values))


def predict(champion: Champion, inputs: DataFrame, now: datetime | None = None) -> DataFrame:
    """The champion's prediction for each row of its inputs."""
    keep = ["loan_id", "Customer_ID", "snapshot_date", "data_split", INPUT_HASH]
    scored = champion.load_model().transform(training.assemble(inputs, champion.features, keep))
    p = training.probability_of_default_column()
    return scored.select(
        "loan_id",
        "Customer_ID",
        "snapshot_date",
        "data_split",
        F.lit(champion.model_name).alias("model_name"),
        F.lit(champion.model_version).alias("model_version"),
        p.alias("default_probability"),
        F.lit(champion.threshold).alias("decision_threshold"),
        (p >= F.lit(champion.threshold)).cast("int").alias("predicted_label"),
        F.lit(utc_time(now).isoformat(sep=" ") + "+00:00").cast("timestamp").alias("prediction_created_at_utc"),
        INPUT_HASH,
    )


def score_months(m: LoanMart, champion: Champion, months: list[str] | None, now: datetime | None = None) -> DataFrame:
    """Scores all loans of the given months and puts them in place of the stored predictions.

    Without months the whole feature store is scored; predictions of months
    that it no longer has vanish.
    """
    if champion is None:
        raise NoChampionError("no champion is deployed")
    rows = with_input_hash(_in_months(champion_inputs(m, champion), months), champion)
    if rows.limit(1).count() == 0:
        raise ValueError("no loans to score for the requested months")
    prediction_table(m).replace(predict(champion, rows, now), months)
    return read_predictions(m, months)


def read_predictions(m: LoanMart, months: list[str] | None = None) -> DataFrame:
    schema = (
        "loan_id string, Customer_ID string, snapshot_date date, data_split string, model_name string, model_version string, "
        "default_probability double, decision_threshold double, predicted_label int, prediction_created_at_utc timestamp"
    )
    table = prediction_table(m)
    return table.read(months).select(*PREDICTION_COLUMNS) if table.exists() else m.spark.createDataFrame([], schema)


def refresh_predictions(m: LoanMart, champion: Champion, months: list[str] | None = None, now: datetime | None = None) -> list[str]:
    """Brings the stored predictions in line with the feature store; returns the months that changed.

    Loans that are new, were scored by another model or have other inputs than
    at their last scoring are scored; those that are gone lose their prediction.
    All others keep theirs as it is. ``months`` limits the comparison.
    """
    keys = ["loan_id", "snapshot_date"]
    current = with_input_hash(_in_months(champion_inputs(m, champion), months), champion)
    table = prediction_table(m)
    if not table.exists():
        table.replace(predict(champion, current, now), months)
        return sorted(table.rows())
    stored = table.read(months)
    same = (F.col("model_version") == champion.model_version) & (F.col(INPUT_HASH) == F.col("now_hash"))
    known = current.select(*keys, F.col(INPUT_HASH).alias("now_hash"))
    changed = stored.select(*keys, "model_version", INPUT_HASH).join(known, keys, "full_outer").where(~F.coalesce(same, F.lit(False)))
    stale = sorted(row[0].isoformat() for row in changed.select("snapshot_date").distinct().collect())
    if stale:
        kept = table.read(stale).join(_in_months(known, stale), keys).where(same).drop("now_hash")
        fresh = _in_months(current, stale).join(kept.select(*keys), keys, "left_anti")
        table.replace(predict(champion, fresh, now).unionByName(kept), stale)
    return stale


def champion_predictions(m: LoanMart, champion: Champion) -> DataFrame:
    """The champion's prediction for every loan of the feature store, after bringing them up to date."""
    refresh_predictions(m, champion)
    return read_predictions(m)


MONITORING_TABLE_COLUMNS = ["snapshot_date", "data_split", "model_name", "model_version", *monitoring.MONITORING_COLUMNS[2:]]


FEATURE_DRIFT_COLUMNS = [
    "snapshot_date",
    "data_split",
    "model_name",
    "model_version",
    "feature_name",
    "csi",
    "drift_status",
    "baseline_mean",
    "current_mean",
    "baseline_stddev",
    "current_stddev",
]


def monitoring_tables(m: LoanMart, champion: Champion, predictions: DataFrame, months: list[str] | None) -> tuple[DataFrame, DataFrame]:
    """Model monitoring and feature drift of one model's predictions.

    Labels and features are read for the same months only.
    """
    keys = ["loan_id", "snapshot_date"]
    labels = _in_months(m.label_store(), months).select(*keys, "label")
    scored = predictions.join(labels, keys, "left")
    model = monitoring.model_monitoring(scored, "default_probability", "label", load_baseline(m.spark, champion))
    inputs = _in_months(champion_inputs(m, champion), months).join(predictions.select(*keys), keys, "left_semi")
    drift = monitoring.feature_drift_against(inputs, champion.features, read_table(m.spark, f"{champion.home}/feature_baseline"))
    named = {"model_name": F.lit(champion.model_name), "model_version": F.lit(champion.model_version)}
    return model.withColumns(named).select(*MONITORING_TABLE_COLUMNS), drift.withColumns(named).select(*FEATURE_DRIFT_COLUMNS)


def monitoring_table(m: LoanMart, name: str) -> MonthTable:
    return MonthTable(m.spark, f"{m.home}/serving/{name}_by_month")


def monitor_months(m: LoanMart, months: list[str] | None) -> DataFrame:
    """Monitoring rows for stored predictions of the given months, in place of their earlier ones.

    Without months all predictions are monitored, and months without any vanish.
    """
    preds = read_predictions(m, months)
    versions = [r[0] for r in preds.select("model_version").distinct().collect()]
    if not versions:
        raise ValueError("no stored predictions for the requested months")
    tables = [
        monitoring_tables(m, _champion_for_version(m, version), preds.where(F.col("model_version") == version), months)
        for version in versions
    ]
    for name, parts in zip(("model_monitoring", "feature_drift_monitoring"), zip(*tables)):
        monitoring_table(m, name).replace(functools.reduce(DataFrame.unionByName, parts), months)
    return monitoring_table(m, "model_monitoring").read(months)


def _champion_for_version(m: LoanMart, version: str) -> Champion:
    reg = read_registry(m)
    if reg is not None:
        rows = reg.where(F.col("champion_version") == version).limit(1).collect()
        if rows:
            return Champion.from_json(rows[0]["champion_meta"])
    raise NoChampionError(f"no stored model for version {version}")


def month_starts(start: str, end: str) -> list[str]:
    """Inclusive first-of-month dates from start to end; other dates fail."""
    s, e = date.fromisoformat(start), date.fromisoformat(end)
    if s.day != 1 or e.day != 1:
        raise ValueError("months must be first-of-month dates")
    if s > e:
        raise ValueError("start month is after end month")
    out = []
    y, mo = s.year, s.month
    while date(y, mo, 1) <= e:
        out.append(date(y, mo, 1).isoformat())
        y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
    return out


# --- registered jobs ------------------------------------------------------------


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced and boosted-family class weights of the train loans."""
    ms = _mart(spark, source_dir).modelling_set()
    return training.class_weight_table(ms.where(F.col("data_split") == "train"))


def feature_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model inputs ranked by balanced random-forest importance on train loans."""
    return Trainer(_mart(spark, source_dir)).ranking()


def feature_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate feature sets: top 40, top 60 and all ranked features."""
    return Trainer(_mart(spark, source_dir)).budget_table()


def _family_scores(spark: SparkSession, source_dir: str, family: str) -> DataFrame:
    """Validation and test scores of one family, from the stored sweep (run first when absent)."""
    trainer = Trainer(_mart(spark, source_dir))
    trainer.sweep()
    scores = read_table(spark, f"{trainer.home}/candidate_scores")
    return scores.where(F.col("model_name").startswith(family + "_")).select(
        "model_name", "loan_id", "data_split", "default_probability"
    )


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation and test probabilities of the three balanced random forests per feature set."""
    return _family_scores(spark, source_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation and test probabilities of the three boosted tree models per feature set."""
    return _family_scores(spark, source_dir, "boosted_trees")


def train_stochastic_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation and test probabilities of the three subsampled boosted models per feature set."""
    return _family_scores(spark, source_dir, "stochastic_boosting")


def logistic_coefficients(fitted, spark: SparkSession) -> DataFrame:
    rows = []
    for spec, set_name, cols, model in fitted:
        if spec.family != "logistic_regression":
            continue
        coef = model.coefficients.toArray()
        rows += [(set_name, float(spec.params["C"]), c, float(coef[i])) for i, c in enumerate(cols)]
        rows.append((set_name, float(spec.params["C"]), "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature_set_name string, C double, term string, coefficient double")


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the three balanced L2 logistic regressions per feature set."""
    trainer = Trainer(_mart(spark, source_dir))
    trainer.sweep()
    return read_table(spark, f"{trainer.home}/logistic_coefficients")


def champion_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 36-candidate sweep's evaluation rows; stores the governed champion."""
    evaluation, _ = Trainer(_mart(spark, source_dir)).train()
    return evaluation


def governance_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalties, governance score and recall gate of every evaluated candidate."""
    evaluation, _ = Trainer(_mart(spark, source_dir)).train()
    return evaluation.select("model_name", "dataset", "simplicity_penalty", "feature_count_penalty", "governance_score", "p0_pass")


def champion_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recall-gated validation candidate with the best governance score."""
    evaluation, _ = Trainer(_mart(spark, source_dir)).train()
    best = select_champion_row(evaluation)
    return evaluation.where((F.col("model_name") == best["model_name"]) & (F.col("dataset") == "validation")).select(
        "model_name", "model_family", "feature_set_name", "decision_threshold", "governance_score", "pr_auc", "recall", "precision"
    )


def challenger_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion decision of the new champion against the incumbent, appended to the registry."""
    m = _mart(spark, source_dir)
    evaluation, challenger = Trainer(m).train()
    return promote(m, evaluation, challenger).orderBy("decision_seq").select(*DECISION_COLUMNS)


def champion_refresh(spark: SparkSession, source_dir: str, force: bool = True) -> DataFrame:
    """Trains fresh challengers on current data and deploys the best only if it beats the champion.

    Without ``force`` nothing is trained while a champion is deployed. Returns
    one row that says what was done.
    """
    m = _mart(spark, source_dir)
    previous = deployed_champion(m)
    challenger, candidates, promoted = None, 0, False
    if force or previous is None:
        evaluation, challenger = Trainer(m, fresh=uuid.uuid4().hex[:8]).train()
        candidates = evaluation.where(F.col("dataset") == "validation").count()
        promoted = promote(m, evaluation, challenger).orderBy(F.desc("decision_seq")).first()["promoted"]
    champion = deployed_champion(m)
    row = (
        force,
        challenger is not None,
        candidates,
        previous.model_name if previous else None,
        previous.model_version if previous else None,
        challenger.model_name if challenger else None,
        promoted,
        champion.model_name,
        champion.model_version,
    )
    return spark.createDataFrame(
        [row],
        "forced boolean, trained boolean, candidate_count int, previous_champion_name string, previous_champion_version string, "
        "challenger_name string, promoted boolean, champion_name string, champion_version string",
    )


def feature_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best recall-gated validation candidate per feature count."""
    evaluation, _ = Trainer(_mart(spark, source_dir)).train()
    gated = evaluation.where((F.col("dataset") == "validation") & F.col("p0_pass"))
    w = Window.partitionBy("feature_count").orderBy(*selection_order())
    best = gated.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
    return best.select("feature_count", "model_name", "governance_score", "pr_auc", "recall")


def family_leaderboard(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Best validation candidate per family, top families by governance score."""
    evaluation, _ = Trainer(_mart(spark, source_dir)).train()
    rows = evaluation.where(
        (F.col("dataset") == "validation")
        & F.col("recall").isNotNull()
        & F.col("pr_auc").isNotNull()
        & F.col("governance_score").isNotNull()
    )
    w = Window.partitionBy("model_family").orderBy(F.desc("governance_score"), F.asc("model_name"))
    best = rows.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
    # One row per family: ranking the families spans at most four rows.
    order = Window.orderBy(F.desc("governance_score"), F.asc("model_family"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "model_family", "model_name", "governance_score", "pr_auc", "recall", "precision")


def champion_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The champion's validation and test figures side by side."""
    evaluation, _ = Trainer(_mart(spark, source_dir)).train()
    best = select_champion_row(evaluation)
    rows = evaluation.where(F.col("model_name") == best["model_name"])
    val = F.col("dataset") == "validation"
    test = F.col("dataset") == "test"
    return rows.groupBy("model_name", "model_family").agg(
        F.max(F.when(val, F.col("decision_threshold"))).alias("decision_threshold"),
        F.max(F.when(val, F.col("recall"))).alias("validation_recall"),
        F.max(F.when(val, F.col("pr_auc"))).alias("validation_pr_auc"),
        F.max(F.when(val, F.col("governance_score"))).alias("validation_governance_score"),
        F.max(F.when(test, F.col("recall"))).alias("test_recall"),
        F.max(F.when(test, F.col("pr_auc"))).alias("test_pr_auc"),
    )


def training_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-independent content fingerprints of the training input tables."""
    trainer = Trainer(_mart(spark, source_dir))
    trainer.fingerprint()
    return trainer.m.stored("models", "training_fingerprint", trainer.fingerprints)


def monthly_batch_scoring(spark: SparkSession, source_dir: str, month: str | None = None, now: datetime | None = None) -> DataFrame:
    """Scores one month (all months when absent) with the deployed champion and replaces its stored predictions."""
    m = _mart(spark, source_dir)
    champion = ensure_deployed(m)
    return score_months(m, champion, None if month is None else [month], now)


def monthly_monitoring(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    """Monitoring of the stored predictions of one month (all when absent), upserted by month."""
    m = _mart(spark, source_dir)
    champion_predictions(m, ensure_deployed(m))
    return monitor_months(m, None if month is None else [month])


def monitoring_backfill(spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Replays scoring and monitoring over an inclusive month range with the champion frozen.

    Every month is upserted on its own partition, so a rerun after a stop
    rewrites finished months with the same rows instead of adding rows.
    """
    m = _mart(spark, source_dir)
    if start is None or end is None:
        bounds = m.model_feature_store().agg(F.min("snapshot_date"), F.max("snapshot_date")).collect()[0]
        start = start or bounds[0].isoformat()
        end = end or bounds[1].isoformat()
    months = month_starts(start, end)
    champion = ensure_deployed(m)
    present = [
        r[0].isoformat()
        for r in m.model_feature_store()
        .where(F.col("snapshot_date").isin(*[_month_literal(x) for x in months]))
        .select("snapshot_date")
        .distinct()
        .collect()
    ]
    if not present:
        return monitoring_tables(m, champion, read_predictions(m).limit(0), months)[0]
    score_months(m, champion, sorted(present))
    return monitor_months(m, sorted(present))


def expected_loss_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount at risk per application month and split: loan amounts weighted by the
    deployed champion's default probability, beside the observed defaulted amount."""
    m = _mart(spark, source_dir)
    preds = champion_predictions(m, ensure_deployed(m)).select("loan_id", "snapshot_date", "data_split", "default_probability")
    amounts = m.feature_store().select("loan_id", "loan_amt")
    labels = m.label_store().select("loan_id", "label")
    scored = preds.join(amounts, "loan_id", "inner").join(labels, "loan_id", "left")
    return monitoring.exposure_weighted_loss(scored, "loan_amt", "default_probability", "label")


def champion_importances(spark: SparkSession, champion: Champion) -> DataFrame:
    """Importance of each champion input: tree impurity decrease, or the share of
    absolute coefficients for a linear model (inputs are standardised)."""
    model = champion.load_model()
    if hasattr(model, "featureImportances"):
        values = [float(v) for v in model.featureImportances.toArray()]
    else:
        coef = [abs(float(v)) for v in model.coefficients.toArray()]
        total = sum(coef)
        values = [c / total if total else 0.0 for c in coef]
    ranked = sorted(zip(champion.features, values), key=lambda t: (-t[1], t[0]))
    rows = [(name[:-4] if name.endswith("_std") else name, value, rank) for rank, (name, value) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "feature_name string, importance double, importance_rank int")


def feature_importance_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per champion feature: its importance beside its drift over the scored
    non-train months, so drift in features the model leans on stands out."""
    m = _mart(spark, source_dir)
    champion = ensure_deployed(m)
    champion_predictions(m, champion)
    monitor_months(m, None)
    drift_rows = monitoring_table(m, "feature_drift_monitoring").read().where(
        (F.col("model_version") == champion.model_version) & (F.col("data_split") != "train")
    )
    per_feature = drift_rows.groupBy("feature_name").agg(
        F.max("csi").alias("max_csi"),
        F.avg("csi").alias("mean_csi"),
        F.count_if(F.col("drift_status") == "significant_drift").alias("significant_groups"),
        F.count(F.lit(1)).alias("monitored_groups"),
    )
    imp = champion_importances(spark, champion)
    return imp.join(per_feature, "feature_name", "left").select(
        "feature_name",
        "importance",
        "importance_rank",
        "max_csi",
        "mean_csi",
        "significant_groups",
        "monitored_groups",
        (F.col("importance") * F.col("max_csi")).alias("weighted_drift"),
    )


def probability_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and split, the deployed champion's mean predicted probability
    against the observed default rate in ten equal-width probability bins."""
    m = _mart(spark, source_dir)
    preds = champion_predictions(m, ensure_deployed(m)).select("loan_id", "snapshot_date", "data_split", "default_probability")
    labels = m.label_store().select("loan_id", "label")
    return monitoring.calibration_bins(preds.join(labels, "loan_id", "left"), "default_probability", "label")
