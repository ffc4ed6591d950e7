"""New data in a folder that was read before, changed code, and retraining on request."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrearscope.operators import training
from arrearscope.plans import datamart, mart, modelling
from arrearscope.plans.mart import LoanMart

SOURCES = ["attributes", "financials", "clickstream", "lms"]
LAST_MONTH = "2024-12-01"


@pytest.fixture()
def one_candidate(monkeypatch):
    """A sweep of a single setting, which is enough to follow a champion's life."""
    monkeypatch.setattr(training, "candidate_specs", lambda specs=training.candidate_specs: specs()[1:2])


def deliver(spark, source: str, folder: str, late: bool) -> None:
    """Appends the last month and later rows, or all earlier ones, to the folder's tables."""
    for name in SOURCES:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        is_late = F.coalesce(F.trim("snapshot_date") >= LAST_MONTH, F.lit(False))
        rows.where(is_late if late else ~is_late).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_new_month_reaches_every_table_and_keeps_the_champion(spark, small_dir, scratch, one_candidate, monkeypatch):
    deliver(spark, small_dir, scratch, late=False)
    before = {name: LoanMart(spark, scratch).silver(name).count() for name in SOURCES}
    fingerprint = {r["content_hash"] for r in modelling.training_fingerprint(spark, scratch).collect()}
    assert modelling.monthly_batch_scoring(spark, scratch, month="2024-03-01").count() > 0
    champion = modelling.deployed_champion(LoanMart(spark, scratch))

    losses = modelling.expected_loss_by_vintage(spark, scratch)
    months = {r[0] for r in LoanMart(spark, scratch).feature_store().select("snapshot_date").distinct().collect()}
    assert {r["snapshot_date"] for r in losses.collect()} == months

    monkeypatch.setattr(mart, "CODE_DIGEST", "edited")
    assert modelling.deployed_champion(LoanMart(spark, scratch)) == champion

    deliver(spark, small_dir, scratch, late=True)
    m, whole = LoanMart(spark, scratch), LoanMart(spark, small_dir)
    after = {name: m.silver(name).count() for name in SOURCES}
    assert after == {name: whole.silver(name).count() for name in SOURCES} and all(after[name] > before[name] for name in SOURCES)
    assert m.label_store().count() == whole.label_store().count()
    assert fingerprint.isdisjoint(r["content_hash"] for r in modelling.training_fingerprint(spark, scratch).collect() if r["table_name"] == "all")
    calibrated = modelling.probability_calibration(spark, scratch)
    assert LAST_MONTH in {r["snapshot_date"].isoformat() for r in calibrated.collect()}
    scored = modelling.read_predictions(m)
    assert scored.count() == m.feature_store().count()
    assert [r[0] for r in scored.select("model_version").distinct().collect()] == [champion.model_version]

    idle = modelling.champion_refresh(spark, scratch, force=False).first()
    assert (idle["trained"], idle["promoted"], idle["champion_version"]) == (False, False, champion.model_version)


def test_a_forced_run_replaces_only_a_beaten_champion(spark, small_dir, scratch, one_candidate, monkeypatch):
    for name in SOURCES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first = modelling.champion_refresh(spark, scratch, force=False).first()
    assert first["trained"] and first["promoted"] and first["previous_champion_name"] is None
    again = modelling.champion_refresh(spark, scratch).first()
    assert again["trained"] and not again["promoted"] and again["champion_version"] == first["champion_version"]

    low = (False, 0.0, 0.0, 0.0, 0.0)
    monkeypatch.setattr(modelling, "score_incumbent", lambda m, incumbent: low)
    assert modelling.challenger_promotion(spark, scratch).collect()[-1]["reason"] == "challenger_better"
    monkeypatch.setattr(modelling, "score_incumbent", lambda m, incumbent: None)
    assert modelling.challenger_promotion(spark, scratch).collect()[-1]["reason"] == "incompatible_incumbent"


def test_strict_mode_fails_on_repeated_keys(spark, small_dir):
    with pytest.raises(ValueError, match="repeated keys"):
        datamart.duplicate_keys(spark, small_dir, strict=True)
