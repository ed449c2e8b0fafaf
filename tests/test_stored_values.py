"""Values, column order and stored versions that other systems rely on."""

from __future__ import annotations

from datetime import datetime

from churnwatch.operators.monitor import HIGH_RISK_TEMPLATE, custom_metric
from churnwatch.functions import round_half_up
from churnwatch.sources.csv_ingest import ingest_csv, write_csv
from churnwatch.sources.workspace import read_latest, workspace, write_version


def test_high_risk_share_is_rounded_once(spark):
    rows = spark.range(479).selectExpr("'m' AS model_id", "date'2025-09-01' AS window_date", "cast(id < 110 AS double) AS prediction")
    metric = custom_metric(rows, HIGH_RISK_TEMPLATE, {"prediction_col": "prediction"})
    assert metric.select(round_half_up("value", 2)).first()[0] == 22.96


def test_csv_round_trip_keeps_outer_spaces(spark, tmp_path):
    rows = [("a", " billing", "High "), ("b", "general", " x ")]
    write_csv(spark.createDataFrame(rows, "id string, category string, priority string"), str(tmp_path / "t.csv"))
    ingest_csv(spark, str(tmp_path), ["t"], str(tmp_path / "out"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "t")).collect())) == rows


def test_earlier_results_survive_a_rewrite(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.read.parquet(write_version(spark.range(3), path))
    write_version(spark.range(5), path)
    assert first.count() == 3
    assert read_latest(spark, path).count() == 5


def test_workspace_of_a_remote_path_ignores_the_current_folder(spark, tmp_path, monkeypatch):
    before = workspace(spark, "s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert workspace(spark, "s3a://bucket/data") == before


def test_scored_windows_end_with_time_model_and_label(spark, small):
    from churnwatch.plans.modeling import score_monitor_windows

    log = score_monitor_windows(spark, small)
    assert log.columns[-3:] == ["inference_timestamp", "model_id", "churn_label"]


def test_merged_features_carry_the_run_time(spark, small):
    from churnwatch.plans.exploration import upsert_feature_table

    started = datetime.now()
    stamps = upsert_feature_table(spark, small).selectExpr("min(update_timestamp)", "max(update_timestamp)").first()
    assert abs((stamps[1] - started).total_seconds()) < 86400
