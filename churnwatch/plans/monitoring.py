"""Jobs over the inference log and the scoring baselines: log hygiene,
windows, profiles, quality, drift and alerts.

Every job takes the Spark session and the folder that holds the tables;
``as_of`` fixes the end of the 30-day lookback.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.operators import drift, evaluate, monitor, periods, segments, skew, slices
from churnwatch.operators.metric_tables import MetricStore, metric_tables, metric_values
from churnwatch.operators.monitor import AS_OF
from churnwatch.plans.common import log, tables, write_and_read
from churnwatch.schema import LOG_COLUMNS, TEXT_INPUTS
from churnwatch.sources.workspace import read_latest, table_location


def clean_inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows stored partitioned by UTC ``inference_date``; returns the stored table."""
    (raw,) = tables(spark, data_dir, "inference_log")
    cleaned = monitor.by_date_ranges(monitor.clean_log(raw))
    return write_and_read(spark, data_dir, "inference_log_clean", cleaned, ["inference_date"])


def attach_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, labels = tables(spark, data_dir, "inference_log", "churn_labels")
    return monitor.attach_labels(raw, labels).select(
        "request_id", "customer_id", "inference_timestamp", "model_id", "churn_label"
    )


def _log(spark, data_dir):
    return tables(spark, data_dir, "inference_log")[0]


def _log_and_baseline(spark, data_dir):
    return tables(spark, data_dir, "inference_log", "scoring_baseline")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    m = evaluate.binary_metrics(evaluate.scored_rows(_log(spark, data_dir)))
    return m.drop("log_loss")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(evaluate.scored_rows(_log(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(evaluate.scored_rows(_log(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_curve(evaluate.scored_rows(_log(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.pr_curve(evaluate.scored_rows(_log(spark, data_dir)))


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.lift_curve(evaluate.scored_rows(_log(spark, data_dir)))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.evaluate(evaluate.scored_rows(_log(spark, data_dir)))


def compare_model_versions(spark: SparkSession, data_dir: str, models=evaluate.DEFAULT_MODELS) -> DataFrame:
    return evaluate.compare_models(spark, _log(spark, data_dir), models)


def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    (baseline,) = tables(spark, data_dir, "scoring_baseline")
    return monitor.baseline_summary(baseline)


def window_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.window_manifest(_log(spark, data_dir))


def lookback_windows(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return monitor.lookback_windows(_log(spark, data_dir), as_of)


def high_risk_percentage(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return monitor.high_risk_percentage(_log(spark, data_dir), as_of)


def profile_columns(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    lg, base = _log_and_baseline(spark, data_dir)
    return monitor.profile_columns(lg, base, as_of)


def profile_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """INPUT profile statistics of every numeric monitored column, sorted by column and window."""
    lg, base = _log_and_baseline(spark, data_dir)
    return monitor.profile_report(monitor.profile_columns(lg, base, as_of))


def approx_profile_quantiles(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return monitor.approx_profile_quantiles(_log(spark, data_dir), as_of)


def profile_manifest(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    lg, base = _log_and_baseline(spark, data_dir)
    return monitor.profile_manifest(lg, base, as_of)


def metric_coverage(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    lg, base = _log_and_baseline(spark, data_dir)
    return monitor.metric_coverage(lg, base, as_of)


def window_quality(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return monitor.window_quality(_log(spark, data_dir), as_of)


def quality_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return monitor.quality_report(_log(spark, data_dir), as_of)


def drift_ks(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_ks(*_log_and_baseline(spark, data_dir), as_of)


def drift_wasserstein(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_wasserstein(*_log_and_baseline(spark, data_dir), as_of)


def drift_chi_squared(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_chi_squared(*_log_and_baseline(spark, data_dir), as_of)


def drift_psi(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_psi(*_log_and_baseline(spark, data_dir), as_of)


def drift_js(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_js(*_log_and_baseline(spark, data_dir), as_of)


def drift_tv(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_tv(*_log_and_baseline(spark, data_dir), as_of)


def numeric_drift_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.numeric_drift_report(*_log_and_baseline(spark, data_dir), as_of)


def categorical_drift_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.categorical_drift_report(*_log_and_baseline(spark, data_dir), as_of)


def drift_status(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return drift.drift_status(*_log_and_baseline(spark, data_dir), as_of)


def raise_alerts(spark: SparkSession, data_dir: str, alerts: DataFrame) -> DataFrame:
    """Store the alert rows and signal when there is any; returns the stored rows."""
    stored = write_and_read(spark, data_dir, "drift_alerts", alerts)
    fired = stored.select(F.count(F.lit(1)).alias("n"), F.max("psi").alias("worst")).first()
    if fired["n"]:
        log.warning("drift alert: %d monitored columns drifted (highest PSI %s)", fired["n"], fired["worst"])
    return stored


def drift_alerts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Alert rows, highest PSI first; the job signals when any row is returned."""
    alerts = drift.drift_alerts(*_log_and_baseline(spark, data_dir), as_of)
    stored = raise_alerts(spark, data_dir, alerts)
    return stored.orderBy(F.col("psi").desc_nulls_last(), F.col("pvalue").asc_nulls_last(), "column_name", "window_date", "model_id")


def refresh_monitor_tables(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, source: DataFrame | None = None) -> DataFrame:
    """Rebuild the profile and drift metric tables; returns their metrics in long form."""
    lg, base = _log_and_baseline(spark, data_dir)
    rows = monitor.window_rows(lg if source is None else source, as_of).select(*LOG_COLUMNS, "window_date")
    names = ("monitor_profile_metrics", "monitor_drift_metrics")
    return metric_values(*(write_and_read(spark, data_dir, name, table) for name, table in zip(names, metric_tables(rows, base))))


def update_monitor_tables(spark: SparkSession, data_dir: str, arrived: DataFrame, as_of: datetime = AS_OF, name: str = "running_monitor") -> DataFrame:
    """Bring the metric tables called ``name`` up to date with newly arrived log rows; returns what a full rebuild would."""
    (base,) = tables(spark, data_dir, "scoring_baseline")
    return metric_values(*MetricStore(spark, table_location(spark, data_dir, name)).update(arrived, base, as_of))


def monitor_slices(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, slice_cols: list[str] = TEXT_INPUTS) -> DataFrame:
    """Profile and PSI of each profiled column within every customer group, and in the whole table."""
    return slices.monitor_slices(*_log_and_baseline(spark, data_dir), as_of, slice_cols)


def profile_periods(spark: SparkSession, data_dir: str, granularities: list[str] | None = None) -> DataFrame:
    """Profiles of the whole log by hour, day, week and month."""
    return periods.profile_periods(_log(spark, data_dir), granularities)


def daily_monitoring_run(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Clean the log, attach new outcomes, refresh profiles and drift, and raise alerts.

    Returns the alert rows (empty when nothing drifted).
    """
    raw, labels, base = tables(spark, data_dir, "inference_log", "churn_labels", "scoring_baseline")
    cleaned = monitor.by_date_ranges(monitor.clean_log(monitor.attach_labels(raw, labels)))
    stored = write_and_read(spark, data_dir, "inference_log_labelled", cleaned, ["inference_date"])
    refresh_monitor_tables(spark, data_dir, as_of, source=stored)
    drift_metrics = read_latest(spark, table_location(spark, data_dir, "monitor_drift_metrics"))
    return raise_alerts(spark, data_dir, drift.alerts_from_table(drift_metrics))


def find_weak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer groups in which each served model predicts worst."""
    (scored,) = tables(spark, data_dir, "inference_log")
    return segments.weak_segments(scored)


def check_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the inputs logged at scoring time differ from those that the source tables give."""
    return skew.serving_skew(*tables(spark, data_dir, "inference_log", "customers", "service_tickets"))
