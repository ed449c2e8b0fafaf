"""Slices, rolled-up periods and incremental metric tables against separate plain runs."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwatch.operators import drift, monitor
from churnwatch.operators.metric_tables import MetricStore, metric_tables, metric_values
from churnwatch.operators.monitor import AS_OF
from churnwatch.operators.periods import PROBABILITIES
from churnwatch.plans import monitoring
from churnwatch.schema import MONITOR_NUMERIC, PROFILE_COLUMNS
from churnwatch.sources.tables import scan_table

STATS = ["count", "avg", "stddev", "min", "max", "percent_zeros", "percent_nulls", "quartiles"]


def _same(found, expected, context):
    assert (found is None) == (expected is None), context
    if found is not None:
        assert found == pytest.approx(expected, rel=1e-9, abs=1e-9), context


@pytest.fixture(scope="module")
def sliced(spark, medium):
    rows = monitoring.monitor_slices(spark, medium, slice_cols=["contract_type", "partner"]).collect()
    key = ("log_type", "model_id", "window", "slice_key", "slice_value", "column_name")
    found = {tuple(r[c] for c in key): r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("slice_key,value", [(None, None), ("partner", "Yes")])
def test_a_slice_equals_a_run_on_its_rows_alone(spark, medium, sliced, slice_key, value):
    log, base = scan_table(spark, medium, "inference_log"), scan_table(spark, medium, "scoring_baseline")
    if slice_key:
        log, base = log.where(F.col(slice_key) == value), base.where(F.col(slice_key) == value)
    mine = {k: r for k, r in sliced.items() if k[3:5] == (slice_key, value)}
    profile = monitor.profile_columns(log, base).collect()
    assert len(profile) == len(mine)
    psi = {(r[0], r[1], r[2]): r[3] for r in drift.drift_psi(log, base).collect()}
    for r in profile:
        found = mine[r["log_type"], r["model_id"], r["window"], slice_key, value, r["column_name"]]
        for c in STATS:
            _same(found[c], r[c], (c, r))
        day = r["window"] and r["window"]["start"].date()
        _same(found["population_stability_index"], psi.get((r["model_id"], day, r["column_name"])), ("psi", r))


def test_values_are_counted_once_for_profiles_and_drift(spark, medium):
    rows = scan_table(spark, medium, "inference_log").withColumn("window_date", F.to_date("inference_timestamp"))
    inputs = drift.DriftInputs(rows, scan_table(spark, medium, "scoring_baseline"), as_of=None)
    inputs.numeric_windows(PROFILE_COLUMNS), inputs.numeric_baseline(PROFILE_COLUMNS)
    known = set(inputs._counts)
    some = inputs.numeric_windows(["monthly_charges", "tenure_months"])
    assert {r[0] for r in some.select("column_name").distinct().collect()} == {"monthly_charges", "tenure_months"}
    drift.share_distances(inputs, MONITOR_NUMERIC, [])
    assert set(inputs._counts) == known


def test_slices_of_one_column_make_up_the_whole(sliced):
    totals = defaultdict(int)
    for (log_type, model, window, slice_key, _, column), r in sliced.items():
        totals[log_type, model, window, column, slice_key] += r["count"]
    for (*key, slice_key), n in totals.items():
        assert n == totals[(*key, None)], (key, slice_key)


def test_periods_equal_profiles_of_their_rows(spark, medium):
    rows = monitoring.profile_periods(spark, medium).collect()
    found = {(r["model_id"], r["granularity"], r["window_start"], r["column_name"]): r for r in rows}
    assert len(found) == len(rows)
    log = scan_table(spark, medium, "inference_log").dropDuplicates(["request_id"]).toPandas()
    seen = 0
    starts = {
        "1 hour": log.inference_timestamp.dt.floor("h"),
        "1 day": log.inference_timestamp.dt.floor("D"),
        "1 week": log.inference_timestamp.dt.floor("D") - log.inference_timestamp.dt.weekday.map(lambda d: timedelta(days=d)),
        "1 month": log.inference_timestamp.dt.floor("D") - log.inference_timestamp.dt.day.map(lambda d: timedelta(days=d - 1)),
    }
    for granularity, start in starts.items():
        for (model, at), part in log.groupby(["model_id", start]):
            for column in PROFILE_COLUMNS:
                r, values = found[model, granularity, at.to_pydatetime(), column], np.sort(part[column].dropna().astype(float))
                n, seen = len(values), seen + 1
                assert r["count"] == n and r["percent_nulls"] == pytest.approx(100 * (len(part) - n) / len(part))
                assert r["percent_zeros"] == pytest.approx(100 * (values == 0).sum() / len(part))
                if not n:
                    assert r["quantiles"] is None and r["avg"] is None
                    continue
                assert [r["avg"], r["min"], r["max"]] == pytest.approx([values.mean(), values[0], values[-1]])
                _same(r["stddev"], values.std(ddof=1) if n > 1 else None, (granularity, at, column))
                for q, value in zip(PROBABILITIES, r["quantiles"]):
                    first, last = np.searchsorted(values, value, side="left") + 1, np.searchsorted(values, value, side="right")
                    assert last >= first, "not a value of the column"
                    wanted, allowed = math.ceil(q * n), max(1, 0.01 * n)
                    assert first - allowed <= wanted <= last + allowed
    assert seen == len(found)
    with pytest.raises(ValueError):
        monitoring.profile_periods(spark, medium, ["1 minute"])


def _values(table) -> dict:
    return {tuple(r)[:5]: r["value"] for r in table.collect()}


def _assert_equal(found, expected):
    assert found.keys() == expected.keys() and found
    for key, value in expected.items():
        _same(found[key], value, key)


def test_updates_equal_a_rebuild_and_leave_other_days_alone(spark, small, tmp_path):
    log, base = scan_table(spark, small, "inference_log"), scan_table(spark, small, "scoring_baseline")
    late = F.col("request_id").substr(1, 1) < "4"
    batches = [  # days in order, then one day with late rows, both also as repeats
        (log.where("inference_timestamp < '2025-09-20 07:00:00'").where(~late | (F.col("inference_timestamp") < "2025-09-10")), datetime(2025, 9, 20, 7, tzinfo=timezone.utc)),
        (log.where("inference_timestamp >= '2025-09-20 07:00:00'"), AS_OF - timedelta(hours=5)),
        (log.where("inference_timestamp >= '2025-09-10' AND inference_timestamp < '2025-09-20 07:00:00'").where(late), AS_OF - timedelta(hours=5)),
    ]
    store = MetricStore(spark, str(tmp_path))
    for rows, as_of in batches:
        store.update(rows, base, as_of)
    tables = store.tables()
    as_of = AS_OF - timedelta(hours=5)
    expected = _values(metric_values(*metric_tables(monitor.window_rows(log, as_of), base)))
    _assert_equal(_values(metric_values(*tables)), expected)
    counted = {r[0]: r[1] for r in tables[1].groupBy("window_date").agg(F.max(F.unix_micros("as_of"))).collect()}
    old = [day for day, then in counted.items() if then < as_of.timestamp() * 1e6]
    assert old and {day.day for day in old} <= set(range(1, 10))  # closed before the late rows' days
    _assert_equal(_values(metric_values(*store.update(batches[2][0], base, as_of))), expected)  # once more


def test_an_update_counts_only_the_days_it_must(spark, small, tmp_path, monkeypatch):
    log, base = scan_table(spark, small, "inference_log"), scan_table(spark, small, "scoring_baseline")
    day = datetime(2025, 9, 28, tzinfo=timezone.utc)
    store = MetricStore(spark, str(tmp_path))
    store.update(log.where(F.col("inference_timestamp") < F.lit(day)), base, day)
    from churnwatch.operators import metric_tables as module

    counted, real = [], module.metric_tables
    monkeypatch.setattr(module, "metric_tables", lambda rows, baseline: counted.append({r[0].day for r in rows.select("window_date").distinct().collect()}) or real(rows, baseline))
    store.update(log.where((F.col("inference_timestamp") >= F.lit(day)) & (F.col("inference_timestamp") < F.lit(day + timedelta(1)))), base, day + timedelta(1))
    assert counted == [{28}]


def test_refreshed_tables_hold_every_metric(spark, small):
    found = _values(monitoring.refresh_monitor_tables(spark, small))
    log = scan_table(spark, small, "inference_log")
    for r in monitoring.drift_psi(spark, small).collect():
        _same(found.get(("drift_metrics", r["model_id"], r["window_date"], r["column_name"], "population_stability_index")), r[3], r)
    for r in monitor.quality_report(log).collect():
        _same(found["profile_metrics", r["model_id"], r["window_date"], ":table", "f1_score_weighted"], r["f1_score"], r)


def test_the_daily_run_raises_the_alerts_of_the_labelled_log(spark, small):
    found = {tuple(r)[:3]: r["severity"] for r in monitoring.daily_monitoring_run(spark, small).collect()}
    log, labels, base = (scan_table(spark, small, t) for t in ("inference_log", "churn_labels", "scoring_baseline"))
    expected = {tuple(r)[:3]: r["severity"] for r in drift.drift_alerts(monitor.attach_labels(log, labels), base).collect()}
    assert found == expected and found
