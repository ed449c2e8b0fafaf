"""Streaming jobs survive a restart: results equal the batch jobs over everything seen."""

from __future__ import annotations

import os
import tempfile

from compare import compare, duck
from pyspark.sql import functions as F

from churnwatch.operators import features, monitor
from churnwatch.streaming import jobs


def _split_copy(spark, source_dir, target_dir, name, column, cuts):
    """Write ``name`` as several files ordered by ``column``; returns the file writers in order."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    bounds = [None] + cuts + [None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col(column) >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col(column) < F.lit(hi))
        parts.append(part)
    return parts


def test_ticket_activity_resumes_without_loss_or_repeats(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(folder, "service_tickets.parquet")
    parts = _split_copy(spark, small, folder, "service_tickets", "created_date", ["2025-05-01", "2025-09-01"])
    parts[0].coalesce(1).write.mode("append").parquet(table)
    first = jobs.stream_ticket_activity(spark, folder)
    assert first.count() > 0
    # later files: the rest, plus the first part again (repeated deliveries)
    parts[1].coalesce(1).write.mode("append").parquet(table)
    parts[2].unionByName(parts[0]).coalesce(1).write.mode("append").parquet(table)
    final = jobs.stream_ticket_activity(spark, folder)
    again = jobs.stream_ticket_activity(spark, folder)
    con = duck(small)
    assert not compare(final, con, features.TICKET_ACTIVITY_SQL)
    assert not compare(again, con, features.TICKET_ACTIVITY_SQL)


def test_window_counts_resume(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(folder, "inference_log.parquet")
    parts = _split_copy(spark, small, folder, "inference_log", "inference_timestamp", ["2025-08-10"])
    parts[0].coalesce(1).write.mode("append").parquet(table)
    jobs.stream_window_manifest(spark, folder)
    parts[1].coalesce(1).write.mode("append").parquet(table)
    final = jobs.stream_window_manifest(spark, folder)
    assert not compare(final, duck(small), monitor.WINDOW_MANIFEST_SQL)


def test_late_rows_are_counted_and_runs_merge_only_new_batches(spark, tmp_path):
    from churnwatch.sources.workspace import folders
    from churnwatch.streaming.common import stream_location, stream_progress
    from churnwatch.streaming.jobs import stream_window_manifest

    def arrive(*rows):
        made = [(i, f"{day} 12:00:00", "m", 1.0, None) for i, day in rows]
        log = spark.createDataFrame(made, "request_id string, at string, model_id string, prediction double, churn_label double")
        log = log.selectExpr("request_id", "cast(at as timestamp) as inference_timestamp", "model_id", "prediction", "churn_label")
        log.coalesce(1).write.mode("append").parquet(str(tmp_path / "inference_log.parquet"))
        return {r["window_date"].day: r["rows"] for r in stream_window_manifest(spark, str(tmp_path)).collect()}

    assert arrive(("a", "2025-07-01"), ("b", "2025-07-20")) == {1: 1, 20: 1}
    assert arrive(("b", "2025-07-20"), ("c", "2025-07-20"), ("d", "2025-07-21")) == {1: 1, 20: 2, 21: 1}
    assert arrive(("e", "2025-07-02"), ("f", "2025-07-19")) == {1: 1, 19: 1, 20: 2, 21: 1}  # e is 19 days late
    progress = stream_progress(spark, str(tmp_path), "inference_window_counts").collect()
    assert sum(r["input_rows"] for r in progress) == 7 and sum(r["late_rows"] for r in progress) == 1

    _, output = stream_location(spark, str(tmp_path), "inference_window_counts")
    versions = folders(spark, f"{output}-current")
    assert len(versions) == 3
    assert stream_window_manifest(spark, str(tmp_path)).count() == 4


def test_small_files_share_a_micro_batch(spark, tmp_path):
    from churnwatch.streaming.common import stream_progress

    # Made-up rows in six files.
    log = spark.range(60).selectExpr(
        "cast(id as string) as request_id", "timestamp'2025-07-01 12:00:00' as inference_timestamp", "'m' as model_id", "1.0D as prediction", "cast(null as double) as churn_label"
    )
    log.repartition(6).write.parquet(str(tmp_path / "inference_log.parquet"))
    assert jobs.stream_window_manifest(spark, str(tmp_path)).first()["rows"] == 60
    read = [r["input_rows"] for r in stream_progress(spark, str(tmp_path), "inference_window_counts").collect()]
    assert [n for n in read if n] == [60]


def test_a_stream_keeps_its_state_in_a_bounded_number_of_partitions(spark, tmp_path, monkeypatch):
    from churnwatch.streaming import common

    # Made-up rows of one day.
    log = spark.range(60).selectExpr(
        "cast(id as string) as request_id", "timestamp'2025-07-01 12:00:00' as inference_timestamp", "'m' as model_id", "1.0D as prediction", "cast(null as double) as churn_label"
    )
    log.write.parquet(str(tmp_path / "inference_log.parquet"))
    monkeypatch.setattr(common, "STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert jobs.stream_window_manifest(spark, str(tmp_path)).first()["rows"] == 60
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    checkpoint, _ = common.stream_location(spark, str(tmp_path), "inference_window_counts")
    for operator in ("0", "1"):
        assert sorted(x for x in os.listdir(os.path.join(checkpoint, "state", operator)) if x.isdigit()) == ["0", "1", "2"]
