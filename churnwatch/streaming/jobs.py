"""Streaming jobs: ticket summaries, window metrics, drift counts and request scoring.

Each job reads its table as a stream of files, runs until it has caught up
(``availableNow``), and can be stopped and started again: the checkpoint
holds its offsets and state.  Repeated deliveries are dropped by a
watermarked de-duplication whose delay covers the latest allowed arrival, so
the de-duplication state stays bounded while late rows still count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions import day_window, round_half_up, utc_day
from churnwatch.operators import drift
from churnwatch.operators.models import score
from churnwatch.operators.monitor import long_values
from churnwatch.operators.requests import parse_requests, record_inputs
from churnwatch.schema import MODEL_INPUTS, MONITOR_CATEGORICAL, MONITOR_NUMERIC
from churnwatch.sources.csv_ingest import path_exists
from churnwatch.sources.tables import scan_table
from churnwatch.sources.workspace import settle
from churnwatch.streaming.common import (
    batch_partition_writer,
    latest_per_key,
    read_stream,
    run_until_caught_up,
    stream_location,
)

TICKET_LATENESS = "40 days"
LOG_LATENESS = "5 days"


def ticket_summaries(tickets: DataFrame, lateness: str = TICKET_LATENESS) -> DataFrame:
    """Running per-customer ticket summary of a ticket stream, each ticket_id once."""
    once = tickets.withWatermark("created_date", lateness).dropDuplicates(["ticket_id", "created_date"])
    return (
        once.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(F.col("category") == "billing").alias("billing_tickets"),
            F.count_if(F.col("category") == "technical").alias("technical_tickets"),
            F.count_if(F.col("category") == "cancellation").alias("cancellation_tickets"),
            F.count_if(F.col("priority").isin("high", "critical")).alias("high_priority_tickets"),
            F.avg("resolution_time_hours").alias("avg_resolution_hours"),
            F.max("created_date").alias("last_ticket_date"),
        )
    )


def stream_ticket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-customer ticket summaries current; returns the table keyed by customer_id."""
    checkpoint, output = stream_location(spark, data_dir, "ticket_activity")
    agg = ticket_summaries(read_stream(spark, data_dir, "service_tickets"))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output)), checkpoint)
    return latest_per_key(spark, output, ["customer_id"])


def _distinct_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_stream(spark, data_dir, "inference_log")
    return log.withWatermark("inference_timestamp", LOG_LATENESS).dropDuplicates(["request_id", "inference_timestamp"])


def _window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shared stream of per-model, per-day counts and return its current table."""
    checkpoint, output = stream_location(spark, data_dir, "inference_window_counts")
    rows = _distinct_log_stream(spark, data_dir).withColumn("window_date", utc_day("inference_timestamp"))
    counts = rows.groupBy("model_id", "window_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == 1).alias("predicted_churn"),
        F.sum("prediction").alias("prediction_sum"),
        F.count("churn_label").alias("labeled_rows"),
    )
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output)), checkpoint)
    return latest_per_key(spark, output, ["model_id", "window_date"])


def stream_window_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC day: rows, percent predicted to churn, labelled rows, kept current."""
    c = _window_counts(spark, data_dir)
    return c.select(
        "model_id",
        "window_date",
        "rows",
        round_half_up(F.col("prediction_sum") * 100.0 / F.col("rows"), 1).alias("pct_predicted_churn"),
        "labeled_rows",
    ).orderBy("window_date", "model_id")


def stream_high_risk_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows predicted to churn per model and daily window, kept current."""
    c = _window_counts(spark, data_dir)
    return c.select(
        "model_id",
        day_window("window_date").alias("window"),
        "rows",
        round_half_up(F.col("predicted_churn") * 100.0 / F.col("rows"), 2).alias("high_risk_percentage"),
    ).orderBy("window.start", "model_id")


def binned_long(rows: DataFrame, edges: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per input row and monitored column with its bin (decile bin or text value)."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("num"), F.lit(None).cast("string").alias("txt"))
        for c in MONITOR_NUMERIC
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"), F.col(c).cast("string").alias("txt"))
        for c in MONITOR_CATEGORICAL
    ]
    long = rows.select(*id_cols, F.explode(F.array(*items)).alias("v")).select(*id_cols, "v.*")
    long = long.filter(F.col("num").isNotNull() | F.col("txt").isNotNull())
    num = F.col("num")
    bin_col = F.when(
        num.isNotNull(), F.concat(F.lit("#"), F.size(F.filter("edges", lambda e: e < num)).cast("string"))
    ).otherwise(F.col("txt"))
    return long.join(edges, ["model_id", "column_name"], "left").select(*id_cols, "column_name", bin_col.alias("bin"))


def stream_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per model, UTC day and monitored column, with window bin counts kept by a stream."""
    baseline = spark.read.parquet(f"{data_dir}/scoring_baseline.parquet")
    p_num = long_values(baseline, ["model_id"], MONITOR_NUMERIC).filter(F.col("value").isNotNull())
    p_num = p_num.groupBy("model_id", "column_name", "value").agg(F.count(F.lit(1)).alias("p_cnt"))
    edges = settle(drift.edges_from_counts(p_num))  # every micro-batch reads them
    p = settle(binned_long(baseline, edges, ["model_id"]).groupBy("model_id", "column_name", "bin").agg(
        F.count(F.lit(1)).alias("p_cnt")
    ))
    checkpoint, output = stream_location(spark, data_dir, "drift_bin_counts")
    rows = _distinct_log_stream(spark, data_dir).withColumn("window_date", utc_day("inference_timestamp"))
    counts = binned_long(rows, edges, ["model_id", "window_date"]).groupBy(
        "model_id", "window_date", "column_name", "bin"
    ).agg(F.count(F.lit(1)).alias("q_cnt"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output)), checkpoint)
    q = latest_per_key(spark, output, ["model_id", "window_date", "column_name", "bin"])
    windows = q.select("model_id", "window_date").distinct()
    psi = drift.share_metrics(p, q, windows, MONITOR_NUMERIC + MONITOR_CATEGORICAL)
    return psi.select("model_id", "window_date", "column_name", "population_stability_index")


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of logged churn probabilities per model and UTC day, however late rows arrive.

    Each micro-batch stores the scores of requests not stored before. Repeats
    are identical, so only stored ids of the days in the micro-batch are read.
    """
    checkpoint, output = stream_location(spark, data_dir, "score_drift")
    columns = "request_id string, model_id string, churn_probability double, batch_id int, window_date date"

    def write(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["request_id"]).withColumn("window_date", utc_day("inference_timestamp"))
        once = once.select("request_id", "model_id", "churn_probability", "window_date")
        if path_exists(batch.sparkSession, output):
            days = [r[0] for r in once.select("window_date").distinct().collect()]
            stored = batch.sparkSession.read.schema(columns).parquet(output)
            stored = stored.where((F.col("batch_id") < batch_id) & F.col("window_date").isin(days))
            once = once.join(stored.select("request_id", "window_date"), ["request_id", "window_date"], "left_anti")
        once = once.repartition("window_date")  # one file a day, as later micro-batches list them all
        once.write.mode("overwrite").partitionBy("window_date").parquet(os.path.join(output, f"batch_id={batch_id}"))

    run_until_caught_up(read_stream(spark, data_dir, "inference_log").writeStream.foreachBatch(write), checkpoint)
    return drift.score_drift(spark.read.schema(columns).parquet(output), scan_table(spark, data_dir, "scoring_baseline"))


def scored_requests(requests: DataFrame, model, model_id: str) -> tuple[DataFrame, DataFrame]:
    """(scored records, rejected requests) of distinct requests."""
    parsed = parse_requests(requests)
    from churnwatch.operators.requests import record_reason

    all_valid = F.forall("_records", lambda r: record_reason(r).isNull())
    ok = parsed.filter(F.col("request_error").isNull() & all_valid)
    records = ok.select("request_id", "received_at", F.posexplode("_records").alias("record_index", "rec")).select(
        "request_id", F.col("record_index").cast("int"), "received_at", *record_inputs(F.col("rec"))
    )
    scored = score(model, records, ["request_id", "record_index", "received_at", *MODEL_INPUTS]).select(
        "request_id",
        "record_index",
        *MODEL_INPUTS,
        "prediction",
        "churn_probability",
        F.col("received_at").alias("inference_timestamp"),
        F.lit(model_id).alias("model_id"),
    )
    first_bad = F.filter(F.transform("_records", lambda r: record_reason(r)), lambda x: x.isNotNull())[0]
    rejected = parsed.filter(F.col("request_error").isNotNull() | ~all_valid).select(
        "request_id", "received_at", F.coalesce("request_error", first_bad).alias("error"), "body"
    )
    return scored, rejected


def stream_request_scoring(spark: SparkSession, data_dir: str, model, model_id: str) -> DataFrame:
    """Score requests as they arrive, however late; keep scored records and rejects apart.

    A request that was stored before is left out.  Repeats are identical, so
    only stored ids of the dates in the micro-batch are read.  Each micro-batch
    replaces its own folders and ignores what an earlier attempt left there.
    """
    checkpoint, output = stream_location(spark, data_dir, "request_scoring")
    scored_path, rejects_path, seen_path = (os.path.join(output, x) for x in ("scored", "rejects", "seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        once = batch.dropDuplicates(["request_id"]).withColumn("received_date", F.to_date("received_at"))
        if path_exists(session, seen_path):
            dates = [r[0] for r in once.select("received_date").distinct().collect()]
            stored = session.read.schema("request_id string, batch_id int, received_date date").parquet(seen_path)
            stored = stored.where((F.col("batch_id") < batch_id) & F.col("received_date").isin(dates))
            once = once.join(stored.select("request_id", "received_date"), ["request_id", "received_date"], "left_anti")
        once = once.persist()
        try:
            scored, rejected = scored_requests(once.drop("received_date"), model, model_id)
            folder = f"batch_id={batch_id}"
            scored.write.mode("overwrite").parquet(os.path.join(scored_path, folder))
            rejected.write.mode("overwrite").parquet(os.path.join(rejects_path, folder))
            seen = once.select("request_id", "received_date").repartition("received_date")  # one file a date, as later micro-batches list them all
            seen.write.mode("overwrite").partitionBy("received_date").parquet(os.path.join(seen_path, folder))
        finally:
            once.unpersist()

    run_until_caught_up(read_stream(spark, data_dir, "scoring_requests").writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(scored_path).drop("batch_id")
