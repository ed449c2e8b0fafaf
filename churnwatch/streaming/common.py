"""Stream sources, checkpoints and idempotent micro-batch sinks.

Every streaming job keeps its progress in a checkpoint folder under the
workspace, so a stopped job resumes where it left off.  Stateful jobs emit the
rows their state changed (update mode) into a change log: each micro-batch
overwrites its own ``batch_id`` partition, so a batch replayed after a failure
replaces its earlier attempt instead of adding to it.  The current table is
the latest row per key.  It is stored after every run, so the next run only
merges the micro-batches that have come since.

What each micro-batch read, and how many rows came too late for its state, is
kept beside the checkpoint.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.sources.csv_ingest import is_file
from churnwatch.sources.tables import table_path
from churnwatch.sources.workspace import folders, latest_version, read_latest, workspace, write_version

log = logging.getLogger("churnwatch")


def stream_location(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of a streaming job."""
    root = os.path.join(workspace(spark, data_dir), "streams", job)
    return os.path.join(root, "checkpoint"), os.path.join(root, "output")


#: Size of the files that a micro-batch reads. Each one has a fixed cost, and the state keeps the keys of all its rows.
BATCH_BYTES = 128 << 20
#: The most partitions of a stream's state, enough for a micro-batch of that size. Every task reports a metric for each
#: partition, so what tasks send to the driver grows with the square of this number.
STATE_PARTITIONS = 64


def read_stream(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A table read as a stream of its files in order, with the batch table's schema.

    A micro-batch takes as many files as fit the given size, one at least.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_file(spark, path):
        # A table stored as one file: stream the folder, filtered to that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def batch_partition_writer(output: str):
    """A foreachBatch function that writes each micro-batch to its own, replaceable partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    return write


PROGRESS = "job string, batch_id bigint, started string, input_rows bigint, late_rows bigint"


def run_until_caught_up(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``.

    Rows that state operators dropped because they came after the watermark are
    counted per micro-batch and reported in the log.  A checkpoint keeps the
    number of state partitions that it began with.
    """
    spark, folder = SparkSession.active(), os.path.dirname(checkpoint)
    kept, partitions = "spark.sql.streaming.numRecentProgressUpdates", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in (kept, partitions)}
    try:
        spark.conf.set(kept, str(1 << 20))  # all micro-batches of this run
        spark.conf.set(partitions, str(min(int(before[partitions]), STATE_PARTITIONS)))
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        job = os.path.basename(folder)
        rows = [(job, p.batchId, p.timestamp, p.numInputRows, sum(s.numRowsDroppedByWatermark for s in p.stateOperators)) for p in query.recentProgress]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if rows:
        spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(os.path.join(folder, "progress"))
    late = sum(r[-1] for r in rows)
    if late:
        log.warning("stream %s: %d rows came after the watermark and were left out", job, late)


def stream_progress(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """What each micro-batch of a streaming job read, and how many rows came too late for it."""
    checkpoint, _ = stream_location(spark, data_dir, job)
    return spark.read.schema(PROGRESS).parquet(os.path.join(os.path.dirname(checkpoint), "progress"))


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current table of a change log: the row of the latest batch for every key.

    Call it when the stream has stopped. The table is stored with the batch of
    each row, and only change log folders of later batches are read next time.
    """
    current = f"{output}-current"
    stored = None if latest_version(spark, current) is None else read_latest(spark, current)
    last = -1 if stored is None else stored.agg(F.max("batch_id")).first()[0]
    new = [folder for folder in folders(spark, output) if int(folder.rpartition("=")[2]) > last]
    if new or stored is None:
        changes = spark.read.option("basePath", output).parquet(*new)
        rows = changes if stored is None else stored.unionByName(changes)
        values = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        stored = spark.read.parquet(write_version(newest.select(*keys, "_row.*"), current))
    return stored.drop("batch_id")
