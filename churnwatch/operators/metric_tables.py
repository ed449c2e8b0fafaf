"""The monitor's metric tables: built for chosen days, and brought up to date without the others.

Every metric belongs to one model and day (or to a model's baseline), so new log
rows change only the days they fall on. Arriving rows are kept in a table
partitioned by day. An update reads the days it must count again, and takes the
stored metrics of all others over as they are.

Each stored row says up to when its rows counted (``as_of``). That tells later
which days were still open, and it makes an update repeatable: rows are told
apart by request_id when they are read, so a batch that comes twice, or again
after a stop part-way, changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions import utc_day
from churnwatch.functions.scalar import MICROS_PER_DAY
from churnwatch.operators import drift, monitor
from churnwatch.schema import LOG_COLUMNS
from churnwatch.sources.workspace import latest_version, settle, read_latest, write_version

#: Columns that tell rows of the metric tables apart, or describe them.
_NAMES = ["log_type", "model_id", "window_date", "column_name", "column_kind", "as_of"]
WHOLE_TABLE = ":table"


def metric_tables(rows: DataFrame, baseline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile and drift metrics of distinct, dated log rows.

    The profile has one row per model, day and column, one per model and column
    of the baseline, and one named ``:table`` per model and day with the quality
    and risk of its predictions. The rows are stored once for all metrics.
    """
    rows = settle(rows)
    key = ["model_id", "window_date"]
    quality = monitor.day_quality(rows).withColumnRenamed("accuracy", "accuracy_score")
    risk = monitor.day_risk(rows).select(*key, "rows", F.col("value").alias("high_risk_percentage"))
    whole = risk.join(quality, key, "left").withColumns({"log_type": F.lit("INPUT"), "column_name": F.lit(WHOLE_TABLE)})
    profile = monitor.profile_table(rows, baseline).unionByName(whole, allowMissingColumns=True)
    return profile, drift.drift_table(rows, baseline, as_of=None)


def metric_values(profile: DataFrame, drifts: DataFrame) -> DataFrame:
    """Both metric tables in one long form: (table_name, model_id, window_date, column_name, metric, value).

    Metrics that a row doesn't have are left out. The baseline's have no date.
    """

    def long(table: DataFrame, name: str) -> DataFrame:
        numbers = []
        for field in table.schema.fields:
            c, kind = field.name, field.dataType.simpleString()
            if c in _NAMES:
                continue
            if kind.startswith("struct"):
                numbers += [F.col(f"{c}.{x}").cast("double").alias(f"{c}_{x}") for x in field.dataType.names]
            elif kind.startswith("array"):
                numbers += [F.get(c, F.lit(i)).alias(f"{c}_{i + 1}") for i in range(3)]
            else:
                numbers.append(F.col(c).cast("double").alias(c))
        key = ["model_id", "window_date", "column_name"]
        wide = table.select(*key, *numbers)
        values = wide.unpivot(key, [c for c in wide.columns if c not in key], "metric", "value")
        return values.where("value IS NOT NULL").select(F.lit(name).alias("table_name"), *key, "metric", "value")

    return long(profile, "profile_metrics").unionByName(long(drifts, "drift_metrics"))


def _counted(day: date, as_of: int, lookback: int) -> tuple[int, int]:
    """The part of a day that lies in the lookback ending at ``as_of``, in microseconds; empty if its end isn't after its start."""
    start = (day - date(1970, 1, 1)).days * MICROS_PER_DAY
    return max(start, as_of - lookback), min(start + MICROS_PER_DAY, as_of)


@dataclass
class MetricStore:
    """The arrived log rows and both metric tables under one folder of the workspace."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        self.rows, self.profile, self.drift = (os.path.join(self.folder, x) for x in ("log_rows", "profile_metrics", "drift_metrics"))

    def tables(self) -> tuple[DataFrame, DataFrame]:
        return read_latest(self.spark, self.profile), read_latest(self.spark, self.drift)

    def _settled_days(self, as_of: int, lookback: int) -> set[date]:
        """Days of which both tables have counted just the part that a lookback ending at ``as_of`` covers."""
        settled = []
        for path in (self.profile, self.drift):
            if latest_version(self.spark, path) is None:
                return set()
            stored = read_latest(self.spark, path).where("window_date IS NOT NULL").select("window_date", F.unix_micros("as_of")).distinct().collect()
            settled.append({day for day, then in stored if _counted(day, then, lookback) == _counted(day, as_of, lookback)})
        return set.intersection(*settled)

    def update(self, arrived: DataFrame, baseline: DataFrame, as_of: datetime, lookback_days: int = monitor.LOOKBACK_DAYS) -> tuple[DataFrame, DataFrame]:
        """Add newly arrived log rows and bring both tables to the lookback that ends at ``as_of``.

        Late and repeated rows may come in any batch. Days that have left the
        lookback go; the first one counts from the lookback's start. The
        baseline of a model must not change once its days are stored.
        """
        first = as_of - timedelta(days=lookback_days)
        new = monitor.distinct_log(arrived.where(F.col("inference_timestamp") >= F.lit(first)).select(*LOG_COLUMNS))
        new = settle(new.withColumn("inference_date", utc_day("inference_timestamp")))
        touched = {r[0] for r in new.select("inference_date").distinct().collect()}
        monitor.by_date_ranges(new).write.mode("append").partitionBy("inference_date").parquet(self.rows)

        stored = self.spark.read.schema(new.schema).parquet(self.rows)
        inside = stored.where(F.col("inference_date").between(F.lit(first.date()), F.lit(as_of.date())))
        kept = self._settled_days(round(as_of.timestamp() * 1e6), lookback_days * MICROS_PER_DAY) - touched
        days = {r[0] for r in inside.select("inference_date").distinct().collect()}
        kept, again = kept & days, days - kept
        rows = monitor.window_rows(inside.where(F.col("inference_date").isin(*again) if again else F.lit(False)), as_of, lookback_days)
        made = metric_tables(rows.drop("inference_date"), baseline)
        for path, table in zip((self.profile, self.drift), made):
            table = table.withColumn("as_of", F.lit(as_of))
            if kept:
                before = read_latest(self.spark, path)
                table = table.unionByName(before.where(F.col("window_date").isin(*kept)))
            write_version(table, path)
        return self.tables()
