"""Incremental upkeep of the customer feature table.

Instead of rebuilding from every ticket, a merge adds a batch of newly arrived
tickets to the stored activity of the customers that it names.  Each merge
writes one new version of the store, which holds two kinds of rows:

* the activity of every customer with tickets (counts, resolution-hours sum and
  count, latest ticket, update time);
* the ids of the tickets that this merge added, so that a ticket delivered
  again, even in a later batch, is never counted twice.

A version is complete or doesn't count, so a merge that stops part-way leaves
the table as it was and can simply run again.  Ids are looked up only among
tickets created in the batch's own time span; Parquet skips the others.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.operators.features import features_from_activity
from churnwatch.schema import FEATURE_COLUMNS, TICKET_COUNTS
from churnwatch.sources.workspace import assert_unique_key, complete_versions, write_version

SUMS = [*TICKET_COUNTS, "resolution_count", "resolution_sum"]
ACTIVITY = ["customer_id", *SUMS, "last_ticket_date", "update_timestamp"]


def activity_state(tickets: DataFrame) -> DataFrame:
    """Additive per-customer activity of distinct tickets with a customer."""
    t = tickets.filter(F.col("customer_id").isNotNull())
    hours = F.col("resolution_time_hours")
    return t.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("category") == "billing").alias("billing_tickets"),
        F.count_if(F.col("category") == "technical").alias("technical_tickets"),
        F.count_if(F.col("category") == "cancellation").alias("cancellation_tickets"),
        F.count_if(F.col("priority").isin("high", "critical")).alias("high_priority_tickets"),
        F.count(hours).alias("resolution_count"),
        F.coalesce(F.sum(hours), F.lit(0.0)).alias("resolution_sum"),
        F.max("created_date").alias("last_ticket_date"),
    )


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        return bool(complete_versions(self.spark, self.root))

    def _write(self, activity: DataFrame, added: DataFrame) -> None:
        ids = added.select("ticket_id", "created_date")
        write_version(activity.select(*ACTIVITY).unionByName(ids, allowMissingColumns=True), self.root)

    def _activity(self) -> DataFrame:
        """Activity per customer; the row without a customer tells when the store was built."""
        newest = complete_versions(self.spark, self.root)[-1]
        return self.spark.read.parquet(newest).where("update_timestamp IS NOT NULL").select(*ACTIVITY)

    def _known_ids(self, batch: DataFrame) -> DataFrame:
        """Ids of the tickets added so far that were created in the batch's time span."""
        first, last, undated = batch.agg(
            F.min("created_date"), F.max("created_date"), F.count_if(F.col("created_date").isNull())
        ).first()
        created = F.col("created_date")
        span = created.between(F.lit(first), F.lit(last)) if first else F.lit(False)
        ids = self.spark.read.parquet(*complete_versions(self.spark, self.root)).where("ticket_id IS NOT NULL")
        return ids.where(span | created.isNull() if undated else span).select("ticket_id")

    def build(self, tickets: DataFrame, ts: datetime) -> None:
        """Start the store from the tickets known so far."""
        distinct = tickets.dropDuplicates(["ticket_id"])
        built = self.spark.range(1).select(
            F.lit(None).cast("string").alias("customer_id"), *[F.lit(0).cast("bigint").alias(c) for c in SUMS[:-1]],
            F.lit(0.0).alias("resolution_sum"), F.lit(None).cast("timestamp").alias("last_ticket_date"),
        )
        state = activity_state(distinct).unionByName(built)
        self._write(state.withColumn("update_timestamp", F.lit(ts).cast("timestamp")), distinct)

    def merge(self, batch: DataFrame, ts: datetime) -> int:
        """Add newly arrived tickets; returns how many were new. Customers that no new ticket names keep their rows."""
        new = batch.dropDuplicates(["ticket_id"]).join(self._known_ids(batch), "ticket_id", "left_anti").persist()
        try:
            added = new.count()
            if added:
                delta = activity_state(new).withColumn("update_timestamp", F.lit(ts).cast("timestamp"))
                merged = self._activity().unionByName(delta).groupBy("customer_id").agg(
                    *[F.sum(c).alias(c) for c in SUMS],
                    F.max("last_ticket_date").alias("last_ticket_date"),
                    F.max("update_timestamp").alias("update_timestamp"),
                )
                self._write(merged, new)
            return added
        finally:
            new.unpersist()

    def table(self, customers: DataFrame) -> DataFrame:
        """The current feature table: one row per distinct customer."""
        activity = self._activity()
        built = activity.where("customer_id IS NULL").first()["update_timestamp"]
        hours = F.when(F.col("resolution_count") > 0, F.col("resolution_sum") / F.col("resolution_count"))
        activity = activity.where("customer_id IS NOT NULL").withColumn("avg_resolution_hours", hours)
        stamps = activity.select("customer_id", "update_timestamp")
        out = features_from_activity(customers, activity).join(stamps, "customer_id", "left")
        out = out.withColumn("update_timestamp", F.coalesce("update_timestamp", F.lit(built))).select(*FEATURE_COLUMNS)
        assert_unique_key(out, ["customer_id"], "customer feature table")
        return out
