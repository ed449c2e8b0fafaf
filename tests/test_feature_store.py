"""The incrementally merged feature table equals a full rebuild, and merges are repeatable."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from compare import close_enough, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from churnwatch.operators.feature_store import FeatureStore, activity_state
from churnwatch.operators.features import customer_features
from churnwatch.plans.common import tables
from churnwatch.sources.workspace import write_version

CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _without_stamp(df):
    return sorted(spark_rows(df.drop("update_timestamp")), key=lambda r: r[0])


def _same(left, right):
    """Equal rows, doubles compared to a relative 1e-9 (summation order differs)."""
    return len(left) == len(right) and all(close_enough(a, b, rel=1e-9) for a, b in zip(left, right))


def test_merge_equals_rebuild_and_is_repeatable(spark):
    folder = data_dir("odd")
    customers, tickets = tables(spark, folder, "customers", "service_tickets")
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="feature-store-"))
    created = F.col("created_date")
    early = tickets.filter(created < F.lit(CUTOFF))
    late = tickets.filter(created >= F.lit(CUTOFF))
    store.build(early, CUTOFF)
    # a copy of an early ticket also arrives in the batch: it must count once
    batch = late.unionByName(early.limit(50))
    store.merge(batch, datetime(2025, 12, 31, tzinfo=timezone.utc))
    merged = store.table(customers)
    rebuilt = customer_features(customers, tickets)
    assert _same(_without_stamp(merged), _without_stamp(rebuilt))

    before = sorted(spark_rows(merged))
    assert store.merge(batch, datetime(2026, 1, 1, tzinfo=timezone.utc)) == 0
    assert sorted(spark_rows(store.table(customers))) == before


def test_merge_stopped_part_way_leaves_table_unchanged(spark):
    folder = data_dir("sf0.001")
    customers, tickets = tables(spark, folder, "customers", "service_tickets")
    root = tempfile.mkdtemp(prefix="feature-store-")
    store = FeatureStore(spark, root)
    created = F.col("created_date")
    store.build(tickets.filter(created < F.lit(CUTOFF)), CUTOFF)
    before = sorted(spark_rows(store.table(customers)))
    # a merge that wrote its rows but stopped before Spark marked the version as complete
    late = tickets.filter(created >= F.lit(CUTOFF)).dropDuplicates(["ticket_id"])
    stopped = write_version(activity_state(late).withColumn("update_timestamp", F.current_timestamp()), root)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert sorted(spark_rows(store.table(customers))) == before
    # running the merge again reaches the rebuilt table
    store.merge(tickets.filter(created >= F.lit(CUTOFF)), datetime(2025, 12, 31, tzinfo=timezone.utc))
    assert _same(_without_stamp(store.table(customers)), _without_stamp(customer_features(customers, tickets)))


def test_only_named_customers_change(spark):
    customers, tickets = tables(spark, data_dir("sf0.001"), "customers", "service_tickets")
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="feature-store-"))
    store.build(tickets.limit(0), CUTOFF)
    later = datetime(2025, 12, 31, tzinfo=timezone.utc)
    batch = tickets.where("customer_id = 'CUST-0000000001'").withColumn("created_date", F.lit(None).cast("timestamp"))
    assert store.merge(batch, later) > 0 and store.merge(batch, later) == 0
    changed = store.table(customers).where(F.col("update_timestamp") != F.lit(CUTOFF)).collect()
    assert [r["customer_id"] for r in changed] == ["CUST-0000000001"]
