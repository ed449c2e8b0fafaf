"""Jobs over the raw customer, ticket and label tables: setup checks,
exploration, features, splits and training inputs.

Every job takes the Spark session and the folder that holds the tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnwatch.operators import datasets, explore, features, quality, segments
from churnwatch.plans.common import tables, write_and_read
from churnwatch.schema import FEATURE_COLUMNS, SOURCE_TABLES
from churnwatch.operators.feature_store import FeatureStore
from churnwatch.sources.csv_ingest import ingest_csv
from churnwatch.sources.workspace import assert_unique_key, table_location, write_version


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and distinct rows of the three source tables."""
    dfs = tables(spark, data_dir, *SOURCE_TABLES)
    return explore.table_counts(dict(zip(SOURCE_TABLES, dfs)))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (customers,) = tables(spark, data_dir, "customers")
    return explore.class_counts(customers)


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    (customers,) = tables(spark, data_dir, "customers")
    return explore.class_share(customers)


def contract_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (customers,) = tables(spark, data_dir, "customers")
    return explore.segment_counts(customers, "contract_type", "churn")


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    (customers,) = tables(spark, data_dir, "customers")
    return explore.class_means(customers)


def ticket_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (tickets,) = tables(spark, data_dir, "service_tickets")
    return explore.category_counts(tickets)


def tickets_per_customer_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, tickets = tables(spark, data_dir, "customers", "service_tickets")
    return explore.events_per_entity(customers, tickets)


def ticket_activity_features(spark: SparkSession, data_dir: str, cutoff: datetime | None = None) -> DataFrame:
    (tickets,) = tables(spark, data_dir, "service_tickets")
    return features.ticket_activity(tickets, cutoff)


def feature_summary_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, tickets = tables(spark, data_dir, "customers", "service_tickets")
    return features.feature_summary(customers, tickets)


def churn_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay under each contract type."""
    (customers,) = tables(spark, data_dir, "customers")
    return segments.survival_curves(customers)


def label_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, labels = tables(spark, data_dir, "customers", "churn_labels")
    return datasets.label_coverage(labels, customers)


def preview_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    customers, tickets = tables(spark, data_dir, "customers", "service_tickets")
    f = features.customer_features(customers, tickets)
    return features.preview(f, n)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, key-check and store the customer feature table; returns the stored table."""
    customers, tickets = tables(spark, data_dir, "customers", "service_tickets")
    f = features.feature_table(customers, tickets)
    assert_unique_key(f, ["customer_id"], "customer feature table")
    return write_and_read(spark, data_dir, "customer_features", f.select(*FEATURE_COLUMNS))


def assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    (customers,) = tables(spark, data_dir, "customers")
    return datasets.assign_splits(customers)


def assemble_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation labels with their features; stored as the training input table."""
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    ts = datasets.training_set(labels, customers, tickets)
    return write_and_read(spark, data_dir, "training_set", ts)


def assemble_scoring_inputs(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    return datasets.scoring_inputs(labels, customers, tickets, split)


def perturb_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.perturb_features(assemble_scoring_inputs(spark, data_dir, "test"))


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table and check; violating rows go to quarantine tables."""
    sources = dict(zip(SOURCE_TABLES, tables(spark, data_dir, *SOURCE_TABLES)))
    report = []
    for table, rows in sources.items():
        counts = Observation()
        failed = quality.quarantine_rows(table, rows, sources["customers"], counts)
        write_version(failed, table_location(spark, data_dir, f"quarantine_{table}"))
        report += [(table, check, violations) for check, violations in counts.get.items()]
    return spark.createDataFrame(report, "table_name string, check_name string, violations bigint")


ARRIVAL_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def upsert_feature_table(spark: SparkSession, data_dir: str, cutoff: datetime = ARRIVAL_CUTOFF) -> DataFrame:
    """Keep the feature table current by merging newly arrived tickets.

    The store is first built from tickets created before ``cutoff``; the rest
    arrive as one batch and are merged, touching only the customers it names.
    Running the job again merges nothing new and leaves the table as it is.
    """
    customers, tickets = tables(spark, data_dir, "customers", "service_tickets")
    store = FeatureStore(spark, table_location(spark, data_dir, "customer_activity"))
    created = F.col("created_date")
    if not store.exists():
        store.build(tickets.filter(created < F.lit(cutoff)), datetime.now(timezone.utc))
    store.merge(tickets.filter(created >= F.lit(cutoff)), datetime.now(timezone.utc))
    return store.table(customers)


def ingest_source_csv(spark: SparkSession, data_dir: str, csv_folder: str) -> DataFrame:
    """Load the three source CSV files of ``csv_folder`` into workspace tables."""
    return ingest_csv(spark, csv_folder, SOURCE_TABLES, table_location(spark, data_dir, "ingested"))
