"""Exploratory summaries of the raw customer and ticket tables.

Each returns a small grouped DataFrame; grouping uses partial aggregation, so
the work is one narrow scan plus one shuffle of per-partition partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions import round_half_up
from churnwatch.operators.features import ticket_activity


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored and distinct row counts of each table.

    One aggregation per table yields both numbers: rows are grouped on all
    columns (nulls compare equal), then the groups and their sizes are summed.
    """
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).count()
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def class_counts(customers: DataFrame, label: str = "churn") -> DataFrame:
    """Distinct customers in each class, values as stored, null its own group."""
    return customers.dropDuplicates(["customer_id"]).groupBy(label).agg(F.count(F.lit(1)).alias("customers"))


def class_share(customers: DataFrame, label: str = "churn") -> DataFrame:
    """Customers per class and their percentage of all customers, 1 place.

    The total comes from a window over the grouped rows (one per class), not
    over raw rows, so the single-partition window handles a handful of rows.
    """
    counts = class_counts(customers, label)
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        label, "customers", round_half_up(F.col("customers") * 100.0 / total, 1).alias("pct")
    )


def segment_counts(customers: DataFrame, segment: str = "contract_type", label: str = "churn") -> DataFrame:
    """Distinct customers by segment and class, sorted by both."""
    return (
        customers.dropDuplicates(["customer_id"])
        .groupBy(segment, label)
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col(segment).asc_nulls_first(), F.col(label).asc_nulls_first())
    )


def class_means(customers: DataFrame, label: str = "churn") -> DataFrame:
    """Mean tenure (1 place) and charges (2 places) by class."""
    return (
        customers.dropDuplicates(["customer_id"])
        .groupBy(label)
        .agg(
            round_half_up(F.avg("tenure_months"), 1).alias("avg_tenure"),
            round_half_up(F.avg("monthly_charges"), 2).alias("avg_monthly_charges"),
            round_half_up(F.avg("total_charges"), 2).alias("avg_total_charges"),
        )
    )


def category_counts(tickets: DataFrame, col: str = "category") -> DataFrame:
    """Tickets per category, most frequent first; each ticket_id once."""
    return (
        tickets.select("ticket_id", col)
        .dropDuplicates(["ticket_id"])
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("tickets"))
        .orderBy(F.col("tickets").desc(), F.col(col).asc_nulls_last())
    )


def events_per_entity(customers: DataFrame, tickets: DataFrame, label: str = "churn") -> DataFrame:
    """Average tickets per customer in each class, customers without tickets included.

    Tickets are counted per customer first, so the join sees one row per
    customer whatever the ticket skew.
    """
    per_customer = ticket_activity(tickets).select("customer_id", "total_tickets")
    cust = customers.dropDuplicates(["customer_id"]).select("customer_id", label)
    return (
        cust.join(per_customer, "customer_id", "left")
        .groupBy(label)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("total_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        )
        .select(
            label,
            "customers",
            "tickets",
            round_half_up(F.col("tickets") / F.col("customers"), 1).alias("avg_tickets"),
        )
    )


TABLE_COUNTS_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
UNION ALL
SELECT 'service_tickets', (SELECT count(*) FROM service_tickets),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM service_tickets))
UNION ALL
SELECT 'churn_labels', (SELECT count(*) FROM churn_labels),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_labels))
"""

CLASS_COUNTS_SQL = """
SELECT churn, count(*) AS customers FROM (SELECT DISTINCT * FROM customers) GROUP BY churn
"""

CLASS_SHARE_SQL = """
WITH g AS (SELECT churn, count(*) AS customers FROM (SELECT DISTINCT * FROM customers) GROUP BY churn)
SELECT churn, customers, round(customers * 100.0 / sum(customers) OVER (), 1)::DOUBLE AS pct FROM g
"""

CONTRACT_CHURN_COUNTS_SQL = """
SELECT contract_type, churn, count(*) AS customers
FROM (SELECT DISTINCT * FROM customers)
GROUP BY contract_type, churn ORDER BY contract_type, churn
"""

CLASS_MEANS_SQL = """
SELECT churn, round(avg(tenure_months), 1) AS avg_tenure,
       round(avg(monthly_charges), 2) AS avg_monthly_charges,
       round(avg(total_charges), 2) AS avg_total_charges
FROM (SELECT DISTINCT * FROM customers) GROUP BY churn
"""

TICKET_CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS tickets FROM (SELECT DISTINCT ON (ticket_id) * FROM service_tickets)
GROUP BY category ORDER BY tickets DESC, category ASC NULLS LAST
"""

TICKETS_PER_CUSTOMER_SQL = """
WITH c AS (SELECT DISTINCT ON (customer_id) customer_id, churn FROM customers),
t AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT ON (ticket_id) * FROM service_tickets)
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT churn, count(*) AS customers, CAST(coalesce(sum(n), 0) AS BIGINT) AS tickets,
       round(coalesce(sum(n), 0) / count(*), 1) AS avg_tickets
FROM c LEFT JOIN t USING (customer_id) GROUP BY churn
"""
