"""Customer feature table: service profile plus support-ticket activity.

Tickets are aggregated per customer before the join (one row per customer
meets one row per customer), so the skewed reseller account that owns a tenth
of all tickets is collapsed by the map-side partial aggregate instead of
landing in one join task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions import count_flags
from churnwatch.schema import CUSTOMER_FEATURES, FEATURE_COLUMNS, OPTIONAL_SERVICES, TICKET_COUNTS

ACTIVITY_COLUMNS = ["customer_id"] + TICKET_COUNTS + ["avg_resolution_hours", "last_ticket_date"]


def ticket_activity(tickets: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Per customer: ticket counts by class, mean resolution hours, latest ticket.

    Each ticket_id counts once.  Categories and priorities match exactly (case
    and spaces matter).  The mean ignores null hours and keeps negatives; it is
    null for a customer with no resolved ticket.  With ``cutoff`` only tickets
    created before it count.  Tickets without a customer are dropped.
    """
    t = tickets.select(
        "ticket_id", "customer_id", "created_date", "category", "priority", "resolution_time_hours"
    )
    if cutoff is not None:
        t = t.filter(F.col("created_date") < F.lit(cutoff))
    t = t.dropDuplicates(["ticket_id"]).filter(F.col("customer_id").isNotNull())
    return t.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("category") == "billing").alias("billing_tickets"),
        F.count_if(F.col("category") == "technical").alias("technical_tickets"),
        F.count_if(F.col("category") == "cancellation").alias("cancellation_tickets"),
        F.count_if(F.col("priority").isin("high", "critical")).alias("high_priority_tickets"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
        F.max("created_date").alias("last_ticket_date"),
    )


def features_from_activity(customers: DataFrame, activity: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left-join per-customer activity onto distinct customers and finish the features.

    Customers without tickets get 0 in every count and 0.0 hours.  ``keep``
    names extra customer columns (such as ``churn``) to carry along.
    """
    keep = keep or []
    cust = customers.dropDuplicates(["customer_id"]).select(
        "customer_id", *CUSTOMER_FEATURES, *OPTIONAL_SERVICES, *keep
    )
    joined = cust.join(activity.select(*ACTIVITY_COLUMNS[:-1]), "customer_id", "left")
    cols = [F.col(c) for c in ["customer_id"] + CUSTOMER_FEATURES]
    cols.append(count_flags(OPTIONAL_SERVICES).alias("num_optional_services"))
    cols += [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in TICKET_COUNTS]
    cols.append(F.coalesce(F.col("avg_resolution_hours"), F.lit(0.0)).alias("avg_resolution_hours"))
    cols += [F.col(c) for c in keep]
    return joined.select(*cols)


def customer_features(customers: DataFrame, tickets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The feature table without its run stamp (see ``feature_table``)."""
    return features_from_activity(customers, ticket_activity(tickets), keep)


def stamp_update(df: DataFrame, ts=None) -> DataFrame:
    """Add ``update_timestamp``: ``ts`` when given, else the query's run time."""
    value = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    return df.withColumn("update_timestamp", value)


def feature_table(customers: DataFrame, tickets: DataFrame, ts=None) -> DataFrame:
    """The keyed customer feature table, 20 columns, one row per customer."""
    return stamp_update(customer_features(customers, tickets), ts).select(*FEATURE_COLUMNS)


def feature_summary(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Feature rows summarised by churn class as stored."""
    f = customer_features(customers, tickets, keep=["churn"])
    return f.groupBy("churn").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_tickets") > 0).alias("customers_with_tickets"),
        F.sum("total_tickets").cast("bigint").alias("tickets"),
        F.avg("num_optional_services").alias("avg_optional_services"),
    )


def preview(df: DataFrame, n: int = 10, order_by: str = "customer_id") -> DataFrame:
    """The first ``n`` rows in key order: a stable preview (top-k, no full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


TICKET_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM service_tickets)
SELECT customer_id,
       count(*) AS total_tickets,
       count(*) FILTER (WHERE category = 'billing') AS billing_tickets,
       count(*) FILTER (WHERE category = 'technical') AS technical_tickets,
       count(*) FILTER (WHERE category = 'cancellation') AS cancellation_tickets,
       count(*) FILTER (WHERE priority IN ('high', 'critical')) AS high_priority_tickets,
       avg(resolution_time_hours) AS avg_resolution_hours,
       max(created_date) AS last_ticket_date
FROM t WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

# The feature columns without the run stamp, shared by several reference SQL statements.
FEATURES_CTE_SQL = """
c AS (SELECT DISTINCT ON (customer_id) * FROM customers),
t AS (SELECT DISTINCT ON (ticket_id) * FROM service_tickets),
a AS (
  SELECT customer_id, count(*) AS total_tickets,
         count(*) FILTER (WHERE category = 'billing') AS billing_tickets,
         count(*) FILTER (WHERE category = 'technical') AS technical_tickets,
         count(*) FILTER (WHERE category = 'cancellation') AS cancellation_tickets,
         count(*) FILTER (WHERE priority IN ('high', 'critical')) AS high_priority_tickets,
         avg(resolution_time_hours) AS avg_resolution_hours
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id),
f AS (
  SELECT c.customer_id, c.tenure_months, c.contract_type, c.monthly_charges, c.total_charges,
         c.payment_method, c.internet_service, c.phone_service, c.paperless_billing, c.partner,
         c.dependents, c.senior_citizen,
         CAST((CASE WHEN c.streaming_tv = 'Yes' THEN 1 ELSE 0 END)
            + (CASE WHEN c.streaming_movies = 'Yes' THEN 1 ELSE 0 END)
            + (CASE WHEN c.online_security = 'Yes' THEN 1 ELSE 0 END)
            + (CASE WHEN c.online_backup = 'Yes' THEN 1 ELSE 0 END)
            + (CASE WHEN c.device_protection = 'Yes' THEN 1 ELSE 0 END)
            + (CASE WHEN c.tech_support = 'Yes' THEN 1 ELSE 0 END) AS INTEGER) AS num_optional_services,
         coalesce(a.total_tickets, 0) AS total_tickets,
         coalesce(a.billing_tickets, 0) AS billing_tickets,
         coalesce(a.technical_tickets, 0) AS technical_tickets,
         coalesce(a.cancellation_tickets, 0) AS cancellation_tickets,
         coalesce(a.high_priority_tickets, 0) AS high_priority_tickets,
         coalesce(a.avg_resolution_hours, 0.0) AS avg_resolution_hours,
         c.churn
  FROM c LEFT JOIN a ON c.customer_id = a.customer_id)
"""

FEATURE_SUMMARY_SQL = (
    "WITH "
    + FEATURES_CTE_SQL
    + """
SELECT churn, count(*) AS customers, count(*) FILTER (WHERE total_tickets > 0) AS customers_with_tickets,
       CAST(sum(total_tickets) AS BIGINT) AS tickets, avg(num_optional_services) AS avg_optional_services
FROM f GROUP BY churn
"""
)

PREVIEW_FEATURES_SQL = (
    "WITH "
    + FEATURES_CTE_SQL
    + """
SELECT customer_id, tenure_months, contract_type, monthly_charges, total_charges, payment_method,
       internet_service, phone_service, paperless_billing, partner, dependents, senior_citizen,
       num_optional_services, total_tickets, billing_tickets, technical_tickets, cancellation_tickets,
       high_priority_tickets, avg_resolution_hours
FROM f ORDER BY customer_id LIMIT 10
"""
)
