"""Ticket inputs as they were known at the moment a request was scored.

Joining every request to its customer's tickets would pair a busy account's
requests with all of its tickets.  Instead, tickets and requests become events
on one time line per customer, and running sums over it give each request the
counts up to its own time.  Work grows with tickets plus requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.operators.running import cumulative
from churnwatch.schema import MODEL_INPUTS, TICKET_COUNTS

MICROS_PER_HOUR = 3_600_000_000
SUMS = [*TICKET_COUNTS, "resolved", "hours"]


def _ticket_events(tickets: DataFrame) -> DataFrame:
    """Two events per ticket: its creation, and its resolution if it has one.

    Requests stand at even points of the time line (twice their microsecond).
    A ticket counts from the odd point after its creation, so one created at a
    request's own time is not known to it; a resolution at that time is.
    """
    once = tickets.select("ticket_id", "customer_id", "created_date", "category", "priority", "resolution_time_hours")
    once = once.dropDuplicates(["ticket_id"]).where("customer_id IS NOT NULL")
    created = F.unix_micros("created_date")
    resolved = created + F.round(F.col("resolution_time_hours") * MICROS_PER_HOUR).try_cast("bigint")
    no, hours = F.lit(0).cast("bigint"), F.col("resolution_time_hours")
    flags = {
        "total_tickets": F.lit(True),
        "billing_tickets": F.col("category") == "billing",
        "technical_tickets": F.col("category") == "technical",
        "cancellation_tickets": F.col("category") == "cancellation",
        "high_priority_tickets": F.col("priority").isin("high", "critical"),
    }
    opening = F.struct(
        (created * 2 + 1).alias("point"),
        *[F.coalesce(flags[c].cast("bigint"), no).alias(c) for c in TICKET_COUNTS],
        no.alias("resolved"),
        F.lit(0.0).alias("hours"),
    )
    closing = F.struct(
        F.when(resolved.isNotNull(), F.greatest(resolved * 2, created * 2 + 1)).alias("point"),
        *[no.alias(c) for c in TICKET_COUNTS],
        F.lit(1).cast("bigint").alias("resolved"),
        F.coalesce(hours, F.lit(0.0)).alias("hours"),
    )
    events = once.select("customer_id", F.explode(F.array(opening, closing)).alias("e"))
    return events.select("customer_id", "e.*").where("point IS NOT NULL")


def with_known_tickets(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct requests with ``known``, a struct of the ticket inputs known when each was scored.

    Requests without a customer know of no tickets.
    """
    requests = log.dropDuplicates(["request_id"]).withColumn("point", F.unix_micros("inference_timestamp") * 2)
    asked = requests.select(
        "customer_id",
        "point",
        *[F.lit(0).cast("bigint").alias(c) for c in SUMS[:-1]],
        F.lit(0.0).alias("hours"),
        F.lit(True).alias("asked"),
    )
    events = _ticket_events(tickets).withColumn("asked", F.lit(False)).unionByName(asked)
    customer = F.struct("customer_id").alias("customer")  # joins also where the id in it is null
    points = events.groupBy(customer, "point").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("asked").alias("asked"))
    known = cumulative(points, ["customer"], "point", SUMS).where("asked")
    hours = F.when(F.col("cum_resolved") > 0, F.col("cum_hours") / F.col("cum_resolved")).otherwise(0.0)
    known = known.select(
        "customer",
        "point",
        F.struct(*[F.col(f"cum_{c}").alias(c) for c in TICKET_COUNTS], hours.alias("avg_resolution_hours")).alias("known"),
    )
    return requests.withColumn("customer", customer).join(known, ["customer", "point"]).drop("customer", "point")


def point_in_time_inputs(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct labelled requests with the ticket inputs that were known when each was scored."""
    rows = with_known_tickets(log.where("churn_label IS NOT NULL"), tickets)
    rows = rows.drop(*TICKET_COUNTS, "avg_resolution_hours").select("*", "known.*")
    return rows.select("request_id", "customer_id", "inference_timestamp", *MODEL_INPUTS, "churn_label")


POINT_IN_TIME_SQL = """
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM service_tickets),
     l AS (SELECT DISTINCT ON (request_id) * FROM inference_log WHERE churn_label IS NOT NULL),
     known AS (
       SELECT l.request_id,
              count(t.ticket_id) AS total_tickets,
              count(*) FILTER (WHERE t.category = 'billing') AS billing_tickets,
              count(*) FILTER (WHERE t.category = 'technical') AS technical_tickets,
              count(*) FILTER (WHERE t.category = 'cancellation') AS cancellation_tickets,
              count(*) FILTER (WHERE t.priority IN ('high', 'critical')) AS high_priority_tickets,
              coalesce(avg(t.resolution_time_hours) FILTER (
                WHERE epoch_us(t.created_date) + round(t.resolution_time_hours * 3600000000) <= epoch_us(l.inference_timestamp)
              ), 0.0) AS avg_resolution_hours
       FROM l LEFT JOIN t ON t.customer_id = l.customer_id AND t.created_date < l.inference_timestamp
       GROUP BY l.request_id)
SELECT l.request_id, l.customer_id, l.inference_timestamp, l.tenure_months, l.contract_type, l.monthly_charges,
       l.total_charges, l.payment_method, l.internet_service, l.phone_service, l.paperless_billing, l.partner,
       l.dependents, l.senior_citizen, l.num_optional_services, k.total_tickets, k.billing_tickets,
       k.technical_tickets, k.cancellation_tickets, k.high_priority_tickets, k.avg_resolution_hours,
       l.avg_price_increase, l.churn_label
FROM l JOIN known k USING (request_id)
"""
