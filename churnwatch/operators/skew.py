"""Training-serving skew: do the inputs logged at scoring time match what the source tables give?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions import count_flags, price_ratio, round_half_up
from churnwatch.operators.features import FEATURES_CTE_SQL
from churnwatch.operators.history import with_known_tickets
from churnwatch.schema import CUSTOMER_FEATURES, MODEL_INPUTS, OPTIONAL_SERVICES, TEXT_INPUTS, TICKET_COUNTS

#: Numbers that lie no further apart are equal.
TOLERANCE = 1e-6


def serving_skew(log: DataFrame, customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compare each model's logged inputs with the expected ones, one row per model and input.

    Ticket inputs are expected as they were known at the request's time, the
    others as the feature table has them.  Requests of unknown customers are
    only counted.  All inputs are compared in one aggregation.
    """
    profile = customers.where("customer_id IS NOT NULL").dropDuplicates(["customer_id"]).select(
        "customer_id",
        F.struct(*CUSTOMER_FEATURES, count_flags(OPTIONAL_SERVICES).alias("num_optional_services"), price_ratio().alias("avg_price_increase")).alias("expected"),
    )
    rows = with_known_tickets(log.select("request_id", "customer_id", "model_id", "inference_timestamp", *MODEL_INPUTS), tickets)
    rows = rows.join(profile, "customer_id", "left")
    compared = F.col("expected").isNotNull()
    checks = []
    for name in MODEL_INPUTS:
        served = F.col(name)
        expected = F.col(f"known.{name}" if name in (*TICKET_COUNTS, "avg_resolution_hours") else f"expected.{name}")
        apart = F.lit(None).cast("double") if name in TEXT_INPUTS else served.cast("double") - expected.cast("double")
        same = served.eqNullSafe(expected) if name in TEXT_INPUTS else F.coalesce(F.abs(apart) <= TOLERANCE, served.isNull() & expected.isNull())
        checks.append(F.struct(F.lit(name).alias("input_name"), F.count_if(compared & ~same).alias("mismatched_rows"), F.avg(F.when(compared, apart)).alias("difference")))
    found = rows.groupBy("model_id").agg(
        F.count_if(compared).alias("compared_rows"), F.count_if(~compared).alias("unknown_rows"), F.array(*checks).alias("checks")
    )
    return found.select("model_id", "compared_rows", "unknown_rows", F.inline("checks")).select(
        "model_id", "input_name", "compared_rows", "unknown_rows", "mismatched_rows", round_half_up("difference", 6).alias("mean_difference")
    )


def _compared(name: str) -> str:
    """SQL that compares one input in `both`, whose expected inputs are named e_<input>."""
    served, expected = f"CAST({name} AS DOUBLE)", f"CAST(e_{name} AS DOUBLE)"
    differs = f"abs({served} - {expected}) > 1e-6 OR ({name} IS NULL) <> (e_{name} IS NULL)"
    mean = f"round(avg({served} - {expected}) FILTER (WHERE found), 6)"
    if name in TEXT_INPUTS:
        differs, mean = f"{name} IS DISTINCT FROM e_{name}", "CAST(NULL AS DOUBLE)"
    return (
        f"SELECT model_id, '{name}' AS input_name, count(*) FILTER (WHERE found) AS compared_rows, count(*) FILTER (WHERE NOT found) AS unknown_rows, "
        f"count(*) FILTER (WHERE found AND ({differs})) AS mismatched_rows, {mean} AS mean_difference FROM both_sides GROUP BY model_id"
    )


SERVING_SKEW_SQL = (
    "WITH "
    + FEATURES_CTE_SQL
    + """,
l AS (SELECT DISTINCT ON (request_id) * FROM inference_log),
known AS (
  SELECT l.request_id, count(t.ticket_id) AS e_total_tickets,
         count(*) FILTER (WHERE t.category = 'billing') AS e_billing_tickets,
         count(*) FILTER (WHERE t.category = 'technical') AS e_technical_tickets,
         count(*) FILTER (WHERE t.category = 'cancellation') AS e_cancellation_tickets,
         count(*) FILTER (WHERE t.priority IN ('high', 'critical')) AS e_high_priority_tickets,
         coalesce(avg(t.resolution_time_hours) FILTER (
           WHERE epoch_us(t.created_date) + round(t.resolution_time_hours * 3600000000) <= epoch_us(l.inference_timestamp)
         ), 0.0) AS e_avg_resolution_hours
  FROM l LEFT JOIN t ON t.customer_id = l.customer_id AND t.created_date < l.inference_timestamp
  GROUP BY l.request_id),
both_sides AS (
  SELECT l.*, known.*, f.customer_id IS NOT NULL AS found,
         CASE WHEN f.tenure_months > 0 THEN f.monthly_charges / f.tenure_months ELSE 0.0 END AS e_avg_price_increase,
"""
    + ", ".join(f"f.{c} AS e_{c}" for c in [*CUSTOMER_FEATURES, "num_optional_services"])
    + " FROM l JOIN known USING (request_id) LEFT JOIN f ON f.customer_id = l.customer_id)\n"
    + "\nUNION ALL ".join(map(_compared, MODEL_INPUTS))
)
