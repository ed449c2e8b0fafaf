"""Scalar column expressions shared by the jobs.

All are built from native Spark functions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def count_flags(cols: Iterable[str], value: str = "Yes") -> Column:
    """How many of ``cols`` equal ``value`` exactly; a null counts as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c) == value, 1).otherwise(0)
    return total.cast("int")


def price_ratio(monthly: Column | str = "monthly_charges", tenure: Column | str = "tenure_months") -> Column:
    """The on-demand feature ``avg_price_increase``.

    Monthly charge divided by tenure when tenure is positive, else 0.0 (also
    for a null tenure); a null charge with a positive tenure stays null.
    """
    m = F.col(monthly) if isinstance(monthly, str) else monthly
    t = F.col(tenure) if isinstance(tenure, str) else tenure
    return F.when(t > 0, m.cast("double") / t.cast("double")).otherwise(F.lit(0.0))


PRICE_RATIO_SQL_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION avg_price_increase(monthly DOUBLE, tenure BIGINT) "
    "RETURNS DOUBLE RETURN CASE WHEN tenure > 0 THEN monthly / tenure ELSE 0.0 END"
)


def register_sql_functions(spark) -> None:
    """Register ``avg_price_increase`` as a SQL function (a SQL body, no Python worker)."""
    spark.sql(PRICE_RATIO_SQL_FUNCTION)


def hashed_uniform(seed: int, draw: str, key: Column | str) -> Column:
    """A reproducible uniform draw in [0, 1) for ``key``.

    The first 8 hex digits of md5('<seed>:<draw>:<key>') read as an unsigned
    32-bit integer and divided by 2^32.  It depends only on the key, never on
    row order or partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{draw}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def encode_label(col: Column | str, positive: str = "Yes") -> Column:
    """1.0 when the text equals ``positive`` exactly, else 0.0 (null included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == positive, 1.0).otherwise(0.0)


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half up to ``places`` decimals, returning a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), places).cast("double")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(date: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    d = F.col(date) if isinstance(date, str) else date
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def day_window(date: Column | str) -> Column:
    """The tumbling one-day window ``struct<start, end>`` of a UTC date."""
    start = day_start(date)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(MICROS_PER_DAY))
    return F.struct(start.alias("start"), end.alias("end"))


def model_version(model_id: Column | str) -> Column:
    """The integer after 'version ' in a model id such as 'churn_model version 4'."""
    c = F.col(model_id) if isinstance(model_id, str) else model_id
    return F.regexp_extract(c, r"version (\d+)", 1).try_cast("int")
