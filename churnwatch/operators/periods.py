"""Profiles by hour, day, week and month that are rolled up instead of recomputed.

The log is read once, for the hours. An hour keeps what can be merged: counts,
mean and squared deviations, extremes and a quantile sketch (KLL). Days come from
hours, and weeks and months from days, so a coarser period never goes back to the
log, and adding a day to a month costs a merge of two small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.functions import utc_day
from churnwatch.functions.scalar import day_start
from churnwatch.operators.monitor import distinct_log, long_values
from churnwatch.schema import PROFILE_COLUMNS
from churnwatch.sources.workspace import settle

PROBABILITIES = [0.05, 0.25, 0.5, 0.75, 0.95]
#: Items a sketch keeps on its top level. Ranks are then within about 0.4 % of the count.
SKETCH_SIZE = 1024
#: Each granularity with the finer one it is made from.
GRANULARITIES = {"1 hour": None, "1 day": "1 hour", "1 week": "1 day", "1 month": "1 day"}
PERIOD = ["model_id", "window_start", "column_name"]


def period_start(ts: Column | str, granularity: str) -> Column:
    """The start of the UTC calendar period that a timestamp lies in, whatever the session time zone."""
    if granularity == "1 hour":
        micros = F.unix_micros(ts)
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    day = utc_day(ts)
    return day_start(day if granularity == "1 day" else F.trunc(day, granularity.removeprefix("1 ")))


def hour_parts(log: DataFrame, cols: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """Mergeable statistics per model, UTC hour and column of the log's distinct rows."""
    rows = distinct_log(log).withColumn("window_start", period_start("inference_timestamp", "1 hour"))
    v = F.col("value")
    return (
        long_values(rows, ["model_id", "window_start"], cols)
        .groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(v).alias("count"),
            F.count_if(v == 0).alias("zeros"),
            F.avg(v).alias("avg"),
            (F.var_pop(v) * F.count(v)).alias("squares"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias("sketch"),
        )
    )


def _merged(a: Column, b: Column) -> Column:
    """Statistics of two disjoint sets of rows. Equal means add no deviation, so a constant column keeps none."""
    n = a["count"] + b["count"]
    apart = b["avg"] - a["avg"]
    both = F.struct(
        (a["rows"] + b["rows"]).alias("rows"),
        n.alias("count"),
        (a["zeros"] + b["zeros"]).alias("zeros"),
        (a["avg"] + apart * b["count"] / n).alias("avg"),
        (a["squares"] + b["squares"] + apart * apart * a["count"] * b["count"] / n).alias("squares"),
        F.least(a["min"], b["min"]).alias("min"),
        F.greatest(a["max"], b["max"]).alias("max"),
        F.kll_sketch_merge_double(a["sketch"], b["sketch"]).alias("sketch"),
    )
    # A part without values only adds its rows.
    return F.when(b["count"] == 0, a.withField("rows", a["rows"] + b["rows"])).when(a["count"] == 0, b.withField("rows", a["rows"] + b["rows"])).otherwise(both)


def rolled_up(parts: DataFrame, granularity: str) -> DataFrame:
    """Parts of a coarser period. One has at most 31 finer ones (24 hours, or the days of a month)."""
    stats = [c for c in parts.columns if c not in PERIOD]
    coarse = parts.withColumn("window_start", period_start("window_start", granularity))
    lists = coarse.groupBy(*PERIOD).agg(F.collect_list(F.struct(*stats)).alias("parts"))
    total = F.aggregate(F.slice("parts", 2, 31), F.get("parts", F.lit(0)), _merged)
    return lists.select(*PERIOD, total.alias("total")).select(*PERIOD, "total.*")


def period_statistics(parts: DataFrame, granularity: str) -> DataFrame:
    """The readable profile of mergeable parts."""
    n, percent = F.col("count"), 100.0 / F.col("rows")
    quantiles = F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in PROBABILITIES])
    return parts.select(
        "model_id",
        F.lit(granularity).alias("granularity"),
        "window_start",
        "column_name",
        "count",
        "avg",
        F.when(n > 1, F.sqrt(F.col("squares") / (n - 1))).alias("stddev"),
        "min",
        "max",
        (F.col("zeros") * percent).alias("percent_zeros"),
        ((F.col("rows") - n) * percent).alias("percent_nulls"),
        F.when(n > 0, quantiles).alias("quantiles"),
    )


def profile_periods(log: DataFrame, granularities: list[str] | None = None, cols: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """Profiles of the whole log per model, period and column, for each granularity asked for (default: all).

    Periods are UTC calendar periods, weeks from Monday on. All statistics are
    exact but the quantiles, which are values of the column near their rank.
    """
    wanted = list(GRANULARITIES) if granularities is None else granularities
    unknown = set(wanted) - set(GRANULARITIES)
    if unknown or not wanted:
        raise ValueError(f"granularities must be some of {', '.join(GRANULARITIES)}: {granularities}")
    parts, out = {}, None

    def made(granularity: str) -> DataFrame:
        if granularity not in parts:
            finer = GRANULARITIES[granularity]
            parts[granularity] = settle(hour_parts(log, cols) if finer is None else rolled_up(made(finer), granularity))
        return parts[granularity]

    for granularity in wanted:
        profile = period_statistics(made(granularity), granularity)
        out = profile if out is None else out.unionByName(profile)
    return out
