"""Running sums and exact quantiles that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(value)`` puts a whole group in one task;
when one model or one day holds a third of all rows that task holds a third of
the data.  ``cumulative`` instead deals the rows by ranges of group and value,
so that the number of tasks follows the data and a large group covers many.
Each range is summed by itself, and the totals of a group's earlier ranges,
which come from a small table, are added.  The result is exact, and the method
is the same for every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.sources.workspace import materialize, settle


def sorted_ranges(df: DataFrame, group_cols: list[str], order: list[str], ranges: int | None) -> DataFrame:
    """Rows with the number of their range, stored so that later readers see the same ranges."""
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *group_cols, *order)
    return materialize(dealt.withColumn("_bucket", F.spark_partition_id()))


def cumulative(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    ranges: int | None = None,
    with_next: bool = False,
    max_cols: list[str] | None = None,
    tie_col: str | None = None,
) -> DataFrame:
    """Add running totals in ``order_col`` order within each group.

    ``cum_<c>`` is the sum of ``c`` over the group's rows at or before this
    row, and ``run_<c>`` (for ``max_cols``) the running maximum, which carries
    the latest non-null value forward when ``c`` never decreases.  Rows are
    ordered by ``order_col`` and then ``tie_col``; ``order_col`` must not be
    null, and without ``tie_col`` it must be distinct within a group.  With
    ``with_next`` also add ``next_value``, the next larger ``order_col`` in
    the group (null for the largest).  ``ranges`` sets the number of ranges;
    by default it is the session's number of shuffle partitions.
    """
    max_cols = max_cols or []
    order = [order_col] + ([tie_col] if tie_col else [])
    b = sorted_ranges(df, group_cols, order, ranges)
    totals = b.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in sum_cols],
        *[F.max(c).alias(f"_bm_{c}") for c in max_cols],
        F.min(order_col).alias("_bmin"),
    )
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.max(f"_bm_{c}").over(before).alias(f"_moff_{c}") for c in max_cols],
        F.lead("_bmin").over(by_bucket).alias("_next_bucket_min"),
    )
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = b.select(
        "*",
        *[F.sum(c).over(running).alias(f"_loc_{c}") for c in sum_cols],
        *[F.max(c).over(running).alias(f"_mloc_{c}") for c in max_cols],
        F.lead(order_col).over(inside).alias("_lead"),
    )
    joined = local.join(offsets, group_cols + ["_bucket"], "inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols += [(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols]
    out_cols += [F.greatest(F.col(f"_mloc_{c}"), F.col(f"_moff_{c}")).alias(f"run_{c}") for c in max_cols]
    if with_next:
        out_cols.append(F.coalesce(F.col("_lead"), F.col("_next_bucket_min")).alias("next_value"))
    return joined.select(*out_cols)


def exact_quantiles(
    counts: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    out_col: str = "quantiles",
    ranges: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group from value counts.

    ``counts`` holds one row per group and distinct value with its count in
    ``cnt``.  For probability q with n values the 0-based position is
    h = (n - 1)q; the result interpolates between the order statistics at
    floor(h) and floor(h) + 1, like DuckDB's quantile_cont and numpy's
    default.  Each order statistic is the smallest value whose running count
    exceeds its rank, found by one conditional ``min`` per rank.
    """
    counts = settle(counts)
    cum = cumulative(counts, group_cols, value_col, ["cnt"], ranges)
    totals = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("_n"))
    ranked = cum.join(totals, group_cols, "inner")
    aggs = [F.first("_n").alias("_n")]
    for i, q in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(h)
        aggs.append(F.min(F.when(F.col("cum_cnt") > lo, F.col(value_col))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum_cnt") > lo + 1, F.col(value_col))).alias(f"_hi{i}"))
    per_group = ranked.groupBy(*group_cols).agg(*aggs)
    values = []
    for i, q in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(q)
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_lo{i}"), F.coalesce(F.col(f"_hi{i}"), F.col(f"_lo{i}"))
        values.append((lo_v + frac * (hi_v - lo_v)).cast("double"))
    return per_group.select(*group_cols, F.array(*values).alias(out_col))
