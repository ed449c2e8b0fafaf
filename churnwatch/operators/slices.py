"""Profiles and drift within customer groups.

A change in one group can vanish in the whole table: charges that rise for fibre
customers and fall for the others leave the mean where it was. So every monitored
column is also profiled, and compared with the baseline, for each value of some
slicing columns.

A slice is told by (model, slicing column, value). That triple stands in for the
model in the profile and drift operators, so one aggregation covers the whole
table and all slices, and each slice is compared with the same slice of the baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions import day_window
from churnwatch.operators.drift import WGROUP, DriftInputs, share_distances
from churnwatch.operators.monitor import AS_OF, profile_table, window_rows
from churnwatch.schema import MONITOR_NUMERIC, PROFILE_COLUMNS, TEXT_INPUTS
from churnwatch.sources.workspace import settle


def by_slice(rows: DataFrame, slice_cols: list[str]) -> DataFrame:
    """Each row once for the whole table and once for each slicing column, named in ``model_id``.

    The value is taken as stored. Rows without one form a slice of their own.
    """

    def named(column: str | None):
        value = F.lit(None) if column is None else F.col(column)
        return F.struct("model_id", F.lit(column).cast("string").alias("slice_key"), value.cast("string").alias("slice_value"))

    others = [c for c in rows.columns if c != "model_id"]
    return rows.select(F.explode(F.array(*map(named, [None, *slice_cols]))).alias("model_id"), *others)


def monitor_slices(log: DataFrame, baseline: DataFrame, as_of: datetime = AS_OF, slice_cols: list[str] = TEXT_INPUTS) -> DataFrame:
    """Profile and PSI of every profiled column per model, daily window and slice.

    The whole table's rows have a null ``slice_key`` and ``slice_value``. BASELINE
    rows have no window and no PSI.
    """
    needed = sorted({"model_id", *PROFILE_COLUMNS, *slice_cols})
    rows = by_slice(settle(window_rows(log, as_of).select("window_date", *needed)), slice_cols)
    base = by_slice(baseline.select(*needed), slice_cols)
    inputs = DriftInputs(rows, base, as_of=None)
    # The values are counted once, for the quartiles and for the bins that are compared.
    q, p = inputs.numeric_windows(PROFILE_COLUMNS), inputs.numeric_baseline(PROFILE_COLUMNS)
    profile = profile_table(rows, base, counts=(q.withColumnRenamed("q_cnt", "cnt"), p.withColumnRenamed("p_cnt", "cnt")))
    labels = [c for c in PROFILE_COLUMNS if c not in MONITOR_NUMERIC]  # compared by the shares of their values
    psi = share_distances(inputs, MONITOR_NUMERIC, labels).select(*WGROUP, "population_stability_index")
    stats = [c for c in profile.columns if c not in ("log_type", *WGROUP)]
    return profile.join(psi, WGROUP, "left").select(
        "log_type",
        "model_id.model_id",
        F.when(F.col("window_date").isNotNull(), day_window("window_date")).alias("window"),
        "model_id.slice_key",
        "model_id.slice_value",
        "column_name",
        *stats,
        "population_stability_index",
    )

