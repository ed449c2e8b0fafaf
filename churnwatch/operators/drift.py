"""Drift of each monitored column: every daily window against its model's baseline.

The log and the baseline are both reduced to value counts first (partial
aggregation, so no raw row crosses a shuffle twice).  Baseline counts, never
baseline rows, are replicated once per window of the same model, so a value or
bin seen on one side only still meets a zero on the other.  Numeric columns
are compared through their empirical distribution functions (over one sorted
layout of all values) and through baseline-decile bins; categorical columns through
value frequencies.  ``p`` is the baseline share, ``q`` the window's.
"""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions import round_half_up
from churnwatch.functions.stats import chi2_pvalue, ks_pvalue
from churnwatch.operators.monitor import AS_OF, long_values, window_rows
from churnwatch.operators.running import exact_quantiles, sorted_ranges
from churnwatch.sources.workspace import settle
from churnwatch.schema import MONITOR_CATEGORICAL, MONITOR_NUMERIC

WGROUP = ["model_id", "window_date", "column_name"]
BGROUP = ["model_id", "column_name"]
DECILES = [i / 10 for i in range(1, 10)]
SHARE_FLOOR = 1e-4
#: Stands for the baseline among days since 1970.
_BASELINE = -(1 << 31) + 1


class DriftInputs:
    """Window rows and baseline of one monitor run, shared by the drift metrics.

    Without ``as_of``, ``log`` holds distinct rows that have a ``window_date``
    already, and all of them count.
    """

    def __init__(self, log: DataFrame, baseline: DataFrame, as_of: datetime | None = AS_OF):
        self.rows = log
        if as_of is not None:  # repeated captures are removed once, not for each metric
            self.rows = settle(window_rows(log, as_of).select("model_id", "window_date", *MONITOR_NUMERIC, *MONITOR_CATEGORICAL))
        self.baseline = baseline
        self.windows = settle(self.rows.select("model_id", "window_date").distinct())
        self._counts = {}

    def frame(self, cols: list[str]) -> DataFrame:
        """One row per model, window with a row, and column (a generator, not a cross join)."""
        return self.windows.select(
            "model_id", "window_date", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name")
        )

    def numeric_baseline(self, cols: list[str] = MONITOR_NUMERIC) -> DataFrame:
        """Baseline value counts per (model, column, value), computed once per run."""
        return self._once("baseline", cols, lambda: _value_counts(self.baseline, ["model_id"], cols, "p_cnt"))

    def numeric_windows(self, cols: list[str] = MONITOR_NUMERIC) -> DataFrame:
        """Window value counts per (model, day, column, value), computed once per run."""
        return self._once("windows", cols, lambda: _value_counts(self.rows, ["model_id", "window_date"], cols, "q_cnt"))

    def _counted(self, side: str, cols: list[str]) -> DataFrame | None:
        """The value counts of ``cols`` if they were counted before, alone or among other columns."""
        for (kind, counted), counts in self._counts.items():
            if kind == side and set(cols) <= set(counted):
                return counts if set(cols) == set(counted) else counts.filter(F.col("column_name").isin(*cols))
        return None

    def _once(self, side: str, cols: list[str], make) -> DataFrame:
        known = self._counted(side, cols)
        if known is None:
            known = self._counts[side, tuple(cols)] = settle(make())
        return known

    def categorical_counts(self, cols: list[str] = MONITOR_CATEGORICAL):
        """Value counts of the text columns, as stored, computed once per run."""
        key = ("categorical", tuple(cols))
        if key not in self._counts:
            q = (
                _long_text(self.rows, ["model_id", "window_date"], cols)
                .filter(F.col("bin").isNotNull())
                .groupBy(*WGROUP, "bin")
                .agg(F.count(F.lit(1)).alias("q_cnt"))
            )
            p = (
                _long_text(self.baseline, ["model_id"], cols)
                .filter(F.col("bin").isNotNull())
                .groupBy(*BGROUP, "bin")
                .agg(F.count(F.lit(1)).alias("p_cnt"))
            )
            self._counts[key] = (settle(p), settle(q))
        return self._counts[key]

    def binned_counts(self, num_cols: list[str], cat_cols: list[str]):
        """Counts per bin: numeric values binned at baseline deciles, categorical values as stored.

        The deciles are known before the windows are read, so a window's values
        are binned where they are, and only counts of bins are shuffled.
        """
        parts_p, parts_q = [], []
        if num_cols:
            p = self.numeric_baseline(num_cols)
            known = self._counted("windows", num_cols)
            if known is None:
                known = long_values(self.rows, ["model_id", "window_date"], num_cols).filter(F.col("value").isNotNull()).withColumn("q_cnt", F.lit(1))
            edges = settle(edges_from_counts(p))
            below = [F.coalesce((F.get("edges", F.lit(i)) < F.col("value")).cast("int"), F.lit(0)) for i in range(len(DECILES))]
            bin_of = F.concat(F.lit("#"), sum(below[1:], below[0]).cast("string")).alias("bin")
            for counts, group, cnt, parts in ((p, BGROUP, "p_cnt", parts_p), (known, WGROUP, "q_cnt", parts_q)):
                binned = counts.join(edges, BGROUP, "left").select(*group, bin_of, cnt)
                parts.append(binned.groupBy(*group, "bin").agg(F.sum(cnt).alias(cnt)))
            parts_p, parts_q = [settle(parts_p[0])], [settle(parts_q[0])]
        if cat_cols:
            p, q = self.categorical_counts(cat_cols)
            parts_p.append(p)
            parts_q.append(q)
        p_all = parts_p[0] if len(parts_p) == 1 else parts_p[0].unionByName(parts_p[1])
        q_all = parts_q[0] if len(parts_q) == 1 else parts_q[0].unionByName(parts_q[1])
        return p_all, q_all

    def grid(self, p: DataFrame, q: DataFrame, key: str) -> DataFrame:
        return grid(p, q, self.windows, key)


def edges_from_counts(p_counts: DataFrame) -> DataFrame:
    """Interpolated baseline deciles per model and column, repeated edges dropped, sorted."""
    counts = p_counts.withColumnRenamed("p_cnt", "cnt")
    dec = exact_quantiles(counts, BGROUP, "value", DECILES, "edges")
    return dec.select(*BGROUP, F.array_sort(F.array_distinct("edges")).alias("edges"))


def grid(p: DataFrame, q: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """Both sides per window on one row per ``key`` value, with zeros filled, plus n and m.

    Baseline counts are replicated once per window of the same model, so a
    value seen on one side only still meets a zero on the other.
    """
    p_rep = p.join(windows, "model_id", "inner")
    g = p_rep.join(q, WGROUP + [key], "full_outer").fillna(0, ["p_cnt", "q_cnt"])
    n = p.groupBy(*BGROUP).agg(F.sum("p_cnt").alias("n"))
    m = q.groupBy(*WGROUP).agg(F.sum("q_cnt").alias("m"))
    return g.join(n, BGROUP, "left").join(m, WGROUP, "left")


def _value_counts(df: DataFrame, id_cols: list[str], cols: list[str], cnt: str) -> DataFrame:
    long = long_values(df, id_cols, cols).filter(F.col("value").isNotNull())
    return long.groupBy(*id_cols, "column_name", "value").agg(F.count(F.lit(1)).alias(cnt))


def _long_text(df: DataFrame, id_cols: list[str], cols: list[str]) -> DataFrame:
    casted = df.select(*id_cols, *[F.col(c).cast("string").alias(c) for c in cols])
    return casted.unpivot(id_cols, cols, "column_name", "bin")


def _with_sizes(frame: DataFrame, p: DataFrame, q: DataFrame, stats: DataFrame) -> DataFrame:
    n = p.groupBy(*BGROUP).agg(F.sum(p.columns[-1]).cast("bigint").alias("n"))
    m = q.groupBy(*WGROUP).agg(F.sum(q.columns[-1]).cast("bigint").alias("m"))
    out = frame.join(n, BGROUP, "left").join(m, WGROUP, "left").join(stats, WGROUP, "left")
    return out.withColumns(
        {
            "n": F.coalesce(F.col("n"), F.lit(0).cast("bigint")),
            "m": F.coalesce(F.col("m"), F.lit(0).cast("bigint")),
        }
    )


def _range_distances(points: pa.Table, sides: pa.Table) -> pa.Table:
    """What one range of values adds to the distances of each window from the baseline.

    ``points`` holds value counts of the baseline (null ``window_date``) and of
    all windows. ``sides`` is one row: where the range starts and the next one
    does, and for the baseline and each window the count before the range and in all.
    """
    (at,) = sides.to_pylist()
    values, counts = points["value"].to_numpy(), points["cnt"].to_numpy()
    days = points["window_date"].combine_chunks().cast(pa.int32()).fill_null(_BASELINE).to_numpy()
    order = np.lexsort((values, days))
    values, counts, days = values[order], counts[order], days[order]

    def steps(side):
        """The side's values here, and its share of rows at or below each, led by that before the range."""
        day = _BASELINE if side["window_date"] is None else (side["window_date"] - date(1970, 1, 1)).days
        first, last = np.searchsorted(days, [day, day + 1])
        return values[first:last], (side["before"] + np.concatenate([[0], np.cumsum(counts[first:last])])) / side["total"]

    base = [side for side in at["sides"] if side["window_date"] is None]
    found = []
    if base:
        p_values, p_shares = steps(base[0])
        for side in at["sides"]:
            if side["window_date"] is not None:
                q_values, q_shares = steps(side)
                xs = np.unique(np.concatenate([[at["start"]], p_values, q_values]))
                gaps = np.abs(p_shares[np.searchsorted(p_values, xs, side="right")] - q_shares[np.searchsorted(q_values, xs, side="right")])
                ends = np.append(xs[1:], xs[-1] if at["next_start"] is None else at["next_start"])
                found.append({"model_id": at["model_id"], "window_date": side["window_date"], "column_name": at["column_name"], "gap": gaps.max(), "area": gaps @ (ends - xs)})
    names = ["model_id", "window_date", "column_name", "gap", "area"]
    types = [sides.schema.field("model_id").type, pa.date32(), pa.string(), pa.float64(), pa.float64()]
    return pa.Table.from_pylist(found, schema=pa.schema(list(zip(names, types))))


def ecdf_distances(inputs: DriftInputs, cols: list[str] = MONITOR_NUMERIC) -> DataFrame:
    """KS statistic and p-value, and Wasserstein distance, per model, window and column.

    D = max |Fp(x) - Fq(x)| and W = the integral of |Fp(x) - Fq(x)| over x. Both
    come apart into ranges of x. So the value counts of the baseline and of all
    windows are sorted together, once, and dealt by ranges of value. A range only
    needs to know how many rows of each side lie before it, which comes from the
    ranges' totals, a small table. The baseline is never copied for each window.
    """
    p, q = inputs.numeric_baseline(cols), inputs.numeric_windows(cols)
    no_day = F.lit(None).cast("date").alias("window_date")
    points = p.select(*BGROUP, no_day, "value", F.col("p_cnt").alias("cnt")).unionByName(q.select(*WGROUP, "value", F.col("q_cnt").alias("cnt")))
    points = sorted_ranges(points, BGROUP, ["value"], None)

    inside = settle(points.groupBy(*BGROUP, "_bucket", "window_date").agg(F.sum("cnt").alias("cnt"), F.min("value").alias("start")))
    in_order = Window.partitionBy(*BGROUP).orderBy("_bucket")
    ranges = inside.groupBy(*BGROUP, "_bucket").agg(F.min("start").alias("start")).withColumn("next_start", F.lead("start").over(in_order))
    totals = inside.groupBy(*BGROUP, "window_date").agg(F.sum("cnt").alias("total"))
    every = ranges.join(totals, BGROUP).alias("e").join(
        inside.select(*BGROUP, "_bucket", "window_date", "cnt").alias("i"),
        F.expr("e.model_id = i.model_id AND e.column_name = i.column_name AND e._bucket = i._bucket AND e.window_date <=> i.window_date"),
        "left",
    )
    earlier = Window.partitionBy("e.model_id", "e.column_name", "e.window_date").orderBy("e._bucket").rowsBetween(Window.unboundedPreceding, -1)
    side = F.struct("window_date", "before", "total")
    sides = (
        every.select("e.*", F.coalesce(F.sum("i.cnt").over(earlier), F.lit(0)).alias("before"))
        .groupBy(*BGROUP, "_bucket")
        .agg(F.first("start").alias("start"), F.first("next_start").alias("next_start"), F.collect_list(side).alias("sides"))
    )
    sides, key = settle(sides), [*BGROUP, "_bucket"]
    model = points.schema["model_id"].dataType.simpleString()
    found = points.groupBy(*key).cogroup(sides.groupBy(*key)).applyInArrow(
        _range_distances, f"model_id {model}, window_date date, column_name string, gap double, area double"
    )
    stats = found.groupBy(*WGROUP).agg(F.max("gap").alias("statistic"), F.sum("area").alias("wasserstein_distance"))
    out = _with_sizes(inputs.frame(cols), p, q, settle(stats))
    return out.select(
        *WGROUP,
        "n",
        "m",
        F.struct(
            F.col("statistic").alias("statistic"),
            ks_pvalue(F.col("statistic"), F.col("n"), F.col("m")).alias("pvalue"),
        ).alias("ks_test"),
        "wasserstein_distance",
    )


def score_drift(scores: DataFrame, baseline: DataFrame) -> DataFrame:
    """Drift of ``churn_probability`` per model and day of distinct, dated log rows.

    A model without a baseline keeps its days, with 0 baseline rows and null metrics.
    """
    inputs = DriftInputs(scores, baseline, as_of=None)
    distances = ecdf_distances(inputs, ["churn_probability"])
    shares = share_distances(inputs, ["churn_probability"], []).select(*WGROUP, "population_stability_index")
    return distances.join(shares, WGROUP).select(
        "model_id",
        "window_date",
        F.col("n").alias("baseline_rows"),
        F.col("m").alias("rows"),
        "wasserstein_distance",
        F.col("ks_test.statistic").alias("ks_statistic"),
        F.col("ks_test.pvalue").alias("ks_pvalue"),
        "population_stability_index",
    )


def share_distances(inputs: DriftInputs, num_cols=MONITOR_NUMERIC, cat_cols=MONITOR_CATEGORICAL) -> DataFrame:
    """PSI, Jensen-Shannon, total variation and largest bin gap per model, window and column."""
    p, q = inputs.binned_counts(num_cols, cat_cols)
    return share_metrics(p, q, inputs.windows, list(num_cols) + list(cat_cols))


def share_metrics(p: DataFrame, q: DataFrame, windows: DataFrame, cols: list[str]) -> DataFrame:
    """Share-based metrics from binned counts: p per (model, column, bin), q per (model, day, column, bin)."""
    g = grid(p, q, windows, "bin").filter((F.col("n") > 0) & (F.col("m") > 0))
    ps = F.col("p_cnt") / F.col("n")
    qs = F.col("q_cnt") / F.col("m")
    pf = F.greatest(ps, F.lit(SHARE_FLOOR))
    qf = F.greatest(qs, F.lit(SHARE_FLOOR))
    h = (ps + qs) / 2

    def kl_term(a):
        return F.when(a > 0, a * F.log2(a / h)).otherwise(F.lit(0.0))

    stats = g.groupBy(*WGROUP).agg(
        F.sum((qf - pf) * F.ln(qf / pf)).alias("population_stability_index"),
        F.sqrt(F.greatest(F.sum(kl_term(ps)) / 2 + F.sum(kl_term(qs)) / 2, F.lit(0.0))).alias("js_distance"),
        (F.sum(F.abs(ps - qs)) / 2).alias("tv_distance"),
        F.max(F.abs(ps - qs)).alias("max_bin_gap"),
    )
    frame = windows.select("model_id", "window_date", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    out = _with_sizes(frame, p, q, stats)
    return out.select(*WGROUP, "n", "m", "population_stability_index", "js_distance", "tv_distance", "max_bin_gap")


def chi_squared(inputs: DriftInputs, cols=MONITOR_CATEGORICAL) -> DataFrame:
    """2 x k chi-squared homogeneity test per model, window and categorical column."""
    p, q = inputs.binned_counts([], cols)
    g = inputs.grid(p, q, "bin").filter((F.col("n") > 0) & (F.col("m") > 0))
    total = F.col("p_cnt") + F.col("q_cnt")
    grand = (F.col("n") + F.col("m")).cast("double")
    ep = F.col("n") * total / grand
    eq = F.col("m") * total / grand
    cell = F.pow(F.col("p_cnt") - ep, 2) / ep + F.pow(F.col("q_cnt") - eq, 2) / eq
    stats = g.filter(total > 0).groupBy(*WGROUP).agg(
        F.sum(cell).alias("_stat"), F.count(F.lit(1)).alias("_k")
    )
    stats = stats.select(
        *WGROUP,
        F.when(F.col("_k") <= 1, F.lit(0.0)).otherwise(F.col("_stat")).alias("statistic"),
        (F.col("_k") - 1).alias("dof"),
    )
    out = _with_sizes(inputs.frame(list(cols)), p, q, stats)
    pvalue = F.when(F.col("statistic").isNull(), F.lit(None).cast("double")).when(
        F.col("dof") <= 0, F.lit(1.0)
    ).otherwise(chi2_pvalue(F.col("statistic"), F.col("dof")))
    return out.select(
        *WGROUP,
        "n",
        "m",
        F.struct(F.col("statistic").alias("statistic"), pvalue.alias("pvalue")).alias("chi_squared_test"),
    )


def drift_ks(log, baseline, as_of=AS_OF) -> DataFrame:
    return ecdf_distances(DriftInputs(log, baseline, as_of)).select(*WGROUP, "n", "m", "ks_test")


def drift_wasserstein(log, baseline, as_of=AS_OF) -> DataFrame:
    return ecdf_distances(DriftInputs(log, baseline, as_of)).select(*WGROUP, "wasserstein_distance")


def drift_chi_squared(log, baseline, as_of=AS_OF) -> DataFrame:
    return chi_squared(DriftInputs(log, baseline, as_of))


def drift_psi(log, baseline, as_of=AS_OF) -> DataFrame:
    return share_distances(DriftInputs(log, baseline, as_of)).select(*WGROUP, "population_stability_index")


def drift_js(log, baseline, as_of=AS_OF) -> DataFrame:
    return share_distances(DriftInputs(log, baseline, as_of)).select(*WGROUP, "js_distance")


def drift_tv(log, baseline, as_of=AS_OF) -> DataFrame:
    return share_distances(DriftInputs(log, baseline, as_of)).select(*WGROUP, "tv_distance", "max_bin_gap")


def drift_table(log, baseline, as_of=AS_OF) -> DataFrame:
    """Every drift metric of every monitored column, one row per model, window and column.

    The metrics a column's kind does not have are null (KS and Wasserstein for
    categorical columns, chi-squared for numeric ones). Without ``as_of``,
    ``log`` holds distinct, dated rows.
    """
    inputs = DriftInputs(log, baseline, as_of)
    ecdf = ecdf_distances(inputs).select(*WGROUP, "ks_test", "wasserstein_distance")
    shares = share_distances(inputs)
    chi = chi_squared(inputs).select(*WGROUP, "chi_squared_test")
    return (
        shares.join(ecdf, WGROUP, "left")
        .join(chi, WGROUP, "left")
        .withColumn(
            "column_kind",
            F.when(F.col("column_name").isin(*MONITOR_NUMERIC), F.lit("numeric")).otherwise(F.lit("categorical")),
        )
    )


def numeric_drift_report(log, baseline, as_of=AS_OF) -> DataFrame:
    """Wasserstein, KS and PSI of numeric columns to 4 places, KS p-value to 6."""
    inputs = DriftInputs(log, baseline, as_of)
    ecdf = ecdf_distances(inputs)
    psi = share_distances(inputs, MONITOR_NUMERIC, []).select(*WGROUP, "population_stability_index")
    return (
        ecdf.join(psi, WGROUP, "left")
        .select(
            "model_id",
            "window_date",
            "column_name",
            round_half_up("wasserstein_distance", 4).alias("wasserstein_distance"),
            round_half_up("ks_test.statistic", 4).alias("ks_statistic"),
            round_half_up("ks_test.pvalue", 6).alias("ks_pvalue"),
            round_half_up("population_stability_index", 4).alias("population_stability_index"),
        )
        .orderBy("column_name", "window_date", "model_id")
    )


def categorical_drift_report(log, baseline, as_of=AS_OF) -> DataFrame:
    """Chi-squared, JS and TV of categorical columns to 4 places, p-value to 6."""
    inputs = DriftInputs(log, baseline, as_of)
    chi = chi_squared(inputs)
    shares = share_distances(inputs, [], MONITOR_CATEGORICAL).select(*WGROUP, "js_distance", "tv_distance")
    return (
        chi.join(shares, WGROUP, "left")
        .select(
            "model_id",
            "window_date",
            "column_name",
            round_half_up("chi_squared_test.statistic", 4).alias("chi_squared_statistic"),
            round_half_up("chi_squared_test.pvalue", 6).alias("chi_squared_pvalue"),
            round_half_up("js_distance", 4).alias("js_distance"),
            round_half_up("tv_distance", 4).alias("tv_distance"),
        )
        .orderBy("column_name", "window_date", "model_id")
    )


def psi_and_pvalue(log, baseline, as_of=AS_OF) -> DataFrame:
    """PSI of every monitored column with its test p-value (KS if numeric, chi-squared if not)."""
    inputs = DriftInputs(log, baseline, as_of)
    ks = ecdf_distances(inputs).select(*WGROUP, F.col("ks_test.pvalue").alias("_ks_p"))
    psi = share_distances(inputs).select(*WGROUP, F.col("population_stability_index").alias("psi"))
    chi = chi_squared(inputs).select(*WGROUP, F.col("chi_squared_test.pvalue").alias("_chi_p"))
    return (
        psi.join(ks, WGROUP, "left")
        .join(chi, WGROUP, "left")
        .select(*WGROUP, "psi", F.coalesce("_ks_p", "_chi_p").alias("pvalue"))
    )


MAJOR_PSI = 0.2
MODERATE_PSI = 0.1
SIGNIFICANCE = 0.05


def grade(psi, pvalue):
    """First match wins; null PSI counts as 0 and a null p-value as 1."""
    ps = F.coalesce(psi, F.lit(0.0))
    pv = F.coalesce(pvalue, F.lit(1.0))
    return (
        F.when(ps > MAJOR_PSI, "MAJOR DRIFT")
        .when(ps > MODERATE_PSI, "MODERATE DRIFT")
        .when(pv < SIGNIFICANCE, "SIGNIFICANT")
        .otherwise("STABLE")
    )


def drift_status(log, baseline, as_of=AS_OF) -> DataFrame:
    """Every monitored column graded major, moderate, significant or stable; highest PSI first."""
    d = psi_and_pvalue(log, baseline, as_of)
    return d.select(*WGROUP, "psi", "pvalue", grade(F.col("psi"), F.col("pvalue")).alias("drift_status")).orderBy(
        F.col("psi").desc_nulls_last(), "column_name", "window_date", "model_id"
    )


SEVERITY = {
    "critical": "CRITICAL — major distribution shift",
    "warning": "WARNING — moderate drift",
    "alert": "ALERT — statistically significant drift",
}


def drift_alerts(log, baseline, as_of=AS_OF) -> DataFrame:
    """Columns with PSI > 0.1 or p < 0.05, graded by severity; an empty result means no alert."""
    return grade_alerts(psi_and_pvalue(log, baseline, as_of))


def alerts_from_table(drift_metrics: DataFrame) -> DataFrame:
    """The same alerts read from a stored drift metrics table (see ``drift_table``)."""
    d = drift_metrics.select(
        *WGROUP,
        F.col("population_stability_index").alias("psi"),
        F.coalesce(F.col("ks_test.pvalue"), F.col("chi_squared_test.pvalue")).alias("pvalue"),
    )
    return grade_alerts(d)


def grade_alerts(d: DataFrame) -> DataFrame:
    """Keep rows with PSI > 0.1 or p < 0.05 and grade them critical, warning or alert."""
    ps = F.coalesce(F.col("psi"), F.lit(0.0))
    pv = F.coalesce(F.col("pvalue"), F.lit(1.0))
    severity = (
        F.when(ps > MAJOR_PSI, SEVERITY["critical"])
        .when(ps > MODERATE_PSI, SEVERITY["warning"])
        .otherwise(SEVERITY["alert"])
    )
    return (
        d.filter((ps > MODERATE_PSI) | (pv < SIGNIFICANCE))
        .select(*WGROUP, "psi", "pvalue", severity.alias("severity"))
        .orderBy(F.col("psi").desc_nulls_last(), F.col("pvalue").asc_nulls_last(), "column_name", "window_date", "model_id")
    )
