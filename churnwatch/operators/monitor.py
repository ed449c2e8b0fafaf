"""Monitoring of the inference log: windows, profiles, coverage and quality.

The log is cut into one-day tumbling windows (UTC) per model within a
lookback before ``as_of``.  The time filter is a plain comparison with a
literal, so it reaches the Parquet scan, and a cleaned log written partitioned
by ``inference_date`` lets the same filter prune whole folders.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions import day_window, encode_label, round_half_up, utc_day
from churnwatch.operators.running import exact_quantiles
from churnwatch.schema import NUMERIC_INPUTS, PROFILE_COLUMNS
from churnwatch.sources.workspace import settle

AS_OF = datetime(2025, 10, 1, tzinfo=timezone.utc)
LOOKBACK_DAYS = 30
GRANULARITY = "1 day"


def distinct_log(log: DataFrame) -> DataFrame:
    """Inference log rows with repeated captures removed (one row per request_id)."""
    return log.dropDuplicates(["request_id"])


def clean_log(log: DataFrame) -> DataFrame:
    """Distinct log rows plus ``inference_date``, the UTC date used to partition the table."""
    return distinct_log(log).withColumn("inference_date", utc_day("inference_timestamp"))


def by_date_ranges(df: DataFrame, date_col: str = "inference_date") -> DataFrame:
    """Range-partition by (date, request_id) before a date-partitioned write.

    Each task then writes a contiguous run of dates (few files per date), and a
    date holding a large share of the rows is still split over several tasks.
    """
    return df.repartitionByRange(date_col, "request_id")


def window_rows(log: DataFrame, as_of: datetime = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Distinct log rows with as_of - lookback <= inference_timestamp <= as_of, dated by UTC day."""
    lower = as_of - timedelta(days=lookback_days)
    ts = F.col("inference_timestamp")
    return (
        log.filter((ts >= F.lit(lower)) & (ts <= F.lit(as_of)))
        .dropDuplicates(["request_id"])
        .withColumn("window_date", utc_day("inference_timestamp"))
    )


def attach_labels(log: DataFrame, labels: DataFrame, positive: str = "Yes") -> DataFrame:
    """Fill null ``churn_label`` values from the label table.

    A known label keeps its value; an unknown one becomes 1.0 when the
    customer's label churn is exactly ``positive``, else 0.0; with no label
    row it stays null.
    """
    lab = labels.dropDuplicates(["customer_id"]).select(
        "customer_id", encode_label("churn", positive).alias("_truth")
    )
    return (
        distinct_log(log)
        .join(lab, "customer_id", "left")
        .withColumn("churn_label", F.coalesce(F.col("churn_label"), F.col("_truth")))
        .drop("_truth")
    )


def lookback_windows(log: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Daily windows per model within the lookback, with row counts and time range."""
    return (
        window_rows(log, as_of)
        .groupBy("model_id", "window_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("inference_timestamp").alias("first_ts"),
            F.max("inference_timestamp").alias("last_ts"),
        )
        .select(
            "model_id",
            day_window("window_date").alias("window"),
            F.lit(GRANULARITY).alias("granularity"),
            "rows",
            "first_ts",
            "last_ts",
        )
    )


def window_manifest(log: DataFrame) -> DataFrame:
    """Per model and UTC day over the whole log: rows, percent predicted to churn, labelled rows."""
    return (
        distinct_log(log)
        .withColumn("window_date", utc_day("inference_timestamp"))
        .groupBy("model_id", "window_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            round_half_up(F.avg("prediction") * 100.0, 1).alias("pct_predicted_churn"),
            F.count("churn_label").alias("labeled_rows"),
        )
        .orderBy("window_date", "model_id")
    )


def custom_metric(
    rows: DataFrame,
    template: str,
    inputs: dict[str, str],
    output_type: str = "double",
    group_cols=("model_id", "window_date"),
) -> DataFrame:
    """A user's SQL aggregate per window, with ``{{name}}`` placeholders filled by column names.

    Only column names are substituted (no general templating); the resulting
    expression is parsed by Spark and aggregated per group.
    """
    sql = template
    for name, col in inputs.items():
        sql = sql.replace("{{" + name + "}}", f"`{col}`")
    return rows.groupBy(*group_cols).agg(F.expr(sql).cast(output_type).alias("value"))


HIGH_RISK_TEMPLATE = "100.0D * count_if({{prediction_col}} = 1) / count(*)"


def day_risk(rows: DataFrame) -> DataFrame:
    """Rows and percent predicted to churn (not rounded) of distinct, dated rows per model and day."""
    counts = rows.groupBy("model_id", "window_date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(custom_metric(rows, HIGH_RISK_TEMPLATE, {"prediction_col": "prediction"}), ["model_id", "window_date"])


def high_risk_percentage(log: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Percent of rows predicted to churn per model and daily window, 2 places."""
    return (
        day_risk(window_rows(log, as_of))
        .orderBy("window_date", "model_id")
        .select(
            "model_id",
            day_window("window_date").alias("window"),
            "rows",
            round_half_up("value", 2).alias("high_risk_percentage"),
        )
    )


def baseline_summary(baseline: DataFrame) -> DataFrame:
    """Per model and predicted class of the baseline: rows, mean charge and tenure, mean probability."""
    return baseline.groupBy("model_id", "prediction").agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(F.avg("monthly_charges"), 2).alias("avg_monthly_charges"),
        round_half_up(F.avg("tenure_months"), 1).alias("avg_tenure"),
        F.avg("churn_probability").alias("avg_probability"),
    )


def long_values(df: DataFrame, id_cols: list[str], cols: list[str]) -> DataFrame:
    """One row per input row and column: ``column_name`` and ``value`` (double, nulls kept)."""
    casted = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(id_cols, cols, "column_name", "value")


def _profile(long: DataFrame, group_cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """count, avg, stddev, min, max, percent zeros and nulls, exact quartiles per group.

    ``counts`` are the value counts (``cnt``) of the same rows, if known already.
    """
    v = F.col("value")
    stats = long.groupBy(*group_cols).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("avg"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        (F.count_if(v == 0) * 100.0 / F.count(F.lit(1))).alias("percent_zeros"),
        (F.count_if(v.isNull()) * 100.0 / F.count(F.lit(1))).alias("percent_nulls"),
    )
    if counts is None:
        counts = long.filter(v.isNotNull()).groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("cnt"))
    quart = exact_quantiles(counts, group_cols, "value", [0.25, 0.5, 0.75], "quartiles")
    return stats.join(quart, group_cols, "left")


def profile_table(rows: DataFrame, baseline: DataFrame, cols=PROFILE_COLUMNS, counts=(None, None)) -> DataFrame:
    """Profiles of distinct, dated rows per model, day and column, and of the baseline per model and column (null ``window_date``).

    ``counts`` are the value counts of both, if known already.
    """
    inp = _profile(long_values(rows, ["model_id", "window_date"], cols), ["model_id", "window_date", "column_name"], counts[0])
    base = _profile(long_values(baseline, ["model_id"], cols), ["model_id", "column_name"], counts[1])
    base = base.withColumn("window_date", F.lit(None).cast("date"))
    keys = ["model_id", "window_date", *_PROFILE_STATS]
    return inp.select(F.lit("INPUT").alias("log_type"), *keys).unionByName(base.select(F.lit("BASELINE").alias("log_type"), *keys))


def named_window() -> list:
    """``window`` and ``granularity`` from ``window_date``; both are null where it is."""
    dated = F.col("window_date").isNotNull()
    return [F.when(dated, day_window("window_date")).alias("window"), F.when(dated, F.lit(GRANULARITY)).alias("granularity")]


def profile_columns(log: DataFrame, baseline: DataFrame, as_of: datetime = AS_OF, cols=PROFILE_COLUMNS) -> DataFrame:
    """INPUT profiles per model, daily window and column, and BASELINE profiles per model and column."""
    rows = settle(window_rows(log, as_of).select("model_id", "window_date", *cols))
    return profile_table(rows, baseline, cols).select("log_type", "model_id", *named_window(), *_PROFILE_STATS)


def profile_report(profile: DataFrame) -> DataFrame:
    """The INPUT statistics of a profile table, sorted by column and window."""
    return (
        profile.filter(F.col("log_type") == "INPUT")
        .select("column_name", "window", "model_id", "count", "avg", "stddev", "min", "max", "percent_zeros", "percent_nulls")
        .orderBy("column_name", F.col("window.start"), "model_id")
    )


_PROFILE_STATS = [
    "column_name",
    "count",
    "avg",
    "stddev",
    "min",
    "max",
    "percent_zeros",
    "percent_nulls",
    "quartiles",
]


def approx_profile_quantiles(
    log: DataFrame,
    as_of: datetime = AS_OF,
    cols=NUMERIC_INPUTS + ["churn_probability"],
    probs=(0.05, 0.25, 0.5, 0.75, 0.95),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per model, daily window and column (Greenwald-Khanna sketches).

    The sketch is merged map-side, so the cost is one pass and a small,
    fixed-size state per group however many rows or distinct values it has.
    With ``accuracy`` 10000 the rank error is at most count/10000.
    """
    long = long_values(window_rows(log, as_of), ["model_id", "window_date"], cols).filter(F.col("value").isNotNull())
    return long.groupBy("model_id", "window_date", "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", list(probs), accuracy).alias("quantiles"),
    )


def profile_manifest(log: DataFrame, baseline: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Which profiles exist: INPUT per model and window, BASELINE per model."""
    inp = window_rows(log, as_of).select("model_id", "window_date").distinct()
    inp = inp.select(
        F.lit("INPUT").alias("log_type"),
        day_window("window_date").alias("window"),
        F.lit(GRANULARITY).alias("granularity"),
        "model_id",
    )
    base = baseline.select("model_id").distinct().select(
        F.lit("BASELINE").alias("log_type"),
        F.lit(None).cast("struct<start:timestamp,end:timestamp>").alias("window"),
        F.lit(None).cast("string").alias("granularity"),
        "model_id",
    )
    return inp.unionByName(base).orderBy(
        "log_type", F.col("window.start").asc_nulls_first(), "model_id"
    )


def metric_coverage(log: DataFrame, baseline: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Per model: baseline rows, input windows, drift windows and whether drift can be trusted."""
    windows = (
        window_rows(log, as_of)
        .groupBy("model_id")
        .agg(F.count_distinct("window_date").alias("input_windows"))
    )
    base = baseline.groupBy("model_id").agg(F.count(F.lit(1)).alias("baseline_rows"))
    models = log.select("model_id").union(baseline.select("model_id")).distinct()
    out = models.join(base, "model_id", "left").join(windows, "model_id", "left")
    b = F.coalesce(F.col("baseline_rows"), F.lit(0).cast("bigint"))
    w = F.coalesce(F.col("input_windows"), F.lit(0).cast("bigint"))
    return out.select(
        "model_id",
        b.alias("baseline_rows"),
        w.alias("input_windows"),
        F.when(b > 0, w).otherwise(F.lit(0).cast("bigint")).alias("drift_windows"),
        ((b > 0) & (w >= 2)).alias("ready"),
    )


def _class_stats(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: confusion cells, log loss and row count of labelled rows."""
    y, yhat = F.col("churn_label"), F.col("prediction")
    p = F.least(F.greatest(F.col("churn_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(y * F.ln(p) + (1 - y) * F.ln(1 - p))
    return (
        rows.filter(y.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("labeled_rows"),
            F.count_if((y == 1.0) & (yhat == 1.0)).alias("tp"),
            F.count_if((y != 1.0) & (yhat == 1.0)).alias("fp"),
            F.count_if((y == 1.0) & (yhat != 1.0)).alias("fn"),
            F.count_if((y != 1.0) & (yhat != 1.0)).alias("tn"),
            F.avg(loss).alias("log_loss"),
        )
    )


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def _averages(tp_pos, fp_pos, fn_pos, tp_neg, fp_neg, fn_neg, n_pos_true, n_neg_true, total, accuracy):
    """macro, micro and weighted precision, recall and F1 over the classes present."""
    present_pos = (n_pos_true + fp_pos) > 0
    present_neg = (n_neg_true + fp_neg) > 0
    k = present_pos.cast("int") + present_neg.cast("int")

    def per_class(tp, fp, fn):
        prec = _safe_div(tp, tp + fp)
        rec = _safe_div(tp, tp + fn)
        f1 = F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec))
        return prec, rec, f1

    pos = per_class(tp_pos, fp_pos, fn_pos)
    neg = per_class(tp_neg, fp_neg, fn_neg)
    out = []
    for i in range(3):
        mp = F.when(present_pos, pos[i]).otherwise(0.0)
        mn = F.when(present_neg, neg[i]).otherwise(0.0)
        macro = _safe_div(mp + mn, k)
        weighted = _safe_div(pos[i] * n_pos_true + neg[i] * n_neg_true, total)
        out.append(F.struct(macro.alias("macro"), accuracy.alias("micro"), weighted.alias("weighted")))
    return out


def day_quality(rows: DataFrame) -> DataFrame:
    """Quality of distinct, dated rows per model and day with known outcomes."""
    s = _class_stats(rows, ["model_id", "window_date"])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = F.col("labeled_rows")
    acc = (tp + tn) / n
    prec, rec, f1 = _averages(tp, fp, fn, tn, fn, fp, tp + fn, tn + fp, n, acc)
    return s.select(
        "model_id",
        "window_date",
        "labeled_rows",
        acc.alias("accuracy"),
        "log_loss",
        prec.alias("precision"),
        rec.alias("recall"),
        f1.alias("f1_score"),
    )


def window_quality(log: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Accuracy, log loss and macro/micro/weighted precision, recall, F1 per model and daily window."""
    q = day_quality(window_rows(log, as_of))
    return q.select(
        "model_id",
        day_window("window_date").alias("window"),
        *[c for c in q.columns if c not in ("model_id", "window_date")],
    )


def quality_report(log: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Weighted-average quality per model and daily window with known outcomes."""
    q = day_quality(window_rows(log, as_of))
    return q.select(
        "model_id",
        "window_date",
        "accuracy",
        F.col("precision.weighted").alias("precision"),
        F.col("recall.weighted").alias("recall"),
        F.col("f1_score.weighted").alias("f1_score"),
        "log_loss",
    ).orderBy("window_date", "model_id")


def union_windows(frames: list[DataFrame]) -> DataFrame:
    """Stack scored windows by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), frames)


_WINDOW_ROWS_SQL = """
w AS (SELECT DISTINCT * FROM inference_log
      WHERE inference_timestamp >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
        AND inference_timestamp <= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
wd AS (SELECT *, CAST(timezone('UTC', inference_timestamp) AS DATE) AS window_date FROM w)"""


LOOKBACK_WINDOWS_SQL = (
    "WITH"
    + _WINDOW_ROWS_SQL
    + """
SELECT model_id,
       {'start': timezone('UTC', window_date::TIMESTAMP), 'end': timezone('UTC', window_date::TIMESTAMP + INTERVAL 1 DAY)} AS window,
       '1 day' AS granularity, count(*) AS rows,
       min(inference_timestamp) AS first_ts, max(inference_timestamp) AS last_ts
FROM wd GROUP BY model_id, window_date
"""
)

WINDOW_MANIFEST_SQL = """
SELECT model_id, CAST(timezone('UTC', inference_timestamp) AS DATE) AS window_date, count(*) AS rows,
       round(avg(prediction) * 100.0, 1) AS pct_predicted_churn, count(churn_label) AS labeled_rows
FROM (SELECT DISTINCT * FROM inference_log) GROUP BY 1, 2 ORDER BY window_date, model_id
"""

HIGH_RISK_PERCENTAGE_SQL = (
    "WITH"
    + _WINDOW_ROWS_SQL
    + """
SELECT model_id,
       {'start': timezone('UTC', window_date::TIMESTAMP), 'end': timezone('UTC', window_date::TIMESTAMP + INTERVAL 1 DAY)} AS window,
       count(*) AS rows,
       round(100.0 * count(*) FILTER (WHERE prediction = 1) / count(*), 2) AS high_risk_percentage
FROM wd GROUP BY model_id, window_date ORDER BY window_date, model_id
"""
)

STREAM_HIGH_RISK_SQL = """
SELECT model_id,
       {'start': timezone('UTC', d::TIMESTAMP), 'end': timezone('UTC', d::TIMESTAMP + INTERVAL 1 DAY)} AS window,
       count(*) AS rows, round(100.0 * count(*) FILTER (WHERE prediction = 1) / count(*), 2) AS high_risk_percentage
FROM (SELECT *, CAST(timezone('UTC', inference_timestamp) AS DATE) AS d FROM (SELECT DISTINCT * FROM inference_log))
GROUP BY model_id, d ORDER BY d, model_id
"""

BASELINE_SUMMARY_SQL = """
SELECT model_id, prediction, count(*) AS rows, round(avg(monthly_charges), 2) AS avg_monthly_charges,
       round(avg(tenure_months), 1) AS avg_tenure, avg(churn_probability) AS avg_probability
FROM scoring_baseline GROUP BY model_id, prediction
"""

PROFILE_MANIFEST_SQL = (
    "WITH"
    + _WINDOW_ROWS_SQL
    + """
SELECT * FROM (
  SELECT DISTINCT 'INPUT' AS log_type,
         {'start': timezone('UTC', window_date::TIMESTAMP), 'end': timezone('UTC', window_date::TIMESTAMP + INTERVAL 1 DAY)} AS window,
         '1 day' AS granularity, model_id FROM wd
  UNION ALL
  SELECT DISTINCT 'BASELINE', NULL, NULL, model_id FROM scoring_baseline)
ORDER BY log_type, "window".start NULLS FIRST, model_id
"""
)

METRIC_COVERAGE_SQL = (
    "WITH"
    + _WINDOW_ROWS_SQL
    + """,
m AS (SELECT model_id FROM inference_log UNION SELECT model_id FROM scoring_baseline),
b AS (SELECT model_id, count(*) AS n FROM scoring_baseline GROUP BY model_id),
x AS (SELECT model_id, count(DISTINCT window_date) AS k FROM wd GROUP BY model_id)
SELECT m.model_id, coalesce(b.n, 0) AS baseline_rows, coalesce(x.k, 0) AS input_windows,
       CASE WHEN coalesce(b.n, 0) > 0 THEN coalesce(x.k, 0) ELSE 0 END AS drift_windows,
       coalesce(b.n, 0) > 0 AND coalesce(x.k, 0) >= 2 AS ready
FROM m LEFT JOIN b USING (model_id) LEFT JOIN x USING (model_id)
"""
)

CLEAN_INFERENCE_LOG_SQL = """
SELECT *, CAST(timezone('UTC', inference_timestamp) AS DATE) AS inference_date
FROM (SELECT DISTINCT * FROM inference_log)
"""

ATTACH_GROUND_TRUTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM inference_log),
g AS (SELECT DISTINCT customer_id, churn FROM churn_labels)
SELECT l.request_id, l.customer_id, l.inference_timestamp, l.model_id,
       coalesce(l.churn_label, CASE WHEN g.customer_id IS NULL THEN NULL
                                    WHEN g.churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS churn_label
FROM l LEFT JOIN g ON l.customer_id = g.customer_id
"""
