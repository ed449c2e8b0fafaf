"""Classifier evaluation from scored rows: metrics, AUC and threshold curves.

Scores are reduced to one row per group and distinct score with positive and
negative counts, and the curves are running sums over that order computed by
``cumulative``, so a model that owns most rows is still spread over many
tasks.  Ties share a point: AUC gives them half credit.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions import model_version, round_half_up
from churnwatch.operators.monitor import distinct_log
from churnwatch.operators.running import cumulative
from churnwatch.sources.workspace import materialize

EPS = 1e-15


def scored_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows with a known outcome: group, actual, predicted and score."""
    # Copies of a request are identical, so filtering before the de-duplication
    # is equivalent and lets the filter reach the scan.
    return (
        distinct_log(log.filter(F.col("churn_label").isNotNull()))
        .select(
            "model_id",
            "inference_timestamp",
            (F.col("churn_label") == 1.0).alias("actual"),
            (F.col("prediction") == 1.0).alias("predicted"),
            F.col("churn_probability").alias("score"),
        )
    )


def _div0(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def confusion_counts(scored: DataFrame, group: list[str]) -> DataFrame:
    a, p = F.col("actual"), F.col("predicted")
    p_clip = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))
    y = a.cast("double")
    return scored.groupBy(*group).agg(
        F.count_if(a & p).alias("tp"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & ~p).alias("tn"),
        F.avg(-(y * F.ln(p_clip) + (1 - y) * F.ln(1 - p_clip))).alias("log_loss"),
    )


def binary_metrics(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn, and precision, recall and F1 of the positive class (0.0 on a zero denominator)."""
    group = group or ["model_id"]
    c = confusion_counts(scored, group)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return c.select(
        *group, "tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
        "log_loss",
    )


def confusion_matrix(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Four cells per group, empty ones as 0."""
    group = group or ["model_id"]
    c = confusion_counts(scored, group)
    cells = F.array(
        F.struct(F.lit(0.0).alias("actual"), F.lit(0.0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0.0).alias("actual"), F.lit(1.0).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1.0).alias("actual"), F.lit(0.0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1.0).alias("actual"), F.lit(1.0).alias("predicted"), F.col("tp").alias("rows")),
    )
    return c.select(*group, F.explode(cells).alias("c")).select(*group, "c.actual", "c.predicted", "c.rows")


def _score_steps(scored: DataFrame, group: list[str]) -> DataFrame:
    """Per group and distinct score: positives and negatives at it, at or above it, and in total."""
    counts = (
        scored.filter(F.col("score").isNotNull())
        .groupBy(*group, "score")
        .agg(F.count_if(F.col("actual")).alias("pos"), F.count_if(~F.col("actual")).alias("neg"))
    )
    counts = materialize(counts)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = cumulative(counts, group, "score", ["pos", "neg"])
    return cum.join(totals, group, "inner").select(
        *group,
        "score",
        "pos",
        "neg",
        (F.col("cum_neg") - F.col("neg")).alias("neg_below"),
        (F.col("P") - F.col("cum_pos") + F.col("pos")).alias("pos_ge"),
        (F.col("N") - F.col("cum_neg") + F.col("neg")).alias("neg_ge"),
        "P",
        "N",
    )


def roc_auc(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Positives, negatives and exact AUC (ties count one half; null with one class)."""
    group = group or ["model_id"]
    steps = _score_steps(scored, group)
    credit = F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)
    agg = steps.groupBy(*group).agg(
        F.sum(credit).alias("_num"), F.first("P").alias("positives"), F.first("N").alias("negatives")
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
    )
    return agg.select(
        *group,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        auc.alias("auc"),
    )


def _null_div(a, b):
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(a.cast("double") / b.cast("double"))


def roc_curve(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """True and false positive rates at each distinct score threshold (score >= t)."""
    group = group or ["model_id"]
    s = _score_steps(scored, group)
    return s.select(
        *group,
        F.col("score").alias("threshold"),
        _null_div(F.col("neg_ge"), F.col("N")).alias("fpr"),
        _null_div(F.col("pos_ge"), F.col("P")).alias("tpr"),
    )


def pr_curve(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Precision and recall at each distinct score threshold (score >= t)."""
    group = group or ["model_id"]
    s = _score_steps(scored, group)
    return s.select(
        *group,
        F.col("score").alias("threshold"),
        (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
        _null_div(F.col("pos_ge"), F.col("P")).alias("recall"),
    )


def lift_curve(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Coverage and lift of the rows scoring at or above each distinct threshold."""
    group = group or ["model_id"]
    s = _score_steps(scored, group)
    above = F.col("pos_ge") + F.col("neg_ge")
    total = F.col("P") + F.col("N")
    base_rate = F.col("P") / total
    return s.select(
        *group,
        F.col("score").alias("threshold"),
        (above / total).alias("coverage"),
        F.when(F.col("P") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("pos_ge") / above) / base_rate)
        .alias("lift"),
    )


def evaluate(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """The long metrics table: accuracy, precision, recall, f1, roc_auc, log_loss per group."""
    group = group or ["model_id"]
    m = binary_metrics(scored, group)
    auc = roc_auc(scored, group).select(*group, "auc")
    acc = (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    wide = m.join(auc, group, "left").select(
        *group,
        acc.alias("accuracy"),
        "precision",
        "recall",
        "f1",
        F.col("auc").alias("roc_auc"),
        "log_loss",
    )
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc", "log_loss"]
    return wide.unpivot(group, metrics, "metric", "value")


DEFAULT_MODELS = [f"churn_model version {v}" for v in (2, 3, 4, 5)]
HOLDOUT = (datetime(2025, 9, 1, tzinfo=timezone.utc), datetime(2025, 9, 21, tzinfo=timezone.utc))


def compare_models(
    spark: SparkSession,
    log: DataFrame,
    models: list[str] = DEFAULT_MODELS,
    period: tuple[datetime, datetime] = HOLDOUT,
) -> DataFrame:
    """F1 and AUC per listed model on one shared labelled holdout, 4 places.

    A listed model without rows keeps its row with 0 rows and null metrics.
    """
    ts = F.col("inference_timestamp")
    rows = scored_rows(log.filter((ts >= F.lit(period[0])) & (ts < F.lit(period[1]))))
    m = binary_metrics(rows).select("model_id", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"), "f1")
    auc = roc_auc(rows).select("model_id", "auc")
    listed = spark.createDataFrame([(name,) for name in models], "model_id string")
    return (
        listed.join(m, "model_id", "left")
        .join(auc, "model_id", "left")
        .select(
            "model_id",
            model_version("model_id").alias("version"),
            F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
            round_half_up("f1", 4).alias("f1"),
            round_half_up("auc", 4).alias("auc"),
        )
    )


_SCORED_SQL = """
s AS (SELECT model_id, churn_label = 1.0 AS actual, prediction = 1.0 AS predicted,
             churn_probability AS score, inference_timestamp
      FROM (SELECT DISTINCT * FROM inference_log) WHERE churn_label IS NOT NULL)"""

BINARY_METRICS_SQL = (
    "WITH"
    + _SCORED_SQL
    + """,
c AS (SELECT model_id, count(*) FILTER (WHERE actual AND predicted) AS tp, count(*) FILTER (WHERE NOT actual AND predicted) AS fp,
             count(*) FILTER (WHERE actual AND NOT predicted) AS fn, count(*) FILTER (WHERE NOT actual AND NOT predicted) AS tn
      FROM s GROUP BY model_id),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model_id, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""
)

CONFUSION_MATRIX_SQL = (
    "WITH"
    + _SCORED_SQL
    + """,
m AS (SELECT DISTINCT model_id FROM s),
cells AS (SELECT model_id, a.actual, p.predicted FROM m,
          (VALUES (0.0), (1.0)) a(actual), (VALUES (0.0), (1.0)) p(predicted))
SELECT cells.model_id, cells.actual, cells.predicted,
       count(s.model_id) AS rows
FROM cells LEFT JOIN s ON s.model_id = cells.model_id
  AND (CASE WHEN s.actual THEN 1.0 ELSE 0.0 END) = cells.actual
  AND (CASE WHEN s.predicted THEN 1.0 ELSE 0.0 END) = cells.predicted
GROUP BY 1, 2, 3
"""
)

_STEPS_SQL = """,
c AS (SELECT model_id, score, count(*) FILTER (WHERE actual) AS pos, count(*) FILTER (WHERE NOT actual) AS neg FROM s GROUP BY 1, 2),
k AS (SELECT *, sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC) AS pos_ge,
                sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC) AS neg_ge,
                sum(neg) OVER (PARTITION BY model_id ORDER BY score) - neg AS neg_below,
                sum(pos) OVER (PARTITION BY model_id) AS P,
                sum(neg) OVER (PARTITION BY model_id) AS N
      FROM c)"""

ROC_AUC_SQL = (
    "WITH"
    + _SCORED_SQL
    + _STEPS_SQL
    + """
SELECT model_id, CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives,
       CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
            ELSE sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS auc
FROM k GROUP BY model_id
"""
)

ROC_CURVE_SQL = (
    "WITH"
    + _SCORED_SQL
    + _STEPS_SQL
    + """
SELECT model_id, score AS threshold,
       CASE WHEN N = 0 THEN NULL ELSE neg_ge / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END AS tpr
FROM k
"""
)

PR_CURVE_SQL = (
    "WITH"
    + _SCORED_SQL
    + _STEPS_SQL
    + """
SELECT model_id, score AS threshold, pos_ge / (pos_ge + neg_ge) AS precision,
       CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END AS recall
FROM k
"""
)

LIFT_CURVE_SQL = (
    "WITH"
    + _SCORED_SQL
    + _STEPS_SQL
    + """
SELECT model_id, score AS threshold, (pos_ge + neg_ge) / (P + N) AS coverage,
       CASE WHEN P = 0 THEN NULL ELSE (pos_ge / (pos_ge + neg_ge)) / (P / (P + N)) END AS lift
FROM k
"""
)

EVALUATE_HOLDOUT_SQL = (
    "WITH"
    + _SCORED_SQL
    + _STEPS_SQL
    + """,
a AS (SELECT model_id, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
             ELSE sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS auc FROM k GROUP BY 1),
c2 AS (SELECT model_id, count(*) FILTER (WHERE actual AND predicted) AS tp, count(*) FILTER (WHERE NOT actual AND predicted) AS fp,
              count(*) FILTER (WHERE actual AND NOT predicted) AS fn, count(*) FILTER (WHERE NOT actual AND NOT predicted) AS tn,
              avg(-((CASE WHEN actual THEN 1.0 ELSE 0.0 END) * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                + (1 - (CASE WHEN actual THEN 1.0 ELSE 0.0 END)) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))))
                AS log_loss
       FROM s GROUP BY 1),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c2)
SELECT model_id, metric, value FROM (
  SELECT r.model_id, (tp + tn) / (tp + fp + fn + tn) AS accuracy, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         a.auc AS roc_auc, log_loss
  FROM r JOIN a USING (model_id))
UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, f1, roc_auc, log_loss))
"""
)

COMPARE_MODEL_VERSIONS_SQL = """
WITH s AS (SELECT model_id, churn_label = 1.0 AS actual, prediction = 1.0 AS predicted, churn_probability AS score
           FROM (SELECT DISTINCT * FROM inference_log)
           WHERE churn_label IS NOT NULL
             AND inference_timestamp >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
             AND inference_timestamp < TIMESTAMPTZ '2025-09-21 00:00:00+00'),
c AS (SELECT model_id, score, count(*) FILTER (WHERE actual) AS pos, count(*) FILTER (WHERE NOT actual) AS neg FROM s GROUP BY 1, 2),
k AS (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY score) - neg AS neg_below,
                sum(pos) OVER (PARTITION BY model_id) AS P, sum(neg) OVER (PARTITION BY model_id) AS N FROM c),
a AS (SELECT model_id, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
             ELSE sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS auc FROM k GROUP BY 1),
m AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE actual AND predicted) AS tp,
             count(*) FILTER (WHERE NOT actual AND predicted) AS fp, count(*) FILTER (WHERE actual AND NOT predicted) AS fn FROM s GROUP BY 1),
f AS (SELECT model_id, n,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM m),
listed AS (SELECT * FROM (VALUES ('churn_model version 2'), ('churn_model version 3'),
                                 ('churn_model version 4'), ('churn_model version 5')) t(model_id))
SELECT listed.model_id, CAST(regexp_extract(listed.model_id, 'version (\\d+)', 1) AS INTEGER) AS version,
       coalesce(f.n, 0) AS rows,
       round(CASE WHEN f.n IS NULL THEN NULL WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END, 4) AS f1,
       round(a.auc, 4) AS auc
FROM listed LEFT JOIN f USING (model_id) LEFT JOIN a USING (model_id)
"""
