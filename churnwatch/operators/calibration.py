"""Turn churn scores into risks: probabilities that match the churn rates seen so far."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.operators.monitor import distinct_log
from churnwatch.sources.workspace import settle

SCORE = "churn_probability"
#: Different scores that one task of a fit sorts in its memory, about.
SCORES_PER_TASK = 100_000


def fit_calibration(log: DataFrame) -> dict[str, PipelineModel]:
    """For each model in the log, the never falling function of its score with the least squared error.

    Every distinct row with a score and an outcome weighs the same.  Rows with
    equal scores are summed up first.  Models without such rows have no function.
    """
    known = distinct_log(log.where(f"churn_label IS NOT NULL AND {SCORE} IS NOT NULL"))
    points = settle(known.groupBy("model_id", SCORE).agg(F.avg("churn_label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")))
    fit = IsotonicRegression(featuresCol=SCORE, weightCol="weight", predictionCol="calibrated_probability")
    sizes = {r["model_id"]: r["count"] for r in points.groupBy("model_id").count().collect()}
    # A fit sorts its scores in as many ranges as its input has partitions.
    return {i: PipelineModel([fit.fit(points.where(F.col("model_id") == i).repartition(-(-sizes[i] // SCORES_PER_TASK)))]) for i in sorted(sizes)}


def calibrate(scored: DataFrame, functions: dict[str, PipelineModel]) -> DataFrame:
    """Add ``calibrated_probability``: linear between fitted scores, flat outside them.

    It is null for rows without a score and for models without a function.
    """
    unfitted = scored.where(~F.coalesce(F.col("model_id").isin(list(functions)), F.lit(False)) | F.col(SCORE).isNull())
    parts = [f.transform(scored.where((F.col("model_id") == i) & F.col(SCORE).isNotNull())) for i, f in functions.items()]
    return reduce(DataFrame.unionByName, parts, unfitted.withColumn("calibrated_probability", F.lit(None).cast("double")))
