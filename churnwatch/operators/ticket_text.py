"""Restore ticket categories from the ticket text.

Features count only tickets whose category matches exactly, so a misspelt or
missing category costs a customer part of its history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.sources.workspace import settle

CATEGORIES = ["billing", "technical", "cancellation", "upgrade", "general"]


def given_category(category: str = "category"):
    """The category without outer white space and in lower case; null if it isn't one of CATEGORIES."""
    clean = F.lower(F.regexp_replace(category, r"^\s+|\s+$", ""))
    return F.when(clean.isin(CATEGORIES), clean)


def fit_categories(tickets: DataFrame) -> PipelineModel:
    """A word-count classifier of ``description``, learnt from tickets with a ``given_category``.

    The name of each category is a training text as well, so all are known even
    where the tickets show only some.
    """
    names = tickets.sparkSession.createDataFrame([(c, c) for c in CATEGORIES], "description string, given_category string")
    known = tickets.where("given_category IS NOT NULL").select(F.coalesce("description", F.lit("")).alias("description"), "given_category")
    place = F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col("given_category")) - 1
    return Pipeline(stages=[
        RegexTokenizer(inputCol="description", outputCol="words", pattern=r"[^\p{L}]+"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=1 << 16),
        NaiveBayes(featuresCol="word_counts", labelCol="label"),
    ]).fit(known.unionByName(names).withColumn("label", place.cast("double")))


def repair_categories(tickets: DataFrame, folds: int = 3) -> tuple[DataFrame, PipelineModel]:
    """Distinct tickets with given, predicted and repaired category, and the classifier for later tickets.

    Each ticket is predicted by a model that learnt from the other folds only.
    A fold is chosen by ticket id, so repeated deliveries are never apart.
    """
    stored = settle(tickets.dropDuplicates(["ticket_id"]).withColumn("given_category", given_category()))
    fold = F.pmod(F.xxhash64("ticket_id"), F.lit(folds))
    parts = []
    for k in range(folds):
        model = fit_categories(stored.where(fold != k))
        texts = stored.where(fold == k).withColumn("text", F.col("description")).withColumn("description", F.coalesce("description", F.lit("")))
        parts.append(model.transform(texts).withColumn("description", F.col("text")))
    named = F.get(F.array(*map(F.lit, CATEGORIES)), F.col("prediction").cast("int"))
    out = reduce(DataFrame.unionByName, parts).withColumn("predicted_category", named)
    out = out.withColumn("category", F.coalesce("given_category", "predicted_category"))
    return out.select(*tickets.columns, "given_category", "predicted_category"), fit_categories(stored)
