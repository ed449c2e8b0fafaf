"""Training, tuning and storing churn classifiers with ``pyspark.ml``.

Fits are distributed (the tree learners aggregate split statistics across
executors); only fitted parameters and one-row metric summaries reach the
driver.  Models are saved as ``PipelineModel`` folders, and a small registry
table beside them records each version's input schema, metrics and aliases,
so jobs load a model by name and version or by alias.
"""

from __future__ import annotations

import json
import logging
import math
import os
import random
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from churnwatch.operators.evaluate import binary_metrics, roc_auc
from churnwatch.functions import encode_label
from churnwatch.operators.preprocess import fit_encoder
from churnwatch.schema import INPUT_TYPES, MODEL_INPUTS
from churnwatch.sources.workspace import checkpoint_root, workspace

log = logging.getLogger("churnwatch")

MODEL_NAME = "churn_model"
CHAMPION = "champion"
DEFAULT = "default"
DEFAULT_GBT = {"maxIter": 50, "maxDepth": 4, "stepSize": 0.1, "minInstancesPerNode": 5, "subsamplingRate": 1.0}
SEED = 42
#: A tuning trial stops when another tree lowers the loss on its stopping rows by less than this share.
STOP_GAIN = 0.001


def input_schema() -> StructType:
    """The model's input signature: the nineteen inputs with their declared types."""
    from pyspark.sql.types import _parse_datatype_string

    return StructType([StructField(c, _parse_datatype_string(INPUT_TYPES[c]), True) for c in MODEL_INPUTS])


def with_label(df: DataFrame, positive: str = "Yes") -> DataFrame:
    """Add ``label``: 1.0 when churn is exactly ``positive``, else 0.0."""
    return df.withColumn("label", encode_label("churn", positive))


def probability_of_churn(scored: DataFrame) -> DataFrame:
    """Replace the model's vector outputs with double ``churn_probability`` and ``prediction``."""
    prob = vector_to_array("probability")[1]
    return scored.withColumn("churn_probability", prob).withColumn(
        "prediction", F.when(F.col("churn_probability") > 0.5, 1.0).otherwise(0.0)
    )


def evaluate_scores(scored: DataFrame) -> dict:
    """rows, AUC, F1 (probability > 0.5) and clipped log loss of a scored, labelled frame."""
    rows = scored.select(
        F.lit("all").alias("g"),
        (F.col("label") == 1.0).alias("actual"),
        (F.col("churn_probability") > 0.5).alias("predicted"),
        F.col("churn_probability").alias("score"),
    )
    m = binary_metrics(rows, ["g"]).first()
    a = roc_auc(rows, ["g"]).first()
    if m is None:
        return {"rows": 0, "auc": None, "f1": None, "log_loss": None}
    return {
        "rows": m["tp"] + m["fp"] + m["fn"] + m["tn"],
        "auc": a["auc"] if a else None,
        "f1": m["f1"],
        "log_loss": m["log_loss"],
    }


class Registry:
    """Saved model versions and aliases under the workspace's ``models`` folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = os.path.join(workspace(spark, data_dir), "models")

    def _entries_path(self) -> str:
        return os.path.join(self.root, "_registry")

    def _aliases_path(self) -> str:
        return os.path.join(self.root, "_aliases")

    def _read(self, path: str, schema: str) -> list:
        try:
            return self.spark.read.schema(schema).json(path).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def versions(self, name: str = MODEL_NAME) -> list:
        rows = self._read(self._entries_path(), "name string, version int, path string, input_schema string, metrics string, params string, created string")
        return sorted([r for r in rows if r["name"] == name], key=lambda r: r["version"])

    def register(self, model: PipelineModel, name: str = MODEL_NAME, metrics=None, params=None) -> dict:
        existing = self.versions(name)
        version = (existing[-1]["version"] if existing else 0) + 1
        path = os.path.join(self.root, name, f"version_{version}")
        model.write().overwrite().save(path)
        entry = {
            "name": name,
            "version": version,
            "path": path,
            "input_schema": input_schema().json(),
            "metrics": json.dumps(metrics or {}),
            "params": json.dumps(params or {}),
            "created": datetime.now(timezone.utc).isoformat(),
        }
        self.spark.createDataFrame([entry]).coalesce(1).write.mode("append").json(self._entries_path())
        return entry

    def set_alias(self, alias: str, version: int, name: str = MODEL_NAME) -> None:
        rows = [r.asDict() for r in self._read(self._aliases_path(), "name string, alias string, version int")]
        rows = [r for r in rows if not (r["name"] == name and r["alias"] == alias)]
        rows.append({"name": name, "alias": alias, "version": version})
        df = self.spark.createDataFrame(rows, "name string, alias string, version int")
        df.coalesce(1).write.mode("overwrite").json(self._aliases_path() + "_next")
        self.spark.read.json(self._aliases_path() + "_next").coalesce(1).write.mode("overwrite").json(self._aliases_path())

    def resolve(self, name: str = MODEL_NAME, version: int | None = None, alias: str | None = CHAMPION):
        """The registry entry for ``version``, else for ``alias``; None when absent."""
        entries = {r["version"]: r for r in self.versions(name)}
        if version is None and alias is not None:
            for r in self._read(self._aliases_path(), "name string, alias string, version int"):
                if r["name"] == name and r["alias"] == alias:
                    version = r["version"]
        return entries.get(version) if version is not None else None

    def load(self, name: str = MODEL_NAME, version: int | None = None, alias: str | None = CHAMPION):
        entry = self.resolve(name, version, alias)
        if entry is None:
            return None, None
        return PipelineModel.load(entry["path"]), entry


def gbt(params: dict, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", seed=seed, **params)


def fit_pipeline(train: DataFrame, classifier) -> PipelineModel:
    """Fit the encoding and then ``classifier`` on the train rows; one ``PipelineModel``."""
    encoder, _ = fit_encoder(train)
    encoded = encoder.transform(train).select("features", "label").persist()
    try:
        fitted = classifier.fit(encoded)
    finally:
        encoded.unpersist()
    return PipelineModel(stages=list(encoder.stages) + [fitted])


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus double ``prediction`` and ``churn_probability``."""
    return probability_of_churn(model.transform(df)).select(*keep, "prediction", "churn_probability")


def train_classifier(train: DataFrame, params: dict | None = None, seed: int = SEED) -> PipelineModel:
    """Encoding plus seeded gradient-boosted trees, fitted on the train rows only."""
    return fit_pipeline(train, gbt(params or DEFAULT_GBT, seed))


def _draw_gbt(rng: random.Random) -> dict:
    """One draw from the boosted-tree search space."""
    return {
        "maxIter": float(rng.randint(50, 300)),
        "maxDepth": float(rng.randint(3, 10)),
        "stepSize": math.exp(rng.uniform(math.log(0.01), math.log(0.3))),
        "minInstancesPerNode": float(rng.randint(5, 50)),
        "subsamplingRate": rng.uniform(0.5, 1.0),
        "featureSubsetFraction": rng.uniform(0.5, 1.0),
    }


def _gbt_from(params: dict, seed: int) -> GBTClassifier:
    return gbt(
        {
            "maxIter": int(params["maxIter"]),
            "maxDepth": int(params["maxDepth"]),
            "stepSize": params["stepSize"],
            "minInstancesPerNode": int(params["minInstancesPerNode"]),
            "subsamplingRate": params["subsamplingRate"],
            "featureSubsetStrategy": repr(round(params["featureSubsetFraction"], 6)),
            "validationIndicatorCol": "stops",
            "validationTol": STOP_GAIN,
        },
        seed,
    )


def _encoded(train: DataFrame, val: DataFrame):
    """The fitted encoding, and a function that reads the encoded ``train`` or ``val`` rows.

    The rows are stored once. Every trial reads them by itself: trials that run
    at the same time must not share a plan, which Spark sends out with each task
    while other threads still fill in its parts. A seventh of the train rows is
    marked with ``stops`` for trials that end early.
    """
    encoder, _ = fit_encoder(train)
    spark = train.sparkSession
    folder = os.path.join(checkpoint_root(spark), f"trials-{uuid.uuid4().hex}")
    for name, rows in (("train", train), ("val", val)):
        encoded = encoder.transform(rows).select("features", "label")
        stops = F.pmod(F.xxhash64(vector_to_array("features")), F.lit(7)) == 0
        encoded.withColumn("stops", stops).write.parquet(os.path.join(folder, name))
    return encoder, lambda name: spark.read.parquet(os.path.join(folder, name))


def _val_scores(fitted, va: DataFrame) -> dict:
    return evaluate_scores(probability_of_churn(fitted.transform(va)))


def tune(train: DataFrame, val: DataFrame, n_trials: int = 10, seed: int = SEED, parallelism: int | None = None):
    """Seeded random search over boosted-tree settings, scored on validation F1 and AUC.

    The encoding is fitted once; trials run concurrently (each fit is a long
    chain of small distributed jobs, so concurrent fits share the executors
    instead of leaving them idle).  A trial adds trees, up to its drawn number,
    while they improve on train rows that it doesn't fit.  The best settings are
    then fitted again in the same way.
    Returns (trial rows, best params, best PipelineModel).
    """
    parallelism = parallelism or n_trials
    rng = random.Random(seed)
    draws = [_draw_gbt(rng) for _ in range(n_trials)]
    encoder, encoded = _encoded(train, val)

    def fit(i):
        return _gbt_from(draws[i], seed + i).fit(encoded("train"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = dict(pool.map(lambda i: (i, _val_scores(fit(i), encoded("val"))), range(n_trials)))
    order = sorted(range(n_trials), key=lambda i: (-(results[i]["f1"] or 0.0), i))
    refit = fit(order[0])
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(i, draws[i], results[i]["f1"], results[i]["auc"], rank[i], rank[i] == 1) for i in range(n_trials)]
    best = order[0]
    return rows, draws[best], PipelineModel(stages=list(encoder.stages) + [refit])


FAMILIES = ["boosted_trees", "logistic_regression", "decision_tree", "random_forest"]


def _draw_family(family: str, rng: random.Random, seed: int):
    if family == "boosted_trees":
        return GBTClassifier(
            featuresCol="features", labelCol="label", seed=seed,
            maxIter=rng.randint(20, 100), maxDepth=rng.randint(3, 6), stepSize=math.exp(rng.uniform(math.log(0.03), math.log(0.3))),
        )
    if family == "logistic_regression":
        return LogisticRegression(
            featuresCol="features", labelCol="label",
            regParam=math.exp(rng.uniform(math.log(1e-4), math.log(1.0))), elasticNetParam=rng.uniform(0.0, 1.0), maxIter=200,
        )
    if family == "decision_tree":
        return DecisionTreeClassifier(
            featuresCol="features", labelCol="label", seed=seed,
            maxDepth=rng.randint(3, 10), minInstancesPerNode=rng.randint(1, 50),
        )
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", seed=seed,
        numTrees=rng.randint(20, 100), maxDepth=rng.randint(3, 10), featureSubsetStrategy="sqrt",
    )


def auto_classify(
    train: DataFrame,
    val: DataFrame,
    max_trials: int = 20,
    timeout_s: float = 600.0,
    seed: int = SEED,
    parallelism: int = 8,
):
    """Search four classifier families within a trial and time budget; best by validation F1.

    The first round gives every family one trial; further rounds run while
    the budget lasts, and their jobs are cancelled when it ends.  A trial that
    fails beside others is run once more by itself, as Spark can fail to send
    out a task while other threads prepare theirs.  Returns (trial rows, best
    fitted classifier, encoder).
    """
    rng = random.Random(seed)
    plan = [(i, FAMILIES[i % len(FAMILIES)]) for i in range(max_trials)]
    estimators = {i: _draw_family(f, rng, seed + i) for i, f in plan}
    encoder, encoded = _encoded(train, val)
    deadline = time.monotonic() + timeout_s
    fitted_models, results = {}, {}

    def run(i):
        if i >= len(FAMILIES) and time.monotonic() > deadline:
            return i, None, None
        if i >= len(FAMILIES):
            sc.addJobTag(tag)
        try:
            m = estimators[i].fit(encoded("train"))
            return i, m, _val_scores(m, encoded("val"))
        except Exception:
            if i >= len(FAMILIES) and time.monotonic() > deadline:
                return i, None, None  # cancelled at the deadline
            raise
        finally:
            sc.removeJobTag(tag)

    def run_beside_others(i):
        try:
            return run(i)
        except Exception as exc:
            log.warning("trial %d failed beside others and is run again: %s", i, exc)
            return None

    def stop_late_trials():
        while not ended.wait(0.5):  # a trial goes on starting jobs until one of them fails
            if time.monotonic() > deadline:
                sc.cancelJobsWithTag(tag)

    sc, tag, ended = train.sparkSession.sparkContext, f"trials-{uuid.uuid4().hex}", threading.Event()
    watcher = threading.Thread(target=stop_late_trials, daemon=True)
    watcher.start()
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            outcomes = list(pool.map(run_beside_others, [i for i, _ in plan]))
        for (i, _), outcome in zip(plan, outcomes):
            _, m, res = outcome or run(i)
            if m is not None:
                fitted_models[i], results[i] = m, res
    finally:
        ended.set()
    done = sorted(results)
    best = min(done, key=lambda i: (-(results[i]["f1"] or 0.0), i))
    rows = [(i, plan[i][1], results[i]["f1"], results[i]["auc"], i == best) for i in done]
    return rows, fitted_models[best], encoder


def fit_logistic(train: DataFrame, l2: float = 0.005):
    """L2-penalised logistic regression on standardised, fully one-hot inputs.

    Minimises mean log loss + ``l2`` * sum of squared coefficients (the
    intercept is not penalised).  Spark's objective is mean loss +
    regParam / 2 * ||w||^2, so regParam = 2 * l2; standardisation is done by
    the encoder, so the solver's own is off.  Returns (names, coefficients, intercept).
    """
    from pyspark.ml.feature import OneHotEncoder

    encoder, stats = fit_encoder(train, impute=False)
    indexer = encoder.stages[1]
    # One slot per train category: keep the last category instead of dropping it.
    onehot = OneHotEncoder(
        inputCols=indexer.getOutputCols(), outputCols=encoder.stages[2].getOutputCols(), dropLast=False
    ).fit(indexer.transform(encoder.stages[0].transform(train)))
    full = PipelineModel(stages=[encoder.stages[0], indexer, onehot, encoder.stages[3]])
    encoded = full.transform(train).select("features", "label").persist()
    try:
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", regParam=2 * l2, elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
        ).fit(encoded)
    finally:
        encoded.unpersist()
    names = [s["column_name"] for s in stats]
    for c, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        names += [f"{c}={v}" for v in labels]
        names.append(None)  # the invalid-value bucket kept by dropLast=False
    coefs = lr.coefficients.toArray().tolist()
    return [(n, c) for n, c in zip(names, coefs) if n is not None], lr.intercept
