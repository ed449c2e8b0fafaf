"""Per-customer explanations of a boosted-tree churn model.

Contributions are exact path-dependent tree Shapley values (Lundberg et al.,
"From local explanations to global understanding with explainable AI for
trees", 2020) of the model's log-odds.  A Spark GBT classifier
predicts p = 1 / (1 + exp(-2 * margin)) with margin = sum of weighted tree
outputs, so the log-odds are 2 * margin and every tree's values are scaled by
2 * its weight.

The tree arrays are read from the saved model (its size is fixed by the model,
not the data) and shipped to the tasks; each task explains its own batch of
rows in ``mapInPandas``, so explanation scales out with the rows.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPLAIN_SCHEMA = "customer_id string, feature_values array<double>, contributions array<double>, base_value double"


def read_trees(spark: SparkSession, model_path: str, gbt_stage_index: int) -> list[dict]:
    """Node arrays of every tree of a saved GBT stage (children, split, value, cover)."""
    stages = os.path.join(model_path, "stages")
    data = spark.read.parquet(os.path.join(stages, f"{gbt_stage_index}_*", "data"))
    nodes = data.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split"),
        F.col("nodeData.split.numCategories").alias("num_categories"),
    ).toPandas()
    trees = []
    for tree_id, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        t = {
            "left": np.full(size, -1, dtype=np.int64),
            "right": np.full(size, -1, dtype=np.int64),
            "feature": np.full(size, -1, dtype=np.int64),
            "threshold": np.zeros(size),
            "categories": [None] * size,
            "value": np.zeros(size),
            "cover": np.zeros(size),
        }
        for r in g.itertuples(index=False):
            i = int(r.id)
            t["left"][i], t["right"][i] = int(r.left), int(r.right)
            t["value"][i], t["cover"][i] = float(r.value), float(r.cover)
            if int(r.left) >= 0:
                t["feature"][i] = int(r.feature)
                if int(r.num_categories) >= 0:
                    t["categories"][i] = frozenset(float(c) for c in r.split)
                else:
                    t["threshold"][i] = float(r.split[0])
        trees.append((int(tree_id), t))
    return [t for _, t in sorted(trees, key=lambda p: p[0])]


#: Nodes and weights by their number. Spark's trees are at most 30 levels deep, so a path has no more features.
GAUSS_LEGENDRE = {n: np.polynomial.legendre.leggauss(n) for n in range(1, 16)}


def _leaf_paths(tree: dict):
    """Every root-to-leaf path as (leaf, [(node, child), ...])."""
    out, stack = [], [(0, [])]
    left, right = tree["left"], tree["right"]
    while stack:
        node, steps = stack.pop()
        if left[node] < 0:
            out.append((node, steps))
            continue
        stack.append((left[node], steps + [(node, left[node])]))
        stack.append((right[node], steps + [(node, right[node])]))
    return out


def path_values(shares: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Shapley values of a path's k features for rows that follow some of them, for a leaf of value one.

    A row follows feature j (o = 1) or not (o = 0), and a share z of the training
    rows does. The Shapley weights of the other features' subsets then are the
    integral over t from 0 to 1 of the product of z(1 - t) + o t, a polynomial of
    degree k - 1. Gauss-Legendre nodes, k / 2 of them, give it exactly.
    """
    nodes, weights = GAUSS_LEGENDRE[(len(shares) + 1) // 2]
    t = (nodes + 1) / 2
    factors = shares[:, None] * (1 - t) + follows[:, :, None] * t
    product = factors.prod(axis=1, keepdims=True) * (weights / 2)
    return (follows - shares) * (product / factors).sum(axis=2)


def tree_shap_batch(tree: dict, X: np.ndarray, phi: np.ndarray, scale: float) -> None:
    """Add ``scale`` times the tree's path-dependent Shapley values for every row of ``X`` into ``phi``.

    On a leaf's path of k features, rows that follow the same ones have the same
    values. These are computed once for each of the ways, 2 ** k at most.
    """
    cover, value = tree["cover"], tree["value"]
    goes_left = {}
    for node in np.flatnonzero(tree["left"] >= 0):
        cats, col = tree["categories"][node], X[:, tree["feature"][node]]
        goes_left[node] = np.isin(col, list(cats)) if cats is not None else col <= tree["threshold"][node]
    for leaf, steps in _leaf_paths(tree):
        shares: dict[int, float] = {}
        follows: dict[int, np.ndarray] = {}
        for node, child in steps:
            d = int(tree["feature"][node])
            ok = goes_left[node] if child == tree["left"][node] else ~goes_left[node]
            shares[d] = shares.get(d, 1.0) * cover[child] / cover[node]
            follows[d] = follows[d] & ok if d in follows else ok
        if not shares:
            continue
        which = sum(ok.astype(np.int64) << j for j, ok in enumerate(follows.values()))
        ways = np.arange(1 << len(shares)) if len(shares) <= 8 else None
        if ways is None:
            ways, which = np.unique(which, return_inverse=True)
        values = path_values(np.array(list(shares.values())), (ways[:, None] >> np.arange(len(shares))) & 1) * (scale * value[leaf])
        for d, column in zip(shares, values.T):
            phi[:, d] += column[which]


def expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value of a tree."""
    leaves = tree["left"] < 0
    return float(np.sum(tree["value"][leaves] * tree["cover"][leaves]) / tree["cover"][0])


def explain_rows(trees: list[dict], weights: list[float]):
    """A mapInPandas function: (customer_id, x array) batches to each customer's contributions, in slot order."""
    scales = [2.0 * w for w in weights]
    base = float(sum(s * expected_value(t) for s, t in zip(scales, trees)))

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.asfortranarray(np.vstack([np.asarray(x, dtype=float) for x in pdf["x"]]))  # read and added to by column
            phi = np.zeros_like(X, order="F")
            for s, t in zip(scales, trees):
                tree_shap_batch(t, X, phi, s)
            rows = {"customer_id": pdf["customer_id"], "feature_values": list(np.ascontiguousarray(X)), "contributions": list(np.ascontiguousarray(phi))}
            yield pd.DataFrame(rows).assign(base_value=base)

    return run


def explain_customers(spark: SparkSession, model: PipelineModel, model_path: str, inputs: DataFrame) -> DataFrame:
    """One row per input row, with the contributions of all encoded slots to its log-odds of churn as an array."""
    encoder = PipelineModel(stages=model.stages[:-1])
    gbt = model.stages[-1]
    trees = read_trees(spark, model_path, len(model.stages) - 1)
    encoded = encoder.transform(inputs).select("customer_id", vector_to_array("features").alias("x"))
    return encoded.mapInPandas(explain_rows(trees, list(gbt.treeWeights)), EXPLAIN_SCHEMA)


def explain(spark: SparkSession, model: PipelineModel, model_path: str, inputs: DataFrame, names: list[str]) -> DataFrame:
    """Contributions of every encoded slot to each row's log-odds of churn, one row per slot."""
    slots = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature_name"), F.col("feature_values").alias("feature_value"), F.col("contributions").alias("contribution"))
    explained = explain_customers(spark, model, model_path, inputs)
    return explained.select("customer_id", F.explode(slots).alias("slot"), "base_value").select(
        "customer_id", "slot.feature_name", "slot.feature_value", "slot.contribution", "base_value"
    )


def log_odds(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """The model's log-odds of churn per customer, 2 * the raw margin."""
    raw = model.transform(inputs).select("customer_id", vector_to_array("rawPrediction")[1].alias("margin"))
    return raw.select("customer_id", (F.col("margin") * 2.0).alias("log_odds"))


def importance(contributions: DataFrame) -> DataFrame:
    """Slots ranked by mean absolute contribution, with the direction of their effect.

    direction_corr is the Pearson correlation of value and contribution,
    null when either is constant.  The ranking window runs over one row per
    slot, a set whose size is fixed by the model.
    """
    per_slot = contributions.groupBy("feature_name").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.covar_pop("feature_value", "contribution").alias("_cov"),
        F.stddev_pop("feature_value").alias("_sx"),
        F.stddev_pop("contribution").alias("_sy"),
    )
    corr = F.when((F.col("_sx") == 0) | (F.col("_sy") == 0), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    )
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature_name").asc()))
    return per_slot.select("feature_name", "mean_abs_contribution", corr.alias("direction_corr"), rank.cast("int").alias("rank"))
