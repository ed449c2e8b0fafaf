"""Model invariants: quality bound, reload, scoring paths agree, explanations add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwatch.operators import datasets, explain, models
from churnwatch.plans import modeling
from churnwatch.plans.common import tables


@pytest.fixture(scope="module")
def trained(spark, medium):
    report = {r["split"]: r for r in modeling.train_churn_classifier(spark, medium).collect()}
    model, entry = modeling.champion(spark, medium)
    return report, model, entry


def test_quality_bound_on_val_and_test(trained):
    report, _, _ = trained
    assert report["val"]["auc"] >= 0.70 and report["test"]["auc"] >= 0.70


def test_batch_scores_independent_of_partitioning(spark, medium, trained):
    _, model, _ = trained
    customers, tickets, labels = tables(spark, medium, "customers", "service_tickets", "churn_labels")
    inputs = datasets.scoring_inputs(labels, customers, tickets, "test")
    a = models.score(model, inputs.repartition(1), ["customer_id"]).withColumnRenamed("churn_probability", "a")
    b = models.score(model, inputs.repartition(7, "tenure_months"), ["customer_id"]).withColumnRenamed("churn_probability", "b")
    worst = a.join(b, "customer_id").agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst == 0.0


def test_request_scores_equal_batch_scores(spark, medium, trained):
    _, model, _ = trained
    answers = modeling.score_request_batch(spark, medium)
    ok = answers.filter(F.col("status") == "ok")
    assert ok.count() > 0
    assert answers.filter((F.col("status") == "error") & F.col("error").isNull()).count() == 0
    streamed = modeling.score_request_stream(spark, medium)
    per_request = streamed.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("record_index", "prediction"))).alias("p")
    ).select("request_id", F.transform("p", lambda s: s["prediction"]).alias("streamed"))
    joined = ok.join(per_request, "request_id", "full_outer")
    assert joined.filter(F.col("predictions").isNull() | F.col("streamed").isNull()).count() == 0
    assert joined.filter(F.col("predictions") != F.col("streamed")).count() == 0
    assert streamed.groupBy("request_id", "record_index").count().filter("count > 1").count() == 0


def test_explanations_add_up_to_log_odds(spark, medium, trained):
    _, model, _ = trained
    contributions = modeling.explain_churn_model(spark, medium)
    customers, tickets, labels = tables(spark, medium, "customers", "service_tickets", "churn_labels")
    lo = explain.log_odds(model, datasets.scoring_inputs(labels, customers, tickets, "test"))
    total = contributions.groupBy("customer_id").agg((F.sum("contribution") + F.first("base_value")).alias("s"))
    worst = total.join(lo, "customer_id").agg(F.max(F.abs(F.col("s") - F.col("log_odds")))).first()[0]
    assert worst < 1e-6
    ranks = [r["rank"] for r in explain.importance(contributions).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def _goes_left(tree, node, x):
    categories, value = tree["categories"][node], x[tree["feature"][node]]
    return value <= tree["threshold"][node] if categories is None else value in categories


def _brute_force_shapley(tree, x, n_features):
    """Shapley values by enumerating feature subsets, with tree-path expectations."""
    from itertools import combinations
    from math import factorial

    def expect(node, subset):
        if tree["left"][node] < 0:
            return tree["value"][node]
        d = tree["feature"][node]
        if d in subset:
            child = tree["left"][node] if _goes_left(tree, node, x) else tree["right"][node]
            return expect(child, subset)
        l, r = tree["left"][node], tree["right"][node]
        c = tree["cover"]
        return (c[l] * expect(l, subset) + c[r] * expect(r, subset)) / c[node]

    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for k in range(len(others) + 1):
            for s in combinations(others, k):
                w = factorial(k) * factorial(n_features - k - 1) / factorial(n_features)
                phi[i] += w * (expect(0, set(s) | {i}) - expect(0, set(s)))
    return phi


def test_tree_shap_equals_brute_force_on_a_small_tree():
    # A made-up tree over 3 features, with a repeated feature on one path
    # and a categorical split.
    tree = {
        "left": np.array([1, 3, 5, -1, -1, -1, -1]),
        "right": np.array([2, 4, 6, -1, -1, -1, -1]),
        "feature": np.array([0, 1, 0, -1, -1, -1, -1]),
        "threshold": np.array([0.5, 0.0, 2.0, 0, 0, 0, 0]),
        "categories": [None, frozenset({1.0}), None, None, None, None, None],
        "value": np.array([0.0, 0.0, 0.0, 1.0, -2.0, 3.0, 0.5]),
        "cover": np.array([100.0, 40.0, 60.0, 10.0, 30.0, 25.0, 35.0]),
    }
    rows = np.array([[0.2, 1.0, 7.0], [0.2, 0.0, 1.0], [1.5, 1.0, 0.0], [3.0, 0.0, 5.0]])
    batch = np.zeros_like(rows)
    explain.tree_shap_batch(tree, rows, batch, 1.0)
    for i, x in enumerate(rows):
        assert np.allclose(batch[i], _brute_force_shapley(tree, x, 3), atol=1e-12)


def test_tree_shap_of_deep_trees():
    draw = np.random.default_rng(8)
    for depth, features in ((7, 7), (10, 6)):
        size = 2 ** (depth + 1) - 1
        inner = np.arange(size) < 2**depth - 1
        cover = np.zeros(size)
        cover[0] = 1e6
        for i in np.flatnonzero(inner):
            cover[2 * i + 1] = cover[i] * draw.uniform(0.1, 0.9)
            cover[2 * i + 2] = cover[i] - cover[2 * i + 1]
        tree = {
            "left": np.where(inner, 2 * np.arange(size) + 1, -1), "right": np.where(inner, 2 * np.arange(size) + 2, -1),
            "feature": np.where(inner, draw.integers(0, features, size), -1), "threshold": draw.uniform(size=size),
            "categories": [None] * size, "value": draw.normal(size=size), "cover": cover,
        }
        rows = draw.uniform(size=(2, features))
        found = np.zeros_like(rows)
        explain.tree_shap_batch(tree, rows, found, 1.0)
        for x, row in zip(rows, found):
            assert np.allclose(row, _brute_force_shapley(tree, x, features), atol=1e-12)


def test_a_customer_leaves_the_explaining_task_as_one_row():
    tree = {
        "left": np.array([1, -1, -1]), "right": np.array([2, -1, -1]), "feature": np.array([1, -1, -1]), "threshold": np.array([0.5, 0, 0]),
        "categories": [None] * 3, "value": np.array([0, 1.0, 3.0]), "cover": np.array([4.0, 2, 2]),
    }
    customers = pd.DataFrame({"customer_id": ["a", "b"], "x": [[7.0, 0.0, 1.0], [7.0, 1.0, 1.0]]})
    (rows,) = explain.explain_rows([tree], [0.5])([customers])
    assert list(rows["customer_id"]) == ["a", "b"]
    assert [list(x) for x in rows["feature_values"]] == list(customers["x"])
    assert [list(x) for x in rows["contributions"]] == [[0.0, -1.0, 0.0], [0.0, 1.0, 0.0]]
    assert list(rows["base_value"]) == [2.0, 2.0]


def test_rows_that_follow_a_path_alike_are_explained_once(monkeypatch):
    tree = {
        "left": np.array([1, -1, 3, -1, -1]), "right": np.array([2, -1, 4, -1, -1]), "feature": np.array([0, -1, 1, -1, -1]),
        "threshold": np.array([0.5, 0, 0.5, 0, 0]), "categories": [None] * 5, "value": np.array([0, 1.0, 0, 2.0, 5.0]), "cover": np.array([8.0, 4, 4, 2, 2]),
    }
    X = np.random.default_rng(1).random((1000, 2))
    computed, values = [], explain.path_values
    monkeypatch.setattr(explain, "path_values", lambda shares, follows: computed.append(len(follows)) or values(shares, follows))
    phi = np.zeros_like(X)
    explain.tree_shap_batch(tree, X, phi, 1.0)
    assert sorted(computed) == [2, 4, 4]
    out = np.where(X[:, 0] <= 0.5, 1.0, np.where(X[:, 1] <= 0.5, 2.0, 5.0))
    assert np.allclose(phi.sum(axis=1) + explain.expected_value(tree), out)


def test_calibration_fits_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    from churnwatch.operators import calibration

    log = spark.range(400).selectExpr("cast(id as string) as request_id", "'m' as model_id", "id / 400D as churn_probability", "cast(hash(id) % 400 + 400 < id * 2 as double) as churn_label")
    inputs = []
    fit = calibration.IsotonicRegression.fit
    monkeypatch.setattr(calibration.IsotonicRegression, "fit", lambda self, df: inputs.append(df.rdd.getNumPartitions()) or fit(self, df))
    whole = calibration.calibrate(log, calibration.fit_calibration(log)).orderBy("churn_probability").toPandas()
    monkeypatch.setattr(calibration, "SCORES_PER_TASK", 50)
    parts = calibration.calibrate(log, calibration.fit_calibration(log)).orderBy("churn_probability").toPandas()
    assert inputs == [1, 8]
    assert np.allclose(whole["calibrated_probability"], parts["calibrated_probability"])


def test_written_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    from churnwatch.sources import csv_ingest

    monkeypatch.setattr(csv_ingest, "ROWS_PER_FILE", 10)
    csv_ingest.write_csv(spark.range(35).coalesce(1), str(tmp_path / "made.csv"))
    assert len(list((tmp_path / "made.csv").glob("part-*.csv"))) == 4
    assert csv_ingest.ingest_csv(spark, str(tmp_path), ["made"], str(tmp_path / "out")).first()["row_count"] == 35
