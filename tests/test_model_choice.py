"""Choosing, retraining and using saved models, and drift of their scores."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnwatch.functions import utc_day
from churnwatch.operators import drift, models
from churnwatch.operators.models import MODEL_NAME, Registry
from churnwatch.plans import exploration, modeling
from churnwatch.streaming.common import stream_location
from churnwatch.streaming.jobs import stream_score_drift


def test_score_drift_known_answer_and_missing_baseline(spark):
    base = spark.createDataFrame([("a", x) for x in (0.1, 0.2, 0.3, 0.4)], "model_id string, churn_probability double")
    day = [("a", x) for x in (0.3, 0.4, 0.5, 0.6)] + [("new", 0.5)]
    scores = spark.createDataFrame(day, "model_id string, churn_probability double").withColumn("window_date", F.lit("2025-09-01").cast("date"))
    found = {r["model_id"]: r for r in drift.score_drift(scores, base).collect()}
    known = found["a"]
    assert (known["baseline_rows"], known["rows"]) == (4, 4)
    assert [known["wasserstein_distance"], known["ks_statistic"], known["ks_pvalue"]] == pytest.approx([0.2, 0.5, 0.699374], abs=1e-6)
    assert tuple(found["new"])[2:] == (0, 1, None, None, None, None)


def test_streamed_score_drift_counts_late_and_repeated_rows_once(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/inference_log.parquet")
    base = spark.read.parquet(f"{small}/scoring_baseline.parquet")
    base.write.parquet(str(tmp_path / "scoring_baseline.parquet"))
    path = str(tmp_path / "inference_log.parquet")
    newest, oldest = log.where("inference_timestamp >= '2025-09-01'"), log.where("inference_timestamp < '2025-09-03'")
    newest.coalesce(1).write.parquet(path)
    stream_score_drift(spark, str(tmp_path))
    oldest.coalesce(1).write.mode("append").parquet(path)  # two days come again, two months come late
    streamed = stream_score_drift(spark, str(tmp_path))
    once = log.dropDuplicates(["request_id"]).withColumn("window_date", utc_day("inference_timestamp"))
    expected = {tuple(r)[:2]: tuple(r)[2:] for r in drift.score_drift(once, base).collect()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in streamed.collect()}
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-9), key

    stored = spark.read.parquet(stream_location(spark, str(tmp_path), "score_drift")[1])
    files = stored.select("batch_id", "window_date", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("batch_id", "window_date").distinct().count()


def test_the_best_saved_model_becomes_champion(spark, small):
    registry = Registry(spark, small)
    train, _ = modeling.training_frames(spark, small)
    for alias, params in (("tuned", {"maxIter": 3, "maxDepth": 2}), ("automatic", {"maxIter": 2, "maxDepth": 3})):
        registry.set_alias(alias, registry.register(models.train_classifier(train, params), MODEL_NAME)["version"])
    rows = {r["model"]: r for r in modeling.promote_best_model(spark, small).collect()}
    assert sorted(rows) == ["automatic", "default", "tuned"]
    assert len({r["rows"] for r in rows.values()}) == 1
    (promoted,) = [r for r in rows.values() if r["promoted"]]
    assert promoted["f1"] == max(r["f1"] for r in rows.values())
    model, entry = modeling.champion(spark, small)
    assert entry["version"] == promoted["version"]
    again = models.evaluate_scores(models.score(model, modeling.test_frame(spark, small), ["label"]))
    assert [again["f1"], again["auc"]] == pytest.approx([promoted["f1"], promoted["auc"]], abs=5.1e-5)


def test_customers_are_ranked_without_gaps_and_with_reasons(spark, small):
    rows = modeling.rank_customers_at_risk(spark, small).orderBy("risk_rank").collect()
    customers = spark.read.parquet(f"{small}/customers.parquet").select("customer_id").distinct().count()
    assert [r["risk_rank"] for r in rows] == list(range(1, customers + 1))
    assert rows == sorted(rows, key=lambda r: (-r["churn_probability"], r["customer_id"]))
    assert all(len(r["reasons"]) <= 3 for r in rows) and any(r["reasons"] for r in rows)
    model, _ = modeling.default_model(spark, small)
    test = models.score(model, exploration.assemble_scoring_inputs(spark, small), ["customer_id"]).collect()
    ranked = {r["customer_id"]: r["churn_probability"] for r in rows}
    assert all(ranked[r["customer_id"]] == pytest.approx(r["churn_probability"], abs=1e-12) for r in test)


def test_retraining_replaces_the_champion_only_when_better(spark, small):
    _, before = modeling.champion(spark, small)
    rows = {r["candidate"]: r for r in modeling.retrain_on_drift(spark, small).collect()}
    assert sorted(rows) == ["retrained", "served"]
    served, retrained = rows["served"], rows["retrained"]
    assert served["rows"] == retrained["rows"] and served["train_rows"] is None and retrained["train_rows"] > 0
    assert retrained["chosen"] == (retrained["f1"] > served["f1"]) != served["chosen"]
    _, after = modeling.champion(spark, small)
    assert (after["version"] != before["version"]) == retrained["chosen"]


def test_nothing_is_retrained_without_alerts(spark, small):
    before_the_log = datetime(2024, 1, 1, tzinfo=timezone.utc)
    assert modeling.retrain_on_drift(spark, small, as_of=before_the_log).count() == 0


def _trial_rows(rows):
    return [dict(zip(("trial", "family", "f1", "auc", "best"), r)) for r in rows]


def test_a_small_search_tries_every_family_and_keeps_the_best(spark, small):
    train, val = modeling.training_frames(spark, small)
    for seed in (1, 2):  # trials run at the same time, so one good run proves little
        rows, model, encoder = models.auto_classify(train, val, max_trials=4, seed=seed)
        found = _trial_rows(rows)
        assert [r["family"] for r in found] == models.FAMILIES
        (best,) = [r for r in found if r["best"]]
        assert best["f1"] == max(r["f1"] for r in found)
        again = models.evaluate_scores(models.probability_of_churn(model.transform(encoder.transform(val))))
        assert [again["f1"], again["auc"]] == pytest.approx([best["f1"], best["auc"]])


def test_tuning_ranks_its_trials_and_refits_the_best(spark, small, monkeypatch):
    drawn = models._draw_gbt
    monkeypatch.setattr(models, "_draw_gbt", lambda rng: {**drawn(rng), "maxIter": 50.0, "maxDepth": 3.0})
    train, val = modeling.training_frames(spark, small)
    rows, best, model = models.tune(train, val, n_trials=3)
    assert sorted(r[4] for r in rows) == [1, 2, 3]
    (first,) = [r for r in rows if r[5]]
    assert first[4] == 1 and first[1] == best and first[2] == max(r[2] for r in rows)
    assert model.stages[-1].getNumTrees <= 50
    again = models.evaluate_scores(models.score(model, val, ["label"]))
    assert [again["f1"], again["auc"]] == pytest.approx([first[2], first[3]])


def test_a_trial_that_fails_beside_others_is_run_again_alone(spark, small, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    scores, failed = models._val_scores, []

    def fail_first(fitted, rows):
        if not failed:
            failed.append(fitted.uid)
            raise RuntimeError("a task could not be sent")
        return scores(fitted, rows)

    monkeypatch.setattr(models, "_val_scores", fail_first)
    monkeypatch.setattr(models, "_draw_family", lambda family, rng, seed: LogisticRegression(maxIter=2, regParam=0.1))
    train, val = modeling.training_frames(spark, small)
    rows, _, _ = models.auto_classify(train, val, max_trials=4)
    assert failed and [r[0] for r in rows] == [0, 1, 2, 3]
    assert len({r[3] for r in rows}) == 1
