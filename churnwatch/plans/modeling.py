"""Jobs that fit, store, use and compare churn models.

The training input table is written once per run and read back, so every fit
and trial scans a small stored table instead of re-running the feature joins.
Jobs that need the champion model load it from the registry by alias, and
train and promote one first when none exists yet.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions import encode_label, round_half_up
from churnwatch.operators import calibration, datasets, evaluate, history, models, preprocess, ticket_text
from churnwatch.operators.features import customer_features
from churnwatch.operators.models import MODEL_NAME, Registry
from churnwatch.operators.monitor import AS_OF, union_windows, window_manifest
from churnwatch.operators.requests import parse_requests, record_checks, record_inputs, request_status, validate
from churnwatch.operators.running import cumulative
from churnwatch.plans.common import log, tables, write_and_read
from churnwatch.plans.monitoring import drift_alerts
from churnwatch.schema import MODEL_INPUTS

BASELINE_TS = datetime(2025, 6, 1, tzinfo=timezone.utc)
RETRAIN_CUTOFF = datetime(2025, 9, 1, tzinfo=timezone.utc)


def training_frames(spark: SparkSession, data_dir: str):
    """Store the training input table and return its (train, val) rows with a numeric label."""
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    stored = write_and_read(spark, data_dir, "training_set", datasets.training_set(labels, customers, tickets))
    labelled = models.with_label(stored)
    return labelled.filter(F.col("split") == "train"), labelled.filter(F.col("split") == "val")


def test_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    return datasets.labelled_inputs(labels, customers, tickets, "test")


def stored_scores(spark: SparkSession, data_dir: str, model, rows: DataFrame, split: str) -> DataFrame:
    """Score one split's rows once; every metric then reads the stored scores."""
    return write_and_read(spark, data_dir, f"{split}_scores", models.score(model, rows, ["customer_id", "label"]))


def _fit_and_register(spark: SparkSession, data_dir: str):
    """Fit, save and promote the default model; returns it, its entry, the validation rows and their stored scores."""
    train, val = training_frames(spark, data_dir)
    model = models.train_classifier(train)
    registry = Registry(spark, data_dir)
    scores = stored_scores(spark, data_dir, model, val, "val")
    val_metrics = models.evaluate_scores(scores)
    entry = registry.register(model, MODEL_NAME, metrics={"val": val_metrics}, params=models.DEFAULT_GBT)
    registry.set_alias(models.DEFAULT, entry["version"])
    registry.set_alias(models.CHAMPION, entry["version"])
    return model, entry, val, scores


def champion(spark: SparkSession, data_dir: str, version: int | None = None):
    """The promoted model (or a given version) and its registry entry; trains one when none exists."""
    model, entry = Registry(spark, data_dir).load(MODEL_NAME, version=version)
    if model is None:
        model, entry, *_ = _fit_and_register(spark, data_dir)
    return model, entry


def default_model(spark: SparkSession, data_dir: str):
    """The boosted trees that ``train_churn_classifier`` saved last, and their entry; trains them when none exist."""
    model, entry = Registry(spark, data_dir).load(MODEL_NAME, alias=models.DEFAULT)
    if model is None:
        model, entry, *_ = _fit_and_register(spark, data_dir)
    return model, entry


def model_label(entry) -> str:
    return f"{entry['name']} version {entry['version']}"


def train_churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split, save with the input schema, reload-check, report val and test quality."""
    model, entry, val, scores = _fit_and_register(spark, data_dir)
    reloaded, _ = Registry(spark, data_dir).load(MODEL_NAME, version=entry["version"])
    again = models.score(reloaded, val, ["customer_id"]).select("customer_id", F.col("churn_probability").alias("reloaded"))
    worst = scores.join(again, "customer_id").agg(F.max(F.abs(F.col("churn_probability") - F.col("reloaded")))).first()[0]
    if worst is not None and worst > 1e-12:
        raise RuntimeError(f"reloaded model scores differ by {worst}")
    test_scores = stored_scores(spark, data_dir, model, test_frame(spark, data_dir), "test")
    metrics = {"val": json.loads(entry["metrics"])["val"], "test": models.evaluate_scores(test_scores)}
    rows = [(split, m["rows"], m["auc"], m["f1"], m["log_loss"]) for split, m in metrics.items()]
    return spark.createDataFrame(rows, "split string, rows bigint, auc double, f1 double, log_loss double")


def tune_churn_classifier(spark: SparkSession, data_dir: str, n_trials: int = 10) -> DataFrame:
    """Ten seeded boosted-tree trials scored on validation; the best settings are refitted and saved."""
    train, val = training_frames(spark, data_dir)
    rows, best, refit = models.tune(train, val, n_trials)
    trials = spark.createDataFrame(
        rows, "trial int, params map<string,double>, val_f1 double, val_auc double, rank int, is_best boolean"
    )
    stored = write_and_read(spark, data_dir, "tuning_trials", trials)
    registry = Registry(spark, data_dir)
    entry = registry.register(refit, MODEL_NAME, params=best)
    registry.set_alias("tuned", entry["version"])
    return stored


def auto_select_classifier(spark: SparkSession, data_dir: str, max_trials: int = 8, timeout_s: float = 600.0) -> DataFrame:
    """Search four classifier families within the budget; save the best by validation F1."""
    from pyspark.ml import PipelineModel

    train, val = training_frames(spark, data_dir)
    rows, best_model, encoder = models.auto_classify(train, val, max_trials, timeout_s)
    registry = Registry(spark, data_dir)
    entry = registry.register(PipelineModel(stages=list(encoder.stages) + [best_model]), MODEL_NAME)
    registry.set_alias("automatic", entry["version"])
    return spark.createDataFrame(rows, "trial int, family string, val_f1 double, val_auc double, is_best boolean")


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic baseline on complete train rows."""
    train, _ = training_frames(spark, data_dir)
    complete = train.dropna(subset=MODEL_INPUTS)
    coefs, intercept = models.fit_logistic(complete)
    return spark.createDataFrame([("intercept", float(intercept))] + coefs, "feature_name string, coefficient double")


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = training_frames(spark, data_dir)
    return preprocess.standardizer_table(spark, preprocess.fit_standardizer(train))


def one_hot_encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = training_frames(spark, data_dir)
    encoder, _ = preprocess.fit_encoder(train)
    return preprocess.vocabulary_table(spark, encoder)


def feature_matrix_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = training_frames(spark, data_dir)
    encoder, _ = preprocess.fit_encoder(train)
    return preprocess.layout_table(spark, encoder)


def batch_score_test_split(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score the test split with the champion (or ``version``); store the predictions table."""
    model, _ = champion(spark, data_dir, version)
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    inputs = datasets.scoring_inputs(labels, customers, tickets, "test")
    scored = models.score(model, inputs, ["customer_id", *MODEL_INPUTS])
    return write_and_read(spark, data_dir, "predictions", scored)


def _scored_with_truth(model, inputs: DataFrame, labels: DataFrame, ts: datetime, model_id: str) -> DataFrame:
    truth = labels.dropDuplicates(["customer_id"]).select("customer_id", encode_label("churn").alias("churn_label"))
    scored = models.score(model, inputs, ["customer_id", *MODEL_INPUTS])
    return scored.join(truth, "customer_id", "left").select(
        "customer_id",
        *MODEL_INPUTS,
        "prediction",
        "churn_probability",
        F.coalesce("churn_label", F.lit(0.0)).alias("churn_label"),
        F.lit(ts).cast("timestamp").alias("inference_timestamp"),
        F.lit(model_id).alias("model_id"),
    )


def build_monitor_baseline(
    spark: SparkSession, data_dir: str, baseline_ts: datetime = BASELINE_TS, model_id: str = "churn_model version 1"
) -> DataFrame:
    """Score the train split with the champion, attach truth, stamp it; store it and its summary."""
    model, _ = champion(spark, data_dir)
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    inputs = datasets.scoring_inputs(labels, customers, tickets, "train")
    baseline = _scored_with_truth(model, inputs, labels, baseline_ts, model_id)
    stored = write_and_read(spark, data_dir, "monitor_baseline", baseline)
    from churnwatch.operators.monitor import baseline_summary

    write_and_read(spark, data_dir, "monitor_baseline_summary", baseline_summary(stored))
    return stored


def score_monitor_windows(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, model_id: str | None = None) -> DataFrame:
    """Score the test split as it is and perturbed, as two dated windows; store them as the log."""
    model, entry = champion(spark, data_dir)
    model_id = model_id or model_label(entry)
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    inputs = datasets.scoring_inputs(labels, customers, tickets, "test")
    plain = _scored_with_truth(model, inputs, labels, as_of - timedelta(days=14), model_id)
    drifted = _scored_with_truth(model, datasets.perturb_features(inputs), labels, as_of - timedelta(days=2), model_id)
    windows = union_windows([plain, drifted])
    last = ["inference_timestamp", "model_id", "churn_label"]
    windows = windows.select(*[c for c in windows.columns if c not in last], *last)
    stored = write_and_read(spark, data_dir, "monitor_inference_log", windows)
    report = window_manifest(stored.withColumn("request_id", F.concat_ws("@", "customer_id", F.col("inference_timestamp").cast("string"))))
    for r in report.collect():
        log.info("window %s %s: %d rows, %.1f%% predicted churn, %d labelled", r["model_id"], r["window_date"], r["rows"], r["pct_predicted_churn"], r["labeled_rows"])
    return stored


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "scoring_requests")
    return validate(requests)


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every stored request: status, first error, predictions in record order."""
    model, _ = champion(spark, data_dir)
    (requests,) = tables(spark, data_dir, "scoring_requests")
    parsed = parse_requests(requests)
    status = request_status(parsed)
    valid = status.filter(F.col("error").isNull()).select("request_id")
    records = (
        record_checks(parsed, ["request_id"])
        .join(valid, "request_id", "left_semi")
        .select("request_id", "record_index", *record_inputs(F.col("rec")))
    )
    scored = models.score(model, records, ["request_id", "record_index"])
    answers = scored.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("record_index", "prediction"))).alias("_p")
    )
    out = status.join(answers, "request_id", "left")
    ok = F.col("error").isNull()
    return out.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        "error",
        F.when(ok, F.transform("_p", lambda s: s["prediction"])).alias("predictions"),
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive with the champion; returns the scored-record log."""
    from churnwatch.streaming.jobs import stream_request_scoring

    model, entry = champion(spark, data_dir)
    return stream_request_scoring(spark, data_dir, model, model_label(entry))


def explain_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test customer and encoded slot: value, contribution to the log-odds, base value."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import GBTClassificationModel

    from churnwatch.operators.explain import explain

    model, entry = champion(spark, data_dir)
    if not isinstance(model.stages[-1], GBTClassificationModel):  # only boosted trees can be explained
        model, entry = default_model(spark, data_dir)
    customers, tickets, labels = tables(spark, data_dir, "customers", "service_tickets", "churn_labels")
    inputs = datasets.scoring_inputs(labels, customers, tickets, "test")
    names = [n for n, _, _ in preprocess.slot_names(PipelineModel(stages=model.stages[:-1]))]
    return explain(spark, model, entry["path"], inputs, names)


def contribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded slots ranked by mean absolute contribution on the test split."""
    from churnwatch.operators.explain import importance

    return importance(explain_churn_model(spark, data_dir))


def _quality(rows: DataFrame, group: str) -> dict:
    """rows, f1, log_loss and auc of each candidate's scored, labelled rows."""
    metrics = evaluate.binary_metrics(rows, [group]).join(evaluate.roc_auc(rows, [group]).select(group, "auc"), group, "left")
    return {r[group]: {"rows": r["tp"] + r["fp"] + r["fn"] + r["tn"], **r.asDict()} for r in metrics.collect()}


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the default, tuned and automatically selected models on the test split; make the best the champion.

    A model that isn't saved yet is trained first. The highest F1 wins, then
    the higher AUC, then the model's name.
    """
    registry = Registry(spark, data_dir)
    trainers = {"automatic": auto_select_classifier, models.DEFAULT: train_churn_classifier, "tuned": tune_churn_classifier}
    inputs = write_and_read(spark, data_dir, "model_test_set", test_frame(spark, data_dir))
    entries, scored = {}, None
    for name, train in trainers.items():
        if registry.resolve(MODEL_NAME, alias=name) is None:
            train(spark, data_dir)
        model, entries[name] = registry.load(MODEL_NAME, alias=name)
        rows = models.score(model, inputs, ["label"]).select(
            F.lit(name).alias("model"),
            (F.col("label") == 1.0).alias("actual"),
            (F.col("prediction") == 1.0).alias("predicted"),
            F.col("churn_probability").alias("score"),
        )
        scored = rows if scored is None else scored.unionByName(rows)
    nothing = {"rows": 0, "f1": 0.0, "auc": None}
    found = _quality(scored, "model")
    quality = {name: found.get(name, nothing) for name in entries}
    best = min(quality, key=lambda n: (-quality[n]["f1"], -(quality[n]["auc"] or 0.0), n))
    registry.set_alias(models.CHAMPION, entries[best]["version"])
    table = [(n, entries[n]["version"], q["rows"], q["f1"], q["auc"], n == best) for n, q in quality.items()]
    out = spark.createDataFrame(table, "model string, version int, rows bigint, f1 double, auc double, promoted boolean")
    return out.withColumns({c: round_half_up(c, 4) for c in ("f1", "auc")})


def retrain_on_drift(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, cutoff: datetime = RETRAIN_CUTOFF) -> DataFrame:
    """When drift alerts fire, fit a model on logged outcomes before ``cutoff`` and judge it on later ones.

    The new model is saved, and becomes the champion only if its F1 beats that
    of the logged predictions. Without alerts, or without labelled rows on both
    sides of the cutoff, nothing is trained and no rows return.
    """
    schema = "candidate string, train_rows bigint, rows bigint, f1 double, auc double, log_loss double, chosen boolean"
    if drift_alerts(spark, data_dir, as_of).isEmpty():
        return spark.createDataFrame([], schema)
    (raw,) = tables(spark, data_dir, "inference_log")
    known = raw.where(F.col("churn_label").isNotNull() & (F.col("inference_timestamp") <= F.lit(as_of))).dropDuplicates(["request_id"])
    rows = known.select(
        *MODEL_INPUTS,
        F.col("churn_label").alias("label"),
        F.col("prediction").alias("served_prediction"),
        F.col("churn_probability").alias("served_probability"),
        (F.col("inference_timestamp") < F.lit(cutoff)).alias("trains"),
    )
    rows = write_and_read(spark, data_dir, "retraining_set", rows)
    train, judge = rows.where("trains"), rows.where("NOT trains")
    train_rows = train.count()
    if not train_rows or judge.isEmpty():
        return spark.createDataFrame([], schema)
    model = models.train_classifier(train)
    scored = models.score(model, judge, ["label", "served_prediction", "served_probability"])

    def candidate(name, prediction, probability):
        return F.struct(F.lit(name).alias("candidate"), (F.col(prediction) == 1.0).alias("predicted"), F.col(probability).alias("score"))

    both = F.array(candidate("served", "served_prediction", "served_probability"), candidate("retrained", "prediction", "churn_probability"))
    quality = _quality(scored.select((F.col("label") == 1.0).alias("actual"), F.explode(both).alias("c")).select("actual", "c.*"), "candidate")
    registry = Registry(spark, data_dir)
    entry = registry.register(model, MODEL_NAME, metrics=quality["retrained"], params=models.DEFAULT_GBT)
    better = quality["retrained"]["f1"] > quality["served"]["f1"]
    if better:
        registry.set_alias(models.CHAMPION, entry["version"])
    table = [
        (name, n, quality[name]["rows"], quality[name]["f1"], quality[name]["auc"], quality[name]["log_loss"], chosen)
        for name, n, chosen in (("served", None, not better), ("retrained", train_rows, better))
    ]
    return spark.createDataFrame(table, schema)


def rank_customers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn score and rank, with up to three inputs that raise the score most."""
    from pyspark.ml import PipelineModel

    from churnwatch.operators.explain import explain_customers

    model, entry = default_model(spark, data_dir)
    customers, tickets = tables(spark, data_dir, "customers", "service_tickets")
    inputs = datasets.add_price_ratio(customer_features(customers, tickets)).select("customer_id", *MODEL_INPUTS)
    inputs = write_and_read(spark, data_dir, "customer_inputs", inputs)

    slots = preprocess.slot_names(PipelineModel(stages=model.stages[:-1]))
    contributions = explain_customers(spark, model, entry["path"], inputs)
    effects = contributions.select("customer_id", *[
        sum((F.col("contributions")[i] for i, (_, source, _) in enumerate(slots) if source == c), F.lit(0.0)).alias(c)
        for c in MODEL_INPUTS
    ])
    ordered = F.array_sort(F.array(*[
        F.struct((-F.col(c)).alias("effect"), F.lit(i).alias("place"), F.lit(c).alias("name")) for i, c in enumerate(MODEL_INPUTS)
    ]))
    reasons = effects.select("customer_id", F.slice(F.filter(ordered, lambda e: e["effect"] < 0), 1, 3)["name"].alias("reasons"))

    scored = models.score(model, inputs, ["customer_id"]).select(
        "customer_id", "churn_probability", (-F.col("churn_probability")).alias("order"), F.lit(1).cast("bigint").alias("one"), F.lit("all").alias("group")
    )
    ranked = cumulative(scored, ["group"], "order", ["one"], tie_col="customer_id")
    table = ranked.join(reasons, "customer_id").select("customer_id", "churn_probability", F.col("cum_one").alias("risk_rank"), "reasons")
    return write_and_read(spark, data_dir, "customers_at_risk", table)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests with known outcomes, with the ticket inputs known at scoring time; stored."""
    requests, tickets = tables(spark, data_dir, "inference_log", "service_tickets")
    return write_and_read(spark, data_dir, "point_in_time_training_set", history.point_in_time_inputs(requests, tickets))


def calibrate_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged request's score as a risk that matches the churn seen so far; the fitted functions are saved."""
    (scored,) = tables(spark, data_dir, "inference_log")
    functions = calibration.fit_calibration(scored)
    registry = Registry(spark, data_dir)
    for model_id, function in functions.items():
        registry.register(function, f"calibration of {model_id}")
    rows = scored.select("request_id", "model_id", "churn_probability").dropDuplicates(["request_id"])
    return write_and_read(spark, data_dir, "calibrated_scores", calibration.calibrate(rows, functions))


def repair_ticket_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing and misspelt ticket categories from the ticket text; stores the repaired tickets and the classifier."""
    (tickets,) = tables(spark, data_dir, "service_tickets")
    repaired, classifier = ticket_text.repair_categories(tickets)
    Registry(spark, data_dir).register(classifier, "ticket_categories")
    stored = write_and_read(spark, data_dir, "repaired_tickets", repaired)
    return stored.select("ticket_id", "given_category", "predicted_category", "category")
