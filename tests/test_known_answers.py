"""Small inputs whose answers follow from the metric definitions."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from frames import log_frame, one_column, ts
from pyspark.sql import functions as F

from churnwatch.functions import count_flags, hashed_uniform, price_ratio
from churnwatch.functions.stats import chi2_sf
from churnwatch.operators import drift, evaluate, features, preprocess


def test_count_flags_counts_exact_yes_only(spark):
    df = spark.createDataFrame([("Yes", "No", "No internet service", None, "Yes", "No")], "a string, b string, c string, d string, e string, f string")
    assert df.select(count_flags(list("abcdef")).alias("n")).first()["n"] == 2


def test_price_ratio_guards_tenure(spark):
    df = spark.createDataFrame([(10.0, 4), (10.0, 0), (10.0, None), (None, 3)], "m double, t bigint")
    got = [r["r"] for r in df.select(price_ratio("m", "t").alias("r")).collect()]
    assert got == [2.5, 0.0, 0.0, None]


def test_hashed_uniform_known_value(spark):
    df = spark.createDataFrame([("7",)], "k string")
    got = df.select(hashed_uniform(42, "split", "k").alias("u")).first()["u"]
    assert got == pytest.approx(0.9192721999716014, abs=1e-15)


def test_ticket_activity_and_features(spark):
    when = datetime(2025, 3, 1, tzinfo=timezone.utc)
    tickets = spark.createDataFrame(
        [
            ("T1", "A", when, "billing", "high", "resolved", 10.0),
            ("T2", "A", when, "technical", "low", "resolved", None),
            ("T3", "A", when, "Billing ", "critical", "resolved", 20.0),
            ("T3", "A", when, "Billing ", "critical", "resolved", 20.0),
            ("T4", "B", when, "cancellation", "medium", "open", None),
            ("T5", None, when, "billing", "high", "open", None),
            ("T6", "Z", when, "billing", "high", "open", None),
        ],
        "ticket_id string, customer_id string, created_date timestamp, category string, priority string, "
        "status string, resolution_time_hours double",
    ).withColumn("description", F.lit("made up for the test"))
    customers = spark.createDataFrame(
        [(c, 5, "Month-to-month", 50.0, 250.0, "Mailed check", "DSL", "Yes", "No", "No", "No", 0, "Yes", "No", None, "No", "No", "No", "No")
         for c in ("A", "B", "C", "C")],
        "customer_id string, tenure_months bigint, contract_type string, monthly_charges double, total_charges double, "
        "payment_method string, internet_service string, phone_service string, paperless_billing string, partner string, "
        "dependents string, senior_citizen bigint, streaming_tv string, streaming_movies string, online_security string, "
        "online_backup string, device_protection string, tech_support string, churn string",
    )
    rows = {r["customer_id"]: r for r in features.customer_features(customers, tickets).collect()}
    assert set(rows) == {"A", "B", "C"}
    assert (rows["A"]["total_tickets"], rows["B"]["total_tickets"], rows["C"]["total_tickets"]) == (3, 1, 0)
    assert rows["A"]["billing_tickets"] == 1  # "Billing " differs in case and spaces
    assert rows["A"]["high_priority_tickets"] == 2
    assert (rows["A"]["avg_resolution_hours"], rows["B"]["avg_resolution_hours"], rows["C"]["avg_resolution_hours"]) == (15.0, 0.0, 0.0)
    assert rows["A"]["num_optional_services"] == 1


def test_standardizer_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    s = preprocess.fit_standardizer(df, ["x"])[0]
    assert s["mean"] == pytest.approx(2.0)
    assert s["scale"] == pytest.approx(0.816497, abs=1e-6)
    const = preprocess.fit_standardizer(spark.createDataFrame([(4.0,), (4.0,)], "x double"), ["x"])[0]
    assert const["scale"] == 1.0


def test_one_hot_unseen_is_all_zeros(spark):
    from churnwatch.schema import NUMERIC_INPUTS, TEXT_INPUTS

    cols = ", ".join([f"{c} double" for c in NUMERIC_INPUTS] + [f"{c} string" for c in TEXT_INPUTS])
    base = [0.0] * len(NUMERIC_INPUTS)
    train = spark.createDataFrame([tuple(base + [v] + ["x"] * 6) for v in ("b", "a", "b")], cols)
    encoder, _ = preprocess.fit_encoder(train)
    test = spark.createDataFrame([tuple(base + [v] + ["x"] * 6) for v in ("a", "b", "z", None)], cols)
    from pyspark.ml.functions import vector_to_array

    got = [r["v"][12:14] for r in encoder.transform(test).select(vector_to_array("features").alias("v")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    layout = preprocess.slot_names(encoder)
    assert layout[12][0] == "contract_type=a" and layout[13][0] == "contract_type=b"


@pytest.fixture
def scored(spark):
    labels = [1, 1, 1, 0, 0, 0]
    scores = [0.9, 0.6, 0.4, 0.6, 0.3, 0.1]
    rows = [("m", y == 1, s > 0.5, s) for y, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "model_id string, actual boolean, predicted boolean, score double")


def test_binary_metrics_auc_log_loss(scored):
    m = evaluate.binary_metrics(scored).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 1, 1, 2)
    for k in ("precision", "recall", "f1"):
        assert m[k] == pytest.approx(2 / 3)
    assert evaluate.roc_auc(scored).first()["auc"] == pytest.approx(0.833333, abs=1e-6)
    metrics = {r["metric"]: r["value"] for r in evaluate.evaluate(scored).collect()}
    assert metrics["log_loss"] == pytest.approx(0.485134, abs=1e-6)
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in evaluate.confusion_matrix(scored).collect()}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 2}


def test_curves_end_at_full_coverage(scored):
    roc = sorted(evaluate.roc_curve(scored).collect(), key=lambda r: r["threshold"])
    assert (roc[0]["tpr"], roc[0]["fpr"]) == (1.0, 1.0)
    lift = sorted(evaluate.lift_curve(scored).collect(), key=lambda r: r["threshold"])
    assert (lift[0]["coverage"], lift[0]["lift"]) == (1.0, 1.0)
    pr = sorted(evaluate.pr_curve(scored).collect(), key=lambda r: -r["threshold"])
    recalls = [r["recall"] for r in pr]
    assert recalls == sorted(recalls)


def test_auc_is_null_with_one_class(spark):
    one = spark.createDataFrame([("m", True, True, 0.7), ("m", True, False, 0.2)], "model_id string, actual boolean, predicted boolean, score double")
    assert evaluate.roc_auc(one).first()["auc"] is None


def _drift_frames(spark, base_values, window_values, column):
    def row(v, i, day=None):
        r = {"customer_id": f"c{i}", "model_id": "m", "churn_label": 0.0, "prediction": 0.0, "churn_probability": 0.5}
        r[column] = v
        if day is not None:
            r.update({"request_id": f"r{i}", "inference_timestamp": ts(day)})
        else:
            r["inference_timestamp"] = datetime(2025, 6, 1, tzinfo=timezone.utc)
        return r

    base = log_frame(spark, [row(v, i) for i, v in enumerate(base_values)], baseline=True)
    log = log_frame(spark, [row(v, i, 20) for i, v in enumerate(window_values)])
    return log, base


def test_ks_and_wasserstein_known_answer(spark):
    log, base = _drift_frames(spark, [1.0, 2.0, 3.0, 4.0], [3.0, 4.0, 5.0, 6.0], "monthly_charges")
    ks = one_column(drift.drift_ks(log, base), "monthly_charges")[0]
    assert ks["ks_test"]["statistic"] == pytest.approx(0.5)
    assert ks["ks_test"]["pvalue"] == pytest.approx(0.699374, abs=1e-6)
    w = one_column(drift.drift_wasserstein(log, base), "monthly_charges")[0]
    assert w["wasserstein_distance"] == pytest.approx(2.0)


def test_categorical_drift_known_answer(spark):
    log, base = _drift_frames(spark, ["a"] * 50 + ["b"] * 50, ["a"] * 70 + ["b"] * 30, "contract_type")
    chi = one_column(drift.drift_chi_squared(log, base), "contract_type")[0]
    assert chi["chi_squared_test"]["statistic"] == pytest.approx(8.333333, abs=1e-6)
    assert chi["chi_squared_test"]["pvalue"] == pytest.approx(0.003892, abs=1e-6)
    assert one_column(drift.drift_psi(log, base), "contract_type")[0]["population_stability_index"] == pytest.approx(0.169460, abs=1e-6)
    assert one_column(drift.drift_js(log, base), "contract_type")[0]["js_distance"] == pytest.approx(0.174084, abs=1e-6)
    tv = one_column(drift.drift_tv(log, base), "contract_type")[0]
    assert (tv["tv_distance"], tv["max_bin_gap"]) == (pytest.approx(0.2), pytest.approx(0.2))


def test_category_seen_on_one_side_and_constant_column(spark):
    log, base = _drift_frames(spark, ["a"] * 10, ["a"] * 5 + ["new"] * 5, "payment_method")
    chi = one_column(drift.drift_chi_squared(log, base), "payment_method")[0]
    assert chi["chi_squared_test"]["statistic"] > 0
    same = one_column(drift.drift_chi_squared(log, base), "prediction")[0]
    assert same["chi_squared_test"]["statistic"] == 0.0 and same["chi_squared_test"]["pvalue"] == 1.0


def test_no_drift_against_itself(spark):
    values = list(range(1, 41))
    log, base = _drift_frames(spark, values, values, "tenure_months")
    ks = one_column(drift.drift_ks(log, base), "tenure_months")[0]
    assert ks["ks_test"]["statistic"] == 0.0
    assert one_column(drift.drift_wasserstein(log, base), "tenure_months")[0]["wasserstein_distance"] == 0.0
    assert one_column(drift.drift_psi(log, base), "tenure_months")[0]["population_stability_index"] == pytest.approx(0.0)


def test_empty_side_gives_null_metrics(spark):
    log, base = _drift_frames(spark, [1.0, 2.0], [3.0, 4.0], "monthly_charges")
    ks = one_column(drift.drift_ks(log, base), "total_charges")[0]
    assert (ks["n"], ks["m"], ks["ks_test"]["statistic"]) == (0, 0, None)


def test_drift_grades(spark):
    df = spark.createDataFrame([(0.21, 1.0), (0.2, 1.0), (0.1, 0.04), (0.1, 0.05), (None, None)], "psi double, p double")
    got = [r["g"] for r in df.select(drift.grade(F.col("psi"), F.col("p")).alias("g")).collect()]
    assert got == ["MAJOR DRIFT", "MODERATE DRIFT", "SIGNIFICANT", "STABLE", "STABLE"]


def test_chi2_tail_matches_closed_forms():
    assert chi2_sf(8.333333, 1) == pytest.approx(math.erfc(math.sqrt(8.333333 / 2)), rel=1e-9)
    assert chi2_sf(5.0, 2) == pytest.approx(math.exp(-2.5), rel=1e-12)
    assert chi2_sf(0.0, 3) == 1.0


def test_window_edge_rows_belong_to_their_start_day(spark):
    from churnwatch.operators import monitor

    rows = [
        {"request_id": "a", "customer_id": "c", "model_id": "m", "prediction": 1.0, "churn_probability": 0.9,
         "inference_timestamp": datetime(2025, 9, 20, 0, 0, tzinfo=timezone.utc)},
        {"request_id": "b", "customer_id": "c", "model_id": "m", "prediction": 0.0, "churn_probability": 0.1,
         "inference_timestamp": datetime(2025, 9, 1, 0, 0, tzinfo=timezone.utc)},
        {"request_id": "c", "customer_id": "c", "model_id": "m", "prediction": 0.0, "churn_probability": 0.1,
         "inference_timestamp": datetime(2025, 8, 31, 23, 59, tzinfo=timezone.utc)},
    ]
    windows = monitor.lookback_windows(log_frame(spark, rows)).collect()
    starts = sorted(r["window"]["start"].replace(tzinfo=None) for r in windows)
    assert starts == [datetime(2025, 9, 1), datetime(2025, 9, 20)]


def test_alerts_from_stored_drift_table_equal_direct_alerts(spark, small):
    from compare import spark_rows

    from churnwatch.plans.common import tables

    log, base = tables(spark, small, "inference_log", "scoring_baseline")
    direct = sorted(spark_rows(drift.drift_alerts(log, base)), key=str)
    stored = sorted(spark_rows(drift.alerts_from_table(drift.drift_table(log, base))), key=str)
    assert len(direct) == len(stored)
    for a, b in zip(direct, stored):
        assert a[:3] == b[:3] and a[5] == b[5]
        assert a[3] == pytest.approx(b[3], rel=1e-12, abs=1e-15)


def test_price_ratio_sql_function_matches_expression(spark):
    from churnwatch.functions import register_sql_functions

    register_sql_functions(spark)
    df = spark.createDataFrame([(10.0, 4), (10.0, 0), (10.0, None), (None, 3), (7.5, -2)], "m double, t bigint")
    df.createOrReplaceTempView("price_cases")
    via_sql = [r[0] for r in spark.sql("SELECT avg_price_increase(m, t) FROM price_cases").collect()]
    via_expr = [r[0] for r in df.select(price_ratio("m", "t")).collect()]
    assert via_sql == via_expr == [2.5, 0.0, 0.0, None, 0.0]
