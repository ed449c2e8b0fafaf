"""Survival curves, calibrated scores, repaired ticket categories and serving skew on small known cases."""

from __future__ import annotations

import pytest
from conftest import data_dir
from frames import log_frame, ts

from churnwatch.operators.calibration import calibrate, fit_calibration
from churnwatch.operators.history import point_in_time_inputs
from churnwatch.operators.segments import survival_curves
from churnwatch.operators.ticket_text import repair_categories
from churnwatch.plans import modeling


def test_survival_of_three_customers(spark):
    rows = [("a", "One year", 1, "Yes"), ("b", " one YEAR", 2, "No"), ("c", "One year\t", 3, "Yes"), ("c", "One year\t", 3, "Yes"), ("d", "One year", None, "Yes")]
    got = survival_curves(spark.createDataFrame(rows, "customer_id string, contract_type string, tenure_months bigint, churn string"))
    found = [tuple(r) for r in got.orderBy("tenure_months").collect()]
    assert [r[:4] for r in found] == [("one year", 1, 3, 1), ("one year", 2, 2, 0), ("one year", 3, 1, 1)]
    assert [round(r[4], 6) for r in found] == [0.666667, 0.666667, 0]
    assert [r[5] and round(r[5], 6) for r in found] == [0.272166, 0.272166, None]


def test_calibration_of_known_scores(spark):
    scores = [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0), (0.15, None), (0.9, None), (None, 1.0)]
    rows = [{"request_id": f"r{i}", "model_id": "m", "churn_probability": p, "churn_label": y} for i, (p, y) in enumerate(scores)]
    log = log_frame(spark, rows + rows[:1] + [{"request_id": "x", "model_id": "new", "churn_probability": 0.5}, {"request_id": "y", "churn_probability": 0.5}])
    got = {r["request_id"]: r["calibrated_probability"] for r in calibrate(log.dropDuplicates(["request_id"]), fit_calibration(log)).collect()}
    want = {"r0": 0, "r1": 0.5, "r2": 0.5, "r3": 1, "r4": 0.25, "r5": 1}
    assert {k: got[k] for k in want} == pytest.approx(want)
    assert len(got) == 9 and got["r6"] is got["x"] is got["y"] is None


def test_calibrated_means_match_outcomes(spark):
    folder = data_dir("sf0.01")
    got = modeling.calibrate_churn_scores(spark, folder)
    log = spark.read.parquet(f"{folder}/inference_log.parquet").dropDuplicates(["request_id"])
    assert got.count() == log.count()
    both = got.join(log.select("request_id", "churn_label"), "request_id").where("churn_label IS NOT NULL")
    for r in both.groupBy("model_id").agg({"churn_label": "avg", "calibrated_probability": "avg"}).collect():
        assert r[1] == pytest.approx(r[2])
    order = got.where("calibrated_probability IS NOT NULL").toPandas().sort_values(["model_id", "churn_probability"])
    assert (order.groupby("model_id")["calibrated_probability"].diff().dropna() >= -1e-12).all()


def test_repaired_ticket_categories(spark):
    got = modeling.repair_ticket_categories(spark, data_dir("sf0.01")).cache()
    tickets = spark.read.parquet(f"{data_dir('sf0.01')}/service_tickets.parquet")
    assert got.count() == got.select("ticket_id").distinct().count() == tickets.select("ticket_id").distinct().count()
    assert got.where("category IS NULL OR predicted_category IS NULL").count() == 0
    assert got.where("given_category IS NULL").count() > 0
    known = got.where("given_category IS NOT NULL")
    assert known.where("category = given_category").count() == known.count()
    assert known.where("predicted_category = given_category").count() >= 0.9 * known.count()


def test_categories_without_examples(spark):
    # Made-up tickets.
    rows = [("t1", " Billing ", None), ("t2", "blling", "billing question"), ("t3", None, ""), ("t1", " Billing ", None)]
    tickets = spark.createDataFrame(rows, "ticket_id string, category string, description string")
    got = {r["ticket_id"]: r for r in repair_categories(tickets)[0].collect()}
    assert len(got) == 3 and got["t1"]["category"] == "billing" and got["t1"]["description"] is None
    assert got["t2"]["category"] == "billing" and got["t3"]["category"] is not None
    assert repair_categories(tickets.limit(0))[0].count() == 0


def test_request_without_customer_is_kept(spark):
    log = log_frame(spark, [{"request_id": "r", "inference_timestamp": ts(1), "churn_label": 1.0}])
    tickets = spark.read.parquet(f"{data_dir('odd')}/service_tickets.parquet")
    (row,) = point_in_time_inputs(log, tickets).collect()
    assert row["customer_id"] is None and row["total_tickets"] == 0 and row["avg_resolution_hours"] == 0
