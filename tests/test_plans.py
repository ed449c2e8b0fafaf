"""Physical plans: native feature queries, filters and column pruning at the scan."""

from __future__ import annotations

import contextlib
import io

from churnwatch.plans import exploration, monitoring


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_feature_queries_run_no_python(spark, small):
    for job in (exploration.build_feature_table, exploration.assemble_training_set, exploration.feature_summary_by_churn):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feature_plan_aggregates_tickets_before_the_join(spark, small):
    plan = _plan(exploration.feature_summary_by_churn(spark, small))
    assert "partial_count" in plan
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("description" in line for line in schemas)


def test_lookback_filter_and_pruning_reach_the_scan(spark, small):
    plan = _plan(monitoring.lookback_windows(spark, small))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("inference_timestamp" in line for line in scan)
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("monthly_charges" not in line for line in schema)
