"""Physical plans: no Python in the hot path, no pair enumeration, pushed filters."""

from __future__ import annotations

import inspect

import pytest

from panelcraft import jobs
from panelcraft.plans import cohort, meter
from panelcraft.sources.tables import PanelTables

PURE = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == "panelcraft.jobs" and not name.startswith("_")
        and name not in {"cohort_report", "snapshot_sink", "dated_export", "mapping_audit", "csv_sink",
                         "csv_dialect", "device_activity_ingest"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_plans_have_no_python_and_no_pairs(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_meter_filters_reach_the_scan(spark, sf0001):
    df = meter.filtered_activity(PanelTables(spark, sf0001).device_activity).select("device_key")
    plan = _plan(df)
    assert "PushedFilters" in plan and "activity_type" in plan and "device_type" in plan
    assert "ReadSchema: struct<device_key:bigint,activity_date_key:int,activity_type:string,device_type:string>" in plan


def test_report_side_tables_are_restricted_to_the_cohort(spark, sf0001):
    plan = _plan(cohort.cohort_report(PanelTables(spark, sf0001)))
    assert plan.count("LeftSemi") >= 5


def test_ingest_deals_rows_before_it_drops_repeats(spark, sf0001):
    rows = PanelTables(spark, sf0001).device_activity
    plan = _plan(meter.without_repeats(rows.union(rows)))
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # the plan lists its last step first
    assert meter.without_repeats(rows.union(rows)).count() == rows.distinct().count()
