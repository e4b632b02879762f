"""Physical plans: pushdown, pruning, partial aggregation, no Python in the
core jobs, and no cross or nested-loop joins anywhere."""

import contextlib
import io
import re

import pytest

from comparing import data_dir
from perkline.plans.costs import cost_models, qualified_employees
from perkline.registry import QUERIES
from perkline.sources import tables

SF = "sf0.001"
# Jobs that run streams or write several tables before returning are checked
# by their own tests; their returned frames only read stored output.
WRITERS = {"activity_stream_dedup", "activity_stream_wellness", "daily_activity_stream_totals",
           "roster_change_stream_upsert", "activity_incremental_ingest"}


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cost_plan_pushes_the_window_to_the_scan(spark):
    p = plan(cost_models(spark, data_dir(SF)))
    assert "GreaterThanOrEqual(activity_date,2024-06-15)" in p
    assert "ReadSchema: struct<employee_id:string,activity_date:date>" in p
    assert "EvalPython" not in p


def test_qualified_roster_needs_no_join(spark):
    p = plan(qualified_employees(tables.employees(spark, data_dir(SF))))
    assert "Join" not in p and "Exchange" not in p


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITERS))
def test_no_cross_or_nested_loop_join(spark, tables_dir, name):
    p = plan(QUERIES[name](spark, data_dir(SF)))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


@pytest.mark.parametrize("name", ["monthly_benefit_snapshots", "policy_in_effect_costs", "late_activity_report",
                                  "late_data_restatement", "wellness_eligibility_forecast"])
def test_windowed_queries_filter_dates_at_the_scan(spark, tables_dir, name):
    p = plan(QUERIES[name](spark, data_dir(SF)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(activity_date,20\d\d.*LessThanOrEqual\(activity_date,2025", p)


@pytest.mark.parametrize("name", ["monthly_benefit_snapshots", "late_data_restatement", "top_active_employees",
                                  "wellness_eligibility_forecast", "benefit_costs_for_policy"])
def test_windowed_queries_read_only_their_months_of_the_lake(spark, tables_dir, tmp_path, name):
    import os

    from perkline.plans.storage import write_activity_lake

    for table in ("employees", "benefit_policies"):
        os.symlink(os.path.join(data_dir(SF), f"{table}.parquet"), tmp_path / f"{table}.parquet")
    write_activity_lake(tables.activities(spark, data_dir(SF)), str(tmp_path / "activities.parquet"))
    with_lake = QUERIES[name](spark, str(tmp_path))
    assert sorted(map(repr, with_lake.collect())) == sorted(map(repr, QUERIES[name](spark, data_dir(SF)).collect()))
    if name != "top_active_employees":  # which returns a stored ranking
        assert re.search(r"PartitionFilters: \[isnotnull\(activity_month#\d+\), \(activity_month#\d+ >= 202[34]", plan(with_lake))
