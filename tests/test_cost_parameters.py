"""Run date and policy values of the cost jobs, from Python and the command line."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from perkline.plans.comparisons import benefit_cost_change
from perkline.plans.costs import assertion_failures_job, cost_models, quality_report_job
from perkline.plans.policy_analysis import policy_in_effect_costs
from perkline.policy import DEFAULT_POLICY


def test_rate_and_date_change_the_costs(spark):
    def totals(**pricing):
        return cost_models(spark, data_dir("sf0.001"), **pricing).agg(F.sum("bonus_cost"), F.sum("wellness_cost")).first()

    usual, doubled = totals(), totals(policy=DEFAULT_POLICY.with_(bonus_rate=Decimal("0.1")))
    assert doubled[0] == 2 * usual[0] and doubled[1] == usual[1]
    assert totals(as_of=dt.date(2024, 12, 15))[1] > usual[1]


def test_each_assertion_has_as_many_rows_as_failures(spark):
    strict = DEFAULT_POLICY.with_(max_total_cost=Decimal("1.00"))
    report = {r.check_name: r.failures for r in quality_report_job(spark, data_dir("odd"), strict).collect()}
    rows = {r.check_name: r["count"] for r in assertion_failures_job(spark, data_dir("odd"), strict).groupBy("check_name").count().collect()}
    assert rows == {name: n for name, n in report.items() if n} and rows["total_cost_budget"] == 1


def test_swapped_runs_negate_all_changes(spark):
    runs = (dt.date(2025, 2, 15), DEFAULT_POLICY), (dt.date(2025, 6, 15), DEFAULT_POLICY.with_(min_activities=5))
    there, back = ({r.employee_id: r for r in benefit_cost_change(spark, data_dir("sf0.001"), *order).collect()}
                   for order in (runs, runs[::-1]))
    assert there.keys() == back.keys() and any(r.cost_change for r in there.values())
    assert all(r.cost_change == -back[k].cost_change and r.bonus_change == -back[k].bonus_change for k, r in there.items())


def test_runs_before_the_first_policy_are_kept(spark, tmp_path):
    for name in ("employees", "activities"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    policies = spark.read.parquet(f"{data_dir('sf0.001')}/benefit_policies.parquet").where("policy_id = 1")
    policies.withColumn("effective_from", F.lit(dt.date(2025, 1, 1))).write.parquet(str(tmp_path / "benefit_policies.parquet"))
    rows = {r.run_date: r for r in policy_in_effect_costs(spark, str(tmp_path)).collect()}
    early, late = rows[dt.date(2024, 12, 15)], rows[dt.date(2025, 1, 15)]
    assert len(rows) == 12 and early.employees == late.employees
    assert (early.policy_id, early.total_cost, early.within_budget) == (None, None, None) and late.total_cost > 0
