"""Job steps: table writes, reruns, replays and logged checks."""

import logging
import os

import comparing
from comparing import data_dir
from perkline.plans import oracle
from perkline.plans.costs import run_cost_models
from perkline.registry import QUERIES
from perkline.sources import tables

SQL = oracle.all_sql()


def test_cost_models_log_failed_checks_and_budget(spark, tmp_path, caplog):
    emp, acts = tables.employees(spark, data_dir("odd")), tables.activities(spark, data_dir("odd"))
    with caplog.at_level(logging.INFO, logger="perkline"):
        _, costs, report = run_cost_models(spark, emp, acts, str(tmp_path / "q"), str(tmp_path / "c"))
    failed = {r.check_name for r in report.collect() if not r.passed}
    assert failed and all(any(name in m for m in caplog.messages) for name in failed)
    assert any("budget" in m for m in caplog.messages)
    assert costs.count() == emp.count()


def test_rate_search_handles_a_non_positive_salary_sum(spark, tmp_path):
    from decimal import Decimal

    from perkline.plans.policy_analysis import budget_rate_search

    # Made-up roster whose bonus-eligible salaries sum to a negative amount.
    d = tmp_path / "t"
    d.mkdir()
    spark.createDataFrame(
        [("1", Decimal("-50000.00"), None, "Marche/running", 1.0), ("2", Decimal("10000.00"), None, "Voiture", 1.0)],
        "employee_id string, gross_salary decimal(12,2), home_address string, commute_mode string, commute_km double",
    ).write.parquet(str(d / "employees.parquet"))
    spark.createDataFrame([], "activity_id string, employee_id string, activity_date date, activity_type string, "
                              "logged_at timestamp").write.parquet(str(d / "activities.parquet"))
    r = budget_rate_search(spark, str(d), Decimal("0")).first()
    assert r.best_rate == Decimal("0.200000") and r.total_cost == Decimal("-10000") and r.next_cost is None
    none = budget_rate_search(spark, str(d), Decimal("-20000")).first()
    assert none.best_rate is None and none.total_cost is None


def test_policy_costs_laws(spark, tables_dir):
    from perkline.plans.costs import benefit_costs_for_policy

    d = data_dir("odd")
    one = benefit_costs_for_policy(spark, d, 1).drop("policy_id")
    base = QUERIES["cost_models_job"](spark, d)
    assert sorted(comparing.spark_rows(one), key=repr) == sorted(comparing.spark_rows(base), key=repr)
    assert benefit_costs_for_policy(spark, d, 999).count() == 0
