"""Both rule sets side by side on the same roster rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.dates import ts_lit
from perkline.functions.money import COST, TOTAL, as_cents, sum_or_zero, to_money
from perkline.functions.text import normalize_key, normalize_label
from perkline.operators import rules
from perkline.plans import costs
from perkline.plans.payroll import conform_roster
from perkline.plans.roster import roster_as_of_date
from perkline.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from perkline.sources import tables


def roster_with_counts(employees: DataFrame, activities: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                       months: int = 12) -> DataFrame:
    """Every roster row with both activity counts attached.

    ``payroll_count`` matches lower-cased keys over all dates and typed rows;
    ``cost_count`` matches exact keys over the trailing window.  One pass
    over the log counts both per exact key (a partial aggregate), and a
    second, key-sized aggregation groups the spellings of each lower-cased
    key, so the log is read and shuffled once and the roster joins once.
    """
    from perkline.functions.dates import date_lit, months_back

    typed = F.col("activity_type").isNotNull() & (F.col("activity_type") != "")
    recent = F.col("activity_date") >= date_lit(months_back(as_of, months))
    per_key = activities.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count_if(typed).alias("_p"), F.count_if(recent).alias("_c"))
    # Per lower-cased key: the payroll count and, for the cost rules, the
    # trailing count of each exact spelling (a handful of case variants).
    per_lkey = per_key.groupBy(normalize_key("employee_id").alias("_lkey")).agg(
        F.sum("_p").alias("_payroll"),
        F.map_from_entries(F.collect_list(F.struct("employee_id", "_c"))).alias("_by_spelling"),
    )
    roster = conform_roster(employees).withColumn("_lkey", normalize_key("employee_id")) \
        .withColumn("_m", normalize_label("commute_mode"))
    return (
        roster.join(per_lkey, "_lkey", "left")
        .withColumn("payroll_count", F.coalesce(F.col("_payroll"), F.lit(0)).cast("long"))
        .withColumn("cost_count",
                    F.coalesce(F.try_element_at(F.col("_by_spelling"), F.col("employee_id")), F.lit(0)).cast("long"))
        .drop("_payroll", "_by_spelling", "_lkey")
    )


def _payroll_bonus(policy: Policy) -> tuple[Column, Column, Column]:
    from perkline.functions.money import round_money

    salary = F.col("gross_salary").cast("double")
    eligible = rules.bonus_eligible_norm(F.col("_m"), "commute_km", policy)
    raw = F.when(eligible, salary * F.lit(float(policy.bonus_rate))).otherwise(F.lit(0.0))
    return eligible, round_money(raw), round_money(salary + raw)


def _cost_parts(policy: Policy) -> tuple[Column, Column, Column, Column]:
    status = rules.commute_status("commute_mode", key="employee_id")
    eligible = rules.bonus_eligible_declared("commute_mode", status)
    wellness = F.col("cost_count") >= F.lit(policy.min_activities)
    bonus = rules.bonus_cost(to_money("gross_salary"), eligible, policy)
    total = rules.total_cost(bonus, rules.wellness_cost(wellness, policy))
    return eligible, wellness, bonus, total


def both_paths(employees: DataFrame, activities: DataFrame, policy: Policy = DEFAULT_POLICY,
               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster row: the payroll results and the cost results."""
    base = roster_with_counts(employees, activities, as_of, policy.window_months)
    p_ok, p_bonus, p_new = _payroll_bonus(policy)
    c_ok, c_well, c_bonus, c_total = _cost_parts(policy)
    return base.select(
        "employee_id", "commute_mode",
        p_ok.alias("payroll_bonus_eligible"),
        c_ok.alias("cost_bonus_eligible"),
        (F.col("payroll_count") >= F.lit(policy.min_activities)).alias("payroll_wellness_eligible"),
        c_well.alias("cost_wellness_eligible"),
        "payroll_count", "cost_count",
        p_bonus.alias("payroll_bonus"),
        p_new.alias("payroll_new_salary"),
        c_bonus.alias("cost_bonus"),
        rules.wellness_cost(c_well, policy).alias("cost_wellness"),
        c_total.alias("cost_total"),
    )


def benefit_path_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees (unique, non-null keys) on whom the two rule sets disagree."""
    emp = tables.employees(spark, data_dir)
    once = emp.where(F.col("employee_id").isNotNull()).groupBy("employee_id").count() \
        .where(F.col("count") == 1).select("employee_id")
    unique_rows = emp.join(once, "employee_id", "left_semi")
    rows = both_paths(unique_rows, tables.activities(spark, data_dir))
    differ = (F.col("payroll_bonus_eligible") != F.col("cost_bonus_eligible")) | (
        F.col("payroll_wellness_eligible") != F.col("cost_wellness_eligible"))
    return rows.where(differ).select(
        "employee_id", "payroll_bonus_eligible", "cost_bonus_eligible",
        "payroll_wellness_eligible", "cost_wellness_eligible", "payroll_count", "cost_count",
        "payroll_bonus", F.col("cost_bonus").cast(COST),
    )


def path_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, eligibility and money in total under each rule set."""
    rows = both_paths(tables.employees(spark, data_dir), tables.activities(spark, data_dir))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("payroll_bonus_eligible").alias("pb"),
        F.count_if("payroll_wellness_eligible").alias("pw"),
        sum_or_zero(as_cents("payroll_bonus"), TOTAL).alias("pbt"),
        F.count_if("cost_bonus_eligible").alias("cb"),
        F.count_if("cost_wellness_eligible").alias("cw"),
        sum_or_zero("cost_bonus", TOTAL).alias("cbt"),
        sum_or_zero("cost_wellness", TOTAL).alias("cwt"),
        sum_or_zero("cost_total", TOTAL).alias("ct"),
    )
    zero = F.lit(0).cast(TOTAL)
    payroll = F.struct(
        F.lit("payroll").alias("path"), F.col("n").alias("employees"),
        F.col("pb").cast("long").alias("bonus_eligible"), F.col("pw").cast("long").alias("wellness_eligible"),
        F.col("pbt").alias("bonus_total"), zero.alias("wellness_total"), F.col("pbt").alias("total"),
    )
    cost = F.struct(
        F.lit("cost").alias("path"), F.col("n").alias("employees"),
        F.col("cb").cast("long").alias("bonus_eligible"), F.col("cw").cast("long").alias("wellness_eligible"),
        F.col("cbt").alias("bonus_total"), F.col("cwt").alias("wellness_total"),
        (F.col("cbt") + F.col("cwt")).cast(TOTAL).alias("total"),
    )
    return agg.select(F.explode(F.array(payroll, cost)).alias("r")).select("r.*")


def eligibility_by_commute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonus eligibility and money per stored commute mode label, both rule sets."""
    rows = both_paths(tables.employees(spark, data_dir), tables.activities(spark, data_dir))
    return rows.groupBy("commute_mode").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if("payroll_bonus_eligible").cast("long").alias("payroll_eligible"),
        sum_or_zero(as_cents("payroll_bonus"), TOTAL).alias("payroll_bonus"),
        F.count_if("cost_bonus_eligible").cast("long").alias("cost_eligible"),
        sum_or_zero("cost_bonus", TOTAL).alias("cost_bonus"),
    )


def _unique_roster_rows(emp: DataFrame) -> DataFrame:
    once = emp.where(F.col("employee_id").isNotNull()).groupBy("employee_id").count() \
        .where(F.col("count") == 1).select("employee_id")
    return emp.join(once, "employee_id", "left_semi")


def employee_benefit_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """One benefit statement per employee for HR: both rule sets' results,
    the activities still needed and the first date the wellness threshold was
    reached.

    Covers roster keys held by exactly one roster row (repeated keys are
    listed by ``roster_duplicate_keys`` and need fixing first).  Cost figures
    are priced at the default run date with the default policy;
    ``activities_still_needed`` is the gap to the threshold on the cost rules'
    trailing twelve-month count.
    """
    from perkline.plans.activity_reports import first_eligible_dates

    acts = tables.activities(spark, data_dir)
    rows = both_paths(_unique_roster_rows(tables.employees(spark, data_dir)), acts)
    first = first_eligible_dates(acts)
    t = DEFAULT_POLICY.min_activities
    return rows.join(first, "employee_id", "left").select(
        "employee_id", "commute_mode",
        F.col("payroll_count").alias("payroll_activity_count"),
        "payroll_bonus_eligible", "payroll_bonus", "payroll_new_salary",
        F.col("cost_count").alias("activity_count_12m"),
        "cost_bonus_eligible", F.col("cost_wellness_eligible").alias("wellness_eligible"),
        F.greatest(F.lit(0), F.lit(t) - F.col("cost_count")).cast("long").alias("activities_still_needed"),
        "first_eligible_date",
        F.col("cost_total").alias("total_cost"),
    )


def _priced_run(spark: SparkSession, data_dir: str, run_date: dt.date, policy: Policy) -> DataFrame:
    """The cost table as a run at 09:00 UTC on ``run_date`` saw it: later roster changes and records are unknown."""
    instant = dt.datetime.combine(run_date, dt.time(9), dt.timezone.utc)
    qualified = costs.qualified_employees(roster_as_of_date(spark, data_dir, instant))
    known = tables.activities(spark, data_dir).where(F.col("logged_at") < ts_lit(instant))
    return costs.benefit_costs(qualified, known, policy, run_date)


def benefit_cost_change(spark: SparkSession, data_dir: str,
                        first: tuple[dt.date, Policy] = (dt.date(2025, 5, 15), DEFAULT_POLICY),
                        second: tuple[dt.date, Policy] = (DEFAULT_AS_OF, DEFAULT_POLICY)) -> DataFrame:
    """Why the total benefit cost changed between two monthly runs, one row per employee.

    Each run has its own date and parameters.  The second run's costs count
    positive and the first's negative, so one aggregation by key gives the
    change; rows without a key share one row.
    """
    signed = [
        _priced_run(spark, data_dir, *run).select(
            "employee_id", F.lit(sign).alias("side"), (F.col("bonus_cost") * sign).cast(COST).alias("bonus"),
            (F.col("wellness_cost") * sign).cast(COST).alias("wellness"))
        for run, sign in ((first, -1), (second, 1))
    ]
    by_key = signed[0].unionByName(signed[1]).groupBy("employee_id").agg(
        F.min("side").alias("low"), F.max("side").alias("high"),
        sum_or_zero("bonus", TOTAL).alias("bonus_change"), sum_or_zero("wellness", TOTAL).alias("wellness_change"))
    movement = F.when(F.col("low") == 1, "joined").when(F.col("high") == -1, "left").otherwise("stayed")
    return by_key.select("employee_id", movement.alias("movement"), "bonus_change", "wellness_change",
                         (F.col("bonus_change") + F.col("wellness_change")).cast(TOTAL).alias("cost_change"))
