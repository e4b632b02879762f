"""Cost models: qualified roster, per-employee benefit cost, quality checks
and budget checks, under the declared-mode (cost) rules."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.dates import date_lit
from perkline.functions.money import CENTS, TOTAL, dec, sum_or_zero, to_money
from perkline.operators import rules
from perkline.operators.conform import require_columns
from perkline.policy import COMMUTE_STATUS_VALID, DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from perkline.session import table_path
from perkline.sources import tables

log = logging.getLogger("perkline")

QUALIFIED_COLUMNS = [
    "employee_id", "gross_salary_raw", "home_address", "commute_mode",
    "gross_salary", "commute_status", "bonus_eligible",
]
COST_COLUMNS = [
    "employee_id", "gross_salary", "bonus_eligible", "wellness_eligible",
    "activity_count_12m", "bonus_cost", "wellness_cost", "total_cost",
]


def qualified_employees(employees: DataFrame) -> DataFrame:
    """Typed roster with commute status and bonus flag; one row per roster row.

    The status is a function of the row's own mode, so it is computed as a
    projection instead of a self-join on the key (which would multiply
    repeated keys; :func:`roster_self_join_status` keeps that behaviour).
    """
    require_columns(employees, ["employee_id", "gross_salary", "commute_mode"], "roster")
    status = rules.commute_status("commute_mode", key="employee_id")
    return employees.select(
        "employee_id",
        F.col("gross_salary").alias("gross_salary_raw"),
        "home_address",
        "commute_mode",
        to_money("gross_salary").alias("gross_salary"),
        status.alias("commute_status"),
    ).withColumn("bonus_eligible", rules.bonus_eligible_declared("commute_mode", "commute_status"))


def roster_self_join_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified roster with the status attached by a key self-join.

    A key held by k rows yields k*k rows; the join shuffles both sides on the
    key.  This is the behaviour of a cost model written as a key self-join;
    the quality report's uniqueness check flags the repeated keys that cause
    the multiplication.
    """
    emp = tables.employees(spark, data_dir)
    left = emp.select(
        "employee_id",
        F.col("gross_salary").alias("gross_salary_raw"),
        "home_address",
        "commute_mode",
        to_money("gross_salary").alias("gross_salary"),
    )
    status = emp.select(
        F.col("employee_id").alias("_key"),
        rules.commute_status("commute_mode").alias("commute_status"),
    ).where(F.col("_key").isNotNull())
    joined = left.join(status, left["employee_id"] == status["_key"], "left")
    return joined.select(
        *["employee_id", "gross_salary_raw", "home_address", "commute_mode", "gross_salary", "commute_status"],
        rules.bonus_eligible_declared("commute_mode", "commute_status").alias("bonus_eligible"),
    )


def roster_key_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster row with what a key self-join would attach to it, in one row.

    ``linked_rows`` is the number of rows with the same key, and ``valid_links``
    how many of them have a valid commute mode; null keys have none.  Repeated
    keys are counted instead of multiplied, so the output stays as long as the roster.
    """
    roster = qualified_employees(tables.employees(spark, data_dir))
    keys = roster.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("linked_rows"),
        F.count_if(F.col("commute_status") == COMMUTE_STATUS_VALID).alias("valid_links"))
    return roster.join(keys, "employee_id", "left").fillna(0, ["linked_rows", "valid_links"])


def trailing_counts(activities: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Rows per exact key dated on or after ``as_of`` minus ``months``.

    No upper bound; null dates and null keys match nothing.  The date filter
    compares the bare column with a literal so it reaches the Parquet scan, and
    skips the earlier months of a log stored by month.
    """
    start = F.add_months(date_lit(as_of), -months)
    if "activity_month" in activities.columns:
        activities = activities.where(F.col("activity_month") >= F.trunc(start, "month"))
    return (
        activities.where((F.col("activity_date") >= start) & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("activity_count_12m"))
    )


def costs_from_counts(qualified: DataFrame, counts: DataFrame, policy: Policy = DEFAULT_POLICY,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Price qualified roster rows given per-key trailing counts.

    ``keep`` names extra qualified columns to carry along (such as the
    commute status for reports)."""
    joined = qualified.join(counts, "employee_id", "left")
    n = F.coalesce(F.col("activity_count_12m"), F.lit(0)).cast("long")
    return (
        joined.withColumn("activity_count_12m", n)
        .withColumn("wellness_eligible", rules.wellness_eligible("activity_count_12m", policy))
        .withColumn("bonus_cost", rules.bonus_cost("gross_salary", "bonus_eligible", policy))
        .withColumn("wellness_cost", rules.wellness_cost("wellness_eligible", policy))
        .select(
            "employee_id", "gross_salary", "bonus_eligible", "wellness_eligible", "activity_count_12m",
            "bonus_cost", "wellness_cost",
            rules.total_cost("bonus_cost", "wellness_cost").alias("total_cost"),
            *keep,
        )
    )


def benefit_costs(
    qualified: DataFrame,
    activities: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One cost row per qualified roster row."""
    return costs_from_counts(qualified, trailing_counts(activities, as_of, policy.window_months), policy)


def cost_models(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The cost table as a lazy plan (no tables written)."""
    q = qualified_employees(tables.employees(spark, data_dir))
    return benefit_costs(q, tables.activities(spark, data_dir), policy, as_of)


# -- quality ---------------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_max_budget(df: DataFrame, column: str, limit) -> DataFrame:
    total = F.sum(F.col(column)).alias("total")
    return df.agg(total).where(F.col("total") > dec(limit, CENTS))


def quality_report(qualified: DataFrame, costs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Five assertions, one row each, with their failure counts.

    The three row-level checks share one aggregation pass; uniqueness needs a
    grouping by key and the budget a global sum over the cost table.
    """
    spark = qualified.sparkSession
    row_checks = qualified.agg(
        F.count_if(F.col("employee_id").isNull()).alias("employee_id_not_null"),
        F.count_if(F.col("gross_salary").isNull()).alias("gross_salary_not_null"),
        F.count_if(F.col("gross_salary") <= 0).alias("gross_salary_positive"),
    )
    unique = check_unique(qualified, "employee_id").agg(F.count(F.lit(1)).alias("employee_id_unique"))
    budget = costs.agg(
        F.when(F.coalesce(F.sum("total_cost"), F.lit(0)) > dec(policy.max_total_cost, CENTS), 1)
        .otherwise(0).cast("long").alias("total_cost_budget")
    )
    checks = row_checks.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failures"))
            for name in ("employee_id_not_null", "gross_salary_not_null", "gross_salary_positive")
        ])).alias("c")
    ).select("c.*")
    long = (
        checks.unionByName(unique.select(F.lit("employee_id_unique").alias("check_name"),
                                         F.col("employee_id_unique").cast("long").alias("failures")))
        .unionByName(budget.select(F.lit("total_cost_budget").alias("check_name"),
                                   F.col("total_cost_budget").alias("failures")))
    )
    return long.select(
        "check_name",
        F.when(F.col("check_name") == "total_cost_budget", "benefit_costs")
        .otherwise("qualified_employees").alias("model"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def assertion_failures(qualified: DataFrame, costs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows behind each failed assertion of :func:`quality_report`, for correction at the source.

    A roster row that fails several assertions appears under each; a repeated
    key appears once with its number of rows, an exceeded budget with the total.
    """
    failed = {
        "employee_id_not_null": F.col("employee_id").isNull(),
        "gross_salary_not_null": F.col("gross_salary").isNull(),
        "gross_salary_positive": F.col("gross_salary") <= 0,
    }
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    rows = qualified.select(F.explode(names).alias("check_name"), "employee_id", "gross_salary", "home_address",
                            "commute_mode")
    repeated = check_unique(qualified, "employee_id").select(
        F.lit("employee_id_unique").alias("check_name"), "employee_id", F.col("count").alias("occurrences"))
    budget = check_max_budget(costs, "total_cost", policy.max_total_cost).select(
        F.lit("total_cost_budget").alias("check_name"), F.col("total").cast(TOTAL).alias("total_cost"))
    return (rows.unionByName(repeated, allowMissingColumns=True).unionByName(budget, allowMissingColumns=True)
            .select("check_name", "employee_id", "gross_salary", "home_address", "commute_mode", "occurrences",
                    "total_cost"))


def budget_check(costs: DataFrame, budget) -> DataFrame:
    total = F.coalesce(F.sum("total_cost"), F.lit(0)).cast(TOTAL)
    b = dec(budget, CENTS)
    return costs.agg(
        total.alias("total_cost"),
        F.count("total_cost").alias("priced_rows"),
        F.count_if(F.col("total_cost").isNull()).alias("unpriced_rows"),
    ).select(
        "total_cost",
        b.alias("budget"),
        (b - F.col("total_cost")).cast(TOTAL).alias("headroom"),
        (F.col("total_cost") <= b).alias("within_budget"),
        F.col("priced_rows").cast("long"),
        F.col("unpriced_rows").cast("long"),
    )


# -- jobs ------------------------------------------------------------------

def run_cost_models(
    spark: SparkSession,
    employees: DataFrame,
    activities: DataFrame,
    qualified_target: str,
    costs_target: str,
    policy: Policy = DEFAULT_POLICY,
    as_of: dt.date = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the qualified roster, then the cost table built from the written
    roster, then evaluate the quality assertions over both stored tables."""
    qualified_employees(employees).write.mode("overwrite").parquet(qualified_target)
    qualified = spark.read.parquet(qualified_target)
    benefit_costs(qualified, activities, policy, as_of).write.mode("overwrite").parquet(costs_target)
    costs = spark.read.parquet(costs_target)
    report = quality_report(qualified, costs, policy)
    for row in report.where(~F.col("passed")).collect():
        log.warning("quality check %s on %s failed %d time(s)", row.check_name, row.model, row.failures)
    budget = budget_check(costs, policy.max_total_cost).first()
    log.log(logging.INFO if budget.within_budget else logging.WARNING,
            "benefit cost %s against budget %s: headroom %s (%d rows unpriced)",
            budget.total_cost, budget.budget, budget.headroom, budget.unpriced_rows)
    return qualified, costs, report


def cost_models_job(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly cost models: qualified roster, cost table, assertions, budget."""
    _, costs, _ = run_cost_models(
        spark, tables.employees(spark, data_dir), tables.activities(spark, data_dir),
        table_path(spark, "qualified_employees"), table_path(spark, "benefit_costs"), policy, as_of,
    )
    return costs


def qualified_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qualified_employees(tables.employees(spark, data_dir))


def quality_report_job(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    q = qualified_employees(tables.employees(spark, data_dir))
    return quality_report(q, cost_models(spark, data_dir, policy, as_of), policy)


def assertion_failures_job(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    q = qualified_employees(tables.employees(spark, data_dir))
    return assertion_failures(q, cost_models(spark, data_dir, policy, as_of), policy)


def budget_check_job(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return budget_check(cost_models(spark, data_dir, policy, as_of), policy.max_total_cost)


def load_policy(spark: SparkSession, data_dir: str, policy_id: int) -> Policy | None:
    """One row of the policy table by its unique id, as parameters."""
    rows = tables.benefit_policies(spark, data_dir).where(F.col("policy_id") == F.lit(policy_id)).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"policy id {policy_id} is not unique in the policy table")
    return Policy.from_row(rows[0]) if rows else None


def benefit_costs_for_policy(spark: SparkSession, data_dir: str, policy_id: int = 3) -> DataFrame:
    """Cost table under one row of the policy table.

    The policy's rate, threshold, days and daily cost replace the default
    parameters; its caps, start date and budget are not used.  An unknown id
    gives no rows.
    """
    policy = load_policy(spark, data_dir, policy_id)
    costs = cost_models(spark, data_dir, policy or DEFAULT_POLICY)
    out = costs.select(F.lit(policy_id).cast("long").alias("policy_id"), *COST_COLUMNS)
    return out if policy is not None else out.where(F.lit(False))


def cost_rollup_mode_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost report by status and 10k salary band with subtotals (ROLLUP)."""
    base = costs_with_status(spark, data_dir)
    band = (F.floor(F.col("gross_salary") / 10000) * 10000).cast("long")
    g = base.withColumn("salary_band_start", band).rollup("commute_status", "salary_band_start").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("bonus_eligible")).alias("bonus_eligible"),
        F.count_if(F.col("wellness_eligible")).alias("wellness_eligible"),
        sum_or_zero("bonus_cost", TOTAL).alias("bonus_cost"),
        sum_or_zero("total_cost", TOTAL).alias("total_cost"),
    )
    level = F.when(F.col("_gid") == 0, "band").when(F.col("_gid") == 1, "status").otherwise("all")
    return g.select(
        level.alias("rollup_level"), "commute_status", "salary_band_start", "employees",
        F.col("bonus_eligible").cast("long"), F.col("wellness_eligible").cast("long"),
        "bonus_cost", "total_cost",
    )


def costs_with_status(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cost rows that also carry the qualified row's status and mode."""
    q = qualified_employees(tables.employees(spark, data_dir))
    counts = trailing_counts(tables.activities(spark, data_dir), as_of, policy.window_months)
    return costs_from_counts(q, counts, policy, keep=("commute_status", "commute_mode"))
