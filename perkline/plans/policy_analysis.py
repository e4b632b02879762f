"""What-if pricing: every policy of the policy table, and budget searches
over the bonus rate and the activity threshold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.money import COST, TOTAL, as_cents, dec, sum_or_zero, to_money
from perkline.operators import rules
from perkline.plans.comparisons import roster_with_counts
from perkline.plans.costs import cost_models
from perkline.policy import DEFAULT_POLICY, Policy
from perkline.sources import tables

# Policies priced in one pass over the roster, each with aggregates of its own.
SWEEP_GROUP = 32


def load_policies(spark: SparkSession, data_dir: str) -> list[Policy]:
    """Read the policy table, a small set of parameters, in order of id."""
    return [Policy.from_row(r) for r in tables.benefit_policies(spark, data_dir).orderBy("policy_id").collect()]


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every policy under both rule sets, a group of policies in each pass over the roster."""
    policies = load_policies(spark, data_dir)
    groups = [policies[i:i + SWEEP_GROUP] for i in range(0, len(policies), SWEEP_GROUP)] or [[]]
    return reduce(DataFrame.unionByName, [_priced(spark, data_dir, group) for group in groups])


def _priced(spark: SparkSession, data_dir: str, policies: list[Policy]) -> DataFrame:
    """Each roster row carries both activity counts; every policy contributes
    its own conditional aggregates, so no row is replicated per policy.
    """
    base = roster_with_counts(tables.employees(spark, data_dir), tables.activities(spark, data_dir))
    status = rules.commute_status("commute_mode", key="employee_id")
    cost_ok = rules.bonus_eligible_declared("commute_mode", status)
    salary_dec = to_money("gross_salary")
    salary_dbl = F.col("gross_salary").cast("double")
    aggs = [F.count_if(cost_ok).cast("long").alias("cost_bonus_eligible")]
    for i, p in enumerate(policies):
        well_c = F.col("cost_count") >= F.lit(p.min_activities)
        total = rules.total_cost(rules.bonus_cost(salary_dec, cost_ok, p), rules.wellness_cost(well_c, p))
        pay_ok = rules.bonus_eligible_norm(F.col("_m"), "commute_km", p)
        pay_bonus = rules.round_money_expr(salary_dbl, pay_ok, p)
        aggs += [
            F.count_if(well_c).cast("long").alias(f"cw{i}"),
            sum_or_zero(total, TOTAL).alias(f"ct{i}"),
            F.count_if(pay_ok).cast("long").alias(f"pb{i}"),
            F.count_if(F.col("payroll_count") >= F.lit(p.min_activities)).cast("long").alias(f"pw{i}"),
            sum_or_zero(as_cents(pay_bonus), TOTAL).alias(f"pt{i}"),
        ]
    wide = base.agg(*aggs)
    structs = [
        F.struct(
            F.lit(p.policy_id).cast("long").alias("policy_id"),
            F.lit(p.policy_name).alias("policy_name"),
            F.col("cost_bonus_eligible"),
            F.col(f"cw{i}").alias("cost_wellness_eligible"),
            F.col(f"ct{i}").alias("cost_total"),
            F.col(f"pb{i}").alias("payroll_bonus_eligible"),
            F.col(f"pw{i}").alias("payroll_wellness_eligible"),
            F.col(f"pt{i}").alias("payroll_bonus_total"),
            (F.col(f"ct{i}") <= dec(p.max_total_cost, "decimal(18,2)")).alias("within_budget"),
        )
        for i, p in enumerate(policies)
    ]
    if not structs:
        return spark.createDataFrame([], (
            "policy_id bigint, policy_name string, cost_bonus_eligible bigint, cost_wellness_eligible bigint, "
            "cost_total decimal(38,10), payroll_bonus_eligible bigint, payroll_wellness_eligible bigint, "
            "payroll_bonus_total decimal(38,10), within_budget boolean"))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


RATE_STEP = Decimal("0.0001")
RATE_MAX_STEPS = 2000  # rates 0.0000 .. 0.2000


def budget_rate_search(spark: SparkSession, data_dir: str,
                       budget: Decimal = DEFAULT_POLICY.max_total_cost) -> DataFrame:
    """Largest bonus rate on a 0.0001 grid whose total cost fits the budget.

    The total cost is exactly linear in the rate: cost(r) = r*S + W, where S
    sums the salaries of priced bonus-eligible rows and W prices the wellness
    days of priced rows.  One aggregation gives S and W; the grid point comes
    from the closed form and is then checked exactly against its neighbours.
    """
    costs = cost_models(spark, data_dir)
    priced = ~(F.col("bonus_eligible") & F.col("gross_salary").isNull())
    agg = costs.agg(
        F.coalesce(F.sum(F.when(F.col("bonus_eligible") & priced, F.col("gross_salary"))), F.lit(0))
        .cast("decimal(28,4)").alias("S"),
        sum_or_zero(F.when(priced, F.col("wellness_cost")), TOTAL).alias("W"),
    )
    B = dec(budget, "decimal(18,2)")

    def rate(k):
        return (k.cast("decimal(12,0)") * dec(RATE_STEP, "decimal(9,6)")).cast("decimal(9,6)")

    def cost(k):
        return (rate(k) * F.col("S")).cast(TOTAL) + F.col("W")

    k0 = F.when(
        F.col("S") > 0,
        F.least(F.lit(RATE_MAX_STEPS).cast("long"),
                F.floor((B - F.col("W")) / F.col("S") / dec(RATE_STEP, "decimal(9,6)")).cast("long")),
    ).otherwise(F.lit(RATE_MAX_STEPS).cast("long"))
    step = agg.withColumn("k0", k0)
    step = step.withColumn("k1", F.when((F.col("k0") > 0) & (cost(F.col("k0")) > B), F.col("k0") - 1)
                           .otherwise(F.col("k0")))
    step = step.withColumn("k", F.when((F.col("k1") < RATE_MAX_STEPS) & (cost(F.col("k1") + 1) <= B),
                                       F.col("k1") + 1).otherwise(F.col("k1")))
    # With S > 0 the cost grows with the rate and cost(0) = W decides whether
    # any rate fits; with S <= 0 it never grows, so the top rate fits or none.
    ok = F.when(F.col("S") > 0, F.col("W") <= B).otherwise(cost(F.lit(RATE_MAX_STEPS).cast("long")) <= B)
    step = step.withColumn("k", F.when(F.col("S") > 0, F.col("k")).otherwise(F.lit(RATE_MAX_STEPS).cast("long")))
    best = F.when(ok, F.col("k"))
    return step.select(
        rate(best).alias("best_rate"),
        F.when(ok, cost(F.col("k"))).cast(TOTAL).alias("total_cost"),
        F.when(ok & (F.col("k") < RATE_MAX_STEPS), cost(F.col("k") + 1)).cast(TOTAL).alias("next_cost"),
    )


MAX_THRESHOLD = 400


def activity_threshold_search(spark: SparkSession, data_dir: str,
                              budget: Decimal = DEFAULT_POLICY.max_total_cost) -> DataFrame:
    """Smallest wellness threshold in 1..400 whose total cost fits the budget.

    cost(t) = bonus + per_person * N(t), N(t) being the priced rows with at
    least t activities.  One pass histograms the cost rows by activity count
    clamped at 401 (with their bonus money), so the per-threshold expansion is
    bounded by 400*402 rows whatever the data size.
    """
    policy = DEFAULT_POLICY
    costs = cost_models(spark, data_dir, policy)
    priced = F.col("total_cost").isNotNull()
    clamp = F.least(F.col("activity_count_12m"), F.lit(MAX_THRESHOLD + 1))
    hist = costs.groupBy(clamp.alias("c")).agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(priced).alias("n_priced"),
        sum_or_zero(F.when(priced, F.col("bonus_cost")), TOTAL).alias("bonus"))
    # Every histogram row reaches every threshold with its bonus money, and
    # its head counts reach the thresholds it meets (t <= clamped count).
    t = F.col("t")
    spread = hist.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(MAX_THRESHOLD)))).select(
        "t",
        F.when(t <= F.col("c"), F.col("n_all")).otherwise(0).alias("n_all"),
        F.when(t <= F.col("c"), F.col("n_priced")).otherwise(0).alias("n_priced"),
        "bonus",
    )
    per_person = dec(policy.daily_cost, "decimal(12,2)") * F.lit(policy.wellness_days)
    grid = spread.groupBy("t").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_priced").alias("n_priced"), F.sum("bonus").alias("bonus"))
    grid = grid.withColumn("cost", (F.col("bonus") + per_person * F.col("n_priced")).cast(TOTAL))
    best = grid.where(F.col("cost") <= dec(budget, "decimal(18,2)")).agg(
        F.min_by(F.struct("t", "cost", "n_all"), F.col("t")).alias("b"))
    return best.select(
        F.col("b.t").cast("int").alias("best_threshold"),
        F.col("b.cost").alias("total_cost"),
        F.col("b.n_all").cast("long").alias("eligible_employees"),
    )


IN_EFFECT_RUNS = (dt.date(2024, 7, 15), dt.date(2025, 6, 15))


def policy_in_force(policies: list[Policy], run_date: dt.date) -> Policy | None:
    """The policy in force on ``run_date``: the latest ``effective_from`` on or
    before it, ties broken by the smallest policy id."""
    live = [p for p in policies if p.effective_from is not None and p.effective_from <= run_date]
    return min(live, key=lambda p: (-p.effective_from.toordinal(), p.policy_id)) if live else None


def policy_in_effect_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost rules priced at each monthly run under the policy then in force.

    Run dates are the 15th of each month of the last year; each run counts the
    records of its trailing twelve months (up to the run date) and uses its
    policy's rate, threshold, wellness days and daily cost, and is checked
    against that policy's budget.  Records are expanded to the runs whose
    window holds them and counted per (run, key); the roster is expanded to
    the runs and joined to a run -> policy table of one row per run.  A run
    before the first policy keeps its row, with null policy, costs and budget.
    """
    from perkline.functions.dates import monthly_run_dates
    from perkline.operators.activities import counts_per_run, held_by, within_windows

    policies = load_policies(spark, data_dir)
    runs = [(d, policy_in_force(policies, d)) for d in monthly_run_dates(*IN_EFFECT_RUNS)]
    schema = ("run_date date, policy_id bigint, policy_name string, bonus_rate decimal(9,6), min_activities int, "
              "per_person decimal(23,2), max_total_cost decimal(18,2)")
    params = spark.createDataFrame(
        [(d, p.policy_id, p.policy_name, p.bonus_rate, p.min_activities, p.daily_cost * p.wellness_days,
          p.max_total_cost) if p else (d, *[None] * 6) for d, p in runs], schema)
    dates = [d for d, _ in runs]
    acts = within_windows(tables.activities(spark, data_dir), dates)
    counts = counts_per_run(acts, dates, n=held_by)
    status = rules.commute_status("commute_mode", key="employee_id")
    roster = tables.employees(spark, data_dir).select(
        "employee_id", to_money("gross_salary").alias("gross_salary"),
        rules.bonus_eligible_declared("commute_mode", status).alias("bonus_eligible"),
    ).withColumn("run_date", F.explode(F.array(*[F.lit(d) for d in dates]).cast("array<date>")))
    # One parameter row per run date: a bounded broadcast.
    j = roster.join(F.broadcast(params), "run_date").join(counts, ["run_date", "employee_id"], "left")
    well = F.coalesce(F.col("n"), F.lit(0)) >= F.col("min_activities")
    bonus = F.when(F.col("bonus_eligible"), F.col("gross_salary") * F.col("bonus_rate")).otherwise(F.lit(0))
    total = (bonus.cast(COST) + F.when(well, F.col("per_person")).otherwise(F.lit(0)).cast(COST)).cast(COST)
    g = j.groupBy("run_date", "policy_id", "policy_name", "max_total_cost").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if("bonus_eligible").cast("long").alias("bonus_eligible"),
        F.count_if(well).cast("long").alias("wellness_eligible"),
        sum_or_zero(total, TOTAL).alias("total_cost"),
    )
    priced = F.col("policy_id").isNotNull()
    return g.select("run_date", "policy_id", "policy_name", "employees", "bonus_eligible",
                    F.when(priced, F.col("wellness_eligible")).alias("wellness_eligible"),
                    F.when(priced, F.col("total_cost")).alias("total_cost"), F.col("max_total_cost").alias("budget"),
                    (F.col("total_cost") <= F.col("max_total_cost")).alias("within_budget"))
