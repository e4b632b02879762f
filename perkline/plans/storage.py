"""Jobs that store tables: CSV export, the month-partitioned activity lake,
the payroll history, and the incremental payroll upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, month_start, monthly_run_dates, ts_lit
from perkline.functions.text import normalize_key
from perkline.operators.activities import counts_per_run
from perkline.plans.payroll import PAYROLL_COLUMNS, conform_roster, payroll_activity_counts, payroll_from_counts
from perkline.policy import DEFAULT_POLICY
from perkline.session import run_table_path, table_path
from perkline.sources import files, tables
from perkline.sources.versions import VersionedTables

ACTIVITY_SCHEMA = (
    "activity_id string, employee_id string, activity_date date, activity_type string, duration_min int, "
    "distance_km double, calories_kcal int, description string, logged_at timestamp"
)


def activities_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity log as a headed CSV folder and read it back typed."""
    target = table_path(spark, "activities_csv")
    files.write_csv(tables.activities(spark, data_dir).select(*tables.ACTIVITY_COLUMNS), target)
    return files.read_csv(spark, target, ACTIVITY_SCHEMA)


def write_activity_lake(activities: DataFrame, target: str) -> None:
    """Store the log partitioned by activity month (null dates: null month).

    Monthly runs then read only the months they need (partition pruning on
    ``activity_month``); a rerun replaces the months it writes and keeps the
    others.
    """
    files.write_partitions(activities.withColumn("activity_month", month_start("activity_date")), target,
                           "activity_month")


def lake_partitions(spark: SparkSession, target: str) -> DataFrame:
    """One row per stored month: its records and distinct activity ids."""
    return spark.read.parquet(target).groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("activity_id").alias("distinct_ids"))


def activity_lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity lake for ``data_dir`` and report its partitions."""
    target = run_table_path(spark, "activity_lake")
    write_activity_lake(tables.activities(spark, data_dir), target)
    return lake_partitions(spark, target)


HISTORY_FIRST, HISTORY_LAST = dt.date(2024, 7, 15), dt.date(2025, 7, 15)
RUN_HOUR_UTC = 9


def _run_instant(run_date) -> F.Column:
    return F.timestamp_micros(F.unix_date(run_date).cast("long") * F.lit(MICROS_PER_DAY)
                              + F.lit(RUN_HOUR_UTC * MICROS_PER_HOUR))


def payroll_history(employees: DataFrame, activities: DataFrame, run_dates: list[dt.date],
                    policy=DEFAULT_POLICY) -> DataFrame:
    """Payroll rows for every run date from activities logged before each run.

    Records are counted for all runs at once; the roster is expanded to the run
    dates and joined to those counts.
    """
    runs = F.array(*[F.lit(d) for d in run_dates])
    typed = activities.where(F.col("activity_type").isNotNull() & (F.col("activity_type") != "")
                             & F.col("employee_id").isNotNull())
    per_run = counts_per_run(typed.select(normalize_key("employee_id").alias("employee_id"), "logged_at"), run_dates,
                             activity_count=lambda run: F.col("logged_at") < _run_instant(F.lit(run)))
    roster = conform_roster(employees, policy).withColumn("run_date", F.explode(runs))
    return payroll_from_counts(roster, per_run, policy, join_keys=["run_date"])


def write_payroll_history(employees: DataFrame, activities: DataFrame, target: str,
                          run_dates: list[dt.date]) -> None:
    """Store one payroll partition per run date; rewriting a run date replaces
    exactly its partition, and a stopped write leaves no partial partition."""
    files.write_partitions(payroll_history(employees, activities, run_dates), target, "run_date")


def payroll_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payroll history of the monthly runs for ``data_dir``."""
    target = run_table_path(spark, "payroll_history")
    runs = monthly_run_dates(HISTORY_FIRST, HISTORY_LAST)
    write_payroll_history(tables.employees(spark, data_dir), tables.activities(spark, data_dir), target, runs)
    return spark.read.parquet(target).select("run_date", *PAYROLL_COLUMNS)


UPSERT_START = dt.datetime(2025, 5, 15, 9, tzinfo=dt.timezone.utc)
UPSERT_END = dt.datetime(2025, 6, 15, 9, tzinfo=dt.timezone.utc)
PAYROLL = "payroll"


def store_payroll(stored: VersionedTables, payroll_df: DataFrame, run: int) -> None:
    """Begin a stored payroll with the rows of one run."""
    stored.put(PAYROLL, payroll_df.withColumn("changed", F.lit(False)), run, whole=True)
    stored.commit(run)


def apply_payroll_delta(stored: VersionedTables, delta_activities: DataFrame, run: int) -> None:
    """Add the activities logged since the last run to a stored payroll.

    Only rows whose count changes are written; reading merges them over the
    older ones (see ``VersionedTables.compact`` for writing the table out in
    full).  Money columns do not depend on counts, so they are kept.  A ``run``
    that was applied before changes nothing.
    """
    if run in stored.versions():
        return
    delta = payroll_activity_counts(delta_activities).withColumnRenamed("activity_count", "_delta")
    count = (F.col("activity_count") + F.col("_delta")).cast("long")
    changed = stored.latest(PAYROLL, "employee_id").join(delta, "employee_id").withColumns({
        "activity_count": count, "wellness_eligible": count >= F.lit(DEFAULT_POLICY.min_activities),
        "changed": F.lit(True)})
    stored.put(PAYROLL, changed.select(*PAYROLL_COLUMNS, "changed"), run)
    stored.commit(run)


def payroll_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the payroll table from the 2025-05-15 run to the 2025-06-15 run
    by applying only the activities logged in between."""
    emp, acts = tables.employees(spark, data_dir), tables.activities(spark, data_dir)
    stored = VersionedTables(spark, run_table_path(spark, "payroll_incremental"))
    start = payroll_from_counts(conform_roster(emp), payroll_activity_counts(
        acts.where(F.col("logged_at") < ts_lit(UPSERT_START))))
    store_payroll(stored, start, UPSERT_START.toordinal())
    apply_payroll_delta(stored, acts.where((F.col("logged_at") >= ts_lit(UPSERT_START))
                                           & (F.col("logged_at") < ts_lit(UPSERT_END))), UPSERT_END.toordinal())
    return stored.latest(PAYROLL, "employee_id").select(*PAYROLL_COLUMNS, "changed")
