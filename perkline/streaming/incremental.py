"""Daily-batch ingest of newly arrived activity records with a commit log.

Batches are the UTC dates of ``logged_at``, and the target is partitioned by
them.  The commit log says how many records of a date the source had when it was
ingested.  A date is pending while the source has more, so a run only reads and
compares the dates that gained records, late ones on committed days included.
Dates are taken in order, a group at a time, each group with a commit of its own:
a run that stops is resumed after the last one.  Copies of a record share the
time they were logged, hence the date, so ids are looked up there alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.dates import utc_date, utc_midnight
from perkline.session import path_exists, run_table_path
from perkline.sources import tables
from perkline.sources.tables import ACTIVITY_COLUMNS

BATCH_COL = "batch_date"
DAYS_PER_COMMIT = 366


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def last_committed(spark: SparkSession, root: str):
    commits = _read_or_none(spark, os.path.join(root, "commits"))
    return None if commits is None else commits.agg(F.max(BATCH_COL)).first()[0]


def pending_days(spark: SparkSession, activities: DataFrame, root: str) -> list:
    """Batch dates with records that came after their last commit, ascending, and the records they have now."""
    days = activities.groupBy(utc_date("logged_at").alias(BATCH_COL)).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("activity_id").isNull()).alias("nameless"))
    commits = _read_or_none(spark, os.path.join(root, "commits"))
    if commits is not None:
        seen = commits.groupBy(BATCH_COL).agg(F.max("records").alias("seen"))
        days = days.join(seen, BATCH_COL, "left").where("seen IS NULL OR records > seen").drop("seen")
    return days.orderBy(BATCH_COL).collect()  # one row for each day


def ingest_pending(spark: SparkSession, activities: DataFrame, root: str, max_batches: int | None = None):
    """Ingest the next pending batches; returns the last batch date committed
    by this call, or ``None`` when nothing was pending."""
    days = pending_days(spark, activities, root)
    return _ingest(spark, activities, root, days[:max_batches]) if days else None


def _ingest(spark: SparkSession, activities: DataFrame, root: str, days: list):
    """Append the records of some days that the target lacks, then commit the days."""
    dates = [d[BATCH_COL] for d in days]
    if None in dates or any(d.nameless for d in days):
        raise ValueError(f"records without activity_id or logged_at among those of {dates[0]} to {dates[-1]}")
    data_path = os.path.join(root, "data")
    # The plain range reaches the scan; the list picks the days within it.
    first, end = utc_midnight(F.lit(dates[0])), utc_midnight(F.date_add(F.lit(dates[-1]), 1))
    arrived = activities.where((F.col("logged_at") >= first) & (F.col("logged_at") < end)) \
        .withColumn(BATCH_COL, utc_date("logged_at")).where(F.col(BATCH_COL).isin(dates))
    stored = _read_or_none(spark, data_path)
    if stored is not None:
        arrived = arrived.join(stored.where(F.col(BATCH_COL).isin(dates)).select("activity_id"), "activity_id", "left_anti")
    rest = [c for c in ACTIVITY_COLUMNS if c != "activity_id"]
    one = arrived.groupBy("activity_id").agg(F.min(F.struct(BATCH_COL, *rest)).alias("_r")).select(
        "activity_id", *[F.col(f"_r.{c}").alias(c) for c in [BATCH_COL, *rest]])
    # Range-partition on (batch date, id): each task writes a contiguous run of
    # day partitions instead of a file in every day, and a busy day still
    # spreads over several tasks.
    out = one.select(*ACTIVITY_COLUMNS, BATCH_COL).repartitionByRange(BATCH_COL, "activity_id")
    out.write.mode("append").partitionBy(BATCH_COL).parquet(data_path)
    commits = spark.createDataFrame([(d[BATCH_COL], d.records) for d in days], f"{BATCH_COL} date, records long")
    commits.coalesce(1).write.mode("append").parquet(os.path.join(root, "commits"))
    return dates[-1]


def run_incremental_ingest(spark: SparkSession, activities: DataFrame, root: str,
                           max_batches: int | None = None) -> DataFrame:
    """Ingest every pending batch, ``max_batches`` dates for each commit."""
    days, step = pending_days(spark, activities, root), max_batches or DAYS_PER_COMMIT
    for start in range(0, len(days), step):
        _ingest(spark, activities, root, days[start:start + step])
    return spark.read.parquet(os.path.join(root, "data")).select(*ACTIVITY_COLUMNS)


def activity_incremental_ingest(spark: SparkSession, data_dir: str, max_batches: int | None = None) -> DataFrame:
    """Ingest every pending daily batch of the activity log into a fresh target.

    ``max_batches`` bounds the batch dates of one commit.
    """
    root = run_table_path(spark, "activity_ingest")
    return run_incremental_ingest(spark, tables.activities(spark, data_dir), root, max_batches)
