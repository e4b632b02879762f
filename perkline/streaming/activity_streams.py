"""Streaming ingest of the activity log.

``activity_stream_dedup`` drops re-delivered records with a watermark on
``logged_at`` (copies share it, so one day of allowed lateness loses none and
keeps the dedup state bounded).  Its exactly-once Parquet sink feeds the
downstream streams: per-employee wellness progress and daily totals.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.dates import date_lit, utc_midnight
from perkline.operators.topk import smallest_k_per_key
from perkline.policy import DEFAULT_POLICY
from perkline.session import checkpoint_root, table_path
from perkline.sources.tables import ACTIVITIES, ACTIVITY_COLUMNS
from perkline.streaming.sources import folder_stream, table_stream
from perkline.streaming.versioned import VersionedTable

ACTIVITY_SCHEMA = (
    "activity_id string, employee_id string, activity_date date, activity_type string, duration_min int, "
    "distance_km double, calories_kcal int, description string, logged_at timestamp"
)
LATENESS = "1 day"


def dedup_stream(activities: DataFrame) -> DataFrame:
    """Pass each activity id once; state expires a day behind ``logged_at``."""
    return activities.withWatermark("logged_at", LATENESS).dropDuplicates(["activity_id", "logged_at"])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_dedup(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Deduplicate ``stream`` into the Parquet folder ``target`` (exactly once)."""
    q = (dedup_stream(stream).select(*ACTIVITY_COLUMNS).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(target))
    _run(q)


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex
    return table_path(spark, f"{name}/{run}"), os.path.join(checkpoint_root(spark), "streams", f"{name}-{run}")


def activity_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity table through the dedup into a fresh folder."""
    target, ckpt = _run_dirs(spark, "activities_dedup_stream")
    run_dedup(table_stream(spark, data_dir, ACTIVITIES, ACTIVITY_SCHEMA), target, ckpt)
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(target)


# -- wellness progress -------------------------------------------------------

WELLNESS_WINDOW_START = dt.date(2024, 6, 15)
WELLNESS_STATE = "employee_id string, activities long, earliest array<struct<us:bigint,activity_id:string>>"


def wellness_step(window_start: dt.date, threshold: int):
    """Fold one micro-batch of deduplicated records into the wellness state.

    The state keeps, per key, the count and the ``threshold`` earliest
    (logged_at, id) pairs -- bounded whatever the key's volume.  The batch's
    pairs come from a salted top-k, and the merge collects at most two small
    arrays per key, so no key's records gather in one task.
    """

    def step(prev: DataFrame, batch: DataFrame) -> DataFrame:
        counted = batch.where(F.col("employee_id").isNotNull()
                              & (F.col("activity_date") >= date_lit(window_start))) \
            .select("employee_id", "activity_id", F.unix_micros("logged_at").alias("us"))
        counts = counted.groupBy("employee_id").agg(F.count(F.lit(1)).alias("activities"))
        top = smallest_k_per_key(counted, "employee_id", ["us", "activity_id"], threshold, tie="activity_id")
        fresh = counts.join(top.withColumnRenamed("top", "earliest"), "employee_id")
        merged = prev.select("employee_id", "activities", "earliest").unionByName(fresh)
        return merged.groupBy("employee_id").agg(
            F.sum("activities").alias("activities"),
            F.slice(F.array_sort(F.flatten(F.collect_list("earliest"))), 1, threshold).alias("earliest"),
        )

    return step


def wellness_view(state: DataFrame, threshold: int) -> DataFrame:
    """Count and the instant the ``threshold``-th record arrived (or null)."""
    reached = F.when((F.col("activities") >= threshold) & (F.size("earliest") >= threshold),
                     F.timestamp_micros(F.element_at("earliest", threshold)["us"]))
    return state.select("employee_id", "activities", reached.alias("reached_at"))


def run_wellness(spark: SparkSession, deduped_source: str, target: str, checkpoint: str,
                 window_start: dt.date = WELLNESS_WINDOW_START,
                 threshold: int = DEFAULT_POLICY.min_activities) -> DataFrame:
    """Stream deduplicated records into the versioned wellness state."""
    table = VersionedTable(spark, target)
    table.initialise(spark.createDataFrame([], WELLNESS_STATE))
    stream = folder_stream(spark, deduped_source, ACTIVITY_SCHEMA)
    q = (stream.writeStream.foreachBatch(table.batch_writer(wellness_step(window_start, threshold)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return wellness_view(table.read(), threshold)


def activity_stream_wellness(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, ckpt = _run_dirs(spark, "activities_dedup_stream")
    run_dedup(table_stream(spark, data_dir, ACTIVITIES, ACTIVITY_SCHEMA), silver, ckpt)
    target, ckpt2 = _run_dirs(spark, "wellness_stream")
    return run_wellness(spark, silver, target, ckpt2)


# -- daily totals ----------------------------------------------------------


def _upsert_by(keys: list[str]):
    """New version = previous rows of keys the batch does not touch + batch rows."""

    def step(prev: DataFrame, batch: DataFrame) -> DataFrame:
        return prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)

    return step


ON_TIME_DAYS = 8


def daily_totals_stream(deduped: DataFrame) -> DataFrame:
    """Per activity date: records, on-time records and minutes.

    On time means logged before 00:00 UTC of the activity date plus 8 days.
    """
    d = deduped.where(F.col("activity_date").isNotNull())
    deadline = utc_midnight(F.date_add(F.col("activity_date"), ON_TIME_DAYS))
    return d.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("logged_at") < deadline).alias("on_time"),
        F.coalesce(F.sum("duration_min"), F.lit(0)).cast("long").alias("minutes"),
    ).select("activity_date", "row_count", "on_time", (F.col("row_count") - F.col("on_time")).alias("late"), "minutes")


def run_daily_totals(spark: SparkSession, deduped_source: str, target: str, checkpoint: str) -> DataFrame:
    table = VersionedTable(spark, target)
    table.initialise(spark.createDataFrame(
        [], "activity_date date, row_count long, on_time long, late long, minutes long"))
    out = daily_totals_stream(folder_stream(spark, deduped_source, ACTIVITY_SCHEMA))
    q = (out.writeStream.outputMode("update").foreachBatch(table.batch_writer(_upsert_by(["activity_date"])))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return table.read()


def daily_activity_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, ckpt = _run_dirs(spark, "activities_dedup_stream")
    run_dedup(table_stream(spark, data_dir, ACTIVITIES, ACTIVITY_SCHEMA), silver, ckpt)
    target, ckpt2 = _run_dirs(spark, "daily_totals_stream")
    return run_daily_totals(spark, silver, target, ckpt2)
