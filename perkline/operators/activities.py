"""Activity-log building blocks: re-delivery dedup, duplicate and
near-duplicate detection, and date-window counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.functions.dates import MICROS_PER_DAY, date_lit, months_back
from perkline.sources.tables import ACTIVITY_COLUMNS

_NON_ID = [c for c in ACTIVITY_COLUMNS if c != "activity_id"]


def dedup_activities(activities: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``activity_id``.

    Copies of an id are identical, so any copy would do; to stay
    deterministic if they ever differ, the copy with the earliest
    ``logged_at`` wins, then the smallest row in column order.  ``min`` of a
    struct is a partial aggregate, so copies collapse map-side before the
    shuffle.  With ``columns`` only those columns (and the tie-break time) are
    carried, which keeps the shuffle narrow.
    """
    keep = _NON_ID if columns is None else [c for c in _NON_ID if c in columns or c == "logged_at"]
    order = ["logged_at"] + [c for c in keep if c != "logged_at"]
    out = activities.groupBy("activity_id").agg(F.min(F.struct(*order)).alias("_r"))
    return out.select("activity_id", *[F.col(f"_r.{c}").alias(c) for c in keep])


def duplicate_report(activities: DataFrame) -> DataFrame:
    """Ids delivered more than once, whether all copies agree, and their span.

    Copies agree when the smallest and largest full row of the id are equal
    (struct ordering treats nulls as equal and NaN as equal to itself).
    """
    row = F.struct(*_NON_ID)
    return (
        activities.groupBy("activity_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min(row) == F.max(row)).alias("identical"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .where(F.col("copies") > 1)
    )


NEAR_DUPLICATE_SECONDS = 15 * 60


def near_duplicates(dedup: DataFrame, max_seconds: int = NEAR_DUPLICATE_SECONDS) -> DataFrame:
    """Pairs of distinct ids that log the same session within ``max_seconds``.

    A band join: rows are bucketed by ``logged_at`` into windows of
    ``max_seconds``.  The right side is emitted under its own bucket and the
    previous one, so one equi-join on (key, date, measures, bucket) meets
    every row with the rows of its own and the next bucket -- all rows that
    can lie within the band, and no others.  Nulls in the measures match.
    """
    width = max_seconds * 1_000_000
    base = dedup.where(F.col("employee_id").isNotNull() & F.col("activity_date").isNotNull()).select(
        "activity_id", "employee_id", "activity_date", "activity_type", "duration_min",
        "distance_km", "calories_kcal",
        F.unix_micros("logged_at").alias("_us"),
    ).withColumn("_b", F.floor(F.col("_us") / F.lit(width)))
    keys = ["employee_id", "activity_date", "activity_type", "duration_min", "distance_km", "calories_kcal"]
    right = base.withColumn("_own", F.col("_b")).withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") - 1)))
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys] + [F.col("l._b") == F.col("r._b")]
    l_us, r_us = F.col("l._us"), F.col("r._us")
    l_id, r_id = F.col("l.activity_id"), F.col("r.activity_id")
    first_is_left = (l_us < r_us) | ((l_us == r_us) & (l_id < r_id))
    same_bucket = F.col("r._own") == F.col("l._b")
    pairs = base.alias("l").join(right.alias("r"), cond).where(
        (l_id != r_id) & (F.abs(l_us - r_us) <= F.lit(width))
        # Within one bucket each unordered pair meets twice; keep one order.
        # Across adjacent buckets it meets once, left in the earlier bucket.
        & (~same_bucket | first_is_left))
    return pairs.select(
        F.col("l.employee_id").alias("employee_id"),
        F.col("l.activity_date").alias("activity_date"),
        F.when(first_is_left, l_id).otherwise(r_id).alias("first_id"),
        F.when(first_is_left, r_id).otherwise(l_id).alias("second_id"),
        F.floor(F.abs(l_us - r_us) / F.lit(1_000_000)).cast("long").alias("seconds_apart"),
    )


def held_by(run: dt.date, date_col: str = "activity_date", months: int = 12) -> Column:
    """Whether the trailing window of ``run`` holds a date: run - months <= date <= run (calendar months)."""
    return F.col(date_col).between(date_lit(months_back(run, months)), date_lit(run))


def within_windows(activities: DataFrame, run_dates: list[dt.date], months: int = 12) -> DataFrame:
    """The records of a key and a date from the first window to the last run.

    The filter reaches the scan.  Of a log stored by month (``activity_month``),
    only the months of the span are read.
    """
    first, last = months_back(min(run_dates), months), max(run_dates)
    span = F.col("employee_id").isNotNull() & F.col("activity_date").between(date_lit(first), date_lit(last))
    if "activity_month" in activities.columns:
        span &= F.col("activity_month").between(date_lit(first.replace(day=1)), date_lit(last))
    return activities.where(span)


def counts_per_run(records: DataFrame, run_dates: list[dt.date],
                   **conditions: Callable[[dt.date], Column]) -> DataFrame:
    """Per run date and key, the number of records that meet each condition on the run date.

    A record is looked at once and never copied: every run has a counter of its
    own in one partial aggregate by ``employee_id``, which is null for none of
    the records, and only the finished counters of a key become rows.  Keys
    without any such record at a run have no row for it.
    """
    counted = records.groupBy("employee_id").agg(*[
        F.array(*[F.count_if(condition(d)) for d in run_dates]).alias(name) for name, condition in conditions.items()])
    runs = F.array(*[F.lit(d) for d in run_dates]).alias("run_date")
    rows = counted.select("employee_id", F.inline(F.arrays_zip(runs, *conditions)))
    return rows.where(" + ".join(conditions) + " > 0").select("run_date", "employee_id", *conditions)


def window_runs(date_col: str, run_dates: list[dt.date], months: int = 12) -> Column:
    """The run dates whose trailing ``months`` window holds ``date_col``:
    run d holds x when d - months <= x <= d (calendar months)."""
    pairs = F.array(*[
        F.struct(F.lit(d).alias("run_date"), F.lit(months_back(d, months)).alias("start"))
        for d in run_dates
    ])
    x = F.col(date_col)
    return F.transform(
        F.filter(pairs, lambda p: (p["start"] <= x) & (x <= p["run_date"])),
        lambda p: p["run_date"],
    )


__all__ = [
    "dedup_activities", "duplicate_report", "near_duplicates", "window_runs",
    "held_by", "within_windows", "counts_per_run", "MICROS_PER_DAY",
]
