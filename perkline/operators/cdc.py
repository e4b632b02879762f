"""Applying the HR change feed to a roster.

Events are deduplicated by ``change_id``; per key the last event wins,
ordered by ``changed_at`` then ``change_id``.  A delete removes the key, any
other op replaces every roster row of the key with the event's values.  The
result does not depend on the order in which events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.sources.tables import ROSTER_COLUMNS

VALUE_COLUMNS = ["gross_salary", "home_address", "commute_mode", "commute_km"]
# Bookkeeping columns of a versioned roster table.
VERSION_COLUMNS = ["_changed_at", "_change_id", "_deleted"]


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (re-deliveries are copies)."""
    rest = ["employee_id", "op", "changed_at", *VALUE_COLUMNS]
    return changes.groupBy("change_id").agg(F.min(F.struct(*rest)).alias("_e")).select(
        "change_id", *[F.col(f"_e.{c}").alias(c) for c in rest])


def last_events(changes: DataFrame) -> DataFrame:
    """The winning event per key: latest ``changed_at``, then largest id.

    ``max`` of a struct is a partial aggregate, so many events of one key
    collapse map-side.
    """
    ev = distinct_events(changes)
    order = ["changed_at", "change_id", "op", *VALUE_COLUMNS]
    return ev.groupBy("employee_id").agg(F.max(F.struct(*order)).alias("_l")).select(
        "employee_id", *[F.col(f"_l.{c}").alias(c) for c in order])


def apply_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Roster after upserting and deleting the keys the feed touches."""
    last = last_events(changes)
    kept = roster.select(*ROSTER_COLUMNS).join(last.select("employee_id"), "employee_id", "left_anti")
    upserts = last.where(F.col("op") != "delete").select(*ROSTER_COLUMNS)
    return kept.unionByName(upserts)


def versioned(roster: DataFrame) -> DataFrame:
    """A plain roster as a versioned table (no versions applied yet)."""
    return roster.select(
        *ROSTER_COLUMNS,
        F.lit(None).cast("timestamp").alias("_changed_at"),
        F.lit(None).cast("long").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )


def newer_rows(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows that a batch of events gives to a versioned roster, one for each key that changes.

    An event older than the version already applied to its key, or equal to
    it (a re-delivered id), changes nothing; deletes leave a tombstone that
    remembers their version, so a late, older insert cannot resurrect a key.
    """
    last = last_events(changes)
    current = state.where(F.col("_change_id").isNotNull()).select(
        "employee_id", F.struct("_changed_at", "_change_id").alias("_cur"))
    newer = last.join(current, "employee_id", "left").where(
        F.col("_cur").isNull() | (F.struct("changed_at", "change_id") > F.col("_cur")))
    return newer.select(
        *ROSTER_COLUMNS,
        F.col("changed_at").alias("_changed_at"),
        F.col("change_id").alias("_change_id"),
        (F.col("op") == "delete").alias("_deleted"),
    ).withColumn("gross_salary", F.when(~F.col("_deleted"), F.col("gross_salary")))


def upsert_newer(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of events to a versioned roster, idempotently."""
    added = newer_rows(state, changes)
    return state.join(added.select("employee_id"), "employee_id", "left_anti").unionByName(added)


def current_rows(state: DataFrame) -> DataFrame:
    """The live roster of a versioned table."""
    return state.where(~F.col("_deleted")).select(*ROSTER_COLUMNS)
