"""Erasing departed employees from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.text import normalize_label
from perkline.operators import cdc
from perkline.operators.joins import broadcast_if_small
from perkline.session import run_table_path
from perkline.sources import tables
from perkline.sources.versions import VERSION, VersionedTables

# Values of the activity log that tell whose record it is.
PERSONAL = ["employee_id", "description"]
DELETED_FROM = [tables.EMPLOYEES, tables.SPORT_DECLARATIONS, tables.HOME_LOCATIONS]


def departed_employees(changes: DataFrame) -> DataFrame:
    """Keys, as ``departed``, whose last event is a delete.

    Spellings of a key that differ in case or outer white space are one key.
    """
    events = changes.withColumn("employee_id", normalize_label("employee_id"))
    return cdc.last_events(events).where("op = 'delete'").select(F.col("employee_id").alias("departed"))


def erase_departed(stored: VersionedTables, changes: DataFrame) -> bool:
    """Take departed employees out of four stored tables; returns whether there was anything to erase.

    Their activity records stay for statistics, without key and description;
    their rows in the other tables go.  All tables change in one version: a run
    that stops on the way changes nothing, and the next one does the whole work.
    The folders of ``stored.superseded()`` still hold the erased data until they
    are removed.
    """
    departed = broadcast_if_small(departed_employees(changes), what="departed employees")
    of = normalize_label("employee_id") == F.col("departed")
    now = {name: stored.rows(name).drop(VERSION) for name in (tables.ACTIVITIES, *DELETED_FROM)}
    concerned = [name for name, rows in now.items() if not rows.join(departed, of, "left_semi").isEmpty()]
    version = stored.versions()[-1] + 1
    for name in concerned:
        if name == tables.ACTIVITIES:
            rows = now[name].join(departed, of, "left")
            kept = {c: F.when(F.col("departed").isNull(), F.col(c)) for c in PERSONAL}
            stored.put(name, rows.withColumns(kept).drop("departed"), version, whole=True)
        else:
            stored.put(name, now[name].join(departed, of, "left_anti"), version, whole=True)
    if concerned:
        stored.commit(version)
    return bool(concerned)


def departed_employee_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tables, erase departed employees from them, and return the activity log."""
    stored = VersionedTables(spark, run_table_path(spark, "personal_data"))
    for name in (tables.ACTIVITIES, *DELETED_FROM):
        stored.put(name, tables.read_table(spark, data_dir, name), 0, whole=True)
    stored.commit(0)
    erase_departed(stored, tables.roster_changes(spark, data_dir))
    return stored.rows(tables.ACTIVITIES).select(*tables.ACTIVITY_COLUMNS)
