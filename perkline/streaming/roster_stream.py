"""Streaming upsert of the HR change feed into the roster table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from perkline.operators import cdc
from perkline.session import checkpoint_root, table_path
from perkline.sources import tables
from perkline.streaming.sources import table_stream
from perkline.streaming.versioned import VersionedTable

CHANGE_SCHEMA = (
    "change_id bigint, employee_id string, op string, changed_at timestamp, gross_salary decimal(12,2), "
    "home_address string, commute_mode string, commute_km double"
)


def run_roster_upsert(spark: SparkSession, roster: DataFrame, changes: DataFrame, target: str,
                      checkpoint: str) -> DataFrame:
    """Apply a stream of changes to the versioned roster at ``target``.

    Each micro-batch keeps, per key, only events newer than the version
    already applied, so repeats and late, older events change nothing and a
    replayed batch is harmless.
    """
    table = VersionedTable(spark, target)
    table.initialise(cdc.versioned(roster))
    q = (changes.writeStream.foreachBatch(table.batch_writer(cdc.upsert_newer))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return cdc.current_rows(table.read())


def roster_change_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = uuid.uuid4().hex
    target = table_path(spark, f"roster_stream/{run}")
    ckpt = os.path.join(checkpoint_root(spark), "streams", f"roster-{run}")
    return run_roster_upsert(spark, tables.employees(spark, data_dir),
                             table_stream(spark, data_dir, tables.ROSTER_CHANGES, CHANGE_SCHEMA), target, ckpt)
