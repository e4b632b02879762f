"""Every employee's benefits, kept current from HR changes and activity records as they arrive.

Both feeds are read by one streaming query, so a micro-batch is a version of all
tables it changes: the roster, the accepted activity ids, the activity counts
and the benefits.  Each batch writes only what changed:

* roster rows of keys with a newer event (an older or repeated one changes nothing);
* activity records not accepted before, whatever their age.  Copies of a record
  share the time they were logged, so only ids of the batch's time span are looked up;
* counts of those records by key, to be added up on reading;
* the benefits of the keys that either feed touched.

Activity counts don't depend on the roster: records of unknown employees wait
there, and an employee who comes back regains them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.text import normalize_key
from perkline.operators import cdc
from perkline.operators.activities import dedup_activities
from perkline.plans.payroll import PAYROLL_COLUMNS, conform_roster, payroll_activity_counts, payroll_from_counts
from perkline.policy import DEFAULT_POLICY, Policy
from perkline.session import checkpoint_root, run_table_path
from perkline.sources import tables
from perkline.sources.versions import VersionedTables
from perkline.streaming.activity_streams import ACTIVITY_SCHEMA
from perkline.streaming.roster_stream import CHANGE_SCHEMA
from perkline.streaming.sources import table_stream

START = -1
# Versions merged on reading before the tables are written out in full.
COMPACT_AFTER = 24
FILES_PER_BATCH = 1000


class BenefitTables:
    """The stored benefits and the state behind them."""

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.policy = spark, policy
        self.tables = VersionedTables(spark, root)

    def start(self, roster: DataFrame) -> None:
        """Begin with a roster and no activities, unless begun before."""
        if self.tables.versions():
            return
        nothing = self.spark.createDataFrame([], "activity_id string, logged_at timestamp")
        no_counts = self.spark.createDataFrame([], "employee_id string, activity_count long")
        self.tables.put("accepted", nothing, START)
        self.tables.put("counts", no_counts, START)
        self.tables.put("roster", cdc.versioned(roster), START)
        self.tables.put("benefits", self._benefits(roster, no_counts), START)
        self.tables.commit(START)

    def _benefits(self, roster: DataFrame, counts: DataFrame) -> DataFrame:
        return payroll_from_counts(conform_roster(roster, self.policy), counts, self.policy).withColumn(
            "_deleted", F.lit(False))

    def _totals(self, version: int | None = None) -> DataFrame:
        return self.tables.rows("counts", version).groupBy("employee_id").agg(
            F.sum("activity_count").alias("activity_count"))

    def _accept(self, activities: DataFrame, version: int) -> DataFrame:
        """Store the records that were not accepted before; returns them."""
        arrived = dedup_activities(activities, ["employee_id", "activity_type"])
        first, last = arrived.agg(F.min("logged_at"), F.max("logged_at")).first()
        span = F.col("logged_at").isNull() | F.col("logged_at").between(F.lit(first), F.lit(last))
        known = self.tables.rows("accepted").where(span).select("activity_id")
        # Sorted by time, so that later lookups skip the files of other days.
        new = arrived.join(known, "activity_id", "left_anti").repartitionByRange("logged_at").sortWithinPartitions("logged_at")
        return self.tables.put("accepted", new, version)

    def apply(self, changes: DataFrame, activities: DataFrame, version: int) -> None:
        """Take in a batch of both feeds as one version; a version that is there already stays as it is."""
        committed = self.tables.versions()
        if version in committed:
            return
        counts = self.tables.put("counts", payroll_activity_counts(self._accept(activities, version)), version)
        newer = self.tables.put("roster", cdc.newer_rows(self.tables.latest("roster", "employee_id"), changes), version)
        touched = counts.select("employee_id").union(newer.select(normalize_key("employee_id"))).distinct()
        roster = cdc.current_rows(self.tables.latest("roster", "employee_id", version))
        roster = roster.withColumn("_k", normalize_key("employee_id")).join(
            touched.withColumnRenamed("employee_id", "_k"), "_k", "left_semi").drop("_k")
        totals = self._totals(version).join(touched, "employee_id", "left_semi")
        benefits = self._benefits(roster, totals)
        gone = touched.join(roster.select(normalize_key("employee_id").alias("employee_id")), "employee_id", "left_anti")
        self.tables.put("benefits", benefits.unionByName(gone.withColumn("_deleted", F.lit(True)),
                                                         allowMissingColumns=True), version)
        self.tables.commit(version)
        if (len(committed) + 1) % COMPACT_AFTER == 0:
            self.compact()

    def compact(self) -> None:
        """Write roster, counts and benefits out in full, so that reading merges fewer versions."""
        self.tables.compact("counts", self._totals())
        self.tables.compact("roster", self.tables.latest("roster", "employee_id"))
        self.tables.compact("benefits", self.tables.latest("benefits", "employee_id").where(~F.col("_deleted")))

    def current(self) -> DataFrame:
        """The benefits of everyone now on the roster."""
        return self.tables.latest("benefits", "employee_id").where(~F.col("_deleted")).select(*PAYROLL_COLUMNS)


def run_benefit_stream(spark: SparkSession, roster: DataFrame, changes: DataFrame, activities: DataFrame, target: str,
                       checkpoint: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Take in all that both streams have to offer; the next call with the same folders goes on from there."""
    store = BenefitTables(spark, target, policy)
    store.start(roster)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch.where("change IS NOT NULL").select("change.*"),
                    batch.where("activity IS NOT NULL").select("activity.*"), batch_id)

    both = changes.select(F.struct("*").alias("change")).unionByName(
        activities.select(F.struct("*").alias("activity")), allowMissingColumns=True)
    query = (both.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.current()


def benefit_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the HR change feed and the activity log into a new table of current benefits."""
    return run_benefit_stream(
        spark, tables.employees(spark, data_dir),
        table_stream(spark, data_dir, tables.ROSTER_CHANGES, CHANGE_SCHEMA, FILES_PER_BATCH),
        table_stream(spark, data_dir, tables.ACTIVITIES, ACTIVITY_SCHEMA, FILES_PER_BATCH),
        run_table_path(spark, "benefit_status"),
        os.path.join(checkpoint_root(spark), "streams", f"benefits-{uuid.uuid4().hex}"))
