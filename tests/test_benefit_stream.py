"""Current benefits from two feeds: any order, repeats, stops and compaction give the same table."""

import random

import pytest

import comparing
from comparing import data_dir
from perkline.plans import oracle
from perkline.sources import tables
from perkline.streaming import benefit_stream
from perkline.streaming.activity_streams import ACTIVITY_SCHEMA
from perkline.streaming.benefit_stream import BenefitTables, run_benefit_stream
from perkline.streaming.roster_stream import CHANGE_SCHEMA
from perkline.streaming.sources import folder_stream

SQL = oracle.all_sql()["benefit_status_stream"]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_repeats_and_batches_do_not_matter(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(benefit_stream, "COMPACT_AFTER", 2)
    d = data_dir("odd")
    store = BenefitTables(spark, str(tmp_path / "benefits"))
    store.start(tables.employees(spark, d))
    changes = tables.roster_changes(spark, d).randomSplit([1.0, 2.0, 1.0], seed)
    activities = tables.activities(spark, d).randomSplit([2.0, 1.0, 1.0], seed)
    nothing = changes[0].limit(0), activities[0].limit(0)
    batches = [(c, nothing[1]) for c in changes[:2]] + [(nothing[0], a) for a in activities[:2]]
    batches += [(changes[2], activities[2]), (changes[0], activities[1])]  # the last one repeats
    random.Random(seed).shuffle(batches)
    for number, batch in enumerate(batches):
        store.apply(*batch, number)
        store.apply(*batch, number)  # a replayed batch
    assert comparing.diff(store.current(), comparing.duck(d), SQL) == ""


def test_restart_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    d = data_dir("odd")
    folders = {"changes": str(tmp_path / "changes"), "activities": str(tmp_path / "activities")}
    parts = {"changes": tables.roster_changes(spark, d).randomSplit([1.0, 1.0], 3),
             "activities": tables.activities(spark, d).randomSplit([1.0, 1.0], 3)}

    def run():
        return run_benefit_stream(
            spark, tables.employees(spark, d), folder_stream(spark, folders["changes"], CHANGE_SCHEMA),
            folder_stream(spark, folders["activities"], ACTIVITY_SCHEMA), str(tmp_path / "benefits"),
            str(tmp_path / "checkpoint"))

    for name, path in folders.items():
        parts[name][0].write.parquet(path)
    run()
    for name, path in folders.items():
        parts[name][1].write.mode("append").parquet(path)
    # A batch that fails after it has written part of its tables.
    with monkeypatch.context() as broken:
        broken.setattr(benefit_stream.cdc, "current_rows", lambda state: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    assert comparing.diff(run(), comparing.duck(d), SQL) == ""


def test_a_returning_employee_regains_activities(spark, tmp_path):
    # Made-up events and records of one employee.
    def change(number, op):
        return spark.createDataFrame([(number, "9", op)], "change_id long, employee_id string, op string").selectExpr(
            "*", "timestamp_seconds(change_id) AS changed_at", "CAST(100 AS decimal(12,2)) AS gross_salary",
            "'' AS home_address", "'Voiture' AS commute_mode", "1D AS commute_km")

    roster = change(0, "insert").select(*tables.ROSTER_COLUMNS).limit(0)
    activity = spark.sql("SELECT 'a' AS activity_id, '9' AS employee_id, 'Yoga' AS activity_type, timestamp'2025-01-01' AS logged_at")
    store = BenefitTables(spark, str(tmp_path / "benefits"))
    store.start(roster)
    seen = []
    for number, (events, records) in enumerate([
            (change(1, "insert").limit(0), activity), (change(1, "insert"), activity), (change(3, "delete"), activity),
            (change(2, "insert"), activity.limit(0)), (change(4, "insert"), activity.limit(0))]):
        store.apply(events, records, number)
        seen.append([r.activity_count for r in store.current().collect()])
    assert seen == [[], [1], [], [], [1]]
