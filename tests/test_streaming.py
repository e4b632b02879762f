"""Streaming jobs over staged multi-file sources: results equal the batch
definitions, across several micro-batches, restarts and replays."""

import os

import duckdb
import pyarrow.parquet as pq

import comparing
from comparing import data_dir
from perkline.plans import oracle
from perkline.sources import tables
from perkline.streaming import activity_streams as S
from perkline.streaming import incremental
from perkline.streaming.sources import folder_stream

SF = "odd"
SQL = oracle.all_sql()


def stage(sql_rows, folder, chunks):
    """Write ``chunks`` Parquet files in order (one micro-batch each)."""
    os.makedirs(folder, exist_ok=True)
    tbl = duckdb.sql(sql_rows).to_arrow_table()
    n = tbl.num_rows
    bounds = [round(i * n / chunks) for i in range(chunks + 1)]
    for i in range(chunks):
        pq.write_table(tbl.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i:04d}.parquet"))


def activities_in_arrival_order(extra=""):
    return (f"SELECT * FROM read_parquet('{data_dir(SF)}/activities.parquet') {extra} "
            "ORDER BY logged_at, activity_id")


def run_dedup(spark, src, target, ckpt):
    S.run_dedup(folder_stream(spark, src, S.ACTIVITY_SCHEMA, max_files_per_trigger=1), target, ckpt)


def test_incremental_ingest_takes_late_records_of_a_committed_day(spark, tmp_path):
    acts = tables.activities(spark, data_dir(SF))
    root = str(tmp_path / "ingest")
    morning = acts.where("hour(logged_at) < 12")
    incremental.run_incremental_ingest(spark, morning, root)
    out = incremental.run_incremental_ingest(spark, acts, root)
    assert out.count() == out.select("activity_id").distinct().count() == acts.select("activity_id").distinct().count()


def test_daily_totals_restart(spark, tmp_path):
    src, silver = str(tmp_path / "src"), str(tmp_path / "silver")
    ck1, ck2, target = str(tmp_path / "ck1"), str(tmp_path / "ck2"), str(tmp_path / "daily")
    stage(activities_in_arrival_order("WHERE logged_at < TIMESTAMPTZ '2024-09-01 00:00:00+00'"), src + "_a", 2)
    stage(activities_in_arrival_order("WHERE logged_at >= TIMESTAMPTZ '2024-09-01 00:00:00+00'"), src + "_b", 2)
    os.makedirs(src)
    for name in sorted(os.listdir(src + "_a")):
        os.replace(os.path.join(src + "_a", name), os.path.join(src, "a-" + name))
    run_dedup(spark, src, silver, ck1)
    S.run_daily_totals(spark, silver, target, ck2)
    for name in sorted(os.listdir(src + "_b")):
        os.replace(os.path.join(src + "_b", name), os.path.join(src, "b-" + name))
    run_dedup(spark, src, silver, ck1)
    daily = S.run_daily_totals(spark, silver, target, ck2)
    assert comparing.diff(daily, comparing.duck(data_dir(SF)), SQL["daily_activity_stream_totals"]) == ""
