"""Stored tables (CSV round trip, partitioned writes, reruns) and seeded
activity generation."""

import datetime as dt
import os

from pyspark.sql import functions as F

import comparing
from comparing import data_dir
from perkline.plans import generation, oracle, storage
from perkline.registry import QUERIES
from perkline.sources import files

SQL = oracle.all_sql()
SCHEMA = storage.ACTIVITY_SCHEMA


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up records with awkward text for the test.
    ts = dt.datetime(2024, 3, 1, 12, 30, 15, 123456)
    rows = [
        ("a1", "k1", dt.date(2024, 3, 1), "Vélo", 30, 5.5, 200, 'He said "hi", then left', ts),
        ("a2", " k2 ", dt.date(2024, 3, 2), "", 0, -1.25, None, "line one\nline two", ts),
        ("a3", None, None, None, None, None, None, "", ts),
        ("a4", "k4", dt.date(2024, 3, 4), "  padded  ", 10, float("nan"), 5, "emoji 🚴‍♀️ and ; , \t tab", ts),
        ("a4", "k4", dt.date(2024, 3, 4), "  padded  ", 10, float("nan"), 5, "emoji 🚴‍♀️ and ; , \t tab", ts),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(spark.createDataFrame([("old",) * 1], "x string"), path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, SCHEMA)
    assert sorted(comparing.spark_rows(back), key=repr) == sorted(comparing.spark_rows(df), key=repr)


def test_activities_csv_export_equals_table(spark, tables_dir):
    df = QUERIES["activities_csv_export"](spark, data_dir("odd"))
    assert comparing.diff(df, comparing.duck(data_dir("odd")), SQL["activities_csv_export"]) == ""


def test_lake_rerun_replaces_only_written_months(spark, tmp_path):
    acts = spark.read.parquet(os.path.join(data_dir("sf0.001"), "activities.parquet"))
    target = str(tmp_path / "lake")
    storage.write_activity_lake(acts, target)
    first = {r.activity_month: r.row_count for r in storage.lake_partitions(spark, target).collect()}
    storage.write_activity_lake(acts, target)
    assert {r.activity_month: r.row_count for r in storage.lake_partitions(spark, target).collect()} == first
    assert sum(first.values()) == acts.count()
    may = dt.date(2024, 5, 1)
    storage.write_activity_lake(acts.where(F.col("activity_date") == dt.date(2024, 5, 2)), target)
    after = {r.activity_month: r.row_count for r in storage.lake_partitions(spark, target).collect()}
    assert after[may] == acts.where(F.col("activity_date") == dt.date(2024, 5, 2)).count()
    assert {m: n for m, n in after.items() if m != may} == {m: n for m, n in first.items() if m != may}


def test_payroll_history_laws(spark, tables_dir):
    hist = QUERIES["payroll_history_append"](spark, data_dir("odd"))
    emp_rows = spark.read.parquet(os.path.join(data_dir("odd"), "employees.parquet")).count()
    per_run = {r.run_date: r["count"] for r in hist.groupBy("run_date").count().collect()}
    assert len(per_run) == 13 and set(per_run.values()) == {emp_rows}
    spread = hist.groupBy("employee_id", "gross_salary", "bonus_amount").agg(
        F.countDistinct("run_date").alias("runs"))
    assert spread.where(F.col("runs") > 13).count() == 0


def test_payroll_history_rerun_replaces_one_run(spark, tmp_path):
    emp = spark.read.parquet(os.path.join(data_dir("sf0.001"), "employees.parquet"))
    acts = spark.read.parquet(os.path.join(data_dir("sf0.001"), "activities.parquet"))
    target = str(tmp_path / "history")
    runs = [dt.date(2024, 12, 15), dt.date(2025, 1, 15), dt.date(2025, 2, 15)]
    storage.write_payroll_history(emp, acts, target, runs)
    before = sorted(comparing.spark_rows(spark.read.parquet(target)))
    storage.write_payroll_history(emp, acts, target, [dt.date(2025, 1, 15)])
    assert sorted(comparing.spark_rows(spark.read.parquet(target))) == before
    assert spark.read.parquet(target).select("run_date").distinct().count() == 3


def test_incremental_upsert_equals_full_recompute(spark, tables_dir):
    got = QUERIES["payroll_incremental_upsert"](spark, data_dir("odd"))
    assert comparing.diff(got, comparing.duck(data_dir("odd")), SQL["payroll_incremental_upsert"]) == ""


def _generated(spark, partitions, seed=42):
    src = generation.source_fallback(spark, data_dir("sf0.001")).repartition(partitions)
    return generation.generate_activities(spark, src, seed=seed)


def test_generation_is_repeatable_at_any_partitioning(spark):
    a = sorted(comparing.spark_rows(_generated(spark, 1)))
    b = sorted(comparing.spark_rows(_generated(spark, 7)))
    assert a == b
    c = sorted(comparing.spark_rows(_generated(spark, 3, seed=43)))
    assert a != c


def test_generation_laws(spark):
    g = _generated(spark, 4).cache()
    keys = spark.read.parquet(os.path.join(data_dir("sf0.001"), "employees.parquet")) \
        .where(F.col("employee_id").isNotNull()).select("employee_id").distinct().count()
    per_key = g.groupBy("employee_id").count()
    assert per_key.where(F.col("count") >= 15).count() == min(20, keys)
    assert per_key.where((F.col("count") > 12) & (F.col("count") < 15)).count() == 0
    assert per_key.agg(F.max("count")).first()[0] <= 30
    assert g.select("activity_id").distinct().count() == g.count()
    assert g.where(~F.col("activity_id").rlike(
        "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    s = g.agg(F.min("activity_date"), F.max("activity_date"), F.min("duration_min"), F.max("duration_min"),
              F.min("distance_km"), F.max("distance_km"), F.min("calories_kcal"), F.max("calories_kcal")).first()
    assert s[0] >= dt.date(2024, 6, 15) and s[1] <= dt.date(2025, 6, 15)
    assert 20 <= s[2] and s[3] <= 120 and 2 <= s[4] and s[5] <= 25 and 150 <= s[6] and s[7] <= 1200
    sports = {r.sport for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "sport_declarations.parquet"))
              .where(F.col("sport").isNotNull()).select("sport").distinct().collect()}
    assert {r.activity_type for r in g.select("activity_type").distinct().collect()} <= sports


def test_source_fallback_when_a_table_is_absent(spark, tmp_path):
    only_roster = tmp_path / "partial"
    only_roster.mkdir()
    os.symlink(os.path.join(data_dir("sf0.001"), "employees.parquet"), only_roster / "employees.parquet")
    got = {(r.kind, r.item_value, r.fallback) for r in QUERIES["source_fallback"](spark, str(only_roster)).collect()}
    assert got == {("employee_id", k, True) for k in ["59019", "19841", "56482", "21886", "81001"]} | \
        {("sport", s, True) for s in ["Course à pied", "Vélo", "Marche"]}


def test_generation_job_writes_csv(spark, tables_dir):
    out = QUERIES["activity_generation_job"](spark, data_dir("sf0.001"))
    direct = generation.generate_activities(spark, generation.source_fallback(spark, data_dir("sf0.001")))
    assert sorted(comparing.spark_rows(out)) == sorted(comparing.spark_rows(direct))


def test_default_sports_when_none_is_declared(spark, tmp_path):
    d = tmp_path / "nosports"
    d.mkdir()
    os.symlink(os.path.join(data_dir("sf0.001"), "employees.parquet"), d / "employees.parquet")
    # Made-up declarations that name no sport.
    spark.createDataFrame([("1", None, dt.date(2024, 1, 1))], "employee_id string, sport string, declared_on date") \
        .write.parquet(str(d / "sport_declarations.parquet"))
    domain = [(r.sport_rank, r.sport) for r in QUERIES["declared_sport_domain"](spark, str(d)).collect()]
    assert sorted(domain) == [(1, "Course à pied"), (2, "Marche"), (3, "Natation"), (4, "Vélo")]
    src = {(r.kind, r.item_value, r.fallback) for r in QUERIES["source_fallback"](spark, str(d)).collect()}
    assert {x for x in src if x[0] == "sport"} == {("sport", s, True) for s in
                                                    ["Course à pied", "Vélo", "Marche", "Natation"]}
    assert all(not fb for kind, _v, fb in src if kind == "employee_id")


def test_payroll_history_counts_never_decrease(spark, tables_dir):
    from pyspark.sql import Window

    hist = QUERIES["payroll_history_append"](spark, data_dir("sf0.001"))
    keys = spark.read.parquet(os.path.join(data_dir("sf0.001"), "employees.parquet")) \
        .where(F.col("employee_id").isNotNull()).groupBy(F.lower("employee_id").alias("employee_id")).count() \
        .where("count = 1").select("employee_id")
    h = hist.join(keys, "employee_id", "left_semi")
    prev = F.lag("activity_count").over(Window.partitionBy("employee_id").orderBy("run_date"))
    assert h.withColumn("prev", prev).where(F.col("activity_count") < F.col("prev")).count() == 0
    assert h.select("employee_id").distinct().count() == keys.count()
