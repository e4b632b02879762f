"""Operators on skewed input: one key holding a third of all rows, and a
large group of identical sessions, checked against brute force."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from perkline.operators.activities import near_duplicates
from perkline.operators.topk import smallest_k_per_key
from perkline.plans.activity_reports import first_eligible_dates


def test_salted_top_k_on_a_hot_key(spark):
    rows = [("hot", (i * 7919) % 5003, f"id{i}") for i in range(3000)]
    rows += [(f"k{j}", (j * 31 + i) % 97, f"x{j}-{i}") for j in range(200) for i in range(30)]
    df = spark.createDataFrame(rows, "employee_id string, us long, activity_id string").repartition(8)
    got = {r.employee_id: [(t.us, t.activity_id) for t in r.top]
           for r in smallest_k_per_key(df, "employee_id", ["us", "activity_id"], 15, tie="activity_id").collect()}
    want = {}
    for key, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        want[key] = sorted((us, aid) for _k, us, aid in group)[:15]
    assert got == want


SCHEMA = ("activity_id string, employee_id string, activity_date date, activity_type string, duration_min int, "
          "distance_km double, calories_kcal int, logged_at timestamp")


def test_band_join_on_a_large_group_of_identical_sessions(spark):
    start = dt.datetime(2025, 3, 1, 6, 0, 0)
    # Made-up records: 300 identical sessions two minutes apart, plus noise.
    rows = [(f"s{i:03d}", "shared", dt.date(2025, 3, 1), None, 30, None, 200, start + dt.timedelta(seconds=120 * i))
            for i in range(300)]
    rows += [(f"n{i}", f"k{i % 5}", dt.date(2025, 3, 1), "Yoga", 30 + i, 1.0, 100, start) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.first_id, r.second_id): r.seconds_apart for r in near_duplicates(df).collect()}
    want = {}
    for a, b in itertools.combinations(rows, 2):
        same = a[1] == b[1] and all(x == y for x, y in zip(a[2:7], b[2:7]))
        gap = abs((a[7] - b[7]).total_seconds())
        if same and gap <= 900:
            first, second = (a, b) if (a[7], a[0]) < (b[7], b[0]) else (b, a)
            want[(first[0], second[0])] = int(gap)
    assert got == want and len(want) == sum(min(7, 299 - i) for i in range(300))


def test_first_eligible_dates_for_a_hot_key(spark):
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(400):  # the hot key: one to three records a day
        day = base + dt.timedelta(days=i)
        for j in range(1 + i % 3):
            rows.append((f"h{i}-{j}", "hot", day, dt.datetime(2024, 1, 1)))
    for i in range(20):  # a sparse key that reaches 15 only late
        rows.append((f"s{i}", "sparse", base + dt.timedelta(days=25 * i), dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "activity_id string, employee_id string, activity_date date, logged_at timestamp")
    got = {r.employee_id: (r.first_eligible_date, r.count_on_that_date) for r in first_eligible_dates(df).collect()}

    def months_back(d):
        y, m = (d.year - 1, d.month)
        for day in (d.day, 30, 29, 28):
            try:
                return dt.date(y, m, day)
            except ValueError:
                pass

    want = {}
    for key in ("hot", "sparse"):
        dates = sorted(r[2] for r in rows if r[1] == key)
        for d in sorted(set(dates)):
            n = sum(1 for x in dates if months_back(d) <= x <= d)
            if n >= 15:
                want[key] = (d, n)
                break
    assert got == want
    assert df.where(F.col("employee_id") == "hot").count() > len(rows) / 3
