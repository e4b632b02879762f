"""Column expressions and helpers on small made-up values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from perkline.functions.dates import monthly_run_dates, months_back, ts_lit, utc_date, utc_midnight, week_monday
from perkline.functions.labels import canonical_text
from perkline.functions.money import round_money
from perkline.functions.text import contains_any, is_blank, normalize_key, normalize_label
from perkline.policy import Policy


def test_calendar_months():
    assert months_back(dt.date(2024, 2, 29), 12) == dt.date(2023, 2, 28)
    assert months_back(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)
    assert months_back(dt.date(2025, 6, 15), 12) == dt.date(2024, 6, 15)
    runs = monthly_run_dates(dt.date(2024, 6, 15), dt.date(2025, 6, 15))
    assert len(runs) == 13 and runs[0] == dt.date(2024, 6, 15) and runs[-1] == dt.date(2025, 6, 15)


def test_months_back_matches_add_months(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.m for r in df.select(F.add_months("d", -12).alias("m")).collect()]
    assert got == [months_back(d, 12) for d in days]


def test_utc_dates_ignore_the_session_time_zone(spark):
    # The test session runs in Pacific/Auckland (UTC+12/13).
    inst = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    r = spark.range(1).select(
        utc_date(ts_lit(inst)).alias("d"),
        F.unix_micros(utc_midnight(F.lit(dt.date(2025, 1, 2)))).alias("m"),
        week_monday(F.lit(dt.date(2025, 1, 5))).alias("w"),
    ).first()
    assert r.d == dt.date(2025, 1, 1)
    assert r.m == int(dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert r.w == dt.date(2024, 12, 30)


def test_round_money_is_half_even_on_the_binary_value(spark):
    vals = [1500.125, 0.125, 0.135, 2.675, -1.005, 31502.625, None]
    got = [r.x for r in spark.createDataFrame([(v,) for v in vals], "v double")
           .select(round_money("v").alias("x")).collect()]
    # The scaling happens in double: 2.675 * 100 is exactly 267.5 (rounds to
    # the even 268), while -1.005 * 100 falls just above -100.5.
    assert got == [1500.12, 0.12, 0.14, 2.68, -1.0, 31502.62, None]


def test_label_and_key_normalisation(spark):
    rows = [(" VELO ",), (" Vélo\t",), ("Marche/Running ",), (None,), ("   ",), ("EXT001",)]
    df = spark.createDataFrame(rows, "s string")
    got = [(r.n, r.k, r.a, r.b) for r in df.select(
        normalize_label("s").alias("n"), normalize_key("s").alias("k"),
        contains_any(normalize_label("s"), ["velo", "marche/running"]).alias("a"),
        is_blank("s").alias("b")).collect()]
    assert got == [("velo", " velo ", True, False), ("vélo", " vélo\t", False, False),
                   ("marche/running", "marche/running ", True, False), (None, None, False, True),
                   ("", "   ", False, True), ("ext001", "ext001", False, False)]


def test_canonical_labels():
    assert canonical_text("Vélo") == canonical_text("Vélo") == "velo"
    assert canonical_text("  COURSE   À  PIED ") == "course a pied"
    assert canonical_text("ﬁtness") == "fitness"
    assert canonical_text("") is None and canonical_text(None) is None


def test_policy_from_a_policy_row():
    row = {"policy_id": 5, "policy_name": "long caps", "bonus_rate": Decimal("0.040000"), "min_activities": 15,
           "daily_cost": Decimal("300.00"), "wellness_days": 3, "walk_cap_km": 20.0, "ride_cap_km": 35.0,
           "max_total_cost": Decimal("2000000.00"), "effective_from": dt.date(2025, 1, 1)}
    p = Policy.from_row(row)
    assert (p.bonus_rate, p.walk_cap_km, p.ride_cap_km, p.wellness_days) == (Decimal("0.04"), 20.0, 35.0, 3)
