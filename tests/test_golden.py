"""Hand-worked cases: twelve employees at the edges of every rule."""

import datetime as dt
from decimal import Decimal

import pytest
from perkline.plans.costs import benefit_costs, qualified_employees, quality_report
from perkline.policy import DEFAULT_POLICY

AS_OF = dt.date(2024, 12, 31)
RECENT, OLD = dt.date(2023, 12, 31), dt.date(2023, 12, 30)

ROSTER = [
    # id, salary, mode, km, recent, untyped, old
    ("1", "30000", "Marche/running", 15.0, 15, 0, 0),
    ("2", "40000", "Marche/running", 15.1, 14, 0, 0),
    ("3", "50000", "Vélo/Trottinette/Autres", 25.0, 14, 1, 0),
    ("4", "36000", "Vélo/Trottinette/Autres", 25.1, 14, 0, 1),
    ("5", "32000", "Vélo", 3.0, 0, 0, 0),
    ("6", "33000", "Marche", 2.0, 16, 0, 0),
    ("7", "28000", " VELO ", 10.0, 1, 0, 0),
    ("8", "45000", "Transports en commun", 5.0, 30, 0, 0),
    ("9", "31000", None, 4.0, 0, 0, 0),
    ("10", "34000", "Marche/running", None, 0, 0, 0),
    ("11", "30002.50", "Marche/running", 1.0, 0, 0, 0),
    ("12", None, "Marche/running", 1.0, 0, 0, 0),
]

EMP_SCHEMA = "employee_id string, gross_salary decimal(12,2), home_address string, commute_mode string, commute_km double"
ACT_SCHEMA = "activity_id string, employee_id string, activity_date date, activity_type string, logged_at timestamp"


def _employees(spark, rows=ROSTER):
    return spark.createDataFrame(
        [(i, Decimal(s) if s else None, f"{i} rue du Test", m, km) for i, s, m, km, *_ in rows], EMP_SCHEMA)


def _activities(spark, rows=ROSTER):
    out, n = [], 0
    ts = dt.datetime(2024, 1, 1, 12)
    for i, _s, _m, _km, recent, untyped, old in rows:
        for day, typ, count in ((RECENT, "Course", recent), (RECENT, None, untyped), (OLD, "Course", old)):
            for _ in range(count):
                n += 1
                out.append((f"a{n}", i, day, typ, ts))
    out.append(("a-unknown", "99", RECENT, "Course", ts))
    return spark.createDataFrame(out, ACT_SCHEMA)


EXPECTED_PAYROLL = {
    "1": (15, True, True, 1500.00, 31500.00),
    "2": (14, False, False, 0.00, 40000.00),
    "3": (14, False, True, 2500.00, 52500.00),
    "4": (15, True, False, 0.00, 36000.00),
    "5": (0, False, False, 0.00, 32000.00),
    "6": (16, True, False, 0.00, 33000.00),
    "7": (1, False, True, 1400.00, 29400.00),
    "8": (30, True, False, 0.00, 45000.00),
    "9": (0, False, False, 0.00, 31000.00),
    "10": (0, False, False, 0.00, 34000.00),
    "11": (0, False, True, 1500.12, 31502.62),
    "12": (0, False, True, None, None),
}


EXPECTED_COSTS = {
    "1": ("Valide", 15, True, True, "1500", "1250", "2750"),
    "2": ("Valide", 14, False, True, "2000", "0", "2000"),
    "3": ("Valide", 15, True, True, "2500", "1250", "3750"),
    "4": ("Valide", 14, False, True, "1800", "0", "1800"),
    "5": ("Valide", 0, False, False, "0", "0", "0"),
    "6": ("Valide", 16, True, False, "0", "1250", "1250"),
    "7": ("Non-Valide", 1, False, False, "0", "0", "0"),
    "8": ("Non-Valide", 30, True, False, "0", "1250", "1250"),
    "9": ("Non-Valide", 0, False, False, "0", "0", "0"),
    "10": ("Valide", 0, False, True, "1700", "0", "1700"),
    "11": ("Valide", 0, False, True, "1500.125", "0", "1500.125"),
    "12": ("Valide", 0, False, True, None, "0", None),
}


def test_costs_golden(spark):
    q = qualified_employees(_employees(spark))
    status = {r.employee_id: r.commute_status for r in q.collect()}
    costs = benefit_costs(q, _activities(spark), DEFAULT_POLICY, AS_OF).collect()
    got = {}
    for r in costs:
        dec = [None if v is None else str(v.normalize() if v != 0 else Decimal(0))
               for v in (r.bonus_cost, r.wellness_cost, r.total_cost)]
        dec = [None if v is None else format(Decimal(v), "f") for v in dec]
        got[r.employee_id] = (status[r.employee_id], r.activity_count_12m, r.wellness_eligible, r.bonus_eligible, *dec)
    assert got == EXPECTED_COSTS
    total = sum((r.total_cost for r in costs if r.total_cost is not None), Decimal(0))
    assert total == Decimal("16000.125")


def test_quality_golden(spark):
    q = qualified_employees(_employees(spark))
    costs = benefit_costs(q, _activities(spark), DEFAULT_POLICY, AS_OF)
    report = {r.check_name: r.failures for r in quality_report(q, costs).collect()}
    assert report == {"employee_id_not_null": 0, "employee_id_unique": 0, "gross_salary_not_null": 1,
                      "gross_salary_positive": 0, "total_cost_budget": 0}


def test_budget_boundary(spark):
    q = qualified_employees(_employees(spark))
    costs = benefit_costs(q, _activities(spark), DEFAULT_POLICY, AS_OF)
    at = {r.check_name: r.failures for r in
          quality_report(q, costs, DEFAULT_POLICY.with_(max_total_cost=Decimal("16000.125"))).collect()}
    below = {r.check_name: r.failures for r in
             quality_report(q, costs, DEFAULT_POLICY.with_(max_total_cost=Decimal("16000"))).collect()}
    assert at["total_cost_budget"] == 0 and below["total_cost_budget"] == 1


def test_null_key_has_null_status_and_no_bonus(spark):
    emp = spark.createDataFrame([(None, Decimal("30000"), None, "Marche/running", 1.0)], EMP_SCHEMA)
    r = qualified_employees(emp).first()
    assert r.commute_status is None and r.bonus_eligible is False
