"""Sport-label and approximate queries, checked against brute force in pandas."""

import math
import unicodedata

import duckdb
import pandas as pd
import pytest

from comparing import data_dir
from perkline.registry import QUERIES

SF = "sf0.01"


def canon(label):
    """Independent statement of the canonical label rule."""
    if label is None or (isinstance(label, float) and math.isnan(label)):
        return None
    s = unicodedata.normalize("NFKD", label)
    s = "".join(c for c in s if not unicodedata.category(c).startswith("M")).lower()
    s = " ".join(s.split())
    return s or None


def table(name, sf=SF):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir(sf)}/{name}.parquet')").df()


def dedup(acts):
    return acts.sort_values(["activity_id", "logged_at"]).drop_duplicates("activity_id", keep="first")


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_canonical_examples():
    assert canon("Vélo") == canon("velo ") == canon("VELO") == "velo"
    assert canon("Vélo") == "velo"
    assert canon("  ") is None and canon(None) is None
    assert canon(canon("  Course  à   Pied ")) == "course a pied"


def test_activity_type_normalization(spark):
    got = {r["raw_label"]: r for r in rows(QUERIES["activity_type_normalization"](spark, data_dir(SF)))}
    acts, decl = table("activities"), table("sport_declarations")
    a = acts["activity_type"].value_counts(dropna=False)
    d = decl["sport"].value_counts(dropna=False)
    labels = set(a.index) | set(d.index)
    assert len(got) == len(labels)
    for lab in labels:
        key = None if (isinstance(lab, float) and math.isnan(lab)) or lab is None else lab
        r = got[key]
        assert r["canonical"] == canon(key)
        assert r["activity_rows"] == int(a.get(lab, 0)) and r["declaration_rows"] == int(d.get(lab, 0))
        if r["canonical"] is not None:
            assert canon(r["canonical"]) == r["canonical"]


def test_activity_type_summary(spark):
    got = {r["canonical_type"]: r for r in rows(QUERIES["activity_type_summary"](spark, data_dir(SF)))}
    d = dedup(table("activities"))
    d["c"] = [canon(x) for x in d["activity_type"]]
    total = len(d)
    groups = d.groupby(d["c"].fillna("\0null"), dropna=False)
    assert len(got) == groups.ngroups
    for key, g in groups:
        r = got[None if key == "\0null" else key]
        assert r["row_count"] == len(g)
        assert r["employees"] == g["employee_id"].dropna().nunique()
        mean = g["duration_min"].dropna().mean()
        assert (r["avg_duration_min"] is None and math.isnan(mean)) or math.isclose(r["avg_duration_min"], mean)
        assert math.isclose(r["total_km"], g["distance_km"].sum(skipna=True), abs_tol=1e-6)
        assert math.isclose(r["share"], len(g) / total)


def test_employee_activity_profile(spark):
    got = {r["employee_id"]: r for r in rows(QUERIES["employee_activity_profile"](spark, data_dir(SF)))}
    d = dedup(table("activities"))
    d = d[d["employee_id"].notna()].copy()
    d["t"] = [canon(x) for x in d["activity_type"]]
    assert set(got) == set(d["employee_id"])
    for key, g in d.groupby("employee_id"):
        r = got[key]
        assert r["activities"] == len(g)
        dates = g["activity_date"].dropna()
        assert r["first_date"] == (dates.min().date() if len(dates) else None)
        assert r["last_date"] == (dates.max().date() if len(dates) else None)
        assert r["distinct_types"] == g["t"].dropna().nunique()
        assert r["minutes"] == int(g["duration_min"].sum(skipna=True))
        assert r["kcal"] == int(g["calories_kcal"].sum(skipna=True))
        counts = g["t"].dropna().value_counts()
        if len(counts):
            top = counts.max()
            assert r["favourite_type"] == min(t for t, n in counts.items() if n == top)
        else:
            assert r["favourite_type"] is None


def test_declared_sport_match(spark):
    got = {r["employee_id"]: r for r in rows(QUERIES["declared_sport_match"](spark, data_dir(SF)))}
    decl = table("sport_declarations")
    decl["c"] = [canon(x) for x in decl["sport"]]
    declared = decl.dropna(subset=["c"]).groupby("employee_id")["c"].apply(lambda s: sorted(set(s)))
    d = dedup(table("activities"))
    d["c"] = [canon(x) for x in d["activity_type"]]
    assert set(got) == set(declared.index)
    for key, sports in declared.items():
        r = got[key]
        mine = d[d["employee_id"] == key]
        match = int(mine["c"].isin(sports).sum())
        assert r["declared"] == sports and r["logged_rows"] == len(mine) and r["matching_rows"] == match
        assert r["match_share"] == (match / len(mine) if len(mine) else None)


def rank_ok(values, v, level, tol):
    s = sorted(values)
    target = math.ceil(level * len(s))
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    return v in s and lo - tol <= target <= hi + tol


def test_duration_quantiles(spark):
    got = {r["canonical_type"]: r for r in rows(QUERIES["approx_duration_quantiles_by_type"](spark, data_dir(SF)))}
    a = table("activities")
    a = a[a["duration_min"] > 0].copy()
    a["c"] = [canon(x) for x in a["activity_type"]]
    for key, g in a.groupby(a["c"].fillna("\0null")):
        r = got[None if key == "\0null" else key]
        n = len(g)
        vals = g["duration_min"].tolist()
        assert r["row_count"] == n
        assert rank_ok(vals, r["p50_min"], 0.5, 0.01 * n) and rank_ok(vals, r["p90_min"], 0.9, 0.01 * n)


def test_active_employees_by_month(spark):
    got = {r["activity_month"]: r for r in rows(QUERIES["approx_active_employees_by_month"](spark, data_dir(SF)))}
    exact = duckdb.sql(f"""SELECT CAST(date_trunc('month', activity_date) AS DATE) m, count(DISTINCT employee_id) k,
        count(*) n FROM read_parquet('{data_dir(SF)}/activities.parquet')
        WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for m, k, n in exact:
        r = got[m]
        assert r["row_count"] == n
        assert r["active_employees"] == k if k <= 100 else abs(r["active_employees"] - k) <= 0.05 * k


def test_ingest_lag_percentiles(spark):
    got = rows(QUERIES["ingest_lag_percentiles"](spark, data_dir(SF)))
    lags = duckdb.sql(f"""SELECT (epoch_us(logged_at) - epoch(activity_date) * 1000000) / 3600e6 AS lag FROM (
        SELECT DISTINCT ON (activity_id) * FROM read_parquet('{data_dir(SF)}/activities.parquet')
        ORDER BY activity_id, logged_at) WHERE activity_date IS NOT NULL""").df()["lag"].tolist()
    assert [r["percentile"] for r in sorted(got, key=lambda r: r["percentile"])] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        nearest = min(lags, key=lambda x: abs(x - r["lag_hours"]))
        assert math.isclose(nearest, r["lag_hours"], rel_tol=1e-12, abs_tol=1e-9)
        assert rank_ok(lags, nearest, r["percentile"], 0.001 * len(lags))
