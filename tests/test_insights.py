"""Open-ended analytics checked by held-out accuracy or brute force."""

import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from comparing import data_dir
from perkline.registry import QUERIES
from test_labels_and_sketches import canon, dedup, table


def test_eligibility_forecast_beats_baselines_on_held_out_outcomes(spark):
    df = QUERIES["wellness_eligibility_forecast"](spark, data_dir("sf0.01"))
    r = df.agg(
        F.avg((F.col("predicted_eligible") == F.col("actual_eligible")).cast("double")).alias("acc"),
        F.avg((~F.col("actual_eligible")).cast("double")).alias("always_no"),
        F.avg(((F.col("activities_so_far") >= 15) == F.col("actual_eligible")).cast("double")).alias("so_far"),
    ).first()
    assert r.acc >= 0.94 and r.acc > r.always_no and r.acc > r.so_far


def test_clusters_are_nearest_centre_assignments(spark):
    rows = QUERIES["employee_activity_clusters"](spark, data_dir("sf0.01")).toPandas()
    x = np.array(rows["scaled_features"].tolist())
    labels = rows["cluster"].to_numpy()
    centres = np.array([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    assert len(centres) == 4
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    keys = sorted(set(labels))
    assert (np.array([keys[i] for i in nearest]) == labels).mean() >= 0.99
    own = np.sqrt(((x - centres[[keys.index(k) for k in labels]]) ** 2).sum(axis=1))
    assert np.allclose(own, rows["distance_to_center"].to_numpy(), atol=1e-6)
    roster = duckdb.sql(f"SELECT count(DISTINCT employee_id) FROM read_parquet('{data_dir('sf0.01')}/employees.parquet')"
                        ).fetchall()[0][0]
    assert len(rows) == roster


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1] if s else None


def test_anomaly_scores_match_brute_force(spark):
    got = QUERIES["activity_anomaly_scores"](spark, data_dir("odd")).toPandas().set_index("activity_id")
    d = dedup(table("activities", "odd"))
    d["canonical_type"] = [canon(x) for x in d["activity_type"]]
    ok = d["duration_min"].notna() & (d["duration_min"] > 0)
    d["speed_kmh"] = np.where(ok, d["distance_km"] * 60.0 / d["duration_min"].where(ok, 1), np.nan)
    d["kcal_per_min"] = np.where(ok, d["calories_kcal"] / d["duration_min"].where(ok, 1), np.nan)
    assert len(got) == len(d)
    scores = {}
    for _, g in d.groupby(d["canonical_type"].fillna("\0"), dropna=False):
        zs = []
        for m in ["speed_kmh", "kcal_per_min", "duration_min"]:
            vals = g[m].dropna().astype(float)
            med = lower_median(vals.tolist())
            mad = lower_median((vals - med).abs().tolist()) if med is not None else None
            scale = mad * 1.4826 if mad else 0
            zs.append((g[m].astype(float) - med).abs() / scale if scale else pd.Series(np.nan, index=g.index))
        score = pd.concat(zs, axis=1).fillna(0.0).max(axis=1)
        scores.update(dict(zip(g["activity_id"], score)))
    for aid, s in scores.items():
        assert math.isclose(got.loc[aid, "score"], s, rel_tol=1e-9, abs_tol=1e-9)


def test_cost_forecast_history_and_trend(spark):
    df = QUERIES["cost_forecast_next_months"](spark, data_dir("sf0.01")).toPandas().sort_values("run_date")
    actual, forecast = df[df["kind"] == "actual"], df[df["kind"] == "forecast"]
    assert len(actual) == 12 and len(forecast) == 3
    d = data_dir("sf0.01")
    for _, r in actual.iterrows():
        run = r["run_date"]
        exact = duckdb.sql(f"""
            WITH c AS (SELECT employee_id k, count(*) n FROM read_parquet('{d}/activities.parquet')
                       WHERE activity_date BETWEEN DATE '{run}' - INTERVAL 12 MONTH AND DATE '{run}' GROUP BY 1)
            SELECT sum(CASE WHEN coalesce(e.commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
                                          AND e.employee_id IS NOT NULL, false)
                            THEN CAST(e.gross_salary AS DECIMAL(18,4)) * 0.05 ELSE 0 END
                       + CASE WHEN coalesce(c.n, 0) >= 15 THEN 1250 ELSE 0 END),
                   count(*) FILTER (WHERE coalesce(c.n, 0) >= 15)
            FROM read_parquet('{d}/employees.parquet') e LEFT JOIN c ON e.employee_id = c.k""").fetchall()[0]
        assert math.isclose(r["total_cost"], float(exact[0]), rel_tol=1e-9) and r["wellness_eligible"] == exact[1]
    x = np.arange(len(actual), dtype=float)
    slope, icpt = np.polyfit(x, actual["total_cost"].to_numpy(), 1)
    assert math.isclose(forecast["total_cost"].iloc[0], max(0.0, icpt + slope * len(actual)), rel_tol=1e-6)
