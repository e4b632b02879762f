"""Forward-looking and exploratory analytics: cost forecast, wellness
eligibility forecast, activity segments and anomaly scores.

These have no single right answer; each is built from Spark aggregates and
MLlib and is checked by held-out accuracy or a brute-force recomputation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.dates import date_lit, monthly_run_dates, months_back, week_monday, utc_midnight
from perkline.functions.labels import attach_canonical
from perkline.functions.money import to_money
from perkline.operators import rules
from perkline.operators.activities import counts_per_run, dedup_activities, held_by, within_windows
from perkline.operators.joins import broadcast_if_small
from perkline.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from perkline.session import cut_lineage
from perkline.sources import tables

# -- cost forecast -----------------------------------------------------------

FORECAST_HISTORY = (dt.date(2024, 7, 15), dt.date(2025, 6, 15))
FORECAST_HORIZON = 3


def _policy_row(spark: SparkSession, data_dir: str, policy_id: int = 1) -> Policy:
    """One policy's parameters (one row of the policy table, by unique id)."""
    rows = tables.benefit_policies(spark, data_dir).where(F.col("policy_id") == policy_id).limit(1).collect()
    return Policy.from_row(rows[0]) if rows else DEFAULT_POLICY


def monthly_cost_history(employees: DataFrame, activities: DataFrame, run_dates: list[dt.date],
                         policy: Policy) -> DataFrame:
    """Cost-rule totals as priced at each monthly run (window ending at the run)."""
    a = within_windows(activities, run_dates)
    counts = counts_per_run(a, run_dates, n=held_by)
    status = rules.commute_status("commute_mode", key="employee_id")
    roster = employees.select(
        "employee_id", to_money("gross_salary").alias("gross_salary"),
        rules.bonus_eligible_declared("commute_mode", status).alias("bonus_eligible"),
    ).withColumn("run_date", F.explode(F.array(*[F.lit(d) for d in run_dates])))
    j = roster.join(counts, ["run_date", "employee_id"], "left")
    well = F.coalesce(F.col("n"), F.lit(0)) >= policy.min_activities
    total = rules.total_cost(rules.bonus_cost("gross_salary", "bonus_eligible", policy), rules.wellness_cost(well, policy))
    return j.groupBy("run_date").agg(
        F.count_if(well).cast("long").alias("wellness_eligible"),
        F.count_if("bonus_eligible").cast("long").alias("bonus_eligible"),
        F.coalesce(F.sum(total), F.lit(0)).cast("double").alias("total_cost"),
    )


def cost_forecast_next_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast of monthly cost and eligible headcount.

    The history holds one row per run date, so the least-squares fit is a
    handful of sums; the forecast rows are generated from the one-row fit.
    """
    policy = _policy_row(spark, data_dir)
    runs = monthly_run_dates(*FORECAST_HISTORY)
    # One row per run date, used by the fit and as the actual rows: materialise
    # it so the log is expanded and aggregated once.
    hist = cut_lineage(monthly_cost_history(tables.employees(spark, data_dir), tables.activities(spark, data_dir),
                                            runs, policy))
    x = F.months_between(F.col("run_date"), F.lit(runs[0])).cast("double")
    h = hist.withColumn("x", x)

    def fit(y):
        n, sx, sy = F.count(F.lit(1)), F.sum("x"), F.sum(y)
        sxx, sxy = F.sum(F.col("x") * F.col("x")), F.sum(F.col("x") * F.col(y))
        slope = (n * sxy - sx * sy) / F.nullif(n * sxx - sx * sx, F.lit(0.0))
        return F.struct(F.coalesce(slope, F.lit(0.0)).alias("b"), sy / n, sx / n)

    coef = h.agg(fit("total_cost").alias("c"), fit("wellness_eligible").alias("w"), fit("bonus_eligible").alias("e"))
    last = runs[-1]
    future = [(k, dt.date(last.year + (last.month - 1 + k) // 12, (last.month - 1 + k) % 12 + 1, last.day))
              for k in range(1, FORECAST_HORIZON + 1)]
    rows = coef.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("run_date"), F.lit(float(len(runs) - 1 + k)).alias("x")) for k, d in future
    ])).alias("f"), "c", "w", "e")

    def predict(s):
        mean_y, mean_x = F.col(f"{s}.col2"), F.col(f"{s}.col3")
        return mean_y + F.col(f"{s}.b") * (F.col("f.x") - mean_x)

    forecast = rows.select(
        F.col("f.run_date").alias("run_date"), F.lit("forecast").alias("kind"),
        F.greatest(F.round(predict("w")), F.lit(0.0)).cast("long").alias("wellness_eligible"),
        F.greatest(F.round(predict("e")), F.lit(0.0)).cast("long").alias("bonus_eligible"),
        F.greatest(predict("c"), F.lit(0.0)).alias("total_cost"),
    )
    actual = hist.select("run_date", F.lit("actual").alias("kind"), "wellness_eligible", "bonus_eligible", "total_cost")
    return actual.unionByName(forecast)


# -- eligibility forecast --------------------------------------------------

ELIGIBILITY_WINDOW = (dt.date(2024, 6, 15), dt.date(2025, 6, 15))
ELIGIBILITY_CUTOFF = dt.date(2025, 1, 15)


def wellness_eligibility_forecast(spark: SparkSession, data_dir: str,
                                  window: tuple[dt.date, dt.date] = ELIGIBILITY_WINDOW,
                                  cutoff: dt.date = ELIGIBILITY_CUTOFF) -> DataFrame:
    """Predict reaching the threshold by the window end from activity so far.

    The projection extends each employee's pace since the window start,
    blended with their pace over the year before it.  The window lies in the
    past, so every row also carries the actual outcome for evaluation.
    """
    start, end = window
    t = DEFAULT_POLICY.min_activities
    prior_start = months_back(start, 12)
    d = dedup_activities(within_windows(tables.activities(spark, data_dir), [start, end]),
                         ["employee_id", "activity_date", "logged_at"])
    # What arrived after the cutoff was not known then, whatever its date.
    known = F.col("logged_at") < utc_midnight(F.date_add(F.lit(cutoff), 1))
    seen_by_cutoff = known & (F.col("activity_date") <= date_lit(cutoff))
    per_key = d.groupBy("employee_id").agg(
        F.count_if((F.col("activity_date") >= date_lit(start)) & seen_by_cutoff).alias("so_far"),
        F.count_if(known & (F.col("activity_date") >= date_lit(prior_start)) & (F.col("activity_date") < date_lit(start)))
        .alias("prior_year"),
        F.count_if((F.col("activity_date") >= date_lit(start)) & (F.col("activity_date") <= date_lit(end)))
        .alias("actual"),
    )
    elapsed = (cutoff - start).days + 1
    remaining = (end - cutoff).days
    year = (start - prior_start).days
    pace_now = F.col("so_far") / F.lit(float(elapsed))
    pace_prior = F.col("prior_year") / F.lit(float(year))
    pace = F.when(F.col("prior_year") > 0, 0.5 * pace_now + 0.5 * pace_prior).otherwise(pace_now)
    projected = F.col("so_far") + pace * F.lit(float(remaining))
    roster = tables.employees(spark, data_dir).select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    out = roster.join(per_key, "employee_id", "left").fillna(0, ["so_far", "prior_year", "actual"])
    return out.select(
        "employee_id",
        F.col("so_far").cast("long").alias("activities_so_far"),
        projected.cast("double").alias("projected_activities"),
        (projected >= t).alias("predicted_eligible"),
        F.col("actual").cast("long").alias("actual_activities"),
        (F.col("actual") >= t).alias("actual_eligible"),
    )


# -- segments --------------------------------------------------------------

CLUSTER_FEATURES = ["activities_12m", "active_weeks", "distinct_types", "avg_duration_min", "avg_distance_km"]
CLUSTER_K = 4
CLUSTER_SEED = 7


def activity_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster key: trailing-year volume, regularity, variety and effort."""
    cols = ["employee_id", "activity_date", "activity_type", "duration_min", "distance_km"]
    d = dedup_activities(within_windows(tables.activities(spark, data_dir), [as_of]), cols)
    per_key = d.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("activities_12m"),
        F.count_distinct(week_monday("activity_date")).alias("active_weeks"),
        F.count_distinct(F.lower(F.trim("activity_type"))).alias("distinct_types"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg(F.when(F.col("distance_km") >= 0, F.col("distance_km"))).alias("avg_distance_km"),
    )
    roster = tables.employees(spark, data_dir).select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return roster.join(per_key, "employee_id", "left").fillna(0.0).fillna(0)


def employee_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of employees by activity profile (MLlib, seeded)."""
    feats = activity_features(spark, data_dir)
    logged = feats.select("employee_id", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c)
                                           for c in CLUSTER_FEATURES])
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    # K-means passes over its input once per iteration: keep the (one row per
    # employee) feature table in memory instead of recomputing it each time.
    scaled = scaled.select("employee_id", "features").persist()
    model = KMeans(k=CLUSTER_K, seed=CLUSTER_SEED, maxIter=50, tol=1e-6, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    f = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(f, F.element_at(centers, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, v: acc + v))
    result = cut_lineage(out.select("employee_id", F.col("cluster").cast("int"), f.alias("scaled_features"),
                                    dist.alias("distance_to_center")).join(feats, "employee_id"))
    scaled.unpersist()
    return result


# -- anomaly scores ----------------------------------------------------------

MAD_SCALE = 1.4826


def activity_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores of speed, energy use and length within each sport.

    Per canonical sport the median and the median absolute deviation of each
    measure are grouped aggregates (partial, so a dominant sport is fine);
    a record's score is its largest absolute robust z-score.
    """
    d = dedup_activities(tables.activities(spark, data_dir))
    dur = F.col("duration_min")
    ok = dur.isNotNull() & (dur > 0)
    base = d.select(
        "activity_id", "employee_id", "activity_type", "duration_min",
        F.when(ok, F.col("distance_km") * 60.0 / dur).alias("speed_kmh"),
        F.when(ok, F.col("calories_kcal") / dur).cast("double").alias("kcal_per_min"),
    )
    # The narrow scored base feeds three passes (medians, deviations, scores):
    # materialise it once in the checkpoint folder instead of deduplicating
    # the log three times.
    base = cut_lineage(attach_canonical(base, "activity_type", "canonical_type"))
    measures = ["speed_kmh", "kcal_per_min", "duration_min"]
    # One row per sport: broadcast after a size check, since the records'
    # sport column is heavily skewed.
    med = broadcast_if_small(base.groupBy("canonical_type").agg(
        *[F.percentile_approx(F.col(m).cast("double"), 0.5, 10000).alias(f"med_{m}") for m in measures]),
        what="per-sport medians")
    with_med = base.join(med, base["canonical_type"].eqNullSafe(med["canonical_type"]), "left").drop(med["canonical_type"])
    mad = broadcast_if_small(with_med.groupBy("canonical_type").agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"med_{m}")), 0.5, 10000).alias(f"mad_{m}") for m in measures]),
        what="per-sport deviations")
    scored = with_med.join(mad, with_med["canonical_type"].eqNullSafe(mad["canonical_type"]), "left") \
        .drop(mad["canonical_type"])
    zs = {}
    for m in measures:
        scale = F.col(f"mad_{m}") * F.lit(MAD_SCALE)
        zs[m] = F.when(scale > 0, F.abs(F.col(m) - F.col(f"med_{m}")) / scale)
    score = F.greatest(*[F.coalesce(z, F.lit(0.0)) for z in zs.values()])
    return scored.select(
        "activity_id", "employee_id", "canonical_type", "speed_kmh", "kcal_per_min", "duration_min",
        zs["speed_kmh"].alias("z_speed"), zs["kcal_per_min"].alias("z_kcal"), zs["duration_min"].alias("z_duration"),
        score.alias("score"),
    )
