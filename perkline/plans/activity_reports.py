"""Reports over the activity log: dedup views, volumes, sport labels,
regularity, wellness progress over time and data lateness.

Two patterns recur to keep hot keys (a shared account may hold a large share
of the log) from landing in one task:

* counts are partially aggregated before any shuffle by employee key;
* window functions only run on pre-aggregated tables -- one row per key and
  day, key and week, or label and value -- never on raw records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.functions.dates import (
    MICROS_PER_DAY, MICROS_PER_HOUR, date_lit, month_start, monthly_run_dates, months_back, utc_date,
    utc_midnight, week_monday,
)
from perkline.functions.labels import canonical_label
from perkline.functions.text import normalize_key
from perkline.operators.activities import (
    counts_per_run, dedup_activities, duplicate_report, held_by, near_duplicates, window_runs, within_windows,
)
from perkline.operators.ranks import with_positions
from perkline.policy import DEFAULT_AS_OF, DEFAULT_SPORTS, DEFAULT_POLICY
from perkline.session import cut_lineage
from perkline.sources import tables


def _acts(spark, data_dir):
    return tables.activities(spark, data_dir)


def _roster_keys(spark, data_dir) -> DataFrame:
    """Distinct non-null roster keys, byte-exact."""
    return tables.employees(spark, data_dir).select("employee_id").where(F.col("employee_id").isNotNull()).distinct()


# -- dedup views -----------------------------------------------------------

def activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_activities(_acts(spark, data_dir))


def duplicate_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report(_acts(spark, data_dir))


def near_duplicate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["employee_id", "activity_date", "activity_type", "duration_min", "distance_km", "calories_kcal"]
    return near_duplicates(dedup_activities(_acts(spark, data_dir), cols))


# -- volumes ---------------------------------------------------------------

def monthly_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _acts(spark, data_dir).where(F.col("employee_id").isNotNull() & F.col("activity_date").isNotNull())
    return a.groupBy("employee_id", month_start("activity_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("activity_id").alias("distinct_ids"),
        F.coalesce(F.sum("duration_min"), F.lit(0)).cast("long").alias("minutes"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).cast("double").alias("km"),
    )


def top_active_employees(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         limit: int = 100) -> DataFrame:
    """The ``limit`` most active keys over the trailing twelve months.

    The ranking is a top-k (``TakeOrderedAndProject``), so only ``limit`` rows
    per partition travel; the roster lookup then joins against those rows.
    """
    d = dedup_activities(within_windows(_acts(spark, data_dir), [as_of]),
                         ["employee_id", "activity_date"])
    counts = d.groupBy("employee_id").agg(F.count(F.lit(1)).alias("activities"))
    # The top rows are used twice below; materialise them (at most ``limit``
    # rows) so the log is not ranked twice.
    top = cut_lineage(counts.orderBy(F.col("activities").desc(), F.col("employee_id").asc()).limit(limit))
    in_roster = (
        _roster_keys(spark, data_dir).join(F.broadcast(top.select("employee_id")), "employee_id", "left_semi")
        .withColumn("in_roster", F.lit(True))
    )
    ranked = top.join(in_roster, "employee_id", "left").withColumn(
        "rank_no",
        F.row_number().over(Window.orderBy(F.col("activities").desc(), F.col("employee_id").asc())).cast("int"),
    )
    return ranked.select("rank_no", "employee_id", "activities",
                         F.coalesce(F.col("in_roster"), F.lit(False)).alias("in_roster"))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records held by the top key and by the top 1% of keys.

    The top-1% share is read off the histogram of per-key counts (one row per
    distinct count value), so the ranking never sorts all keys.  The partial
    results are unioned and folded by one global aggregate.
    """
    # Key-sized and used twice (per-key rows and their histogram).
    per_key = cut_lineage(_acts(spark, data_dir).groupBy("employee_id").agg(F.count(F.lit(1)).alias("n")))
    named = F.col("employee_id").isNotNull()
    hist = per_key.where(named).groupBy("n").agg(F.count(F.lit(1)).alias("m"))
    w = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("m").over(w)).withColumn("keys", F.sum("m").over(Window.partitionBy(F.lit(1))))
    k = F.ceil(F.col("keys") / F.lit(100))
    take = F.greatest(F.lit(0), F.least(F.col("m"), k - (F.col("cum") - F.col("m"))))
    top_t = "struct<neg:bigint,employee_id:string>"
    parts = per_key.select(
        F.col("n").alias("rc"), F.when(named, 1).otherwise(0).alias("kc"),
        F.when(named, F.struct((-F.col("n")).alias("neg"), F.col("employee_id"))).alias("t"),
        F.lit(0).cast("long").alias("tr"),
    ).unionByName(hist.select(
        F.lit(0).cast("long").alias("rc"), F.lit(0).alias("kc"), F.lit(None).cast(top_t).alias("t"),
        (take * F.col("n")).cast("long").alias("tr"),
    ))
    g = parts.agg(F.coalesce(F.sum("rc"), F.lit(0)).cast("long").alias("row_count"),
                  F.coalesce(F.sum("kc"), F.lit(0)).cast("long").alias("key_count"),
                  F.min("t").alias("t"), F.coalesce(F.sum("tr"), F.lit(0)).alias("top_rows"))
    rc = F.col("row_count")
    return g.select(
        "row_count", "key_count",
        F.col("t.employee_id").alias("top_key"),
        (-F.col("t.neg")).cast("long").alias("top_key_rows"),
        ((-F.col("t.neg")) / rc).cast("double").alias("top_key_share"),
        F.when(rc > 0, F.col("top_rows") / rc).cast("double").alias("top_1pct_share"),
    )


def orphan_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity keys no roster key equals, and whether lower-casing rescues them."""
    a = _acts(spark, data_dir)
    per_key = a.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
    )
    roster = _roster_keys(spark, data_dir)
    orphans = per_key.join(roster, "employee_id", "left_anti")
    lowered = roster.select(normalize_key("employee_id").alias("_l")).distinct().withColumn("_hit", F.lit(True))
    out = orphans.withColumn("_l", normalize_key("employee_id")).join(lowered, "_l", "left")
    return out.select("employee_id", "row_count", "first_date", "last_date",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("case_match"))


def key_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys spelled differently across roster and log that only match when
    case is ignored."""
    roster = _roster_keys(spark, data_dir).withColumn("_in_roster", F.lit(True))
    act = _acts(spark, data_dir).where(F.col("employee_id").isNotNull()).groupBy("employee_id") \
        .agg(F.count(F.lit(1)).alias("_rows"))
    spell = roster.join(act, "employee_id", "full").withColumn("lowered_key", normalize_key("employee_id"))
    g = spell.groupBy("lowered_key").agg(
        F.count(F.lit(1)).alias("_spellings"),
        F.array_sort(F.collect_set(F.when(F.col("_in_roster"), F.col("employee_id")))).alias("roster_spellings"),
        F.array_sort(F.collect_set(F.when(F.col("_rows").isNotNull(), F.col("employee_id")))).alias("activity_spellings"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("activity_rows"),
        F.coalesce(F.sum(F.when(F.col("_in_roster"), F.col("_rows"))), F.lit(0)).cast("long").alias("exact_matched_rows"),
    )
    return g.where(F.col("_spellings") >= 2).drop("_spellings")


def implausible_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with implausible speed, energy use or length."""
    a = _acts(spark, data_dir)
    dur = F.col("duration_min")
    ok = dur.isNotNull() & (dur > 0)
    speed = F.when(ok, F.col("distance_km") * F.lit(60.0) / dur)
    kpm = F.when(ok, F.col("calories_kcal") / dur)
    flagged = a.withColumn("speed_kmh", speed.cast("double")).withColumn("kcal_per_min", kpm.cast("double"))
    rules = F.filter(F.array(
        F.when(F.col("speed_kmh") > 60, F.lit("too_fast")),
        F.when(F.col("kcal_per_min") > 20, F.lit("too_hot")),
        F.when(dur > 720, F.lit("too_long")),
    ), lambda r: r.isNotNull())
    out = flagged.withColumn("rules", rules).where(F.size("rules") > 0)
    # Exact repeats collapse after the filter, so only flagged rows shuffle.
    return out.dropDuplicates(["activity_id", *[c for c in tables.ACTIVITY_COLUMNS if c != "activity_id"]]).select(
        "activity_id", "employee_id", "activity_type", "speed_kmh", "kcal_per_min", "rules")


# -- sport labels ----------------------------------------------------------

def activity_type_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sport label of the log and the declarations, canonicalised.

    Labels are aggregated first; the Unicode canonicalisation (a pandas UDF)
    then runs once per distinct label.
    """
    a = _acts(spark, data_dir).select(F.col("activity_type").alias("raw_label"),
                                      F.lit(1).alias("_a"), F.lit(0).alias("_d"))
    d = tables.sport_declarations(spark, data_dir).select(F.col("sport").alias("raw_label"),
                                                          F.lit(0).alias("_a"), F.lit(1).alias("_d"))
    g = a.unionByName(d).groupBy("raw_label").agg(
        F.sum("_a").cast("long").alias("activity_rows"), F.sum("_d").cast("long").alias("declaration_rows"))
    return g.select("raw_label", canonical_label("raw_label").alias("canonical"), "activity_rows", "declaration_rows")


def activity_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per canonical sport over deduplicated records."""
    d = dedup_activities(_acts(spark, data_dir), ["employee_id", "activity_type", "duration_min", "distance_km"])
    by_raw = d.groupBy("activity_type", "employee_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_min").alias("dur_sum"),
        F.count("duration_min").alias("dur_n"),
        F.sum("distance_km").alias("km"),
    )
    canon = by_raw.withColumn("canonical_type", canonical_label("activity_type"))
    g = canon.groupBy("canonical_type").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count_distinct("employee_id").cast("long").alias("employees"),
        F.when(F.sum("dur_n") > 0, F.sum("dur_sum") / F.sum("dur_n")).cast("double").alias("avg_duration_min"),
        F.coalesce(F.sum("km"), F.lit(0.0)).cast("double").alias("total_km"),
    )
    return g.withColumn("share", (F.col("row_count") / F.sum("row_count").over(Window.partitionBy(F.lit(1))))
                        .cast("double"))


def _key_type_counts(spark, data_dir, extra: dict | None = None) -> DataFrame:
    """Dedup rows per (key, canonical type) with optional extra aggregates."""
    extra = extra or {}
    cols = ["employee_id", "activity_type", "activity_date", "duration_min", "distance_km", "calories_kcal"]
    d = dedup_activities(_acts(spark, data_dir), cols).where(F.col("employee_id").isNotNull())
    by_raw = d.groupBy("employee_id", "activity_type").agg(F.count(F.lit(1)).alias("n"),
                                                           *[v.alias(k) for k, v in extra.items()])
    return by_raw.withColumn("canonical", canonical_label("activity_type"))


def employee_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, span, variety and totals per activity key."""
    extra = {
        "first_date": F.min("activity_date"), "last_date": F.max("activity_date"),
        "minutes": F.sum("duration_min"), "km": F.sum("distance_km"), "kcal": F.sum("calories_kcal"),
    }
    kt = _key_type_counts(spark, data_dir, extra).groupBy("employee_id", "canonical").agg(
        F.sum("n").alias("n"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("minutes").alias("minutes"), F.sum("km").alias("km"), F.sum("kcal").alias("kcal"))
    fav = F.min(F.when(F.col("canonical").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("canonical"))))
    return kt.groupBy("employee_id").agg(
        F.sum("n").cast("long").alias("activities"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("canonical").cast("long").alias("distinct_types"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"),
        F.coalesce(F.sum("km"), F.lit(0.0)).cast("double").alias("km"),
        F.coalesce(F.sum("kcal"), F.lit(0)).cast("long").alias("kcal"),
        fav.alias("_fav"),
    ).withColumn("favourite_type", F.col("_fav.canonical")).drop("_fav")


def declared_sport_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared sports versus logged sports per employee."""
    decl = tables.sport_declarations(spark, data_dir).groupBy("employee_id", "sport").agg(F.count(F.lit(1)).alias("_n"))
    decl = decl.withColumn("canonical", canonical_label("sport")).where(F.col("canonical").isNotNull()) \
        .select("employee_id", "canonical").distinct()
    declared = decl.groupBy("employee_id").agg(F.array_sort(F.collect_set("canonical")).alias("declared"))
    logged = _key_type_counts(spark, data_dir).groupBy("employee_id", "canonical").agg(F.sum("n").alias("n"))
    flagged = logged.join(decl.withColumn("_hit", F.lit(True)), ["employee_id", "canonical"], "left")
    per_key = flagged.groupBy("employee_id").agg(
        F.sum("n").alias("logged_rows"),
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).alias("matching_rows"))
    out = declared.join(per_key, "employee_id", "left")
    logged_rows = F.coalesce(F.col("logged_rows"), F.lit(0)).cast("long")
    matching = F.coalesce(F.col("matching_rows"), F.lit(0)).cast("long")
    return out.select(
        "employee_id", "declared", logged_rows.alias("logged_rows"), matching.alias("matching_rows"),
        F.when(logged_rows > 0, matching / logged_rows).cast("double").alias("match_share"),
    )


def declared_sport_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct declared sports ranked by code point; the defaults if none."""
    sports = tables.sport_declarations(spark, data_dir).select("sport").where(F.col("sport").isNotNull()).distinct()
    if sports.isEmpty():
        sports = spark.createDataFrame([(s,) for s in DEFAULT_SPORTS], "sport string")
    return with_positions(sports, ["sport"]).select((F.col("position") + 1).cast("int").alias("sport_rank"), "sport")


def approx_duration_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of session length per canonical sport.

    Exact, from a histogram: rows are counted per (raw label, duration),
    the labels canonicalised, and the quantile read off cumulative counts per
    sport -- one row per distinct duration, whatever the log size.
    """
    a = _acts(spark, data_dir).where(F.col("duration_min") > 0)
    h = a.groupBy("activity_type", "duration_min").agg(F.count(F.lit(1)).alias("n"))
    h = h.withColumn("canonical_type", canonical_label("activity_type")) \
        .groupBy("canonical_type", "duration_min").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("canonical_type").orderBy("duration_min").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("cum", F.sum("n").over(w)).withColumn("tot", F.sum("n").over(Window.partitionBy("canonical_type")))

    def q(p):
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("tot") * F.lit(p)), F.col("duration_min")))

    return h.groupBy("canonical_type").agg(
        F.max("tot").cast("long").alias("row_count"),
        q(0.5).cast("int").alias("p50_min"),
        q(0.9).cast("int").alias("p90_min"),
    )


def approx_active_employees_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active keys per month from mergeable theta sketches.

    With 2^16 nominal entries a sketch is exact up to 65,536 keys and has a
    relative standard error of about 0.4% beyond.
    """
    a = _acts(spark, data_dir).where(F.col("employee_id").isNotNull() & F.col("activity_date").isNotNull())
    g = a.groupBy(month_start("activity_date").alias("activity_month")).agg(
        F.theta_sketch_agg("employee_id", 16).alias("_s"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return g.select("activity_month", F.round(F.theta_sketch_estimate("_s")).cast("long").alias("active_employees"),
                    "row_count")


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of arrival delay (hours from 00:00 UTC of the activity date)."""
    d = dedup_activities(_acts(spark, data_dir), ["activity_date", "logged_at"]).where(
        F.col("activity_date").isNotNull())
    lag = (F.unix_micros("logged_at") - F.unix_micros(utc_midnight("activity_date"))) / F.lit(float(MICROS_PER_HOUR))
    levels = [0.5, 0.9, 0.99, 0.999]
    q = d.agg(F.percentile_approx(lag, levels, 100000).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("percentile"),
                                           F.col("q").alias("lag_hours"))).alias("z")).select(
        F.col("z.percentile").cast("double").alias("percentile"),
        F.col("z.lag_hours").cast("double").alias("lag_hours"))


# -- regularity ------------------------------------------------------------

def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive active Monday-to-Sunday weeks per key.

    Gaps-and-islands over the distinct (key, week) table: consecutive weeks
    share ``week_index - row_number``.
    """
    a = _acts(spark, data_dir).where(F.col("employee_id").isNotNull() & F.col("activity_date").isNotNull())
    weeks = a.select("employee_id", week_monday("activity_date").alias("week")).distinct()
    idx = F.floor(F.unix_date("week") / 7)
    w = Window.partitionBy("employee_id").orderBy("week")
    runs = weeks.withColumn("_g", idx - F.row_number().over(w)).groupBy("employee_id", "_g").agg(
        F.count(F.lit(1)).alias("len"), F.min("week").alias("start"))
    best = F.min(F.struct((-F.col("len")).alias("neg"), F.col("start")))
    return runs.groupBy("employee_id").agg(
        F.sum("len").cast("int").alias("active_weeks"), best.alias("_b")
    ).select("employee_id", "active_weeks", (-F.col("_b.neg")).cast("int").alias("longest_streak_weeks"),
             F.col("_b.start").alias("longest_streak_start"))


# -- wellness over time ------------------------------------------------------

def wellness_progress(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Progress toward the wellness threshold over the trailing twelve months."""
    t = DEFAULT_POLICY.min_activities
    start = months_back(as_of, 12)
    a = _acts(spark, data_dir).where(
        (F.col("activity_date") >= date_lit(start)) & (F.col("activity_date") <= date_lit(as_of))
        & F.col("employee_id").isNotNull())
    c = a.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"), F.max("activity_date").alias("last_activity_date"))
    out = _roster_keys(spark, data_dir).join(c, "employee_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("employee_id", n.alias("activities_12m"),
                      F.greatest(F.lit(0), F.lit(t) - n).cast("long").alias("remaining"),
                      (n >= t).alias("eligible"), "last_activity_date")


SNAPSHOT_FIRST, SNAPSHOT_LAST = dt.date(2024, 6, 15), dt.date(2025, 6, 15)


def monthly_benefit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wellness eligibility recomputed at each monthly run date of the year.

    Records are counted for all runs at once; the roster is expanded to the run
    dates and joined to those counts.
    """
    runs = monthly_run_dates(SNAPSHOT_FIRST, SNAPSHOT_LAST)
    t = DEFAULT_POLICY.min_activities
    a = within_windows(_acts(spark, data_dir), runs)
    counts = counts_per_run(a, runs, n=held_by)
    grid = _roster_keys(spark, data_dir).select(F.explode(F.array(*[F.lit(d) for d in runs])).alias("run_date"),
                                                "employee_id")
    out = grid.join(counts, ["run_date", "employee_id"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("run_date", "employee_id", n.alias("activity_count_12m"), (n >= t).alias("wellness_eligible"))


def first_eligible_dates(activities: DataFrame, threshold: int = DEFAULT_POLICY.min_activities) -> DataFrame:
    """Per activity key: the first activity date whose trailing twelve-month
    count (deduplicated records) reached ``threshold``, and that count.

    Records are reduced to one row per (key, day) first; the trailing count at
    each active day is a range window over day numbers.  Twelve calendar
    months back is 365 or 366 days, so both frames are computed and the right
    one picked per day.  Keys that never reach the threshold are absent.
    """
    d = dedup_activities(activities, ["employee_id", "activity_date"]).where(
        F.col("employee_id").isNotNull() & F.col("activity_date").isNotNull())
    daily = d.groupBy("employee_id", "activity_date").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("_day", F.unix_date("activity_date"))
    base = Window.partitionBy("employee_id").orderBy("_day")
    span = F.datediff(F.col("activity_date"), F.add_months(F.col("activity_date"), -12))
    daily = daily.withColumn("_n365", F.sum("n").over(base.rangeBetween(-365, 0))) \
        .withColumn("_n366", F.sum("n").over(base.rangeBetween(-366, 0))) \
        .withColumn("n12", F.when(span == 366, F.col("_n366")).otherwise(F.col("_n365")))
    first = daily.where(F.col("n12") >= threshold).groupBy("employee_id").agg(
        F.min_by(F.struct("activity_date", "n12"), F.col("activity_date")).alias("_f"))
    return first.select("employee_id", F.col("_f.activity_date").alias("first_eligible_date"),
                        F.col("_f.n12").cast("long").alias("count_on_that_date"))


def wellness_first_eligible_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day each roster key's trailing twelve-month count reached the
    wellness threshold (null when it never did)."""
    first = first_eligible_dates(_acts(spark, data_dir))
    return _roster_keys(spark, data_dir).join(first, "employee_id", "left")


LATE_FIRST, LATE_LAST = dt.date(2024, 7, 15), dt.date(2025, 6, 15)
RUN_HOUR_UTC = 9


def _run_instant(run_date) -> "F.Column":
    """09:00 UTC on the run date."""
    return F.timestamp_micros(F.unix_date(run_date).cast("long") * F.lit(MICROS_PER_DAY)
                              + F.lit(RUN_HOUR_UTC * MICROS_PER_HOUR))


def _run_grid(runs) -> DataFrame:
    spark = SparkSession.active()
    return spark.createDataFrame([(r,) for r in runs], "run_date date")


def late_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly run: records of its window that arrived after it ran."""
    runs = monthly_run_dates(LATE_FIRST, LATE_LAST)
    # Copies agree on the date, so records outside all windows go before they are deduplicated.
    d = dedup_activities(within_windows(_acts(spark, data_dir), runs),
                         ["employee_id", "activity_date", "logged_at"])
    # Only the runs that a record missed become rows.
    late_for = F.filter(window_runs("activity_date", runs), lambda run: F.col("logged_at") >= _run_instant(run))
    missed = d.select("employee_id", F.datediff(utc_date("logged_at"), F.col("activity_date")).alias("delay"),
                      F.explode(late_for).alias("run_date"))
    # One aggregation per run: the exact median (discrete, position ceil(n/2))
    # keeps one counter per distinct delay, so its memory is bounded.
    per_run = missed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("missed_rows"),
        F.count_distinct("employee_id").alias("employees_affected"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay_days"),
    )
    out = _run_grid(runs).join(per_run, "run_date", "left")
    return out.select(
        "run_date",
        F.coalesce(F.col("missed_rows"), F.lit(0)).cast("long").alias("missed_rows"),
        F.coalesce(F.col("employees_affected"), F.lit(0)).cast("long").alias("employees_affected"),
        F.col("median_delay_days").cast("int"),
    )


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run, employee) pairs whose eligibility changes once late records count."""
    runs = monthly_run_dates(LATE_FIRST, LATE_LAST)
    t = DEFAULT_POLICY.min_activities
    d = dedup_activities(within_windows(_acts(spark, data_dir), runs),
                         ["employee_id", "activity_date", "logged_at"])
    counts = counts_per_run(d, runs, count_now=held_by, count_at_run=lambda run: (
        held_by(run) & (F.col("logged_at") < _run_instant(F.lit(run)))))
    counts = counts.withColumn("eligible_at_run", F.col("count_at_run") >= t) \
        .withColumn("eligible_now", F.col("count_now") >= t) \
        .where(F.col("eligible_at_run") != F.col("eligible_now"))
    return counts.join(_roster_keys(spark, data_dir), "employee_id", "left_semi").select(
        "run_date", "employee_id", "count_at_run", "count_now", "eligible_at_run", "eligible_now")
