"""Seeded, distributed synthesis of stand-in activity records.

Every random choice is a hash draw: the first eight hex digits of
``md5(seed:key:row:field)`` reduced to the wanted range.  Draws depend only
on their inputs, never on partitioning or task order, so the same seed gives
the same rows on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.functions.dates import date_lit
from perkline.operators.joins import broadcast_if_small
from perkline.operators.ranks import with_positions

COHORT_SIZE = 20
COHORT_RECORDS = (15, 30)
OTHER_RECORDS = (0, 12)
HISTORY_DAYS = 365
# Words the stand-in descriptions are drawn from (free text, no meaning).
DESCRIPTION_WORDS = (
    "bonne séance matin soir rapide lente sortie parc forêt piste route colline rivière "
    "ville club collègues amis seul groupe pause effort souffle rythme fraîcheur soleil pluie "
    "vent montée descente boucle retour tranquille intense agréable longue courte"
).split()
DESCRIPTION_LENGTH = 6


def draw(seed: int, key: Column, row: Column, field: str) -> Column:
    """A repeatable 32-bit draw for (seed, key, row, field)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), row.cast("string"), F.lit(field)))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long")


def draw_between(seed: int, key: Column, row: Column, field: str, lo: int, hi: int) -> Column:
    """A draw in ``lo..hi`` inclusive."""
    return (F.lit(lo) + F.pmod(draw(seed, key, row, field), F.lit(hi - lo + 1))).cast("int")


def uuid4_text(seed: int, key: Column, row: Column) -> Column:
    """A version-4 UUID text built from a 128-bit hash of the record identity."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), row.cast("string"), F.lit("uuid")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def sample_exact(keys: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` distinct keys, chosen by hash order.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps only
    its ``n`` best candidates.
    """
    order = F.xxhash64(F.lit(seed), F.col("employee_id"))
    return keys.orderBy(order, F.col("employee_id")).limit(n).select("employee_id")


def synthesize_activities(keys: DataFrame, sports: DataFrame, as_of: dt.date, seed: int) -> DataFrame:
    """Records for every key: 15-30 for the cohort, 0-12 for the others.

    ``keys`` has ``employee_id`` (distinct); ``sports`` has ``sport`` (the
    domain, of any size).  The sports are numbered in order and joined by a
    drawn number.
    """
    ranked = with_positions(sports, ["sport"], name="_rank").withColumn("_rank", (F.col("_rank") + 1).cast("int"))
    n_sports = ranked.count()
    if n_sports == 0:
        raise ValueError("no sports to draw from")
    cohort = sample_exact(keys, COHORT_SIZE, seed).withColumn("_cohort", F.lit(True))
    k = F.col("employee_id")
    zero = F.lit(0)
    n_rec = F.when(F.col("_cohort"), draw_between(seed, k, zero, "count", *COHORT_RECORDS)) \
        .otherwise(draw_between(seed, k, zero, "count", *OTHER_RECORDS))
    per_key = keys.join(F.broadcast(cohort), "employee_id", "left").withColumn("_n", n_rec).where(F.col("_n") > 0)
    rows = per_key.select("employee_id", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_row"))
    r = F.col("_row")
    words = F.array(*[F.lit(w) for w in DESCRIPTION_WORDS])
    picked = [F.element_at(words, draw_between(seed, k, r, f"word{i}", 1, len(DESCRIPTION_WORDS)))
              for i in range(DESCRIPTION_LENGTH)]
    sentence = F.concat(F.initcap(F.substring(picked[0], 1, 1)), F.substring(picked[0], 2, 100),
                        F.lit(" "), F.concat_ws(" ", *picked[1:]), F.lit("."))
    recs = rows.select(
        uuid4_text(seed, k, r).alias("activity_id"),
        "employee_id",
        F.date_sub(date_lit(as_of), draw_between(seed, k, r, "date", 0, HISTORY_DAYS)).alias("activity_date"),
        draw_between(seed, k, r, "sport", 1, int(n_sports)).alias("_rank"),
        draw_between(seed, k, r, "duration", 20, 120).alias("duration_min"),
        (draw_between(seed, k, r, "distance", 200, 2500) / F.lit(100.0)).alias("distance_km"),
        draw_between(seed, k, r, "calories", 150, 1200).alias("calories_kcal"),
        sentence.alias("description"),
    )
    out = recs.join(broadcast_if_small(ranked, what="sports"), "_rank")
    return out.select("activity_id", "employee_id", "activity_date", F.col("sport").alias("activity_type"),
                      "duration_min", "distance_km", "calories_kcal", "description")
