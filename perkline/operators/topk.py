"""Bounded top-k per key that stays spread out when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def smallest_k_per_key(df: DataFrame, key: str, order: list[str], k: int, tie: str,
                       salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The ``k`` smallest rows per ``key`` by ``order``, as a sorted array.

    Stage one ranks within (key, salt) sub-groups, salted by a hash of the
    ``tie`` column, so a key holding most rows is ranked by many tasks; only
    ``k`` rows per sub-group survive.  Stage two ranks the survivors (at most
    ``k * salt_buckets`` per key) and collects them.  Returns ``key`` and
    ``top`` (array of structs of ``order`` columns, ascending).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tie)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(key, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(key).orderBy(*order)
    stage2 = stage1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return stage2.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*order))).alias("top"))
