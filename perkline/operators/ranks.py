"""Positions of rows in an order, found without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkline.session import stored_copy


def with_positions(df: DataFrame, order: Sequence[str], group: Sequence[str] = (),
                   name: str = "position") -> DataFrame:
    """Add each row's place, from 0, among the rows of its group in ascending order.

    Rows are sorted in ranges of (group, order), so that even a group holding
    most of the table is spread over tasks.  A row's place is its place in its
    range plus the sizes of the group's earlier ranges, a prefix sum over one
    row per range and group.  Nulls come first and form a group of their own;
    equal rows get places next to each other in any order.
    """
    keys = [*group, *order]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row"))
    rows = stored_copy(ranges, "ranges")
    sizes = rows.groupBy(F.col("_range").alias("_in"), *[F.col(g).alias(f"_of_{g}") for g in group]).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*[f"_of_{g}" for g in group]).orderBy("_in").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first"))
    same = F.col("_range") == F.col("_in")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_row")).alias(name))
