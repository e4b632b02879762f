"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from perkline.session import tables_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no other run uses, in the shared folder."""
    return os.path.join(tables_root(spark), "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read back.

    Cuts the lineage in a way that outlives lost executors, evaluates costly or
    file-writing steps exactly once for all later readers, and lets Spark plan
    later joins from the table's true size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one run that are needed for a while only."""

    def __init__(self) -> None:
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``, for a table that ``drop`` may delete."""
        path = new_folder(df.sparkSession, name)
        df.write.parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._made[id(table)] = table, path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this object stored; nothing may read it any more."""
        spark, (_, path) = table.sparkSession, self._made.pop(id(table))
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this, each job's shuffle files go when it ends, not when the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
