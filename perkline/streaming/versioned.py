"""A keyed result table kept as one Parquet version per micro-batch.

``foreachBatch`` is at-least-once: after a failure Spark replays the batch
with the same id.  Version ``batch_id`` is computed from the newest
committed version below it and written to its own folder; only then is the
version appended to a small commit log.  A replay therefore rewrites its
own folder with the same rows, and readers only ever see committed
versions.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.session import path_exists

INITIAL = -1


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version + 1:012d}"

    def _log(self) -> str:
        return f"{self.root}/committed"

    def latest(self, below: int | None = None) -> int | None:
        """The newest committed version (below ``below`` when given)."""
        if not path_exists(self.spark, self._log()):
            return None
        log = self.spark.read.parquet(self._log())
        if below is not None:
            log = log.where(F.col("version") < F.lit(below))
        return log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self._path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._path(version))
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(self._log())

    def initialise(self, df: DataFrame) -> None:
        """Write the starting state unless one exists."""
        if self.latest() is None:
            self.write(df, INITIAL)

    def batch_writer(self, step: Callable[[DataFrame, DataFrame], DataFrame]):
        """A ``foreachBatch`` function: new version = step(previous, batch)."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            prev_v = self.latest(below=batch_id)
            if batch.isEmpty():
                return
            # Each version has its own folder, so the new one can be computed
            # straight from the previous one's files.
            self.write(step(self.read(prev_v), batch), batch_id)

        return apply
