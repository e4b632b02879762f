"""Tables that change together, by whole versions that readers see all at once.

Every version adds a folder per table, and then one entry to a commit log.  A
version that was not written to its end has no entry, so readers never see part
of one and an interrupted job is simply run again.  A version may hold whole
tables, or only the rows of the keys that changed: readers merge those over the
older ones (merge on read), until ``compact`` writes the table out in full.

Old folders stay where they are; removing them is up to the retention rule of
the storage, which also decides how long erased rows can still be recovered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.session import path_exists

VERSION = "_version"
_LOG = "version long, name string, path string, whole boolean"


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: dict[int, list[tuple[int, str, str, bool]]] = {}

    def _entries(self) -> list:
        """The log; one row for each table of each version."""
        log = f"{self.root}/commits"
        return self.spark.read.schema(_LOG).parquet(log).collect() if path_exists(self.spark, log) else []

    def versions(self) -> list[int]:
        """The committed versions in ascending order."""
        return sorted({e.version for e in self._entries()})

    def put(self, name: str, rows: DataFrame, version: int, whole: bool = False) -> DataFrame:
        """Write a table's part of a version, unseen by readers until ``commit``; returns what was written."""
        path = f"{self.root}/{name}/{version}-{uuid.uuid4().hex}"
        rows.withColumn(VERSION, F.lit(version).cast("long")).write.parquet(path)
        self._written.setdefault(version, []).append((version, name, path, whole))
        return self.spark.read.parquet(path)

    def commit(self, version: int) -> None:
        """Make all that was put into a version visible, in one step."""
        entries = self.spark.createDataFrame(self._written.pop(version), _LOG).coalesce(1)
        entries.write.mode("append").parquet(f"{self.root}/commits")

    def _parts(self, name: str, with_version: int | None) -> list[tuple[int, str, str, bool]]:
        """What the table consists of: its last whole version and those after it, in ascending order."""
        entries = [tuple(e) for e in self._entries() if e.name == name]
        entries += [e for e in self._written.get(with_version, []) if e[1] == name]
        if not entries:
            raise FileNotFoundError(f"no version of {name} under {self.root}")
        base = max((e for e in entries if e[3]), default=None)
        return sorted(e for e in entries if base is None or e == base or e[0] > base[0])

    def rows(self, name: str, with_version: int | None = None) -> DataFrame:
        """All rows of a table since it was last written in full, each with its version.

        ``with_version`` also takes in what was put into a version that is not committed yet.
        """
        return self.spark.read.parquet(*[path for _, _, path, _ in self._parts(name, with_version)])

    def latest(self, name: str, key: str, with_version: int | None = None) -> DataFrame:
        """The rows of each key in the newest version that has the key; rows without a key all stay."""
        rows, first = self.rows(name, with_version), self._parts(name, with_version)[0][0]
        # Other keys only have rows of the first version; those changed since are few.
        changed = rows.where(F.col(key).isNotNull() & (F.col(VERSION) > first)).groupBy(F.col(key).alias("_key")).agg(
            F.max(VERSION).alias("_newest"))
        merged = rows.join(changed, F.col(key) == F.col("_key"), "left")
        return merged.where(F.col("_newest").isNull() | (F.col(VERSION) == F.col("_newest"))).select(*rows.columns)

    def superseded(self) -> list[str]:
        """Folders that the present tables no longer need, for the retention rule to remove."""
        entries = [tuple(e) for e in self._entries()]
        needed = {part[2] for name in {e[1] for e in entries} for part in self._parts(name, None)}
        return [e[2] for e in entries if e[2] not in needed]

    def compact(self, name: str, rows: DataFrame) -> None:
        """Replace a table's versions by one that holds ``rows``, its present content."""
        version = self.versions()[-1]
        self.put(name, rows.drop(VERSION), version, whole=True)
        self.commit(version)
