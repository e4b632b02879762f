"""Tables replaced in one step: failed writes, reruns, merged versions and erasure."""

import duckdb
import pytest
from pyspark.sql import functions as F

import comparing
from comparing import data_dir
from perkline.plans import erasure, oracle
from perkline.sources import tables
from perkline.sources.versions import VersionedTables

SQL = oracle.all_sql()


def failing(df):
    """The same rows, but one task fails while they are written."""
    return df.where(F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit("disk full")).isNull()))


def test_a_failed_write_leaves_the_old_table(spark, tables_dir):
    old = spark.range(5).toDF("n")
    tables.replace_table(old, "replaced")
    with pytest.raises(Exception, match="disk full"):
        tables.replace_table(failing(old), "replaced")
    assert spark.table("replaced").count() == 5
    # The new content may be computed from the old one, which earlier readers keep.
    before = spark.table("replaced")
    tables.replace_table(spark.table("replaced").where("n > 2"), "replaced")
    assert (spark.table("replaced").count(), before.count()) == (2, 5)
    with pytest.raises(ValueError, match="other columns"):
        tables.replace_table(spark.range(1), "replaced")
    spark.sql("DROP TABLE replaced")


def test_versions_are_merged_on_read(spark, tmp_path):
    stored = VersionedTables(spark, str(tmp_path / "t"))
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    read = lambda: sorted(((r.k or "", r.v) for r in stored.latest("t", "k").collect()))
    stored.put("t", rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), 1)
    stored.commit(1)
    stored.put("t", rows(("a", 5)), 2)
    assert read() == [("", 4), ("a", 1), ("a", 2), ("b", 3)]  # not committed yet
    stored.commit(2)
    stored.put("t", rows(("b", 6), ("b", 7), ("c", 8)), 3)
    stored.commit(3)
    expected = [("", 4), ("a", 5), ("b", 6), ("b", 7), ("c", 8)]
    assert read() == expected and stored.superseded() == []
    stored.compact("t", stored.latest("t", "k"))
    assert read() == expected and len(stored.superseded()) == 3 and stored.versions() == [1, 2, 3]


def test_erasure_is_whole_and_repeatable(spark, tmp_path, monkeypatch):
    d = data_dir("odd")
    stored = VersionedTables(spark, str(tmp_path / "t"))
    names = [tables.ACTIVITIES, *erasure.DELETED_FROM]
    for name in names:
        stored.put(name, tables.read_table(spark, d, name), 0, whole=True)
    stored.commit(0)
    changes = tables.roster_changes(spark, d)
    before = {name: stored.rows(name).count() for name in names}
    put, done = VersionedTables.put, []

    def stopping(self, name, *args, **kwargs):
        if len(done) == 2:
            raise RuntimeError("stopped between tables")
        done.append(name)
        return put(self, name, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTables, "put", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_departed(stored, changes)
    again = VersionedTables(spark, stored.root)
    assert {name: again.rows(name).count() for name in names} == before
    assert erasure.erase_departed(again, changes)
    assert comparing.diff(again.rows(tables.ACTIVITIES).select(*tables.ACTIVITY_COLUMNS), comparing.duck(d),
                          SQL["departed_employee_erasure"]) == ""
    gone = {r.departed for r in erasure.departed_employees(changes).collect()}
    for name in erasure.DELETED_FROM:
        keys = [r.employee_id for r in again.rows(name).select("employee_id").collect()]
        assert len(keys) < before[name] and not gone & {k.strip().lower() for k in keys if k is not None}
    assert not erasure.erase_departed(again, changes) and again.versions() == [0, 1]
