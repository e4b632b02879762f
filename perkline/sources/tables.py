"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

EMPLOYEES = "employees"
ACTIVITIES = "activities"
SPORT_DECLARATIONS = "sport_declarations"
ROSTER_CHANGES = "roster_changes"
BENEFIT_POLICIES = "benefit_policies"
EXPORT_LINES = "export_lines"
HOME_LOCATIONS = "home_locations"

ROSTER_COLUMNS = ["employee_id", "gross_salary", "home_address", "commute_mode", "commute_km"]
ACTIVITY_COLUMNS = [
    "activity_id", "employee_id", "activity_date", "activity_type", "duration_min",
    "distance_km", "calories_kcal", "description", "logged_at",
]


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_location(data_dir, name))


def read_table_or_none(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table, or ``None`` when it is absent; other errors propagate."""
    from perkline.session import path_exists

    location = table_location(data_dir, name)
    return spark.read.parquet(location) if path_exists(spark, location) else None


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMPLOYEES)


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITIES)


def sport_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SPORT_DECLARATIONS)


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROSTER_CHANGES)


def benefit_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BENEFIT_POLICIES)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def is_path(source: str) -> bool:
    """Whether a table is named by its location, not by its name in the catalog."""
    return "/" in source or source.endswith(".parquet")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """A stored table by name: a Parquet path, or a catalog table name."""
    if is_path(source):
        return spark.read.parquet(source)
    return spark.table(source)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the catalog table ``name`` by ``df`` in one step; returns the new table.

    The rows are written in full to a folder of their own first.  Only then does
    the catalog entry point there, so readers see the old table or the new one,
    and a failed write leaves the old one as it was.  ``df`` may read the table
    that it replaces.  Tables hold the same columns for good: for others, drop
    the table first.
    """
    from perkline.session import table_path

    spark = df.sparkSession
    known = spark.catalog.tableExists(name)
    if known and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"table {name} has other columns: {spark.table(name).schema.simpleString()}")
    location = table_path(spark, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(location)
    if known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def write_table(df: DataFrame, target: str, fmt: str = "parquet", jdbc: dict | None = None) -> None:
    """Replace ``target`` with ``df``.

    ``target`` is a path (Parquet or another file format), a catalog table
    name (``fmt="table"``, see ``replace_table``), or a JDBC table (``fmt="jdbc"`` with connection
    options such as ``url``, ``user``, ``password``, ``driver``, ``batchsize``
    and ``createTableColumnTypes``, supplied by the caller).  JDBC writes
    commit per partition, so a failed write can leave part of the rows.
    """
    w = df.write.mode("overwrite")
    if fmt == "table":
        replace_table(df, target)
    elif fmt == "jdbc":
        opts = dict(jdbc or {})
        w.options(**opts).jdbc(opts.pop("url"), target)
    else:
        w.format(fmt).save(target)
