"""Activity generation: the starting keys and sports (with fallbacks) and a
seeded year of stand-in activity records."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.operators.synthesis import synthesize_activities
from perkline.policy import DEFAULT_AS_OF, DEFAULT_SPORTS, FALLBACK_EMPLOYEE_KEYS, FALLBACK_SPORTS
from perkline.session import table_path
from perkline.sources import files, tables

log = logging.getLogger("perkline")

SOURCE_SCHEMA = "kind string, item_value string, fallback boolean"
GENERATED_SCHEMA = (
    "activity_id string, employee_id string, activity_date date, activity_type string, duration_min int, "
    "distance_km double, calories_kcal int, description string"
)
DEFAULT_SEED = 42


def generation_sources(spark: SparkSession, employees: DataFrame | None,
                       declarations: DataFrame | None) -> DataFrame:
    """Keys and sports to generate from.

    Absent inputs (``None``) replace both lists with the fixed fallbacks; no
    declared sport gives the four default sports.
    """
    if employees is None or declarations is None:
        log.warning("an input is absent; using the fallback keys and sports")
        rows = [("employee_id", k, True) for k in FALLBACK_EMPLOYEE_KEYS] + \
               [("sport", s, True) for s in FALLBACK_SPORTS]
        return spark.createDataFrame(rows, SOURCE_SCHEMA)
    keys = employees.select(F.lit("employee_id").alias("kind"), F.col("employee_id").alias("item_value"),
                            F.lit(False).alias("fallback")).where(F.col("item_value").isNotNull()).distinct()
    sports = declarations.select(F.lit("sport").alias("kind"), F.col("sport").alias("item_value"),
                                 F.lit(False).alias("fallback")).where(F.col("item_value").isNotNull()).distinct()
    if sports.isEmpty():
        sports = spark.createDataFrame([("sport", s, True) for s in DEFAULT_SPORTS], SOURCE_SCHEMA)
    return keys.unionByName(sports)


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting keys and sports read from ``data_dir``, with fallbacks."""
    emp = tables.read_table_or_none(spark, data_dir, tables.EMPLOYEES)
    decl = tables.read_table_or_none(spark, data_dir, tables.SPORT_DECLARATIONS)
    return generation_sources(spark, emp, decl)


def generate_activities(spark: SparkSession, sources: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    keys = sources.where(F.col("kind") == "employee_id").select(F.col("item_value").alias("employee_id"))
    sports = sources.where(F.col("kind") == "sport").select(F.col("item_value").alias("sport"))
    return synthesize_activities(keys, sports, as_of, seed)


def activity_generation_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate records for the roster keys and write them as a CSV folder."""
    target = table_path(spark, "generated_activities")
    files.write_csv(generate_activities(spark, source_fallback(spark, data_dir), DEFAULT_AS_OF, seed), target)
    return files.read_csv(spark, target, GENERATED_SCHEMA)


def generation_sources_from_csv(spark: SparkSession, roster_path: str, sports_path: str) -> DataFrame:
    """Keys and sports from the roster and declared-sports exports.

    Both are read tolerantly (lines with surplus fields are skipped) and
    cleaned with the unicode header rule; the roster must have key and
    salary.  A missing file gives the fallback lists; any other read error
    stops the run.
    """
    from perkline.functions.headers import SPORTS_RENAMES
    from perkline.operators.conform import normalize_headers, rename_present, require_columns
    from perkline.session import path_exists
    from perkline.sources.csv_files import read_latin1_csv

    if not (path_exists(spark, roster_path) and path_exists(spark, sports_path)):
        return generation_sources(spark, None, None)
    roster = rename_present(normalize_headers(read_latin1_csv(spark, roster_path, True), "unicode"),
                            {"id_salarié": "employee_id"})
    sports = rename_present(normalize_headers(read_latin1_csv(spark, sports_path, True), "unicode"),
                            SPORTS_RENAMES)
    require_columns(roster, ["employee_id", "salaire_brut"], "roster")
    require_columns(sports, ["sport"], "declared sports")
    return generation_sources(spark, roster, sports)


def generate_from_csv(spark: SparkSession, roster_path: str, sports_path: str, target: str,
                      as_of: dt.date = DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate stand-in records from the exports and write them as CSV."""
    files.write_csv(generate_activities(spark, generation_sources_from_csv(spark, roster_path, sports_path),
                                        as_of, seed), target)
    return files.read_csv(spark, target, GENERATED_SCHEMA)
