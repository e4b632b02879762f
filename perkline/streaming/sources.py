"""File-stream sources for the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _single_file(spark: SparkSession, location: str) -> bool:
    """True when the stored table is one file rather than a folder of parts."""
    files = spark.read.parquet(location).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(location.rstrip("/")))


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream a stored table: its folder of parts, or its single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = os.path.join(data_dir, f"{name}.parquet")
    if not _single_file(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
