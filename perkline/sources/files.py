"""CSV folders and partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Options that make a CSV folder round-trip text exactly: doubled quotes,
# no trimming, line breaks inside quoted values, empty string distinct from
# null, and instants written as ISO-8601 UTC with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV folder, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Unquoted empty fields are nulls and quoted empty fields are empty strings.
# Reading with this impossible null marker keeps the two apart.
_READ_NULL = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema."""
    opts = dict(CSV_OPTIONS, multiLine="true", nullValue=_READ_NULL, emptyValue="", mode="FAILFAST")
    return spark.read.options(**opts).schema(schema).csv(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Output is staged and moved into place when the job commits, so a stopped
    write leaves no partial partition visible.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
