"""Headed CSV files as exported by HR and sports tools.

Every field is read as text with an explicit schema plus one spare trailing
column: a line with more fields than the header fills the spare column.
Strict reads fail on such a line; tolerant reads drop it and keep short lines
padded with nulls.  Missing-value tokens become nulls after the scan.
(A surplus field that is empty cannot be told apart from a missing one.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from perkline.policy import NULL_TOKENS

SPARE = "_surplus_field"
LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


class MalformedCsvError(ValueError):
    """A strict read met a line with more fields than the header."""


def _options(sep: str, encoding: str, multi_line: bool) -> dict[str, str]:
    return {
        "header": "true", "sep": sep, "encoding": encoding, "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "multiLine": str(multi_line).lower(), "mode": "PERMISSIVE",
    }


def read_headed_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = LATIN1,
                    skip_bad_lines: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file (or folder of files sharing the header) as text.

    A missing path raises Spark's ``PATH_NOT_FOUND`` error.  ``multi_line``
    allows quoted line breaks but stops Spark from splitting a file, so it is
    off unless asked for.
    """
    opts = _options(sep, encoding, multi_line)
    names = spark.read.options(**opts).csv(path).columns
    schema = StructType([StructField(n, StringType()) for n in names] + [StructField(SPARE, StringType())])
    df = spark.read.options(**opts).schema(schema).csv(path)
    if skip_bad_lines:
        df = df.where(F.col(SPARE).isNull())
    elif not df.where(F.col(SPARE).isNotNull()).isEmpty():
        raise MalformedCsvError(f"{path}: a line has more fields than the header {names}")
    tokens = list(NULL_TOKENS)
    return df.select(*[F.when(~F.col(f"`{n}`").isin(tokens), F.col(f"`{n}`")).alias(n) for n in names])


def read_latin1_csv(spark: SparkSession, path: str, skip_bad_lines: bool = False) -> DataFrame:
    """Semicolon-separated Latin-1 export (rosters, declared sports)."""
    return read_headed_csv(spark, path, ";", LATIN1, skip_bad_lines)


def read_utf8_csv(spark: SparkSession, path: str, skip_bad_lines: bool = False) -> DataFrame:
    """Comma-separated UTF-8 export (activity logs)."""
    return read_headed_csv(spark, path, ",", UTF8, skip_bad_lines)
