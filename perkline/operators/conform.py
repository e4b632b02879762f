"""Schema conformance: required columns, defaults for missing ones, renames."""

from __future__ import annotations

import logging
from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("perkline")


class MissingColumnsError(KeyError):
    """Raised before any job runs when an input lacks required columns."""

    def __init__(self, what: str, missing: list[str], found: list[str]):
        self.what, self.missing, self.found = what, missing, found
        super().__init__(f"{what}: missing columns {missing}; columns found: {found}")


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Fail, listing the columns found, when any of ``names`` is absent."""
    found = list(df.columns)
    missing = [n for n in names if n not in found]
    if missing:
        raise MissingColumnsError(what, missing, found)
    return df


def ensure_column(df: DataFrame, name: str, value, dtype: str, what: str = "input") -> DataFrame:
    """Add a constant column only when it is absent, with a warning."""
    if name in df.columns:
        return df
    log.warning("%s: column %r not found; using the constant %r for every row", what, name, value)
    return df.withColumn(name, F.lit(value).cast(dtype))


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; others are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_headers(df: DataFrame, rule: str) -> DataFrame:
    """Rename every column by a header-cleaning rule (``ascii`` or ``unicode``)."""
    from perkline.functions.headers import clean_ascii_text, clean_unicode_text

    clean = {"ascii": clean_ascii_text, "unicode": clean_unicode_text}[rule]
    return df.toDF(*[clean(c) for c in df.columns])
