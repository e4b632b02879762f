"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

def data_dir(sf: str) -> str:
    """A scale folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) of the test tables.

    ``odd`` is a small copy with extra nulls and repeats; where it is not
    provided the tests run on ``sf0.01``, which has the same kinds of rows.
    """
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, sf)
    if sf == "odd" and not os.path.isdir(path):
        return os.path.join(root, "sf0.01")
    return path


TABLES = ["employees", "activities", "sport_declarations", "roster_changes", "benefit_policies", "export_lines",
          "office_locations", "home_locations"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6)) if abs(v) > 10**12 else ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, int):
        return ("n", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dt.date):
        return ("dt", v)
    if isinstance(v, (list, tuple)):
        return ("a", tuple(norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("s", str(v))


def sort_key(row):
    return tuple(repr(x) for x in row)


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql, limit=5):
    """Return a description of differences, or '' when the multisets agree."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    from collections import Counter

    a, b = Counter(got), Counter(expected)
    if a == b:
        return ""
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"{len(got)} spark rows vs {len(expected)} sql rows; only in spark: {extra}; only in sql: {missing}"
