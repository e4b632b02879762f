"""Key and label expressions."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: leading or trailing Unicode white space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Employee key as lower-case text, not trimmed (payroll matching rule)."""
    return F.lower(col(c).cast("string"))


def strip_outer(c) -> Column:
    """Remove outer Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), _OUTER_SPACE, "")


def normalize_label(c) -> Column:
    """Lower case with outer white space removed; accents are kept."""
    return strip_outer(F.lower(col(c)))


def contains_any(c, words: Iterable[str]) -> Column:
    """True when any word is a substring of ``c``; false for null."""
    c = col(c)
    test = reduce(lambda a, b: a | b, [c.contains(w) for w in words])
    return F.coalesce(test, F.lit(False))


def is_one_of(c, values: Iterable[str]) -> Column:
    """Exact, byte-wise membership; false for null."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def is_blank(c) -> Column:
    """Null, or empty once outer white space is removed."""
    c = col(c)
    return c.isNull() | (strip_outer(c) == "")


def flag(predicate: Column) -> Column:
    """A predicate as a non-null boolean (null counts as false)."""
    return F.coalesce(predicate, F.lit(False))
