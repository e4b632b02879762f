"""Money and number expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkline.functions.text import col

MONEY = "decimal(18,4)"
COST = "decimal(28,10)"
TOTAL = "decimal(38,10)"
CENTS = "decimal(18,2)"


def round_money(c) -> Column:
    """Round a float amount to cents, halves to even (``rint(x*100)/100``)."""
    return F.rint(col(c) * F.lit(100.0)) / F.lit(100.0)


def to_money(c) -> Column:
    """Exact decimal salary used by the cost rules."""
    return col(c).cast(MONEY)


def as_cents(c) -> Column:
    """A float amount taken as exact cents."""
    return col(c).cast(CENTS)


def dec(value, dtype: str) -> Column:
    """A typed decimal literal."""
    return F.lit(Decimal(str(value))).cast(dtype)


def sum_or_zero(c, dtype: str) -> Column:
    """Sum skipping nulls; 0 (typed) when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(dtype)
