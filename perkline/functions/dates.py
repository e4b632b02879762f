"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkline.functions.text import col

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def date_lit(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def months_back(d: dt.date, months: int) -> dt.date:
    """``d`` minus whole calendar months, clamped to the month's last day
    (the same rule as ``add_months``)."""
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(y, m, day)
        except ValueError:
            continue
    raise ValueError(d)


def monthly_run_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """The same day of each month from ``first`` to ``last`` inclusive."""
    out, k = [], 0
    while True:
        y, m = divmod(first.year * 12 + first.month - 1 + k, 12)
        d = dt.date(y, m + 1, first.day)
        if d > last:
            return out
        out.append(d)
        k += 1


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def ts_lit(t: dt.datetime) -> Column:
    """An instant literal, independent of the session time zone."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (t - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def week_monday(d) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.date_trunc("week", col(d)).cast("date")


def iso_date(d) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")
