"""UTC calendar parts of timestamps, independent of the session time zone.

The parts are computed from microseconds since the epoch with integer arithmetic,
so a cluster whose session time zone is not UTC still gets UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # Long remainder keeps the sign of the dividend, so this truncates toward zero.
    whole = delta - delta % F.lit(MICROS_PER_SECOND)
    return (whole / F.lit(MICROS_PER_SECOND)).cast("long")
