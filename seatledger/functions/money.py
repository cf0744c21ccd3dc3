"""Exact money arithmetic.

Amounts arrive as doubles with two decimals.  Summing doubles is inexact and
depends on row order (10.10 + 20.10 lands just above 30.20), so jobs convert each
amount to whole cents, sum and compare 64-bit integers, and turn the result back
into a double only at the end.  Long sums stay inside whole-stage code generation,
unlike wide decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column) -> Column:
    """An amount in whole cents (nearest integer to amount * 100)."""
    return F.rint(_col(c) * F.lit(100.0)).cast("long")


def from_cents(c: str | Column) -> Column:
    """Cents back to an amount; division is correctly rounded, so 3020 gives 30.2."""
    return _col(c).cast("double") / F.lit(100.0)


def sum_cents(c: str | Column) -> Column:
    """Exact sum of an amount column in cents; null when every amount is null."""
    return F.sum(to_cents(c))
