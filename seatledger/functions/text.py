"""Text column expressions: Unicode-aware trimming, field splitting, labels."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code point order: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space
# mark, the spaces from en quad to hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` removes only spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def strip_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim the named string columns in place, leaving the others untouched."""
    wanted = set(columns)
    return df.select(*[strip_ws(name).alias(name) if name in wanted else F.col(name)
                       for name in df.columns])


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split at every occurrence of ``sep`` (taken literally), keeping empty fields."""
    return F.split(_col(c), re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from zero) of an array, null when the array is shorter."""
    return F.get(fields, index)


def label_when(condition: Column, yes: str, no: str) -> Column:
    """One of two labels; a null condition takes the ``no`` label."""
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def padded_label(prefix: str, number: str | Column, width: int) -> Column:
    """``prefix`` and the number zero-padded to ``width``; longer numbers stay whole."""
    return F.format_string(f"{prefix}%0{width}d", _col(number).cast("long"))
