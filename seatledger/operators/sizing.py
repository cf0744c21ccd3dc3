"""Broadcasting a join side only after checking its size.

Some joins pair a large table with a table of one row per group (model
coefficients, per-group bounds).  When such a side is joined by a shuffle, every
row of a group lands in one task, so it should be broadcast; but the number of
groups is data, not a constant.  ``broadcast_if_small`` counts the side (cheap:
it is small or already materialised) and broadcasts it only below a size limit,
leaving the shuffle join to adaptive execution beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers in all rows of a broadcast side together, about 32 MB.
MAX_BROADCAST_VALUES = 4_000_000


def broadcast_if_small(df: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when all its rows together hold few enough values.

    A row counts as one value for each column; give ``values_per_row`` if it holds arrays.
    """
    max_rows = MAX_BROADCAST_VALUES // (values_per_row or len(df.columns))
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
