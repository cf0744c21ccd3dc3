"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third of
the rows (a standing hall table, the walk-in register account, one huge upload
file) makes one task do a third of the work.  Adaptive execution splits such a
partition by its measured size, but only when both join inputs are plain shuffles,
which a de-duplicated or aggregated key set is not.  ``balanced_join`` therefore
checkpoints the key set first.  Rows that are equal in every column are split like
any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.session import checkpoint_root


def balanced_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` for a large ``left`` that may hold hot keys.

    ``how`` is one of inner, left, left_semi and left_anti.  Streams are joined as
    they are, because a stream cannot be checkpointed this way.
    """
    if left.isStreaming or right.isStreaming:
        return left.join(right, on, how)
    checkpoint_root(left.sparkSession)
    return left.join(right.checkpoint(), on, how)
