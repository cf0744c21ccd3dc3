"""Values carried along each key's rows in order of time, for keys with very many rows.

A window over a key sorts all its rows in one task. Here time is cut into slices: each slice
of a key is a task's work of its own, and only one summary for each slice is passed on from
slice to slice. So a key may hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.timeparts import MICROS_PER_DAY


def time_slice(micros: Column, length: int = MICROS_PER_DAY) -> Column:
    """The number of the slice that a time (in microseconds) falls into."""
    return F.floor(micros / F.lit(length))


def latest_value(rows: DataFrame, key: str, slice_number: Column, order: Column, value: Column,
                 name: str, include_own: bool = True) -> DataFrame:
    """Add ``name``: the newest ``value`` that is not null, up to each row (or before it).

    ``order`` (a struct that tells the rows of a key apart) must follow ``slice_number``. With
    both negated, the next value is found instead of the newest. Keys must not be null.
    """
    sliced = rows.withColumn("_slice", slice_number)
    within = Window.partitionBy(key, "_slice").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(key, "_slice").agg(
        F.max_by(value, F.when(value.isNotNull(), order)).alias("_last")).select(
        key, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (sliced.withColumn(name, F.last(value, ignorenulls=True).over(within))
            .join(carried, [key, "_slice"])
            .withColumn(name, F.coalesce(name, "_carried")).drop("_slice", "_carried"))


def running_total(rows: DataFrame, key: str, slice_number: Column, order: str, amount: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the key's rows up to and at ``order``."""
    sliced = rows.withColumn("_slice", slice_number)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(key, "_slice").agg(F.sum(amount).alias("_sum")).select(
        key, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(key, "_slice").orderBy(order)
    return (sliced.withColumn(name, F.sum(amount).over(within))
            .join(carried, [key, "_slice"])
            .withColumn(name, F.col(name) + F.col("_carried")).drop("_slice", "_carried"))
