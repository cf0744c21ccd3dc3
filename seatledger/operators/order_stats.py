"""Exact order statistics per group without collecting a group into one task.

Spark's exact ``percentile``/``percentile_disc`` keep every distinct value of a
group in one hash map on one task, so a hot group (a third of all rows) can exhaust
an executor.  ``exact_rank_value`` instead works on the value histogram: it
aggregates (group, value) -> count with a partial aggregation, then repeatedly
narrows each group's candidate value range with approximate quantile cut points,
counting how many rows fall below each cut.  Once a group's range holds at most
``max_candidates`` distinct values, a running sum over that range picks the exact
value.  Every round is a distributed scan of the histogram; between rounds only the
range bounds and the remaining rank of each group are kept (and checkpointed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.operators.sizing import broadcast_if_small
from seatledger.session import checkpoint_root

_V = "_value"
_W = "_weight"
_ALL = "_all_rows"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _in_range(value: Column) -> Column:
    return ((F.col("_lo").isNull() | (value > F.col("_lo")))
            & (F.col("_hi").isNull() | (value <= F.col("_hi"))))


def _candidates(hist: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Histogram rows of each group that lie inside the group's current range."""
    h, s = hist.alias("h"), broadcast_if_small(state).alias("s")
    return (h.join(s, _null_safe_on(h, s, keys))
            .select(*[F.col(f"h.{k}").alias(k) for k in keys], F.col(f"h.{_V}").alias(_V),
                    F.col(f"h.{_W}").alias(_W), "s.n", "s._k", "s._lo", "s._hi")
            .where(_in_range(F.col(_V))))


def _first_reaching_rank(df: DataFrame, keys: list[str], order_col: str,
                         weight_col: str) -> DataFrame:
    """Per group, the first row (by ``order_col``) whose running weight reaches ``_k``."""
    order = Window.partitionBy(*keys).orderBy(order_col)
    return (df.withColumn("_cum", F.sum(weight_col).over(order))
            .where(F.col("_cum") >= F.col("_k"))
            .withColumn("_first", F.row_number().over(order))
            .where(F.col("_first") == 1))


def exact_rank_value(df: DataFrame, group_cols: list[str], value_col: str,
                     rank: Column, max_candidates: int = 200_000, cuts: int = 100,
                     max_rounds: int = 30) -> DataFrame:
    """The ``rank``-th smallest non-null ``value_col`` of each group (ranks from 1).

    ``rank`` is an expression over the group's row count ``n``; for the lower
    median it is ``(n + 1) div 2``.  Equal values take consecutive ranks.  Group keys
    compare null-safely, so a null key is a group of its own.  Returns the group
    columns, ``n`` and ``value``.
    """
    checkpoint_root(df.sparkSession)
    keys = list(group_cols) or [_ALL]
    if not group_cols:
        df = df.withColumn(_ALL, F.lit(0))
    hist = (df.where(F.col(value_col).isNotNull())
            .groupBy(*keys, F.col(value_col).alias(_V))
            .agg(F.count(F.lit(1)).alias(_W))
            .checkpoint())
    value_type = hist.schema[_V].dataType
    state = (hist.groupBy(*keys).agg(F.sum(_W).alias("n"))
             .withColumn("_k", rank.cast("long"))
             .withColumn("_lo", F.lit(None).cast(value_type))
             .withColumn("_hi", F.lit(None).cast(value_type))
             .checkpoint())

    for _ in range(max_rounds):
        sizes = _candidates(hist, state, keys).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_m"))
        s, z = state.alias("s"), sizes.alias("z")
        sized = (s.join(z, _null_safe_on(s, z, keys), "left")
                 .select("s.*", F.coalesce(F.col("z._m"), F.lit(0)).alias("_m"))
                 .checkpoint())
        too_wide = F.col("_m") > max_candidates
        if sized.where(too_wide).limit(1).count() == 0:
            break
        wide = sized.where(too_wide).drop("_m")
        cand = _candidates(hist, wide, keys)
        fractions = [i / cuts for i in range(1, cuts)]
        cut_points = cand.groupBy(*keys).agg(
            F.percentile_approx(_V, fractions, cuts * 20).alias("_cuts"))
        c, p = cand.alias("c"), broadcast_if_small(cut_points.checkpoint(), cuts + len(keys)).alias("p")
        with_cuts = c.join(p, _null_safe_on(c, p, keys)).select("c.*", "p._cuts")
        bucket = F.size(F.filter(F.col("_cuts"), lambda x: x < F.col(_V)))
        per_bucket = (with_cuts.groupBy(*keys, bucket.alias("_b"))
                      .agg(F.sum(_W).alias("_c"), F.first("_cuts").alias("_cuts"),
                           F.first("_k").alias("_k"), F.first("_lo").alias("_lo"),
                           F.first("_hi").alias("_hi"), F.first("n").alias("n")))
        located = _first_reaching_rank(per_bucket, keys, "_b", "_c")
        refined = located.select(
            *keys, "n",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            F.when(F.col("_b") == 0, F.col("_lo"))
             .otherwise(F.element_at("_cuts", F.col("_b"))).alias("_lo"),
            F.when(F.col("_b") == F.size("_cuts"), F.col("_hi"))
             .otherwise(F.element_at("_cuts", F.col("_b") + 1)).alias("_hi"))
        state = sized.where(~too_wide).drop("_m").unionByName(refined).checkpoint()

    picked = _first_reaching_rank(_candidates(hist, state, keys), keys, _V, _W)
    out = picked.select(*keys, "n", F.col(_V).alias("value"))
    return out.drop(_ALL) if not group_cols else out
