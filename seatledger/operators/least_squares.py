"""Ordinary least squares for one or many groups in two distributed passes.

Pass 1 aggregates the normal-equation sums (n, sums of features and label, and
their cross products) per group with an ordinary two-phase aggregation, so the
data is never collected.  The small per-group systems are then solved row by row
with column expressions (a Cholesky factorisation of the standardised covariance),
so the whole fit stays in the JVM.
Pass 2 scores rows by joining each row to its group's coefficients (one row per
group) and computing the prediction as a native expression.

This is the computation MLlib's ``LinearRegression`` performs with its normal
equation solver for a few features and no regularisation; the grouped form fits
every fold or band in the same pass instead of one job per model.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.operators.sizing import broadcast_if_small
from seatledger.session import checkpoint_root

_ONE = "_one_group"
# A least-squares problem whose standardised design gives a Cholesky pivot below
# this is treated as having no unique solution (collinear or constant features).
SINGULAR_TOLERANCE = 1e-10
# A feature whose standard deviation is below this share of its mean counts as constant:
# sums of squares in double precision cannot tell such a spread from rounding.
LEAST_SPREAD = 3e-6


def _pairs(features: list[str]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(features)), 2))


def normal_equation_sums(df: DataFrame, features: list[str], label: str,
                         group_cols: list[str] | None = None) -> DataFrame:
    """Per group: n, sum of each feature and the label, cross products and label squares."""
    keys = list(group_cols or [])
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"),
            F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(len(features))]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(len(features))]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i, j in _pairs(features)]
    if not keys:
        # A global aggregation gives one row even for no input (n = 0, no model).
        return df.agg(*aggs).withColumn(_ONE, F.lit(0))
    return df.groupBy(*keys).agg(*aggs)


def sum_columns(features: list[str]) -> list[str]:
    p = len(features)
    return (["n", "sy", "syy"] + [f"sx{i}" for i in range(p)] + [f"sxy{i}" for i in range(p)]
            + [f"sxx{i}_{j}" for i, j in _pairs(features)])


def _solve_expressions(sums: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Solve every group's system with column expressions (no Python, no collect).

    Centre the sums into covariances, scale them to correlations, factor the
    correlation matrix as L L^T (Cholesky) and substitute forwards and backwards.
    A group has no unique solution when it has fewer than p + 1 rows, a feature is
    constant, or a Cholesky pivot falls below ``SINGULAR_TOLERANCE``.
    """
    p = len(features)
    n = F.col("n")
    staged = sums.select(
        *keys, "n",
        (F.col("sy") / n).alias("my"),
        *[(F.col(f"sx{i}") / n).alias(f"mx{i}") for i in range(p)],
        *[F.col(f"sxy{i}") for i in range(p)],
        *[F.col(f"sxx{i}_{j}") for i, j in _pairs(features)])
    staged = staged.select(
        *keys, "n", "my", *[f"mx{i}" for i in range(p)],
        *[(F.col(f"sxy{i}") / n - F.col(f"mx{i}") * F.col("my")).alias(f"cxy{i}")
          for i in range(p)],
        *[(F.col(f"sxx{i}_{j}") / n - F.col(f"mx{i}") * F.col(f"mx{j}")).alias(f"c{i}_{j}")
          for i, j in _pairs(features)])
    staged = staged.select(
        "*", *[F.sqrt(F.greatest(F.col(f"c{i}_{i}"), F.lit(0.0))).alias(f"sd{i}")
               for i in range(p)])
    corr = {(i, j): F.try_divide(F.col(f"c{i}_{j}"), F.col(f"sd{i}") * F.col(f"sd{j}"))
            for i, j in _pairs(features)}
    staged = staged.select("*", *[corr[(i, j)].alias(f"r{i}_{j}") for i, j in _pairs(features)],
                           *[F.try_divide(F.col(f"cxy{i}"), F.col(f"sd{i}")).alias(f"q{i}")
                             for i in range(p)])
    # Cholesky factor, one column at a time so each expression stays small.
    for j in range(p):
        pivot = F.col(f"r{j}_{j}")
        for k in range(j):
            pivot = pivot - F.col(f"L{j}_{k}") * F.col(f"L{j}_{k}")
        staged = staged.withColumn(f"piv{j}", pivot).withColumn(
            f"L{j}_{j}", F.sqrt(F.greatest(F.col(f"piv{j}"), F.lit(0.0))))
        for i in range(j + 1, p):
            value = F.col(f"r{j}_{i}")
            for k in range(j):
                value = value - F.col(f"L{i}_{k}") * F.col(f"L{j}_{k}")
            staged = staged.withColumn(f"L{i}_{j}", F.try_divide(value, F.col(f"L{j}_{j}")))
    for i in range(p):
        value = F.col(f"q{i}")
        for k in range(i):
            value = value - F.col(f"L{i}_{k}") * F.col(f"z{k}")
        staged = staged.withColumn(f"z{i}", F.try_divide(value, F.col(f"L{i}_{i}")))
    for i in reversed(range(p)):
        value = F.col(f"z{i}")
        for k in range(i + 1, p):
            value = value - F.col(f"L{k}_{i}") * F.col(f"b{k}")
        staged = staged.withColumn(f"b{i}", F.try_divide(value, F.col(f"L{i}_{i}")))
    # Divisions above give null where a divisor is zero; such groups fail these tests.
    unique = n >= F.lit(p + 1)
    for i in range(p):
        unique = unique & (F.col(f"sd{i}") > F.lit(LEAST_SPREAD) * F.abs(F.col(f"mx{i}")))
        unique = unique & F.coalesce(F.col(f"piv{i}") >= F.lit(SINGULAR_TOLERANCE),
                                     F.lit(False))
    coefficients = [F.try_divide(F.col(f"b{i}"), F.col(f"sd{i}")) for i in range(p)]
    intercept = F.col("my")
    for i in range(p):
        intercept = intercept - coefficients[i] * F.col(f"mx{i}")
    return staged.select(
        *keys, n.cast("long").alias("n_rows"),
        F.when(unique, intercept).alias("intercept"),
        *[F.when(unique, coefficients[i]).alias(f"coef_{f}") for i, f in enumerate(features)])


def fit_from_sums(sums: DataFrame, features: list[str],
                  group_cols: list[str] | None = None) -> DataFrame:
    """Solve each group's system from a table of ``normal_equation_sums`` columns."""
    keys = list(group_cols or []) or [_ONE]
    if _ONE in keys and _ONE not in sums.columns:
        sums = sums.withColumn(_ONE, F.lit(0))
    return _solve_expressions(sums, features, keys)


def fit_ols(df: DataFrame, features: list[str], label: str,
            group_cols: list[str] | None = None) -> DataFrame:
    """Coefficients per group: group columns, n_rows, intercept and ``coef_<feature>``.

    The three model values are null for a group whose solution is not unique.
    """
    return fit_from_sums(normal_equation_sums(df, features, label, group_cols), features,
                         group_cols)


def prediction(coef_prefix: str, features: list[str]) -> Column:
    """intercept + sum of coefficient * feature, from columns joined onto a row."""
    total = F.col("intercept")
    for f in features:
        total = total + F.col(f"{coef_prefix}{f}") * F.col(f).cast("double")
    return total


def score(df: DataFrame, coefficients: DataFrame, features: list[str],
          group_cols: list[str] | None = None) -> DataFrame:
    """Add ``prediction`` to each row from its group's coefficients.

    A single model enters as one scalar subquery (no join at all).  Per-group models
    are an equi-join on the group key against one row per group, broadcast when the
    number of groups allows.
    """
    coef_cols = ["intercept"] + [f"coef_{f}" for f in features]
    keys = list(group_cols or [])
    if not keys:
        model = coefficients.select(F.struct(*coef_cols).alias("m")).scalar()
        total = model.getField("intercept")
        for f in features:
            total = total + model.getField(f"coef_{f}") * F.col(f).cast("double")
        return df.withColumn("prediction", total)
    checkpoint_root(df.sparkSession)
    table = broadcast_if_small(coefficients.select(*keys, *coef_cols).checkpoint())
    joined = df.join(table, keys, "left")
    return joined.withColumn("prediction", prediction("coef_", features)).drop(*coef_cols)


def error_metrics(scored: DataFrame, label: str, group_cols: list[str] | None = None) -> DataFrame:
    """Rows, RMSE and MAE of ``prediction`` against ``label`` per group, in one pass."""
    err = F.col(label).cast("double") - F.col("prediction")
    return (scored.groupBy(*(group_cols or []))
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae")))
