"""Linear regression of a purchase's total on the buyer's age and salary and the item count.

Each purchase joins every customers row with its CustID; joined rows with a null
feature or label are dropped.  Rows go to the training or test side by a hash of
their TransID (``seatledger.functions.hashing``), not by ``randomSplit``, so the
split is the same on any number of partitions and in any engine.  Models are
ordinary least squares with an intercept and no regularisation, fitted from
aggregated normal-equation sums (``seatledger.operators.least_squares``).

Scale notes: models are fitted from per-customer purchase moments joined to the
customers rows, which gives exactly the normal-equation sums of the row-level join
without forming it, and takes the walk-in account's hot CustID out of the join.
Rows are joined one by one only where each row is needed: scoring and the mean
absolute error (that join is balanced for hot keys).  Per-band models and their
RMSE need no row-level pass at all.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.hashing import hash_fold, split_side
from seatledger.functions.money import from_cents, sum_cents
from seatledger.operators.least_squares import (error_metrics, fit_from_sums, fit_ols, score,
                                                sum_columns)
from seatledger.operators.sizing import broadcast_if_small
from seatledger.operators.skew import balanced_join
from seatledger.plans.sqltext import md5_prefix_sql
from seatledger.plans.spending import age_band
from seatledger.session import checkpoint_root

FEATURES = ["Age", "Salary", "TransNumItems"]
BAND_FEATURES = ["Salary", "TransNumItems"]
LABEL = "TransTotal"
FOLDS = 5


def model_rows(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined purchase-customer rows with every feature and the label present."""
    p = (purchases.where(F.col("CustID").isNotNull() & F.col("TransTotal").isNotNull()
                         & F.col("TransNumItems").isNotNull())
         .select("TransID", "CustID", "TransTotal", "TransNumItems"))
    c = (customers.where(F.col("CustID").isNotNull() & F.col("Age").isNotNull()
                         & F.col("Salary").isNotNull())
         .select("CustID", "Age", "Salary"))
    return balanced_join(p, c, "CustID").select("TransID", "Age", "Salary", "TransNumItems",
                                              "TransTotal")


MODEL_ROWS_SQL = """
SELECT p.TransID, c.Age, c.Salary, p.TransNumItems, p.TransTotal
FROM purchases p JOIN customers c ON p.CustID = c.CustID
WHERE c.Age IS NOT NULL AND c.Salary IS NOT NULL AND p.TransNumItems IS NOT NULL
  AND p.TransTotal IS NOT NULL
"""


# Features taken from the purchase row; the others come from the customers row.
PURCHASE_SIDE = {"TransNumItems"}


def purchase_moments(purchases: DataFrame, *keys: str) -> DataFrame:
    """Per CustID (and ``keys``): purchase rows and sums of items, total and products.

    Pre-aggregating purchases per customer before the join is exact for the
    normal-equation sums: a customers row joined to a customer's purchases adds
    its own feature values times these sums.  It also takes hot customers (the
    walk-in register account) out of the join.
    """
    items = F.col("TransNumItems").cast("double")
    total = F.col("TransTotal").cast("double")
    return (purchases.where(F.col("CustID").isNotNull() & F.col("TransTotal").isNotNull()
                            & F.col("TransNumItems").isNotNull())
            .groupBy("CustID", *keys)
            .agg(F.count(F.lit(1)).cast("double").alias("m_n"),
                 F.sum(items).alias("m_i"), F.sum(items * items).alias("m_ii"),
                 F.sum(total).alias("m_y"), F.sum(total * total).alias("m_yy"),
                 F.sum(items * total).alias("m_iy")))


def customer_features(customers: DataFrame) -> DataFrame:
    """Customers rows with both features present (every row, repeats included)."""
    return (customers.where(F.col("CustID").isNotNull() & F.col("Age").isNotNull()
                            & F.col("Salary").isNotNull())
            .select("CustID", "Age", "Salary"))


def _x(feature: str):
    if feature in PURCHASE_SIDE:
        return F.col("m_i")
    return F.col(feature).cast("double") * F.col("m_n")


def _xy(feature: str):
    if feature in PURCHASE_SIDE:
        return F.col("m_iy")
    return F.col(feature).cast("double") * F.col("m_y")


def _xx(first: str, second: str):
    if first in PURCHASE_SIDE and second in PURCHASE_SIDE:
        return F.col("m_ii")
    if first in PURCHASE_SIDE or second in PURCHASE_SIDE:
        customer_side = second if first in PURCHASE_SIDE else first
        return F.col(customer_side).cast("double") * F.col("m_i")
    return F.col(first).cast("double") * F.col(second).cast("double") * F.col("m_n")


def above_lowest(joined: DataFrame, features: list[str],
                 keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``joined`` with the customers' features counted from the lowest value of each group.

    Salaries that differ by cents would drown in the rounding of their squares; differences
    from the lowest one do not. Also returns these values, for ``from_zero``.
    """
    checkpoint_root(joined.sparkSession)
    joined = joined.checkpoint()
    own = [f for f in features if f not in PURCHASE_SIDE]
    lowest = joined.groupBy(*keys).agg(*[F.min(f).alias(f"low_{f}") for f in own]).checkpoint()
    if keys:
        joined, low = joined.join(broadcast_if_small(lowest), keys), F.col
    else:
        row = lowest.select(F.struct("*")).scalar()
        low = row.getField
    return joined.withColumns({f: F.col(f) - low(f"low_{f}") for f in own}), lowest


def from_zero(models: DataFrame, lowest: DataFrame, keys: list[str]) -> DataFrame:
    """Models of features counted ``above_lowest`` as models of the features themselves."""
    columns = models.columns
    if keys:
        models, low = models.join(lowest, keys), F.col
    else:
        row = lowest.select(F.struct("*")).scalar()
        low = row.getField
    moved = F.col("intercept")
    for name in lowest.columns:
        if name not in keys:
            moved = moved - low(name) * F.col(f"coef_{name.removeprefix('low_')}")
    return models.select(*[moved.alias(c) if c == "intercept" else c for c in columns])


def model_sums(joined: DataFrame, features: list[str], group_cols: list[str]) -> DataFrame:
    """Normal-equation sums over joined rows, from purchase moments joined to customers.

    Gives the same columns as ``normal_equation_sums`` over the row-level join.
    """
    p = len(features)
    aggs = [F.coalesce(F.sum("m_n"), F.lit(0.0)).alias("n"), F.sum("m_y").alias("sy"),
            F.sum("m_yy").alias("syy")]
    aggs += [F.sum(_x(features[i])).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(_xy(features[i])).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(_xx(features[i], features[j])).alias(f"sxx{i}_{j}")
             for i in range(p) for j in range(i, p)]
    if not group_cols:
        return joined.agg(*aggs)
    return joined.groupBy(*group_cols).agg(*aggs)


def rmse_from_sums(sums: DataFrame, models: DataFrame, features: list[str],
                   keys: list[str]) -> DataFrame:
    """Root mean squared error of each group's model on its own rows, from the sums.

    SSE = sum of (y - b0 - b.x)^2 expands into the sums already aggregated, so no
    second pass over the rows is needed.
    """
    p = len(features)
    b0 = F.col("intercept")
    b = [F.col(f"coef_{f}") for f in features]
    sse = F.col("syy") - F.lit(2.0) * b0 * F.col("sy") + b0 * b0 * F.col("n")
    for i in range(p):
        sse = sse - F.lit(2.0) * b[i] * F.col(f"sxy{i}") + F.lit(2.0) * b0 * b[i] * F.col(f"sx{i}")
        for j in range(p):
            name = f"sxx{min(i, j)}_{max(i, j)}"
            sse = sse + b[i] * b[j] * F.col(name)
    joined = models.join(sums, keys)
    return joined.select(*keys, F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n")).alias("rmse"))


def purchase_split(purchases: DataFrame) -> DataFrame:
    """Each distinct TransID with its side of the 80/20 hash split."""
    return (purchases.select("TransID").distinct()
            .select("TransID", split_side("TransID").alias("split")))


PURCHASE_SPLIT_SQL = f"""
SELECT DISTINCT TransID,
       CASE WHEN {md5_prefix_sql('TransID')} < 'cccccccd' THEN 'train' ELSE 'test' END AS split
FROM purchases
"""


def fit_purchase_model(rows: DataFrame) -> DataFrame:
    """One-row coefficient table fitted on the training side of ``rows``."""
    train = rows.where(split_side("TransID") == F.lit("train"))
    return fit_ols(train, FEATURES, LABEL)


def _train_model(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """The one-row model of the training side."""
    moments = purchase_moments(purchases.withColumn("split", split_side("TransID")), "split")
    joined = moments.join(customer_features(customers), "CustID")
    counted, lowest = above_lowest(joined.where(F.col("split") == F.lit("train")), FEATURES, [])
    return from_zero(fit_from_sums(model_sums(counted, FEATURES, []), FEATURES), lowest, [])


def purchase_total_regression(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on 80%, report the model and its held-out RMSE and MAE in one row.

    The model comes from per-customer moments (no row-level join); only the test
    rows are joined row by row, because the mean absolute error needs each row.
    """
    checkpoint_root(purchases.sparkSession)
    # One row, computed once; the test-side errors read it as a scalar subquery.
    model = _train_model(purchases, customers).checkpoint()
    test = model_rows(purchases.where(split_side("TransID") == F.lit("test")), customers)
    errors = error_metrics(score(test, model, FEATURES), LABEL)
    held_out = errors.select(F.struct("n_scored", "rmse", "mae").alias("e")).scalar()
    return model.select(F.col("n_rows").alias("n_train"),
                        F.coalesce(held_out.getField("n_scored"), F.lit(0)).alias("n_test"),
                        F.col("coef_Age").alias("coef_age"),
                        F.col("coef_Salary").alias("coef_salary"),
                        F.col("coef_TransNumItems").alias("coef_items"),
                        "intercept", held_out.getField("rmse").alias("rmse"),
                        held_out.getField("mae").alias("mae"))


def score_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Every joined row, train and test, with its split, label and model prediction."""
    checkpoint_root(purchases.sparkSession)
    model = _train_model(purchases, customers).checkpoint()
    rows = model_rows(purchases, customers).withColumn("split", split_side("TransID"))
    return score(rows, model, FEATURES).select(
        "TransID", "split", F.col(LABEL).alias("label"), "prediction")


def regression_cross_validation(purchases: DataFrame, customers: DataFrame,
                                folds: int = FOLDS) -> DataFrame:
    """Five-fold cross-validation over hashed TransID folds: one row per held-out fold.

    Per-fold sums come from per-customer moments; training sums for fold k are the
    total minus fold k's sums, so every fold's model comes from one small
    aggregation.  The errors need each row, so rows are scored in one pass.
    """
    checkpoint_root(purchases.sparkSession)
    moments = purchase_moments(purchases.withColumn("fold", hash_fold("TransID", folds)), "fold")
    joined = moments.join(customer_features(customers), "CustID")
    counted, lowest = above_lowest(joined, FEATURES, [])
    per_fold = model_sums(counted, FEATURES, ["fold"]).checkpoint()
    cols = sum_columns(FEATURES)
    totals = per_fold.select(F.struct(*[F.sum(c).alias(c) for c in cols]).alias("t")).scalar()
    # A fold without rows of its own is trained on all rows.
    all_folds = purchases.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    complement = all_folds.join(per_fold, "fold", "left").select(
        "fold", *[F.coalesce(totals.getField(c) - F.coalesce(c, F.lit(0.0)), F.lit(0.0)).alias(c)
                  for c in cols]).where("n > 0")
    models = from_zero(fit_from_sums(complement, FEATURES, ["fold"]), lowest, [])
    rows = model_rows(purchases, customers).withColumn("fold", hash_fold("TransID", folds))
    metrics = error_metrics(score(rows, models, FEATURES, ["fold"]), LABEL, ["fold"])
    return (all_folds.join(models.select("fold", "n_rows"), "fold", "left")
            .join(metrics, "fold", "left")
            .select("fold", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_train"),
                    F.coalesce(F.col("n_scored"), F.lit(0)).alias("n_test"), "rmse", "mae"))


def regression_by_age_band(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """A separate model of TransTotal on Salary and TransNumItems per ten-year age band.

    Fitted and evaluated entirely from per-customer moments joined to customers, so
    no row-level join is needed: the RMSE on the band's own rows comes from the sums.
    """
    joined = (purchase_moments(purchases).join(customer_features(customers), "CustID")
              .withColumn("age_band", age_band()))
    counted, lowest = above_lowest(joined, BAND_FEATURES, ["age_band"])
    sums = model_sums(counted, BAND_FEATURES, ["age_band"])
    models = fit_from_sums(sums, BAND_FEATURES, ["age_band"])
    errors = rmse_from_sums(sums, models, BAND_FEATURES, ["age_band"])
    return (from_zero(models, lowest, ["age_band"]).join(errors, "age_band", "left")
            .select("age_band", "n_rows",
                    F.col("coef_Salary").alias("coef_salary"),
                    F.col("coef_TransNumItems").alias("coef_items"), "intercept",
                    F.when(F.col("intercept").isNotNull(), F.col("rmse")).alias("rmse")))


SEGMENT_FEATURES = ["num_purchases", "total_items", "total_spent"]


def customer_spend_segments(purchases: DataFrame, customers: DataFrame, k: int = 4,
                            seed: int = 42) -> DataFrame:
    """Cluster customers into ``k`` spending segments with k-means.

    Features are each customer's purchase rows, items and exact spend over all
    purchases (zero for customers without purchases), log-scaled because spend is
    heavily skewed, then standardised.  Segments are numbered by ascending mean
    spend so that segment 0 is always the lightest spenders.
    """
    spend = (purchases.where(F.col("CustID").isNotNull()).groupBy("CustID")
             .agg(F.count(F.lit(1)).alias("num_purchases"),
                  F.coalesce(F.sum("TransNumItems"), F.lit(0)).alias("total_items"),
                  F.coalesce(sum_cents("TransTotal"), F.lit(0)).alias("cents")))
    people = customers.where(F.col("CustID").isNotNull()).select("CustID").distinct()
    checkpoint_root(purchases.sparkSession)
    # Stored once, so the purchases are not summed again for each step below.
    base = (people.join(spend, "CustID", "left")
            .select("CustID",
                    F.coalesce("num_purchases", F.lit(0)).alias("num_purchases"),
                    F.coalesce("total_items", F.lit(0)).cast("long").alias("total_items"),
                    from_cents(F.coalesce("cents", F.lit(0))).alias("total_spent"))
            .checkpoint())
    if base.isEmpty():
        return base.select("CustID", F.lit(None).cast("int").alias("segment"), *SEGMENT_FEATURES)
    logged = base.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
                                .alias(f"_log_{c}") for c in SEGMENT_FEATURES])
    assembled = VectorAssembler(inputCols=[f"_log_{c}" for c in SEGMENT_FEATURES],
                                outputCol="_raw").transform(logged)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True,
                            withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    # One row per cluster (k rows), so the unpartitioned window is over k rows only.
    order = (clustered.groupBy("_cluster").agg(F.avg("total_spent").alias("_mean"))
             .select("_cluster", F.row_number().over(Window.orderBy("_mean", "_cluster"))
                     .alias("_rank")))
    return (clustered.join(order, "_cluster")
            .select("CustID", (F.col("_rank") - 1).cast("int").alias("segment"),
                    *SEGMENT_FEATURES))
