"""Regression jobs against numpy least squares on the same rows, and a planted model."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from seatledger import jobs
from seatledger.functions.hashing import split_side
from seatledger.operators.least_squares import fit_ols, score, error_metrics
from seatledger.plans import regression as R
from tests.support import assert_same_multiset, duck_rows, spark_rows


def _hash8(trans_id):
    return hashlib.md5(f"42:{trans_id}".encode()).hexdigest()[:8]


def _fit(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    return np.linalg.lstsq(design, y, rcond=None)[0]


@pytest.fixture(scope="module")
def model_rows(duck001):
    rows = duck_rows(duck001, R.MODEL_ROWS_SQL)
    ids = np.array([r[0] for r in rows])
    x = np.array([[r[1], r[2], r[3]] for r in rows], dtype=float)
    y = np.array([r[4] for r in rows], dtype=float)
    return ids, x, y


def _close(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_split_matches_duckdb(spark, sf001, duck001):
    assert_same_multiset(spark_rows(jobs.purchase_split(spark, sf001)),
                         duck_rows(duck001, R.PURCHASE_SPLIT_SQL))


def test_split_is_independent_of_partitioning(spark, sf001):
    purchases = jobs._t(spark, sf001, "purchases")
    one = spark_rows(R.purchase_split(purchases.coalesce(1)))
    many = spark_rows(R.purchase_split(purchases.repartition(13)))
    assert sorted(one) == sorted(many)


def test_purchase_total_regression(spark, sf001, model_rows):
    ids, x, y = model_rows
    train = np.array([_hash8(t) < "cccccccd" for t in ids])
    beta = _fit(x[train], y[train])
    residual = y[~train] - (beta[0] + x[~train] @ beta[1:])
    expected = (train.sum(), (~train).sum(), beta[1], beta[2], beta[3], beta[0],
                math.sqrt(np.mean(residual ** 2)), np.mean(np.abs(residual)))
    got = jobs.purchase_total_regression(spark, sf001).first()
    assert all(_close(a, b) for a, b in zip(got, expected))
    assert got.rmse >= got.mae


def test_coefficients_agree_with_mllib(spark, sf001):
    rows = R.model_rows(jobs._t(spark, sf001, "purchases"), jobs._t(spark, sf001, "customers"))
    train = rows.where(split_side("TransID") == "train")
    mllib = LinearRegression(featuresCol="f", labelCol="TransTotal").fit(
        VectorAssembler(inputCols=R.FEATURES, outputCol="f").transform(train))
    ours = R.fit_purchase_model(rows).first()
    assert _close(ours.intercept, mllib.intercept)
    for name, value in zip(R.FEATURES, mllib.coefficients):
        assert _close(ours[f"coef_{name}"], value)


def test_planted_model_is_recovered(spark):
    ids = range(1000)
    data = [(18 + i % 83, 1000 + i * 7919 % 9001, 1 + i % 15) for i in ids]
    rows = spark.createDataFrame(
        [(a, float(s), n, 5 + 2 * a + 0.01 * s + 3 * n) for a, s, n in data],
        "Age int, Salary double, TransNumItems int, TransTotal double")
    model = fit_ols(rows, R.FEATURES, "TransTotal")
    got = model.first()
    assert got.coef_Age == pytest.approx(2, abs=1e-6)
    assert got.coef_Salary == pytest.approx(0.01, abs=1e-6)
    assert got.coef_TransNumItems == pytest.approx(3, abs=1e-6)
    assert got.intercept == pytest.approx(5, abs=1e-6)
    assert error_metrics(score(rows, model, R.FEATURES), "TransTotal").first().rmse < 1e-6


def test_cross_validation(spark, sf001, model_rows):
    ids, x, y = model_rows
    folds = np.array([int(_hash8(t), 16) % 5 for t in ids])
    got = {r.fold: r for r in jobs.regression_cross_validation(spark, sf001).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for k in range(5):
        train = folds != k
        beta = _fit(x[train], y[train])
        residual = y[~train] - (beta[0] + x[~train] @ beta[1:])
        row = got[k]
        assert (row.n_train, row.n_test) == (train.sum(), (~train).sum())
        assert _close(row.rmse, math.sqrt(np.mean(residual ** 2)))
        assert _close(row.mae, np.mean(np.abs(residual)))


def test_models_by_age_band(spark, sf001, model_rows):
    _, x, y = model_rows
    bands = (x[:, 0] // 10 * 10).astype(int)
    got = {r.age_band: r for r in jobs.regression_by_age_band(spark, sf001).collect()}
    assert sorted(got) == sorted(set(bands))
    for band, row in got.items():
        sel = bands == band
        beta = _fit(x[sel][:, 1:], y[sel])
        residual = y[sel] - (beta[0] + x[sel][:, 1:] @ beta[1:])
        assert row.n_rows == sel.sum()
        assert _close(row.coef_salary, beta[1]) and _close(row.coef_items, beta[2])
        assert _close(row.intercept, beta[0])
        assert _close(row.rmse, math.sqrt(np.mean(residual ** 2)))


def test_band_without_unique_solution_is_null(spark):
    # Invented rows: one band has a constant salary, another has only two rows.
    rows = spark.createDataFrame(
        [(15, 100.0, 1, 3.0), (15, 100.0, 2, 4.0), (15, 100.0, 3, 5.0),
         (25, 200.0, 1, 1.0), (25, 300.0, 2, 2.0)],
        "Age int, Salary double, TransNumItems int, TransTotal double")
    models = {r.age_band: r for r in fit_ols(rows.withColumn("age_band", R.age_band()),
                                             R.BAND_FEATURES, "TransTotal", ["age_band"]).collect()}
    assert models[10].intercept is None and models[10].coef_Salary is None
    assert models[20].intercept is None and models[20].n_rows == 2


def test_any_constant_salary_gives_no_model(spark):
    # Invented rows: 300 groups, each with one salary whose sums are not exact.
    rng = np.random.default_rng(4)
    rows = [(g, float(round(rng.uniform(1000, 10000), 2)), int(rng.integers(1, 15)),
             float(rng.uniform(1, 99))) for g in range(300)]
    rows = [(g, salary, int(rng.integers(1, 15)), total * k)
            for g, salary, _, total in rows for k in range(1, 12)]
    models = fit_ols(spark.createDataFrame(rows, "g int, Salary double, TransNumItems int, "
                                                 "TransTotal double"),
                     R.BAND_FEATURES, "TransTotal", ["g"])
    assert models.where("intercept IS NOT NULL").count() == 0


@pytest.mark.parametrize("job", ["band", "all"])
def test_salaries_a_cent_apart_still_give_a_model(spark, job):
    # Invented rows: totals follow salary and items exactly; ages matter only for one model.
    purchases = spark.range(4000).select(
        F.col("id").alias("TransID"), (F.col("id") % 40).alias("CustID"),
        (F.col("id") % 7 + 1).cast("int").alias("TransNumItems"),
        (3 + 2 * (F.col("id") % 7 + 1) + 5.0 * (F.col("id") % 2)).alias("TransTotal"))
    customers = spark.range(40).select(
        F.col("id").alias("CustID"), (F.lit(30) + F.col("id") % 9).cast("int").alias("Age"),
        (F.when(F.col("id") % 2 == 1, 9000.01).otherwise(9000.0)).alias("Salary"))
    if job == "band":
        row = R.regression_by_age_band(purchases, customers).first()
        assert row.age_band == 30 and row.rmse < 1e-3
    else:
        row = R.purchase_total_regression(purchases, customers).first()
        assert abs(row.coef_age) < 1e-6 and row.rmse < 1e-3
    assert row.coef_salary == pytest.approx(500, rel=1e-6)
    assert row.coef_items == pytest.approx(2, rel=1e-6)
    assert row.intercept == pytest.approx(3 - 500 * 9000, rel=1e-6)


def test_empty_fold_is_trained_on_all_rows(spark):
    from seatledger.functions.hashing import hash_fold
    # Invented rows without any purchase in fold 3.
    purchases = (spark.range(1, 60).select(
        F.col("id").alias("TransID"), (F.col("id") % 7).alias("CustID"),
        (F.col("id") * 1.5).alias("TransTotal"), (F.col("id") % 5 + 1).cast("int")
        .alias("TransNumItems")).where(hash_fold("TransID", 5) != 3))
    customers = spark.range(7).select(
        F.col("id").alias("CustID"), (F.col("id") * 3 + 20).cast("int").alias("Age"),
        (F.col("id") * F.col("id") * 100.0 + 1000).alias("Salary"))
    found = {r.fold: r for r in R.regression_cross_validation(purchases, customers).collect()}
    assert found[3].n_train == purchases.count() and found[3].n_test == 0


def test_scores_cover_every_joined_row(spark, sf001, model_rows):
    scored = jobs.score_purchases(spark, sf001)
    assert scored.count() == len(model_rows[0])
    assert scored.where("prediction IS NULL").count() == 0


def test_segments_cover_every_customer(spark, sf001):
    segments = jobs.customer_spend_segments(spark, sf001)
    customers = jobs._t(spark, sf001, "customers").select("CustID").distinct()
    assert segments.count() == customers.count()
    means = [r[1] for r in segments.groupBy("segment").avg("total_spent").orderBy("segment")
             .collect()]
    assert means == sorted(means)
