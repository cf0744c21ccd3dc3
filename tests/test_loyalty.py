"""Retention, rolling distinct customers and the spending forecast."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from seatledger import jobs, schemas
from seatledger.plans import loyalty as L
from tests.support import assert_same_multiset, data_root, duck_for, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_matches_duckdb(spark, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_multiset(spark_rows(jobs.customer_retention(spark, tables)),
                         duck_rows(duck_for(tables), L.CUSTOMER_RETENTION_SQL))


def test_retention_over_more_months_than_one_map_holds(spark):
    times = [(1, dt.datetime(2015, 1, 31, 23)), (1, dt.datetime(2026, 2, 1)),
             (2, dt.datetime(2015, 1, 1)), (3, dt.datetime(2020, 5, 5)), (3, dt.datetime(2020, 6, 5))]
    rows = spark.createDataFrame([(i, c, 1.0, 1, "x", t) for i, (c, t) in enumerate(times)],
                                 schemas.PURCHASES)
    found = {(r.cohort_month, r.months_later): (r.num_customers, r.num_active)
             for r in L.customer_retention(rows).collect()}
    assert len(found) == 134 + 70
    active = {key: value for key, value in found.items() if value[1]}
    january, may = dt.date(2015, 1, 1), dt.date(2020, 5, 1)
    assert active == {(january, 0): (2, 2), (january, 133): (2, 1), (may, 0): (1, 1), (may, 1): (1, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_customers_within_bound(spark, scale):
    tables = os.path.join(data_root(), scale)
    exact = duck_rows(duck_for(tables), """
        WITH p AS (SELECT DISTINCT CustID, (DATE '1970-01-01' + CAST(floor(epoch_us(TransTime)
                                           / 86400000000) AS INT)) AS day FROM purchases)
        SELECT d.day, count(DISTINCT p.CustID) FILTER (WHERE p.day > d.day - 7), count(DISTINCT p.CustID)
        FROM (SELECT DISTINCT day FROM p) d JOIN p ON p.day BETWEEN d.day - 29 AND d.day GROUP BY d.day""")
    found = {r.purchase_date: r[1:] for r in jobs.rolling_active_customers(spark, tables).collect()}
    assert found.keys() == {day for day, *_ in exact}
    for day, *numbers in exact:
        for estimate, number in zip(found[day], numbers):
            assert abs(estimate - number) <= math.ceil(0.05 * number)


def test_any_range_from_daily_sketches(spark, sf001):
    purchases = jobs._t(spark, sf001, "purchases")
    daily = L.daily_customers(purchases)
    exact = purchases.where("TransTime >= '2026-04-03' and TransTime < '2026-05-12'").agg(
        F.countDistinct("CustID")).first()[0]
    estimate = L.active_customers(daily, "2026-04-03", "2026-05-11").first()[0]
    assert abs(estimate - exact) <= math.ceil(0.05 * exact)
    assert L.active_customers(daily, "1999-01-01", "1999-02-01").first()[0] == 0


def test_forecast_beats_last_month(spark, sf001):
    """Forecast the last 30 days from what came before, against repeating the month before."""
    purchases, customers = (jobs._t(spark, sf001, name) for name in ("purchases", "customers"))
    before = purchases.where("TransTime < '2026-05-30'")
    forecast = L.next_month_spend_forecast(before, customers)

    def spent(start, end):
        return purchases.where(f"TransTime >= '{start}' and TransTime < '{end}'").groupBy(
            "CustID").agg(F.sum("TransTotal").alias("spent"))

    table = forecast.join(spent("2026-05-30", "2026-06-29").withColumnRenamed("spent", "actual"),
                          "CustID", "left").join(
        spent("2026-04-30", "2026-05-30").withColumnRenamed("spent", "last"), "CustID", "left").fillna(0.0)
    errors = table.agg(
        F.sqrt(F.avg(F.pow(F.col("expected_spend") - F.col("actual"), F.lit(2)))).alias("own"),
        F.sqrt(F.avg(F.pow(F.col("last") - F.col("actual"), F.lit(2)))).alias("last")).first()
    assert errors.own < 0.9 * errors.last
    assert forecast.where("expected_spend is null or expected_spend < 0").count() == 0
    assert forecast.count() == forecast.select("CustID").distinct().count()
