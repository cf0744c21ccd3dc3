"""Customers in the course of time: DuckDB SQL, and the walk-in account spread over tasks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatledger import jobs, schemas
from seatledger.operators.timelines import running_total, time_slice
from seatledger.plans import histories as H
from tests.support import assert_same_multiset, data_root, duck_for, duck_rows, spark_rows

JOBS = ["customer_history", "customer_at_purchase", "customer_visits", "overspend_dates"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb(spark, scale, name):
    tables = os.path.join(data_root(), scale)
    rows = spark_rows(getattr(jobs, name)(spark, tables))
    assert rows
    assert_same_multiset(rows, duck_rows(duck_for(tables), getattr(H, name.upper() + "_SQL")))


START = dt.datetime(2026, 3, 2, 9, 50)


def at(minutes, micros=0):
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


def purchases(spark, rows):
    return spark.createDataFrame([(i, customer, total, 1, "x", time) for i, (
        customer, total, time) in enumerate(rows)], schemas.PURCHASES)


def test_visit_borders(spark):
    rows = [(1, 5.0, at(0)), (1, None, at(30)), (1, -1.0, at(60)), (1, 2.0, at(90, 1)),
            (2, None, at(0)), (None, 3.0, at(0))]
    found = sorted(tuple(r) for r in H.customer_visits(purchases(spark, rows)).select(
        "CustID", F.date_format("visit_start", "HH:mm"), F.date_format("visit_end", "HH:mm"),
        "num_purchases", "total_spent").collect())
    assert found == [(1, "09:50", "10:50", 3, 4.0), (1, "11:20", "11:20", 1, 2.0),
                     (2, "09:50", "09:50", 1, None)]


def test_overspending_by_the_moment(spark):
    customers = spark.createDataFrame([
        (1, "A", 30, "a", 30.20), (2, "B", 30, "b", 10.0), (2, "B", 30, "b", 10.0),
        (3, "C", 30, "c", None), (4, "D", 30, None, 5.0)], schemas.CUSTOMERS)
    rows = [(1, 10.10, at(0)), (1, 20.10, at(1)), (1, 0.01, at(5000)), (2, 5.0, at(0)),
            (2, 0.5, at(9)), (3, 9.0, at(0)), (4, 6.0, at(7)), (4, -2.0, at(7)), (4, 2.0, at(3000)),
            (4, -6.0, at(3001))]
    found = sorted(tuple(r) for r in H.overspend_dates(purchases(spark, rows), customers).select(
        "CustID", "Salary", "Address", F.unix_micros("passed_at"), "spent_by_then").collect())
    micros = lambda minutes: int(at(minutes).replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6
    # Customer 2 has two equal rows, so each purchase counts twice.
    assert found == [(1, 30.20, "a", micros(5000), 30.21), (2, 10.0, "b", micros(9), 11.0),
                     (4, 5.0, None, micros(3000), 6.0)]


@pytest.fixture
def small_partitions_stay(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("job", ["at_purchase", "running_total"])
def test_one_customer_with_most_rows_spreads_over_tasks(spark, small_partitions_stay, job):
    """No task of a shuffle may order a third of all rows, although one customer has them all."""
    rows = spark.range(20_000).select(
        F.col("id").alias("TransID"), F.lit(1).cast("long").alias("CustID"),
        F.lit(1.0).alias("TransTotal"), F.lit(1).alias("TransNumItems"), F.lit("x").alias("TransDesc"),
        F.timestamp_micros(F.col("id") * 300_000_000).alias("TransTime"))
    records = spark.createDataFrame([(1, 1, "A", 30, "a", 50.0, dt.datetime(1970, 1, 2))],
                                    schemas.CUSTOMER_RECORDS)
    if job == "at_purchase":
        found = H.customer_at_purchase(rows, records)
        # The first day's 288 purchases come before the record.
        assert found.where("record_id = 1").count() == 20_000 - 288
    else:
        moments = rows.withColumn("at", F.unix_micros("TransTime")).withColumn("one", F.lit(1))
        found = running_total(moments, "CustID", time_slice(F.col("at")), "at", "one", "spent")
        assert found.where(F.col("spent") != F.col("TransID") + 1).count() == 0
    parts = found.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert max(p["count"] for p in parts) < 20_000 / 3
