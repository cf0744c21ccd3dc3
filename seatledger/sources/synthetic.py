"""Distributed generators for the roster, customer and purchase tables.

Each generator starts from ``spark.range`` and fills every column with a seeded
draw keyed by the row id (``seatledger.functions.seeded``), so a table of any size
is produced in parallel and is identical on any number of partitions.  The
defaults are 5,000 attendees at 100 tables with 5% sick, 50,000 customers and
5,000,000 purchases.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.seeded import ASCII_LETTERS, seeded_string, seeded_uniform
from seatledger.functions.text import label_when, padded_label

# Purchase times are spread uniformly over this window (UTC).
PURCHASE_WINDOW = (datetime(2026, 3, 2, tzinfo=timezone.utc),
                   datetime(2026, 6, 30, tzinfo=timezone.utc))


def generate_attendees(spark: SparkSession, n: int = 5_000, tables: int = 100,
                       sick_fraction: float = 0.05, seed: int = 42,
                       partitions: int | None = None) -> DataFrame:
    """Sequential ids, a uniform table per person and an independent sick draw."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    table = seeded_uniform("id", 1, tables, seed, "table", integer=True)
    sick = seeded_uniform("id", 0.0, 1.0, seed, "sick") < F.lit(sick_fraction)
    return ids.select(F.col("id").cast("string").alias("pi_id"),
                      padded_label("Person_", "id", 7).alias("pi_name"),
                      padded_label("Table_", table, 4).alias("pi_table"),
                      label_when(sick, "sick", "not-sick").alias("pi_test"))


def generate_customers(spark: SparkSession, n: int = 50_000, seed: int = 42,
                       partitions: int | None = None) -> DataFrame:
    """Sequential ids with a random name, age 18-100, address and salary 1,000-10,000."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    return ids.select(
        F.col("id").alias("CustID"),
        seeded_string("id", ASCII_LETTERS, 10, 20, seed, "name").alias("Name"),
        seeded_uniform("id", 18, 100, seed, "age", integer=True).cast("int").alias("Age"),
        seeded_string("id", ASCII_LETTERS + " ", 30, 30, seed, "address").alias("Address"),
        F.round(seeded_uniform("id", 1000.0, 10000.0, seed, "salary"), 2).alias("Salary"))


def generate_purchases(spark: SparkSession, n: int = 5_000_000, customers: int = 50_000,
                       seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Sequential ids; a uniform buyer, total 10-2,000, 1-15 items, text and time."""
    start, end = (int(t.timestamp()) for t in PURCHASE_WINDOW)
    ids = spark.range(1, n + 1, numPartitions=partitions)
    seconds = seeded_uniform("id", start, end - 1, seed, "time", integer=True)
    return ids.select(
        F.col("id").alias("TransID"),
        seeded_uniform("id", 1, customers, seed, "customer", integer=True).alias("CustID"),
        F.round(seeded_uniform("id", 10.0, 2000.0, seed, "total"), 2).alias("TransTotal"),
        seeded_uniform("id", 1, 15, seed, "items", integer=True).cast("int")
        .alias("TransNumItems"),
        seeded_string("id", ASCII_LETTERS + " ", 20, 50, seed, "description").alias("TransDesc"),
        F.timestamp_seconds(seconds).alias("TransTime"))
