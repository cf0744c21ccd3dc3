"""What happened to each customer in the course of time.

The walk-in account holds a large share of all purchases, so every job here divides a
customer's rows by time before it orders them (``seatledger.operators.timelines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.money import from_cents, to_cents
from seatledger.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR
from seatledger.operators.skew import balanced_join
from seatledger.operators.timelines import latest_value, running_total, time_slice
from seatledger.plans.sqltext import amount_sql, cents_sql

RECORD_VALUES = ["Name", "Age", "Address", "Salary"]


def customer_history(records: DataFrame) -> DataFrame:
    """What was on record about each customer, from when until when.

    The record in force is the one with the latest ``updated_at``, of equal ones that with the
    largest ``record_id``. Records that arrive late or twice change only their own stretch.
    """
    month = 30 * MICROS_PER_DAY
    # One record is in force for each moment of change.
    moments = (records.groupBy("CustID", "updated_at")
               .agg(F.max_by(F.struct(*RECORD_VALUES), "record_id").alias("record"))
               .withColumn("at", F.unix_micros("updated_at")))
    changes = latest_value(moments, "CustID", time_slice(F.col("at"), month), F.struct("at"),
                           F.col("record"), "before", include_own=False).where(
        ~F.col("record").eqNullSafe(F.col("before"))).drop("before")
    until = latest_value(changes, "CustID", -time_slice(F.col("at"), month), F.struct(-F.col("at")),
                         F.col("updated_at"), "valid_to", include_own=False)
    return until.select("CustID", F.col("updated_at").alias("valid_from"), "valid_to", "record.*")


CUSTOMER_HISTORY_SQL = """
WITH m AS (SELECT * FROM customer_records
           QUALIFY row_number() OVER (PARTITION BY CustID, updated_at ORDER BY record_id DESC) = 1),
c AS (SELECT *, row_number() OVER w AS place,
             Name IS NOT DISTINCT FROM lag(Name) OVER w AND Age IS NOT DISTINCT FROM lag(Age) OVER w
             AND Address IS NOT DISTINCT FROM lag(Address) OVER w
             AND Salary IS NOT DISTINCT FROM lag(Salary) OVER w AS same
      FROM m WINDOW w AS (PARTITION BY CustID ORDER BY updated_at))
SELECT CustID, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY CustID ORDER BY updated_at) AS valid_to,
       Name, Age, Address, Salary
FROM c WHERE place = 1 OR NOT same
"""


def customer_at_purchase(purchases: DataFrame, records: DataFrame) -> DataFrame:
    """Each purchase with the buyer's age, address and salary as recorded at that time.

    Purchases and records are put into one order of time, in which every purchase takes the
    newest record before it. No pair of a purchase and an older record is formed.
    """
    values = ["record_id", "Age", "Address", "Salary"]
    bought = purchases.select("TransID", "CustID", "TransTotal", "TransTime")
    entries = records.select(
        "CustID", F.unix_micros("updated_at").alias("at"), F.lit(0).alias("kind"), "record_id",
        F.struct(*values).alias("record"))
    asking = bought.where(F.col("CustID").isNotNull()).select(
        "CustID", F.unix_micros("TransTime").alias("at"), F.lit(1).alias("kind"),
        F.struct("TransID", "TransTotal", "TransTime").alias("bought"))
    together = asking.unionByName(entries, allowMissingColumns=True)
    found = latest_value(together, "CustID", time_slice(F.col("at")),
                         F.struct("at", "kind", "record_id"), F.col("record"), "in_force")
    known = found.where(F.col("kind") == 1).select(
        "bought.TransID", "CustID", "bought.TransTotal", "bought.TransTime", "in_force.*")
    return known.unionByName(bought.where(F.col("CustID").isNull()), allowMissingColumns=True)


CUSTOMER_AT_PURCHASE_SQL = """
WITH r AS (SELECT * FROM customer_records
           QUALIFY row_number() OVER (PARTITION BY CustID, updated_at ORDER BY record_id DESC) = 1)
SELECT p.TransID, p.CustID, p.TransTotal, p.TransTime, r.record_id, r.Age, r.Address, r.Salary
FROM purchases p ASOF LEFT JOIN r ON p.CustID = r.CustID AND p.TransTime >= r.updated_at
"""


def customer_visits(purchases: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Purchases grouped into visits: pauses within one last at most ``pause_minutes``.

    Purchases are first grouped within each hour. Of an hour only a few such groups are left
    of a customer, however much they bought, and these are then joined across hours.
    """
    pause = pause_minutes * 60_000_000

    def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Rows of the same ``keys`` that follow one another without a longer pause."""
        order = Window.partitionBy(*keys).orderBy("start", "stop")
        follows = F.col("start") - F.lag("stop").over(order) <= pause
        numbered = rows.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn(
            "_visit", F.sum("_new").over(order))
        return numbered.groupBy(*keys, "_visit").agg(
            F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n").alias("n"),
            F.sum("cents").alias("cents"))

    at = F.unix_micros("TransTime")
    moments = purchases.where(F.col("CustID").isNotNull()).select(
        "CustID", time_slice(at, MICROS_PER_HOUR).alias("hour"), at.alias("start"),
        at.alias("stop"), F.lit(1).alias("n"), to_cents("TransTotal").alias("cents"))
    visits = grouped(grouped(moments, ["CustID", "hour"]), ["CustID"])
    return visits.select("CustID", F.timestamp_micros("start").alias("visit_start"),
                         F.timestamp_micros("stop").alias("visit_end"),
                         F.col("n").alias("num_purchases"), from_cents("cents").alias("total_spent"))


CUSTOMER_VISITS_SQL = f"""
WITH f AS (SELECT *, coalesce(epoch_us(TransTime) - epoch_us(lag(TransTime) OVER w) > 1800000000,
                              true) AS starts
           FROM purchases WHERE CustID IS NOT NULL
           WINDOW w AS (PARTITION BY CustID ORDER BY TransTime)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY CustID ORDER BY TransTime) AS visit FROM f)
SELECT CustID, min(TransTime) AS visit_start, max(TransTime) AS visit_end, count(*) AS num_purchases,
       {amount_sql(f"sum({cents_sql('TransTotal')})")} AS total_spent
FROM v GROUP BY CustID, visit
"""


def overspend_dates(small: DataFrame, customers: DataFrame) -> DataFrame:
    """When each customer's running spend first passed their salary, and by how much.

    Running totals are only formed for customers whose payments, refunds left aside, exceed a
    salary at all.
    """
    bought = small.where(F.col("CustID").isNotNull()).select(
        "CustID", F.unix_micros("TransTime").alias("at"), to_cents("TransTotal").alias("cents"))
    most = bought.groupBy("CustID").agg(
        F.sum(F.greatest("cents", F.lit(0))).alias("most"))
    # Each row of a customer counts every purchase once more.
    group = ["CustID", "Salary", "Address"]
    able = (customers.where(F.col("Salary").isNotNull()).groupBy(*group)
            .agg(F.count(F.lit(1)).alias("copies")).join(most, "CustID")
            .where(F.col("copies") * F.col("most") > to_cents("Salary")).drop("most"))
    spenders = balanced_join(bought, able.select("CustID").distinct(), "CustID", "left_semi")
    moments = spenders.groupBy("CustID", "at").agg(F.sum("cents").alias("cents"))
    totals = running_total(moments, "CustID", time_slice(F.col("at")), "at", "cents", "spent")
    passed = (balanced_join(totals, able, "CustID")
              .withColumn("spent", F.col("copies") * F.col("spent"))
              .where(F.col("spent") > to_cents("Salary"))
              .groupBy(*group).agg(F.min(F.struct("at", "spent")).alias("first")))
    return passed.select(*group, F.timestamp_micros("first.at").alias("passed_at"),
                         from_cents("first.spent").alias("spent_by_then"))


OVERSPEND_DATES_SQL = f"""
WITH s AS (SELECT c.CustID, c.Salary, c.Address, p.TransTime, sum({cents_sql('p.TransTotal')}) AS cents
           FROM purchases p JOIN customers c ON p.CustID = c.CustID
           WHERE p.TransTotal <= 100.0 GROUP BY ALL),
r AS (SELECT *, sum(cents) OVER (PARTITION BY CustID, Salary, Address ORDER BY TransTime) AS spent
      FROM s)
SELECT CustID, Salary, Address, min(TransTime) AS passed_at,
       {amount_sql('arg_min(spent, TransTime)')} AS spent_by_then
FROM r WHERE spent > {cents_sql('Salary')} GROUP BY CustID, Salary, Address
"""
