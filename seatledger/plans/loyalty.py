"""Whether customers come back: retention, active customers and expected spending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.money import to_cents
from seatledger.functions.timeparts import utc_date
from seatledger.plans.sqltext import utc_date_sql

#: Months that one 64-bit map holds.
MAP_MONTHS = 60
#: Sketches of 2**14 cells estimate within 2.5% in 99 of 100 cases.
SKETCH_BITS = 14


def _month_number(ts: str) -> Column:
    date = utc_date(ts)
    return F.year(date) * 12 + F.month(date) - 1


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase: how many customers bought again in each later month.

    Each customer's months with a purchase are the bits of a few numbers, so purchases are
    reduced to one small row for each customer before anything is counted.
    """
    bought = purchases.where(F.col("CustID").isNotNull()).select(
        "CustID", _month_number("TransTime").alias("month"))
    span = bought.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = (span["first"] or 0, span["last"] or 0)
    starts = range(first, last + 1, MAP_MONTHS)

    def bit(start: int) -> Column:
        inside = F.col("month").between(start, start + MAP_MONTHS - 1)
        return F.when(inside, F.expr(f"shiftleft(1L, month - {start})")).otherwise(F.lit(0))

    maps = [f"months_{start}" for start in starts]
    customers = bought.groupBy("CustID").agg(
        F.min("month").alias("cohort"), *[F.bit_or(bit(s)).alias(m) for s, m in zip(starts, maps)])
    alike = customers.groupBy("cohort", *maps).agg(F.count(F.lit(1)).alias("n"))
    was_active = F.lit(False)
    for start, name in zip(starts, maps):
        was_active = was_active | (F.col("month").between(start, start + MAP_MONTHS - 1) & (
            F.expr(f"shiftright({name}, month - {start}) & 1") == 1))
    return (alike.withColumn("month", F.explode(F.sequence("cohort", F.lit(last))))
            .groupBy("cohort", "month")
            .agg(F.sum("n").alias("num_customers"),
                 F.sum(F.when(was_active, F.col("n")).otherwise(0)).alias("num_active"))
            .select(_month_start(F.col("cohort")).alias("cohort_month"),
                    (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
                    "num_customers", "num_active",
                    (F.col("num_active") / F.col("num_customers")).alias("retention")))


CUSTOMER_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT CustID, date_trunc('month', {utc_date_sql('TransTime')})::DATE AS month
           FROM purchases WHERE CustID IS NOT NULL),
c AS (SELECT CustID, min(month) AS cohort FROM p GROUP BY CustID),
n AS (SELECT cohort, count(*) AS num_customers FROM c GROUP BY cohort),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM p),
a AS (SELECT cohort, month, count(*) AS num_active FROM p JOIN c USING (CustID) GROUP BY ALL)
SELECT n.cohort AS cohort_month, datediff('month', n.cohort, m.month)::INT AS months_later,
       num_customers, coalesce(num_active, 0) AS num_active,
       coalesce(num_active, 0) / num_customers AS retention
FROM n JOIN m ON m.month >= n.cohort LEFT JOIN a ON a.cohort = n.cohort AND a.month = m.month
"""


def daily_customers(purchases: DataFrame) -> DataFrame:
    """``purchase_date, customers``: a mergeable sketch of each UTC date's buyers."""
    return purchases.groupBy(utc_date("TransTime").alias("purchase_date")).agg(
        F.hll_sketch_agg("CustID", SKETCH_BITS).alias("customers"))


def active_customers(daily: DataFrame, first: str, last: str) -> DataFrame:
    """One number, ``num_customers``: about how many bought from ``first`` to ``last``."""
    return daily.where(F.col("purchase_date").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0))
        .alias("num_customers"))


def rolling_active_customers(daily: DataFrame, ranges: tuple[int, ...] = (7, 30)) -> DataFrame:
    """About how many customers bought in the days up to each date, from daily sketches."""
    dates = daily.select("purchase_date")
    longest = max(ranges)
    later = daily.select(
        F.col("purchase_date").alias("bought_on"), "customers",
        F.explode(F.sequence("purchase_date", F.date_add("purchase_date", longest - 1)))
        .alias("purchase_date"))
    age = F.datediff("purchase_date", "bought_on")
    return later.join(dates, "purchase_date").groupBy("purchase_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("customers"))))
        .alias(f"active_{days}_days") for days in ranges])


#: Half-lives (in days) among which the forecast chooses.
HALF_LIVES = (7, 15, 30, 60, 120, 1000)


def _recent_spend(days: DataFrame, start: Column, end: Column, horizon: int) -> DataFrame:
    """``CustID, life, rate``: recent daily spend as if for ``horizon`` days, for each half-life.

    A purchase weighs half as much as one that is a half-life newer. Weights are divided by
    those of all days from ``start`` up to ``end``, so rates before different ends compare.
    """
    age, length = F.datediff(end, "day"), F.datediff(end, start)
    sums = days.where(F.col("day") < end).groupBy("CustID").agg(*[
        F.sum(F.col("amount") * F.pow(F.lit(0.5), age / life)).alias(f"_{life}")
        for life in HALF_LIVES])
    rates = [F.struct(F.lit(life).alias("life"), (
        F.col(f"_{life}") * horizon * (2 ** (1 / life) - 1) / (1 - F.pow(F.lit(0.5), length / life)))
        .alias("rate")) for life in HALF_LIVES]
    return sums.select("CustID", F.inline(F.array(*rates)))


def _band(rate: Column) -> Column:
    """Customers of similar spending: two bands to every doubling, one for all below 1."""
    return F.when(rate < 1, -1).otherwise(F.floor(2 * F.log2(rate))).cast("int")


def next_month_spend_forecast(purchases: DataFrame, customers: DataFrame,
                              horizon: int = 30) -> DataFrame:
    """``CustID, expected_spend``: what each customer will spend in the next ``horizon`` days.

    How much recent spending says is learned from the last ``horizon`` days, which are held back
    at first. Customers who had spent at a similar rate before are compared with what they spent
    then, and this ratio is applied to the rates up to the last purchase. Of several half-lives
    for the weight of old purchases, the one with the smallest errors is used.

    Everyone who is a customer or has bought something has a row. Amounts are never negative,
    and null if there are no purchases at all.
    """
    days = purchases.where(F.col("CustID").isNotNull() & F.col("TransTotal").isNotNull()).groupBy(
        "CustID", utc_date("TransTime").alias("day")).agg(
        (F.sum(to_cents("TransTotal")) / 100).alias("amount"))
    everyone = customers.select("CustID").unionByName(days.select("CustID")).distinct()
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["last"] is None:
        return everyone.withColumn("expected_spend", F.lit(None).cast("double"))
    start, end = F.lit(span["first"]), F.date_add(F.lit(span["last"]), 1)
    cut = F.date_sub(end, horizon)
    lives = everyone.select("CustID", F.explode(F.array(*map(F.lit, HALF_LIVES))).alias("life"))
    held_back = days.where(F.col("day") >= cut).groupBy("CustID").agg(F.sum("amount").alias("spent"))
    examples = lives.join(_recent_spend(days, start, cut, horizon), ["CustID", "life"], "left").join(
        held_back, "CustID", "left").fillna(0.0, ["rate", "spent"])
    bands = examples.groupBy("life", _band(F.col("rate")).alias("band")).agg(
        F.avg("spent").alias("spent"), F.sum(F.col("spent") * F.col("spent")).alias("ss"),
        F.sum(F.col("spent") * F.col("rate")).alias("sr"), F.avg("rate").alias("rate"),
        F.sum(F.col("rate") * F.col("rate")).alias("rr"), F.count("*").alias("n")).collect()
    ratios, errors = {}, dict.fromkeys(HALF_LIVES, 0.0)
    for b in bands:
        ratio = b.spent / b.rate if b.band >= 0 else 0.0
        ratios[b.life, b.band] = ratio
        error = b.ss - 2 * ratio * b.sr + ratio**2 * b.rr if b.band >= 0 else b.ss - b.n * b.spent**2
        # Large spenders vary more, and should not decide alone.
        errors[b.life] += error / max(b.spent, 1.0)
    best = min(errors, key=errors.get)
    usual = next((b.spent for b in bands if (b.life, b.band) == (best, -1)), 0.0)
    known = [(band, ratio) for (life, band), ratio in ratios.items() if life == best]
    # There are two bands to every doubling, so this is a small table.
    table = F.broadcast(days.sparkSession.createDataFrame(known, "band int, ratio double"))
    now = everyone.join(_recent_spend(days, start, end, horizon).where(F.col("life") == best),
                        "CustID", "left").fillna(0.0, ["rate"]).withColumn("band", _band(F.col("rate")))
    expected = F.when(F.col("band") < 0, F.lit(usual)).otherwise(
        F.col("rate") * F.coalesce("ratio", F.lit(1.0)))
    return now.join(table, "band", "left").select(
        "CustID", F.round(F.greatest(expected, F.lit(0.0)), 2).alias("expected_spend"))
