"""Customer and purchase analytics.

Money is summed and compared in whole cents (``seatledger.functions.money``), so
totals are exact and independent of row order.

Scale notes: purchases are the big table and one account (the walk-in register)
can hold a large share of them.  Jobs that join purchases to customers first
reduce purchases to one row per customer with a partial aggregation, then join
that to every customers row.  This is exact (each customers row receives the
customer's full purchase totals, just as each purchase would join each customers
row), removes the hot key from the join, and shrinks the join input from the
number of purchases to the number of customers.  Jobs that need each purchase
amount after the join (quantiles) keep the row-level join and rely on adaptive
execution to split the hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.money import from_cents, sum_cents, to_cents
from seatledger.functions.timeparts import utc_date, utc_hour_start, utc_month
from seatledger.operators.order_stats import exact_rank_value
from seatledger.operators.skew import balanced_join
from seatledger.plans.sqltext import amount_sql, cents_sql, utc_date_sql
from seatledger.schemas import PURCHASE_COLUMNS

SMALL_PURCHASE_LIMIT = 100.0
# Relative rank error of the approximate median is 1 / accuracy.
MEDIAN_ACCURACY = 50_000
QUANTILE_ACCURACY = 10_000


def age_band(age: str | Column = "Age") -> Column:
    """Ten-year band: floor(Age / 10) * 10, null for a null age."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.floor(a / F.lit(10)) * F.lit(10)).cast("int")


def per_customer_spend(purchases: DataFrame) -> DataFrame:
    """One row per non-null CustID: purchase rows, items and spend in cents."""
    return (purchases.where(F.col("CustID").isNotNull())
            .groupBy("CustID")
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.sum("TransNumItems").alias("total_items"),
                 sum_cents("TransTotal").alias("spent_cents")))


# --- small purchases and their follow-on reports -----------------------------------

def small_purchases(purchases: DataFrame, max_total: float = SMALL_PURCHASE_LIMIT) -> DataFrame:
    """Purchases with a non-null total of at most ``max_total``; refunds kept, text untouched."""
    return (purchases.where(F.col("TransTotal").isNotNull()
                            & (F.col("TransTotal") <= F.lit(float(max_total))))
            .select(*PURCHASE_COLUMNS))


SMALL_PURCHASES_SQL = """
SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime
FROM purchases WHERE TransTotal IS NOT NULL AND TransTotal <= 100.0
"""

_SMALL = "(SELECT * FROM purchases WHERE TransTotal IS NOT NULL AND TransTotal <= 100.0)"


def basket_size_stats(small: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per basket size: approximate lower median, min, max and count, ascending by size."""
    return (small.groupBy("TransNumItems")
            .agg(F.percentile_approx("TransTotal", 0.5, accuracy).alias("median_amount"),
                 F.min("TransTotal").alias("min_amount"),
                 F.max("TransTotal").alias("max_amount"),
                 F.count(F.lit(1)).alias("num_purchases"))
            .orderBy(F.col("TransNumItems").asc_nulls_first()))


BASKET_SIZE_STATS_SQL = f"""
SELECT TransNumItems, quantile_disc(TransTotal, 0.5) AS median_amount,
       min(TransTotal) AS min_amount, max(TransTotal) AS max_amount, count(*) AS num_purchases
FROM {_SMALL} t GROUP BY TransNumItems ORDER BY TransNumItems NULLS FIRST
"""


def cohort_spend(small: DataFrame, customers: DataFrame, min_age: int = 18,
                 max_age: int = 21) -> DataFrame:
    """Items and spend per (CustID, Age) for customers aged ``min_age``..``max_age``."""
    cohort = customers.where(F.col("Age").between(min_age, max_age)).select("CustID", "Age")
    return (per_customer_spend(small).join(cohort, "CustID")
            .groupBy("CustID", "Age")
            .agg(F.sum("total_items").alias("total_items"),
                 F.sum("spent_cents").alias("cents"))
            .select("CustID", "Age", "total_items", from_cents("cents").alias("total_spent")))


COHORT_SPEND_SQL = f"""
SELECT c.CustID, c.Age, CAST(sum(t.TransNumItems) AS BIGINT) AS total_items,
       {amount_sql(f"sum({cents_sql('t.TransTotal')})")} AS total_spent
FROM {_SMALL} t JOIN customers c ON t.CustID = c.CustID
WHERE c.Age BETWEEN 18 AND 21 GROUP BY c.CustID, c.Age
"""


def spend_over_salary(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose spend is strictly above their salary, highest spenders first.

    Groups by (CustID, Salary, Address) of every matching customers row; amounts
    are compared and subtracted in cents.
    """
    return over_salary(per_customer_spend(purchases.where(F.col("TransTotal").isNotNull())),
                       customers)


def over_salary(spent: DataFrame, customers: DataFrame) -> DataFrame:
    """Overspenders from per-customer spend (CustID, spent_cents) and every customers row."""
    salary_cents = to_cents("Salary")
    grouped = (spent.join(customers.select("CustID", "Salary", "Address"), "CustID")
               .groupBy("CustID", "Salary", "Address")
               .agg(F.sum("spent_cents").alias("cents")))
    return (grouped.where(F.col("Salary").isNotNull() & (F.col("cents") > salary_cents))
            .select("CustID", "Salary", "Address",
                    from_cents("cents").alias("total_expenses"),
                    from_cents(F.col("cents") - salary_cents).alias("shortfall"))
            .orderBy(F.col("total_expenses").desc(), "CustID", "Salary", "Address"))


def overspenders(small: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose small-purchase spend exceeds their salary."""
    return spend_over_salary(small, customers)


def _over_salary_sql(source: str) -> str:
    return f"""
SELECT c.CustID, c.Salary, c.Address,
       {amount_sql(f"sum({cents_sql('t.TransTotal')})")} AS total_expenses,
       {amount_sql(f"sum({cents_sql('t.TransTotal')}) - {cents_sql('c.Salary')}")} AS shortfall
FROM {source} t JOIN customers c ON t.CustID = c.CustID
GROUP BY c.CustID, c.Salary, c.Address
HAVING c.Salary IS NOT NULL AND sum({cents_sql('t.TransTotal')}) > {cents_sql('c.Salary')}
ORDER BY total_expenses DESC, c.CustID, c.Salary, c.Address
"""


OVERSPENDERS_SQL = _over_salary_sql(_SMALL)


def top_overspenders(small: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` overspenders in overspender order (a top-k, not a full sort)."""
    return overspenders(small, customers).limit(k)


TOP_OVERSPENDERS_SQL = OVERSPENDERS_SQL.strip() + "\nLIMIT 20"


def overspenders_all_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose spend over all purchases exceeds their salary."""
    return spend_over_salary(purchases, customers)


OVERSPENDERS_ALL_PURCHASES_SQL = _over_salary_sql(
    "(SELECT * FROM purchases WHERE TransTotal IS NOT NULL)")


# --- spend totals over all purchases ------------------------------------------------

def customer_spend_totals(purchases: DataFrame) -> DataFrame:
    """Purchase rows, items and exact spend per non-null CustID."""
    return per_customer_spend(purchases).select(
        "CustID", "num_purchases", "total_items", from_cents("spent_cents").alias("total_spent"))


CUSTOMER_SPEND_TOTALS_SQL = f"""
SELECT CustID, count(*) AS num_purchases, CAST(sum(TransNumItems) AS BIGINT) AS total_items,
       {amount_sql(f"sum({cents_sql('TransTotal')})")} AS total_spent
FROM purchases WHERE CustID IS NOT NULL GROUP BY CustID
"""


def monthly_customer_spend(purchases: DataFrame) -> DataFrame:
    """Purchase rows, items and exact spend per customer and UTC calendar month."""
    return (purchases.where(F.col("CustID").isNotNull())
            .groupBy("CustID", utc_month("TransTime").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.sum("TransNumItems").alias("total_items"),
                 sum_cents("TransTotal").alias("cents"))
            .select("CustID", "month", "num_purchases", "total_items",
                    from_cents("cents").alias("total_spent")))


MONTHLY_CUSTOMER_SPEND_SQL = f"""
SELECT CustID, CAST(date_trunc('month', {utc_date_sql('TransTime')}) AS DATE) AS month,
       count(*) AS num_purchases, CAST(sum(TransNumItems) AS BIGINT) AS total_items,
       {amount_sql(f"sum({cents_sql('TransTotal')})")} AS total_spent
FROM purchases WHERE CustID IS NOT NULL GROUP BY 1, 2
"""


def daily_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Per UTC date: purchase rows, distinct buyers and exact spend."""
    return (purchases.groupBy(utc_date("TransTime").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.countDistinct("CustID").alias("num_customers"),
                 sum_cents("TransTotal").alias("cents"))
            .select("purchase_date", "num_purchases", "num_customers",
                    from_cents("cents").alias("total_spent")))


DAILY_PURCHASE_TOTALS_SQL = f"""
SELECT {utc_date_sql('TransTime')} AS purchase_date, count(*) AS num_purchases,
       count(DISTINCT CustID) AS num_customers,
       {amount_sql(f"sum({cents_sql('TransTotal')})")} AS total_spent
FROM purchases GROUP BY 1
"""


def approx_daily_distinct_customers(purchases: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC date: exact purchase rows and a HyperLogLog++ estimate of distinct buyers."""
    return (purchases.groupBy(utc_date("TransTime").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.approx_count_distinct("CustID", rsd).alias("approx_customers")))


def spend_by_age_band(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ten-year age band of the buyer: distinct buyers, joined purchases, exact spend."""
    joined = per_customer_spend(purchases).join(customers.select("CustID", "Age"), "CustID")
    per_band_customer = (joined.groupBy(age_band().alias("age_band"), "CustID")
                         .agg(F.sum("num_purchases").alias("n"),
                              F.sum("spent_cents").alias("cents")))
    return (per_band_customer.groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.sum("n").alias("num_purchases"),
                 F.sum("cents").alias("cents"))
            .select("age_band", "num_customers", "num_purchases",
                    from_cents("cents").alias("total_spent")))


SPEND_BY_AGE_BAND_SQL = f"""
SELECT CAST(floor(c.Age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT c.CustID) AS num_customers,
       count(*) AS num_purchases, {amount_sql(f"sum({cents_sql('p.TransTotal')})")} AS total_spent
FROM purchases p JOIN customers c ON p.CustID = c.CustID GROUP BY 1
"""


#: When each customer last bought something, null if never.
LAST_PURCHASES_SQL = """
SELECT c.CustID, p.last_purchase FROM (SELECT DISTINCT CustID FROM customers) c
LEFT JOIN (SELECT CustID, max(TransTime) AS last_purchase FROM purchases GROUP BY CustID) p
ON p.CustID = c.CustID
"""


def top_customers_by_spend(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest exact spend, ranked 1..k (ties by CustID)."""
    spent = (purchases.where(F.col("CustID").isNotNull() & F.col("TransTotal").isNotNull())
             .groupBy("CustID").agg(sum_cents("TransTotal").alias("cents")))
    top = spent.orderBy(F.col("cents").desc(), F.col("CustID").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("cents").desc(), F.col("CustID").asc())).cast("int"))
    return ranked.select("rank", "CustID", from_cents("cents").alias("total_spent"))


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s DESC, CustID) AS INTEGER) AS rank, CustID,
       {amount_sql('s')} AS total_spent
FROM (SELECT CustID, sum({cents_sql('TransTotal')}) AS s FROM purchases
      WHERE CustID IS NOT NULL AND TransTotal IS NOT NULL GROUP BY CustID) x
ORDER BY rank LIMIT 20
"""


def customer_purchase_share(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all purchase rows with a CustID."""
    with_customer = purchases.where(F.col("CustID").isNotNull())
    total = with_customer.agg(F.count(F.lit(1))).scalar()
    inverse = round(1 / min_share)
    return (with_customer.groupBy("CustID").agg(F.count(F.lit(1)).alias("num_purchases"))
            .where(F.col("num_purchases") * F.lit(inverse) >= total)
            .select("CustID", "num_purchases",
                    (F.col("num_purchases") / total).alias("share")))


CUSTOMER_PURCHASE_SHARE_SQL = """
WITH t AS (SELECT count(*) AS n FROM purchases WHERE CustID IS NOT NULL)
SELECT CustID, count(*) AS num_purchases, count(*) / max(t.n) AS share
FROM purchases, t WHERE CustID IS NOT NULL GROUP BY CustID HAVING 100 * count(*) >= max(t.n)
"""


def basket_size_exact_median(purchases: DataFrame) -> DataFrame:
    """Per basket size over all purchases: exact lower median, min, max and count."""
    rated = purchases.where(F.col("TransTotal").isNotNull())
    medians = exact_rank_value(rated, ["TransNumItems"], "TransTotal",
                               rank=F.expr("(n + 1) div 2"))
    bounds = (rated.groupBy("TransNumItems")
              .agg(F.min("TransTotal").alias("min_amount"),
                   F.max("TransTotal").alias("max_amount"),
                   F.count(F.lit(1)).alias("num_purchases")))
    m, b = medians.alias("m"), bounds.alias("b")
    return (b.join(m, b["TransNumItems"].eqNullSafe(m["TransNumItems"]))
            .select(F.col("b.TransNumItems").alias("TransNumItems"),
                    F.col("m.value").alias("median_amount"),
                    "b.min_amount", "b.max_amount", "b.num_purchases")
            .orderBy(F.col("TransNumItems").asc_nulls_first()))


BASKET_SIZE_EXACT_MEDIAN_SQL = """
SELECT TransNumItems, quantile_disc(TransTotal, 0.5) AS median_amount,
       min(TransTotal) AS min_amount, max(TransTotal) AS max_amount, count(*) AS num_purchases
FROM purchases WHERE TransTotal IS NOT NULL GROUP BY TransNumItems
ORDER BY TransNumItems NULLS FIRST
"""


def approx_spend_quartiles_by_age_band(purchases: DataFrame, customers: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per age band of the buyer: row count and approximate purchase-amount quartiles."""
    joined = balanced_join(
        purchases.where(F.col("TransTotal").isNotNull()).select("CustID", "TransTotal"),
        customers.select("CustID", age_band().alias("age_band")), "CustID")
    q = F.percentile_approx("TransTotal", [0.25, 0.5, 0.75], accuracy)
    return (joined.groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("age_band", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def approx_customer_spend_quantiles(purchases: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Customer count and approximate 50th, 90th and 99th percentiles of customer spend."""
    spent = (purchases.where(F.col("CustID").isNotNull() & F.col("TransTotal").isNotNull())
             .groupBy("CustID").agg(from_cents(sum_cents("TransTotal")).alias("spend")))
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return (spent.agg(F.count(F.lit(1)).alias("n_customers"), q.alias("q"))
            .select("n_customers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --- row-level views ---------------------------------------------------------------

def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One copy of each distinct whole purchase row."""
    return purchases.select(*PURCHASE_COLUMNS).distinct()


DISTINCT_PURCHASES_SQL = """
SELECT DISTINCT TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime FROM purchases
"""


def orphan_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase rows whose CustID is null or names no customer."""
    known = customers.select("CustID").distinct()
    return (balanced_join(purchases.select(*PURCHASE_COLUMNS), known, "CustID", "left_anti")
            .select(*PURCHASE_COLUMNS))


ORPHAN_PURCHASES_SQL = """
SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime FROM purchases p
WHERE CustID IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.CustID = p.CustID)
"""


def hourly_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Purchase rows and exact spend per UTC hour of purchase time, late rows included."""
    return (purchases.groupBy(utc_hour_start("TransTime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("num_purchases"), sum_cents("TransTotal").alias("cents"))
            .select("hour_start", "num_purchases", from_cents("cents").alias("total_spent")))


HOURLY_PURCHASE_TOTALS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(TransTime) / 3600000000) * 3600000000 AS BIGINT))
         AS hour_start,
       count(*) AS num_purchases, {amount_sql(f"sum({cents_sql('TransTotal')})")} AS total_spent
FROM purchases GROUP BY 1
"""
