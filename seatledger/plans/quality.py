"""Data-quality reports and customer record versions.

Reports return one row per named check with the number of rows failing it, so a
delivery can be checked before the spending jobs run.  Each report is a handful of
aggregations in one or two passes; results are stacked into (check, num_rows)
rows with ``stack`` and combined with ``union``, never with a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.schemas import CUSTOMER_COLUMNS, PURCHASE_COLUMNS


def _stacked(one_row: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of counts (columns named like the checks) into rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return one_row.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, num_rows)")


def _version_counts(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: distinct whole rows (versions) and all rows."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("num_versions"),
                 F.sum("_copies").alias("num_rows")))


def _repeat_checks(df: DataFrame, key: str, columns: list[str], conflict_check: str) -> DataFrame:
    versions = _version_counts(df, key, columns)
    one_row = versions.agg(
        (F.coalesce(F.sum("num_rows"), F.lit(0)) - F.coalesce(F.sum("num_versions"), F.lit(0)))
        .alias("repeated_row"),
        F.count_if(F.col("num_versions") > 1).alias(conflict_check))
    return _stacked(one_row, ["repeated_row", conflict_check])


PURCHASE_CHECKS = ["null_total", "negative_total", "null_customer", "null_items",
                   "zero_items", "null_description"]


def purchase_quality_report(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase rows failing each check; every check reported, zeros included.

    Only customer ids with their row counts are compared with the customers, so no other
    column is shuffled for that and a busy customer is one row.
    """
    counts = purchases.agg(
        F.count_if(F.col("TransTotal").isNull()).alias("null_total"),
        F.count_if(F.col("TransTotal") < 0).alias("negative_total"),
        F.count_if(F.col("CustID").isNull()).alias("null_customer"),
        F.count_if(F.col("TransNumItems").isNull()).alias("null_items"),
        F.count_if(F.col("TransNumItems") == 0).alias("zero_items"),
        F.count_if(F.col("TransDesc").isNull()).alias("null_description"))
    unknown = (purchases.where(F.col("CustID").isNotNull()).groupBy("CustID")
               .agg(F.count(F.lit(1)).alias("_rows"))
               .join(customers, "CustID", "left_anti")
               .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("unknown_customer")))
    return _stacked(counts, PURCHASE_CHECKS).unionByName(
        _stacked(unknown, ["unknown_customer"])).unionByName(
        _repeat_checks(purchases, "TransID", PURCHASE_COLUMNS, "conflicting_transid"))


PURCHASE_QUALITY_REPORT_SQL = """
WITH p AS (SELECT * FROM purchases),
v AS (SELECT TransID, count(*) AS versions, sum(copies) AS rows_ FROM
        (SELECT TransID, CustID, TransTotal, TransNumItems, TransDesc, TransTime, count(*) AS copies
         FROM p GROUP BY ALL) g GROUP BY TransID)
SELECT 'null_total' AS "check", count(*) FILTER (WHERE TransTotal IS NULL) AS num_rows FROM p
UNION ALL SELECT 'negative_total', count(*) FILTER (WHERE TransTotal < 0) FROM p
UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE CustID IS NULL) FROM p
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE CustID IS NOT NULL AND CustID NOT IN
                                                      (SELECT CustID FROM customers
                                                       WHERE CustID IS NOT NULL)) FROM p
UNION ALL SELECT 'null_items', count(*) FILTER (WHERE TransNumItems IS NULL) FROM p
UNION ALL SELECT 'zero_items', count(*) FILTER (WHERE TransNumItems = 0) FROM p
UNION ALL SELECT 'null_description', count(*) FILTER (WHERE TransDesc IS NULL) FROM p
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(rows_) - sum(versions), 0) AS BIGINT) FROM v
UNION ALL SELECT 'conflicting_transid', count(*) FILTER (WHERE versions > 1) FROM v
"""

CUSTOMER_CHECKS = ["null_name", "null_age", "age_out_of_range", "null_address", "null_salary",
                   "nonpositive_salary"]


def customer_quality_report(customers: DataFrame) -> DataFrame:
    """Customer rows failing each check, including repeated and conflicting records."""
    counts = customers.agg(
        F.count_if(F.col("Name").isNull()).alias("null_name"),
        F.count_if(F.col("Age").isNull()).alias("null_age"),
        F.count_if(F.col("Age").isNotNull() & ~F.col("Age").between(18, 100))
        .alias("age_out_of_range"),
        F.count_if(F.col("Address").isNull()).alias("null_address"),
        F.count_if(F.col("Salary").isNull()).alias("null_salary"),
        F.count_if(F.col("Salary") <= 0).alias("nonpositive_salary"))
    return _stacked(counts, CUSTOMER_CHECKS).unionByName(
        _repeat_checks(customers, "CustID", CUSTOMER_COLUMNS, "conflicting_custid"))


CUSTOMER_QUALITY_REPORT_SQL = """
WITH c AS (SELECT * FROM customers),
v AS (SELECT CustID, count(*) AS versions, sum(copies) AS rows_ FROM
        (SELECT CustID, Name, Age, Address, Salary, count(*) AS copies FROM c GROUP BY ALL) g
      GROUP BY CustID)
SELECT 'null_name' AS "check", count(*) FILTER (WHERE Name IS NULL) AS num_rows FROM c
UNION ALL SELECT 'null_age', count(*) FILTER (WHERE Age IS NULL) FROM c
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE Age IS NOT NULL
                                                      AND NOT Age BETWEEN 18 AND 100) FROM c
UNION ALL SELECT 'null_address', count(*) FILTER (WHERE Address IS NULL) FROM c
UNION ALL SELECT 'null_salary', count(*) FILTER (WHERE Salary IS NULL) FROM c
UNION ALL SELECT 'nonpositive_salary', count(*) FILTER (WHERE Salary <= 0) FROM c
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(rows_) - sum(versions), 0) AS BIGINT) FROM v
UNION ALL SELECT 'conflicting_custid', count(*) FILTER (WHERE versions > 1) FROM v
"""


def customer_versions(customers: DataFrame) -> DataFrame:
    """CustIDs carried by two or more distinct whole rows, with version and row counts."""
    return (_version_counts(customers, "CustID", CUSTOMER_COLUMNS)
            .where(F.col("num_versions") >= 2)
            .select("CustID", "num_versions", "num_rows"))


CUSTOMER_VERSIONS_SQL = """
SELECT CustID, count(*) AS num_versions, CAST(sum(copies) AS BIGINT) AS num_rows FROM
  (SELECT CustID, Name, Age, Address, Salary, count(*) AS copies FROM customers GROUP BY ALL) g
GROUP BY CustID HAVING count(*) >= 2
"""


def customer_latest_version(customers: DataFrame) -> DataFrame:
    """One record per CustID, merging exact repeats and choosing among changed rows.

    Nothing in a customer row says which version is newer, so the choice is a
    fixed, documented rule applied with one aggregation: prefer the version
    delivered most often, then the one with the fewest missing fields, then the
    higher salary, then the greater name and address.  The result also says how
    many versions and rows were merged.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in CUSTOMER_COLUMNS[1:])
    versions = customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    preference = F.struct(F.col("_copies"), filled.alias("_filled"), F.col("Salary"),
                          F.col("Name"), F.col("Address"), F.col("Age"))
    chosen = (versions.groupBy("CustID")
              .agg(F.max_by(F.struct(*CUSTOMER_COLUMNS[1:]), preference).alias("_row"),
                   F.count(F.lit(1)).alias("num_versions"),
                   F.sum("_copies").alias("num_rows")))
    return chosen.select("CustID", "_row.*", "num_versions", "num_rows")


def upsert_customers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of customer rows into a current table: an update replaces the
    current row with its CustID, new CustIDs are added, others stay.  Equivalent to
    MERGE ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT, as an anti join plus union."""
    latest_updates = customer_latest_version(updates).select(*CUSTOMER_COLUMNS)
    kept = current.select(*CUSTOMER_COLUMNS).join(latest_updates.select("CustID"), "CustID",
                                                  "left_anti")
    return kept.unionByName(latest_updates)
