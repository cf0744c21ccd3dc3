"""Outputs that replace earlier ones, merged uploads, SQL over tables and late purchases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatledger import jobs, schemas
from seatledger.plans.spending import LAST_PURCHASES_SQL, small_purchases
from seatledger.sources.csv_files import write_parquet
from seatledger.sources.versions import current_version, record_version, replace_table
from seatledger.streaming import jobs as streams
from tests.support import (assert_same_multiset, data_root, duck_for, duck_rows, scale_dir,
                           spark_rows)


@pytest.mark.parametrize("name", ["small_purchases", "cohort_spend", "distinct_purchases",
                                  "roster_without_tests", "reports_from_tests"])
def test_second_run_replaces_the_first(spark, scratch, name):
    job = getattr(jobs, name)
    job(spark, scale_dir("sf0.01"), out_dir=scratch + "/out")
    again = job(spark, scale_dir("sf0.001"), out_dir=scratch + "/out")
    assert_same_multiset(spark_rows(again), spark_rows(job(spark, scale_dir("sf0.001"))))
    number, folders = current_version(spark, scratch + "/out")
    assert number == 2 and len(folders) == 1
    assert sum(f.startswith("data-") for f in os.listdir(scratch + "/out")) == 2


def test_stopped_and_competing_loads(spark, scratch):
    table = scratch + "/table"
    first, rows = replace_table(spark.range(5), table, write_parquet)
    assert rows == 5
    write_parquet(spark.range(9), table + "/data-unrecorded")
    # A version file that a stopped writer left without its whole content.
    with open(f"{table}/_versions/0000000002", "w") as file:
        file.write('["data-')
    assert current_version(spark, table) == (1, [first])
    assert record_version(spark, table, [first], 1) == 3
    with pytest.raises(RuntimeError, match="another load"):
        record_version(spark, table, [first], 1)


LINES = [("a/Purchases.csv", ["TransID,CustID,TransTotal,TransNumItems,TransDesc",
                              "1,7,9.5,2,known already", "50,7,1.5,1,second", ",7,1.0,1,no id",
                              "60,7,N/A,1,not a number"]),
         ("A/Purchases.csv", ["TransID,CustID,TransTotal,TransNumItems,TransDesc",
                              '50,8,2.5,3,"first, by file name"', "50,8,3.5,3,later line"])]


def test_merge_adds_each_transaction_once(spark, scratch):
    def save(files, folder):
        rows = [(i * 100 + n, name, n, value) for i, (name, values) in enumerate(files)
                for n, value in enumerate(values, 1)]
        spark.createDataFrame(rows, schemas.UPLOAD_LINES).write.parquet(f"{folder}/upload_lines.parquet")
        old = [(1, 2, 3.0, 4, "old", dt.datetime(2026, 3, 3))] * 2
        spark.createDataFrame(old, schemas.PURCHASES).write.parquet(f"{folder}/purchases.parquet")
        return folder

    table = scratch + "/table"
    tables = save(LINES, scratch + "/one")
    merged = sorted((r.TransID, r.CustID, r.TransDesc, r.TransTime is None)
                    for r in jobs.merge_purchase_uploads(spark, tables, table).collect())
    assert merged == [(1, 2, "old", False)] * 2 + [(50, 8, "first, by file name", True)]
    assert current_version(spark, table)[0] == 2
    # The same files, a copy under a later name, and one new transaction.
    again = save([*LINES, ("b/Purchases.csv", LINES[1][1]),
                  ("c/Purchases.csv", [LINES[0][1][0], "70,1,1.0,1,new"])], scratch + "/two")
    assert jobs.merge_purchase_uploads(spark, tables, table).count() == 3
    assert current_version(spark, table)[0] == 2
    assert jobs.merge_purchase_uploads(spark, again, table).count() == 4
    folder = next(f for f in os.listdir(table) if f.startswith("lines-"))
    lines = spark.read.parquet(f"{table}/{folder}").where("outcome != 'kept'")
    assert {(r.source_file, r.line_no, r.raw_line, r.outcome) for r in lines.collect()} == {
        ("a/Purchases.csv", 4, ",7,1.0,1,no id", "missing value"),
        ("a/Purchases.csv", 5, "60,7,N/A,1,not a number", "bad number")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_over_tables(spark, scale):
    tables = os.path.join(data_root(), scale)
    purchases = jobs._t(spark, tables, "purchases")
    uploaded = jobs.ingest_purchase_uploads(spark, tables).where("TransID is not null")
    merged = jobs.merge_purchase_uploads(spark, tables)
    new = uploaded.join(purchases, "TransID", "left_anti").select("TransID").distinct().count()
    assert merged.count() == purchases.count() + new > purchases.count()
    assert merged.where("TransTime is null").count() == new


def test_sql_over_tables(spark, sf001, duck001):
    spark.createDataFrame([(1,)], "mine int").createOrReplaceTempView("purchases")
    assert_same_multiset(spark_rows(jobs.sql_over_tables(spark, sf001)),
                         duck_rows(duck001, LAST_PURCHASES_SQL))
    small = jobs.sql_over_tables(spark, sf001, "SELECT count(*) FROM t1").first()[0]
    assert small == small_purchases(jobs._t(spark, sf001, "purchases")).count()
    assert spark.table("purchases").columns == ["mine"] and not spark.catalog.tableExists("T1")
    spark.catalog.dropTempView("purchases")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_purchases_match_duckdb(spark, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_multiset(spark_rows(streams.stream_late_purchases(spark, tables)),
                         duck_rows(duck_for(tables), streams.LATE_PURCHASES_SQL))


def test_late_purchases_after_a_restart(spark, sf001, scratch):
    """Files that arrive in between are read once, and late and other rows make up each hour."""
    feed = jobs._t(spark, sf001, "purchase_feed")
    parts = feed.randomSplit([0.5, 0.5], seed=1)
    for part in parts:
        part.write.mode("append").parquet(scratch + "/feed")
        stream = spark.readStream.schema(schemas.PURCHASE_FEED).option("maxFilesPerTrigger", 3).parquet(
            scratch + "/feed")
        streams.start_late_purchases(stream, scratch + "/out", scratch + "/ckpt").awaitTermination()
    late = spark.read.parquet(scratch + "/out")
    assert_same_multiset(spark_rows(streams.late_totals(late)),
                         spark_rows(streams.late_totals(streams.late_purchases(feed))))
    assert late.where(F.expr("received_at < hour_start + interval 3 hours")).count() == 0
