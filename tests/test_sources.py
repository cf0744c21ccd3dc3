"""Generators, text-file reading, SQL over views and column functions."""

import os

import pytest
from pyspark.sql import functions as F

from seatledger.functions.hashing import hash_fold, key_hash_prefix
from seatledger.functions.seeded import ASCII_LETTERS
from seatledger.functions.text import padded_label, split_fields, strip_ws
from seatledger.functions.timeparts import seconds_between, utc_date, utc_hour_start
from seatledger.plans import exposure
from seatledger.sources.synthetic import (generate_attendees, generate_customers,
                                          generate_purchases)
from seatledger.sources.tables import read_table, sql_over_tables
from seatledger.sources.text_files import read_delimited_text
from tests.support import assert_same_multiset, spark_rows


def test_generators_do_not_depend_on_partitioning(spark):
    for make in (lambda p: generate_attendees(spark, 500, partitions=p),
                 lambda p: generate_customers(spark, 300, partitions=p),
                 lambda p: generate_purchases(spark, 400, customers=50, partitions=p)):
        assert_same_multiset(spark_rows(make(1)), spark_rows(make(7)), digits=12)


def test_attendee_generator_shape(spark):
    people = generate_attendees(spark, 20_000, tables=100, sick_fraction=0.05)
    stats = people.agg(F.count_if(F.col("pi_test") == "sick").alias("sick"),
                       F.countDistinct("pi_table").alias("tables"),
                       F.min("pi_table").alias("lo"), F.max("pi_table").alias("hi")).first()
    assert 800 < stats.sick < 1200
    assert stats.tables == 100 and (stats.lo, stats.hi) == ("Table_0001", "Table_0100")
    first = people.where("pi_id = '7'").first()
    assert first.pi_name == "Person_0000007"
    seating, reports = exposure.roster_without_tests(people), exposure.reports_from_tests(people)
    assert seating.count() == 20_000 and reports.count() == stats.sick


def test_customer_and_purchase_generators_stay_in_range(spark):
    customers = generate_customers(spark, 2_000)
    c = customers.agg(F.min("Age"), F.max("Age"), F.min("Salary"), F.max("Salary"),
                      F.min(F.length("Name")), F.max(F.length("Name")),
                      F.min(F.length("Address")), F.max(F.length("Address"))).first()
    assert 18 <= c[0] and c[1] <= 100 and 1000 <= c[2] and c[3] <= 10000
    assert 10 <= c[4] and c[5] <= 20 and c[6] == c[7] == 30
    letters = set(ASCII_LETTERS)
    assert all(set(r.Name) <= letters for r in customers.limit(50).collect())
    purchases = generate_purchases(spark, 5_000, customers=2_000)
    p = purchases.agg(F.min("CustID"), F.max("CustID"), F.min("TransTotal"),
                      F.max("TransTotal"), F.min("TransNumItems"), F.max("TransNumItems"),
                      F.min(F.length("TransDesc")), F.max(F.length("TransDesc"))).first()
    assert 1 <= p[0] and p[1] <= 2_000 and 10 <= p[2] and p[3] <= 2000
    assert (p[4], p[5]) == (1, 15) and 20 <= p[6] and p[7] <= 50


def test_read_delimited_text(spark, scratch):
    # Invented roster file for the test: a repeated header, a blank line, a short
    # line, spaces and a tab around fields, and an id with leading zeros.
    path = os.path.join(scratch, "MetaEvent.csv")
    with open(path, "w") as f:
        f.write("pi_id,pi_name,pi_table,pi_test\n007, Ann ,T1,sick\t\n\n"
                "pi_id,pi_name,pi_table,pi_test\n8,Bo,T2\n9,Cy,T2,not-sick,extra\n")
    result = read_delimited_text(spark, path, ["pi_id", "pi_name", "pi_table", "pi_test"])
    rows = sorted(tuple(r)[2:] for r in result.rows.collect())
    assert rows == [("007", "Ann", "T1", "sick"), ("9", "Cy", "T2", "not-sick")]
    assert result.quarantine.count() == 1
    assert result.store(os.path.join(scratch, "roster"))[1] == {
        "lines_read": 6, "lines_dropped": 3, "lines_quarantined": 1, "lines_kept": 2}


def test_each_file_brings_its_own_header(spark, scratch):
    # Invented files whose header lines differ from the column names asked for.
    for name, header in (("a", "id,name"), ("b", "number,who")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(f"{header}\n1,Ann\n{header}\n2,Bo\n")
    result = read_delimited_text(spark, scratch, ["pi_id", "pi_name"])
    assert sorted(tuple(r)[2:] for r in result.rows.collect()) == [
        ("1", "Ann"), ("1", "Ann"), ("2", "Bo"), ("2", "Bo")]


def test_sql_over_tables_leaves_the_session_alone(spark, sf001):
    spark.range(3).createOrReplaceTempView("purchases")
    got = sql_over_tables(spark, sf001, "SELECT count(TransID) AS n FROM purchases").first()
    assert got.n == read_table(spark, sf001, "purchases").count()
    assert spark.table("purchases").count() == 3
    spark.catalog.dropTempView("purchases")
    assert not spark.catalog.tableExists("customers")


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("  a,b,,c \t", 12345678, "2026-03-02 23:59:59.999999", "2026-03-04 00:00:00.5")],
        "s string, n long, t1 string, t2 string").select(
        "s", "n", F.to_timestamp("t1").alias("t1"), F.to_timestamp("t2").alias("t2"))
    row = df.select(
        strip_ws("s").alias("trimmed"), split_fields(strip_ws("s")).alias("fields"),
        padded_label("Person_", "n", 7).alias("long_label"),
        padded_label("Table_", F.lit(7), 4).alias("short_label"),
        utc_date("t1").alias("day"), utc_hour_start("t1").alias("hour"),
        seconds_between("t1", "t2").alias("lag"),
        key_hash_prefix(F.lit(10000000001)).alias("h"),
        hash_fold(F.lit(10000000001), 5).alias("fold")).first()
    assert row.trimmed == "a,b,,c" and row.fields == ["a", "b", "", "c"]
    assert row.long_label == "Person_12345678" and row.short_label == "Table_0007"
    assert str(row.day) == "2026-03-02" and row.hour.hour == 23
    assert row.lag == 86400
    import hashlib
    digest = hashlib.md5(b"42:10000000001").hexdigest()[:8]
    assert row.h == digest and row.fold == int(digest, 16) % 5


@pytest.mark.parametrize("value", [None, "", "   "])
def test_strip_keeps_null_and_empties(spark, value):
    df = spark.createDataFrame([(value,)], "s string")
    got = df.select(strip_ws("s").alias("t")).first().t
    assert got == (None if value is None else "")


def test_keyed_split_is_disjoint_complete_and_stable(spark):
    from seatledger.operators.splits import train_test_split
    df = spark.range(10_000).withColumnRenamed("id", "TransID")
    train, test = train_test_split(df, (0.8, 0.2), key="TransID")
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 10_000 and train.join(test, "TransID").count() == 0
    assert 7_700 < n_train < 8_300
    from seatledger.functions.hashing import split_side
    same = df.where(split_side("TransID") == "train")
    assert sorted(r.TransID for r in same.collect()) == sorted(r.TransID for r in train.collect())
    parts = train_test_split(df.repartition(7), (1, 1, 2), key="TransID")
    assert sum(p.count() for p in parts) == 10_000


def test_read_csv_infers_types_without_schema(spark, scratch):
    import os
    path = os.path.join(scratch, "c.csv")
    with open(path, "w") as f:
        f.write("CustID,Salary,Name\n1,10.5,a\n2,20.25,b\n")
    from seatledger.sources.csv_files import read_csv
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
