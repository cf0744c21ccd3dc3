"""Balanced joins give plain-join results and spread a hot key over many tasks."""

import pytest
from pyspark.sql import functions as F

from seatledger.operators.skew import balanced_join
from tests.support import assert_same_multiset, spark_rows


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented rows for the test: table 'hall' holds a third of 60,000 seats, and the
    # right side has repeated keys, a key with no left rows and a null key.
    left = spark.range(60_000).select(
        F.col("id").cast("string").alias("pi_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hall"))
         .otherwise(F.concat(F.lit("t"), (F.col("id") % 977).cast("string"))).alias("pi_table"))
    left = left.union(spark.createDataFrame([("x", None)], "pi_id string, pi_table string"))
    right = spark.createDataFrame(
        [("hall", 1), ("hall", 2), ("t5", 3), ("t7", 4), ("nowhere", 5), (None, 6)],
        "pi_table string, v int")
    return left, right


@pytest.fixture
def small_partitions(spark):
    """Let adaptive execution treat the small test tables as it would large ones."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_equals_plain(skewed, how, small_partitions):
    left, right = skewed
    assert_same_multiset(spark_rows(balanced_join(left, right, "pi_table", how)),
                         spark_rows(left.join(right, "pi_table", how)))


def test_equal_reports_of_one_person_are_spread(spark, small_partitions):
    from seatledger.plans import exposure
    # Invented rows: one person reported 40,000 times with nothing to tell the rows apart.
    reports = spark.range(0, 44_000, 1, 8).select(
        F.when(F.col("id") < 40_000, F.lit("7")).otherwise(F.col("id").cast("string"))
        .alias("pi_id"), F.lit("sick").alias("pi_test"))
    seating = spark.createDataFrame(
        [("7", "Ann", "T1"), ("41000", "Bo", "T2"), ("5", "Cy", "T2")],
        "pi_id string, pi_name string, pi_table string")
    joined = balanced_join(reports, seating.distinct(), "pi_id")
    tasks = joined.where("pi_id = '7'").select(F.spark_partition_id().alias("p")).distinct()
    assert tasks.count() > 1
    assert joined.count() == 40_001
    assert exposure.reported_attendees(seating, reports).count() == 40_001


def test_jobs_on_a_skewed_roster_match_sql(spark, scratch, small_partitions):
    from seatledger import jobs, schemas
    from seatledger.plans import exposure as X
    from seatledger.plans import networks as N
    from tests.support import duck_for, duck_rows
    # Invented roster for the test: a hall with a third of 30,000 people, small
    # tables for the rest, a few sick people and reports (some of them at the hall).
    people = spark.range(30_000).select(
        F.col("id").cast("string").alias("pi_id"),
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("pi_name"),
        F.when(F.col("id") % 3 == 0, F.lit("hall"))
         .otherwise(F.concat(F.lit("t"), (F.col("id") % 2500).cast("string"))).alias("pi_table"),
        F.when(F.col("id") % 211 == 0, F.lit("sick")).otherwise(F.lit("not-sick"))
        .alias("pi_test"))
    people.write.parquet(f"{scratch}/attendees.parquet")
    people.drop("pi_test").write.parquet(f"{scratch}/seating.parquet")
    reports = people.where("pi_test = 'sick'").select(
        "pi_id", "pi_test", F.current_timestamp().alias("reported_at"),
        F.current_timestamp().alias("received_at"))
    reports.select([F.col(f.name).cast(f.dataType) for f in schemas.REPORTS.fields]) \
        .write.parquet(f"{scratch}/reports.parquet")
    duck = duck_for(scratch)
    for name, sql in [("exposed_attendees", X.EXPOSED_ATTENDEES_SQL),
                      ("exposed_by_reports", X.EXPOSED_BY_REPORTS_SQL),
                      ("table_status", X.TABLE_STATUS_SQL),
                      ("contact_counts", N.CONTACT_COUNTS_SQL)]:
        assert_same_multiset(spark_rows(getattr(jobs, name)(spark, scratch)),
                             duck_rows(duck, sql))
