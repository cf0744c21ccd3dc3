"""Streaming jobs end where the batch jobs are, and restarts neither lose nor repeat rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from seatledger import jobs, schemas
from seatledger.sources.tables import table_path
from seatledger.streaming import jobs as streams
from seatledger.streaming.sinks import table_stream
from tests.support import assert_same_multiset, scale_dir, spark_rows

PAIRS = [
    ("stream_sick_alerts", "sick_attendees"),
    ("stream_reported_attendees", "reported_attendees"),
    ("stream_exposure_alerts", "exposed_by_reports"),
    ("stream_table_status", "table_status"),
    ("stream_small_purchases_sink", "small_purchases"),
    ("stream_customer_running_spend", "customer_spend_totals"),
    ("stream_daily_purchase_totals", "daily_purchase_totals"),
    ("stream_overspender_alerts", "overspenders"),
    ("stream_purchase_upload_ingest", "ingest_purchase_uploads"),
    ("stream_dedup_purchases", "distinct_purchases"),
]


def _odd():
    return os.path.join(os.path.dirname(scale_dir("sf0.01")), "odd")


@pytest.mark.parametrize("stream,batch", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_ends_like_batch(spark, stream, batch):
    tables = _odd()
    assert_same_multiset(spark_rows(getattr(streams, stream)(spark, tables)),
                         spark_rows(getattr(jobs, batch)(spark, tables)))


def test_restart_does_not_repeat_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="seatledger-stream-")
    source = table_stream(spark, table_path(sf001, "attendees"), schemas.ATTENDEES)
    for _ in range(2):
        query = streams.start_sick_alerts(source, f"{work}/out", f"{work}/checkpoint")
        query.awaitTermination()
    assert_same_multiset(spark_rows(spark.read.parquet(f"{work}/out")),
                         spark_rows(jobs.sick_attendees(spark, sf001)))


def test_restart_does_not_double_count(spark, sf001):
    work = tempfile.mkdtemp(prefix="seatledger-stream-")
    source = table_stream(spark, table_path(sf001, "purchases"), schemas.PURCHASES)
    for _ in range(2):
        streams.start_daily_purchase_totals(source, f"{work}/out",
                                            f"{work}/checkpoint").awaitTermination()
    from seatledger.streaming.sinks import read_latest
    schema = jobs.daily_purchase_totals(spark, sf001).schema
    assert_same_multiset(spark_rows(read_latest(spark, f"{work}/out", schema)),
                         spark_rows(jobs.daily_purchase_totals(spark, sf001)))


def test_hourly_totals_close_hours(spark, sf001):
    hours = streams.stream_hourly_totals_with_watermark(spark, sf001).collect()
    assert hours, "closed hours are emitted"
    assert all(h.hour_end.timestamp() - h.hour_start.timestamp() == 3600 for h in hours)


def test_closed_hours_match_the_batch_totals(spark, sf001):
    def key(r):
        return r.hour_start, r.num_purchases, None if r.total_spent is None else round(
            r.total_spent, 2)

    batch = {key(r) for r in jobs.hourly_purchase_totals(spark, sf001).collect()}
    streamed = {key(r) for r in streams.stream_hourly_totals_with_watermark(spark, sf001)
                .collect()}
    assert streamed and streamed <= batch


def test_daily_totals_over_several_batches(spark, sf001, scratch):
    from seatledger.streaming.sinks import read_latest
    purchases = jobs._t(spark, sf001, "purchases")
    purchases.repartition(3, "TransID").write.parquet(f"{scratch}/purchases")
    source = table_stream(spark, f"{scratch}/purchases", schemas.PURCHASES,
                          max_files_per_trigger=1)
    query = streams.start_daily_purchase_totals(source, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert query.lastProgress is not None and query.lastProgress["batchId"] >= 2
    schema = jobs.daily_purchase_totals(spark, sf001).schema
    assert_same_multiset(spark_rows(read_latest(spark, f"{scratch}/out", schema)),
                         spark_rows(jobs.daily_purchase_totals(spark, sf001)))


def test_exposure_alerts_over_several_batches(spark, sf001, scratch):
    from seatledger.streaming.sinks import read_latest
    reports = jobs._t(spark, sf001, "reports")
    reports.repartition(4).write.parquet(f"{scratch}/reports")
    source = table_stream(spark, f"{scratch}/reports", schemas.REPORTS, max_files_per_trigger=1)
    seating = jobs._t(spark, sf001, "seating")
    streams.start_exposure_alerts(source, seating, f"{scratch}/out",
                                  f"{scratch}/ckpt").awaitTermination()
    expected = jobs.exposed_by_reports(spark, sf001)
    assert_same_multiset(spark_rows(read_latest(spark, f"{scratch}/out", expected.schema)),
                         spark_rows(expected))


def test_replayed_batch_is_not_merged_twice(spark, scratch):
    from seatledger.streaming.sinks import committed_parts, merge_batch, read_latest
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    folder = f"{scratch}/state"
    merge_batch(df, folder, 0, ["k"], ["n"])
    merge_batch(df, folder, 1, ["k"], ["n"])
    merge_batch(df, folder, 1, ["k"], ["n"])
    got = sorted(tuple(r) for r in read_latest(spark, folder, df.schema).collect())
    assert got == [("a", 2), ("b", 4)]
    assert len(committed_parts(spark, folder)) == 2


def test_hourly_totals_over_arrival_ordered_batches(spark, sf001, scratch):
    # The table is stored in arrival order; replay it as eight chunks written one
    # after another, so that each chunk is one micro-batch and the watermark moves.
    ordered = jobs._t(spark, sf001, "purchases").withColumn(
        "_arrival", F.monotonically_increasing_id())
    cuts = [None] + ordered.approxQuantile("_arrival", [i / 8 for i in range(1, 8)], 0.001) + [None]
    for i in range(8):
        part = ordered
        if cuts[i] is not None:
            part = part.where(F.col("_arrival") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("_arrival") <= cuts[i + 1])
        part.drop("_arrival").write.parquet(f"{scratch}/arrivals/{i:04d}")
    source = table_stream(spark, f"{scratch}/arrivals/*", schemas.PURCHASES,
                          max_files_per_trigger=1)
    query = streams.start_hourly_totals(source, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 8
    emitted = spark.read.parquet(f"{scratch}/out")
    assert emitted.count() == emitted.select("hour_start").distinct().count()
    batch = {r.hour_start: r.num_purchases for r in jobs.hourly_purchase_totals(spark, sf001)
             .collect()}
    for r in emitted.collect():
        assert r.num_purchases <= batch[r.hour_start]


def test_upload_ingest_waits_for_late_headers(spark, scratch):
    # Invented upload lines for the test: file B's header arrives in a later batch
    # than its data lines, file A repeats its header mid-file, and C never has a header.
    first = [(1, "up/b1/A/Purchases.csv", 1, "TransID,CustID,TransTotal,TransNumItems,TransDesc"),
             (2, "up/b1/A/Purchases.csv", 2, "1,5,2.50,1,a"),
             (7, "up/b1/C/Purchases.csv", 2, "4,8,4.50,1,d"),
             (3, "up/b1/B/Purchases.csv", 2, "2,6,3.50,2,b"),
             (4, "up/b1/A/Purchases.csv", 3, "TransID,CustID,TransTotal,TransNumItems,TransDesc")]
    second = [(5, "up/b1/B/Purchases.csv", 1, "TransID,CustID,TransTotal,TransNumItems,TransDesc"),
              (6, "up/b1/B/Purchases.csv", 3, "3,7,N/A,1,c")]
    spark.createDataFrame(first, schemas.UPLOAD_LINES).coalesce(1).write.parquet(
        f"{scratch}/lines/0000")
    spark.createDataFrame(second, schemas.UPLOAD_LINES).coalesce(1).write.parquet(
        f"{scratch}/lines/0001")
    source = table_stream(spark, f"{scratch}/lines/*", schemas.UPLOAD_LINES,
                          max_files_per_trigger=1)
    streams.start_purchase_upload_ingest(source, f"{scratch}/out",
                                         f"{scratch}/ckpt").awaitTermination()
    from seatledger.plans.uploads import ingest_purchase_uploads
    expected = ingest_purchase_uploads(
        spark.createDataFrame(first + second, schemas.UPLOAD_LINES))
    got = streams.ingested_purchases(spark, f"{scratch}/out")
    assert_same_multiset(spark_rows(got.rows), spark_rows(expected.rows))
    assert_same_multiset(spark_rows(got.quarantine), spark_rows(expected.quarantine))
    assert sorted(r.line_no for r in got.rows.collect()) == [2, 2, 2]


@pytest.mark.parametrize("table,start,batch_job", [
    ("purchases", "start_customer_running_spend", "customer_spend_totals"),
    ("purchases", "start_overspender_alerts", "overspenders"),
    ("attendees", "start_table_status", "table_status"),
])
def test_running_results_over_several_batches(spark, sf001, scratch, table, start, batch_job):
    from seatledger.functions.money import from_cents
    from seatledger.streaming.sinks import read_latest
    jobs._t(spark, sf001, table).repartition(3).write.parquet(f"{scratch}/{table}")
    source = table_stream(spark, f"{scratch}/{table}", schemas.TABLES[table],
                          max_files_per_trigger=1)
    args = [jobs._t(spark, sf001, "customers")] if start == "start_overspender_alerts" else []
    query = getattr(streams, start)(source, *args, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    expected = getattr(jobs, batch_job)(spark, sf001)
    latest = spark.read.parquet(f"{scratch}/out/_manifest")
    got = read_latest(spark, f"{scratch}/out", spark.read.parquet(
        latest.orderBy(F.col("batch_id").desc()).first()["path"]).schema)
    if start == "start_customer_running_spend":
        got = got.select("CustID", "num_purchases", "total_items",
                         from_cents("spent_cents").alias("total_spent"))
    assert_same_multiset(spark_rows(got), spark_rows(expected))


def test_dedup_catches_copies_in_later_batches(spark, sf001, scratch):
    purchases = jobs._t(spark, sf001, "purchases")
    # Every batch file also carries a copy of the same first purchase, so copies of
    # one transaction arrive in three different micro-batches.
    first = purchases.orderBy("TransID").limit(1)
    for i, part in enumerate(purchases.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.unionByName(first).coalesce(1).write.parquet(f"{scratch}/p/{i:04d}")
    source = table_stream(spark, f"{scratch}/p/*", schemas.PURCHASES, max_files_per_trigger=1)
    streams.start_dedup_purchases(source, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("TransID").distinct().count()
    assert_same_multiset(spark_rows(got), spark_rows(jobs.distinct_purchases(spark, sf001)))
