"""Structured Streaming versions of the tracing and spending jobs.

Each ``start_*`` function wires a streaming DataFrame to its sink and returns the
running ``StreamingQuery``; progress lives in ``checkpoint`` so a stopped query
resumes where it left off without losing or repeating input.  Each ``stream_*``
function takes a folder of tables, streams a table through the job with an
``availableNow`` trigger (everything present now, then stop) and returns the
sink's content, which is what a batch job over the same rows returns.

Scale notes: the stateless jobs (sick alerts, report joins, the small-purchase
sink) keep no state.  Running totals keep one state row per key in the state
store and publish a snapshot per micro-batch.  Jobs whose state Spark cannot keep
(distinct buyers per day, the exposure list, upload headers) keep it in
append-only tables written per micro-batch.  De-duplication keeps every TransID
seen (no watermark, because a copy can arrive arbitrarily late); for large volumes
run it with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).  The hourly job is the one
place a watermark applies: it emits each hour once the watermark has passed its
end, and drops rows for hours that were already closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seatledger import schemas
from seatledger.functions.money import from_cents, sum_cents, to_cents
from seatledger.functions.timeparts import MICROS_PER_HOUR, utc_date, utc_hour_start
from seatledger.operators.skew import balanced_join
from seatledger.plans import exposure, spending, uploads
from seatledger.plans.sqltext import amount_sql, cents_sql
from seatledger.plans.uploads import PURCHASE_FIELDS, PURCHASES_FILE
from seatledger.session import checkpoint_root, job_folder
from seatledger.sources.csv_files import WRITE_OPTIONS, read_csv
from seatledger.sources.tables import table_path
from seatledger.sources.upload_lines import (PENDING, Ingested, file_headers, files_named,
                                             kind_of_line, parse_quoted_lines)
from seatledger.streaming.sinks import (merge_batch, read_latest, read_parts, table_stream,
                                        write_part, write_snapshot)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table_stream(spark, table_path(tables_dir, name), schemas.TABLES[name])


def _static(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


# --- append-only results -----------------------------------------------------------

def start_sick_alerts(attendees: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append every sick roster row, trimmed, to a Parquet sink as it arrives."""
    writer = (exposure.sick_attendees(attendees).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start(out)


def stream_sick_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_sick_alerts")
    _finish(start_sick_alerts(_stream(spark, tables_dir, "attendees"), out, ckpt))
    return spark.read.parquet(out)


def start_reported_attendees(reports: DataFrame, seating: DataFrame, out: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Join each arriving report to the (static) seating roster and append the matches."""
    writer = (exposure.reported_attendees(seating, reports).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start(out)


def stream_reported_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_reported_attendees")
    _finish(start_reported_attendees(_stream(spark, tables_dir, "reports"),
                                     _static(spark, tables_dir, "seating"), out, ckpt))
    return spark.read.parquet(out)


def start_small_purchases_sink(purchases: DataFrame, out: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Append purchases of at most 100.00 to a CSV folder, exactly once per row."""
    writer = (spending.small_purchases(purchases).writeStream.format("csv")
              .options(**WRITE_OPTIONS).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, trigger).start(out)


def stream_small_purchases_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_small_purchases_sink")
    _finish(start_small_purchases_sink(_stream(spark, tables_dir, "purchases"), out, ckpt))
    return read_csv(spark, out, schemas.PURCHASES)


def start_dedup_purchases(purchases: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Pass each TransID on once; the ids seen so far are kept in the state store."""
    writer = (purchases.dropDuplicates(["TransID"]).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start(out)


def stream_dedup_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_dedup_purchases")
    _finish(start_dedup_purchases(_stream(spark, tables_dir, "purchases"), out, ckpt))
    return spark.read.parquet(out)


def hourly_totals(purchases: DataFrame, allowed_delay: str = "2 hours") -> DataFrame:
    """Purchases and exact spend per UTC hour, final once the hour is closed."""
    return (purchases.withWatermark("TransTime", allowed_delay)
            .groupBy(F.window("TransTime", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_purchases"), sum_cents("TransTotal").alias("cents"))
            .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                    "num_purchases", from_cents("cents").alias("total_spent")))


def start_hourly_totals(purchases: DataFrame, out: str, checkpoint: str,
                        allowed_delay: str = "2 hours",
                        trigger: dict | None = None) -> StreamingQuery:
    """Append final hourly purchase totals once each hour closes (watermarked)."""
    writer = (hourly_totals(purchases, allowed_delay).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start(out)


def stream_hourly_totals_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_hourly_totals_with_watermark")
    _finish(start_hourly_totals(_stream(spark, tables_dir, "purchases"), out, ckpt))
    return spark.read.parquet(out)


def late_purchases(feed: DataFrame, allowed_delay_hours: int = 2) -> DataFrame:
    """Rows that arrived when the hour of their purchase was already closed, with that hour."""
    hour = utc_hour_start("TransTime")
    closed = F.unix_micros(hour) + (1 + allowed_delay_hours) * MICROS_PER_HOUR
    return feed.where(F.unix_micros("received_at") >= closed).withColumn("hour_start", hour)


def late_totals(late: DataFrame) -> DataFrame:
    """What late purchases add to each hour."""
    return (late.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("num_late"), sum_cents("TransTotal").alias("cents"),
                 F.max("received_at").alias("last_received_at"))
            .select("hour_start", "num_late", from_cents("cents").alias("late_spent"),
                    "last_received_at"))


LATE_PURCHASES_SQL = f"""
WITH f AS (SELECT *, epoch_us(TransTime) // 3600000000 * 3600000000 AS hour FROM purchase_feed)
SELECT make_timestamp(hour) AS hour_start, count(*) AS num_late,
       {amount_sql(f"sum({cents_sql('TransTotal')})")} AS late_spent,
       max(received_at) AS last_received_at
FROM f WHERE epoch_us(received_at) >= hour + 3 * 3600000000 GROUP BY hour
"""


def start_late_purchases(feed: DataFrame, out: str, checkpoint: str, allowed_delay_hours: int = 2,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append late purchases to a table of their own, each once.

    A row's own arrival time says whether it is late, so no state is kept, and a replay after a
    stop finds the same rows late.
    """
    writer = (late_purchases(feed, allowed_delay_hours).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start(out)


def stream_late_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_late_purchases")
    _finish(start_late_purchases(_stream(spark, tables_dir, "purchase_feed"), out, ckpt))
    schema = late_purchases(_static(spark, tables_dir, "purchase_feed")).schema
    return late_totals(spark.read.schema(schema).parquet(out))


# --- running results kept as snapshots ---------------------------------------------

def _snapshot_sink(df: DataFrame, out: str, checkpoint: str, mode: str,
                   trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_snapshot(batch, out, batch_id)))
    return _trigger(writer, trigger).start()


def table_status_stream(attendees: DataFrame) -> DataFrame:
    return exposure.table_status(attendees)


def start_table_status(attendees: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running head count and health flag per table (state in the checkpoint)."""
    return _snapshot_sink(table_status_stream(attendees), out, checkpoint, "complete", trigger)


def stream_table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_table_status")
    stream = _stream(spark, tables_dir, "attendees")
    _finish(start_table_status(stream, out, ckpt))
    return read_latest(spark, out, table_status_stream(_static(spark, tables_dir,
                                                                "attendees")).schema)


def _running_spend(purchases: DataFrame) -> DataFrame:
    return (purchases.where(F.col("CustID").isNotNull()).groupBy("CustID")
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.sum("TransNumItems").alias("total_items"),
                 sum_cents("TransTotal").alias("spent_cents")))


def start_customer_running_spend(purchases: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Running purchase rows, items and spend per customer (state in the checkpoint)."""
    return _snapshot_sink(_running_spend(purchases), out, checkpoint, "complete", trigger)


def stream_customer_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_customer_running_spend")
    _finish(start_customer_running_spend(_stream(spark, tables_dir, "purchases"), out, ckpt))
    latest = read_latest(spark, out, _running_spend(_static(spark, tables_dir,
                                                            "purchases")).schema)
    return latest.select("CustID", "num_purchases", "total_items",
                         from_cents("spent_cents").alias("total_spent"))


def start_overspender_alerts(purchases: DataFrame, customers: DataFrame, out: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the overspender list current: running small-purchase spend per customer in
    the state store, compared with every customers row after each batch."""
    small = spending.small_purchases(purchases)
    running = (small.where(F.col("CustID").isNotNull()).groupBy("CustID")
               .agg(sum_cents("TransTotal").alias("spent_cents")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(spending.over_salary(batch, customers), out, batch_id)

    writer = (running.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _trigger(writer, trigger).start()


def stream_overspender_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_overspender_alerts")
    customers = _static(spark, tables_dir, "customers")
    _finish(start_overspender_alerts(_stream(spark, tables_dir, "purchases"), customers,
                                     out, ckpt))
    schema = spending.over_salary(
        spending.per_customer_spend(_static(spark, tables_dir, "purchases")), customers).schema
    return read_latest(spark, out, schema)


def start_daily_purchase_totals(purchases: DataFrame, out: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Per-day totals with distinct buyers, late rows counted in their own day.

    Distinct counts cannot be kept by a streaming aggregation, so each batch is
    reduced to (date, CustID) pairs.  Pairs seen for the first time (an anti join
    against the pairs stored by earlier batches) are stored append-only, one folder
    per batch, and counted as new buyers of their date; the per-date totals (one row
    per date) are then advanced by the batch's counts, spend and new buyers.
    """
    checkpoint_root(purchases.sparkSession)
    partials = purchases.select(utc_date("TransTime").alias("purchase_date"), "CustID",
                                to_cents("TransTotal").alias("cents"))
    pairs_folder, totals_folder = f"{out}/_pairs", f"{out}/_totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = (batch.groupBy("purchase_date", "CustID")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"))
                 .checkpoint())
        new_pairs = pairs.where(F.col("CustID").isNotNull()).select("purchase_date", "CustID")
        seen = read_parts(spark, pairs_folder, new_pairs.schema, before=batch_id)
        new_pairs = new_pairs.join(seen, ["purchase_date", "CustID"], "left_anti")
        stored = spark.read.parquet(write_part(new_pairs, pairs_folder, batch_id))
        buyers = stored.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("new_buyers"))
        deltas = (pairs.groupBy("purchase_date")
                  .agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
                  .join(buyers, "purchase_date", "left")
                  .select("purchase_date", "n", "cents",
                          F.coalesce("new_buyers", F.lit(0)).alias("buyers")))
        totals = merge_batch(deltas, totals_folder, batch_id, ["purchase_date"],
                             ["n", "cents", "buyers"])
        write_snapshot(totals.select("purchase_date", F.col("n").alias("num_purchases"),
                                     F.col("buyers").alias("num_customers"),
                                     from_cents("cents").alias("total_spent")),
                       out, batch_id)

    writer = (partials.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    return _trigger(writer, trigger).start()


def stream_daily_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_daily_purchase_totals")
    _finish(start_daily_purchase_totals(_stream(spark, tables_dir, "purchases"), out, ckpt))
    schema = spending.daily_purchase_totals(_static(spark, tables_dir, "purchases")).schema
    return read_latest(spark, out, schema)


def start_exposure_alerts(reports: DataFrame, seating: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the list of exposed, unreported contacts current as reports arrive.

    Reported ids and exposed tables are kept append-only, each batch storing only
    the ids and tables it sees first.  The list is then updated, not rebuilt:

        new list = (old list without newly reported people)
                   + (roster rows at newly exposed tables, without anyone reported)

    which equals the roster rows at all exposed tables without all reported people,
    because both the tables and the reported ids only grow.
    """
    checkpoint_root(reports.sparkSession)
    roster = exposure.trimmed_seating(seating)
    ids_folder, tables_folder = f"{out}/_reported", f"{out}/_tables"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_ids = exposure.reported_ids(batch)
        seen_ids = read_parts(spark, ids_folder, batch_ids.schema, before=batch_id)
        new_ids = spark.read.parquet(write_part(
            batch_ids.join(seen_ids, "pi_id", "left_anti"), ids_folder, batch_id))
        touched = roster.join(new_ids, "pi_id", "left_semi").select("pi_table").distinct()
        seen_tables = read_parts(spark, tables_folder, touched.schema, before=batch_id)
        new_tables = spark.read.parquet(write_part(
            touched.join(seen_tables, "pi_table", "left_anti"), tables_folder, batch_id))
        everyone = seen_ids.unionByName(new_ids)
        previous = read_latest(spark, out, roster.schema, before=batch_id)
        kept = previous.join(new_ids, "pi_id", "left_anti")
        added = (balanced_join(roster, new_tables, "pi_table", "left_semi")
                 .join(everyone, "pi_id", "left_anti"))
        write_snapshot(kept.unionByName(added.select(*roster.columns)).distinct(), out, batch_id)

    writer = reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, trigger).start()


def stream_exposure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_exposure_alerts")
    seating = _static(spark, tables_dir, "seating")
    _finish(start_exposure_alerts(_stream(spark, tables_dir, "reports"), seating, out, ckpt))
    schema = exposure.exposed_by_reports(seating, _static(spark, tables_dir, "reports")).schema
    return read_latest(spark, out, schema)


# --- uploads -----------------------------------------------------------------------

def start_purchase_upload_ingest(lines: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Parse purchase upload lines as they arrive; rows and quarantine per batch.

    A line needs its file's header (line 1) to be classified.  Headers seen so far
    are kept append-only (one row per file); each batch parses the lines whose
    file header is known and keeps the rest as pending lines, retried with the
    next batch.  Pending lines are only those that arrive before their file's first
    line, so the state stays small, unlike a stream-stream join, which would keep
    every line.  Each batch is parsed once and stored in one write, every line with
    its outcome; ``ingested_purchases`` reads the result.
    """
    checkpoint_root(lines.sparkSession)
    purchase_lines = files_named(lines, PURCHASES_FILE).select("source_file", "line_no", "value")
    headers_folder, lines_folder = f"{out}/_headers", f"{out}/lines"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_part(file_headers(batch), headers_folder, batch_id)
        headers = read_parts(spark, headers_folder, file_headers(batch).schema,
                             before=batch_id + 1)
        waiting = _pending_lines(spark, out, before=batch_id)
        with_header = balanced_join(batch.unionByName(waiting), headers, "source_file", "left")
        write_part(parse_quoted_lines(kind_of_line(with_header, wait=True),
                                      PURCHASE_FIELDS).lines, lines_folder, batch_id)

    writer = (purchase_lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    return _trigger(writer, trigger).start()


def _parsed_schema(spark: SparkSession) -> StructType:
    return uploads.ingest_purchase_uploads(
        spark.createDataFrame([], schemas.UPLOAD_LINES)).lines.schema


def _pending_lines(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Lines that still wait for their file's header, as of the newest batch."""
    newest = read_latest(spark, f"{out}/lines", _parsed_schema(spark), before)
    return newest.where(F.col("outcome") == F.lit(PENDING)).select(
        "source_file", "line_no", F.col("raw_line").alias("value"))


def ingested_purchases(spark: SparkSession, out: str) -> Ingested:
    """What ``start_purchase_upload_ingest`` has stored, once no more input is expected.

    Lines that still wait for a header belong to files without one, so they are data.
    """
    stored = read_parts(spark, f"{out}/lines", _parsed_schema(spark)).where(
        F.col("outcome") != F.lit(PENDING))
    headless = _pending_lines(spark, out).withColumn("_header", F.lit(None).cast("string"))
    late = parse_quoted_lines(kind_of_line(headless), PURCHASE_FIELDS)
    return Ingested(stored.unionByName(late.lines), late.columns)


def stream_purchase_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream_purchase_upload_ingest")
    _finish(start_purchase_upload_ingest(_stream(spark, tables_dir, "upload_lines"), out, ckpt))
    return ingested_purchases(spark, out).rows
