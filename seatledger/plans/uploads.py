"""Ingestion and profiles of raw CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.plans.sqltext import strip_sql
from seatledger.sources.upload_lines import (BLANK, DATA, HEADER, Ingested, TypedField,
                                             classify_lines, ingest_plain, ingest_quoted)

ROSTER_FILE = "MetaEvent.csv"
SEATING_FILE = "MetaEventNoDisclosure.csv"
REPORTS_FILE = "ReportedIllnesses.csv"
CUSTOMERS_FILE = "Customers.csv"
PURCHASES_FILE = "Purchases.csv"

CUSTOMER_FIELDS = [TypedField("CustID", "long"), TypedField("Name", "text"),
                   TypedField("Age", "int"), TypedField("Address", "text"),
                   TypedField("Salary", "double")]
PURCHASE_FIELDS = [TypedField("TransID", "long"), TypedField("CustID", "long"),
                   TypedField("TransTotal", "double"), TypedField("TransNumItems", "int"),
                   TypedField("TransDesc", "text")]


def ingest_attendee_uploads(lines: DataFrame) -> Ingested:
    """Roster-with-results upload lines as text rows; short lines quarantined."""
    return ingest_plain(lines, ROSTER_FILE, ["pi_id", "pi_name", "pi_table", "pi_test"])


def ingest_seating_uploads(lines: DataFrame) -> Ingested:
    """Roster-without-results upload lines as text rows; short lines quarantined."""
    return ingest_plain(lines, SEATING_FILE, ["pi_id", "pi_name", "pi_table"])


def ingest_report_uploads(lines: DataFrame) -> Ingested:
    """Illness-report upload lines as text rows; short lines quarantined."""
    return ingest_plain(lines, REPORTS_FILE, ["pi_id", "pi_test"])


def ingest_customer_uploads(lines: DataFrame) -> Ingested:
    """Quoted customer CSV upload lines as typed rows; unparseable lines quarantined."""
    return ingest_quoted(lines, CUSTOMERS_FILE, CUSTOMER_FIELDS)


def ingest_purchase_uploads(lines: DataFrame) -> Ingested:
    """Quoted purchase CSV upload lines as typed rows; unparseable lines quarantined."""
    return ingest_quoted(lines, PURCHASES_FILE, PURCHASE_FIELDS)


def purchases_to_load(lines: DataFrame) -> Ingested:
    """Like ``ingest_purchase_uploads``; lines without a TransID are quarantined as well."""
    fields = [TypedField(f.name, f.kind, required=f.name == "TransID") for f in PURCHASE_FIELDS]
    return ingest_quoted(lines, PURCHASES_FILE, fields)


def new_purchases(uploaded: DataFrame, purchases: DataFrame) -> DataFrame:
    """The first uploaded row of each TransID that ``purchases`` lacks, without a time.

    Uploads are few beside the purchases, so their ids are looked for in one scan of that
    column, and only the ids found are compared again.
    """
    columns = [f.name for f in PURCHASE_FIELDS]
    first = (uploaded.groupBy("TransID")
             .agg(F.min_by(F.struct(*columns[1:]), F.struct("source_file", "line_no")).alias("row"))
             .select("TransID", "row.*", F.lit(None).cast("timestamp").alias("TransTime")))
    known = purchases.select("TransID").join(uploaded.select("TransID"), "TransID", "left_semi")
    return first.join(known, "TransID", "left_anti")


def _plain_sql(file_name: str, columns: list[str]) -> str:
    picks = ", ".join(f"{strip_sql(f'parts[{i + 1}]')} AS {c}" for i, c in enumerate(columns))
    return f"""
WITH f AS (SELECT * FROM upload_lines WHERE suffix(source_file, '/{file_name}')),
h AS (SELECT source_file, {strip_sql('value')} AS hdr FROM f WHERE line_no = 1),
d AS (SELECT f.source_file, f.line_no, string_split(f.value, ',') AS parts
      FROM f LEFT JOIN h USING (source_file)
      WHERE {strip_sql('f.value')} <> '' AND (h.hdr IS NULL OR {strip_sql('f.value')} <> h.hdr))
SELECT source_file, line_no, {picks} FROM d WHERE len(parts) >= {len(columns)}
"""


INGEST_ATTENDEE_UPLOADS_SQL = _plain_sql(ROSTER_FILE, ["pi_id", "pi_name", "pi_table", "pi_test"])
INGEST_SEATING_UPLOADS_SQL = _plain_sql(SEATING_FILE, ["pi_id", "pi_name", "pi_table"])
INGEST_REPORT_UPLOADS_SQL = _plain_sql(REPORTS_FILE, ["pi_id", "pi_test"])


def upload_file_profile(lines: DataFrame) -> DataFrame:
    """Per uploaded file: lines, header lines, blank lines, data lines, repeated data lines."""
    classified = classify_lines(lines)
    is_data = F.col("kind") == F.lit(DATA)
    return (classified.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.count_if(F.col("kind") == F.lit(HEADER)).alias("header_lines"),
                 F.count_if(F.col("kind") == F.lit(BLANK)).alias("blank_lines"),
                 F.count_if(is_data).alias("data_lines"),
                 F.countDistinct(F.when(is_data, F.col("value"))).alias("_distinct"))
            .select("source_file", "num_lines", "header_lines", "blank_lines", "data_lines",
                    (F.col("data_lines") - F.col("_distinct")).alias("repeated_lines")))


UPLOAD_FILE_PROFILE_SQL = f"""
WITH h AS (SELECT source_file, {strip_sql('value')} AS hdr FROM upload_lines WHERE line_no = 1),
k AS (SELECT u.source_file, u.value,
             CASE WHEN {strip_sql('u.value')} = h.hdr THEN 'header'
                  WHEN {strip_sql('u.value')} = '' THEN 'blank' ELSE 'data' END AS kind
      FROM upload_lines u LEFT JOIN h USING (source_file))
SELECT source_file, count(*) AS num_lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE kind = 'data') - count(DISTINCT CASE WHEN kind = 'data' THEN value END)
         AS repeated_lines
FROM k GROUP BY source_file
"""


UPLOAD_TABLE_STATUS_SQL = f"""
SELECT pi_table, count(*) AS num_people,
       CASE WHEN bool_and(coalesce(pi_test = 'not-sick', false)) THEN 'healthy' ELSE 'concern' END
         AS flag
FROM ({INGEST_ATTENDEE_UPLOADS_SQL}) a GROUP BY pi_table
"""


UPLOAD_EXPOSED_BY_REPORTS_SQL = f"""
WITH s AS ({INGEST_SEATING_UPLOADS_SQL}), r AS ({INGEST_REPORT_UPLOADS_SQL})
SELECT DISTINCT pi_id, pi_name, pi_table FROM s
WHERE pi_id NOT IN (SELECT pi_id FROM r)
  AND pi_table IN (SELECT pi_table FROM s WHERE pi_id IN (SELECT pi_id FROM r))
"""
