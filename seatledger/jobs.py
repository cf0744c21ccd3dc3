"""Runnable jobs: each reads its input tables from a folder and returns a DataFrame.

Every function here has the signature ``(spark, tables_dir)``.  Tables are read
with their declared schemas; the work itself lives in ``seatledger.plans``.
Jobs whose purpose includes storing a result return what was stored, read back. They
write to a fresh folder under the session's checkpoint root (see
``seatledger.session.job_folder``) or, given an ``out_dir``, replace what an earlier run
stored there (see ``seatledger.sources.versions``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seatledger import schemas
from seatledger.plans import (exposure, histories, loyalty, networks, quality, regression, risk,
                              spending, uploads)
from seatledger.session import job_folder
from seatledger.sources.csv_files import read_csv, write_csv, write_parquet
from seatledger.sources import tables as stored_tables
from seatledger.sources.tables import read_table
from seatledger.sources.versions import (current_version, new_data_folder, record_version,
                                         replace_table)

log = logging.getLogger("seatledger.jobs")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- contact tracing ---------------------------------------------------------------

def sick_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.sick_attendees(_t(spark, tables_dir, "attendees"))


def preview_sick_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.preview_sick_attendees(_t(spark, tables_dir, "attendees"))


def reported_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.reported_attendees(_t(spark, tables_dir, "seating"),
                                       _t(spark, tables_dir, "reports"))


def exposed_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.exposed_attendees(_t(spark, tables_dir, "attendees"))


def table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.table_status(_t(spark, tables_dir, "attendees"))


def exposed_by_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.exposed_by_reports(_t(spark, tables_dir, "seating"),
                                       _t(spark, tables_dir, "reports"))


def roster_without_tests(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Store the roster without test results as its own Parquet table; return it."""
    out = out_dir or job_folder(spark, "roster_without_tests")
    folder, rows = replace_table(exposure.roster_without_tests(_t(spark, tables_dir, "attendees")),
                                 out, write_parquet)
    log.info("roster_without_tests: %d rows written to %s", rows, out)
    return spark.read.schema(schemas.SEATING).parquet(folder)


def reports_from_tests(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Store one positive report per sick roster row as its own Parquet table; return it."""
    out = out_dir or job_folder(spark, "reports_from_tests")
    result = exposure.reports_from_tests(_t(spark, tables_dir, "attendees"))
    folder, rows = replace_table(result, out, write_parquet)
    log.info("reports_from_tests: %d rows written to %s", rows, out)
    return spark.read.schema(result.schema).parquet(folder)


def sick_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.sick_prevalence(_t(spark, tables_dir, "attendees"))


def table_exposure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.table_exposure_summary(_t(spark, tables_dir, "attendees"))


def test_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.test_value_profile(_t(spark, tables_dir, "attendees"))


def report_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.report_value_profile(_t(spark, tables_dir, "reports"))


def first_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.first_reports(_t(spark, tables_dir, "reports"))


def exposure_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.exposure_timeline(_t(spark, tables_dir, "seating"),
                                      _t(spark, tables_dir, "reports"))


def orphan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.orphan_reports(_t(spark, tables_dir, "reports"),
                                   _t(spark, tables_dir, "seating"))


def unreported_sick(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.unreported_sick(_t(spark, tables_dir, "attendees"),
                                     _t(spark, tables_dir, "reports"))


def report_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.report_arrival_lag(_t(spark, tables_dir, "reports"))


def people_at_several_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.people_at_several_tables(_t(spark, tables_dir, "seating"))


def roster_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.roster_reconciliation(_t(spark, tables_dir, "attendees"),
                                          _t(spark, tables_dir, "seating"))


def exposure_call_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.exposure_call_list(_t(spark, tables_dir, "seating"),
                                   _t(spark, tables_dir, "reports"))


def outbreak_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.outbreak_tables(_t(spark, tables_dir, "attendees"))


# --- purchase analytics ------------------------------------------------------------

def _small(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.small_purchases(_t(spark, tables_dir, "purchases"))


def small_purchases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the small purchases as a CSV folder and return them as read back."""
    out = out_dir or job_folder(spark, "small_purchases")
    folder, rows = replace_table(_small(spark, tables_dir), out, write_csv)
    log.info("small_purchases: %d rows written to %s", rows, out)
    return read_csv(spark, folder, schemas.PURCHASES)


def small_purchases_csv_round_trip(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Write the small purchases as CSV and read them back with the schema."""
    return small_purchases(spark, tables_dir, out_dir)


def basket_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.basket_size_stats(_small(spark, tables_dir))


def cohort_spend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the 18-21 cohort totals as a CSV folder and return them as read back."""
    out = out_dir or job_folder(spark, "cohort_spend")
    result = spending.cohort_spend(_small(spark, tables_dir), _t(spark, tables_dir, "customers"))
    folder, rows = replace_table(result, out, write_csv)
    log.info("cohort_spend: %d rows written to %s", rows, out)
    return read_csv(spark, folder, result.schema)


def overspenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.overspenders(_small(spark, tables_dir), _t(spark, tables_dir, "customers"))


def top_overspenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.top_overspenders(_small(spark, tables_dir),
                                     _t(spark, tables_dir, "customers"))


def overspenders_all_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.overspenders_all_purchases(_t(spark, tables_dir, "purchases"),
                                               _t(spark, tables_dir, "customers"))


def customer_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.customer_spend_totals(_t(spark, tables_dir, "purchases"))


def monthly_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.monthly_customer_spend(_t(spark, tables_dir, "purchases"))


def daily_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.daily_purchase_totals(_t(spark, tables_dir, "purchases"))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.approx_daily_distinct_customers(_t(spark, tables_dir, "purchases"))


def hourly_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.hourly_purchase_totals(_t(spark, tables_dir, "purchases"))


def spend_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.spend_by_age_band(_t(spark, tables_dir, "purchases"),
                                      _t(spark, tables_dir, "customers"))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.top_customers_by_spend(_t(spark, tables_dir, "purchases"))


def customer_purchase_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.customer_purchase_share(_t(spark, tables_dir, "purchases"))


def basket_size_exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.basket_size_exact_median(_t(spark, tables_dir, "purchases"))


def approx_spend_quartiles_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.approx_spend_quartiles_by_age_band(_t(spark, tables_dir, "purchases"),
                                                       _t(spark, tables_dir, "customers"))


def approx_customer_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.approx_customer_spend_quantiles(_t(spark, tables_dir, "purchases"))


def distinct_purchases(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Store the de-duplicated purchases as a Parquet table and return it as read back."""
    out = out_dir or job_folder(spark, "distinct_purchases")
    folder, rows = replace_table(spending.distinct_purchases(_t(spark, tables_dir, "purchases")),
                                 out, write_parquet)
    log.info("distinct_purchases: %d rows written to %s", rows, out)
    return spark.read.schema(schemas.PURCHASES).parquet(folder)


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.orphan_purchases(_t(spark, tables_dir, "purchases"),
                                     _t(spark, tables_dir, "customers"))


# --- customers in the course of time ----------------------------------------------

def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.customer_history(_t(spark, tables_dir, "customer_records"))


def customer_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.customer_at_purchase(_t(spark, tables_dir, "purchases"),
                                          _t(spark, tables_dir, "customer_records"))


def customer_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.customer_visits(_t(spark, tables_dir, "purchases"))


def overspend_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.overspend_dates(_small(spark, tables_dir), _t(spark, tables_dir, "customers"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.customer_retention(_t(spark, tables_dir, "purchases"))


def rolling_active_customers(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Store a sketch of each day's buyers; estimate from these who bought in 7 and 30 days."""
    out = out_dir or job_folder(spark, "daily_customers")
    daily = loyalty.daily_customers(_t(spark, tables_dir, "purchases"))
    folder, _ = replace_table(daily, out, write_parquet)
    return loyalty.rolling_active_customers(spark.read.schema(daily.schema).parquet(folder))


def next_month_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.next_month_spend_forecast(_t(spark, tables_dir, "purchases"),
                                             _t(spark, tables_dir, "customers"))


# --- uploads -----------------------------------------------------------------------

def _ingested(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None) -> DataFrame:
    """Store the rows and the quarantine of an ingestion and report its line counts."""
    out = out_dir or job_folder(spark, job)
    parsed = getattr(uploads, job)(_t(spark, tables_dir, "upload_lines"))
    stored, counts = parsed.store(out)
    log.info("%s: %s, stored in %s", job, counts, out)
    return stored.rows


def ingest_attendee_uploads(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    return _ingested(spark, tables_dir, "ingest_attendee_uploads", out_dir)


def ingest_seating_uploads(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    return _ingested(spark, tables_dir, "ingest_seating_uploads", out_dir)


def ingest_report_uploads(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    return _ingested(spark, tables_dir, "ingest_report_uploads", out_dir)


def ingest_customer_uploads(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    return _ingested(spark, tables_dir, "ingest_customer_uploads", out_dir)


def ingest_purchase_uploads(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    return _ingested(spark, tables_dir, "ingest_purchase_uploads", out_dir)


def merge_purchase_uploads(spark: SparkSession, tables_dir: str,
                           table: str | None = None) -> DataFrame:
    """Load uploaded purchases into the stored purchase table; return all of it.

    ``table`` is the folder of that table. If it is new, it starts with the ``purchases``. Each
    load adds one version with the transactions that were not there yet, so loading a file
    again, or anew after a stop, adds nothing twice. The lines of each load are stored beside
    it, also those in quarantine.
    """
    table = (table or job_folder(spark, "purchase_table")).rstrip("/")
    if not current_version(spark, table)[0]:
        replace_table(_t(spark, tables_dir, "purchases"), table, write_parquet)
    version, folders = current_version(spark, table)
    folder = new_data_folder(table)
    loaded, counts = uploads.purchases_to_load(_t(spark, tables_dir, "upload_lines")).store(
        folder.replace("/data-", "/lines-"))
    current = spark.read.schema(schemas.PURCHASES).parquet(*folders)
    added = write_parquet(uploads.new_purchases(loaded.rows, current), folder)
    if added:
        folders = [*folders, folder]
        record_version(spark, table, folders, version)
    log.info("merge_purchase_uploads: %s, %d transactions added to %s", counts, added, table)
    return spark.read.schema(schemas.PURCHASES).parquet(*folders)


def upload_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_file_profile(_t(spark, tables_dir, "upload_lines"))


def upload_table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table head counts and health flags straight from uploaded roster files."""
    return exposure.table_status(ingest_attendee_uploads(spark, tables_dir))


def upload_exposed_by_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreported contacts of reported people straight from uploaded files."""
    return exposure.exposed_by_reports(ingest_seating_uploads(spark, tables_dir),
                                       ingest_report_uploads(spark, tables_dir))


# --- data quality ------------------------------------------------------------------

def purchase_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.purchase_quality_report(_t(spark, tables_dir, "purchases"),
                                           _t(spark, tables_dir, "customers"))


def customer_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_quality_report(_t(spark, tables_dir, "customers"))


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_versions(_t(spark, tables_dir, "customers"))


def customer_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_latest_version(_t(spark, tables_dir, "customers"))


def sql_over_tables(spark: SparkSession, tables_dir: str,
                    query: str = spending.LAST_PURCHASES_SQL) -> DataFrame:
    """Answer an SQL query over the tables; by default, when each customer last bought."""
    return stored_tables.sql_over_tables(spark, tables_dir, query)


# --- regression --------------------------------------------------------------------

def purchase_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.purchase_split(_t(spark, tables_dir, "purchases"))


def purchase_total_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.purchase_total_regression(_t(spark, tables_dir, "purchases"),
                                                _t(spark, tables_dir, "customers"))


def score_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.score_purchases(_t(spark, tables_dir, "purchases"),
                                      _t(spark, tables_dir, "customers"))


def regression_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.regression_cross_validation(_t(spark, tables_dir, "purchases"),
                                                  _t(spark, tables_dir, "customers"))


def regression_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.regression_by_age_band(_t(spark, tables_dir, "purchases"),
                                             _t(spark, tables_dir, "customers"))


def customer_spend_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.customer_spend_segments(_t(spark, tables_dir, "purchases"),
                                              _t(spark, tables_dir, "customers"))


# --- exposure networks ------------------------------------------------------------

def contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return networks.contact_counts(_t(spark, tables_dir, "seating"))


def multi_hop_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return networks.multi_hop_exposure(_t(spark, tables_dir, "seating"),
                                       _t(spark, tables_dir, "reports"))


def exposure_hop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return networks.exposure_hop_counts(_t(spark, tables_dir, "seating"),
                                        _t(spark, tables_dir, "reports"))


def seating_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return networks.seating_components(_t(spark, tables_dir, "seating"))
