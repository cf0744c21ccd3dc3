"""Every job runs on empty tables and returns an empty result (or its zero row)."""

import tempfile

import pytest

from seatledger import jobs, schemas
from seatledger.__main__ import job_names
from seatledger.streaming import jobs as streams

# Jobs whose result is one summary row, or one row per check or fold, even without data.
ONE_ROW_OR_MORE = {"sick_prevalence", "purchase_total_regression",
                   "approx_customer_spend_quantiles", "purchase_quality_report",
                   "customer_quality_report", "regression_cross_validation"}


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="seatledger-empty-")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", job_names())
def test_job_on_empty_tables(spark, empty_tables, name):
    job = getattr(streams if name.startswith("stream_") else jobs, name)
    rows = job(spark, empty_tables).collect()
    if name not in ONE_ROW_OR_MORE:
        assert rows == []


def test_regression_on_empty_tables_reports_one_empty_model(spark, empty_tables):
    row = jobs.purchase_total_regression(spark, empty_tables).collect()
    assert len(row) == 1 and (row[0].n_train, row[0].n_test) == (0, 0)
    assert row[0].intercept is None and row[0].rmse is None
