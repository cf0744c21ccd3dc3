"""The command line lists jobs, runs one, reports counts and never writes over output."""

import json

import pytest

from seatledger.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "exposed_by_reports" in listed


def test_runs_a_job_and_refuses_existing_output(spark, sf001, scratch, capsys):
    out = f"{scratch}/status"
    assert main(["run", "table_status", "--tables", sf001, "--out", out]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"] == spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["run", "table_status", "--tables", sf001, "--out", out])


def test_ingest_reports_line_counts(spark, sf001, capsys):
    assert main(["run", "ingest_purchase_uploads", "--tables", sf001]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    lines = report["lines"]
    assert lines["lines_read"] == (lines["lines_dropped"] + lines["lines_quarantined"]
                                   + lines["lines_kept"])
    assert report["rows"] == lines["lines_kept"]


def test_runs_sql_over_the_tables(spark, sf001, scratch, capsys):
    out = f"{scratch}/ids"
    query = "SELECT DISTINCT CustID FROM customers WHERE CustID IS NOT NULL"
    assert main(["sql", query, "--tables", sf001, "--out", out]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report == {"job": "sql", "rows": spark.read.parquet(out).count(), "out": out}
