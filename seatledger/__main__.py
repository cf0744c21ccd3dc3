"""Command line: run a job over a folder of tables and store or count its result.

    python -m seatledger list
    python -m seatledger run exposed_by_reports --tables /data/event --out /data/out/exposed
    python -m seatledger run ingest_purchase_uploads --tables /data/uploads --out /data/out/p
    python -m seatledger sql "SELECT count(*) FROM purchases" --tables /data/event --out /data/out/n

``run`` prints one JSON line with the job name, the number of result rows and where
they were written.  Upload ingestion jobs store one folder per outcome (``outcome=kept``
and one for each reason of the quarantine) and report how many lines were read, dropped,
quarantined and kept.  ``sql`` does the same for the result of a query over the tables.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from seatledger import jobs
from seatledger.plans import uploads
from seatledger.session import build_session, job_folder
from seatledger.sources.csv_files import write_parquet
from seatledger.sources.tables import path_exists, read_table, sql_over_tables
from seatledger.streaming import jobs as streams


def job_names() -> list[str]:
    names = []
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith(("_", "start_")):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    names.append(name)
    return sorted(names)


def resolve(name: str):
    if name not in job_names():
        raise SystemExit(f"unknown job {name!r}; see `python -m seatledger list`")
    return getattr(streams if name.startswith("stream_") else jobs, name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seatledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    sql = sub.add_parser("sql", help="run an SQL query over the tables")
    sql.add_argument("query")
    for command in (run, sql):
        command.add_argument("--tables", required=True,
                             help="folder holding <table>.parquet inputs")
        command.add_argument("--out", help="folder to write the result to as Parquet")
        command.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    if args.command == "sql":
        name, job = "sql", lambda spark, tables: sql_over_tables(spark, tables, args.query)
    else:
        name, job = args.job, resolve(args.job)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(f"seatledger-{name}", master=args.master)
    if args.out and path_exists(spark, args.out):
        if started_here:
            spark.stop()
        raise SystemExit(f"{args.out} already exists; results are never written over, "
                         "so name a new folder")
    report = {"job": name}
    if name.startswith("ingest_"):
        parsed = getattr(uploads, name)(read_table(spark, args.tables, "upload_lines"))
        report["out"] = args.out or job_folder(spark, name)
        report["lines"] = parsed.store(report["out"])[1]
        report["rows"] = report["lines"]["lines_kept"]
    elif args.out:
        report["rows"] = write_parquet(job(spark, args.tables), args.out)
        report["out"] = args.out
    else:
        report["rows"] = job(spark, args.tables).count()
    print(json.dumps(report, default=str))
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
