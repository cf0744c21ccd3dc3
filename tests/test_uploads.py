"""Upload ingestion: DuckDB SQL over the tables, a brute-force parser, and odd lines."""

import os

import duckdb
import pytest

from seatledger import jobs, schemas
from seatledger.plans import uploads as U
from tests.plain_csv import ingest_by_hand
from tests.support import assert_same_multiset, duck_for, duck_rows, scale_dir, spark_rows

PLAIN = ["ingest_attendee_uploads", "ingest_seating_uploads", "ingest_report_uploads",
         "upload_file_profile", "upload_table_status", "upload_exposed_by_reports"]


def _dir(scale):
    return os.path.join(os.path.dirname(scale_dir("sf0.01")), "odd") if scale == "odd" \
        else scale_dir(scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", PLAIN)
def test_matches_duckdb(spark, scale, name):
    tables = _dir(scale)
    assert_same_multiset(spark_rows(getattr(jobs, name)(spark, tables)),
                         duck_rows(duck_for(tables), getattr(U, name.upper() + "_SQL")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,file_name,fields", [
    ("ingest_customer_uploads", U.CUSTOMERS_FILE, U.CUSTOMER_FIELDS),
    ("ingest_purchase_uploads", U.PURCHASES_FILE, U.PURCHASE_FIELDS)])
def test_quoted_files_match_brute_force(spark, scale, name, file_name, fields):
    tables = _dir(scale)
    lines = duckdb.sql(f"SELECT source_file, line_no, value FROM "
                       f"'{tables}/upload_lines.parquet'").fetchall()
    expected = ingest_by_hand(lines, file_name, [(f.name, f.kind) for f in fields])
    assert_same_multiset(spark_rows(getattr(jobs, name)(spark, tables)), expected)


# Invented upload lines for the test, covering every fault the parsers must handle.
ODD_LINES = [
    (1, "up/b1/Purchases.csv", 1, "TransID,CustID,TransTotal,TransNumItems,TransDesc"),
    (2, "up/b1/Purchases.csv", 2, '1,10,5.50,2,"a, b" '),
    (3, "up/b1/Purchases.csv", 3, '2,10,N/A,2,plain'),
    (4, "up/b1/Purchases.csv", 4, '3,10,1.25,2,"open, never closed'),
    (5, "up/b1/Purchases.csv", 5, ' TransID,CustID,TransTotal,TransNumItems,TransDesc\t'),
    (6, "up/b1/Purchases.csv", 6, '   '),
    (7, "up/b1/Purchases.csv", 7, '0004, 10 ,,3, keep spaces \t'),
    (8, "up/b1/Purchases.csv", 8, '5,11,2.00'),
    (9, "up/b1/Purchases.csv", 9, '6,12,3.00,1,"say ""hi""",extra,fields'),
    (10, "up/b1/Purchases.csv", 10, '7,12,3.00,1,"x"y'),
    (11, "up/b1/Purchases.csv", 11, '8,12,3.,1,'),
    (12, "up/b1/MetaEvent.csv", 1, "pi_id,pi_name,pi_table,pi_test"),
    (13, "up/b1/MetaEvent.csv", 2, "007, Ann ,T1,sick\t"),
    (14, "up/b1/MetaEvent.csv", 3, "8,Bo,T1"),
    (15, "up/b1/MetaEvent.csv", 4, '9,"Cy, Jr",T2,not-sick'),
]


@pytest.fixture
def odd_lines(spark):
    return spark.createDataFrame(ODD_LINES, schemas.UPLOAD_LINES)


def test_quoted_parser_on_odd_lines(odd_lines, scratch):
    result, counts = U.ingest_purchase_uploads(odd_lines).store(f"{scratch}/odd_purchases")
    rows = {r.line_no: tuple(r)[2:] for r in result.rows.collect()}
    assert rows == {
        2: (1, 10, 5.5, 2, "a, b"),
        7: (4, 10, None, 3, " keep spaces \t"),
        8: (5, 11, 2.0, None, None),
        9: (6, 12, 3.0, 1, 'say "hi"'),
        11: (8, 12, 3.0, 1, None),
    }
    quarantined = {r.line_no: r.reason for r in result.quarantine.collect()}
    assert quarantined == {3: "bad number", 4: "bad quoting", 10: "bad quoting"}
    assert counts == {"lines_read": 11, "lines_dropped": 3, "lines_quarantined": 3,
                      "lines_kept": 5}
    expected = ingest_by_hand([(f, n, v) for _, f, n, v in ODD_LINES], U.PURCHASES_FILE,
                                [(f.name, f.kind) for f in U.PURCHASE_FIELDS])
    assert_same_multiset([(r.source_file, r.line_no) + tuple(r)[2:]
                          for r in result.rows.collect()], expected)


def test_plain_parser_on_odd_lines(odd_lines):
    result = U.ingest_attendee_uploads(odd_lines)
    rows = sorted(tuple(r)[1:] for r in result.rows.collect())
    # Quotes mean nothing in these files, so the quoted comma splits the name.
    assert rows == [(2, "007", "Ann", "T1", "sick"), (4, "9", '"Cy', 'Jr"', "T2")]
    assert [r.line_no for r in result.quarantine.collect()] == [3]


def test_file_profile_law(spark, sf001):
    for r in jobs.upload_file_profile(spark, sf001).collect():
        assert r.header_lines + r.blank_lines + r.data_lines == r.num_lines
        assert r.header_lines >= 1
