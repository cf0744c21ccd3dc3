"""Hand-built rows pinning down rules that the tables rarely exercise."""

from datetime import datetime

from seatledger import schemas
from seatledger.plans import exposure, quality


def test_latest_version_prefers_the_most_delivered_then_most_complete(spark):
    # Invented customer rows for the test: customer 1 has a version delivered twice
    # and one delivered once; customer 2's versions tie on copies, one has a null.
    rows = [(1, "Ann", 30, "old street", 100.0), (1, "Ann", 30, "new street", 120.0),
            (1, "Ann", 30, "new street", 120.0), (2, "Bo", None, "x", 50.0),
            (2, "Bo", 41, "x", 50.0)]
    latest = {r.CustID: r for r in quality.customer_latest_version(
        spark.createDataFrame(rows, schemas.CUSTOMERS)).collect()}
    assert (latest[1].Address, latest[1].num_versions, latest[1].num_rows) == ("new street", 2, 3)
    assert (latest[2].Age, latest[2].num_versions, latest[2].num_rows) == (41, 2, 2)


def test_table_lists_sort_by_code_point(spark):
    # Invented seating for the test: table names mixing case and non-ASCII letters.
    rows = [("7", "P", "b"), ("7", "P", "Z"), ("7", "P", "é"), ("7", "P", "a "), ("7", "P", "a")]
    result = exposure.people_at_several_tables(spark.createDataFrame(rows, schemas.SEATING))
    row = result.first()
    assert row.num_tables == 4 and row.tables == sorted(["b", "Z", "é", "a"])


def test_report_lag_truncates_toward_zero(spark):
    reported = datetime(2026, 3, 2, 12, 0, 0)
    rows = [("1", "sick", reported, datetime(2026, 3, 2, 12, 0, 1, 900000)),
            ("2", "sick", reported, datetime(2026, 3, 3, 12, 0, 0, 500000)),
            ("3", "sick", reported, datetime(2026, 3, 2, 11, 59, 58, 500000))]
    row = exposure.report_arrival_lag(spark.createDataFrame(rows, schemas.REPORTS)).first()
    # Lags are 1, 86,400 and -1 seconds; only lags above one day count as late.
    assert (row.num_reports, row.max_lag_seconds, row.num_late) == (3, 86400, 0)


def _purchases(spark, rows):
    return spark.createDataFrame(
        [(i, c, t, 1, "x", datetime(2026, 3, 2)) for i, (c, t) in enumerate(rows)],
        schemas.PURCHASES)


def test_purchase_share_threshold_is_inclusive(spark):
    from seatledger.plans import spending
    # Invented purchases for the test: 100 rows with a customer, customer 7 holds
    # exactly one of them (exactly 1%), and one row has no customer.
    rows = [(1, 1.0)] * 98 + [(7, 1.0), (8, 1.0), (None, 1.0)]
    shares = {r.CustID: (r.num_purchases, r.share) for r in spending.customer_purchase_share(
        _purchases(spark, rows)).collect()}
    assert shares[7] == (1, 0.01) and shares[8] == (1, 0.01) and shares[1] == (98, 0.98)
    assert None not in shares


def test_top_spenders_break_ties_by_customer(spark):
    from seatledger.plans import spending
    rows = [(5, 10.10), (5, 20.10), (3, 30.20), (9, 30.20), (4, 1.0), (2, None)]
    top = [tuple(r) for r in spending.top_customers_by_spend(_purchases(spark, rows), k=3)
           .collect()]
    assert top == [(1, 3, 30.2), (2, 5, 30.2), (3, 9, 30.2)]
