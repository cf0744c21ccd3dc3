"""Purchase analytics: DuckDB SQL, ordering, exact money and approximate-result bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatledger import jobs, schemas
from seatledger.operators.order_stats import exact_rank_value
from seatledger.plans import quality as Q
from seatledger.plans import spending as S
from tests.support import (assert_same_multiset, assert_same_sequence, duck_for, duck_rows,
                           scale_dir, spark_rows)

UNORDERED = ["small_purchases", "cohort_spend", "customer_spend_totals", "monthly_customer_spend",
             "daily_purchase_totals", "hourly_purchase_totals", "spend_by_age_band", "customer_purchase_share",
             "distinct_purchases", "orphan_purchases"]
ORDERED = ["basket_size_stats", "overspenders", "top_overspenders", "overspenders_all_purchases",
           "top_customers_by_spend", "basket_size_exact_median"]
QUALITY = ["purchase_quality_report", "customer_quality_report", "customer_versions"]


def _dir(scale):
    return os.path.join(os.path.dirname(scale_dir("sf0.01")), "odd") if scale == "odd" \
        else scale_dir(scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", UNORDERED + QUALITY)
def test_matches_duckdb(spark, scale, name):
    module = Q if name in QUALITY else S
    tables = _dir(scale)
    assert_same_multiset(spark_rows(getattr(jobs, name)(spark, tables)),
                         duck_rows(duck_for(tables), getattr(module, name.upper() + "_SQL")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORDERED)
def test_matches_duckdb_in_order(spark, scale, name):
    tables = _dir(scale)
    assert_same_sequence(spark_rows(getattr(jobs, name)(spark, tables)),
                         duck_rows(duck_for(tables), getattr(S, name.upper() + "_SQL")))


# Invented rows for the tests: both age bounds, the 100.00 threshold, an even-sized
# median, an orphan purchase, a customer with no small purchase, spend exactly equal
# to salary, a refund and a repeated customer row.
EDGE_CUSTOMERS = [(1, "A", 18, "a", 100.00), (2, "B", 21, "b", 30.20), (3, "C", 22, "c", 20.00),
                  (4, "D", 17, "d", 500.00), (5, "E", 19, "e", 50.00), (6, "F", 30, "f", 5.00),
                  (6, "F", 30, "f", 5.00)]
EDGE_PURCHASES = [(1, 1, 100.00, 1), (2, 1, 60.00, 1), (3, 1, 100.01, 1), (4, 2, 10.10, 2),
                  (5, 2, 20.10, 2), (6, 3, 80.00, 1), (7, 4, 10.00, 1), (8, 5, 900.00, 3),
                  (9, 99, 50.00, 2), (10, 6, -2.00, 2), (11, 6, 4.00, 2), (12, None, 1.0, None)]


@pytest.fixture
def edge(spark):
    customers = spark.createDataFrame(EDGE_CUSTOMERS, schemas.CUSTOMERS)
    purchases = spark.createDataFrame(
        [(t, c, a, n, "x", None) for t, c, a, n in EDGE_PURCHASES], schemas.PURCHASES)
    return purchases, customers


def test_edge_small_purchases(edge):
    purchases, _ = edge
    got = sorted(r.TransID for r in S.small_purchases(purchases).collect())
    assert got == [1, 2, 4, 5, 6, 7, 9, 10, 11, 12]


def test_edge_cohort_and_overspenders(edge):
    purchases, customers = edge
    small = S.small_purchases(purchases)
    cohort = sorted(tuple(r) for r in S.cohort_spend(small, customers).collect())
    assert cohort == [(1, 18, 2, 160.0), (2, 21, 4, 30.2)]
    over = [tuple(r) for r in S.overspenders(small, customers).collect()]
    # Customer 2 spends 10.10 + 20.10 = 30.20, not more than the salary 30.20; customer 6
    # has two identical rows, so each purchase counts twice: 2 * (4.00 - 2.00) = 4.00.
    assert over == [(1, 100.0, "a", 160.0, 60.0), (3, 20.0, "c", 80.0, 60.0)]


def test_edge_basket_medians(edge):
    purchases, _ = edge
    small = S.small_purchases(purchases)
    stats = [tuple(r) for r in S.basket_size_stats(small).collect()]
    assert stats[0][0] is None
    assert stats[1] == (1, 60.0, 10.0, 100.0, 4)
    assert stats[2] == (2, 10.1, -2.0, 50.0, 5)
    exact = [tuple(r) for r in S.basket_size_exact_median(purchases).collect()]
    assert exact[1] == (1, 80.0, 10.0, 100.01, 5)


def test_exact_rank_value_narrows_to_the_same_answer(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=5000).round(4)
    groups = rng.integers(0, 3, size=5000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double")
    got = exact_rank_value(df, ["g"], "v", F.expr("(n + 1) div 2"), max_candidates=50, cuts=8)
    for row in got.collect():
        ordered = np.sort(values[groups == row.g])
        assert row.value == ordered[math.ceil(len(ordered) / 2) - 1]


def test_approx_daily_distinct_within_bound(spark, sf001):
    approx = {r.purchase_date: (r.num_purchases, r.approx_customers)
              for r in jobs.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = {r.purchase_date: (r.num_purchases, r.num_customers)
             for r in jobs.daily_purchase_totals(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, (n, estimate) in approx.items():
        assert n == exact[day][0]
        assert abs(estimate - exact[day][1]) <= math.ceil(0.1 * exact[day][1])


def _rank_ok(sorted_values, value, fraction, tolerance):
    n = len(sorted_values)
    target = math.ceil(fraction * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= tolerance for r in ranks)


def test_approx_quartiles_within_bound(spark, sf001, duck001):
    rows = duck_rows(duck001, """SELECT floor(c.Age / 10) * 10, p.TransTotal FROM purchases p
                                 JOIN customers c USING (CustID) WHERE p.TransTotal IS NOT NULL""")
    by_band = {}
    for band, total in rows:
        by_band.setdefault(None if band is None else int(band), []).append(total)
    for r in jobs.approx_spend_quartiles_by_age_band(spark, sf001).collect():
        values = sorted(by_band[r.age_band])
        assert r.n == len(values)
        for fraction, value in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _rank_ok(values, value, fraction, len(values) / 1000)


def test_approx_customer_quantiles_within_bound(spark, sf001):
    spends = sorted(r.total_spent for r in jobs.customer_spend_totals(spark, sf001)
                    .where(F.col("total_spent").isNotNull()).collect())
    row = jobs.approx_customer_spend_quantiles(spark, sf001).first()
    assert row.n_customers == len(spends)
    for fraction, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert _rank_ok(spends, value, fraction, len(spends) / 1000)


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    from datetime import datetime
    from seatledger.sources.csv_files import read_csv, write_csv
    # Invented descriptions for the test: spaces at the ends, commas, quotes, a tab,
    # non-ASCII letters, an empty string and a null.
    texts = [" lead", "trail ", "a, b", 'say "hi"', "tab\tin", "Süel ñ", "", None, "line\nbreak"]
    rows = [(i, i, 0.1 * i, i, t, datetime(2026, 3, 2, 1, 2, 3, 456789 + i))
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    assert write_csv(df, scratch + "/out") == len(rows)
    back = read_csv(spark, scratch + "/out", schemas.PURCHASES)
    assert_same_multiset(spark_rows(back), spark_rows(df), digits=12)
    empty = spark.createDataFrame([], schemas.PURCHASES)
    write_csv(empty, scratch + "/empty")
    assert read_csv(spark, scratch + "/empty", schemas.PURCHASES).count() == 0


def test_small_purchases_job_round_trip(spark, sf001, duck001):
    assert_same_multiset(spark_rows(jobs.small_purchases_csv_round_trip(spark, sf001)),
                         duck_rows(duck001, S.SMALL_PURCHASES_SQL), digits=12)


def test_latest_version_keeps_one_row_per_customer(spark, sf001):
    latest = jobs.customer_latest_version(spark, sf001)
    customers = jobs._t(spark, sf001, "customers")
    assert latest.count() == latest.select("CustID").distinct().count()
    assert latest.count() == customers.select("CustID").distinct().count()
    assert latest.agg(F.sum("num_rows")).first()[0] == customers.count()


def test_upsert_replaces_and_adds(spark):
    current = spark.createDataFrame([(1, "A", 30, "a", 10.0), (2, "B", 40, "b", 20.0)],
                                    schemas.CUSTOMERS)
    updates = spark.createDataFrame([(2, "B", 41, "b2", 25.0), (3, "C", 50, "c", 30.0)],
                                    schemas.CUSTOMERS)
    merged = sorted(tuple(r) for r in Q.upsert_customers(current, updates).collect())
    assert merged == [(1, "A", 30, "a", 10.0), (2, "B", 41, "b2", 25.0), (3, "C", 50, "c", 30.0)]
