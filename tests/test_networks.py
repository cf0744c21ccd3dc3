"""Graph jobs against breadth-first search and union-find in plain Python."""

import os
from collections import Counter

import duckdb
import pytest

from seatledger import jobs, schemas
from seatledger.operators import graph
from seatledger.plans import networks as N
from tests import plain_graph as G
from tests.support import assert_same_multiset, duck_for, duck_rows, scale_dir, spark_rows


def _dir(scale):
    return os.path.join(os.path.dirname(scale_dir("sf0.01")), "odd") if scale == "odd" \
        else scale_dir(scale)


def _inputs(tables):
    seating = duckdb.sql(f"SELECT pi_id, pi_name, pi_table FROM '{tables}/seating.parquet'")
    reports = duckdb.sql(f"SELECT pi_id FROM '{tables}/reports.parquet'")
    return seating.fetchall(), [r[0] for r in reports.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_counts(spark, scale):
    tables = _dir(scale)
    seating, _ = _inputs(tables)
    got = spark_rows(jobs.contact_counts(spark, tables))
    assert_same_multiset(got, G.contact_counts(seating))
    assert_same_multiset(got, duck_rows(duck_for(tables), N.CONTACT_COUNTS_SQL))


def test_contact_counts_direct_route_agrees(spark):
    tables = _dir("odd")
    seating = jobs._t(spark, tables, "seating")
    edges = graph.seat_edges(N.trimmed_seating(seating))
    assert_same_multiset(spark_rows(graph.contact_counts(edges, max_subset_tables=1)),
                         spark_rows(graph.contact_counts(edges)))


def test_contact_counts_with_a_hall_and_many_tables(spark):
    # Invented seating for the test: a hall of 40 people, one person at 12 tables,
    # and people sharing two tables with each other.
    rows = [(f"h{i}", "n", "hall") for i in range(40)]
    rows += [("wide", "n", f"t{i:02d}") for i in range(12)] + [("wide", "n", "hall")]
    rows += [("p", "n", "t00"), ("p", "n", "t01"), ("q", "n", "t00"), ("q", "n", "t01"),
             ("r", "n", "t05"), ("h1", "n", "t05")]
    seating = spark.createDataFrame(rows, schemas.SEATING)
    assert_same_multiset(spark_rows(N.contact_counts(seating)), G.contact_counts(rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_multi_hop_and_hop_counts(spark, scale):
    tables = _dir(scale)
    seating, reports = _inputs(tables)
    expected = G.hop_distances(seating, reports)
    assert_same_multiset(spark_rows(jobs.multi_hop_exposure(spark, tables)), expected)
    counts = Counter(h for _, h in expected)
    assert_same_multiset(spark_rows(jobs.exposure_hop_counts(spark, tables)),
                         list(counts.items()))


def test_one_hop_equals_exposed_by_reports(spark, sf001):
    hops = {r.pi_id for r in jobs.multi_hop_exposure(spark, sf001).where("hops = 1").collect()}
    exposed = {r.pi_id for r in jobs.exposed_by_reports(spark, sf001).collect()}
    assert hops == exposed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components(spark, scale):
    tables = _dir(scale)
    seating, _ = _inputs(tables)
    assert_same_multiset(spark_rows(jobs.seating_components(spark, tables)),
                         G.components(seating))


def test_long_chain(spark):
    # Invented seating for the test: a chain of 30 tables linked by people at two tables.
    rows = [(f"b{i:02d}", "n", f"t{i:02d}") for i in range(30)]
    rows += [(f"b{i:02d}", "n", f"t{i + 1:02d}") for i in range(29)]
    seating = spark.createDataFrame(rows, schemas.SEATING)
    reports = spark.createDataFrame([("b00", "sick", None, None)], schemas.REPORTS)
    assert_same_multiset(spark_rows(N.multi_hop_exposure(seating, reports)),
                         G.hop_distances(rows, ["b00"]))
    assert_same_multiset(spark_rows(N.seating_components(seating)), G.components(rows))
