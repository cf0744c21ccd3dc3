"""The call list and outbreak probabilities against DuckDB and plain Python."""

import math
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from seatledger import jobs
from seatledger.plans import risk as R
from tests.support import assert_same_sequence, data_root, duck_for, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_list_matches_duckdb(spark, scale):
    tables = os.path.join(data_root(), scale)
    found = spark_rows(jobs.exposure_call_list(spark, tables))
    assert_same_sequence(found, duck_rows(duck_for(tables), R.EXPOSURE_CALL_LIST_SQL))
    assert {r[0] for r in found} == {r.pi_id for r in jobs.exposed_by_reports(spark, tables).collect()}


def test_people_at_many_tables_and_a_hall(spark):
    """A third of everyone sits in a hall; some sit at a few or at very many tables."""
    rng = random.Random(2)
    seats = [(str(i), "", "hall") for i in range(0, 300, 3)]
    for i in range(300):
        for _ in range(1 if i % 4 else rng.choice([2, 3, 4, 14])):
            seats.append((str(i), "", f"t{rng.randrange(25)}"))
    reported = [str(i) for i in range(300) if i % 5 == 0 or i % 12 == 1]
    seating = spark.createDataFrame(seats, "pi_id string, pi_name string, pi_table string")
    reports = spark.createDataFrame([(i, None) for i in reported], "pi_id string, reported_at timestamp")
    at = {}
    for person, _, table in seats:
        at.setdefault(table, set()).add(person)
    met = {}
    for people in at.values():
        for person in people - set(reported):
            met.setdefault(person, set()).update(people & set(reported))
    found = {r.pi_id: r.num_reported for r in R.exposure_call_list(seating, reports).collect()}
    assert found == {person: len(others) for person, others in met.items() if others}


def _exact_chance(k, n, share):
    below = sum(math.comb(n, i) * share**i * (1 - share)**(n - i) for i in range(k))
    return float(1 - below)


def test_chance_of_at_least(spark):
    cases = [(k, n, share) for n in (1, 8, 21, 300) for share in (0.001, 0.05, 0.5, 0.97)
             for k in {0, 1, n // 20, n // 2, n - 1, n}]
    rows = spark.createDataFrame(cases, "k long, n long, s double").select(
        "k", "n", "s", R.chance_of_at_least(F.col("k"), F.col("n"), F.col("s")).alias("p"))
    for row in rows.collect():
        exact = _exact_chance(row.k, row.n, Fraction(row.s))
        assert row.p == pytest.approx(exact, rel=1e-9, abs=1e-300), row


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outbreak_tables(spark, scale):
    tables = os.path.join(data_root(), scale)
    people, sick = {}, set()
    for r in R.trimmed_roster(jobs._t(spark, tables, "attendees")).collect():
        people.setdefault(r.pi_table, set()).add(r.pi_id)
        if r.pi_test == "sick":
            sick.add(r.pi_id)
    share = Fraction(len(sick), len(set().union(*people.values())))
    found = jobs.outbreak_tables(spark, tables).collect()
    assert len(found) == len(people)
    for r in found:
        own = people[r.pi_table]
        assert (r.num_people, r.num_sick) == (len(own), len(own & sick))
        assert r.expected_sick == pytest.approx(float(len(own) * share))
        assert r.p_value == pytest.approx(_exact_chance(r.num_sick, r.num_people, share), rel=1e-8)
