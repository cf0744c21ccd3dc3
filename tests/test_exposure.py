"""Contact-tracing jobs: DuckDB SQL over the tables, and hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from seatledger import jobs, schemas
from seatledger.plans import exposure as X
from tests.support import (assert_same_multiset, duck_for, duck_rows, scale_dir, spark_rows)

CASES = [
    ("sick_attendees", X.SICK_ATTENDEES_SQL),
    ("reported_attendees", X.REPORTED_ATTENDEES_SQL),
    ("exposed_attendees", X.EXPOSED_ATTENDEES_SQL),
    ("table_status", X.TABLE_STATUS_SQL),
    ("exposed_by_reports", X.EXPOSED_BY_REPORTS_SQL),
    ("roster_without_tests", X.ROSTER_WITHOUT_TESTS_SQL),
    ("reports_from_tests", X.REPORTS_FROM_TESTS_SQL),
    ("sick_prevalence", X.SICK_PREVALENCE_SQL),
    ("table_exposure_summary", X.TABLE_EXPOSURE_SUMMARY_SQL),
    ("first_reports", X.FIRST_REPORTS_SQL),
    ("orphan_reports", X.ORPHAN_REPORTS_SQL),
    ("unreported_sick", X.UNREPORTED_SICK_SQL),
    ("test_value_profile", X.TEST_VALUE_PROFILE_SQL),
    ("report_value_profile", X.REPORT_VALUE_PROFILE_SQL),
    ("people_at_several_tables", X.PEOPLE_AT_SEVERAL_TABLES_SQL),
    ("roster_reconciliation", X.ROSTER_RECONCILIATION_SQL),
    ("report_arrival_lag", X.REPORT_ARRIVAL_LAG_SQL),
    ("exposure_timeline", X.EXPOSURE_TIMELINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql):
    tables = scale_dir(scale) if scale != "odd" else _odd_dir()
    assert_same_multiset(spark_rows(getattr(jobs, name)(spark, tables)),
                         duck_rows(duck_for(tables), sql))


def _odd_dir():
    import os
    return os.path.join(os.path.dirname(scale_dir("sf0.01")), "odd")


# Invented rows for the tests: a repeated row, null and unknown test values, an
# unreported sick person, and reports that repeat, say not-sick, name nobody or
# have no id.  White space and a tab around values must be trimmed away.
EDGE_ATTENDEES = [
    ("1", "A", "red", "sick"), ("2", "B", "red", " sick"), ("3", "C", "red", "not-sick"),
    ("3", "C", "red", "not-sick\t"), ("4", "D", "green", "not-sick"), ("5", "E", "blue", "sick"),
    ("6", "F", "gold", "not-sick"), ("7", "G", "gold", None), ("8", "H", " red", "pending"),
    ("9", "I", "red", "Sick"),
]
EDGE_REPORTS = [("1", "sick"), ("1", "sick"), ("5", "sick"), ("7", "not-sick"), ("99", "sick"),
                (None, "sick"), (" 6 ", "positive")]


@pytest.fixture
def edge(spark):
    attendees = spark.createDataFrame(EDGE_ATTENDEES, schemas.ATTENDEES)
    seating = attendees.drop("pi_test")
    reports = spark.createDataFrame(
        [(i, t, None, None) for i, t in EDGE_REPORTS], schemas.REPORTS)
    return attendees, seating, reports


def ids(df):
    return sorted(r.pi_id for r in df.collect())


def test_edge_sick_and_reported(edge):
    attendees, seating, reports = edge
    assert ids(X.sick_attendees(attendees)) == ["1", "2", "5"]
    assert ids(X.reported_attendees(seating, reports)) == ["1", "1", "5", "6", "7"]


def test_edge_exposed_attendees_counts_repeats_once(edge):
    attendees, _, _ = edge
    rows = X.exposed_attendees(attendees).collect()
    assert [(r.pi_id, r.pi_table, r.pi_test) for r in rows] == [("3", "red", "not-sick")]


def test_edge_table_status(edge):
    attendees, _, _ = edge
    got = {r.pi_table: (r.num_people, r.flag) for r in X.table_status(attendees).collect()}
    assert got == {"red": (6, "concern"), "green": (1, "healthy"), "blue": (1, "concern"),
                   "gold": (2, "concern")}
    assert sum(n for n, _ in got.values()) == len(EDGE_ATTENDEES)


def test_edge_exposed_by_reports(edge):
    _, seating, reports = edge
    assert ids(X.exposed_by_reports(seating, reports)) == ["2", "3", "8", "9"]


def test_edge_prevalence_and_summary(edge):
    attendees, _, _ = edge
    row = X.sick_prevalence(attendees).first()
    assert (row.n_people, row.n_sick) == (9, 3)
    assert row.pct_sick == pytest.approx(100 * 3 / 9)
    summary = {r.pi_table: (r.num_sick, r.num_healthy, r.num_other)
               for r in X.table_exposure_summary(attendees).collect()}
    assert summary == {"red": (2, 1, 2), "blue": (1, 0, 0)}


def test_prevalence_of_empty_roster(spark):
    row = X.sick_prevalence(spark.createDataFrame([], schemas.ATTENDEES)).first()
    assert (row.n_people, row.n_sick, row.pct_sick) == (0, 0, None)


def test_edge_orphans_and_unreported(edge):
    attendees, seating, reports = edge
    orphans = sorted((r.pi_id or "") for r in X.orphan_reports(reports, seating).collect())
    assert orphans == ["", "99"]
    assert ids(X.unreported_sick(attendees, reports)) == ["2"]


def test_preview_is_contained_in_sick_list(spark, sf001):
    preview = spark_rows(jobs.preview_sick_attendees(spark, sf001))
    full = spark_rows(jobs.sick_attendees(spark, sf001))
    assert len(preview) == min(10, len(full))
    assert all(row in full for row in preview)


def test_roster_laws(spark, sf001):
    attendees = jobs._t(spark, sf001, "attendees")
    assert jobs.roster_without_tests(spark, sf001).count() == attendees.count()
    assert jobs.reports_from_tests(spark, sf001).count() == jobs.sick_attendees(spark, sf001).count()
    total = jobs.test_value_profile(spark, sf001).agg(F.sum("num_rows")).first()[0]
    assert total == attendees.count()


def test_timeline_adds_up_to_exposed_people(spark, sf001):
    total = jobs.exposure_timeline(spark, sf001).agg(F.sum("num_newly_exposed")).first()[0]
    exposed = jobs.exposed_by_reports(spark, sf001).select("pi_id").distinct().count()
    assert total == exposed
