"""Contact tracing over event seating.

People share a contact when they sit at the same table.  The roster with test
results (``attendees``) answers who is sick and who sat with them; the roster
without results (``seating``) plus the illness ``reports`` answer the same
question when results are only known from reports.

Every text field is trimmed of Unicode white space first and compared as exact,
case-sensitive text, so ids like '007' and '7' differ and only the exact values
'sick' and 'not-sick' count as those results.

Scale notes: "at a table with a sick person" is a left-semi join against the set
of exposed tables, never a per-table collection.  A standing hall table can hold a
large share of all people; adaptive execution splits that skewed join partition,
and broadcasts the exposed-table set only when its measured size is small.
Aggregations per table are two-phase (partial on the map side), so a hot table
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.text import label_when, strip_columns, strip_ws
from seatledger.functions.timeparts import seconds_between, utc_date
from seatledger.operators.skew import balanced_join
from seatledger.plans.sqltext import (ATTENDEES_TRIMMED, REPORTS_TRIMMED, SEATING_TRIMMED,
                                      strip_sql, utc_date_sql)
from seatledger.schemas import ROSTER_COLUMNS, SEATING_COLUMNS

SICK = "sick"
NOT_SICK = "not-sick"


def is_sick(c: str = "pi_test") -> Column:
    """True only for exactly 'sick'; null tests are false, not null."""
    return F.coalesce(F.col(c) == F.lit(SICK), F.lit(False))


def is_healthy(c: str = "pi_test") -> Column:
    return F.col(c).eqNullSafe(F.lit(NOT_SICK))


def trimmed_roster(attendees: DataFrame) -> DataFrame:
    return strip_columns(attendees.select(*ROSTER_COLUMNS), ROSTER_COLUMNS)


def trimmed_seating(seating: DataFrame) -> DataFrame:
    return strip_columns(seating.select(*SEATING_COLUMNS), SEATING_COLUMNS)


def reported_ids(reports: DataFrame) -> DataFrame:
    """Distinct trimmed, non-null report ids (any report value counts)."""
    return (reports.select(strip_ws("pi_id").alias("pi_id"))
            .where(F.col("pi_id").isNotNull())
            .distinct())


# --- roster with results -------------------------------------------------------

def sick_attendees(attendees: DataFrame) -> DataFrame:
    """Every roster row whose trimmed test is exactly 'sick', repeats kept."""
    return trimmed_roster(attendees).where(is_sick())


SICK_ATTENDEES_SQL = f"""
SELECT pi_id, pi_name, pi_table, pi_test FROM {ATTENDEES_TRIMMED} a WHERE pi_test = 'sick'
"""


def preview_sick_attendees(attendees: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the sick list, as a quick look; no order is implied."""
    return sick_attendees(attendees).limit(n)


def roster_without_tests(attendees: DataFrame) -> DataFrame:
    """The disclosure-free roster: every row, trimmed, without the test result."""
    return trimmed_roster(attendees).select(*SEATING_COLUMNS)


ROSTER_WITHOUT_TESTS_SQL = f"SELECT pi_id, pi_name, pi_table FROM {ATTENDEES_TRIMMED} a"


def reports_from_tests(attendees: DataFrame) -> DataFrame:
    """One positive report (id, 'sick') per sick roster row."""
    return sick_attendees(attendees).select("pi_id", "pi_test")


REPORTS_FROM_TESTS_SQL = f"SELECT pi_id, pi_test FROM {ATTENDEES_TRIMMED} a WHERE pi_test = 'sick'"


def exposed_attendees(attendees: DataFrame) -> DataFrame:
    """Distinct 'not-sick' rows seated at a table with at least one 'sick' row."""
    roster = trimmed_roster(attendees)
    exposed_tables = roster.where(is_sick()).select("pi_table").distinct()
    return (balanced_join(roster.where(is_healthy()), exposed_tables, "pi_table", "left_semi")
            .select(*ROSTER_COLUMNS)
            .distinct())


EXPOSED_ATTENDEES_SQL = f"""
SELECT DISTINCT pi_id, pi_name, pi_table, pi_test FROM {ATTENDEES_TRIMMED} a
WHERE pi_test = 'not-sick'
  AND pi_table IN (SELECT pi_table FROM {ATTENDEES_TRIMMED} s WHERE pi_test = 'sick')
"""


def table_status(attendees: DataFrame) -> DataFrame:
    """Rows per table, flagged 'healthy' only when every row is exactly 'not-sick'."""
    return (trimmed_roster(attendees)
            .groupBy("pi_table")
            .agg(F.count(F.lit(1)).alias("num_people"),
                 F.bool_and(is_healthy()).alias("all_healthy"))
            .select("pi_table", "num_people",
                    label_when(F.col("all_healthy"), "healthy", "concern").alias("flag")))


TABLE_STATUS_SQL = f"""
SELECT pi_table, count(*) AS num_people,
       CASE WHEN bool_and(coalesce(pi_test = 'not-sick', false)) THEN 'healthy' ELSE 'concern' END
         AS flag
FROM {ATTENDEES_TRIMMED} a GROUP BY pi_table
"""


def sick_prevalence(attendees: DataFrame) -> DataFrame:
    """Distinct people, distinct people with a 'sick' row, and the percentage sick."""
    per_person = (trimmed_roster(attendees)
                  .groupBy("pi_id")
                  .agg(F.max(is_sick().cast("int")).alias("sick")))
    totals = per_person.agg(F.count(F.lit(1)).alias("n_people"),
                            F.coalesce(F.sum("sick"), F.lit(0)).cast("long").alias("n_sick"))
    return totals.select(
        "n_people", "n_sick",
        F.when(F.col("n_people") > 0,
               F.lit(100.0) * F.col("n_sick") / F.col("n_people")).alias("pct_sick"))


SICK_PREVALENCE_SQL = f"""
SELECT count(DISTINCT pi_id) AS n_people,
       count(DISTINCT CASE WHEN pi_test = 'sick' THEN pi_id END) AS n_sick,
       CASE WHEN count(DISTINCT pi_id) > 0
            THEN 100.0 * count(DISTINCT CASE WHEN pi_test = 'sick' THEN pi_id END)
                 / count(DISTINCT pi_id) END AS pct_sick
FROM {ATTENDEES_TRIMMED} a
"""


def table_exposure_summary(attendees: DataFrame) -> DataFrame:
    """Per table with a sick person: distinct sick, healthy and other people."""
    person_flags = (trimmed_roster(attendees)
                    .groupBy("pi_table", "pi_id")
                    .agg(F.max(is_sick().cast("int")).alias("s"),
                         F.max(is_healthy().cast("int")).alias("h"),
                         F.max((~is_sick() & ~is_healthy()).cast("int")).alias("o")))
    return (person_flags.groupBy("pi_table")
            .agg(F.sum("s").cast("long").alias("num_sick"),
                 F.sum("h").cast("long").alias("num_healthy"),
                 F.sum("o").cast("long").alias("num_other"))
            .where(F.col("num_sick") > 0))


TABLE_EXPOSURE_SUMMARY_SQL = f"""
SELECT pi_table,
       count(DISTINCT CASE WHEN pi_test = 'sick' THEN pi_id END) AS num_sick,
       count(DISTINCT CASE WHEN pi_test = 'not-sick' THEN pi_id END) AS num_healthy,
       count(DISTINCT CASE WHEN pi_test IS NULL OR pi_test NOT IN ('sick', 'not-sick')
                           THEN pi_id END) AS num_other
FROM {ATTENDEES_TRIMMED} a GROUP BY pi_table
HAVING count(DISTINCT CASE WHEN pi_test = 'sick' THEN pi_id END) > 0
"""


def test_value_profile(attendees: DataFrame) -> DataFrame:
    """Each raw test value as stored (null included), its trimmed form and row count."""
    return (attendees.groupBy(F.col("pi_test").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select("raw_value", strip_ws("raw_value").alias("trimmed_value"), "num_rows"))


TEST_VALUE_PROFILE_SQL = f"""
SELECT pi_test AS raw_value, {strip_sql('pi_test')} AS trimmed_value, count(*) AS num_rows
FROM attendees GROUP BY pi_test
"""


# --- roster without results plus reports ------------------------------------------

def reported_attendees(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """Seated people joined to each of their reports, with the reported value."""
    report_rows = (reports.select(strip_ws("pi_id").alias("pi_id"),
                                  strip_ws("pi_test").alias("pi_test"))
                   .where(F.col("pi_id").isNotNull()))
    # Reports are the side where one id can repeat very often, so they are the side to split.
    return (balanced_join(report_rows, trimmed_seating(seating), "pi_id", "inner")
            .select("pi_id", "pi_name", "pi_table", "pi_test"))


REPORTED_ATTENDEES_SQL = f"""
SELECT s.pi_id, s.pi_name, s.pi_table, r.pi_test
FROM {SEATING_TRIMMED} s JOIN {REPORTS_TRIMMED} r ON s.pi_id = r.pi_id
"""


def exposed_by_reports(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct seating rows of unreported people at a table where a reported person sits."""
    roster = trimmed_seating(seating)
    reported = reported_ids(reports)
    exposed_tables = (roster.join(reported, "pi_id", "left_semi")
                      .select("pi_table").distinct())
    unreported = roster.join(reported, "pi_id", "left_anti")
    return (balanced_join(unreported, exposed_tables, "pi_table", "left_semi")
            .select(*SEATING_COLUMNS)
            .distinct())


EXPOSED_BY_REPORTS_SQL = f"""
WITH s AS {SEATING_TRIMMED}, r AS (SELECT pi_id FROM {REPORTS_TRIMMED} x WHERE pi_id IS NOT NULL)
SELECT DISTINCT pi_id, pi_name, pi_table FROM s
WHERE pi_id NOT IN (SELECT pi_id FROM r)
  AND pi_table IN (SELECT pi_table FROM s WHERE pi_id IN (SELECT pi_id FROM r))
"""


def first_reports(reports: DataFrame) -> DataFrame:
    """One row per reported id: first report time, last arrival, report count, any 'sick'."""
    return (reports.select(strip_ws("pi_id").alias("pi_id"),
                           strip_ws("pi_test").alias("pi_test"),
                           "reported_at", "received_at")
            .where(F.col("pi_id").isNotNull())
            .groupBy("pi_id")
            .agg(F.min("reported_at").alias("first_reported_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.count(F.lit(1)).alias("num_reports"),
                 F.bool_or(is_sick()).alias("any_sick")))


FIRST_REPORTS_SQL = f"""
SELECT pi_id, min(reported_at) AS first_reported_at, max(received_at) AS last_received_at,
       count(*) AS num_reports, bool_or(coalesce(pi_test = 'sick', false)) AS any_sick
FROM {REPORTS_TRIMMED} r WHERE pi_id IS NOT NULL GROUP BY pi_id
"""


def orphan_reports(reports: DataFrame, seating: DataFrame) -> DataFrame:
    """Report rows whose trimmed id is null or names nobody on the seating roster."""
    seated = trimmed_seating(seating).select("pi_id").distinct()
    report_rows = reports.select(strip_ws("pi_id").alias("pi_id"),
                                 strip_ws("pi_test").alias("pi_test"), "reported_at", "received_at")
    return balanced_join(report_rows, seated, "pi_id", "left_anti")


ORPHAN_REPORTS_SQL = f"""
SELECT pi_id, pi_test, reported_at, received_at FROM {REPORTS_TRIMMED} r
WHERE pi_id IS NULL OR NOT EXISTS (SELECT 1 FROM {SEATING_TRIMMED} s WHERE s.pi_id = r.pi_id)
"""


def unreported_sick(attendees: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct ids with a 'sick' roster row and no report."""
    return (sick_attendees(attendees).select("pi_id").distinct()
            .join(reported_ids(reports), "pi_id", "left_anti"))


UNREPORTED_SICK_SQL = f"""
SELECT DISTINCT pi_id FROM {ATTENDEES_TRIMMED} a WHERE pi_test = 'sick'
  AND NOT EXISTS (SELECT 1 FROM {REPORTS_TRIMMED} r WHERE r.pi_id = a.pi_id)
"""


def report_arrival_lag(reports: DataFrame) -> DataFrame:
    """Per UTC report date: reports, the largest arrival lag and reports over a day late."""
    lag = seconds_between("reported_at", "received_at")
    return (reports.select(utc_date("reported_at").alias("report_date"), lag.alias("lag"))
            .groupBy("report_date")
            .agg(F.count(F.lit(1)).alias("num_reports"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.count_if(F.col("lag") > 86_400).alias("num_late")))


REPORT_ARRIVAL_LAG_SQL = f"""
SELECT {utc_date_sql('reported_at')} AS report_date, count(*) AS num_reports,
       max(trunc((epoch_us(received_at) - epoch_us(reported_at)) / 1000000))::BIGINT
         AS max_lag_seconds,
       count(*) FILTER (WHERE trunc((epoch_us(received_at) - epoch_us(reported_at)) / 1000000)
                        > 86400) AS num_late
FROM reports GROUP BY 1
"""


# --- roster consistency ----------------------------------------------------------------

def people_at_several_tables(seating: DataFrame) -> DataFrame:
    """People seated at two or more distinct tables, with the sorted list of tables."""
    return (trimmed_seating(seating).select("pi_id", "pi_table").distinct()
            .groupBy("pi_id")
            .agg(F.count(F.lit(1)).alias("num_tables"),
                 F.sort_array(F.collect_list("pi_table")).alias("tables"))
            .where(F.col("num_tables") >= 2))


PEOPLE_AT_SEVERAL_TABLES_SQL = f"""
SELECT pi_id, count(*) AS num_tables, list_sort(list(pi_table)) AS tables
FROM (SELECT DISTINCT pi_id, pi_table FROM {SEATING_TRIMMED} s) d
GROUP BY pi_id HAVING count(*) >= 2
"""


def roster_reconciliation(attendees: DataFrame, seating: DataFrame) -> DataFrame:
    """(id, name, table) triples present in only one of the two rosters."""
    with_results = trimmed_roster(attendees).select(*SEATING_COLUMNS).distinct()
    without_results = trimmed_seating(seating).distinct()
    only_attendees = with_results.exceptAll(without_results).withColumn("found_in",
                                                                         F.lit("attendees"))
    only_seating = without_results.exceptAll(with_results).withColumn("found_in",
                                                                      F.lit("seating"))
    return only_attendees.unionByName(only_seating)


ROSTER_RECONCILIATION_SQL = f"""
(SELECT pi_id, pi_name, pi_table, 'attendees' AS found_in FROM
   (SELECT pi_id, pi_name, pi_table FROM {ATTENDEES_TRIMMED} a
    EXCEPT SELECT pi_id, pi_name, pi_table FROM {SEATING_TRIMMED} s) x)
UNION ALL
(SELECT pi_id, pi_name, pi_table, 'seating' AS found_in FROM
   (SELECT pi_id, pi_name, pi_table FROM {SEATING_TRIMMED} s
    EXCEPT SELECT pi_id, pi_name, pi_table FROM {ATTENDEES_TRIMMED} a) y)
"""


def exposure_timeline(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """Per UTC date: unreported people first exposed by a report made that day.

    A person's exposure time is the earliest report time of any reported person
    seated at one of their tables.  It is found per table (the earliest report at
    the table) and then per person, so no pair of people is formed.  The counts add
    up to the number of distinct people in ``exposed_by_reports``.
    """
    roster = trimmed_seating(seating).select("pi_id", "pi_table").distinct()
    first_report = (reports.select(strip_ws("pi_id").alias("pi_id"), "reported_at")
                    .where(F.col("pi_id").isNotNull())
                    .groupBy("pi_id").agg(F.min("reported_at").alias("reported_at")))
    table_first = (roster.join(first_report, "pi_id")
                   .groupBy("pi_table").agg(F.min("reported_at").alias("exposed_at")))
    unreported = roster.join(first_report.select("pi_id"), "pi_id", "left_anti")
    person_first = (balanced_join(unreported, table_first, "pi_table")
                    .groupBy("pi_id").agg(F.min("exposed_at").alias("exposed_at")))
    return (person_first.groupBy(utc_date("exposed_at").alias("exposure_date"))
            .agg(F.count(F.lit(1)).alias("num_newly_exposed")))


EXPOSURE_TIMELINE_SQL = f"""
WITH s AS (SELECT DISTINCT pi_id, pi_table FROM {SEATING_TRIMMED} x),
r AS (SELECT pi_id, min(reported_at) AS reported_at FROM {REPORTS_TRIMMED} y
      WHERE pi_id IS NOT NULL GROUP BY pi_id),
t AS (SELECT s.pi_table, min(r.reported_at) AS exposed_at FROM s JOIN r USING (pi_id)
      GROUP BY s.pi_table),
p AS (SELECT s.pi_id, min(t.exposed_at) AS exposed_at FROM s JOIN t USING (pi_table)
      WHERE s.pi_id NOT IN (SELECT pi_id FROM r) GROUP BY s.pi_id)
SELECT {utc_date_sql('exposed_at')} AS exposure_date, count(*) AS num_newly_exposed
FROM p GROUP BY 1
"""


def report_value_profile(reports: DataFrame) -> DataFrame:
    """Each raw reported result as stored (null included), its trimmed form and row count."""
    return (reports.groupBy(F.col("pi_test").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select("raw_value", strip_ws("raw_value").alias("trimmed_value"), "num_rows"))


REPORT_VALUE_PROFILE_SQL = f"""
SELECT pi_test AS raw_value, {strip_sql('pi_test')} AS trimmed_value, count(*) AS num_rows
FROM reports GROUP BY pi_test
"""
