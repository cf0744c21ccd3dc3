"""Which people to call first, and which tables had an outbreak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.text import strip_ws
from seatledger.operators.skew import balanced_join
from seatledger.plans.exposure import is_sick, trimmed_roster, trimmed_seating
from seatledger.plans.sqltext import REPORTS_TRIMMED, SEATING_TRIMMED

#: People at more tables than this are compared one by one; there can only be few of them.
FEW_TABLES = 10


def _met_again(people: DataFrame, reported: DataFrame) -> DataFrame:
    """``pi_id, again``: reported people whom someone met at further tables than the first.

    Both sides hold ``pi_id, tables`` with two to ``FEW_TABLES`` tables. Equal sets of tables are
    taken together, and two sets are compared only if they share two tables.
    """
    def sets(side: DataFrame, name: str) -> DataFrame:
        pairs = (f"flatten(transform({name}, (x, i) -> transform(slice({name}, i + 2, {FEW_TABLES}), "
                 "y -> array(x, y))))")
        return side.groupBy(F.col("tables").alias(name)).agg(F.count("*").alias(f"n_{name}")).select(
            "*", F.explode(F.expr(pairs)).alias("pair"))

    shared = F.array_sort(F.array_intersect("own", "theirs"))
    met = sets(people, "own").join(sets(reported, "theirs"), "pair").where(
        F.slice(shared, 1, 2) == F.col("pair"))
    again = met.groupBy("own").agg(F.sum((F.size(shared) - 1) * F.col("n_theirs")).alias("again"))
    return people.join(again.withColumnRenamed("own", "tables"), "tables").select("pi_id", "again")


def exposure_call_list(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """Exposed, unreported people by the number of reported people at their tables.

    Each table's reported people are counted once, and a person gets the sum over their tables.
    Whoever was met at two tables was counted twice, which is taken off again. So nobody is
    paired with the people of a hall.
    """
    seats = trimmed_seating(seating).select("pi_id", "pi_table").distinct()
    first_report = (reports.select(strip_ws("pi_id").alias("pi_id"), "reported_at")
                    .where(F.col("pi_id").isNotNull())
                    .groupBy("pi_id").agg(F.min("reported_at").alias("reported_at")))
    reported = seats.join(first_report, "pi_id").checkpoint()
    others = balanced_join(seats, first_report.select("pi_id"), "pi_id", "left_anti")

    def seated_at_several(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """People at two to ``FEW_TABLES`` tables with these, and the seats of those at more."""
        counts = rows.groupBy("pi_id").agg(F.count("*").alias("n")).where("n > 1")
        few = balanced_join(rows, counts.where(F.col("n") <= FEW_TABLES), "pi_id", "left_semi")
        many = balanced_join(rows, counts.where(F.col("n") > FEW_TABLES), "pi_id", "left_semi")
        return few.groupBy("pi_id").agg(F.sort_array(F.collect_list("pi_table")).alias("tables")), many

    tables = reported.groupBy("pi_table").agg(F.count("*").alias("n_reported"),
                                              F.min("reported_at").alias("first_at"))
    sums = balanced_join(others, tables, "pi_table").groupBy("pi_id").agg(
        F.sum("n_reported").alias("met"), F.min("first_at").alias("first_reported_at"))
    their_few, their_many = seated_at_several(reported.select("pi_id", "pi_table"))
    own_few, own_many = seated_at_several(others)

    def one_by_one(own: DataFrame, theirs: DataFrame) -> DataFrame:
        met = balanced_join(own, theirs.withColumnRenamed("pi_id", "met"), "pi_table")
        return met.groupBy("pi_id", "met").agg((F.count("*") - 1).alias("again")).groupBy(
            "pi_id").agg(F.sum("again").alias("again"))

    at_tables = their_few.select("pi_id", F.explode("tables").alias("pi_table"))
    again = (_met_again(own_few, their_few)
             .unionByName(one_by_one(own_many, at_tables.unionByName(their_many)))
             .unionByName(one_by_one(own_few.select("pi_id", F.explode("tables").alias("pi_table")),
                                     their_many))
             .groupBy("pi_id").agg(F.sum("again").alias("again")))
    return sums.join(again, "pi_id", "left").select(
        "pi_id", (F.col("met") - F.coalesce("again", F.lit(0))).alias("num_reported"),
        "first_reported_at").orderBy(F.desc("num_reported"), "pi_id")


EXPOSURE_CALL_LIST_SQL = f"""
WITH s AS (SELECT DISTINCT pi_id, pi_table FROM {SEATING_TRIMMED} x),
r AS (SELECT pi_id, min(reported_at) AS reported_at FROM {REPORTS_TRIMMED} y
      WHERE pi_id IS NOT NULL GROUP BY pi_id)
SELECT a.pi_id, count(DISTINCT b.pi_id) AS num_reported, min(r.reported_at) AS first_reported_at
FROM s a JOIN s b USING (pi_table) JOIN r ON r.pi_id = b.pi_id
WHERE a.pi_id NOT IN (SELECT pi_id FROM r)
GROUP BY a.pi_id ORDER BY num_reported DESC, a.pi_id
"""


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, from Stirling's series where the factorial is too large."""
    x = n.cast("double") + 1
    series = ((x - 0.5) * F.ln(x) - x + 0.5 * F.ln(F.lit(6.283185307179586)) + 1 / (12 * x)
              - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5))))
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def chance_of_at_least(k: Column, n: Column, share: Column) -> Column:
    """The probability that ``k`` or more of ``n`` independent people are sick.

    The likeliest term of the smaller tail is calculated directly and the others by their
    ratios to the one before, until they no longer count.
    """
    odds = share / (1 - share)
    upper = k > n * share
    # The upper tail starts at k and goes up, the lower one starts at k - 1 and goes down.
    start = F.when(upper, k).otherwise(k - 1)
    first = F.exp(_log_factorial(n) - _log_factorial(start) - _log_factorial(n - start)
                  + start * F.ln(share) + (n - start) * F.ln(1 - share))
    spread = F.ceil(12 * F.sqrt(n * share * (1 - share)) + 60)
    steps = F.least(F.when(upper, n - k).otherwise(k - 1), spread)
    terms = F.when(steps > 0, F.sequence(F.lit(1).cast("long"), steps)).otherwise(
        F.array().cast("array<bigint>"))

    def add(total: Column, i: Column) -> Column:
        ratio = F.when(upper, (n - start - i + 1) / (start + i) * odds).otherwise(
            (start - i + 1) / (n - start + i) / odds)
        term = total["term"] * ratio
        return F.struct(term.alias("term"), (total["sum"] + term).alias("sum"))

    tail = first * F.aggregate(terms, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
                               add, lambda total: total["sum"])
    return F.when((k <= 0) | (share >= 1), 1.0).when(upper, F.least(tail, F.lit(1.0))).otherwise(
        F.greatest(1 - tail, F.lit(0.0)))


def outbreak_tables(attendees: DataFrame) -> DataFrame:
    """Per table: people, sick people, how many of them to expect, and how likely so many are."""
    roster = trimmed_roster(attendees).select("pi_id", "pi_table", is_sick().alias("sick"))
    people = roster.groupBy("pi_id").agg(F.bool_or("sick").alias("sick"))
    share = people.agg(F.avg(F.col("sick").cast("double"))).scalar()
    seats = roster.select("pi_id", "pi_table").distinct()
    # Only sick people are looked up, so the larger part of the roster is not joined.
    sick = balanced_join(seats, people.where("sick").select("pi_id"), "pi_id", "left_semi")
    counts = (seats.groupBy("pi_table").agg(F.count("*").alias("num_people"))
              .join(sick.groupBy("pi_table").agg(F.count("*").alias("num_sick")), "pi_table", "left")
              .fillna(0, ["num_sick"]).withColumn("share", share))
    n, k, s = F.col("num_people"), F.col("num_sick"), F.col("share")
    return counts.select("pi_table", "num_people", "num_sick", (n * s).alias("expected_sick"),
                         chance_of_at_least(k, n, s).alias("p_value"))
