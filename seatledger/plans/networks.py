"""Exposure beyond one table: contact counts, multi-step tracing and seating clusters.

All four jobs read the seating roster (trimmed, ids and tables compared as exact
text) and use the bipartite algorithms of ``seatledger.operators.graph``, which
never form person-to-person pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators import graph
from seatledger.plans.exposure import reported_ids, trimmed_seating
from seatledger.plans.sqltext import SEATING_TRIMMED


def contact_counts(seating: DataFrame) -> DataFrame:
    """Per person: distinct tables and distinct other people met at any of them."""
    return graph.contact_counts(graph.seat_edges(trimmed_seating(seating)))


CONTACT_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT pi_id, pi_table FROM {SEATING_TRIMMED} s)
SELECT a.pi_id, count(DISTINCT a.pi_table) AS num_tables,
       count(DISTINCT b.pi_id) - 1 AS num_contacts
FROM e a JOIN e b ON a.pi_table = b.pi_table GROUP BY a.pi_id
"""


def multi_hop_exposure(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """Every unreported person reachable from a reported one, with the fewest steps."""
    edges = graph.seat_edges(trimmed_seating(seating))
    return graph.hop_distances(edges, reported_ids(reports))


def exposure_hop_counts(seating: DataFrame, reports: DataFrame) -> DataFrame:
    """How many unreported people are reached at each number of steps."""
    return (multi_hop_exposure(seating, reports)
            .groupBy("hops").agg(F.count(F.lit(1)).alias("num_people")))


def seating_components(seating: DataFrame) -> DataFrame:
    """Each person's cluster of people connected through shared tables."""
    return graph.connected_components(graph.seat_edges(trimmed_seating(seating)))
