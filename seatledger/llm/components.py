"""Connected components of a graph given as links between 64-bit node numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    The component is named by its smallest node. Links are replaced, round by round, by
    links from each node to the smallest node it has met; a component ends as a star around
    its smallest node after a number of rounds that grows with the logarithm of its size.
    Each round is stored, and links that share a busy node are split between tasks, since
    the minima they are joined with are a stored table too. Links from a node to itself are
    ignored.
    """
    edges = stored(_downward(links.select(F.col("a").cast("long"), F.col("b").cast("long"))),
                   "component-links")
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        edges = stored(_to_smaller_minimum(_to_minimum_of_all(edges)), "component-links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))
                           ).first())


def _to_minimum_of_all(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of itself and its neighbours."""
    minima = stored(edges.groupBy("a").agg(F.min("b").alias("minimum")), "component-minima")
    # A node without a smaller neighbour is itself the minimum, so its links stay.
    return edges.join(minima.withColumnRenamed("a", "b"), "b", "left").select(
        "a", F.coalesce("minimum", "b").alias("b")).unionByName(
        minima.select("a", F.col("minimum").alias("b")))


def _to_smaller_minimum(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    edges = edges.distinct()
    minima = edges.groupBy("a").agg(F.min("b").alias("minimum"))
    moved = edges.join(minima, "a").where("b <> minimum").select(
        F.col("b").alias("a"), F.col("minimum").alias("b"))
    return _downward(moved.unionByName(minima.withColumnRenamed("minimum", "b")))


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer ones with the same components: each node to its smallest."""
    if not len(a):
        return a, b
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while True:
        smaller = np.minimum(label[left], label[right])
        before = label.copy()
        for side in (left, right):
            np.minimum.at(label, label[side], smaller)
            np.minimum.at(label, side, smaller)
        label = label[label]
        if np.array_equal(label, before):
            break
    tied = label != np.arange(len(nodes))
    return nodes[tied], nodes[label[tied]]
