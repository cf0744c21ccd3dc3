"""Assign documents to shards by a weighted hash tree of regions, racks and shards.

From the root down, every child of a node draws a number from the hash of the document
id and its own name, and the child whose draw, divided by its weight, comes first takes
the document. A document therefore lands in a child with probability proportional to
its weight, and changing one weight moves documents only into or out of that child's
subtree. A shard added as a region of its own takes documents from all others and moves
none between them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.llm.tables import id_and_text, parts_for, read_input, stored

#: A node is a shard number with its weight, or named children.
Tree = Mapping[str, "Tree | tuple[int, float]"]

EIGHT_SHARDS: Tree = {
    "region-a": {"rack-1": {"shard-0": (0, 1.0), "shard-1": (1, 1.0)},
                 "rack-2": {"shard-2": (2, 1.0), "shard-3": (3, 1.0)}},
    "region-b": {"rack-3": {"shard-4": (4, 1.0), "shard-5": (5, 1.0)},
                 "rack-4": {"shard-6": (6, 1.0), "shard-7": (7, 1.0)}},
}
NINE_SHARDS: Tree = {**EIGHT_SHARDS, "region-c": {"rack-5": {"shard-8": (8, 1.0)}}}


def weight(node: Tree | tuple[int, float]) -> float:
    """A shard's own weight, or the sum of what stands below."""
    if isinstance(node, tuple):
        return node[1]
    return sum(weight(child) for child in node.values())


def shard_of(key: Column, tree: Tree | tuple[int, float]) -> Column:
    """The shard number that ``key`` reaches in ``tree``; a null key counts as a key too."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    children = {name: node for name, node in tree.items() if weight(node) > 0}
    if not children:
        raise ValueError("a tree needs at least one shard of positive weight")
    draws = {name: _arrival(key, name) / F.lit(weight(node))
             for name, node in children.items()}
    if len(children) == 1:
        return shard_of(key, next(iter(children.values())))
    first = F.least(*draws.values())
    branches = [(draws[name] == first, shard_of(key, node))
                for name, node in children.items()]
    return reduce(lambda rest, branch: F.when(branch[0], branch[1]).otherwise(rest),
                  reversed(branches[:-1]), branches[-1][1])


def _arrival(key: Column, name: str) -> Column:
    """An exponentially distributed number fixed by the key and the node's name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53)))


def assign_shards(documents: DataFrame, tree: Tree, grown_tree: Tree,
                  id_col: str = "doc_id", text_col: str = "text",
                  rows_per_part: int = 100_000) -> DataFrame:
    """One row per document with its shard, its place there and its shard in a grown tree.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the
    text's UTF-8 length plus one (a null text has length 0). Only the id decides the shard,
    so rows that share an id share a shard. ``slot`` counts from 0 in each shard without
    gaps: every shard is cut into parts of about ``rows_per_part`` rows, numbered one by
    one and shifted by the sizes of the parts before. An empty table gives an empty result.
    """
    placed = id_and_text(documents, id_col, text_col).select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown_tree).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"))
    placed = stored(placed, "sharding")
    parts = parts_for(placed.count(), rows_per_part)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "row")
    return placed.withColumn("place", F.row_number().over(in_part) - 1).join(
        offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard",
        (F.col("place") + F.col("offset")).cast("long").alias("slot"), "grown_shard")


def weighted_tree_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents over eight shards, and where each would go with a ninth."""
    return assign_shards(read_input(spark, tables_dir, "documents"),
                         EIGHT_SHARDS, NINE_SHARDS)
