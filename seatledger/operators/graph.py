"""Graph questions over seating: people are linked when they share a table.

The person-person graph is never built: a table of n people would give n^2 pairs,
and a standing hall can hold a large share of everyone.  The algorithms work on
the bipartite person-table edge list instead, and iterate only over the small part
of it that can connect tables: people seated at two or more tables ("bridges").
People at one table never lead anywhere new, so they are only touched at the start
and at the end.

Iterative algorithms keep their state in small DataFrames and cut lineage with
``checkpoint()`` each round (reliable checkpoints in the session's checkpoint
folder, so a lost executor only costs a recomputation of one round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.skew import balanced_join
from seatledger.session import checkpoint_root

PERSON, TABLE = "pi_id", "pi_table"
# People at more tables than this are counted by a direct route instead of
# inclusion-exclusion, whose cost grows as 2^tables.
MAX_SUBSET_TABLES = 10


def seat_edges(seating: DataFrame) -> DataFrame:
    """Distinct (pi_id, pi_table) edges."""
    return seating.select(PERSON, TABLE).distinct()


def bridge_edges(edges: DataFrame) -> DataFrame:
    """Edges of people seated at two or more distinct tables."""
    multi = edges.groupBy(PERSON).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return edges.join(multi.select(PERSON), PERSON, "left_semi")


def hop_distances(edges: DataFrame, sources: DataFrame, max_rounds: int | None = None
                  ) -> DataFrame:
    """Fewest table-sharing steps from any source person to every reachable person.

    A table's level is the smallest distance of anyone seated there; a person's
    distance is 0 for a source, else 1 + the smallest level among their tables.
    Levels spread breadth-first over bridge edges only.  Returns (pi_id, hops) for
    every reached person who is not a source (hops >= 1).
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    bridges = bridge_edges(edges).checkpoint()
    source_ids = sources.select(PERSON).distinct().join(edges.select(PERSON).distinct(), PERSON,
                                                        "left_semi")
    frontier = (edges.join(source_ids, PERSON, "left_semi").select(TABLE).distinct()
                .checkpoint())
    # Each level is checkpointed once; the visited set is the union of the levels.
    levels = frontier.withColumn("level", F.lit(0))
    level = 0
    while max_rounds is None or level < max_rounds:
        reached_people = bridges.join(frontier, TABLE, "left_semi").select(PERSON).distinct()
        next_tables = (bridges.join(reached_people, PERSON, "left_semi").select(TABLE).distinct()
                       .join(levels.select(TABLE), TABLE, "left_anti")
                       .checkpoint())
        if next_tables.isEmpty():
            break
        level += 1
        levels = levels.unionByName(next_tables.withColumn("level", F.lit(level)))
        frontier = next_tables
    reached = (balanced_join(edges, levels, TABLE)
               .groupBy(PERSON).agg((F.min("level") + 1).alias("hops")))
    return (reached.join(source_ids, PERSON, "left_anti")
            .select(PERSON, F.col("hops").cast("int").alias("hops")))


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Each person's component: the smallest pi_id among everyone connected to them.

    Tables are merged through bridge edges: every table seated with a bridge person
    carries a label (a table id, initially its own).  Each round a table takes the
    smallest label of the tables its bridge people sit at, then jumps to its label's
    label (pointer jumping), which shortens long chains of tables much faster than
    plain propagation.  Only tables with bridge people take part in the rounds.
    Returns (pi_id, component, component_size).
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    bridges = bridge_edges(edges).checkpoint()
    labels = bridges.select(TABLE).distinct().select(TABLE, F.col(TABLE).alias("label"))
    labels = labels.checkpoint()
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        person_label = (bridges.join(labels, TABLE)
                        .groupBy(PERSON).agg(F.min("label").alias("label")))
        proposed = (bridges.join(person_label, PERSON)
                    .groupBy(TABLE).agg(F.min("label").alias("proposed")))
        merged = (labels.join(proposed, TABLE, "left")
                  .select(TABLE, "label",
                          F.least("label", F.coalesce("proposed", "label")).alias("step"))
                  .checkpoint())  # both sides of the jump are then plain shuffles
        target = merged.select(F.col(TABLE).alias("_target"), F.col("step").alias("_jump"))
        updated = (merged.join(target, merged["step"] == target["_target"], "left")
                   .select(TABLE, F.least("step", F.coalesce("_jump", "step")).alias("new"),
                           "label")
                   .select(TABLE, F.col("new").alias("label"),
                           (F.col("new") < F.col("label")).alias("_changed"))
                   .checkpoint())
        labels = updated.select(TABLE, "label")
        if updated.where(F.col("_changed")).isEmpty():
            break
    table_label = (edges.select(TABLE).distinct().join(labels, TABLE, "left")
                   .select(TABLE, F.coalesce("label", TABLE).alias("label")))
    person_label = (balanced_join(edges, table_label, TABLE)
                    .groupBy(PERSON).agg(F.min("label").alias("label")))
    components = (person_label.groupBy("label")
                  .agg(F.min(PERSON).alias("component"),
                       F.count(F.lit(1)).alias("component_size")))
    return balanced_join(person_label, components, "label").select(
        PERSON, "component", "component_size")


def _table_subsets(tables: str) -> str:
    """SQL: every non-empty subset of a sorted array, as sorted arrays."""
    return (f"transform(sequence(1, cast(pow(2, size({tables})) AS INT) - 1), "
            f"m -> filter({tables}, (x, i) -> (shiftright(m, i) & 1) = 1))")


def contact_counts(edges: DataFrame, max_subset_tables: int = MAX_SUBSET_TABLES) -> DataFrame:
    """Distinct other people sharing at least one table with each person, exactly.

    For a person seated at tables P, contacts = |union of the tables' people| - 1.
    By inclusion-exclusion the union size is the signed sum, over non-empty subsets S
    of P, of c(S) = the number of people seated at every table of S.  c of a single
    table is its head count; c of larger sets only involves bridge people, each of
    whom contributes to the subsets of their own tables.  No pair of people is ever
    formed, so a hall of any size costs one count.

    People at more than ``max_subset_tables`` tables take a direct route: people
    seated only at one of their tables are summed from head counts, and bridge
    people sharing a table with them are counted distinct through a join.
    """
    per_person = edges.groupBy(PERSON).agg(F.count(F.lit(1)).alias("num_tables"))
    heavy = per_person.where(F.col("num_tables") > max_subset_tables)
    # Table lists are gathered only for people at few tables, so no row grows large.
    regular = (edges.join(per_person.where(F.col("num_tables") <= max_subset_tables),
                          PERSON, "left_semi")
               .groupBy(PERSON)
               .agg(F.sort_array(F.collect_list(TABLE)).alias("_tables"),
                    F.count(F.lit(1)).alias("num_tables")))
    heavy_edges = edges.join(heavy.select(PERSON), PERSON, "left_semi")

    head_counts = edges.groupBy(TABLE).agg(F.count(F.lit(1)).alias("_c"))
    # Single tables (every regular person's own tables) join head counts by table
    # name, split for a hall; larger subsets come only from bridge people.
    singles = (balanced_join(edges.join(regular.select(PERSON), PERSON, "left_semi"),
                           head_counts, TABLE)
               .groupBy(PERSON).agg(F.sum("_c").alias("_single_sum")))
    subsets = (regular.where(F.col("num_tables") >= 2)
               .select(PERSON, F.explode(F.expr(_table_subsets("_tables"))).alias("_s"))
               .where(F.size("_s") >= 2))
    shared_regular = subsets.groupBy("_s").agg(F.count(F.lit(1)).alias("_c"))
    needed = subsets.select("_s").distinct()
    shared_heavy = (needed.select("_s", F.explode("_s").alias(TABLE))
                    .join(heavy_edges, TABLE)
                    .groupBy("_s", PERSON).agg(F.count(F.lit(1)).alias("_hits"))
                    .where(F.col("_hits") == F.size("_s"))
                    .groupBy("_s").agg(F.count(F.lit(1)).alias("_c")))
    together = (shared_regular.unionByName(shared_heavy)
                .groupBy("_s").agg(F.sum("_c").alias("_c")))
    sign = F.when(F.size("_s") % 2 == 1, F.lit(1)).otherwise(F.lit(-1))
    overlaps = (subsets.join(together, "_s")
                .groupBy(PERSON).agg(F.sum(sign * F.col("_c")).alias("_overlap_sum")))
    regular_counts = (singles.join(overlaps, PERSON, "left")
                      .select(PERSON, (F.col("_single_sum")
                                       + F.coalesce("_overlap_sum", F.lit(0)) - 1)
                              .alias("num_contacts")))

    table_of_one = (edges.join(per_person.where(F.col("num_tables") == 1).select(PERSON),
                               PERSON, "left_semi")
                    .groupBy(TABLE).agg(F.count(F.lit(1)).alias("_singles")))
    heavy_singles = (heavy_edges.join(table_of_one, TABLE, "left")
                     .groupBy(PERSON).agg(F.coalesce(F.sum("_singles"), F.lit(0)).alias("_s1")))
    bridges = bridge_edges(edges)
    heavy_bridges = (heavy_edges.join(bridges.withColumnRenamed(PERSON, "_other"), TABLE)
                     .select(PERSON, "_other").distinct()
                     .groupBy(PERSON).agg(F.count(F.lit(1)).alias("_s2")))
    heavy_counts = (heavy_singles.join(heavy_bridges, PERSON, "left")
                    .select(PERSON, (F.col("_s1") + F.coalesce("_s2", F.lit(0)) - 1)
                            .alias("num_contacts")))
    counts = regular_counts.unionByName(heavy_counts)
    return (per_person.join(counts, PERSON)
            .select(PERSON, "num_tables", F.col("num_contacts").cast("long")))
