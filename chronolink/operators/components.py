"""Connected components of graphs that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.session import ensure_checkpoint_dir

#: Rounds after which a graph that still changes is reported; each at least halves path lengths.
MOST_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node it is connected with) for all nodes but the roots.

    ``edges`` has the columns ``a`` and ``b`` of one type that can be ordered; loops and repeated
    edges do no harm.  Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to the smallest neighbour.  Minima are combined before shuffles.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    for _ in range(MOST_ROUNDS):
        state = tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        now = tied.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    raise ValueError(f"components still change after {MOST_ROUNDS} rounds")


def link_components_by_year(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per year with links, every page's group of pages that links join in any direction.

    Returns ``id, snapshot_year, component`` (smallest id of the group) and ``component_size``;
    a page without links in a year is a group of its own.  All years are searched together.
    """
    # Bounded by the number of snapshot years.
    years = [r[0] for r in edges.select("snapshot_year").distinct().orderBy("snapshot_year").collect()]
    ends = edges.select(*[F.struct("snapshot_year", F.col(end).alias("id")).alias(name) for end, name in (("src", "a"), ("dst", "b"))])
    roots = connected_components(ends)
    sizes = roots.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("component_size")).select(
        F.col("root.snapshot_year"), F.col("root.id").alias("component"), "component_size")
    linked = roots.select("node.snapshot_year", "node.id", F.col("root.id").alias("root"))
    pages = nodes.select("id").distinct().withColumn("snapshot_year", F.explode(F.array(*map(F.lit, years)).cast("array<int>")))
    placed = pages.join(linked, ["snapshot_year", "id"], "left").withColumn("component", F.coalesce("root", "id"))
    return placed.join(sizes, ["snapshot_year", "component"], "left").select(
        "id", "snapshot_year", "component", F.coalesce("component_size", F.lit(1)).cast("bigint").alias("component_size"))
