"""Vertices and resolved links of the yearly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ("src", "dst", "linked_page", "src_title", "dst_title", "snapshot_year")


def page_nodes(snapshots: DataFrame) -> DataFrame:
    """Distinct ``(id, name)`` with ``name`` the lower-cased title."""
    return snapshots.select("id", F.lower("title").alias("name")).distinct()


def explode_links(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot row and link text: ``id, title, snapshot_year, linked_page``."""
    # explode_outer: an inner explode makes the optimizer infer a size(links) > 0
    # filter and push it below the projection that extracts the links, which
    # would extract them twice.
    return snapshots.select("id", "title", "snapshot_year", F.explode_outer("links").alias("linked_page")).where(
        F.col("linked_page").isNotNull()
    )


def distinct_link_targets(snapshots: DataFrame, title: str | None = None) -> DataFrame:
    """Distinct link texts over all snapshots, or of the page whose title matches ignoring case."""
    rows = snapshots
    if title is not None:
        rows = rows.where(F.lower("title") == F.lower(F.lit(title)))
    return explode_links(rows).select("linked_page").distinct()


def resolved_links(snapshots: DataFrame) -> DataFrame:
    """Links resolved to the pages of the same year whose title matches ignoring case.

    Keeps the revision ids of both ends (``src_revision_id, dst_revision_id``)
    for scoring.  Only narrow columns enter the join; hub titles make its probe
    side skewed, which adaptive execution splits (the build side holds about
    one row per title and year).
    """
    links = snapshots.select(
        F.col("id").alias("src"),
        F.col("title").alias("src_title"),
        F.col("revision_id").alias("src_revision_id"),
        "snapshot_year",
        F.explode_outer("links").alias("linked_page"),
    ).where(F.col("linked_page").isNotNull()).withColumn("title_key", F.lower("linked_page"))
    targets = snapshots.select(
        F.lower("title").alias("title_key"),
        "snapshot_year",
        F.col("id").alias("dst"),
        F.col("title").alias("dst_title"),
        F.col("revision_id").alias("dst_revision_id"),
    )
    return links.join(targets, ["title_key", "snapshot_year"]).where(F.col("src") != F.col("dst")).drop("title_key")


def resolve_links(snapshots: DataFrame) -> DataFrame:
    """Edges ``src, dst, linked_page, src_title, dst_title, snapshot_year``; self-links dropped."""
    return resolved_links(snapshots).select(*EDGE_COLUMNS)


def unresolved_links_per_year(snapshots: DataFrame) -> DataFrame:
    """Per year: all link rows, those matching no title of that year, and their distinct lower-cased texts."""
    links = explode_links(snapshots).withColumn("title_key", F.lower("linked_page"))
    titles = snapshots.select(F.lower("title").alias("title_key"), "snapshot_year").distinct()
    marked = links.join(titles.withColumn("_hit", F.lit(True)), ["title_key", "snapshot_year"], "left")
    unresolved = F.col("_hit").isNull()
    return (
        marked.groupBy("snapshot_year")
        .agg(
            F.count(F.lit(1)).alias("link_rows"),
            F.count(F.when(unresolved, 1)).alias("unresolved"),
            F.count_distinct(F.when(unresolved, F.col("title_key"))).alias("distinct_unresolved"),
        )
        .orderBy("snapshot_year")
    )
