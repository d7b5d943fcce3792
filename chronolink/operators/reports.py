"""Count reports over pages, revisions, snapshots and scored edges.

Each is one grouped aggregation with map-side partial aggregation; results
are small (per year, per page or per title) and safe to write as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_titles(pages: DataFrame) -> DataFrame:
    """Lower-cased titles held by more than one page row: ``name, count``."""
    return (
        pages.select(F.lower("title").alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def revisions_per_year(dated: DataFrame) -> DataFrame:
    """Revision elements per ``revision_year``; NULL (unparseable) and out-of-range years included."""
    return dated.groupBy("revision_year").agg(F.count(F.lit(1)).alias("count")).orderBy("revision_year")


def links_per_year(edges: DataFrame) -> DataFrame:
    """Edge rows per snapshot year, ascending (parallel edges count separately)."""
    return edges.groupBy("snapshot_year").agg(F.count(F.lit(1)).alias("links")).orderBy("snapshot_year")


def links_per_page(edges: DataFrame) -> DataFrame:
    """Outgoing edge rows per source page over all years: ``id, title, links``."""
    return edges.groupBy(F.col("src").alias("id"), F.col("src_title").alias("title")).agg(
        F.count(F.lit(1)).alias("links")
    )


def links_per_page_year(edges: DataFrame) -> DataFrame:
    """Out-degree per page and year: ``id, title, snapshot_year, number_of_links``."""
    return edges.groupBy(F.col("src").alias("id"), F.col("src_title").alias("title"), "snapshot_year").agg(
        F.count(F.lit(1)).alias("number_of_links")
    )


def in_degree_by_year(edges: DataFrame) -> DataFrame:
    """Incoming edge rows and distinct sources per target page and year."""
    return edges.groupBy(F.col("dst").alias("id"), F.col("dst_title").alias("title"), "snapshot_year").agg(
        F.count(F.lit(1)).alias("in_links"), F.count_distinct("src").alias("sources")
    )


def similarity_by_year(edges: DataFrame) -> DataFrame:
    """Per year: edge rows, scored rows and mean/min/max of non-NULL similarity."""
    return (
        edges.groupBy("snapshot_year")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count("similarity").alias("scored"),
            F.avg("similarity").alias("mean_similarity"),
            F.min("similarity").alias("min_similarity"),
            F.max("similarity").alias("max_similarity"),
        )
        .orderBy("snapshot_year")
    )


def reciprocal_links_by_year(edges: DataFrame) -> DataFrame:
    """Per year: linked unordered page pairs and those linked in both directions."""
    pairs = edges.select(
        "snapshot_year",
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    per_pair = pairs.groupBy("snapshot_year", "a", "b").agg(
        F.max(F.col("forward").cast("int")).alias("fw"), F.min(F.col("forward").cast("int")).alias("bw_min")
    )
    both = (F.col("fw") == 1) & (F.col("bw_min") == 0)
    return (
        per_pair.groupBy("snapshot_year")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count(F.when(both, 1)).alias("reciprocal_pairs"))
        .orderBy("snapshot_year")
    )


def edge_churn_by_year(edges: DataFrame, years: DataFrame) -> DataFrame:
    """Distinct (src, dst) links added, removed and kept between consecutive snapshot years.

    Each year's pairs are matched against the previous snapshot year's by
    shifting the previous year's pairs forward one step and full-joining on
    ``(snapshot_year, src, dst)``; no pair is compared with any other.
    """
    step = years.select("snapshot_year").withColumn(
        "next_year", F.lead("snapshot_year").over(Window.orderBy("snapshot_year"))
    )
    step = F.broadcast(step)  # at most one row per snapshot year
    pairs = edges.select("snapshot_year", "src", "dst").distinct()
    shifted = pairs.join(step, "snapshot_year").where(F.col("next_year").isNotNull()).select(
        F.col("next_year").alias("snapshot_year"), "src", "dst", F.lit(True).alias("in_prev")
    )
    current = pairs.withColumn("in_cur", F.lit(True))
    matched = current.join(shifted, ["snapshot_year", "src", "dst"], "full")
    counts = matched.groupBy("snapshot_year").agg(
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("in_prev") & F.col("in_cur").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev"), 1)).alias("kept"),
    )
    prev = step.select(F.col("next_year").alias("snapshot_year"), F.col("snapshot_year").alias("prev_year")).where(
        F.col("snapshot_year").isNotNull()
    )
    all_years = F.broadcast(years.select("snapshot_year"))
    return (
        all_years.join(prev, "snapshot_year", "left")
        .join(counts, "snapshot_year", "left")
        .select(
            "snapshot_year",
            "prev_year",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
        )
        .orderBy("snapshot_year")
    )


def snapshot_changes_by_year(snapshots: DataFrame, years: DataFrame) -> DataFrame:
    """Per snapshot year: rows, and how many are new, changed or carried over since the previous year."""
    step = F.broadcast(
        years.select("snapshot_year").withColumn("next_year", F.lead("snapshot_year").over(Window.orderBy("snapshot_year")))
    )
    rows = snapshots.select("id", "title", "snapshot_year", "revision_id")
    prev = rows.join(step, "snapshot_year").where(F.col("next_year").isNotNull()).select(
        "id", "title", F.col("next_year").alias("snapshot_year"), F.col("revision_id").alias("prev_revision_id")
    )
    marked = rows.join(prev, ["id", "title", "snapshot_year"], "left")
    return (
        marked.groupBy("snapshot_year")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("prev_revision_id").isNull(), 1)).alias("new_pages"),
            F.count(F.when(F.col("prev_revision_id") != F.col("revision_id"), 1)).alias("changed_pages"),
            F.count(F.when(F.col("prev_revision_id") == F.col("revision_id"), 1)).alias("carried_pages"),
        )
        .orderBy("snapshot_year")
    )


def link_lifetimes(edges: DataFrame) -> DataFrame:
    """Per page-to-page link: the first and last snapshot year it exists and the number of years present.

    Parallel edges and different link texts of one (src, dst) pair count as
    one link per year.  One grouped aggregation keyed by the pair.
    """
    return (
        edges.select("src", "dst", "snapshot_year")
        .groupBy("src", "dst")
        .agg(
            F.min("snapshot_year").alias("first_year"),
            F.max("snapshot_year").alias("last_year"),
            F.count_distinct("snapshot_year").alias("years_present"),
        )
    )


def rank_volatility(ranks: DataFrame) -> DataFrame:
    """Per page: ranked years, lowest, highest and mean rank, and the rank's population standard deviation."""
    return ranks.groupBy("id").agg(
        F.count(F.lit(1)).alias("ranked_years"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.avg("rank").alias("mean_rank"),
        F.stddev_pop("rank").alias("rank_stddev"),
    )
