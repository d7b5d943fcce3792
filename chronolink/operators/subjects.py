"""What the wiki writes about: terms on the rise and links between categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolink.operators.links import resolve_links
from chronolink.operators.revisions import revision_terms, with_calendar
from chronolink.operators.snapshots import expand_to_years, page_versions, snapshot_years

#: A category mark, with or without a sort key.
CATEGORY_PATTERN = r"\[\[(?i:category):([^\[\]|\r\n]*)(?:\|[^\[\]|\r\n]*)?\]\]"
#: Rises are shares of pages; smaller differences than this are rounding errors.
RISE_DIGITS = 12


def categories(text: str = "text") -> Column:
    """The distinct categories of a page text, lower-cased and without surrounding white space."""
    names = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(CATEGORY_PATTERN), F.lit(1))
    trimmed = F.transform(names, lambda n: F.lower(F.regexp_replace(n, r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")))
    return F.array_distinct(F.filter(trimmed, lambda n: n != ""))


def category_links_by_year(snapshots: DataFrame) -> DataFrame:
    """Links between categories in each year: ``links`` (edge rows), ``src_pages`` and ``dst_pages``.

    ``snapshots`` needs ``links`` and ``categories``.  Parallel edges are counted first, so
    that each pair of pages meets its categories once.
    """
    page = ["id", "title", "snapshot_year"]
    held = snapshots.select(*page, F.explode_outer("categories").alias("category")).where(F.col("category").isNotNull())
    source, target = (
        held.select(F.col("id").alias(end), F.col("title").alias(f"{end}_title"), "snapshot_year", F.col("category").alias(f"{end}_category"))
        for end in ("src", "dst")
    )
    pairs = resolve_links(snapshots).groupBy("snapshot_year", "src", "src_title", "dst", "dst_title").agg(F.count(F.lit(1)).alias("m"))
    met = pairs.join(source, ["src", "src_title", "snapshot_year"]).join(target, ["dst", "dst_title", "snapshot_year"])
    return met.groupBy("snapshot_year", "src_category", "dst_category").agg(
        F.sum("m").alias("links"), F.count_distinct("src").alias("src_pages"), F.count_distinct("dst").alias("dst_pages"))


def rising_terms_by_year(revisions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms of each snapshot year whose share of pages grew most since the previous one.

    Terms are counted per interval in which page versions are valid and only these counts are
    expanded to years, so a text that stays for many years is read once.
    """
    interval = ["revision_year", "next_year"]
    versions = page_versions(with_calendar(revisions))
    years = snapshot_years(versions.select("revision_year"))
    size = expand_to_years(versions.groupBy(*interval).count(), years).groupBy("snapshot_year").agg(F.sum("count").alias("size"))
    in_order = Window.orderBy("snapshot_year")  # one row per snapshot year
    steps = size.select("snapshot_year", "size", F.lag("snapshot_year").over(in_order).alias("prev_year"), F.lag("size").over(in_order).alias("prev_size"))
    terms = revision_terms(versions.select(*interval, "text")).select(*interval, F.explode_outer(F.array_distinct("terms")).alias("term"))
    held = expand_to_years(terms.where("term <> ''").groupBy("term", *interval).count(), years)
    pages = held.groupBy("term", "snapshot_year").agg(F.sum("count").alias("pages"))
    of_term = Window.partitionBy("term").orderBy("snapshot_year")
    before = F.when(F.lag("snapshot_year").over(of_term) == F.col("prev_year"), F.lag("pages").over(of_term))
    shares = pages.join(F.broadcast(steps), "snapshot_year").withColumn("prev_pages", F.coalesce(before, F.lit(0))).where("prev_year IS NOT NULL").select(
        "snapshot_year", "term", "pages", (F.col("pages") / F.col("size")).alias("share"), (F.col("prev_pages") / F.col("prev_size")).alias("prev_share"))
    rise = F.round(F.col("share") - F.col("prev_share"), RISE_DIGITS)
    best = Window.partitionBy("snapshot_year").orderBy(F.col("rise").desc(), "term")
    return shares.withColumn("rise", rise).where("rise > 0").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "snapshot_year", "position", "term", "pages", "share", "prev_share")
