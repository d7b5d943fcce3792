"""Who wrote the wiki: edits per contributor, and how much of what they introduced is still there."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolink.functions.dates import revision_calendar
from chronolink.functions.text import clean_text, remove_stopwords, tokenize


def contributor_revisions(pages: DataFrame) -> DataFrame:
    """Distinct dated revisions of pages parsed with their contributors: ``page_id, at, contributor, text``.

    ``at`` orders the revisions of a page by time, id, text and contributor.  Only revisions that share time and
    id are compared by text, so no task sorts the texts of a long history.
    """
    each = pages.select(F.col("id").alias("page_id"), F.explode("revision").alias("r"))
    inst, _, _ = revision_calendar("r.timestamp")
    names = [F.when(F.col(f"r.contributor.{c}") != "", F.col(f"r.contributor.{c}")) for c in ("username", "ip")]
    dated = each.select(
        "page_id", inst.alias("revision_ts"), F.col("r.id").alias("revision_id"), F.col("r.text._VALUE").alias("text"),
        F.coalesce(*names).alias("contributor")).where(F.col("revision_ts").isNotNull()).distinct()
    tied = Window.partitionBy("page_id", "revision_ts", "revision_id").orderBy("text", "contributor")
    return dated.select("page_id", F.struct("revision_ts", "revision_id", F.row_number().over(tied).alias("place")).alias("at"), "contributor", "text")


def contributor_content_share(pages: DataFrame) -> DataFrame:
    """``contributor, revisions, pages, introduced_terms, surviving_terms``; unknown contributors are one row.

    A term of a page is introduced by the first revision that has it and survives in the last one.  Terms
    are first reduced to one row per page and term, so a page with a long history costs no task its texts.
    """
    revisions = contributor_revisions(pages).persist(StorageLevel.MEMORY_AND_DISK)
    terms = F.array_distinct(remove_stopwords(tokenize(clean_text("text"), keep_empty=False)))
    held = revisions.select("page_id", "at", "contributor", F.explode_outer(terms).alias("term")).where(F.col("term").isNotNull())
    per_term = held.groupBy("page_id", "term").agg(F.min(F.struct("at", "contributor")).alias("first"), F.max("at").alias("last_seen"))
    last = revisions.groupBy(F.col("page_id").alias("of_page")).agg(F.max("at").alias("last"))
    introduced = per_term.join(last, F.col("page_id").eqNullSafe(F.col("of_page"))).groupBy(F.col("first.contributor").alias("contributor")).agg(
        F.count(F.lit(1)).alias("introduced_terms"), F.count_if(F.col("last_seen") == F.col("last")).alias("surviving_terms"))
    # Counted per page first, so that a busy contributor is one row for each page.
    edits = revisions.groupBy("contributor", "page_id").agg(F.count(F.lit(1)).alias("n")).groupBy("contributor").agg(
        F.sum("n").alias("revisions"), F.count(F.lit(1)).alias("pages"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("revisions", "pages", "introduced_terms", "surviving_terms")]
    return edits.unionByName(introduced, allowMissingColumns=True).groupBy("contributor").agg(*sums)
