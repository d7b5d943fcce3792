"""How revisions follow each other on a page: similarity to the previous one, and reverts.

Finding a revision's predecessor is an ordered "previous row" per page.  A
window over a whole page would put a hot page's entire history into one task,
so the history is split by revision year: predecessors are found inside each
(page, year) group, and the first revision of a group takes the last revision
of the page's previous non-empty year, found from one summary row per
(page, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolink.functions.similarity import cosine_similarity, set_jaccard
from chronolink.functions.text import with_term_counts
from chronolink.operators.revisions import revision_terms, with_calendar


def edit_similarity(revisions: DataFrame) -> DataFrame:
    """``id, revision_id, prev_revision_id, text_jaccard, cosine`` for every revision but a page's first."""
    dated = with_calendar(revisions).where(F.col("revision_ts").isNotNull())
    distinct = dated.select("id", "revision_id", "revision_ts", "revision_year", "text").distinct()
    order = F.struct("revision_ts", "revision_id")
    # predecessor inside the (page, year) group
    w = Window.partitionBy("id", "revision_year").orderBy("revision_ts", "revision_id")
    local = distinct.select("id", "revision_year", "revision_ts", "revision_id",
                            F.lag("revision_id").over(w).alias("prev_in_year"))
    # last revision of each (page, year), and the previous non-empty year's last revision
    last = distinct.groupBy("id", "revision_year").agg(F.max(order).alias("last"))
    yw = Window.partitionBy("id").orderBy("revision_year")
    carry = last.select("id", "revision_year", F.lag("last.revision_id").over(yw).alias("prev_year_last"))
    links = local.join(carry, ["id", "revision_year"]).select(
        "id", "revision_id", "revision_ts", F.coalesce("prev_in_year", "prev_year_last").alias("prev_revision_id")
    ).where(F.col("prev_revision_id").isNotNull())

    feats = with_term_counts(revision_terms(distinct.select("id", "revision_id", "revision_ts", "text")), "terms", "counts")
    feats = feats.select("id", "revision_id", F.array_distinct("terms").alias("term_set"), "counts")
    cur = feats.select("id", "revision_id", F.col("term_set").alias("a_set"), F.col("counts").alias("a_counts"))
    prev = feats.select("id", F.col("revision_id").alias("prev_revision_id"), F.col("term_set").alias("b_set"),
                        F.col("counts").alias("b_counts"))
    joined = links.join(cur, ["id", "revision_id"]).join(prev, ["id", "prev_revision_id"])
    return joined.select(
        "id",
        "revision_id",
        "prev_revision_id",
        set_jaccard("a_set", "b_set").alias("text_jaccard"),
        cosine_similarity("a_counts", "b_counts").alias("cosine"),
    )


def reverted_edits(revisions: DataFrame) -> DataFrame:
    """Revisions that restore an earlier text of their page: ``id, revision_id, restored_revision_id, reverted``.

    ``reverted`` counts the revisions between the two.  Deleted texts restore nothing, and
    neither does a page saved again without change.  Texts are compared by digest, and a page's
    revisions are numbered year by year, so that a busy page's history is spread over tasks.
    """
    moment = ["id", "revision_year", "revision_ts", "revision_id"]
    dated = with_calendar(revisions).where(F.col("revision_ts").isNotNull())
    # Different texts under one id and time are ordered by text; deleted ones come first.
    texts = dated.groupBy(*moment).agg(F.sort_array(F.collect_set(F.struct("text"))).alias("texts"))
    digests = F.transform("texts", lambda t: F.sha2(t["text"].cast("binary"), 256))
    rows = texts.select(*moment, F.posexplode_outer(digests).alias("tie", "digest"))
    before = Window.partitionBy("id").orderBy("revision_year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("id", "revision_year").count().select(
        "id", "revision_year", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    in_year = Window.partitionBy("id", "revision_year").orderBy("revision_ts", "revision_id", "tie")
    placed = rows.withColumn("in_year", F.row_number().over(in_year)).join(earlier, ["id", "revision_year"]).select(
        "id", "revision_id", "digest", (F.col("earlier") + F.col("in_year")).alias("place"))
    same_text = Window.partitionBy("id", "digest").orderBy("place")
    return (
        placed.where(F.col("digest").isNotNull())
        .withColumn("restored_revision_id", F.lag("revision_id").over(same_text))
        .withColumn("reverted", F.col("place") - F.lag("place").over(same_text) - 1)
        .where(F.col("reverted") > 0)
        .select("id", "revision_id", "restored_revision_id", "reverted")
    )
