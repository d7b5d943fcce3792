"""The revisions of each page in order, numbered without putting a long history into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolink.operators.revisions import with_calendar

#: What places a revision in its page's history, with ``tie`` for different texts under one time and id.
MOMENT = ("id", "revision_year", "revision_ts", "revision_id", "tie")


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Dated revisions, repeats once: the columns of ``MOMENT`` and ``text``.  Deleted texts come first in a tie."""
    dated = with_calendar(revisions).where(F.col("revision_ts").isNotNull())
    texts = F.sort_array(F.collect_set(F.struct("text"))).alias("texts")
    each = dated.groupBy(*MOMENT[:-1]).agg(texts).select(*MOMENT[:-1], F.posexplode_outer("texts").alias("tie", "t"))
    return each.select(*MOMENT, "t.text")


def numbered(revisions: DataFrame) -> DataFrame:
    """Adds ``place``, counted from 1 over each page's revisions.

    Revisions are numbered inside their year and moved up by those of the years before, so that a
    busy page is spread over tasks.
    """
    before = Window.partitionBy("id").orderBy("revision_year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = revisions.groupBy("id", "revision_year").count().select(
        "id", "revision_year", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    in_year = Window.partitionBy("id", "revision_year").orderBy("revision_ts", "revision_id", "tie")
    return (
        revisions.withColumn("in_year", F.row_number().over(in_year)).join(earlier, ["id", "revision_year"])
        .withColumn("place", F.col("earlier") + F.col("in_year")).drop("earlier", "in_year")
    )
