"""Flattening the page dump to revisions and deriving per-revision features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.functions.dates import revision_calendar
from chronolink.functions.text import clean_text, extract_links, remove_stopwords, tokenize

REVISION_COLUMNS = ("id", "title", "revision_id", "ts", "text")


def explode_revisions(pages: DataFrame) -> DataFrame:
    """One row per revision element: ``id, title, revision_id, ts, text``.

    Pages with an empty or NULL revision array give no row; an element repeated
    inside an array gives repeated rows.  ``text`` is NULL for deleted text.
    """
    return pages.select("id", "title", F.explode("revision").alias("r")).select(
        "id",
        "title",
        F.col("r.id").alias("revision_id"),
        F.col("r.timestamp").alias("ts"),
        F.col("r.text._VALUE").alias("text"),
    )


def with_calendar(revisions: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``revision_ts, revision_date, revision_year`` (all NULL when the time does not parse)."""
    inst, date, year = revision_calendar(ts_col)
    return revisions.select("*", inst.alias("revision_ts"), date.alias("revision_date"), year.alias("revision_year"))


def with_text_features(df: DataFrame, text_col: str = "text", keep_clean: bool = False) -> DataFrame:
    """Add ``tokens``, ``terms`` and ``links`` derived from raw revision text."""
    out = df.withColumn("text_clean", clean_text(text_col))
    out = out.withColumn("tokens", tokenize("text_clean")).withColumn("terms", remove_stopwords("tokens"))
    out = out.withColumn("links", extract_links(text_col))
    return out if keep_clean else out.drop("text_clean")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its estimated size is below one scan partition a core.

    Text features are CPU-heavy per row, and a small input can sit in few large
    Parquet row groups.  The optimizer's estimate decides, so nothing runs here;
    only the layout changes, never the rows.
    """
    spark = df.sparkSession
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if estimate < cores * 128 * 2**20 else df


def revision_terms(revisions: DataFrame, text_col: str = "text") -> DataFrame:
    """``terms`` of every revision (clean, tokenize, remove stop words), other columns kept.

    The cleaned text is projected on its own first: tokenizing reads it three
    times, and array lambdas get no common-subexpression elimination.
    """
    cleaned = spread(revisions).withColumn("_text_clean", clean_text(text_col))
    return cleaned.withColumn("terms", remove_stopwords(tokenize("_text_clean"))).drop("_text_clean")
