"""Exact duplicate removal that splits off the most frequent texts first.

A digest that many rows share would overload the one task that receives it.  A
Misra-Gries pass (``freqItems``) names every digest above a share of the rows, an
exact count verifies them, and their few winners are broadcast, so that copies of
them are settled where they are read.  All other digests are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolink.llm.frames import frozen, whole_text

#: A digest held by more than this share of all rows is settled by broadcast.  At most
#: about ``1 / FREQUENT_SHARE`` digests can qualify, which bounds the broadcast.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space replaced by one space."""
    return F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def _first(id_col: str) -> Column:
    """Orders rows of one text: smallest id, null ids last, then the row number."""
    return F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("_row")))


def _frequent(rows: DataFrame, id_col: str, share: float) -> DataFrame:
    """The verified winner and count of each digest above ``share`` of the rows."""
    named = rows.stat.freqItems(["_digest"], share).select(F.explode("_digest_freqItems").alias("_digest"))
    return frozen(
        rows.join(F.broadcast(named), "_digest")
        .groupBy("_digest")
        .agg(_first(id_col).alias("_winner"), F.count(F.lit(1)).alias("_size"))
    )


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return frozen(
        docs.select(F.col(id_col), text_digest(whole_text(text_col)).alias("_digest"))
        .withColumn("_row", F.monotonically_increasing_id())
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    Returns ``id_col``, ``keep_id`` (smallest id with this text), ``group_size``,
    ``kept`` and ``text_sha256``.  Null texts count as empty and form one group with
    them.  Exactly one row of a group is kept, also when a row is repeated with its id;
    null ids win only in groups without any other id.  An empty table gives no rows.
    """
    rows = _digests(docs, id_col, text_col)
    frequent = _frequent(rows, id_col, share)
    marked = rows.join(F.broadcast(frequent), "_digest", "left")
    rest = marked.filter(F.col("_size").isNull()).drop("_winner", "_size")
    groups = rest.groupBy("_digest").agg(_first(id_col).alias("_winner"), F.count(F.lit(1)).alias("_size"))
    settled = marked.filter(F.col("_size").isNotNull()).unionByName(rest.join(groups, "_digest"))
    return settled.select(
        F.col(id_col),
        F.col(f"_winner.{id_col}").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_winner._row")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Copies of frequent texts are removed before the shuffle.  Of the rest, each map
    task passes on one row per text at most, since the rank filter is applied there too.
    """
    frequent = _frequent(_digests(docs, id_col, text_col), id_col, share)
    winners = frequent.select("_digest", F.lit(True).alias("settled"), F.col(f"_winner.{id_col}").alias("keep"))
    rows = docs.select(F.struct("*").alias("doc"), text_digest(whole_text(text_col)).alias("_digest"))
    doc_id = F.col(f"doc.{id_col}")
    left = rows.join(F.broadcast(winners), "_digest", "left").filter(F.col("settled").isNull() | doc_id.eqNullSafe(F.col("keep")))
    order = Window.partitionBy("_digest").orderBy(doc_id.asc_nulls_last())
    return left.withColumn("rank", F.row_number().over(order)).filter("rank = 1").select("doc.*")
