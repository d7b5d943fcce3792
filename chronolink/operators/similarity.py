"""Scoring resolved links by the similarity of their two pages.

An unchanged pair of page versions is linked in many years and often in both
directions, so each distinct unordered pair of versions is scored once and
the scores are joined back to the edge rows.  Features are compressed where the snapshot rows
are, so a version travels once however many years it lasts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.operators.links import EDGE_COLUMNS, resolved_links
from chronolink.operators.pair_scores import joined_versions, packed_features, score_pairs

SCORE_COLUMNS = ("text_jaccard", "link_jaccard", "cosine", "similarity")
_PAIR = ["a_id", "a_title", "a_rev", "b_id", "b_title", "b_rev"]


def _canonical(edges: DataFrame) -> DataFrame:
    src = F.struct("src", "src_title", "src_revision_id")
    dst = F.struct("dst", "dst_title", "dst_revision_id")
    src_first = src <= dst

    def pick(a: str, b: str):
        return F.when(src_first, F.col(a)).otherwise(F.col(b))

    return edges.select(
        "*",
        pick("src", "dst").alias("a_id"),
        pick("src_title", "dst_title").alias("a_title"),
        pick("src_revision_id", "dst_revision_id").alias("a_rev"),
        pick("dst", "src").alias("b_id"),
        pick("dst_title", "src_title").alias("b_title"),
        pick("dst_revision_id", "src_revision_id").alias("b_rev"),
    )


def _row_key(year: str, page_id: str, title: str) -> Column:
    """Names one snapshot row; the title comes last, so that no other row has this key."""
    return F.concat_ws("|", year, page_id, title)


def _with_row_keys(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the snapshot rows ``a`` and ``b`` that give the features of their two versions.

    ``home`` is the page of the version that is in fewer pairs.  A page's versions mostly link to the same
    others, so they are scored in one place.
    """
    ends = F.array(*[F.struct(*[F.col(f"{end}_{c}").alias(c) for c in ("id", "title", "rev")]) for end in "ab"])
    first = pairs.select("year", F.explode(ends).alias("version")).groupBy("version").agg(
        F.min("year").alias("year"), F.count(F.lit(1)).alias("partners"))
    rows = first.select("version.*", _row_key("year", "version.id", "version.title").alias("row"), "partners")
    for end in "ab":
        version = [f"{end}_{c}" for c in ("id", "title", "rev")]
        pairs = pairs.join(rows.toDF(*version, end, f"{end}_partners"), version)
    home = F.when(F.col("a_partners") <= F.col("b_partners"), F.col("a_id")).otherwise(F.col("b_id"))
    return pairs.select(*_PAIR, "a", "b", home.alias("home"))


def _versions(snapshots: DataFrame) -> DataFrame:
    """The different ``features`` that each page had: ``id, keys, features``, with the keys of all snapshot rows that have them."""
    kept = snapshots.groupBy("id", "title", "revision_id", F.xxhash64("features").alias("digest")).agg(
        F.first("features").alias("features"), F.collect_set("snapshot_year").alias("years"))
    keys = F.transform(F.sort_array("years"), lambda year: _row_key(year, F.col("id"), F.col("title")))
    return kept.select("id", keys.alias("keys"), "features")


def similarity_edges(snapshots: DataFrame) -> DataFrame:
    """Resolved links with ``text_jaccard, link_jaccard, cosine, similarity`` of their two pages that year.

    The snapshots are read three times (link rows, link targets and features),
    so only the columns used are kept, once, in memory or on disk.  So are the
    links and their distinct pairs, which are narrow and also read several times.
    """
    snapshots = snapshots.select(
        "id", "title", "revision_id", "snapshot_year", "links", packed_features().alias("features")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    edges = _canonical(resolved_links(snapshots)).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = edges.groupBy(*_PAIR).agg(F.min("snapshot_year").alias("year")).persist(StorageLevel.MEMORY_AND_DISK)
    pages = joined_versions(_versions(snapshots), "id")
    scores = score_pairs(_with_row_keys(pairs), pages, pairs.count(), ("a_id", "b_id"))
    return edges.join(scores, _PAIR).select(*EDGE_COLUMNS, *SCORE_COLUMNS)
