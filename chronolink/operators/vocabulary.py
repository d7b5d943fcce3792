"""Corpus vocabulary and per-revision term counts.

The vocabulary ranks terms by their total count over all revisions and keeps
the ``size`` most frequent (ties broken by term, in code-point order).  Term
counts are built inside each row (:func:`chronolink.functions.text.term_counts`),
so only the per-term totals are shuffled, after map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolink.functions.text import with_term_counts

DEFAULT_VOCABULARY_SIZE = 1 << 18  # 262,144 terms


def term_statistics(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``term, term_count, doc_count`` over every row of ``df``.

    Each row's terms are sorted and exploded with their positions; an element
    that differs from its predecessor is the term's first occurrence in the
    row, so one grouped count gives both totals.  Everything stays in native,
    code-generated expressions with map-side partial aggregation.
    ``posexplode_outer`` keeps the optimizer from copying the whole term
    pipeline into an inferred ``size(...) > 0`` filter.
    """
    sorted_terms = df.select(F.sort_array(terms_col).alias("_sorted"))
    exploded = sorted_terms.select("_sorted", F.posexplode_outer("_sorted").alias("_pos", "term")).where(
        F.col("term").isNotNull()
    )
    first = (F.col("_pos") == 0) | (F.element_at("_sorted", F.col("_pos")) != F.col("term"))
    return exploded.groupBy("term").agg(
        F.count(F.lit(1)).alias("term_count"), F.count(F.when(first, 1)).alias("doc_count")
    )


@dataclass
class Vocabulary:
    """The kept terms and whether they are all terms of the corpus.

    When ``complete``, count maps of the rows it was fitted on need no filtering,
    which saves a shuffle.  Other rows can hold terms outside it.
    """

    terms: DataFrame
    complete: bool

    def release(self) -> None:
        self.terms.unpersist()


def count_cutoff(stats: DataFrame, size: int):
    """The ``term_count`` of the ``size``-th most frequent term, or None when there are fewer terms.

    Found from the histogram of count values (how many terms occur exactly
    ``c`` times), whose length is bounded by the number of distinct counts,
    not by the number of terms; a running sum over it in descending count order
    locates the cutoff.
    """
    hist = stats.groupBy("term_count").agg(F.count(F.lit(1)).alias("terms"))
    running = Window.orderBy(F.col("term_count").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = hist.withColumn("cum", F.sum("terms").over(running)).where(F.col("cum") >= size)
    return reached.agg(F.max("term_count")).first()[0]


def fit_vocabulary(df: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE, terms_col: str = "terms") -> Vocabulary:
    """Fit the vocabulary on ``df[terms_col]``.

    Only terms at least as frequent as the ``size``-th one can be kept, so the
    per-term table is first cut at that count (a distributed filter); the
    ordered top-``size`` then sees the kept terms plus the ties at the cutoff,
    never the whole long tail.  Numbering the at most ``size`` kept terms in a
    single ordered window is bounded whatever the corpus size.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    stats = term_statistics(df, terms_col).persist(StorageLevel.MEMORY_AND_DISK)
    cutoff = count_cutoff(stats, size)
    complete = cutoff is None or stats.count() <= size
    kept = stats if complete else stats.where(F.col("term_count") >= cutoff).orderBy(*order).limit(size)
    terms = kept.withColumn("term_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")).select(
        "term", "term_id", "term_count", "doc_count"
    )
    return Vocabulary(terms=terms.persist(StorageLevel.MEMORY_AND_DISK), complete=complete)


def build_vocabulary(df: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE, terms_col: str = "terms") -> DataFrame:
    """``term, term_id, term_count, doc_count`` of the ``size`` most frequent terms."""
    return fit_vocabulary(df, size, terms_col).terms


def _inside(terms: Broadcast) -> Callable[..., Column]:
    """A function of a count map that keeps the entries whose term is one of ``terms``; a missing map becomes empty."""
    @F.arrow_udf("map<string,bigint>")
    def inside(counts: pa.Array) -> pa.Array:
        keep = pc.is_in(counts.keys, value_set=terms.value)
        kept = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])
        bounds = pa.array(kept[counts.offsets.to_numpy()], pa.int32())
        return pa.MapArray.from_arrays(bounds, counts.keys.filter(keep), counts.items.filter(keep))

    return inside


def restrict_counts(df: DataFrame, vocabulary: Vocabulary, map_col: str = "term_freq", fitted: bool | str = False) -> DataFrame:
    """Drop map entries whose term is outside the vocabulary.

    ``fitted`` says that the vocabulary was fitted on these very rows, or names a boolean
    column that says so for each row.  A complete vocabulary holds all terms of such rows, so
    their map stays as it is.  The vocabulary's size is bounded, so it is sent to every task
    and rows are filtered where they are: neither they nor their counts are shuffled.
    """
    if fitted and vocabulary.complete:
        if fitted is True:
            return df
        return df.where(fitted).unionByName(restrict_counts(df.where(~F.col(fitted)), vocabulary, map_col))
    terms = vocabulary.terms.select("term").toArrow()["term"].combine_chunks()
    return df.withColumn(map_col, _inside(df.sparkSession.sparkContext.broadcast(terms))(map_col))


def term_frequencies(df: DataFrame, vocabulary: Vocabulary, key_cols: list[str], terms_col: str = "terms",
                     fitted: bool = False) -> DataFrame:
    """Add ``term_freq``: counts of the row's vocabulary terms (no zero entries).  Rows are unique on ``key_cols``."""
    return restrict_counts(with_term_counts(df, terms_col, "term_freq"), vocabulary, fitted=fitted)
