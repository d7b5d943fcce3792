"""Text features of a revision, as Spark column expressions.

All functions take and return ``Column`` objects, so they run inside the JVM
(higher-order array functions are interpreted there, never in Python) and can
be mixed freely with the rest of a DataFrame plan.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolink.functions._util import as_col

# Java regular expressions (Spark's regex dialect).  \w is ASCII-only
# [a-zA-Z0-9_] and \s is [ \t\n\x0B\f\r]; \z anchors at the true end of input
# (unlike $, which also matches before a final line terminator).
NON_WORD_CHARS = r"[^\w\s]"
LINK_PATTERN = r"\[\[([\w|\s]+)\]\]"


def clean_text(text) -> Column:
    """Lower-case the text, then delete every character that is not an ASCII
    letter, digit, underscore or white space.  NULL becomes ''.

    Deleted characters are not replaced by spaces: ``Città-2`` gives ``citt2``.
    """
    return F.regexp_replace(F.lower(F.coalesce(as_col(text), F.lit(""))), NON_WORD_CHARS, "")


def tokenize(text_clean, keep_empty: bool = True) -> Column:
    """Split cleaned text at every single white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped (the rule
    of Java's ``String.split``), so ``''`` gives ``['']``, ``' '`` gives ``[]``
    and ``' a  b '`` gives ``['', 'a', '', 'b']``.  ``keep_empty=False`` drops
    every empty token instead.
    """
    c = as_col(text_clean)
    tokens = (
        F.when(c == "", F.array(F.lit("")))
        .when(c.rlike(r"^\s+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(c, r"(?<!\s)\s++\z", ""), r"\s"))
    )
    if not keep_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


@lru_cache(maxsize=4)
def english_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark ML's default stop-word list (181 English words), loaded from the
    running Spark installation so it always equals ``StopWordsRemover``'s."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def remove_stopwords(tokens, words=None) -> Column:
    """Drop stop words (compared ignoring case), keeping order and repeats.

    The empty token is not a stop word and stays.  The word list becomes a
    hash-set lookup in the plan (``InSet``), so the cost is linear in tokens.
    """
    stop = [w.lower() for w in (words if words is not None else english_stop_words())]
    return F.filter(as_col(tokens), lambda t: ~F.lower(t).isin(stop))


def extract_links(text) -> Column:
    """Sorted, case-sensitive set of link texts of raw wiki markup.

    Every ``[[...]]`` whose inside holds only ASCII word characters, white
    space and pipes counts; its inside, without trailing pipes, is split at
    each pipe, so targets and display labels are both links.  Nothing is
    trimmed.  NULL or '' gives [].
    """
    inner = F.regexp_extract_all(F.coalesce(as_col(text), F.lit("")), F.lit(LINK_PATTERN), 1)
    stripped = F.transform(inner, lambda m: F.regexp_replace(m, r"\|+\z", ""))
    pieces = F.flatten(F.transform(F.filter(stripped, lambda m: m != ""), lambda m: F.split(m, r"\|")))
    return F.sort_array(F.array_distinct(pieces))


def _run_ends(sorted_terms: Column) -> Column:
    """``(term, i)`` for each index ``i`` where a run of equal terms ends in a sorted array."""
    successor = F.slice(sorted_terms, 2, F.greatest(F.size(sorted_terms), F.lit(1)))
    flagged = F.zip_with(
        sorted_terms, successor, lambda x, y: F.struct(x.alias("term"), (~x.eqNullSafe(y)).alias("last"))
    )
    indexed = F.transform(flagged, lambda z, i: F.struct(z["term"].alias("term"), z["last"].alias("last"), i.alias("i")))
    return F.transform(F.filter(indexed, lambda z: z["last"]), lambda z: F.struct(z["term"].alias("term"), z["i"].alias("i")))


def _counts_from_ends(ends: Column) -> Column:
    start = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(-1).alias("i")))
    counted = F.zip_with(
        ends,
        F.concat(start, ends),
        lambda e, p: F.struct(e["term"].alias("key"), (e["i"] - p["i"]).cast("bigint").alias("value")),
    )
    return F.map_from_entries(F.filter(counted, lambda z: z["value"].isNotNull()))


def term_counts(terms) -> Column:
    """Count the terms of one row into a ``map<string,bigint>`` sorted by term.

    Works inside the row: the array is sorted, each element is paired with its
    successor to find where runs of equal terms end, and run lengths become
    the counts.  O(n log n) per row, no shuffle, however long the page.  An
    empty array gives an empty map.  On DataFrames prefer
    :func:`with_term_counts`, which evaluates each intermediate array once.
    """
    return _counts_from_ends(_run_ends(F.sort_array(as_col(terms))))


def with_term_counts(df, terms_col: str = "terms", out_col: str = "term_freq"):
    """Add ``out_col = term_counts(terms_col)`` in stages.

    Array functions with lambdas are evaluated per row without common
    subexpression elimination, so each intermediate array is projected as its
    own column; Catalyst keeps these projections apart because each is read
    more than once.
    """
    return (
        df.withColumn("_sorted_terms", F.sort_array(terms_col))
        .withColumn("_run_ends", _run_ends(F.col("_sorted_terms")))
        .withColumn(out_col, _counts_from_ends(F.col("_run_ends")))
        .drop("_sorted_terms", "_run_ends")
    )
