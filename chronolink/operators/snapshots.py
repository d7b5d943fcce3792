"""Rebuilding the wiki as it stood at the end of each year (an as-of join).

For each snapshot year ``y`` and each page ``(id, title)``, the snapshot holds
the page's newest revision dated in ``y`` or before, newest meaning greatest
``(revision_ts, revision_id)``.  Pages not edited in ``y`` carry their earlier
revision forward.

Plan, chosen so that nothing fans out before it is reduced:

1. one *version* per page and revision year: the year's newest revision
   (a grouped ``max`` with map-side partial aggregation);
2. ``lead`` over a page's versions ends each version's validity interval; a
   page has at most one version per year, so the window partitions are small;
3. features are computed once per version, and each version is expanded to
   the snapshot years of its interval by an equi-join with the snapshot-year
   list, which holds at most ``last - first + 1`` rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolink.functions.text import extract_links, with_term_counts
from chronolink.operators.revisions import revision_terms, with_calendar, with_text_features
from chronolink.operators.vocabulary import DEFAULT_VOCABULARY_SIZE, Vocabulary, fit_vocabulary, restrict_counts

FIRST_YEAR = 2000
LAST_YEAR = 2018

SNAPSHOT_COLUMNS = (
    "id", "title", "revision_id", "revision_date", "snapshot_year", "tokens", "terms", "term_freq", "links",
)
VERSION_KEY = ["id", "title", "revision_year"]


def snapshot_years(dated: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Distinct revision years in ``[first, last]``, ascending (``snapshot_year``)."""
    return (
        dated.where(F.col("revision_year").between(first, last))
        .select(F.col("revision_year").alias("snapshot_year"))
        .distinct()
        .orderBy("snapshot_year")
    )


def page_versions(dated: DataFrame, last: int = LAST_YEAR, *kept: str) -> DataFrame:
    """One row per ``(id, title, revision_year)``: the newest revision of that year.

    Revisions without a parseable time or dated after ``last`` never count.
    Adds ``next_year``, the page's next version year (NULL for its last).  ``kept`` names
    further columns to keep.
    """
    newest = F.max(F.struct("revision_ts", "revision_id", "revision_date", "text", *kept)).alias("v")
    per_year = (
        dated.where(F.col("revision_year").isNotNull() & (F.col("revision_year") <= last))
        .groupBy(*VERSION_KEY)
        .agg(newest)
        .select(*VERSION_KEY, "v.revision_ts", "v.revision_id", "v.revision_date", "v.text", *[f"v.{c}" for c in kept])
    )
    w = Window.partitionBy("id", "title").orderBy("revision_year")
    return per_year.withColumn("next_year", F.lead("revision_year").over(w))


def expand_to_years(versions: DataFrame, years: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per version and snapshot year of its validity interval."""
    start = F.greatest(F.col("revision_year"), F.lit(first))
    end = F.least(F.coalesce(F.col("next_year") - 1, F.lit(last)), F.lit(last))
    span = F.when(start <= end, F.sequence(start, end))
    expanded = versions.withColumn("snapshot_year", F.explode(span))
    # The year list is bounded by last - first + 1 rows, so broadcasting it is safe.
    return expanded.join(F.broadcast(years.select("snapshot_year")), "snapshot_year")


def featured_versions(versions: DataFrame, vocabulary: Vocabulary, fitted: bool | str = False) -> DataFrame:
    """Versions with ``tokens, terms, links`` and vocabulary-restricted ``term_freq``.

    ``fitted`` says that the vocabulary was fitted on the revisions of these versions, or
    names the column that says so.
    """
    feats = with_term_counts(with_text_features(versions).drop("text"), "terms", "term_freq")
    return restrict_counts(feats, vocabulary, fitted=fitted)


def snapshots_from_revisions(
    revisions: DataFrame,
    vocabulary: Vocabulary | None = None,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    size: int = DEFAULT_VOCABULARY_SIZE,
    fitted: bool | str = False,
) -> DataFrame:
    """Yearly snapshots of flat revisions ``(id, title, revision_id, ts, text)``.

    The vocabulary is fitted on the terms of every revision (repeats included)
    unless one is given; ``fitted`` says that it was fitted on these very revisions, or
    names a boolean column of theirs that says so for each.
    """
    if vocabulary is None:
        fitted = True
        vocabulary = fit_vocabulary(revision_terms(revisions), size)
    dated = with_calendar(revisions)
    versions = page_versions(dated, last, *([fitted] if isinstance(fitted, str) else []))
    years = snapshot_years(versions.select("revision_year"), first, last)
    expanded = expand_to_years(featured_versions(versions, vocabulary, fitted), years, first, last)
    return expanded.select(*SNAPSHOT_COLUMNS)


def link_snapshots(revisions: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, **features: Column) -> DataFrame:
    """Yearly snapshots with their links only: no tokens, terms or term counts, and no vocabulary.

    ``features`` are further columns to keep, by name, each computed from ``text``.
    """
    versions = page_versions(with_calendar(revisions), last)
    years = snapshot_years(versions.select("revision_year"), first, last)
    linked = versions.withColumns({"links": extract_links("text"), **features}).drop("text")
    return expand_to_years(linked, years, first, last).select(
        "id", "title", "revision_id", "revision_date", "snapshot_year", "links", *features
    )


def yearly_snapshots(pages: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR,
                     size: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Yearly snapshots of a nested page dump."""
    from chronolink.operators.revisions import explode_revisions

    return snapshots_from_revisions(explode_revisions(pages), None, first, last, size)
