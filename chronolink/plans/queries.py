"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet:
``page_dump.parquet`` (a nested page dump), ``revision_feed.parquet``
(revisions delivered after the dump) and ``dump_pages_xml.parquet`` (raw XML
export chunks).  Queries that write outputs use a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.functions.dates import millis_to_date as _millis_to_date
from chronolink.functions.dates import revision_calendar as _calendar
from chronolink.functions.dates import timestamp_to_millis as _to_millis
from chronolink.functions.sql import register_sql_functions
from chronolink.functions.text import clean_text as _clean
from chronolink.functions.text import extract_links as _links
from chronolink.functions.text import remove_stopwords as _remove
from chronolink.functions.text import tokenize as _tokenize
from chronolink.operators import components
from chronolink.operators import links as link_ops
from chronolink.operators import mentions
from chronolink.operators import repairs
from chronolink.operators import reports
from chronolink.operators import subjects
from chronolink.operators.revisions import explode_revisions as _explode
from chronolink.operators.revisions import revision_terms, with_calendar
from chronolink.operators.similarity import similarity_edges as _similarity_edges
from chronolink.operators.snapshots import snapshot_years as _snapshot_years
from chronolink.operators.snapshots import link_snapshots, snapshots_from_revisions
from chronolink.operators.vocabulary import fit_vocabulary, term_frequencies as _term_frequencies
from chronolink.plans import contributors, damage, forecast, infoboxes, jobs, output_audit
from chronolink.session import shared_work_dir
from chronolink.sources.dump import CONTRIBUTOR_SCHEMA, parse_page_chunks, read_page_dump, split_malformed

# ---------------------------------------------------------------- inputs


def pages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_page_dump(spark, f"{data_dir}/page_dump.parquet")


def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/revision_feed.parquet")


def revisions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _explode(pages_of(spark, data_dir))


def snapshots_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots_from_revisions(revisions_of(spark, data_dir))


def link_snapshots_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots for queries that read links and titles only."""
    return link_snapshots(revisions_of(spark, data_dir))


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity_edges(snapshots_of(spark, data_dir))


# ---------------------------------------------------------------- jobs


def snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot job on the page dump; returns the snapshots it wrote."""
    return jobs.run_snapshot_job(spark, f"{data_dir}/page_dump.parquet", shared_work_dir(spark, "snapshot-job"))


def _both_jobs(spark: SparkSession, data_dir: str) -> jobs.GraphJobResult:
    out = shared_work_dir(spark, "jobs")
    jobs.run_snapshot_job(spark, f"{data_dir}/page_dump.parquet", out)
    return jobs.run_graph_job(spark, f"{out}/{jobs.SNAPSHOTS}", out)


def graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph job on the snapshots written by the snapshot job; returns the scored edges."""
    return _both_jobs(spark, data_dir).edges


def dump_to_yearly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs chained; returns every page's rank per ranked year with its name."""
    return _both_jobs(spark, data_dir).named_ranks


# ---------------------------------------------------------------- feed


# ---------------------------------------------------------------- sources and sinks


def read_page_dump_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse XML export chunks into nested pages; malformed chunks go to a quarantine folder."""
    parsed = parse_page_chunks(spark.read.parquet(f"{data_dir}/dump_pages_xml.parquet"))
    pages, quarantine = split_malformed(parsed.persist(StorageLevel.MEMORY_AND_DISK))
    quarantine.write.parquet(shared_work_dir(spark, "xml-quarantine"))
    return pages


SNAPSHOT_YEARS_TO_READ = (2005, 2010, 2018)


def contributor_content_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits, pages and introduced and surviving terms of every contributor; malformed chunks go to a quarantine folder."""
    chunks = spark.read.parquet(f"{data_dir}/dump_pages_xml.parquet")
    pages, quarantine = split_malformed(parse_page_chunks(chunks, CONTRIBUTOR_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK))
    quarantine.write.parquet(shared_work_dir(spark, "xml-quarantine"))
    return contributors.contributor_content_share(pages)


# ---------------------------------------------------------------- quality


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_titles(pages_of(spark, data_dir))


# ---------------------------------------------------------------- revisions and text


def explode_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions_of(spark, data_dir)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions_of(spark, data_dir).select("id", "revision_id", _clean("text").alias("text_clean"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = revisions_of(spark, data_dir).select("id", "revision_id", _clean("text").alias("c"))
    return cleaned.select("id", "revision_id", _tokenize("c").alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_terms(revisions_of(spark, data_dir)).select("id", "revision_id", "terms")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions_of(spark, data_dir).select("id", "revision_id", _links("text").alias("links"))


def revision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    inst, date, year = _calendar("ts")
    return revisions_of(spark, data_dir).select(
        "id", "revision_id", inst.alias("revision_ts"), date.alias("revision_date"), year.alias("revision_year")
    )


def timestamp_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions_of(spark, data_dir).select("id", "revision_id", _to_millis("ts").alias("millis"))


def millis_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    ms = timestamp_to_millis(spark, data_dir)
    return ms.select("id", "revision_id", "millis", _millis_to_date("millis").alias("revision_date"))


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and compute the text and time features in one SQL statement."""
    register_sql_functions(spark)
    revisions_of(spark, data_dir).createOrReplaceTempView("revision_elements")
    return spark.sql(SQL_FUNCTIONS_QUERY)


SQL_FUNCTIONS_QUERY = """
SELECT id, revision_id, text_clean, millis, links, millis_to_date(millis) AS revision_date,
       jaccard_similarity(terms, terms) AS self_jaccard
FROM (
  SELECT id, revision_id, clean_text(text) AS text_clean, timestamp_to_millis(ts) AS millis,
         extract_links(text) AS links, remove_stopwords(tokenize(clean_text(text))) AS terms
  FROM revision_elements
)
"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_vocabulary(revision_terms(revisions_of(spark, data_dir))).terms


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    # (id, position in the page's revision array) identifies an element, repeats included
    elements = pages_of(spark, data_dir).select("id", F.posexplode("revision").alias("pos", "r")).select(
        "id", "pos", F.col("r.id").alias("revision_id"), F.col("r.text._VALUE").alias("text")
    )
    revs = revision_terms(elements)
    vocabulary = fit_vocabulary(revs)
    return _term_frequencies(revs, vocabulary, ["id", "pos"], fitted=True).select("id", "revision_id", "term_freq")


def revisions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revisions_per_year(with_calendar(revisions_of(spark, data_dir)))


def revision_edit_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    from chronolink.plans.edits import edit_similarity

    return edit_similarity(revisions_of(spark, data_dir))


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that restore an earlier text of their page, and how many revisions each one undid."""
    from chronolink.plans.edits import reverted_edits as _reverted

    return _reverted(revisions_of(spark, data_dir))


def rising_terms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty terms that spread most over the pages since the previous snapshot."""
    return subjects.rising_terms_by_year(revisions_of(spark, data_dir))


def category_links_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wiki's categories link to each other in each snapshot year."""
    snaps = link_snapshots(revisions_of(spark, data_dir), categories=subjects.categories("text"))
    return subjects.category_links_by_year(snaps.persist(StorageLevel.MEMORY_AND_DISK))


# ---------------------------------------------------------------- snapshots


def yearly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots_of(spark, data_dir)


def snapshot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_years(with_calendar(revisions_of(spark, data_dir)))


def snapshot_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = link_snapshots_of(spark, data_dir).select("id", "title", "snapshot_year", "revision_id")
    return reports.snapshot_changes_by_year(snaps, snaps.select("snapshot_year").distinct())


def page_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.page_nodes(link_snapshots_of(spark, data_dir))


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.explode_links(link_snapshots_of(spark, data_dir))


def distinct_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.distinct_link_targets(link_snapshots_of(spark, data_dir))


def unresolved_links_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.unresolved_links_per_year(link_snapshots_of(spark, data_dir))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The rows of the latest snapshot year."""
    snapshots = snapshots.persist(StorageLevel.MEMORY_AND_DISK)
    return snapshots.where(F.col("snapshot_year") == snapshots.agg(F.max("snapshot_year")).first()[0])


def unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages whose text names another page without linking to it."""
    return mentions.unlinked_mentions(latest_snapshot(snapshots_of(spark, data_dir)))


# ---------------------------------------------------------------- edges and scores


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.resolve_links(link_snapshots_of(spark, data_dir))


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(spark, data_dir)


_EDGE_KEY = ["src", "dst", "linked_page", "snapshot_year"]


def edge_text_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(spark, data_dir).select(*_EDGE_KEY, "text_jaccard")


def edge_link_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(spark, data_dir).select(*_EDGE_KEY, "link_jaccard")


def edge_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(spark, data_dir).select(*_EDGE_KEY, "cosine")


def composite_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(spark, data_dir).select(*_EDGE_KEY, "similarity")


def links_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.links_per_year(resolve_links(spark, data_dir))


def links_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.links_per_page(resolve_links(spark, data_dir))


def links_per_page_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.links_per_page_year(resolve_links(spark, data_dir))


def in_degree_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.in_degree_by_year(resolve_links(spark, data_dir))


def similarity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.similarity_by_year(edges_of(spark, data_dir))


def reciprocal_links_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reciprocal_links_by_year(resolve_links(spark, data_dir))


def edge_churn_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = link_snapshots_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return reports.edge_churn_by_year(link_ops.resolve_links(snaps), snaps.select("snapshot_year").distinct())


def link_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most probable new links of each page, learned before the latest snapshot year and tested on it."""
    snaps = link_snapshots_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    edges = link_ops.resolve_links(snaps).select("src", "dst", "snapshot_year").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    years = sorted(r[0] for r in snaps.select("snapshot_year").distinct().collect())
    return forecast.forecast_links(snaps.select("id", "snapshot_year").distinct(), edges, years)


def broken_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For links of the latest snapshot that lead nowhere, the page whose title is spelled almost the same."""
    return repairs.link_repairs(latest_snapshot(link_snapshots_of(spark, data_dir)))


# ---------------------------------------------------------------- facts and damage


def infobox_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each infobox field of a page held, from when until when."""
    return infoboxes.run_infobox_job(revisions_of(spark, data_dir), shared_work_dir(spark, "infoboxes"))


def edit_damage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each edit of the latest snapshot year damages its page, learned from the years before."""
    return damage.forecast_damage(revisions_of(spark, data_dir), shared_work_dir(spark, "edit-damage"))


# ---------------------------------------------------------------- graph


SUBGRAPH_YEAR = 2010


def _nodes_and_links(spark: SparkSession, data_dir: str):
    snaps = link_snapshots_of(spark, data_dir).select("id", "title", "revision_id", "snapshot_year", "links")
    snaps = snaps.persist(StorageLevel.MEMORY_AND_DISK)
    return link_ops.page_nodes(snaps), link_ops.resolve_links(snaps)


def link_components_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of pages that hang together by links in each snapshot year."""
    nodes, edges = _nodes_and_links(spark, data_dir)
    return components.link_components_by_year(nodes, edges)


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each page-to-page link lives across the yearly snapshots."""
    _, edges = _nodes_and_links(spark, data_dir)
    return reports.link_lifetimes(edges)
