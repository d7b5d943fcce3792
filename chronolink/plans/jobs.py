"""The two batch jobs.

``run_snapshot_job``: page dump -> title gate -> revision report -> yearly
snapshots (Parquet, partitioned by year).  It can be re-run with the same
arguments after a failure at any point: committed reports and finished snapshot
years are kept, anything else is rewritten whole.  An output folder belongs to
the run that started it; a run on another input or with other arguments is refused.

``run_graph_job``: snapshots -> scored edges -> link reports, yearly ranks,
text exports and graph-database import files.  Re-running replaces every
output.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.operators.graph import named_ranks, pagerank_by_year
from chronolink.operators.links import page_nodes
from chronolink.operators.quality import assert_unique_titles
from chronolink.operators.reports import (
    duplicate_titles,
    links_per_page,
    links_per_page_year,
    links_per_year,
    revisions_per_year,
)
from chronolink.operators.revisions import explode_revisions, with_calendar
from chronolink.operators.similarity import similarity_edges
from chronolink.operators.snapshots import FIRST_YEAR, LAST_YEAR, snapshots_from_revisions
from chronolink.operators.vocabulary import DEFAULT_VOCABULARY_SIZE
from chronolink.sources.dump import parse_page_chunks, read_page_dump, split_malformed, split_xml_pages
from chronolink.sources.edges import read_edges, write_edges
from chronolink.sources.exports import export_graph_text, export_graphdb_edges, export_graphdb_nodes
from chronolink.sources.fs import exists, is_complete, read_text, size_of, write_text
from chronolink.sources.reports import write_report
from chronolink.sources.snapshots import read_snapshots, write_snapshots

# Output folders under a job's output base.
DUPLICATES = "outputs/dup"
REVISION_YEARS = "outputs/revision_year"
SNAPSHOTS = "snapshots"
QUARANTINE = "quarantine"
RUN_RECORD = "run.json"
FINISHED_YEARS = "finished_years"
LINK_COUNT = "outputs/linkCount"
PAGE_LINKS = "outputs/page_d"
LINK_TIME = "outputs/linkTime"
RANK_TIME = "outputs/rankTime"
EDGES = "edges"
GRAPH_INPUT = "graph_input"
SCORED_EDGES = "outputs/dfMerged"
GRAPH_TEXT = "outputs/graph"
GRAPHDB_NODES = "outputs/graphdb/nodes"
GRAPHDB_EDGES = "outputs/graphdb/edges"


class ForeignOutputError(ValueError):
    """An output folder that holds the results of another run."""


def describe_arguments(first: int = FIRST_YEAR, last: int = LAST_YEAR, size: int = DEFAULT_VOCABULARY_SIZE) -> dict:
    """A snapshot run whose input is unknown."""
    return {"input": None, "first": first, "last": last, "size": size}


def describe_run(spark: SparkSession, dump_path: str, **kwargs) -> dict:
    """What tells one snapshot run from another: its input and arguments."""
    return describe_arguments(**kwargs) | {"input": dump_path, "bytes": size_of(spark, dump_path)}


def claim_output(spark: SparkSession, out: str, run: dict) -> None:
    """Record ``run`` as the owner of ``out``; fails when another run owns it or its results are unclaimed."""
    record = f"{out.rstrip('/')}/{RUN_RECORD}"
    if exists(spark, record):
        if json.loads(read_text(spark, record)) != run:
            raise ForeignOutputError(f"{out} belongs to another run; choose a new folder")
    elif exists(spark, f"{out.rstrip('/')}/{SNAPSHOTS}") or exists(spark, f"{out.rstrip('/')}/outputs"):
        raise ForeignOutputError(f"{out} holds results of an unknown run; choose a new folder")
    else:
        write_text(spark, record, json.dumps(run))


def mark_finished(spark: SparkSession, out: str, years: list[int]) -> None:
    """Record snapshot years as completely written."""
    for year in years:
        write_text(spark, f"{out.rstrip('/')}/{FINISHED_YEARS}/{year}", "")


def _write_once(spark: SparkSession, df: DataFrame, path: str, header: bool, single_file: bool = False) -> None:
    """Write a report unless an earlier run already committed it."""
    if not is_complete(spark, path):
        write_report(df, path, header=header, single_file=single_file, replace=True)


def run_snapshot_job_on_pages(
    spark: SparkSession,
    pages: DataFrame,
    out: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    size: int = DEFAULT_VOCABULARY_SIZE,
    run: dict | None = None,
) -> DataFrame:
    """Gate, report and snapshot ``pages``; returns the snapshots read back from ``out``.

    ``run`` identifies input and arguments.  Without it the run can't be told from
    others, so ``out`` must be new or claimed by such a run before.
    """
    base = out.rstrip("/")
    claim_output(spark, base, run or describe_arguments(first, last, size))
    dups = duplicate_titles(pages)
    # Repeated titles are not bounded by anything; per-year reports are.
    _write_once(spark, dups, f"{base}/{DUPLICATES}", header=False)
    assert_unique_titles(dups)

    revisions = explode_revisions(pages)
    _write_once(spark, revisions_per_year(with_calendar(revisions)), f"{base}/{REVISION_YEARS}", header=True, single_file=True)

    target = f"{base}/{SNAPSHOTS}"
    years = [y for y in range(first, last + 1) if not exists(spark, f"{base}/{FINISHED_YEARS}/{y}")]
    if years:
        snapshots = snapshots_from_revisions(revisions, None, first, last, size)
        write_snapshots(snapshots.where(F.col("snapshot_year").isin(years)), target, replace=True)
        mark_finished(spark, base, years)
    return read_snapshots(spark, target)


def run_snapshot_job(spark: SparkSession, dump_path: str, out: str, **kwargs) -> DataFrame:
    """The snapshot job on a Parquet page dump at ``dump_path``."""
    return run_snapshot_job_on_pages(
        spark, read_page_dump(spark, dump_path), out, run=describe_run(spark, dump_path, **kwargs), **kwargs
    )


def run_snapshot_job_on_chunks(spark: SparkSession, chunks: DataFrame, out: str, run: dict | None = None, **kwargs) -> DataFrame:
    """The snapshot job on the page chunks of an XML export; malformed ones go to ``out/quarantine``."""
    base = out.rstrip("/")
    run = run or describe_arguments(**kwargs)
    claim_output(spark, base, run)
    parsed = parse_page_chunks(chunks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pages, malformed = split_malformed(parsed)
        if not is_complete(spark, f"{base}/{QUARANTINE}"):
            malformed.write.mode("overwrite").parquet(f"{base}/{QUARANTINE}")
        return run_snapshot_job_on_pages(spark, pages, base, run=run, **kwargs)
    finally:
        parsed.unpersist()


def run_xml_snapshot_job(spark: SparkSession, export_path: str, out: str, **kwargs) -> DataFrame:
    """The snapshot job on XML export files at ``export_path``, plain or compressed."""
    return run_snapshot_job_on_chunks(
        spark, split_xml_pages(spark, export_path), out, run=describe_run(spark, export_path, **kwargs), **kwargs
    )


@dataclass
class GraphJobResult:
    nodes: DataFrame
    edges: DataFrame
    ranks: DataFrame
    named_ranks: DataFrame

    def release(self) -> None:
        for df in (self.nodes, self.ranks):
            df.unpersist()


def record_graph_input(snapshots: DataFrame, out: str) -> None:
    """Write down which page revisions the graph outputs under ``out`` were made from."""
    seen = snapshots.select("id", "title", "snapshot_year", "revision_id")
    seen.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{GRAPH_INPUT}")


def write_graph_outputs(nodes: DataFrame, edges: DataFrame, out: str, **rank_kwargs) -> GraphJobResult:
    """Report, rank and export scored edges; every output is replaced."""
    base = out.rstrip("/")
    nodes = nodes.persist(StorageLevel.MEMORY_AND_DISK)
    write_report(links_per_year(edges), f"{base}/{LINK_COUNT}", single_file=True, replace=True)
    # Per-page reports grow with the wiki, so they keep Spark's partitioning;
    # the per-year report has at most one row per snapshot year.
    write_report(links_per_page(edges), f"{base}/{PAGE_LINKS}", replace=True)
    write_report(links_per_page_year(edges), f"{base}/{LINK_TIME}", replace=True)

    ranks = pagerank_by_year(nodes, edges, **rank_kwargs).persist(StorageLevel.MEMORY_AND_DISK)
    named = named_ranks(ranks, nodes)
    write_report(named, f"{base}/{RANK_TIME}", replace=True)

    export_graph_text(nodes, edges, ranks, f"{base}/{GRAPH_TEXT}")
    export_graphdb_nodes(nodes, f"{base}/{GRAPHDB_NODES}")
    export_graphdb_edges(edges, f"{base}/{GRAPHDB_EDGES}")
    write_report(edges, f"{base}/{SCORED_EDGES}", replace=True)
    return GraphJobResult(nodes=nodes, edges=edges, ranks=ranks, named_ranks=named)


def run_graph_job_on_snapshots(spark: SparkSession, snapshots: DataFrame, out: str, **rank_kwargs) -> GraphJobResult:
    """Score, report, rank and export; every output is replaced on a re-run.

    The scored edges are written by year first, and all other outputs are made from that table.
    """
    base = out.rstrip("/")
    write_edges(similarity_edges(snapshots), f"{base}/{EDGES}")
    result = write_graph_outputs(page_nodes(snapshots), read_edges(spark, f"{base}/{EDGES}"), base, **rank_kwargs)
    record_graph_input(snapshots, base)
    return result


def run_graph_job(spark: SparkSession, snapshots_path: str, out: str, **rank_kwargs) -> GraphJobResult:
    """The graph job on the snapshot dataset at ``snapshots_path`` (all years)."""
    return run_graph_job_on_snapshots(spark, read_snapshots(spark, snapshots_path), out, **rank_kwargs)
