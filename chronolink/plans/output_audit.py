"""Comparing the files that the graph job wrote with what they should hold.

Every file is read back as text and parsed strictly; every record becomes a key of its exact fields and a
list of its inexact numbers.  Equal records cancel out first, by count.  What is left is paired within its
key, where numbers may differ a little, since sums of doubles depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.operators.graph import named_ranks, pagerank_by_year
from chronolink.operators.links import page_nodes
from chronolink.operators.reports import links_per_page, links_per_page_year, links_per_year
from chronolink.operators.similarity import SCORE_COLUMNS, similarity_edges
from chronolink.plans import jobs
from chronolink.sources.exports import EDGE_TYPE_PREFIX, NODE_LABEL
from chronolink.sources.reports import read_fields

#: Relative differences that ranks and other numbers may show.
RANK_TOLERANCE, TOLERANCE = 1e-3, 1e-6
_RECORD = ["output", "key", "numbers", "tolerance"]


def _records(output: str, rows: DataFrame, exact: list[Column], numbers: list[Column], tolerance: float = TOLERANCE,
             valid: Column | None = None) -> DataFrame:
    """Rows as records; those that are not ``valid`` get a null key, which nothing expected has."""
    key = F.to_json(F.array(*[c.cast("string") for c in exact]))
    values = F.array(*[c.cast("double") for c in numbers]).cast("array<double>")
    return rows.select(F.lit(output).alias("output"), (key if valid is None else F.when(valid, key)).alias("key"), values.alias("numbers"),
                       F.lit(tolerance).alias("tolerance"))


def expected_records(snapshots: DataFrame) -> DataFrame:
    """All records that the graph job should write for ``snapshots``."""
    nodes = page_nodes(snapshots).persist(StorageLevel.MEMORY_AND_DISK)
    edges = similarity_edges(snapshots).persist(StorageLevel.MEMORY_AND_DISK)
    ranks = pagerank_by_year(nodes, edges)
    c, year = F.col, F.col("snapshot_year")
    scores = [c(name) for name in SCORE_COLUMNS]

    def whole(output: str, rows: DataFrame, numbers: tuple[str, ...] = (), tolerance: float = TOLERANCE) -> DataFrame:
        return _records(output, rows, [c(x) for x in rows.columns if x not in numbers], [c(x) for x in numbers], tolerance)

    tables = [
        whole("links_per_year", links_per_year(edges)), whole("links_per_page", links_per_page(edges)),
        whole("links_per_page_year", links_per_page_year(edges)),
        whole("named_ranks", named_ranks(ranks, nodes), ("rank",), RANK_TOLERANCE), whole("scored_edges", edges, SCORE_COLUMNS),
        _records("text_vertices", nodes, [c("id"), c("name")], []),
        _records("text_edges", edges, [c("src"), c("dst"), year], scores[-1:]),
        _records("text_ranks", ranks, [year, c("id")], [c("rank")], RANK_TOLERANCE),
        _records("graphdb_nodes", nodes, [c("id"), c("name"), F.lit(NODE_LABEL)], []),
        _records("graphdb_edges", edges, [c("src"), c("dst"), F.concat(F.lit(EDGE_TYPE_PREFIX), year.cast("string"))], scores[-1:]),
    ]
    return _together(tables)


def _together(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def written_records(spark: SparkSession, out: str, like: DataFrame) -> DataFrame:
    """All records in the graph job's files under ``out``; ``like`` has the columns of the scored edges."""
    base = out.rstrip("/")

    def report(output: str, folder: str, columns: list[str], numbers: tuple[str, ...] = (), tolerance: float = TOLERANCE) -> DataFrame:
        fields = read_fields(spark, f"{base}/{folder}", columns)
        parsed = F.col("fits")
        for name in numbers:
            parsed &= F.col(name).isNull() | F.col(name).try_cast("double").isNotNull()
        values = [F.col(name).try_cast("double") for name in numbers]
        return _records(output, fields, [F.col(x) for x in columns if x not in numbers], values, tolerance, parsed)

    def lines(output: str, folder: str, pattern: str, exact: int, tolerance: float = TOLERANCE, more: tuple[str, ...] = ()) -> DataFrame:
        rows = spark.read.text(f"{base}/{jobs.GRAPH_TEXT}/{folder}")
        fields = [F.regexp_extract("value", pattern, i + 1) for i in range(exact)]
        numbers = [] if "number" not in pattern else [F.regexp_extract("value", pattern, exact + 1)]
        valid = F.col("value").rlike(pattern)
        for n in numbers:
            valid &= (n == "null") | n.try_cast("double").isNotNull()
        return _records(output, rows, [F.col(x) for x in more] + fields, [n.try_cast("double") for n in numbers], tolerance, valid)

    graph_edges = [":START_ID", ":END_ID", ":TYPE", "similarity"]
    return _together([
        report("links_per_year", jobs.LINK_COUNT, links_per_year(like).columns),
        report("links_per_page", jobs.PAGE_LINKS, links_per_page(like).columns),
        report("links_per_page_year", jobs.LINK_TIME, links_per_page_year(like).columns),
        report("named_ranks", jobs.RANK_TIME, ["id", "rank", "snapshot_year", "name"], ("rank",), RANK_TOLERANCE),
        report("scored_edges", jobs.SCORED_EDGES, like.columns, SCORE_COLUMNS),
        lines("text_vertices", "vertices", r"(?s)^\((-?\d+),(.*)\)\z", 2),
        lines("text_edges", "edges", r"^Edge\((-?\d+),(-?\d+),\((-?\d+),(?<number>[^)]*)\)\)\z", 3),
        lines("text_ranks", "ranks", r"^\((-?\d+),(?<number>[^)]*)\)\z", 1, RANK_TOLERANCE, ("snapshot_year",)),
        report("graphdb_nodes", jobs.GRAPHDB_NODES, ["id", "name", "label"]),
        report("graphdb_edges", jobs.GRAPHDB_EDGES, graph_edges, ("similarity",)),
    ])


def agree(a: list[float | None], b: list[float | None], tolerance: float) -> bool:
    """Whether two lists of numbers are equal up to a relative difference; null agrees with null only."""
    return all(x == y or (x is not None and y is not None and abs(x - y) <= tolerance * max(abs(x), abs(y))) for x, y in zip(a, b))


def unpaired(left: list[dict], tolerance: float) -> tuple[int, int]:
    """Records missing and unexpected among those of one key: ``surplus`` above 0 is written too often, below 0 too seldom."""
    order = sorted(left, key=lambda r: [(x is not None, x or 0.0) for x in r["numbers"]])
    missing = [[r["numbers"], -r["surplus"]] for r in order if r["surplus"] < 0]
    unexpected = [[r["numbers"], r["surplus"]] for r in order if r["surplus"] > 0]
    for lost in missing:
        for extra in unexpected:
            if lost[1] and extra[1] and agree(lost[0], extra[0], tolerance):
                paired = min(lost[1], extra[1])
                lost[1], extra[1] = lost[1] - paired, extra[1] - paired
    return sum(n for _, n in missing), sum(n for _, n in unexpected)


def _pair_left_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        pairs = [unpaired(list(left), tolerance) for left, tolerance in zip(rows["left"], rows["tolerance"])]
        yield pd.DataFrame({"output": rows["output"], "missing": [p[0] for p in pairs], "unexpected": [p[1] for p in pairs]})


def compare_records(written: DataFrame, expected: DataFrame) -> DataFrame:
    """Per output: its ``records``, and those ``missing`` and ``unexpected``; each record has one counterpart at most."""
    both = written.withColumn("sign", F.lit(1)).unionByName(expected.withColumn("sign", F.lit(-1)))
    counted = both.groupBy(*_RECORD).agg(F.sum("sign").alias("surplus"), F.count_if(F.col("sign") > 0).alias("records")).persist(StorageLevel.MEMORY_AND_DISK)
    uneven = counted.where(F.col("surplus") != 0)
    lost = uneven.where(F.col("key").isNotNull()).groupBy("output", "key", "tolerance").agg(F.collect_list(F.struct("numbers", "surplus")).alias("left"))
    found = lost.select("output", "left", "tolerance").mapInPandas(_pair_left_over, "output string, missing long, unexpected long")
    unread = uneven.where(F.col("key").isNull()).select("output", F.lit(0).cast("long").alias("missing"), F.col("surplus").alias("unexpected"))
    totals = counted.select("output", "records", F.lit(0).cast("long").alias("missing"), F.lit(0).cast("long").alias("unexpected"))
    damage = found.unionByName(unread).withColumn("records", F.lit(0).cast("long"))
    return totals.unionByName(damage).groupBy("output").agg(*[F.sum(c).alias(c) for c in ("records", "missing", "unexpected")])


OUTPUTS = (
    "links_per_year", "links_per_page", "links_per_page_year", "named_ranks", "scored_edges", "text_vertices", "text_edges",
    "text_ranks", "graphdb_nodes", "graphdb_edges",
)


def audit_graph_outputs(spark: SparkSession, snapshots: DataFrame, out: str) -> DataFrame:
    """Read every file of the graph job under ``out`` and compare it with what ``snapshots`` ask for.

    One row for each of ``OUTPUTS``, also where there is nothing to compare.
    """
    edges = similarity_edges(snapshots)
    found = compare_records(written_records(spark, out, edges), expected_records(snapshots))
    every = spark.createDataFrame([(name,) for name in OUTPUTS], "output string")
    none = F.lit(0).cast("long")
    return every.join(found, "output", "left").select("output", *[F.coalesce(c, none).alias(c) for c in ("records", "missing", "unexpected")])
