"""The eight-revision golden history: snapshots, scored edges and yearly ranks."""

import pytest
from chronolink.operators import links as link_ops
from chronolink.operators import reports
from chronolink.operators.similarity import similarity_edges
from chronolink.operators.snapshots import snapshots_from_revisions

HISTORY = [
    (1, "Rome", 10, "2007-03-01T10:00:00Z", "Rome is a city. [[Italy]]"),
    (1, "Rome", 11, "2008-04-25T09:00:00Z", "vandalism"),
    (1, "Rome", 12, "2008-04-25T15:49:58Z", "Rome is the capital. [[Italy]] [[italy]] [[Rome]]"),
    (2, "Italy", 20, "2007-06-01T00:00:00Z", "Italy is a country. [[Rome|capital]] [[Milan]]"),
    (2, "Italy", 21, "2019-01-01T00:00:00Z", "future"),
    (3, "Milan", 30, "2010-01-01T00:00:00Z", "Milan is a city. [[Italy]] [[Category:Cities]]"),
    (4, "Capital", 40, "1999-12-31T23:59:59Z", None),
    (5, "Broken", 50, "junk", "[[Rome]]"),
]
SCHEMA = "id long, title string, revision_id long, ts string, text string"

# (years, src, dst, linked_page, text_jaccard, link_jaccard, cosine, similarity)
EDGES = [
    ((2007,), 1, 2, "Italy", 1 / 6, 0.0, 0.288675, 0.091068),
    ((2007,), 2, 1, "Rome", 1 / 6, 0.0, 0.288675, 0.091068),
    ((2007, 2008, 2010), 2, 4, "capital", 0.0, 0.0, 0.0, 0.0),
    ((2008, 2010), 1, 2, "Italy", 1 / 6, 0.25, 1 / 3, 0.25),
    ((2008, 2010), 1, 2, "italy", 1 / 6, 0.25, 1 / 3, 0.25),
    ((2008, 2010), 2, 1, "Rome", 1 / 6, 0.25, 1 / 3, 0.25),
    ((2010,), 2, 3, "Milan", 1 / 3, 0.0, 0.5, 1 / 6),
    ((2010,), 3, 2, "Italy", 1 / 3, 0.0, 0.5, 1 / 6),
]

RANKS = {
    2007: {1: 1.067666, 2: 1.386092, 3: 0.478576, 4: 1.067666},
    2008: {1: 1.067666, 2: 1.386092, 3: 0.478576, 4: 1.067666},
    2010: {1: 0.783715, 2: 1.648855, 3: 0.783715, 4: 0.783715},
}


@pytest.fixture(scope="module")
def snapshots(spark):
    revs = spark.createDataFrame(HISTORY, SCHEMA)
    return snapshots_from_revisions(revs).cache()


def test_snapshot_contents(snapshots):
    got = {}
    for r in snapshots.select("snapshot_year", "revision_id").collect():
        got.setdefault(r[0], set()).add(r[1])
    assert got == {2007: {10, 20, 40}, 2008: {12, 20, 40}, 2010: {12, 20, 30, 40}}


def test_null_text_has_empty_features(snapshots):
    row = snapshots.where("revision_id = 40 and snapshot_year = 2007").first()
    assert row["links"] == []
    assert row["tokens"] == [""]


def test_scored_edges(snapshots):
    rows = similarity_edges(snapshots).collect()
    expected = sorted(
        (y, s, d, lp, tj, lj, c, sim) for years, s, d, lp, tj, lj, c, sim in EDGES for y in years
    )
    got = sorted(
        (r["snapshot_year"], r["src"], r["dst"], r["linked_page"], r["text_jaccard"], r["link_jaccard"],
         r["cosine"], r["similarity"])
        for r in rows
    )
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:4] == e[:4]
        assert g[4:] == pytest.approx(e[4:], abs=1e-6)


def test_links_per_year(snapshots):
    edges = link_ops.resolve_links(snapshots)
    got = {r[0]: r[1] for r in reports.links_per_year(edges).collect()}
    assert got == {2007: 3, 2008: 4, 2010: 6}


def test_page_nodes_lower_case_titles(snapshots):
    got = {r["id"]: r["name"] for r in link_ops.page_nodes(snapshots).collect()}
    assert got == {1: "rome", 2: "italy", 3: "milan", 4: "capital"}
