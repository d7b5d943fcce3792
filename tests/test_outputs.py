"""Links, reports, files and comparisons whose results follow by hand. All rows are made up for the tests."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from chronolink.functions import dates, similarity, text
from chronolink.functions.sql import register_sql_functions
from chronolink.operators import links, reports, subjects
from chronolink.operators.components import link_components_by_year
from chronolink.operators.similarity import similarity_edges
from chronolink.operators.snapshots import link_snapshots, snapshots_from_revisions
from chronolink.plans.edits import edit_similarity, reverted_edits
from tests.test_history import EDGES, HISTORY, SCHEMA


@pytest.fixture(scope="module")
def snapshots(spark):
    return snapshots_from_revisions(spark.createDataFrame(HISTORY, SCHEMA)).cache()


@pytest.fixture(scope="module")
def edges(snapshots):
    return similarity_edges(snapshots).cache()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_link_texts(snapshots):
    exploded = rows(links.explode_links(snapshots), "snapshot_year", "id", "linked_page")
    assert exploded[:4] == [(2007, 1, "Italy"), (2007, 2, "Milan"), (2007, 2, "Rome"), (2007, 2, "capital")]
    assert len(exploded) == 4 + 6 + 7
    assert rows(links.distinct_link_targets(snapshots)) == [("Italy",), ("Milan",), ("Rome",), ("capital",), ("italy",)]
    assert rows(links.distinct_link_targets(snapshots, "ROME")) == [("Italy",), ("Rome",), ("italy",)]
    assert rows(links.unresolved_links_per_year(snapshots)) == [(2007, 4, 1, 1), (2008, 6, 1, 1), (2010, 7, 0, 0)]


def test_link_reports(edges):
    assert rows(reports.links_per_page(edges)) == [(1, "Rome", 5), (2, "Italy", 7), (3, "Milan", 1)]
    assert rows(reports.links_per_page_year(edges)) == [
        (1, "Rome", 2007, 1), (1, "Rome", 2008, 2), (1, "Rome", 2010, 2),
        (2, "Italy", 2007, 2), (2, "Italy", 2008, 2), (2, "Italy", 2010, 3), (3, "Milan", 2010, 1)]
    for year, count, scored, mean, least, most in rows(reports.similarity_by_year(edges)):
        expected = [e[-1] for e in EDGES if year in e[0]]
        assert count == scored == len(expected)
        assert (mean, least, most) == pytest.approx((sum(expected) / len(expected), min(expected), max(expected)), abs=1e-6)


def test_sql_functions_agree_with_column_functions(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([
        ("The Città-2 [[Rome|x]]\t[[a]] ", "2008-04-25T15:49:58Z", {"a": 1, "b": 2}, {"b": 3, "c": 1}),
        ("", "junk", {}, {"b": 3}), (None, None, {"a": 2}, {"a": 5}), ("  ", "2001-13-01T00:00:00Z", {"a": 1}, {"b": 1}),
    ], "text string, ts string, x map<string,bigint>, y map<string,bigint>")
    sql = df.selectExpr(
        "clean_text(text)", "remove_stopwords(tokenize(clean_text(text)))", "extract_links(text)", "timestamp_to_millis(ts)",
        "millis_to_date(timestamp_to_millis(ts))", "jaccard_similarity(map_keys(x), map_keys(y))", "cosine_similarity(x, y)",
        "composite_similarity(0.5D, 0.25D, 1.0D)")
    columns = df.select(
        text.clean_text("text"), text.remove_stopwords(text.tokenize(text.clean_text("text"))), text.extract_links("text"),
        dates.timestamp_to_millis("ts"), dates.millis_to_date(dates.timestamp_to_millis("ts")),
        similarity.set_jaccard(F.map_keys("x"), F.map_keys("y")), similarity.cosine_similarity("x", "y"), F.lit(0.45))
    for a, b in zip(sql.collect(), columns.collect()):
        assert tuple(a)[:5] == tuple(b)[:5]
        assert tuple(a)[5:] == pytest.approx(tuple(b)[5:])


def test_edits_are_compared_with_the_revision_before(spark):
    second = (1, "A", 11, "2002-01-01T00:00:00Z", "red green")
    history = [(1, "A", 10, "2001-01-01T00:00:00Z", "red blue"), second, second, (1, "A", 12, "2002-02-01T00:00:00Z", None),
               (1, "A", 13, "junk", "red"), (2, "B", 20, "2001-01-01T00:00:00Z", "red")]
    got = rows(edit_similarity(spark.createDataFrame(history, SCHEMA)))
    assert got == [(1, 11, 10, pytest.approx(1 / 3), pytest.approx(0.5)), (1, 12, 11, 0.0, 0.0)]


def test_reverts_match_a_walk_through_each_history(spark):
    rnd = random.Random(4)
    history = [(i % 3, "P", i, f"20{rnd.randint(10, 13)}-0{rnd.randint(1, 3)}-01T00:00:00Z", rnd.choice(["a", "A", "", None, "b ", "b"]))
               for i in range(90)]
    expected = []
    for page in range(3):
        own = sorted((r for r in history if r[0] == page), key=lambda r: (r[3], r[2]))
        for n, r in enumerate(own):
            same = [m for m in range(n) if own[m][4] == r[4] is not None]
            if same and same[-1] < n - 1:
                expected.append((page, r[2], own[same[-1]][2], n - 1 - same[-1]))
    assert rows(reverted_edits(spark.createDataFrame(history + history[:9], SCHEMA))) == sorted(expected)


def test_category_links(spark):
    history = [
        (1, "Rome", 1, "2007-01-01T00:00:00Z", "[[Italy]] [[italy]] [[category: Cities |r]] [[Category:cities]] [[Category: ]]"),
        (2, "Italy", 2, "2007-01-01T00:00:00Z", "[[Rome]] [[Category:States]] [[Category:Cities]]"), (3, "X", 3, "2007-01-01T00:00:00Z", "[[Rome]]")]
    snaps = link_snapshots(spark.createDataFrame(history, SCHEMA), categories=subjects.categories("text"))
    assert rows(subjects.category_links_by_year(snaps)) == [
        (2007, "cities", "cities", 3, 2, 2), (2007, "cities", "states", 2, 1, 1), (2007, "states", "cities", 1, 1, 1)]


def test_rising_terms(spark):
    history = [(1, "A", 1, "2007-01-01T00:00:00Z", "red red"), (2, "B", 2, "2007-01-01T00:00:00Z", "blue"), (2, "B", 3, "2009-01-01T00:00:00Z", "red green"),
               (3, "C", 4, "2010-01-01T00:00:00Z", "zinc"), (4, "D", 5, "2010-01-01T00:00:00Z", None)]
    got = rows(subjects.rising_terms_by_year(spark.createDataFrame(history, SCHEMA)))
    assert got == [(2009, 1, "green", 1, 0.5, 0.0), (2009, 2, "red", 2, 1.0, 0.5), (2010, 1, "zinc", 1, 0.25, 0.0)]


def test_components_of_each_year(spark):
    rnd = random.Random(2)
    chain = list(range(100, 140))
    rnd.shuffle(chain)
    edge = [*zip(chain, chain[1:], [2007] * 39), (3, 1, 2008), (3, 1, 2008), (2, 3, 2008), (5, 5, 2008), (8, 9, 2008)]
    nodes = [1, 2, 3, 4, 5, 8, 9, *chain]
    expected = {(n, 2007): (100, 40) if n >= 100 else (n, 1) for n in nodes} | {(n, 2008): (n, 1) for n in nodes}
    expected |= {(n, 2008): (1, 3) for n in (1, 2, 3)} | {(n, 2008): (8, 2) for n in (8, 9)}
    got = link_components_by_year(spark.createDataFrame([(n,) for n in nodes], "id long"),
                                  spark.createDataFrame(edge, "src long, dst long, snapshot_year int")).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected
    none = spark.createDataFrame([], "src long, dst long, snapshot_year int")
    assert link_components_by_year(spark.createDataFrame([(1,)], "id long"), none).isEmpty()
