"""Reports, feed handling, quality checks, MinHash and exports on small hand-built tables.

Every table here is made up for the test; odd rows (NULL text, bad times,
repeats, titles with quotes and commas) are included on purpose.
"""

import datetime as dt
import itertools
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronolink.functions.text import with_term_counts
from chronolink.operators import pair_scores, reports, similarity
from chronolink.operators.links import resolved_links
from chronolink.operators.pair_scores import set_distances

UTC = dt.timezone.utc


def _years(spark, ys):
    return spark.createDataFrame([(y,) for y in ys], "snapshot_year int")


def test_edge_churn_by_year_brute_force(spark):
    edges = [(2007, 1, 2), (2007, 1, 2), (2007, 2, 3), (2008, 1, 2), (2008, 3, 1), (2010, 3, 1), (2010, 4, 1)]
    years = [2007, 2008, 2009, 2010]
    df = spark.createDataFrame(edges, "snapshot_year int, src long, dst long")
    got = {r["snapshot_year"]: tuple(r)[1:] for r in reports.edge_churn_by_year(df, _years(spark, years)).collect()}
    pairs = {y: {(s, d) for yy, s, d in edges if yy == y} for y in years}
    expected = {}
    for i, y in enumerate(years):
        if i == 0:
            expected[y] = (None, len(pairs[y]), 0, 0)
        else:
            p = years[i - 1]
            expected[y] = (p, len(pairs[y] - pairs[p]), len(pairs[p] - pairs[y]), len(pairs[y] & pairs[p]))
    assert got == expected


def test_snapshot_changes_by_year(spark):
    rows = [(1, "A", 2007, 10), (2, "B", 2007, 20), (1, "A", 2008, 11), (2, "B", 2008, 20), (3, "C", 2008, 30)]
    df = spark.createDataFrame(rows, "id long, title string, snapshot_year int, revision_id long")
    got = {r[0]: tuple(r)[1:] for r in reports.snapshot_changes_by_year(df, _years(spark, [2007, 2008])).collect()}
    assert got == {2007: (2, 2, 0, 0), 2008: (3, 1, 1, 1)}


def test_reciprocal_and_in_degree(spark):
    edges = spark.createDataFrame(
        [(1, 2, "B", "B", 2007), (2, 1, "A", "A", 2007), (1, 2, "b", "B", 2007), (3, 1, "A", "A", 2007)],
        "src long, dst long, linked_page string, dst_title string, snapshot_year int",
    ).withColumn("src_title", F.lit("x"))
    rec = reports.reciprocal_links_by_year(edges).collect()
    assert [(r["snapshot_year"], r["pairs"], r["reciprocal_pairs"]) for r in rec] == [(2007, 2, 1)]
    deg = {r["id"]: (r["in_links"], r["sources"]) for r in reports.in_degree_by_year(edges).collect()}
    assert deg[1] == (2, 2) and deg[2] == (2, 1)


FEED_SCHEMA = "revision_id long, page_id long, title string, ts string, text string, arrived_at timestamp"


def _feed(spark):
    at = lambda *a: dt.datetime(*a, tzinfo=UTC)
    rows = [
        (100, 1, "Rome", "2008-05-01T00:00:00Z", "a [[Italy]]", at(2009, 1, 2)),
        (100, 1, "Rome", "2008-05-01T00:00:00Z", "a [[Italy]]", at(2009, 1, 2)),
        (100, 1, "Rome", "2008-05-01T00:00:00Z", "a [[Italy]]", at(2009, 1, 1)),
        (101, 2, "Italy", "junk", None, at(2009, 3, 1)),
        (102, 9, "Nowhere", "2009-06-01T00:00:00Z", "", at(2009, 6, 2)),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_set_distances(spark):
    sets = {1: ["a", "b", "c"], 2: ["b", "c", "d"], 3: [], 4: ["x"]}
    pairs = [(1, 2), (1, 3), (3, 4), (1, 4), (1, 1), (2, 1)]
    got = set_distances(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(list(sets.items()), "key long, words array<string>"))
    assert {(r.a, r.b): r.jaccard_distance for r in got.collect()} == {(1, 2): 0.5, (1, 3): 1, (3, 4): 1, (1, 4): 1, (1, 1): 0, (2, 1): 0.5}


def test_vocabulary_cap_matches_sorted_counts(spark):
    import random
    from collections import Counter

    from chronolink.operators.vocabulary import fit_vocabulary

    rnd = random.Random(5)
    docs = [[f"w{min(int(rnd.expovariate(0.3)), 30)}" for _ in range(rnd.randint(0, 25))] for _ in range(60)]
    docs.append([""])
    df = spark.createDataFrame([(d,) for d in docs], "terms array<string>")
    counts = Counter(t for d in docs for t in d)
    docs_with = Counter(t for d in docs for t in set(d))
    ranked = sorted(counts, key=lambda t: (-counts[t], t))
    for size in (1, 5, 7, len(ranked), len(ranked) + 3):
        vocab = fit_vocabulary(df, size)
        got = [(r["term"], r["term_id"], r["term_count"], r["doc_count"]) for r in vocab.terms.orderBy("term_id").collect()]
        expected = [(t, i, counts[t], docs_with[t]) for i, t in enumerate(ranked[:size])]
        assert got == expected
        assert vocab.complete == (size >= len(ranked))


def test_link_lifetimes_and_rank_volatility(spark):
    edges = spark.createDataFrame(
        [(1, 2, 2007), (1, 2, 2007), (1, 2, 2010), (2, 1, 2008)], "src long, dst long, snapshot_year int"
    )
    got = {(r["src"], r["dst"]): tuple(r)[2:] for r in reports.link_lifetimes(edges).collect()}
    assert got == {(1, 2): (2007, 2010, 2), (2, 1): (2008, 2008, 1)}
    ranks = spark.createDataFrame([(1, 1.0, 2007), (1, 3.0, 2008), (2, 2.0, 2007)], "id long, rank double, snapshot_year int")
    vol = {r["id"]: tuple(r)[1:] for r in reports.rank_volatility(ranks).collect()}
    assert vol == {1: (2, 1.0, 3.0, 2.0, 1.0), 2: (1, 2.0, 2.0, 2.0, 0.0)}


def test_a_version_linked_in_many_years_gives_its_features_once(spark):
    pages = {1: ("Hub", [], range(2001, 2006))} | {i: (f"P{i}", ["hub"], range(1999 + i, 2006)) for i in range(2, 6)}
    rows = [(i, title, 10 * i, year, ["red", f"t{i}"], links) for i, (title, links, years) in pages.items() for year in years]
    snaps = with_term_counts(spark.createDataFrame(rows, "id long, title string, revision_id long, snapshot_year int, terms array<string>, links array<string>"))
    pairs = similarity._canonical(resolved_links(snaps)).groupBy(*similarity._PAIR).agg(F.min("snapshot_year").alias("year"))
    named = similarity._with_row_keys(pairs).collect()
    assert len(named) == 4 and {r.a for r in named} == {"2001|1|Hub"}
    assert {(r.src, r.snapshot_year, round(r.text_jaccard, 6)) for r in similarity.similarity_edges(snaps).collect()} == {
        (i, year, 0.333333) for i in range(2, 6) for year in range(1999 + i, 2006)}


def test_counts_are_cut_to_the_vocabulary_without_a_shuffle(spark):
    from chronolink.operators.vocabulary import fit_vocabulary, term_frequencies

    df = spark.createDataFrame([(1, ["a", "a", "b"]), (2, ["c", "a"]), (3, ["c"]), (4, []), (5, None)], "k int, terms array<string>")
    cut = term_frequencies(df, fit_vocabulary(df, 1), ["k"], fitted=True)
    assert {r.k: r.term_freq for r in cut.collect()} == {1: {"a": 2}, 2: {"a": 1}, 3: {}, 4: {}, 5: {}}
    assert "Exchange" not in cut._jdf.queryExecution().executedPlan().toString()


def test_pages_with_few_partners_travel_once_to_be_scored(spark):
    from pyspark.sql import functions as F

    # Forty pages that all link to the same five hubs.
    pairs = spark.range(40).select(F.col("id").cast("string").alias("a")).crossJoin(spark.range(5).select(F.concat(F.lit("hub"), "id").alias("b")))
    pages = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    _, held = pair_scores._dealt(pairs.withColumn("home", F.col("a")), pages, 10**9)
    copies = {r.key: r["count"] for r in held.groupBy("key").count().collect()}
    assert {n for key, n in copies.items() if not key.startswith("hub")} == {1}
    assert len(copies) == 45 and max(copies.values()) <= 4


def test_page_features_travel_as_small_values():
    terms = pa.array([["a", "bé", ""], None, [], [f"word{i}" for i in range(500)]])
    counts = pa.array([[3, 300], None, [], [1 << 40] * 400], pa.list_(pa.int64()))
    links = pa.array([["q r"], [""], None, ["x\0y", "ж"]], pa.list_(pa.string()))
    columns = (terms, counts, links)
    for first in range(4):
        packed = pair_scores._packed(*[c[first:] for c in columns])
        unpacked = pair_scores._unpacked(pa.chunked_array([packed]))
        assert [c.to_pylist() for c in unpacked] == [[v or [] for v in c[first:].to_pylist()] for c in columns]
        assert len(packed[-1].as_py()) < sum(map(len, terms[-1].as_py())) / 2


def test_versions_of_a_page_travel_as_one_small_value(spark):
    # Ten versions of one page, each with a word more, and the same revision in two years.
    rows = [(1, "P", 100 + year, year, [f"word{i}" for i in range(200 + year)], ["x"]) for year in range(10)] + [
        (1, "P", 109, 10, [f"word{i}" for i in range(209)], ["x"])]
    snaps = with_term_counts(spark.createDataFrame(rows, "id long, title string, revision_id long, snapshot_year int, terms array<string>, links array<string>"))
    packed = snaps.withColumn("features", pair_scores.packed_features())
    single = max(len(r.features) for r in packed.collect())
    page, = pair_scores.joined_versions(similarity._versions(packed), "id").collect()
    assert sorted(map(len, page["keys"])) == [1] * 9 + [2] and ["9|1|P", "10|1|P"] in page["keys"]
    assert len(page.features) < 3 * single
    terms, _, _ = pair_scores._unpacked(pa.chunked_array([[page.features]]))
    assert {keys[0]: len(words) for keys, words in zip(page["keys"], terms.to_pylist())} == {f"{year}|1|P": 200 + year for year in range(10)}
