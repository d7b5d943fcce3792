"""Job outputs, restarts and the vocabulary of rows it wasn't fitted on. All pages are made up."""

import os

import pytest
from pyspark.sql import functions as F
from chronolink.operators.snapshots import link_snapshots, snapshots_from_revisions
from chronolink.operators.vocabulary import fit_vocabulary, term_frequencies
from chronolink.plans import jobs
from chronolink.sources.dump import PAGE_DUMP_SCHEMA


def dump(spark, folder, pages):
    rows = [(i, title, [(10 * i + k, f"{year}-05-01T00:00:00Z", (text, None)) for k, (year, text) in enumerate(history)])
            for i, (title, history) in enumerate(pages.items(), 1)]
    path = os.path.join(folder, "dump.parquet")
    spark.createDataFrame(rows, PAGE_DUMP_SCHEMA).write.parquet(path)
    return path


PAGES = {"Alpha": [(2001, "red [[Beta]]"), (2003, "blue [[Beta]]")], "Beta": [(2002, "green [[Alpha]]")]}


def test_a_folder_of_another_run_is_refused(spark, scratch):
    out = os.path.join(scratch, "out")
    jobs.run_snapshot_job(spark, dump(spark, scratch, PAGES), out)
    other = os.path.join(scratch, "other")
    os.mkdir(other)
    with pytest.raises(jobs.ForeignOutputError):
        jobs.run_snapshot_job(spark, dump(spark, other, {"Gamma": [(2001, "x")]}), out)


def test_graph_job_writes_reports_of_the_links(spark, scratch):
    out = os.path.join(scratch, "out")
    jobs.run_snapshot_job(spark, dump(spark, scratch, PAGES), out)
    result = jobs.run_graph_job(spark, f"{out}/{jobs.SNAPSHOTS}", out)
    assert {(r.src, r.dst, r.snapshot_year) for r in result.edges.collect()} == {(1, 2, 2002), (2, 1, 2002), (1, 2, 2003), (2, 1, 2003)}
    counts = spark.read.csv(f"{out}/{jobs.LINK_COUNT}", header=True).collect()
    assert {tuple(r) for r in counts} == {("2002", "2"), ("2003", "2")}
    assert all(abs(r["rank"] - 1) < 1e-3 for r in result.named_ranks.collect())


def test_new_terms_of_other_rows_stay_out(spark):
    fitted = spark.createDataFrame([(1, ["a", "b", "a"])], "k long, terms array<string>")
    other = spark.createDataFrame([(1, ["a", "new"]), (2, ["new"])], "k long, terms array<string>")
    got = {r.k: r.term_freq for r in term_frequencies(other, fit_vocabulary(fitted), ["k"]).collect()}
    assert got == {1: {"a": 1}, 2: {}}
    both = fitted.withColumn("own", F.lit(True)).unionByName(other.withColumn("own", F.lit(False)))
    mixed = [(r.k, r.term_freq) for r in term_frequencies(both, fit_vocabulary(fitted), ["k"], fitted="own").where("not own").collect()]
    assert dict(mixed) == got
    small = {r.k: r.term_freq for r in term_frequencies(fitted, fit_vocabulary(fitted, 1), ["k"], fitted=True).collect()}
    assert small == {1: {"a": 2}}


def test_link_snapshots_agree_with_full_ones(spark):
    revisions = spark.createDataFrame(
        [(1, "A", 1, "2001-01-01T00:00:00Z", "x [[B]]"), (1, "A", 2, "2003-01-01T00:00:00Z", None), (2, "B", 3, "2002-01-01T00:00:00Z", "y")],
        "id long, title string, revision_id long, ts string, text string")
    links = link_snapshots(revisions)
    assert sorted(map(str, links.collect())) == sorted(map(str, snapshots_from_revisions(revisions).select(*links.columns).collect()))
