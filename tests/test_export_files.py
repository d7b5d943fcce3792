"""Whole export files loaded into the page table, and who wrote their texts. All pages are made up."""

import bz2
import random

import pytest
from pyspark.sql import functions as F

from chronolink.plans.contributors import contributor_content_share
from chronolink.sources.dump import CONTRIBUTOR_SCHEMA, load_export, parse_page_chunks, split_malformed
from tests.test_xml_dump import HEADER, page, parsed, revision


def export(n):
    rng = random.Random(3)
    parts = [HEADER + " stray</page>\n"]
    for i in range(n):
        # Random letters hardly compress, so that the compressed file has several blocks, too.
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz <>&é"[:26], k=rng.randint(0, 3000)))
        whole = page(i, f"P{i}", revision(i, f"<text>{text}</text>"))
        parts.append(whole[:-7] if i % 50 == 7 else whole.replace("</title>", "") if i % 50 == 9 else whole + rng.choice(["", "\n  ", "junk"]))
    return "".join(parts) + "<page><title>cut off"


@pytest.mark.parametrize("packed", [False, True])
def test_every_page_survives_any_division(spark, scratch, packed):
    text = export(1500)
    path = f"{scratch}/files/wiki.xml" + (".bz2" if packed else "")
    (spark.createDataFrame([("x",)], "value string")).write.text(f"{scratch}/files")
    with (bz2.open if packed else open)(path, "wt", encoding="utf-8") as f:
        f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "70001")
    try:
        pages = load_export(spark, path, f"{scratch}/pages", f"{scratch}/quarantine")
        assert pages.columns == ["dump_name", "id", "title", "revision"]
        found = pages.select("dump_name", "id", F.size("revision")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == [("wiki.xml", i, 1) for i in range(1500) if i % 50 not in (7, 9)]
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert len(bad) == 61 and {r.dump_name for r in bad} == {"wiki.xml"}
    assert all(r.xml.startswith("<page>") and r.xml in text for r in bad) and "<page><title>cut off" in {r.xml for r in bad}


def test_long_runs_of_spaces_are_kept(spark):
    spaces = " " * 200_000
    pages, malformed = parsed(spark, page(1, "A", revision(1, f"<text>{spaces}</text>"), revision(2, f"<text>{spaces}x</text>")))
    assert not malformed and [r.text._VALUE for r in pages[1].revision] == [spaces, spaces + "x"]


HISTORY = [
    (1, [(10, "2004-01-01T00:00:00Z", "<username>Ann &amp; Co</username>", "red fox"), (11, "2004-01-02T00:00:00Z", "<ip>192.0.2.1</ip>", "red fox runs runs"),
         (12, "2004-01-03T00:00:00Z", "", "fox sleeps"), (13, "junk", "<ip>192.0.2.9</ip>", "never"), (12, "2004-01-03T00:00:00Z", "", "fox sleeps")]),
    (2, [(20, "2004-01-01T00:00:00Z", "<ip>192.0.2.1</ip>", "b"), (20, "2004-01-01T00:00:00Z", "<username>Ann &amp; Co</username>", "a b")]),
]


def test_terms_belong_to_who_introduced_them(spark):
    xml = [page(i, "T", *[revision(n, f"<contributor>{who}</contributor><text>{text}</text>", time) for n, time, who, text in revisions]) for i, revisions in HISTORY]
    chunks = spark.createDataFrame([(i, "made-up.xml", x) for i, x in enumerate(xml)], "chunk_id long, dump_name string, xml string")
    pages, _ = split_malformed(parse_page_chunks(chunks, CONTRIBUTOR_SCHEMA))
    found = {r[0]: tuple(r)[1:] for r in contributor_content_share(pages).collect()}
    # Of two revisions with one time and id, the smaller text counts as the earlier; "a" is a stop word.
    assert found == {"Ann & Co": (2, 2, 3, 2), "192.0.2.1": (2, 2, 1, 0), None: (1, 1, 1, 1)}
