"""XML exports read into pages, and the snapshot job on them. The export is made up for the tests."""

import bz2
import os

import pytest

from chronolink.plans import jobs
from chronolink.sources.dump import BLANK_MARK, parse_page_chunks, split_malformed, split_xml_pages

HEADER = '<mediawiki xml:lang="en"><siteinfo><sitename>Made up</sitename></siteinfo>'


def revision(number, text, time="2004-05-01T00:00:00Z"):
    stamp = f"<timestamp>{time}</timestamp>" if time else ""
    return f"<revision><id>{number}</id>{stamp}<comment>&lt;text&gt;</comment>{text}</revision>"


def page(number, title, *revisions):
    return f"<page>\n<title>{title}</title><ns>0</ns><id>{number}</id>{''.join(revisions)}</page>"


def parsed(spark, *xml):
    chunks = spark.createDataFrame([(i, "made-up.xml", x) for i, x in enumerate(xml)], "chunk_id long, dump_name string, xml string")
    pages, malformed = split_malformed(parse_page_chunks(chunks))
    return {r.id: r for r in pages.collect()}, malformed.collect()


@pytest.mark.parametrize("written, value, deleted", [
    ("<text>a &amp;&lt;b&gt; &quot;c&quot;</text>", 'a &<b> "c"', None),
    ('<text bytes="3" xml:space="preserve"> a\n</text>', " a\n", None),
    ('<text xml:space="preserve">   </text>', "   ", None),
    ("<text>\n\t&#10;</text>", "\n\t\n", None),
    (f"<text>{BLANK_MARK} </text>", f"{BLANK_MARK} ", None),
    (f"<text>{BLANK_MARK}</text>", BLANK_MARK, None),
    ("<text></text>", None, None),
    ('<text bytes="0" />', None, None),
    ('<text deleted="deleted" />', None, "deleted"),
])
def test_text_is_kept_as_written(spark, written, value, deleted):
    pages, malformed = parsed(spark, page(1, "A", revision(10, written)))
    text = pages[1].revision[0].text
    assert not malformed
    assert (text and text._VALUE, text and text._deleted) == (value, deleted)


def test_pages_keep_the_fixed_schema(spark):
    cut = page(4, "Cut", revision(40, "<text>x</text>"))[:-20]
    pages, malformed = parsed(
        spark, HEADER + page(1, "007", revision(11, "<text>b</text>", None), revision(10, "<text>a</text>")),
        page(2, " R &amp; D ", revision(20, "<text>c</text>")), page(3, "Empty"), cut, "</mediawiki>", None)
    assert {i: p.title for i, p in pages.items()} == {1: "007", 2: " R & D ", 3: "Empty"}
    assert [(r.id, r.timestamp) for r in pages[1].revision] == [(11, None), (10, "2004-05-01T00:00:00Z")]
    assert [len(pages[i].revision) for i in (2, 3)] == [1, 0]
    assert [(r.chunk_id, r.dump_name, r.xml) for r in malformed] == [(3, "made-up.xml", cut)]


def test_snapshot_job_starts_from_a_compressed_export(spark, scratch):
    path, out = os.path.join(scratch, "export.xml.bz2"), os.path.join(scratch, "out")
    broken = "<page><title>Broken</title><id>3</id><revision></page>"
    pages = [page(1, "Alpha", revision(10, "<text>red [[Beta]]</text>", "2017-01-01T00:00:00Z")),
             page(2, "Beta", revision(20, "<text>blue</text>", "2018-01-01T00:00:00Z"))]
    with bz2.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *pages, broken, "</mediawiki>\n"]))
    assert split_xml_pages(spark, path).count() == 4
    snapshots = jobs.run_xml_snapshot_job(spark, path, out)
    assert sorted((r.snapshot_year, r.id) for r in snapshots.select("snapshot_year", "id").collect()) == [(2017, 1), (2018, 1), (2018, 2)]
    assert "Broken" in spark.read.parquet(f"{out}/{jobs.QUARANTINE}").first().xml
