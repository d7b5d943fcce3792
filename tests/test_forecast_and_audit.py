"""Forecast links against the most popular pages, and damaged output files. All pages are made up."""

import glob
import os
import random

import pytest

from chronolink.plans import jobs
from chronolink.plans.forecast import forecast_links
from chronolink.plans.output_audit import  unpaired
from tests.test_jobs import PAGES, dump


def growing_wiki():
    """Two circles of pages; each year pages link to more of their own circle."""
    rng = random.Random(5)
    edges, links = [], set()
    for year in range(2010, 2016):
        for a in range(60):
            b = rng.randrange(a % 2, 60, 2)
            links |= {(a, b)} if a != b else set()
        edges += [(a, b, year) for a, b in links]
    return edges


def test_forecast_beats_popularity_and_ignores_the_future(spark):
    edges = growing_wiki()
    ids = spark.createDataFrame([(i, y) for i in range(60) for y in range(2010, 2016)], "id long, snapshot_year int")
    table = spark.createDataFrame(edges, "src long, dst long, snapshot_year int")
    found = forecast_links(ids, table, list(range(2010, 2016))).collect()
    before, after = ({(a, b) for a, b, y in edges if y == year} for year in (2014, 2015))
    assert all(r.appeared == ((r.id, r.linked_id) in after) and (r.id, r.linked_id) not in before and r.id != r.linked_id and 0 <= r.score <= 1 for r in found)
    popular = sorted(range(60), key=lambda p: (-sum(b == p for _, b in before), p))
    usual = [(a, b) for a in range(60) for b in [p for p in popular if p != a and (a, p) not in before][:10]]
    assert len(found) == len(set(usual)) == 600
    assert sum(r.appeared for r in found) > sum(pair in after for pair in usual)
    blind = forecast_links(ids, table.where("snapshot_year < 2015"), list(range(2010, 2016))).collect()
    assert sorted((r.id, r.linked_id) for r in blind) == sorted((r.id, r.linked_id) for r in found)


def test_forecast_of_a_small_wiki_names_all_candidates(spark):
    ids = spark.createDataFrame([(i, y) for i in range(3) for y in (1, 2)], "id long, snapshot_year int")
    edges = spark.createDataFrame([(0, 1, 1), (0, 1, 2), (2, 1, 2)], "src long, dst long, snapshot_year int")
    found = {(r.id, r.linked_id): r.appeared for r in forecast_links(ids, edges, [1, 2]).collect()}
    assert found == {(0, 2): False, (1, 0): False, (1, 2): False, (2, 0): False, (2, 1): True}
    assert forecast_links(ids, edges, [1]).count() == 0


def test_records_pair_off_one_to_one():
    left = [{"numbers": [0.5], "surplus": -2}, {"numbers": [0.5 + 1e-9], "surplus": 3}, {"numbers": [None], "surplus": -1}]
    assert unpaired(left, 1e-6) == (1, 1)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("audit"))
    pages = PAGES | {'Quote " , é': [(2002, "[[Alpha]] blue")], "": [(2003, "red [[Beta]]")]}
    jobs.run_snapshot_job(spark, dump(spark, folder, pages), f"{folder}/out")
    jobs.run_graph_job(spark, f"{folder}/out/{jobs.SNAPSHOTS}", f"{folder}/out").release()
    return f"{folder}/out"


def damage(folder, change):
    """Changes the first file of ``folder`` that has a record, and drops its checksum."""
    for path in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        with open(path, encoding="utf-8") as f:
            lines = f.read().splitlines(keepends=True)
        if len(lines) > 1:
            with open(path, "w", encoding="utf-8") as f:
                f.writelines(change(lines))
            checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
            os.remove(checksum)
            return
    raise AssertionError("no file with records")
