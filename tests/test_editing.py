"""Facts from infoboxes, damaging edits and broken links, against plain searches; all texts are made up."""

import datetime as dt
import random

import pytest

from chronolink.functions.infobox import infobox_fields_of
from chronolink.operators import repairs
from chronolink.operators.history import distinct_revisions, numbered
from chronolink.plans import damage, infoboxes

REVISIONS = "id long, title string, revision_id long, ts string, text string"


@pytest.mark.parametrize("text, fields", [
    ("no box", {}),
    ("{{Infobox town\n| name = A \n|size= [[x|y]] {{n|1}} km\n|empty=\n| none |=x}}", {"name": "A", "size": "[[x|y]] {{n|1}} km"}),
    ("{{INFOBOX|a=1|a=2|b=x=y}} {{infobox|a=3}}", {"a": "3", "b": "x=y"}),
    ("{{Infobox|a=[[open|b=2}} ]]", {"a": "[[open", "b": "2"}),
    ("{{Infobox|a=]] 1|b={{x|[[y|}}|c=3}}", {"a": "]] 1", "b": "{{x|[[y|}}", "c": "3"}),
    ("{{Infobox|a=1}} {{Infobox|b={{c}}", None),
    ("{{Infobox" + "[[" * 100_000 + "|a=1}}", {"a": "1"}),
])
def test_infobox_fields(text, fields):
    assert infobox_fields_of(text) == fields


def moment(day):
    return dt.datetime(2007, 1, 1) + dt.timedelta(days=day)


def test_infobox_history_matches_a_plain_walk(spark, scratch):
    rng = random.Random(3)
    texts = [None, "", "{{Infobox|a=1}}", "{{Infobox|a=1|b=2}}", "{{Infobox|a=2|b=2}}", "{{infobox|b=2}} more", "{{Infobox|a=1"]
    rows = [(page, f"P{page}", i, moment(rng.randint(0, 1500)).strftime("%Y-%m-%dT%H:%M:%SZ"), rng.choice(texts))
            for page in range(4) for i in range(40)]
    undated = [(0, "P0", 99, "soon", "{{Infobox|a=9}}")]
    found = infoboxes.run_infobox_job(spark.createDataFrame(rows + rows[:30] + undated, REVISIONS), scratch).collect()

    wanted = []
    for page in range(4):
        own = sorted((r for r in rows if r[0] == page and r[4] != texts[-1]), key=lambda r: (r[3], r[2]))
        times = [dt.datetime.strptime(r[3], "%Y-%m-%dT%H:%M:%SZ") for r in own] + [None]
        values = [infobox_fields_of(r[4] or "") for r in own]
        for field in "ab":
            start = 0
            for i in range(1, len(own) + 1):
                if i == len(own) or values[i].get(field) != values[start].get(field):
                    if field in values[start]:
                        wanted.append((page, field, values[start][field], times[start], times[i]))
                    start = i
    order = lambda r: (r[:3], r[3])
    assert sorted(map(tuple, found), key=order) == sorted(wanted, key=order)
    unclosed = spark.read.parquet(f"{scratch}/{infoboxes.QUARANTINE}").collect()
    assert sorted((r.id, r.revision_id, r.text) for r in unclosed) == sorted((r[0], r[2], r[4]) for r in rows if r[4] == texts[-1])


def test_revisions_are_numbered_over_years_and_ties(spark):
    rows = [(1, "A", 5, "2009-01-01T00:00:00Z", "b"), (1, "A", 5, "2009-01-01T00:00:00Z", None), (1, "A", 5, "2009-01-01T00:00:00Z", "a"),
            (1, "A", 5, "2009-01-01T00:00:00Z", "a"), (1, "A", 9, "2004-01-01T00:00:00Z", "z"), (2, "B", 1, "2009-05-01T00:00:00Z", "y")]
    found = numbered(distinct_revisions(spark.createDataFrame(rows, REVISIONS))).collect()
    assert sorted((r.id, r.place, r.text or "") for r in found) == [(1, 1, "z"), (1, 2, ""), (1, 3, "a"), (1, 4, "b"), (2, 1, "y")]


def edit_rows(last_texts=()):
    """Pages that grow, are blanked now and then, and are mostly restored at once."""
    rng = random.Random(4)
    rows = []
    for page in range(60):
        words, day, number = [f"w{rng.randint(0, 500)}" for _ in range(40)], 0, 0
        while day < 1300:
            words = words + [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(0, 5))]
            for text in ([" ".join(words)] if rng.random() < 0.7 else [rng.choice(["lol", "", "x y"]), " ".join(words)]):
                number += 1
                rows.append((page, f"P{page}", number, moment(day).strftime("%Y-%m-%dT%H:%M:%SZ"), text))
                day += rng.randint(1, 120)
    return rows


def test_damage_is_forecast_from_earlier_years(spark, tmp_path):
    rows = edit_rows()
    found = damage.forecast_damage(spark.createDataFrame(rows, REVISIONS), str(tmp_path / "all")).collect()
    year = max(r[3][:4] for r in rows)
    ordered = {page: sorted((r for r in rows if r[0] == page), key=lambda r: (r[3], r[2])) for page in range(60)}
    assert {(r.id, r.revision_id) for r in found} == {(p, r[2]) for p, own in ordered.items() for r in own[1:] if r[3][:4] == year}
    assert {(r.id, r.revision_id) for r in found if r.undone is None} == {(p, own[-1][2]) for p, own in ordered.items() if own[-1][3][:4] == year}
    good, bad = ([r.score for r in found if r.undone is undone] for undone in (False, True))
    assert bad and sum((b > g) + (b == g) / 2 for b in bad for g in good) >= 0.95 * len(bad) * len(good)

    # What follows an edit changes no score: without each page's last revision the others keep theirs.
    kept = [r for own in ordered.values() for r in (own[:-1] if own[-1][3][:4] == year else own)]
    again = damage.forecast_damage(spark.createDataFrame(kept, REVISIONS), str(tmp_path / "fewer")).collect()
    scores = {(r.id, r.revision_id): r.score for r in found}
    assert again and all(abs(scores[r.id, r.revision_id] - r.score) < 1e-9 for r in again)


def test_damage_without_anything_to_learn_from(spark, scratch):
    rows = [(1, "A", 1, "2009-01-01T00:00:00Z", "one two"), (1, "A", 2, "2009-01-02T00:00:00Z", "one")]
    found = damage.forecast_damage(spark.createDataFrame(rows, REVISIONS), scratch).collect()
    assert [(r.revision_id, r.score, r.undone) for r in found] == [(2, 0.5, None)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_link_repairs_match_all_pairs(spark):
    rng = random.Random(5)
    titles = ["".join(rng.choices("abÄ😀 ", k=rng.randint(0, 28))) for _ in range(80)] + ["Red Fox", "red fox", "abcd"]

    def misspelled(text):
        text = list(text)
        for _ in range(rng.randint(0, 6)):
            at = rng.randint(0, len(text))
            text[at:at + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
        return "".join(text)

    links = [sorted({misspelled(rng.choice(titles)) for _ in range(6)} | {rng.choice(["Rad Fox", "RAD FOX", "red fox", "abc"])}) for _ in titles]
    rows = [(100 - i, t, i, 2018, held) for i, (t, held) in enumerate(zip(titles, links))]
    found = repairs.link_repairs(spark.createDataFrame(rows, "id long, title string, revision_id long, snapshot_year int, links array<string>"))
    names = {t.lower() for t in titles}
    wanted = set()
    for text in {link.lower() for held in links for link in held} - names:
        fits = min((distance(text, r[1].lower()), r[0], r[1]) for r in rows)
        if 5 * fits[0] <= len(text):
            wanted.add((text, sum(text in {x.lower() for x in held} for held in links), fits[1], fits[2], fits[0]))
    assert len(wanted) > 50 and {tuple(r) for r in found.collect()} == wanted


def test_titles_that_only_share_a_syllable_are_not_compared(spark):
    titles = spark.createDataFrame([(f"ba{x}i ma{y}ala",) for x in "bcdfg" for y in "klmnp"] + [("babi memolo",)], "name string")
    texts = spark.createDataFrame([("babi mamalo",), ("babi",)], "link_text string")
    found = {tuple(r) for r in repairs._few_changes_apart(texts, titles).distinct().collect()}
    assert found == {("babi mamalo", name, 2) for name in ["babi memolo", *(f"babi ma{y}ala" for y in "klmnp"), *(f"ba{x}i mamala" for x in "cdfg")]}
