"""Related pages and unlinked mentions against all pairs of pages; all pages are made up."""

import random
import re

import pytest

from chronolink.functions.text import with_term_counts
from chronolink.operators.mentions import unlinked_mentions

SNAPSHOT = "id long, title string, revision_id long, snapshot_year int, tokens array<string>, terms array<string>, links array<string>"


@pytest.fixture(scope="module")
def wiki(spark):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)]
    titles = ["Red Fox", "red-fox", "Fox", "the Fox", "!?", "w1 w2", "W1"] + [f"Page {i}" for i in range(70)]
    rows = []
    for i, title in enumerate(titles):
        at = rng.randint(0, 3900)
        tokens = words[at:at + rng.randint(0, 60)] + rng.choice([[], ["red", "fox", "", "fox"], ["the", "fox"], ["page", "3", "page", "3"]])
        links = sorted(set(rng.choices(titles[:12] + ["Nowhere"], k=rng.randint(0, 4))))
        rows.append((i, title, i, 2018, tokens, [t for t in tokens if t != "the"], links))
    rows[20] = (20, "Empty", 20, 2018, [""], [], [])
    return with_term_counts(spark.createDataFrame(rows, SNAPSHOT)).persist(), rows


def plain_similarity(a, b):
    ta, tb, la, lb = set(a[5]), set(b[5]), {x.lower() for x in a[6]}, {x.lower() for x in b[6]}
    if not (ta and tb and la | lb):
        return 0
    dot = sum(a[5].count(t) * b[5].count(t) for t in ta)
    norms = [sum(r[5].count(t) ** 2 for t in set(r[5])) ** 0.5 for r in (a, b)]
    return 0.2 * len(ta & tb) / len(ta | tb) + 0.2 * dot / (norms[0] * norms[1]) + 0.6 * len(la & lb) / len(la | lb)


def edges(rows):
    return {(a[0], b[0]) for a in rows for b in rows for link in a[6] if link.lower() == b[1].lower() and a[0] != b[0]}


def test_unlinked_mentions_match_a_plain_search(wiki):
    snapshot, rows = wiki
    wanted = set()
    for a in rows:
        text = " " + " ".join(t for t in a[4] if t) + " "
        for b in rows:
            name = " ".join(re.sub(r"[^\w\s]", "", b[1].lower()).split())
            places = len(re.findall(f"(?= {name} )", text)) if name else 0
            if places and a[0] != b[0] and (a[0], b[0]) not in edges(rows):
                wanted.add((a[0], a[1], b[0], b[1], places))
    assert wanted and {tuple(r) for r in unlinked_mentions(snapshot).collect()} == wanted
