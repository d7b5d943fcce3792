"""Whitening, filter audit and test passages against plain versions; all rows are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronolink.llm import decontamination, filter_audit, queries, whitening

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_characteristic_polynomial_and_roots(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-50, 50, (9, 6))
    m = np.array((a.T @ a).tolist(), object)
    m[:, 2] = m[2, :] = 0
    found = whitening.characteristic_polynomial(spark, m)
    assert np.allclose([float(c) for c in found[::-1]], np.poly(m.astype(float)), rtol=1e-9, atol=1e-3 * abs(float(found[1])))
    roots = whitening.largest_roots(found, 6, 60)
    assert np.allclose([r / 2**60 for r in roots], np.linalg.eigvalsh(m.astype(float))[::-1][:5])


def test_repeated_roots_are_kept(spark):
    m = np.array([[5, 0, 0, 0], [0, 5, 0, 0], [0, 0, 2, 0], [0, 0, 0, 0]], object)
    found = whitening.characteristic_polynomial(spark, m)
    assert found == [0, -50, 45, -12, 1]
    assert [r / 2**40 for r in whitening.largest_roots(found, 4, 40)] == [5, 5, 2]


@pytest.mark.parametrize("shift", [0.0, 3e6])
def test_whitening_against_a_plain_version(spark, tmp_path, shift):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 7)) * [9, 9, 5, 3, 2, 1, 1] + shift
    vectors[5:60] = vectors[5]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [float("nan")] * 7, "x"), (902, [None] + [1.0] * 6, "x"), (903, [float("inf")] * 7, "x"), (904, [1.0], "x"), (905, [], "x")]
    spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, n string").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]])) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(result) == 7 * n and set(result.vec_id) == set(range(300)) and set(result.n) == {n}
    assert result.identity_error.nunique() == 1 and result.identity_error[0] < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((n * int(a) - s) ** 2 for a, s in zip(x[i], sums)) for i in range(300)}
    assert dict(zip(result.vec_id, result.deviation)) == exact
    for k, part in result.groupby("component"):
        own = centred[part.vec_id] @ directions[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(own - part.whitened).max(), np.abs(own + part.whitened).max()) < 1e-6
        assert np.allclose(part.explained, values[-k] / values.sum())


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    equal = whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], schema)).collect()
    assert [(r.vec_id, r.deviation, r.whitened) for r in equal] == [(1, 0, []), (2, 0, [])]
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], schema)).collect()
    assert [len(r.whitened) for r in line] == [1, 1] and abs(abs(line[0].whitened[0]) - 1) < 1e-12


def audit_texts():
    rng = random.Random(2)
    long = " ".join(f"w{i}" for i in range(210))
    parts = [long, "SHOUTING LOUD WORDS", "a a a a", "x | y", " é", long.upper(), "same same \t same", "\n"]
    return [None, "", " ", long] + ["  ".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(150)]


def plain_fails(rows):
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = SPACE.findall(text)
        yield lang or "", "".join(letter for letter, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), i is not None and smallest[text] < i)) if fails)


def test_filter_audit_against_all_orders(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(audit_texts())]
    rows += [(None, "", "en"), rows[7]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)]
    spark.createDataFrame([r + ("own",) for r in rows], "doc_id long, text string, lang string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    result = {(r.part, r.filter_order, r.step): r for r in queries.filter_order_audit(spark, str(tmp_path)).collect()}
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == limit
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    docs = [(part, fails, *marks.get(row[0], (False, False))) for row, (part, fails) in zip(rows, plain_fails(rows))]
    assert len(result) == 3 * 120 * 5
    removed = {}
    for part in ("en", "de", ""):
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                here = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                r = result[part, order, step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(here), sum(letter in d[1] for d in gone))
                assert r.unique_fails == sum(d[0] == part and d[1] == letter for d in docs)
                assert (r.good_lost, r.toxic_lost) == (sum(d[2] for d in here), sum(d[3] for d in here))
                removed[part, letter] = removed.get((part, letter), 0) + len(here)
                gone += here
    assert all(r.shapley == removed[part, order[step - 1]] for (part, order, step), r in result.items())


def test_empty_filter_audit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels, F.col("lang")).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_hits(text, items):
    words = WORD.findall(lowered(text))
    hit, found = set(), set()
    for name, item in items:
        own = WORD.findall(lowered(item))
        for window in [own[i:i + 10] for i in range(max(1, len(own) - 9))] if own else []:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if name is None else str(name))
    return len(words), len(hit), sorted(found)


def contaminated_texts(rng, items):
    texts = [None, "", "...", "It's a SHORT one", "short one", "ünï 漢字 9"]
    for _ in range(60):
        parts = [" ".join(rng.choices("ab", k=rng.randint(0, 12)))]
        for _, item in rng.choices(items, k=2):
            own = (item or "").split(" ")
            first = rng.randint(0, len(own))
            parts.append(rng.choice([", ", "\n", " – "]).join(own[first:first + rng.randint(0, 25)]).upper())
        texts.append(" ".join(parts))
    return texts


@pytest.mark.parametrize("chars", [1_000_000, 150])
def test_passages_against_plain_search(spark, tmp_path, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(["a", "b", "é", "c9", "d-e"], k=rng.randint(8, 30)))) for i in range(12)]
    items += [(20, "A short one!"), (21, "short"), (22, None), (23, "?"), (None, "ünï 漢字"), items[0], (2, "b b b")]
    texts = contaminated_texts(rng, items)
    spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_hit long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = queries.documents_with_test_passages(spark, str(tmp_path)).collect()
    assert len(result) == len(texts) and any(r.contaminated for r in result)
    for r in result:
        n, hit, names = plain_hits(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(names), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        inside = [WORD.findall(lowered(texts[r.doc_id][s.start:s.end])) for s in r.spans]
        assert sum(map(len, inside)) == hit
        assert all(WORD.fullmatch(lowered(texts[r.doc_id][at])) for s in r.spans for at in (s.start, s.end - 1))


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in decontamination.find_test_passages(docs, items).collect()] == [(2, 0, [])]
    assert decontamination.find_test_passages(docs.limit(0), items).count() == 0
