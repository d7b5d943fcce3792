from pyspark.sql import functions as F

from chronolink.functions.text import (
    clean_text,
    extract_links,
    remove_stopwords,
    term_counts,
    tokenize,
    with_term_counts,
)


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_clean_tokenize_terms(spark):
    cases = [
        (None, [""], [""]),
        ("", [""], [""]),
        (" ", [], []),
        (" a  b ", ["", "a", "", "b"], ["", "", "b"]),
        ("a\n\nb", ["a", "", "b"], ["", "b"]),
        ("Don't STOP the Città-2_x!", ["dont", "stop", "the", "citt2_x"], ["dont", "stop", "citt2_x"]),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "text string")
    out = df.select(tokenize(clean_text("text")).alias("tokens")).select(
        "tokens", remove_stopwords("tokens").alias("terms")
    ).collect()
    for (_, tokens, terms), row in zip(cases, out):
        assert row["tokens"] == tokens
        assert row["terms"] == terms


def test_clean_text_deletes_without_spacing(spark):
    assert _one(spark, clean_text("x"), "Città-2") == "citt2"
    assert _one(spark, clean_text("x"), "[[Rome|capital]]") == "romecapital"
    assert _one(spark, clean_text("x"), "A\tB\x0bC") == "a\tb\x0bc"


def test_tokenize_vertical_tab_is_whitespace(spark):
    assert _one(spark, tokenize("x"), "a\x0bb\x0c") == ["a", "b"]


def test_extract_links(spark):
    cases = [
        ("[[Rome]] [[rome]] [[Rome]]", ["Rome", "rome"]),
        ("[[Milan|the city]]", ["Milan", "the city"]),
        ("[[Category:X]] [[Città]] [[A (b)]] [[A#s]] [[A-B]]", []),
        ("[[A|]]", ["A"]),
        ("[[|A]]", ["", "A"]),
        ("[[A||B]]", ["", "A", "B"]),
        ("[[|]]", []),
        ("[[ A ]] [[A_B]]", [" A ", "A_B"]),
        ("[[File:x.png|see [[Rome]]]]", ["Rome"]),
        ("[[A|\n]]", ["\n", "A"]),
        (None, []),
        ("", []),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "text string")
    got = [r["l"] for r in df.select(extract_links("text").alias("l")).collect()]
    assert got == [c[1] for c in cases]


def test_term_counts_both_forms(spark):
    rows = [(["b", "a", "c", "a", "b", "a"],), ([],), (["x"],), ([""],), (["", "", "b"],)]
    expected = [{"a": 3, "b": 2, "c": 1}, {}, {"x": 1}, {"": 1}, {"": 2, "b": 1}]
    df = spark.createDataFrame(rows, "terms array<string>")
    assert [r["m"] for r in df.select(term_counts("terms").alias("m")).collect()] == expected
    assert [r["term_freq"] for r in with_term_counts(df).collect()] == expected


def test_term_counts_matches_counter_on_random_arrays(spark):
    import random
    from collections import Counter

    rnd = random.Random(7)
    rows = [([rnd.choice("abcdefg") * rnd.randint(0, 2) for _ in range(rnd.randint(0, 60))],) for _ in range(50)]
    df = spark.createDataFrame(rows, "terms array<string>")
    got = [r["term_freq"] for r in with_term_counts(df).collect()]
    assert got == [dict(Counter(r[0])) for r in rows]
