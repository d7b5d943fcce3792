"""The text, time and similarity functions, callable from SQL.

Each is registered as a temporary SQL function whose body is a Spark SQL
expression, so Catalyst inlines it like any built-in and no Python runs per
row.  The bodies state the same rules as the column functions of this
package.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chronolink.functions.dates import TIMESTAMP_FORMAT, TIMESTAMP_PATTERN
from chronolink.functions.text import LINK_PATTERN, NON_WORD_CHARS


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


SQL_FUNCTIONS = {
    "clean_text": (
        "text STRING", "STRING",
        f"regexp_replace(lower(coalesce(text, '')), {_lit(NON_WORD_CHARS)}, '')",
    ),
    "timestamp_to_millis": (
        "ts STRING", "BIGINT",
        f"coalesce(unix_millis(try_to_timestamp(regexp_extract(ts, {_lit(TIMESTAMP_PATTERN)}, 1), "
        f"{_lit(TIMESTAMP_FORMAT)})), CAST(0 AS BIGINT))",
    ),
    "extract_links": (
        "text STRING", "ARRAY<STRING>",
        "sort_array(array_distinct(flatten(transform(filter(transform("
        f"regexp_extract_all(coalesce(text, ''), {_lit(LINK_PATTERN)}, 1), m -> regexp_replace(m, {_lit(r'\|+\z')}, '')), "
        f"m -> m <> ''), m -> split(m, {_lit(r'\|')})))))",
    ),
    "millis_to_date": (
        "millis BIGINT", "DATE",
        "date_from_unix_date(CAST(floor(millis / 86400000) AS INT))",
    ),
    "composite_similarity": (
        "text_jaccard DOUBLE, link_jaccard DOUBLE, cosine DOUBLE", "DOUBLE",
        "0.2 * text_jaccard + 0.2 * cosine + 0.6 * link_jaccard",
    ),
    "jaccard_similarity": (
        "a ARRAY<STRING>, b ARRAY<STRING>", "DOUBLE",
        "try_divide(CAST(size(array_intersect(a, b)) AS DOUBLE), CAST(size(array_union(a, b)) AS DOUBLE))",
    ),
    "cosine_similarity": (
        "x MAP<STRING, BIGINT>, y MAP<STRING, BIGINT>", "DOUBLE",
        "try_divide("
        "aggregate(zip_with(sort_array(concat(map_entries(x), map_entries(y))), "
        "slice(sort_array(concat(map_entries(x), map_entries(y))), 2, "
        "greatest(size(map_entries(x)) + size(map_entries(y)), 1)), "
        "(p, q) -> CASE WHEN p.key = q.key THEN CAST(p.value AS DOUBLE) * q.value ELSE 0.0D END), "
        "0.0D, (acc, v) -> acc + coalesce(v, 0.0D)), "
        "sqrt(aggregate(map_values(x), 0.0D, (acc, v) -> acc + CAST(v AS DOUBLE) * v)) * "
        "sqrt(aggregate(map_values(y), 0.0D, (acc, v) -> acc + CAST(v AS DOUBLE) * v)))",
    ),
}


def _feature_functions() -> dict:
    from chronolink.functions.text import english_stop_words

    words = ", ".join(_lit(w.lower()) for w in english_stop_words())
    return {
        "tokenize": (
            "text_clean STRING", "ARRAY<STRING>",
            "CASE WHEN text_clean = '' THEN array('') "
            f"WHEN text_clean RLIKE {_lit(r'^\s+\z')} THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split(regexp_replace(text_clean, {_lit(r'\s+\z')}, ''), {_lit(r'\s')}) END",
        ),
        "remove_stopwords": (
            "tokens ARRAY<STRING>", "ARRAY<STRING>",
            f"filter(tokens, t -> NOT lower(t) IN ({words}))",
        ),
    }


def register_sql_functions(spark: SparkSession, prefix: str = "", with_features: bool = True) -> list[str]:
    """Register the seven functions as temporary SQL functions; returns their names.

    ``with_features`` also registers ``tokenize`` and ``remove_stopwords`` so
    that a SQL statement can derive a revision's terms from its text.
    """
    names = []
    functions = dict(SQL_FUNCTIONS)
    if with_features:
        functions.update(_feature_functions())
    for name, (params, returns, body) in functions.items():
        full = prefix + name
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {full}({params}) RETURNS {returns} RETURN {body}")
        names.append(full)
    return names
