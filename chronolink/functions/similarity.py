"""Similarity of two pages, as Spark column expressions.

Division by zero gives NULL (``try_divide``), never NaN: two empty sets or an
empty count map have no defined similarity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolink.functions._util import as_col

TEXT_WEIGHT = 0.2
LINK_WEIGHT = 0.6
COSINE_WEIGHT = 0.2


def set_jaccard(a, b) -> Column:
    """|A ∩ B| / |A ∪ B| of the distinct elements of two arrays; NULL when both are empty.

    ``array_intersect`` and ``array_union`` are hash based, so this is linear
    in the two sizes.
    """
    a, b = as_col(a), as_col(b)
    return F.try_divide(F.size(F.array_intersect(a, b)).cast("double"), F.size(F.array_union(a, b)).cast("double"))


def link_jaccard(links_a, links_b) -> Column:
    """Jaccard similarity of two link sets compared ignoring case."""
    return set_jaccard(F.transform(as_col(links_a), F.lower), F.transform(as_col(links_b), F.lower))


def vector_norm(counts) -> Column:
    """Euclidean norm of a ``map<string, number>`` count vector."""
    return F.sqrt(F.aggregate(F.map_values(as_col(counts)), F.lit(0.0), lambda acc, v: acc + v.cast("double") * v))


def sparse_dot(counts_a, counts_b) -> Column:
    """Dot product of two ``map<string, number>`` count vectors.

    ``map_zip_with`` aligns the two maps by key with a hash index (linear in
    the two sizes); keys present on one side only contribute 0.
    """
    products = F.map_zip_with(
        as_col(counts_a),
        as_col(counts_b),
        lambda k, x, y: F.coalesce(x.cast("double") * y, F.lit(0.0)),
    )
    return F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, v: acc + v)


def cosine_from_parts(dot, norm_a, norm_b) -> Column:
    """Cosine from a dot product and the two norms; NULL when either norm is 0."""
    return F.try_divide(as_col(dot), as_col(norm_a) * as_col(norm_b))


def cosine_similarity(counts_a, counts_b) -> Column:
    """Cosine of two raw term-count maps (no IDF weighting); NULL when either is empty."""
    return cosine_from_parts(sparse_dot(counts_a, counts_b), vector_norm(counts_a), vector_norm(counts_b))


def composite_similarity(text_jaccard, link_jaccard_, cosine) -> Column:
    """0.2 * text Jaccard + 0.2 * cosine + 0.6 * link Jaccard; NULL when any part is NULL."""
    return (
        F.lit(TEXT_WEIGHT) * as_col(text_jaccard)
        + F.lit(COSINE_WEIGHT) * as_col(cosine)
        + F.lit(LINK_WEIGHT) * as_col(link_jaccard_)
    )
