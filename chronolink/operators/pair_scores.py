"""Similarity scores for many pairs of pages, without a copy of each page for every pair.

Pairs are dealt to the cells of a square grid, by row for their first page and by column for their
second.  A page's features then travel once to each cell that needs them: at most ``2 * side`` times,
even for a hub page with millions of partners, whose pairs are spread over a whole row or column.
It travels as one compressed value.  Inside a cell, words become numbers and all partners of a page are scored together.

Where most pages have few partners and a few have very many, as linked pages do, a grid sends a page
once for nearly every partner.  Such pairs can name their home, the page with fewer partners: all pairs of
a home are scored in one cell, so it travels once, and a hub at most once to each cell.  For the hubs'
sake there are no more cells than the number of pairs calls for.  The versions of a page are needed in the same
cells and differ little, so they travel together, as one value that is hardly larger than that of a single version.
"""

from __future__ import annotations

from copy import copy
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.functions._util import as_col
from chronolink.functions.similarity import composite_similarity

PART_SCORES = ("text_jaccard", "link_jaccard", "cosine")
#: Cells of the grid for each shuffle partition; more cells hold less each.
CELLS_PER_PARTITION = 4
#: Pairs with a home that are worth a cell of their own.
PAIRS_PER_HOME_CELL = 16_000
#: Words of a page's partners that are looked up at once.
BLOCK_WORDS = 1 << 22


def page_features(terms="terms", links="links", term_freq="term_freq") -> list[Column]:
    """The columns that scores are computed from: distinct terms, their counts and distinct lower-cased links.

    ``term_freq`` counts some or all of the terms.  These come first in ``term_set``, so that no word is held twice.
    """
    counts = as_col(term_freq)
    counted = F.coalesce(F.map_keys(counts), F.array().cast("array<string>"))
    uncounted = F.coalesce(F.array_except(as_col(terms), counted), F.array().cast("array<string>"))
    return [
        F.concat(counted, uncounted).alias("term_set"), F.map_values(counts).alias("counts"),
        F.array_distinct(F.transform(as_col(links), F.lower)).alias("link_set"),
    ]


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes and so on, since high bytes are mostly 0 and compress well together."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(data: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed(terms: pa.Array, counts: pa.Array, links: pa.Array) -> pa.Array:
    """The features of each page as one compressed value, a fraction of the size of the arrays; missing arrays become empty."""
    bounds = [_bounds(c) for c in (terms, counts, links)]
    counted = counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    words = [pa.concat_arrays([c.flatten().cast(pa.large_binary())]) for c in (terms, links)]
    places = [np.frombuffer(w.buffers()[1] or bytes(8), np.int64)[w.offset:w.offset + len(w) + 1] for w in words]
    lengths = [np.diff(p).astype(np.int32) for p in places]
    texts = [memoryview(w.buffers()[2] or b"") for w in words]
    codec, rows = pa.Codec("zstd"), []
    for i in range(len(terms)):
        (t, t_end), (c, c_end), (l, l_end) = [(b[i], b[i + 1]) for b in bounds]
        row = b"".join([
            np.array([t_end - t, c_end - c, l_end - l], np.int64).tobytes(), _planes(lengths[0][t:t_end]), _planes(counted[c:c_end]),
            _planes(lengths[1][l:l_end]), texts[0][places[0][t]:places[0][t_end]], texts[1][places[1][l]:places[1][l_end]]])
        rows.append(len(row).to_bytes(8, "little") + codec.compress(row, asbytes=True))
    return pa.array(rows, pa.binary())


def _joined(versions: pa.Array) -> pa.Array:
    """One compressed value for each list of values of :func:`_packed`."""
    codec, bounds, values = pa.Codec("zstd"), _bounds(versions), versions.flatten().to_pylist()
    rows = []
    for start, end in zip(bounds, bounds[1:]):
        row = b"".join(_raw(codec, v) for v in values[start:end])
        rows.append(len(row).to_bytes(8, "little") + codec.compress(row, asbytes=True))
    return pa.array(rows, pa.binary())


def _raw(codec: pa.Codec, value: bytes) -> bytes:
    return codec.decompress(value[8:], int.from_bytes(value[:8], "little"), asbytes=True)


def _lists(values: pa.Array, sizes: list[int]) -> pa.ChunkedArray:
    return pa.chunked_array([pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), values)])


def _unpacked(packed: pa.ChunkedArray) -> tuple[pa.ChunkedArray, pa.ChunkedArray, pa.ChunkedArray]:
    """The terms, counts and links of all page versions in a column of :func:`_packed` or :func:`_joined`."""
    codec, sizes, parts = pa.Codec("zstd"), [], []
    for value in packed.to_pylist():
        rest = np.frombuffer(_raw(codec, value), np.uint8)
        while len(rest):
            terms, counts, links = (int(n) for n in np.frombuffer(rest[:24].tobytes(), np.int64))
            term_lengths, counted, link_lengths, text = np.split(rest[24:], np.cumsum([4 * terms, 8 * counts, 4 * links]))
            term_lengths, link_lengths = _from_planes(term_lengths, np.int32), _from_planes(link_lengths, np.int32)
            cut = int(term_lengths.sum())
            end = cut + int(link_lengths.sum())
            sizes.append((terms, counts, links))
            parts.append((term_lengths, _from_planes(counted, np.int64), link_lengths, text[:cut], text[cut:end]))
            rest = text[end:]
    n_terms, n_counts, n_links = zip(*sizes)
    term_lengths, counted, link_lengths, terms, links = (np.concatenate(p) for p in zip(*parts))

    def words(lengths: np.ndarray, text: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(text))

    return _lists(words(term_lengths, terms), n_terms), _lists(pa.array(counted), n_counts), _lists(words(link_lengths, links), n_links)


def _bounds(lists: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)


class _Lists:
    """A column of word lists as numbers: those of row ``i`` lie from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        self.bounds = _bounds(lists)
        words = lists.flatten().dictionary_encode()
        self.numbers = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.weights = np.ones(len(self.numbers))
        self.scratch = np.zeros(len(words.dictionary) + 1)
        self.sizes = np.diff(self.bounds)

    def weighted(self, column: pa.ChunkedArray) -> _Lists:
        """The same words with the weights in ``column``; where a row has fewer of them, its last words weigh nothing."""
        values = column.combine_chunks()
        bounds = _bounds(values)
        other = copy(self)
        other.weights = np.zeros(len(self.numbers))
        places = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], np.diff(bounds))
        other.weights[places] = values.flatten().to_numpy(zero_copy_only=False)
        return other

    def products(self, row: int, others: np.ndarray) -> np.ndarray:
        """Sum of products of the weights that a row shares with each of the others."""
        own = slice(self.bounds[row], self.bounds[row + 1])
        self.scratch[self.numbers[own]] = self.weights[own]
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.bounds[others] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(self.scratch[self.numbers[places]] * self.weights[places])])
        self.scratch[self.numbers[own]] = 0
        return sums[ends] - sums[ends - sizes]


def _places(pairs: pa.Table, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``keys`` of the two that each pair names."""
    return pc.index_in(pairs["a"], keys).to_numpy(), pc.index_in(pairs["b"], keys).to_numpy()


def _shared(features: tuple[_Lists, ...], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each feature, what the two pages of every pair share; a page's partners are taken in blocks."""
    shared = np.zeros((len(features), len(a)))
    order = np.argsort(a, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(a[order])) + 1):
        for k, lists in enumerate(features):
            blocks = np.cumsum(lists.sizes[b[part]]) // BLOCK_WORDS
            for block in np.split(part, np.flatnonzero(np.diff(blocks)) + 1):
                if len(block):
                    shared[k, block] = lists.products(a[block[0]], b[block])
    return shared


def _cell_distances(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    a, b = _places(pairs, sets["key"].combine_chunks())
    words = _Lists(sets["words"])
    shared = _shared((words,), a, b)[0]
    distance = 1.0 - shared / np.maximum(words.sizes[a] + words.sizes[b] - shared, 1)
    return pairs.select(["a", "b"]).append_column("jaccard_distance", pa.array(distance))


def _cell_scores(pairs: pa.Table, pages: pa.Table) -> pa.Table:
    """``pairs`` with the part scores of their pages; a score is null where it isn't defined."""
    keys = pages["keys"].combine_chunks().flatten()
    a, b = (pc.list_parent_indices(keys).to_numpy()[places] for places in _places(pairs, keys.flatten()))
    term_sets, counted, link_sets = _unpacked(pages["features"])
    terms, links = _Lists(term_sets), _Lists(link_sets)
    counts = terms.weighted(counted)
    squares = np.concatenate([[0], np.cumsum(counts.weights**2)])
    norms = np.sqrt(squares[counts.bounds[1:]] - squares[counts.bounds[:-1]])
    shared = _shared((terms, links, counts), a, b)
    wholes = [lists.sizes[a] + lists.sizes[b] - shared[k] for k, lists in enumerate((terms, links))] + [norms[a] * norms[b]]
    for name, part, whole in zip(PART_SCORES, shared, wholes):
        pairs = pairs.append_column(name, pa.array(part / np.where(whole > 0, whole, 1), mask=whole <= 0))
    return pairs.drop_columns(["a", "b", "cell"])


def grid_side(spark: SparkSession) -> int:
    return 1 + isqrt(CELLS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))


def _dealt(pairs: DataFrame, pages: DataFrame, n_pairs: int | None = None, ends: tuple[str, str] = ("a", "b")) -> tuple[DataFrame, DataFrame]:
    """``pairs`` with their ``cell``, and ``pages`` once for every ``page_cell`` that needs them.

    With ``n_pairs``, their number, they are dealt by their column ``home``, which the cell replaces.
    The columns ``ends`` of ``pairs`` name the ``key`` of the pages that a pair needs.
    """
    if n_pairs is not None:
        most = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cell = F.pmod(F.xxhash64("home"), F.lit(min(most, 1 + n_pairs // PAIRS_PER_HOME_CELL)))
    else:
        side = grid_side(pairs.sparkSession)
        cell = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    dealt = pairs.withColumn("cell", cell).drop("home")
    needed = dealt.select(F.col("cell").alias("page_cell"), F.explode(F.array(*ends)).alias("key")).distinct()
    return dealt, needed.join(pages, "key")


def set_distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, jaccard_distance`` of pairs of sets: ``a`` and ``b`` are found in ``sets.key``, ``sets.words`` has no repeats.

    The distance to or from an empty set is 1.
    """
    dealt, held = _dealt(pairs.select("a", "b"), sets.select("key", "words"))
    types = [f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("a", "b")]
    return dealt.groupBy("cell").cogroup(held.groupBy("page_cell")).applyInArrow(
        _cell_distances, ", ".join([*types, "jaccard_distance double"]))


def packed_features(terms="terms", links="links", term_freq="term_freq") -> Column:
    """All that scores are computed from, as one compressed value."""
    return F.arrow_udf(_packed, "binary")(*page_features(terms, links, term_freq))


def joined_versions(versions: DataFrame, page: str) -> DataFrame:
    """``versions`` (``keys, features``) as one row for each ``page``, fit for :func:`score_pairs`."""
    together = versions.groupBy(F.col(page).alias("key")).agg(F.sort_array(F.collect_list(F.struct("keys", "features"))).alias("v"))
    return together.select("key", F.col("v.keys").alias("keys"), F.arrow_udf(_joined, "binary")("v.features").alias("features"))


def score_pairs(pairs: DataFrame, pages: DataFrame, n_pairs: int | None = None, ends: tuple[str, str] = ("a", "b")) -> DataFrame:
    """``pairs`` without ``a`` and ``b``, with the scores of the two page versions these name.

    Each row of ``pages`` holds one or more versions: ``keys`` lists the names of each, all of them strings and unique,
    and ``features`` is made by :func:`packed_features` or :func:`joined_versions`.  The columns ``ends`` of
    ``pairs`` say in which ``pages.key`` the two are found.
    Adds ``text_jaccard, link_jaccard, cosine, similarity``, null where not defined.
    When ``n_pairs`` is given, the number of pairs, their column ``home`` names the one of the two that has
    fewer partners, or a group of such pages; it isn't returned.
    """
    dealt, held = _dealt(pairs, pages.select("key", "keys", "features"), n_pairs, ends)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema if f.name not in ("a", "b", "home")]
    schema = ", ".join(kept + [f"{name} double" for name in PART_SCORES])
    scored = dealt.groupBy("cell").cogroup(held.groupBy("page_cell")).applyInArrow(_cell_scores, schema)
    return scored.withColumn("similarity", composite_similarity(*PART_SCORES))
