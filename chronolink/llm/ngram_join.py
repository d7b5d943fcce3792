"""Similarity join of documents on the Jaccard similarity of their word n-grams.

MinHash bands propose pairs: documents that share a band's hash meet in one bucket.  The
number of bands follows from the recall wanted at the threshold.  Every proposed pair is
then checked on the full n-gram sets.  Documents with equal sets are one class and are
compared once.  Pairs are counted where they meet and never written out, and large
buckets are dealt to many tasks in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.operators.components import connected_components
from chronolink.llm.frames import frozen, whole_text
from chronolink.llm.text_arrays import LOWER_BYTES, Block, blocks, mixed

WORDS, THRESHOLD, RECALL = 5, 0.8, 0.999
#: MinHash values that may be computed for a document.
MOST_HASHES = 120
#: Documents, and n-grams, that a task compares with as many others at once.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 1000, 2_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective bands that find a pair at the threshold with this chance."""
    for rows in range(16, 0, -1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def gram_sets(block: Block, words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct word n-grams of each text, regardless of the case of A-Z.

    A text with fewer words has one n-gram of them all; one without words has none.
    """
    starts, ends = block.words()
    hashes = block.span_hashes(block.running_hash(LOWER_BYTES), starts, ends)
    out = []
    for first, last in zip(block.bounds(starts)[:-1], block.bounds(starts)[1:]):
        own = hashes[first:last]
        size = min(words, len(own))
        grams = np.zeros(max(0, len(own) - size + 1) if size else 0, np.uint64)
        for k in range(size):
            grams = mixed(grams + own[k:k + len(grams)] + np.uint64(k + 1))
        out.append(np.unique(grams))
    return out


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash for each text and band, from the minima of random functions of its n-grams."""
    out = np.zeros((len(sets), bands), np.uint64)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        grams = np.concatenate([sets[i] for i in filled])
        begins = np.concatenate([[0], np.cumsum([len(sets[i]) for i in filled])[:-1]])
        factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat((grams ^ (factor >> np.uint64(7))) * factor, begins)
            out[filled, k // rows] = mixed(out[filled, k // rows] + least)
    return out


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per row: id, hash of id and text, fingerprint of its n-gram set, set size and band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["_text"]):
                sets = gram_sets(block, words)
                part = batch.slice(block.first, block.last - block.first)
                hashes = band_hashes(sets, bands, rows).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part[id_col], part["_hash"],
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(hashes.ravel())),
                ], names=[id_col, "_hash", "print", "grams", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.xxhash64(id_col, text_col).alias("_hash"), whole_text(text_col).alias("_text")).mapInArrow(
        sketch, f"`{id_col}` {kind}, _hash long, print binary, grams long, bands array<long>")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, by matrix products over shared n-grams."""
    sizes = [len(s) for s in left + right]
    values, which, counts = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    column = np.cumsum(counts > 1) - 1
    shared = counts[which] > 1
    owner, column = owner[shared], column[which[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        present = np.zeros((len(sizes), width), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        out += present[:len(left)] @ present[len(left):].T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            frontier = np.array([i])
            while len(frontier):
                root[frontier] = i
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (root < 0))
    return root


def _compare(threshold: float):
    """Counts the links between the two sides of a bucket's block pair, or within one block."""
    def compare(table: pa.Table) -> pa.Table:
        cols = {c: table[c].to_numpy() for c in ("node", "size", "side_a", "side_b", "band")}
        _, once = np.unique(cols["node"], return_index=True)
        cols = {c: v[once] for c, v in cols.items()}
        bands = np.stack(table["bands"].take(pa.array(once)).to_numpy())
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["set"].take(pa.array(once))]
        a, b = np.flatnonzero(cols["side_a"]), np.flatnonzero(cols["side_b"])
        lengths = np.array([len(s) for s in sets])
        band = cols["band"][0]
        fresh = np.ones((len(a), len(b)), bool)
        for k in range(band):  # a pair counts in the first band that it shares
            fresh &= bands[a, k][:, None] != bands[b, k][None, :]
        common = _common([sets[i] for i in a], [sets[i] for i in b])
        both = lengths[a][:, None] + lengths[b][None, :] - common
        linked = np.zeros((len(sets), len(sets)), bool)
        linked[np.ix_(a, b)] = fresh & (common >= threshold * both - 1e-6)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = linked.any(axis=0)
        return pa.table({
            "node": cols["node"][some], "links": (linked @ cols["size"])[some].astype(np.int64),
            "root": cols["node"][_roots(linked)][some],
        })

    return compare


def _links(docs: DataFrame, classes: DataFrame, id_col: str, text_col: str, words: int, threshold: float) -> DataFrame:
    """For each class and comparison that links it: number of documents linked, and one class it hangs together with."""
    each = classes.filter("grams > 0").select("node", "grams", F.posexplode("bands").alias("band", "value"))
    alike = ["n", "members", "least"]
    buckets = (
        each.groupBy("band", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("least"), F.sum("grams").alias("all"))
        .filter("n > 1").groupBy(*alike).agg(F.min(F.struct("band", "value", "all")).alias("b"))  # the same members meet once
        .select("b.band", "b.value", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("b.all") / BLOCK_GRAMS)).alias("parts"))
    )
    meetings = each.join(buckets, ["band", "value"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    # Block pair (i, j), i <= j: a document of block p takes part in (p, j) and in (i, p).
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = meetings.withColumn("other", other).select(
        "node", "band", "value", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
        (F.col("part") <= F.col("other")).alias("side_a"), (F.col("part") >= F.col("other")).alias("side_b"))
    places = frozen(dealt.groupBy("node").agg(F.collect_list(F.struct("band", "value", "i", "j", "side_a", "side_b")).alias("at")))
    wanted = classes.join(places, "node").select(
        F.col(id_col).alias("_id"), F.col("_hash").alias("_wanted"), "node", "size", "bands", "at")
    texts = docs.select(F.col(id_col), whole_text(text_col).alias("_text"), F.xxhash64(id_col, text_col).alias("_hash"))
    chosen = texts.join(wanted, texts[id_col].eqNullSafe(wanted["_id"]) & (texts["_hash"] == wanted["_wanted"])).select(
        "node", "size", "bands", "at", "_text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["_text"]):
                part = batch.slice(block.first, block.last - block.first).drop_columns(["_text"])
                found = pa.array([s.tobytes() for s in gram_sets(block, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, "set"])

    place = "struct<band:int,value:bigint,i:bigint,j:bigint,side_a:boolean,side_b:boolean>"
    with_sets = chosen.mapInArrow(sets, f"node long, size long, bands array<long>, at array<{place}>, set binary")
    return with_sets.select("node", "size", "bands", "set", F.explode("at").alias("p")).select("node", "size", "bands", "set", "p.*").groupBy(
        "band", "value", "i", "j").applyInArrow(_compare(threshold), "node long, links long, root long")


def _classified(docs: DataFrame, id_col: str, text_col: str, words: int, threshold: float, recall: float) -> DataFrame:
    """What ``similar_documents`` returns, and ``_hash``."""
    bands, rows = choose_bands(threshold, recall)
    sketches = frozen(_sketches(docs, id_col, text_col, words, bands, rows).withColumn("_row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col), F.col("_row"), F.col("_hash"))).alias("first")
    classes = frozen(sketches.groupBy("print").agg(first, F.count(F.lit(1)).alias("size")).join(
        sketches.select(F.col("_row").alias("_own"), "grams", "bands"), F.col("first._row") == F.col("_own")).select(
        "print", "size", "grams", "bands", F.col(f"first.{id_col}").alias(id_col), F.col("first._hash").alias("_hash"), F.col("_own").alias("node")))
    links = frozen(_links(docs, classes, id_col, text_col, words, threshold))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = classes.select("print", "size", id_col, "node").join(counted, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    heads = linked.groupBy("root").agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("node"))).alias("head"))
    named = linked.join(heads, "root").select(
        "print", F.col(f"head.{id_col}").alias("class_id"), F.col("head.node").alias("_head"),
        (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    return sketches.select(F.col(id_col), "_hash", "_row", "print").join(named, "print").select(
        F.col(id_col), "class_id", "n_links", (F.col("_row") == F.col("_head")).alias("stays"), "_hash")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                      threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``id_col``, ``class_id``, ``n_links`` and ``stays``.

    ``n_links`` is the number of other documents with a similarity of at least ``threshold``.
    ``class_id`` is the smallest id among all documents that are linked with it directly or through others,
    and ``stays`` is true for one row of each such class, that with this id.  Texts without
    words are equal to each other.  Null texts count as empty, null ids as the largest.
    """
    return _classified(docs, id_col, text_col, words, threshold, recall).drop("_hash")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                 threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``docs`` with the one row of each class of similar documents that stays, all columns as they were."""
    kept = _classified(docs, id_col, text_col, words, threshold, recall).filter("stays").select(
        F.col(id_col).alias("_kept"), F.col("_hash").alias("_kept_hash"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_id"), F.xxhash64(id_col, text_col).alias("_hash"))
    chosen = rows.join(kept, (F.col("_hash") == F.col("_kept_hash")) & F.col("_id").eqNullSafe(F.col("_kept")), "leftsemi")
    return chosen.dropDuplicates(["_hash", "_id"]).select("doc.*")
