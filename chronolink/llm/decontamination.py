"""Passages of test questions and answers found in documents.

The words of all test items go into one Aho-Corasick automaton, as windows of consecutive words.
Each document is normalised and scanned once, and every hit is mapped back to its place in the
original text.  The automaton works on words instead of characters, which makes it several times
smaller and lets a window start and end at words only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.llm.frames import frozen, whole_text

WINDOW = 10
#: UTF-8 bytes of words: 0-9, a-z and all of non-ASCII characters; A-Z is read as a-z, and all else as a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Characters of test items in one automaton, which then takes about 200 MB at most.  More items are scanned for in further passes.
AUTOMATON_CHARS = 1_000_000


class _Numbers(dict):
    """Numbers of known words; 0 for all others."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Matcher:
    """Finds the windows of test items in documents."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        import ahocorasick

        self.numbers = _Numbers()
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.encode().translate(NORMAL).split())
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[at:at + window], set()).add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE) if owners else None
        for key, names in owners.items():
            self.automaton.add_word(key, (len(key), tuple(names)))
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, the ranges of words that windows cover, and the items these come from."""
        words = text.translate(NORMAL).split()
        if not words or self.automaton is None:
            return len(words), [], set()
        found = {}
        ranges: list[tuple[int, int]] = []
        for end, hit in self.automaton.iter(tuple(map(self.numbers.__getitem__, words))):
            found[id(hit)] = hit
            ranges.append((end + 1 - hit[0], end + 1))
        return len(words), joined(ranges), {name for _, names in found.values() for name in names}


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def original_places(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words as code points of the text, the end exclusive."""
    inside = np.concatenate([[False], np.frombuffer(text.translate(NORMAL), np.uint8) != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(int(begins[edges[2 * first]]), int(begins[edges[2 * last - 1]])) for first, last in ranges]


_PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RANGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_NAMES = pa.list_(pa.string())


def _scanned(rows: DataFrame, items: list[tuple[str, str]], window: int, last: bool) -> DataFrame:
    """``rows`` (id, text, ranges, item_ids) with the hits of ``items`` added; the last pass turns them into the result."""
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value, window)
        for batch in batches:
            counts, ranges, names, spans = [], [], [], []
            for value, old, before in zip(batch["text"], batch["ranges"].to_pylist(), batch["item_ids"].to_pylist()):
                text = value.as_py().encode()
                n, new, found = matcher.scan(text)
                new = joined(new + [(r["first"], r["last"]) for r in old]) if old else new
                counts.append(n)
                ranges.append(new)
                names.append(sorted(found.union(before)))
                spans.append(original_places(text, new) if last and new else [])
            if last:
                hit = [sum(b - a for a, b in r) for r in ranges]
                columns = {"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(hit, pa.int64()), "spans": pa.array(spans, _PLACES)}
            else:
                columns = {"text": batch["text"], "ranges": pa.array(ranges, _RANGES)}
            yield pa.RecordBatch.from_pydict({"id": batch["id"]} | columns | {"item_ids": pa.array(names, _NAMES)})

    result = "n_words long, n_hit long, spans array<struct<start:int,end:int>>" if last else "text string, ranges array<struct<first:int,last:int>>"
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, {result}, item_ids array<string>")


def find_test_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """For every document, where it repeats ``window`` consecutive words of a test item.

    An item with fewer words must occur as a whole.  Returns one row per document: ``id_col``, ``n_words``,
    ``n_hit`` (words inside any such passage), ``spans`` (start and end of each passage in the original text, in
    code points) and ``item_ids`` (sorted strings).  Null texts have no words, and null item ids count as ''.
    Repeated documents have a row each; repeated items are one.
    """
    tests = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), whole_text(item_text_col).alias("text")).distinct()
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // AUTOMATON_CHARS
    block = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    rows = docs.select(
        F.col(id_col).alias("id"), whole_text(text_col).alias("text"),
        F.array().cast("array<struct<first:int,last:int>>").alias("ranges"), F.array().cast("array<string>").alias("item_ids"))
    for i in range(passes):
        part = [tuple(r) for r in tests.filter(block == i).collect()]
        rows = _scanned(frozen(rows) if i else rows, part, window, last=i == passes - 1)
    return rows.withColumnRenamed("id", id_col)
