"""Documents packed into token sequences, planned over lengths instead of documents.

Only the number of pieces of each length matters for a good packing, and there are at
most as many lengths as a sequence has places.  So best-fit runs over these counts on the
driver, for any number of documents, and yields slots: which ranks of a length go into
which sequences.  Each piece then takes its slot by its rank among equally long ones.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolink.llm.byte_pair import WordTable
from chronolink.llm.frames import frozen, whole_text
from chronolink.llm.text_arrays import blocks

CAPACITY = 4096
#: Ends every document.
END_ID = 1


class Slot(NamedTuple):
    """Pieces of ``length`` with ranks from ``first`` up to ``last`` go into the sequences from
    ``sequence`` on, ``each`` to a sequence, the first of them at ``offset``."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slot]:
    """Best-fit over lengths, longest first.

    Sequences that are filled alike form one group.  A length splits a group in three at most,
    and a group's free space at least halves each time it is used, so the plan has at most
    ``2 * capacity * log2(capacity)`` slots, whatever the counts.
    """
    slots: list[Slot] = []
    free: list[tuple[int, int, int]] = []  # free places, first sequence, number of sequences
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(free, (length,))
            if at < len(free):
                space, base, many = free.pop(at)
            else:
                space, base, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = min(space // length, left)
            used = min(many, left // each)
            slots.append(Slot(length, rank, rank + used * each, base, each, capacity - space))
            rank, left = rank + used * each, left - used * each
            if space > each * length:
                insort(free, (space - each * length, base, used))
            if many > used:
                insort(free, (space, base + used, many - used))
    return slots


@lru_cache(maxsize=2)
def _words(name: str) -> WordTable:
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordTable(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, capacity: int = CAPACITY, id_type: str = "<u4") -> DataFrame:
    """The token ids of every document, cut only where they exceed ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (``id_type``: little-endian unsigned 32-bit).  Every document ends with ``END_ID``, so null and empty texts
    give one piece of one id.  The vocabulary must drop white space and never merge across it.
    """
    path = vocabulary or default_vocabulary()
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _words(name)
        for batch in batches:
            for block in blocks(batch["_text"]):
                ids, bounds = table.tokens(block, *block.words())
                ids = np.insert(ids, bounds[1:], END_ID).astype(id_type)
                bounds = bounds + np.arange(len(bounds))
                pieces = -(-np.diff(bounds) // capacity)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begins = bounds[owner] + piece * capacity
                ends = np.append(begins, bounds[-1])
                yield pa.RecordBatch.from_arrays([
                    batch[id_col].take(pa.array(owner + block.first)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * capacity, pa.int64()),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer((ids.itemsize * ends).astype(np.int32)), pa.py_buffer(ids)]),
                ], names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), whole_text(text_col).alias("_text")).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies.

    ``length`` must be from 1 to ``capacity``.  Sequences have no gaps.  Ranks within a length are counted
    in parts, so that a length shared by many pieces doesn't meet in one task.
    """
    rows = frozen(pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    slots = rows.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length long, first long, last long, sequence long, each long, at long")
    parts = 64 + sum(counts.values()) // 1_000_000
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_part"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    plan = F.broadcast(slots.select(F.struct("*").alias("_slot")))
    slot = F.col("_slot")
    placed = ranked.join(plan, (F.col("length") == slot["length"]) & (F.col("_rank") >= slot["first"]) & (F.col("_rank") < slot["last"]))
    turn = F.col("_rank") - slot["first"]
    return placed.select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (slot["sequence"] + F.floor(turn / slot["each"])).alias("sequence_id"),
        (slot["at"] + turn % slot["each"] * F.col("length")).alias("offset"),
    )


def _fits_two_bytes(vocabulary: str) -> bool:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16


def _widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with each 16-bit id of ``ids`` written in 32 bits."""
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        old = batch.column(at).cast(pa.large_binary())
        ends = np.frombuffer(old.buffers()[1], np.int64)[old.offset:old.offset + len(old) + 1]
        ids = np.frombuffer(old.buffers()[2], "<u2")[ends[0] // 2:ends[-1] // 2].astype("<u4")
        new = pa.Array.from_buffers(pa.binary(), len(old), [
            None, pa.py_buffer((2 * (ends - ends[0])).astype(np.int32)), pa.py_buffer(ids)])
        yield batch.set_column(at, "ids", new)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs`` with their places in the packed sequences.

    Columns are those of :func:`token_pieces` and :func:`pack_pieces`.  Where the vocabulary has at most
    65,536 ids, these are kept and shuffled in two bytes and widened to four in the result.
    """
    narrow = _fits_two_bytes(vocabulary or default_vocabulary())
    packed = pack_pieces(token_pieces(docs, id_col, text_col, vocabulary, capacity, "<u2" if narrow else "<u4"), capacity)
    return packed.mapInArrow(_widened, packed.schema) if narrow else packed
