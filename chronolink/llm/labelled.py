"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.llm.frames import whole_text


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the documents whose id falls into the test part and is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_each: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """Up to ``most_each`` whole texts of each class as (text, 0 or 1), equal texts once.

    Rows are taken in the order of a hash of their id, so the choice doesn't depend on
    how the table is stored.
    """
    ids = [
        labels.filter(F.col(label) == value).select(F.col(id_col), F.lit(value).alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(most_each)
        for value in (0, 1)
    ]
    chosen = F.broadcast(ids[0].unionByName(ids[1]).distinct())
    rows = docs.select(id_col, whole_text(text_col).alias("_text")).join(chosen, id_col).select("_text", "_label").collect()
    return sorted({(r["_text"], r["_label"]) for r in rows})
