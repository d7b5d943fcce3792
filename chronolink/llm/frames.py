"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.session import ensure_checkpoint_dir


def frozen(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later reads need neither the plan behind it nor the executors that ran it, and
    generated row numbers stay as they were.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))
