"""Raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before it kept.  Its result is written as
Parquet in the session's shared folder and read back, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.llm import exact_copies, ngram_join, packing, pii_surrogates, toxicity
from chronolink.session import shared_work_dir

#: Documents that score at least this are rejected.
MOST_TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, as learned from the labelled ones, is low."""
    lexicon = toxicity.learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), F.col("text")), lexicon)
    return scored.filter(F.col("toxicity") < MOST_TOXIC).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return ngram_join.drop_similar(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return pii_surrogates.replace_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents, with their ids and their places in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` in ``sf_dir``, after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = shared_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        target = f"{base}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
