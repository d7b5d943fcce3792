"""Which new edits damage their page, learned from edits that were undone.

An edit counts as undone when the next revision is more than twice as similar to the one before the edit as to
the edit itself.  What is known when an edit is saved (how much of the page it keeps, and how much text there was
and is) teaches a logistic regression how likely that is.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.functions.similarity import set_jaccard
from chronolink.operators.history import MOMENT, distinct_revisions, numbered
from chronolink.operators.revisions import revision_terms
from chronolink.operators.snapshots import FIRST_YEAR, LAST_YEAR

TERMS = "revision_term_sets"
FEATURES = ["kept", "similarity", "terms_before", "terms_now", "change", "restored"]


def _similarity(a: str, b: str) -> Column:
    return F.coalesce(set_jaccard(a, b), F.lit(0.0))


def edits(revisions: DataFrame) -> DataFrame:
    """``FEATURES`` and ``undone`` of every revision that has a previous one; ``undone`` is NULL without a next one.

    ``revisions`` has ``id, revision_id, revision_year, place`` and the distinct ``terms``.
    """
    def beside(name: str, steps: int) -> DataFrame:
        return revisions.select("id", (F.col("place") + steps).alias("place"), F.col("terms").alias(name))

    joined = revisions.join(beside("before", 1), ["id", "place"]).join(beside("earlier", 2), ["id", "place"], "left").join(
        beside("after", -1), ["id", "place"], "left")
    kept = F.size(F.array_intersect("terms", "before")) / F.greatest(F.size("before"), F.lit(1))
    before, now = F.log1p(F.size("before")), F.log1p(F.size("terms"))
    return joined.select(
        "id", "revision_id", "revision_year", kept.alias("kept"), _similarity("terms", "before").alias("similarity"),
        before.alias("terms_before"), now.alias("terms_now"), (now - before).alias("change"),
        F.when(F.col("earlier").isNull(), 0.0).otherwise(_similarity("terms", "earlier")).alias("restored"),
        F.when(F.col("after").isNotNull(), _similarity("after", "before") > 2 * _similarity("after", "terms")).alias("undone"))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn(past: DataFrame) -> LogisticRegressionModel | None:
    """A model of ``undone``; None where all edits went the same way."""
    known = past.where(F.col("undone").isNotNull())
    if known.select("undone").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=1e-3).fit(_vectors(known.withColumn("label", F.col("undone").cast("double"))).select("features", "label"))


def forecast_damage(revisions: DataFrame, out: str) -> DataFrame:
    """``id, revision_id, score, undone`` of the edits of the latest snapshot year, from flat revisions.

    The model sees no revision of that year, neither as an edit nor as what became of one.  Without edits that tell
    good from bad, the share of terms removed is the score.  Term sets are kept in ``out``.
    """
    spark = revisions.sparkSession
    terms = revision_terms(distinct_revisions(revisions)).select(*MOMENT, F.array_distinct("terms").alias("terms"))
    terms.write.mode("overwrite").parquet(f"{out}/{TERMS}")
    history = numbered(spark.read.parquet(f"{out}/{TERMS}"))
    year = history.where(F.col("revision_year").between(FIRST_YEAR, LAST_YEAR)).agg(F.max("revision_year")).first()[0]
    model = learn(edits(history.where(F.col("revision_year") < year))) if year else None
    tested = edits(history).where(F.col("revision_year") == year)
    if model is None:
        return tested.select("id", "revision_id", (1 - F.col("kept")).alias("score"), "undone")
    return model.transform(_vectors(tested)).select("id", "revision_id", vector_to_array("probability")[1].alias("score"), "undone")
