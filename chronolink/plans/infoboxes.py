"""A dated table of facts from the infoboxes of all revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolink.functions.infobox import infobox_fields
from chronolink.operators.history import MOMENT, distinct_revisions, numbered
from chronolink.operators.revisions import spread

PARSED = "infobox_revisions"
QUARANTINE = "infobox_quarantine"


def field_history(revisions: DataFrame) -> DataFrame:
    """``id, field, value, valid_from, valid_to``: one row per longest run of revisions with the same value.

    ``revisions`` has the columns of ``MOMENT`` and the map ``fields``.  Runs are found inside each year and then
    joined over the years, so that a busy page with a steady value is spread over tasks.
    """
    placed = numbered(revisions)
    facts = placed.select("id", "revision_year", "revision_ts", "place", F.explode_outer("fields").alias("field", "value")).where(
        F.col("field").isNotNull())
    same = Window.partitionBy("id", "field", "value", "revision_year").orderBy("place")
    in_year = facts.withColumn("run", F.col("place") - F.row_number().over(same)).groupBy(
        "id", "field", "value", "revision_year", "run").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.min("revision_ts").alias("valid_from"))
    over_years = Window.partitionBy("id", "field", "value").orderBy("first")
    begins = F.coalesce(F.lag("last").over(over_years) + 1 != F.col("first"), F.lit(True))
    runs = in_year.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(over_years)).groupBy(
        "id", "field", "value", "run").agg(F.max("last").alias("last"), F.min("valid_from").alias("valid_from"))
    following = placed.select("id", (F.col("place") - 1).alias("last"), F.col("revision_ts").alias("valid_to"))
    return runs.join(following, ["id", "last"], "left").select("id", "field", "value", "valid_from", "valid_to")


def run_infobox_job(revisions: DataFrame, out: str) -> DataFrame:
    """Reads all infoboxes once and returns their ``field_history``.

    Revisions with an infobox that is never closed go to ``out``/infobox_quarantine (``id, revision_id, text``) and
    count as if they had not been saved.
    """
    spark = revisions.sparkSession
    read = spread(distinct_revisions(revisions)).withColumn("fields", infobox_fields("text"))
    unclosed = F.col("fields").isNull()
    read.withColumn("text", F.when(unclosed, F.col("text"))).write.mode("overwrite").parquet(f"{out}/{PARSED}")
    parsed = spark.read.parquet(f"{out}/{PARSED}")
    parsed.where(unclosed).select("id", "revision_id", "text").write.mode("overwrite").parquet(f"{out}/{QUARANTINE}")
    return field_history(parsed.where(~unclosed).select(*MOMENT, "fields"))
