"""Which pages will link to each other next, learned from the past of the link graph.

For one year's graph, candidates come from two places: pages that many others link to, and pages that
two links in a row lead to.  Both grow with the number of links, never with all pairs of pages.  What
became of last year's candidates teaches a logistic regression how likely this year's are to appear.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["popularity", "shared", "answers", "own_links"]
#: A page with more incoming links than this tells nothing about what its readers have in common.
MOST_READERS = 200


def _ranked_targets(ids: DataFrame, in_links: DataFrame, most: int) -> DataFrame:
    """The ``most`` pages with the most incoming links, numbered from 1; ties go to the smaller id."""
    top = ids.join(in_links, "id", "left").select(F.col("id").alias("linked_id"), F.coalesce("in_links", F.lit(0)).alias("n")).orderBy(
        F.desc("n"), "linked_id").limit(most)
    return top.select("linked_id", F.row_number().over(Window.orderBy(F.desc("n"), "linked_id")).alias("place"))


def candidates(ids: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Pairs of pages without a link that may get one: ``id, linked_id`` and ``FEATURES``.

    ``edges`` holds each linked pair (``src, dst``) once.  Every page gets its ``k`` most linked-to candidates at
    least, or all where there are fewer.
    """
    in_links = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    out_links = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_links"))
    # A page may link to all of the most popular ones, so it looks at as many more as it has links.
    reach = ids.join(out_links, "id", "left").select("id", (F.coalesce("out_links", F.lit(0)) + k + 1).cast("int").alias("reach"))
    most = reach.agg(F.max("reach")).first()[0] or 0
    popular = reach.select("id", F.explode(F.sequence(F.lit(1), "reach")).alias("place")).join(
        _ranked_targets(ids, in_links, most), "place").select("id", "linked_id", F.lit(0.0).alias("path"))
    # Two pages that link to the same page, and what else the other one links to.
    bridges = edges.join(in_links.where(F.col("in_links") <= MOST_READERS).select(F.col("id").alias("dst")), "dst")
    onward = edges.join(out_links.select(F.col("id").alias("src"), "out_links"), "src").select(
        F.col("src").alias("bridge"), F.col("dst").alias("linked_id"), (1 / F.log2(F.col("out_links") + 1)).alias("path"))
    near = bridges.select(F.col("src").alias("id"), F.col("dst").alias("bridge")).join(onward, "bridge").select("id", "linked_id", "path")
    pairs = popular.unionByName(near).where(F.col("id") != F.col("linked_id")).groupBy("id", "linked_id").agg(F.round(F.sum("path"), 9).alias("shared"))
    new = pairs.join(edges.select(F.col("src").alias("id"), F.col("dst").alias("linked_id")), ["id", "linked_id"], "left_anti")
    answers = edges.select(F.col("dst").alias("id"), F.col("src").alias("linked_id"), F.lit(1.0).alias("answers"))
    return (
        new.join(answers, ["id", "linked_id"], "left").join(in_links.withColumnRenamed("id", "linked_id"), "linked_id", "left")
        .join(out_links, "id", "left")
        .select("id", "linked_id", F.log1p(F.coalesce("in_links", F.lit(0))).alias("popularity"), "shared",
                F.coalesce("answers", F.lit(0.0)).alias("answers"), F.log1p(F.coalesce("out_links", F.lit(0))).alias("own_links"))
    )


def _marked(pairs: DataFrame, later: DataFrame) -> DataFrame:
    """``pairs`` with ``appeared``: whether the later year has the link."""
    found = later.select(F.col("src").alias("id"), F.col("dst").alias("linked_id"), F.lit(True).alias("appeared"))
    return pairs.join(found, ["id", "linked_id"], "left").withColumn("appeared", F.coalesce("appeared", F.lit(False)))


def learn(past: DataFrame) -> LogisticRegressionModel | None:
    """A model of ``appeared`` from marked candidates; None where all of them went the same way."""
    outcomes = past.agg(F.count_if("appeared"), F.count_if(~F.col("appeared"))).first()
    if not all(outcomes):
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past.withColumn("label", F.col("appeared").cast("double")))
    return LogisticRegression(regParam=1e-4).fit(rows.select("features", "label"))


def forecast_links(ids: DataFrame, edges: DataFrame, years: list[int], k: int = 10) -> DataFrame:
    """For each page of the last year but one, the ``k`` candidates most likely to be linked in the last year.

    ``ids`` (``id, snapshot_year``) and ``edges`` (``src, dst, snapshot_year``) hold each year's pages and linked
    pairs; ``years`` are ascending.  Returns ``id, linked_id, score`` and ``appeared``, which alone depends on
    the last year.  Without an earlier year to learn from, pages with more incoming links score higher.
    """
    if len(years) < 2:
        return ids.sparkSession.createDataFrame([], "id long, linked_id long, score double, appeared boolean")

    def of(df: DataFrame, year: int) -> DataFrame:
        return df.where(F.col("snapshot_year") == year).drop("snapshot_year").distinct()

    model = None
    if len(years) > 2:
        past = _marked(candidates(of(ids, years[-3]), of(edges, years[-3]), k), of(edges, years[-2])).persist(StorageLevel.MEMORY_AND_DISK)
        model = learn(past)
        past.unpersist()
    open_pairs = candidates(of(ids, years[-2]), of(edges, years[-2]), k)
    if model is None:
        scored = open_pairs.withColumn("score", F.col("popularity") / (F.col("popularity") + 1))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(open_pairs)
        scored = model.transform(vectors).withColumn("score", F.round(vector_to_array("probability")[1], 9))
    # Sums of doubles depend on their order, so scores are rounded before they are compared.
    best = Window.partitionBy("id").orderBy(F.desc("score"), F.desc("popularity"), "linked_id")
    chosen = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("id", "linked_id", "score")
    return _marked(chosen, of(edges, years[-1]))
