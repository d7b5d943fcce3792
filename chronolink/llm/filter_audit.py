"""How document filters interact, measured for every order in which they can run.

A document is reduced to the set of filters that it fails.  Few such sets exist, so the corpus
becomes a small table of cells: documents for each part of the corpus and set of failed filters.
A recursive query then extends each prefix of filters by every filter it doesn't hold yet, and
reads from the cells what that step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolink.llm.frames import frozen, whole_text

SPACE = r"[\x20\x09-\x0D]+"
#: Limits of the text filters: words, per cent of distinct words, per cent of capitals.
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
#: Characters of tables, code and markup.
SYMBOLS = r"[#$%&*|]"

#: One row for each part and prefix of filters; ``filters`` are structs of letter and bit.
PREFIXES = """
WITH RECURSIVE prefixes(part, filter_order, step, letter, applied, counts) AS (
  SELECT part, '', 0, '', 0,
         named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L)
  FROM {cells}
  UNION ALL
  SELECT p.part, concat(p.filter_order, f.letter), p.step + 1, f.letter, p.applied | f.bit,
         aggregate(c.cells,
           named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
           (t, x) -> named_struct(
             'kept', t.kept + if(x.fails & (p.applied | f.bit) = 0, x.n, 0L),
             'removed', t.removed + if(x.fails & p.applied = 0 AND x.fails & f.bit != 0, x.n, 0L),
             'redundant', t.redundant + if(x.fails & p.applied != 0 AND x.fails & f.bit != 0, x.n, 0L),
             'unique_fails', t.unique_fails + if(x.fails = f.bit, x.n, 0L),
             'good_lost', t.good_lost + if(x.fails & p.applied = 0 AND x.fails & f.bit != 0, x.good, 0L),
             'toxic_lost', t.toxic_lost + if(x.fails & p.applied = 0 AND x.fails & f.bit != 0, x.toxic, 0L)))
  FROM prefixes p JOIN {cells} c ON c.part = p.part
  LATERAL VIEW explode(filter(c.filters, x -> p.applied & x.bit = 0)) AS f
)
SELECT part, filter_order, step, letter, counts.* FROM prefixes WHERE step > 0
"""


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Lifts Spark's row limit for recursive queries, since parts can be many; a prefix adds a row to each."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def failed_filters(docs: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``part`` and ``fails``, an array of five booleans.

    The filters: fewer than 200 words; less than half of them distinct; more than 3 % capitals A-Z;
    a character of ``SYMBOLS``; a text that a smaller id has too.  Null texts count as empty, null parts
    as the empty string.  Rows that share the smallest id of a text, and rows without id, don't repeat it.
    """
    text = whole_text(text_col)
    words = F.array_remove(F.split(text, SPACE), "")
    rows = frozen(
        docs.select(F.col(id_col).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), text.alias("text"),
                    words.alias("words"))
        .select("id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), F.array(
            F.size("words") < FEWEST_WORDS,
            100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * F.size("words"),
            100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > MOST_CAPITALS * F.length("text"),
            F.col("text").rlike(SYMBOLS),
        ).alias("fails")))
    # Joined by text and id together, so that a text with many copies is no hot key.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("id").isNotNull()
    return rows.join(first, ["digest", "id"], "left").select("id", "part", F.array_append("fails", repeated).alias("fails"))


def judged(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id``, ``good`` and ``toxic`` (0 or 1) for each labelled document; any of repeated labels counts."""
    def marked(label: str) -> Column:
        return F.max(F.coalesce((F.col(label) == 1).cast("long"), F.lit(0).cast("long")))

    return labels.groupBy(F.col(id_col).alias("id")).agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))


def audit_orders(rows: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order.

    ``rows`` has one row per document: ``part``, ``fails`` (a boolean for each letter), ``good`` and
    ``toxic`` (0 or 1).  Returns for each part, ``filter_order`` and ``step``: ``letter``, the documents
    ``kept`` after the step and ``removed`` by it, ``redundant`` (failing its filter, removed before),
    ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost`` (good and toxic ones removed
    here), and ``shapley``: what its filter removes, summed over all orders.  The result has
    ``len(letters)! * len(letters)`` rows for each part, so it suits a handful of filters.
    """
    spark = rows.sparkSession
    bits = sum((F.coalesce(F.col("fails")[i], F.lit(False)).cast("int") * (1 << i) for i in range(1, len(letters))),
               F.coalesce(F.col("fails")[0], F.lit(False)).cast("int"))
    filters = F.array(*[F.struct(F.lit(c).alias("letter"), F.lit(1 << i).alias("bit")) for i, c in enumerate(letters)])
    counted = rows.groupBy("part", bits.alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # At most 2 ** len(letters) cells in a part.
    cells = frozen(counted.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
                   .withColumn("filters", filters))
    with _unlimited_recursion(spark):
        prefixes = frozen(spark.sql(PREFIXES, cells=cells))
    orders = prefixes.filter(F.col("step") == len(letters)).select(
        "part", F.col("filter_order").alias("whole"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    steps = orders.withColumn("filter_order", F.expr("substring(whole, 1, step)")).join(prefixes.drop("step"), ["part", "filter_order"])
    share = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return steps.select(
        "part", F.col("whole").alias("filter_order"), "step", "letter", "kept", "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost", share.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`audit_orders` for the text filters of :func:`failed_filters`; documents without label are neither good nor toxic.

    An empty table gives no rows.  Other columns of ``docs`` and ``labels`` play no part.
    """
    none = F.lit(0).cast("long")
    rows = failed_filters(docs, part, id_col, text_col).join(judged(labels, id_col), "id", "left")
    return audit_orders(rows.select("part", "fails", F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic")))
