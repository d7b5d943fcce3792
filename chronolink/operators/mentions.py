"""Pages whose text names another page without linking to it.

Every title is looked for in every text at once: for each length that titles have, the windows of so many
words in a text are hashed and joined with the titles of this length, then compared word by word.  Only
windows that start with the first two words of some title are made, so that few of them travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.functions.text import clean_text, tokenize
from chronolink.operators.links import resolve_links


def _words(tokens) -> Column:
    return F.filter(tokens, lambda t: t != "")


def mentions(pages: DataFrame) -> DataFrame:
    """``id, mentioned_id, mentions``: how often a page's words hold all words of another page's title in a row.

    ``pages`` has ``id``, ``title`` and ``tokens``.  Places may overlap.  Case and deleted characters don't matter;
    titles without words are never mentioned, and pages whose titles have the same words all are.
    """
    titles = pages.select(F.col("id").alias("mentioned_id"), _words(tokenize(clean_text("title"))).alias("words")).where(F.size("words") > 0)
    # Equal titles are looked for once and told apart after the join.
    phrases = titles.groupBy("words").agg(F.collect_set("mentioned_id").alias("holders"))
    starts = phrases.groupBy(F.col("words")[0].alias("word"), F.get("words", F.lit(1)).alias("next")).agg(
        F.sort_array(F.collect_set(F.size("words"))).alias("lengths"))

    texts = pages.select("id", _words("tokens").alias("text"))
    placed = texts.select("id", "text", F.posexplode_outer("text").alias("at", "word")).where(F.col("word").isNotNull())
    # The longest title bounds what follows a place, so no row carries a whole text.
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 1
    ahead = placed.select("id", "word", F.slice("text", F.col("at") + 1, F.lit(longest)).alias("ahead"))
    pairs = ahead.withColumn("next", F.get("ahead", F.lit(1)))
    single = starts.where(F.col("next").isNull()).select("word", "lengths")
    several = starts.where(F.col("next").isNotNull())
    begun = pairs.join(single, "word").select("id", "ahead", "lengths").unionByName(
        pairs.join(several, ["word", "next"]).select("id", "ahead", "lengths"))
    windows = begun.select("id", "ahead", F.explode("lengths").alias("length")).where(F.size("ahead") >= F.col("length")).select(
        "id", F.slice("ahead", F.lit(1), F.col("length")).alias("words"))
    # Counted before the join, so that a phrase repeated on a page travels once.
    found = windows.groupBy("id", "words").agg(F.count(F.lit(1)).alias("mentions")).join(phrases, "words")
    return found.select("id", F.explode("holders").alias("mentioned_id"), "mentions").where(F.col("id") != F.col("mentioned_id"))


def unlinked_mentions(snapshot: DataFrame) -> DataFrame:
    """Mentions of pages that the naming page doesn't link to, in one year's snapshot.

    Returns ``id, title, mentioned_id, mentioned_title, mentions``.
    """
    linked = resolve_links(snapshot).select(F.col("src").alias("id"), F.col("dst").alias("mentioned_id")).distinct()
    titles = snapshot.select("id", "title")
    return (
        mentions(snapshot).join(linked, ["id", "mentioned_id"], "left_anti").join(titles, "id")
        .join(titles.select(F.col("id").alias("mentioned_id"), F.col("title").alias("mentioned_title")), "mentioned_id")
        .select("id", "title", "mentioned_id", "mentioned_title", "mentions")
    )
