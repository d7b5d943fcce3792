"""Pages whose title is spelled almost like a link that leads nowhere.

Where one or two changes are allowed, the text and the title become equal once as many characters are left out of
each.  So both are written down with every choice of characters left out, and equal ones are joined.

That would be too many choices for longer texts.  A text with ``k`` spelling mistakes allowed is cut into ``k + 1`` pieces.  Any title within ``k`` changes holds one
of them unchanged, and close to its old place: piece ``i`` has moved by at most ``i`` characters from the start or by at
most ``k - i`` from the end.  So titles are found by joining pieces at their places, and only those pairs are
compared in full.  No match is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.operators.links import explode_links

#: Characters of a link text for each change that is allowed.
LENGTH_PER_CHANGE = 5
#: Texts with at most so many changes are found by leaving characters out, longer ones by their pieces.
FEW_CHANGES = 2


def broken_links(snapshot: DataFrame) -> DataFrame:
    """``link_text, pages``: lower-cased link texts that no title of the snapshot equals, and how many pages hold them."""
    held = explode_links(snapshot).select("id", F.lower("linked_page").alias("link_text")).distinct()
    counted = held.groupBy("link_text").agg(F.count(F.lit(1)).alias("pages"))
    return counted.join(snapshot.select(F.lower("title").alias("link_text")), "link_text", "left_anti")


def _shortened(text: Column, changes: int) -> Column:
    """Hashes of all texts that are left when at most ``changes`` characters are taken out."""
    def without_one(t: Column) -> Column:
        places = F.when(F.char_length(t) > 0, F.sequence(F.lit(1), F.char_length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    left = F.array(text)
    for _ in range(changes):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, without_one))))
    return F.transform(left, lambda t: F.xxhash64(t))


def _few_changes_apart(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """``link_text, name, changes``: pairs that may be at most ``changes`` apart, for texts with few changes allowed."""
    found = []
    for changes in range(1, FEW_CHANGES + 1):
        shortest, longest = changes * LENGTH_PER_CHANGE, (changes + 1) * LENGTH_PER_CHANGE - 1
        left = texts.where(F.char_length("link_text").between(shortest, longest)).select(
            "link_text", F.explode(_shortened(F.col("link_text"), changes)).alias("rest"))
        right = titles.where(F.char_length("name").between(shortest - changes, longest + changes)).select(
            "name", F.explode(_shortened(F.col("name"), changes)).alias("rest"))
        found.append(left.join(right.hint("merge"), "rest").select("link_text", "name", F.lit(changes).alias("changes")))
    return reduce(DataFrame.unionByName, found)


def _pieces(texts: DataFrame) -> DataFrame:
    """``link_text, changes, from_end, at, piece``: every place where a piece may stand in a title."""
    length = F.char_length("link_text")
    each = texts.select("link_text", length.alias("length"), F.floor(length / LENGTH_PER_CHANGE).cast("int").alias("changes")).where(
        F.col("changes") > FEW_CHANGES)
    numbered = each.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("changes"))))
    bounds = [F.floor((F.col("i") + n) * F.col("length") / (F.col("changes") + 1)).cast("int") for n in (0, 1)]
    cut = numbered.select("*", bounds[0].alias("start"), bounds[1].alias("end"))
    from_end = 2 * F.col("i") > F.col("changes")
    place = F.when(from_end, F.col("length") - F.col("end")).otherwise(F.col("start"))
    moved = F.when(from_end, F.col("changes") - F.col("i")).otherwise(F.col("i"))
    piece = F.substring("link_text", F.col("start") + 1, F.col("end") - F.col("start"))
    return cut.select("link_text", "changes", from_end.alias("from_end"), piece.alias("piece"),
                      F.explode(F.sequence(place - moved, place + moved)).alias("at")).where(F.col("at") >= 0)


def _title_pieces(titles: DataFrame, lengths: list[int]) -> DataFrame:
    """``name, from_end, at, piece``: all parts of the given lengths, placed from the start and from the end."""
    placed = titles.select("name", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where(F.char_length("name") >= F.col("n"))
    placed = placed.withColumn("start", F.explode(F.sequence(F.lit(0), F.char_length("name") - F.col("n"))))
    piece = F.substring("name", F.col("start") + 1, F.col("n"))
    both = F.array(F.struct(F.lit(False).alias("from_end"), F.col("start").alias("at")),
                   F.struct(F.lit(True).alias("from_end"), (F.char_length("name") - F.col("start") - F.col("n")).alias("at")))
    return placed.select("name", piece.alias("piece"), F.inline(both))


def link_repairs(snapshot: DataFrame) -> DataFrame:
    """``link_text, pages, id, title, distance``: for each broken link text, the page with the nearest title.

    ``snapshot`` holds one year's pages.  A title fits when at most one character in five of the link text has to be
    inserted, deleted or replaced.  Ties go to the smaller id.
    """
    broken = broken_links(snapshot)
    # Pages whose titles differ in case only are compared once.
    titles = snapshot.groupBy(F.lower("title").alias("name")).agg(F.min(F.struct("id", "title")).alias("page"))
    # A text of n >= 15 characters is cut into pieces of n / (n // 5 + 1) characters: 3 to 5.  Titles have many more
    # pieces than their size tells, so they are never sent whole to every task.
    long = titles.where(F.char_length("name") >= (FEW_CHANGES + 1) * (LENGTH_PER_CHANGE - 1))
    found = _pieces(broken).join(_title_pieces(long, [3, 4, 5]).hint("merge"), ["from_end", "at", "piece"])
    near = F.abs(F.char_length("link_text") - F.char_length("name")) <= F.col("changes")
    pairs = found.select("link_text", "name", "changes").unionByName(_few_changes_apart(broken, titles)).where(near).distinct()
    fitting = pairs.withColumn("distance", F.levenshtein("link_text", "name")).where(F.col("distance") <= F.col("changes"))
    best = fitting.join(titles, "name").groupBy("link_text").agg(F.min(F.struct("distance", "page")).alias("best"))
    return best.join(broken, "link_text").select("link_text", "pages", "best.page.id", "best.page.title", "best.distance")
