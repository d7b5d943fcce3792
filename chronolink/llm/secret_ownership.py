"""Secret scan that tells copied examples from live-looking credentials.

Candidates are found by pattern in every text.  Then the corpus itself is the witness:
a value that many owners hold is a documentation example, one that a single owner holds
and that looks random is likely a live credential.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolink.llm.frames import frozen, whole_text

#: Kinds in the order in which spans at the same place are listed: name, pattern, and
#: the group that holds the secret value.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
    ("forge", r"gh[pousr]_[A-Za-z0-9]{36,}", 0),
)
#: An assigned value shorter than this is no secret.
SHORTEST_VALUE = 6
#: A value that more owners than this hold is a copied example.
MOST_OWNERS = 2


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """The sum before each number and, last, the sum of all."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def _starts(lengths: Column) -> Column:
    """Where each of several parts in a row starts.

    Sums are taken within blocks, then over the blocks: appending to one array would take
    time that grows with the square of the number of parts.
    """
    def in_blocks(parts: Column) -> Column:
        size = F.greatest(F.size(parts), F.lit(1))
        width = F.ceil(F.sqrt(size)).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), size, width), lambda at: _running_sums(F.slice(parts, at, width)))
        return _bound(blocks, lambda sums: F.flatten(F.zip_with(
            sums, F.slice(_running_sums(F.transform(sums, lambda s: F.element_at(s, -1))), 1, F.size(sums)),
            lambda inner, before: F.transform(F.slice(inner, 1, F.size(inner) - 1), lambda s: s + before))))

    return _bound(lengths, in_blocks)


def _spans(text: Column, order: int, kind: str, pattern: str, group: int) -> Column:
    """Matches of one pattern as structs: start, order, kind, end (in code points), value.

    ``split`` and ``regexp_extract_all`` walk the same matches, so the lengths of the
    parts between and of the matches add up to the positions.
    """
    parts = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.slice(parts, 1, F.size(found)), found,
        lambda part, match: F.struct(F.length(part).alias("gap"), F.length(match).alias("length"), match.alias("match")),
    )
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")
    walked = _bound(steps, lambda each: F.zip_with(
        each, _starts(F.transform(each, lambda s: s["gap"] + s["length"])),
        lambda step, at: F.struct(
            (at + step["gap"]).alias("start"),
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            (at + step["gap"] + step["length"]).alias("end"),
            F.regexp_extract(step["match"], pattern, group).alias("value"),
        ),
    ))
    kept = F.filter(walked, lambda s: F.length(s["value"]) >= SHORTEST_VALUE)
    return F.when(text.rlike(pattern), kept).otherwise(empty)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: every candidate as start, order, kind, end and value.

    Positions count code points and the end is exclusive.  Spans are sorted by start,
    then by kind as listed in ``PATTERNS``.  A null text has no secrets.
    """
    text = whole_text(text_col)
    return docs.withColumn("secrets", F.sort_array(F.concat(
        *[_spans(text, i, *entry) for i, entry in enumerate(PATTERNS)]
    )))


def _looks_random(value: Column) -> Column:
    """At least 16 characters, ten different ones among them."""
    return (F.length(value) >= 16) & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


def secret_ownership(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     owner: Column | None = None, repository: Column | None = None,
                     most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row per document: ``id_col``, ``secrets``, ``n_live``, ``n_copied``, ``most_repositories``.

    ``secrets`` holds each candidate's place, kind and digest, its number of ``owners`` and
    its ``verdict``, but not its value.

    ``owner`` and ``repository`` say where a document comes from (default: its
    ``source``).  Each candidate is ``copied`` when more than ``most_owners`` owners hold
    its value, ``live`` when fewer do and it looks random, else ``unclear``.  The hash of a
    value is counted by distinct owner and repository before hashes meet, so a value held
    by a large part of the corpus stays cheap.  Null owners count as one unknown owner.
    """
    owner = F.coalesce((owner if owner is not None else F.col("source")).cast("string"), F.lit(""))
    repository = F.coalesce((repository if repository is not None else F.col("source")).cast("string"), F.lit(""))
    found = frozen(
        find_secrets(docs.select(F.col(id_col), F.col(text_col), owner.alias("_owner"), repository.alias("_repo")), text_col)
        .select(
            F.col(id_col), "_owner", "_repo", F.monotonically_increasing_id().alias("_row"),
            F.transform("secrets", lambda s: F.struct(
                s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                F.sha2(s["value"].cast("binary"), 256).alias("digest"), _looks_random(s["value"]).alias("random"),
            )).alias("secrets"),
        )
    )
    with_any = found.filter(F.size("secrets") > 0)
    each = with_any.select("_row", "_owner", "_repo", F.posexplode("secrets").alias("place", "s")).select(
        "_row", "_owner", "_repo", "place", F.col("s.digest").alias("digest"))
    held = each.groupBy("digest", "_owner", "_repo").agg(F.count(F.lit(1)).alias("n"))
    holders = held.groupBy("digest", "_owner").agg(F.count(F.lit(1)).alias("repos")).groupBy("digest").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repos").alias("repositories"))
    judged = each.join(holders, "digest").groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("place", "owners"))).alias("_held"),
        F.max("repositories").alias("most_repositories"),
    )
    none = found.filter(F.size("secrets") == 0).withColumns({
        "_held": F.array().cast("array<struct<place:int,owners:bigint>>"), "most_repositories": F.lit(0).cast("long")})
    verdict = lambda s, held: F.when(held["owners"] > most_owners, "copied").when(s["random"], "live").otherwise("unclear")
    told = with_any.join(judged, "_row").unionByName(none).withColumn("secrets", F.zip_with("secrets", "_held", lambda s, held: F.struct(
        *[s[c].alias(c) for c in ("start", "kind", "end", "digest")], held["owners"].alias("owners"), verdict(s, held).alias("verdict"))))
    n_live, n_copied = (F.size(F.filter("secrets", lambda s: s["verdict"] == v)).cast("long") for v in ("live", "copied"))
    return told.select(id_col, "secrets", n_live.alias("n_live"), n_copied.alias("n_copied"), "most_repositories")
