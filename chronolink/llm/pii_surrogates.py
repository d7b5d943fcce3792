"""Personal data replaced by surrogates that keep type, format and identity.

E-mail addresses, phone numbers, IPv4 addresses, card numbers with a valid check digit and titled
names are found by pattern, and so are later mentions of a full name without its title.  Each word of
a name has a surrogate of its own, so short forms agree.  Each entity gets a replacement computed from a secret key and the entity
itself, so every mention of it, in any document and any notation, gets the same one.
Surrogates of the whole corpus are compared: where two entities would share one, or one
would be a real entity, a new surrogate is drawn from a larger space, and the few that still
collide after many draws are numbered.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolink.llm.frames import frozen, whole_text

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)|(?<![\w+])\+(?=\d(?:[ .-]?\d){6})\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
MALE, FEMALE = r"Mr|Herr|Señor|Г-н", r"Mrs|Ms|Frau|Señora|Mme|Г-жа"
TITLE = rf"(?:{FEMALE}|{MALE})\.? "
NAME = rf"(?<!\w){TITLE}\p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)*+"
#: Every kind in one pattern, so that one walk over a text finds all mentions.
ANY = rf"{EMAIL}|(?=[\d(+])(?:{IPV4}|{CARD}|{PHONE})|{NAME}"
#: Found in every text with a mention, and much faster to look for.
HINT = rf"@|\+\d|\d[\d .()-]{{5}}|{FEMALE}|{MALE}"

#: Syllables that invented names are made of, sixteen for each script.
LATIN = "ba do ke li mo na pe ri so ta ve wi za lu fe go".split()
CYRILLIC = "ба до ке ли мо на пе ри со та ве ви за лу фе го".split()

#: Draws after which entities that still collide are numbered.
MOST_DRAWS = 20
#: Draws that keep the length of phone and card numbers; each later one adds a digit.
SAME_LENGTH_DRAWS = 10
#: Up to so many texts with a redrawn surrogate, these are broadcast; beyond, texts are shuffled to them.
MOST_BROADCAST = 50_000


def default_key() -> str:
    """The secret from the environment variable ``SURROGATE_KEY``; empty when unset."""
    return os.environ.get("SURROGATE_KEY", "")


def _digit_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled and 9 taken off where it exceeds 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0))


def _kind(mention: Column, names: Column | None = None) -> Column:
    """The kind of a mention; ``plain`` for numbers that look like a card but have
    another first digit than card issuers use, or a wrong check digit.  ``names`` tells it for names without title."""
    repeated = F.lit(None).cast("string") if names is None else F.get(F.filter(names, lambda n: n["name"] == mention), 0)["kind"]
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(rf"^(?:{FEMALE})\b\.? "), "female")
        .when(mention.rlike(rf"^(?:{MALE})\b\.? "), "male")
        .when(mention.rlike(r"^\p{L}"), repeated)
        .when(mention.rlike(f"^(?:{IPV4})$"), "ip")
        .when(mention.rlike(f"^(?:{CARD})$"), F.when(mention.rlike("^[2-6]") & (_digit_sum(F.regexp_replace(mention, r"\D", "")) % 10 == 0), "card").otherwise("plain"))
        .otherwise("phone")
    )


def _is_name(kind: Column) -> Column:
    return kind.isin("female", "male", "family")


def _without_title(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{TITLE}", "")


def _entities(mention: Column, kind: Column) -> Column:
    """What all notations of a mention share, as structs of kind and identity: digits, lower-case text, or each word of a name.

    The last word of a name is the family's, whatever stands before it.
    """
    words = F.split(F.lower(_without_title(mention)), " ")
    given = F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda w: F.struct(kind.alias("kind"), w.alias("identity")))
    named = F.concat(given, F.array(F.struct(F.lit("family").alias("kind"), F.element_at(words, -1).alias("identity"))))
    single = F.when(kind.isin("card", "phone"), F.regexp_replace(mention, r"\D", "")).otherwise(F.lower(mention))
    none = F.array().cast("array<struct<kind:string,identity:string>>")
    return F.when(kind == "plain", none).when(_is_name(kind), named).otherwise(F.array(F.struct(kind.alias("kind"), single.alias("identity"))))


def _number(digest: Column, place: int, below: int) -> Column:
    """A number below ``below`` from the six hexadecimal digits at ``place`` of a digest."""
    return F.conv(F.substring(digest, 1 + 6 * place, 6), 16, 10).cast("int") % below


def _invented(digest: Column, place: int, syllables: list[str], draw: Column) -> Column:
    """A name of four syllables, six from the second draw on and ten from the fourth."""
    pool = F.array(*map(F.lit, syllables))

    def some(source: Column, places: range) -> Column:
        return F.concat(*[F.get(pool, _number(source, i, len(syllables))) for i in places])

    return F.initcap(F.concat(
        some(digest, range(place, place + 4)),
        F.when(draw > 0, some(digest, range(8, 10))).otherwise(""),
        F.when(draw > 2, some(F.reverse(digest), range(4))).otherwise("")))


def _numbered(kind: Column, identity: Column, number: Column) -> Column:
    """A surrogate that no other number gives, in a form that is neither drawn nor found in texts.

    Names have sixteen syllables, phone and card numbers twenty digits; IPv4 has no room left, so
    addresses are of the IPv6 range for documentation.
    """
    digits = F.lpad(F.hex(number), 16, "0")
    spelled = [F.array_join(F.transform(F.split(digits, ""), lambda d: F.get(F.array(*map(F.lit, pool)), F.conv(d, 16, 10).cast("int"))), "")
               for pool in (CYRILLIC, LATIN)]
    return (
        F.when(kind == "email", F.concat(F.lit("user"), number.cast("string"), F.lit("@numbered.example")))
        .when(kind == "ip", F.concat(F.lit("2001:db8:0:0:"), F.lower(F.array_join(F.transform(
            F.sequence(F.lit(1), F.lit(13), F.lit(4)), lambda at: F.substr(digits, at, F.lit(4))), ":"))))
        .when(_is_name(kind), F.initcap(F.when(identity.rlike(r"\p{IsCyrillic}"), spelled[0]).otherwise(spelled[1])))
        .otherwise(F.concat(F.substring(identity, 1, 1), F.lpad(number.cast("string"), 19, "0")))
    )


def _surrogate(kind: Column, identity: Column, draw: Column, key: str) -> Column:
    """The replacement of an entity, without the notation of a single mention."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, draw.cast("string")).cast("binary"), 256)
    entity = F.struct(kind.alias("kind"), identity.alias("identity"), draw.alias("draw"), digest.alias("digest"))
    # A lambda's variable holds the digest, which is used many times, so that it is computed once.
    return F.get(F.transform(F.array(entity), lambda e: _drawn(e["kind"], e["identity"], e["draw"], e["digest"])), 0)


def _drawn(kind: Column, identity: Column, draw: Column, digest: Column) -> Column:
    """The surrogate that the digest of an entity and its draw gives."""
    digits = F.translate(F.concat(digest, F.reverse(digest)), "abcdef", "283746")
    cyrillic = identity.rlike(r"\p{IsCyrillic}")
    name = F.when(cyrillic, _invented(digest, 0, CYRILLIC, draw)).otherwise(_invented(digest, 0, LATIN, draw))
    ending = F.when(cyrillic, F.when(kind == "female", "на").otherwise("н")).otherwise(
        F.when(kind == "female", "na").otherwise("n"))
    family = F.when(cyrillic, _invented(digest, 4, CYRILLIC, draw)).otherwise(_invented(digest, 4, LATIN, draw))
    more = F.greatest(draw - SAME_LENGTH_DRAWS, F.lit(0)).cast("int")
    number = F.concat(F.substring(identity, 1, 1), F.substring(digits, 1, 60).substr(F.lit(1), F.length(identity) - 1 + more))
    unchecked = F.concat(number.substr(F.lit(1), F.length(number) - 1), F.lit("0"))
    card = F.concat(number.substr(F.lit(1), F.length(number) - 1), ((10 - _digit_sum(unchecked) % 10) % 10).cast("string"))
    return (
        F.when(draw >= MOST_DRAWS, _numbered(kind, identity, draw - MOST_DRAWS))
        .when(kind == "email", F.concat(F.lit("user"), F.substring(digits, 1, 4), F.lit("@"), F.substring(digest, 9, 10), F.lit(".example")))
        .when(kind == "ip", F.concat_ws(".", _number(digest, 0, 15) + 240, *[_number(digest, i, 254) + 1 for i in (1, 2, 3)]))
        .when(kind == "family", family)
        .when(_is_name(kind), F.concat(name, ending))
        .when(kind == "card", card)
        .otherwise(number)
    )


def _written(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the notation of the mention: its separators, title or capitals."""
    gaps = F.split(F.regexp_replace(mention, r"\d", "#"), "#", -1)
    in_gaps = F.array_join(F.zip_with(gaps, F.split(surrogate, ""), lambda gap, digit: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit("")))), "")
    own = _without_title(mention)
    named = F.concat(F.regexp_extract(mention, f"^{TITLE}", 0), F.when(own == F.upper(own), F.upper(surrogate)).otherwise(surrogate))
    return F.when(kind == "plain", mention).when(kind.isin("card", "phone"), in_gaps).when(_is_name(kind), named).otherwise(surrogate)


def full_names(text: Column) -> Column:
    """The names of several words that a text mentions with a title, longest first: structs of name and kind."""
    titled = F.filter(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda m: _without_title(m).contains(" "))
    names = F.transform(titled, lambda m: F.struct(_without_title(m).alias("name"), _kind(m).alias("kind")))
    none = F.array().cast("array<struct<name:string,kind:string>>")
    return F.when(text.rlike(TITLE), F.sort_array(F.array_distinct(names), asc=False)).otherwise(none)


def _pattern(names: Column) -> Column:
    """Finds all mentions in a text with these full names, whose letters need no escape."""
    listed = F.array_join(F.transform(names, lambda n: n["name"]), "|")
    return F.when(F.size(names) == 0, F.lit(ANY)).otherwise(F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), listed, F.lit(r")(?!\p{L})")))


def _found(text: Column, names: Column) -> Column:
    every = F.when(text.rlike(HINT), F.regexp_extract_all(text, _pattern(names), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.transform(every, lambda m: F.struct(m.alias("mention"), _kind(m, names).alias("kind")))


def mentions(text: Column) -> Column:
    """All mentions of personal data in a text, in order: structs of mention and kind."""
    return F.filter(_found(text, full_names(text)), lambda m: m["kind"] != "plain")


def count_mentions(text_col: str = "text") -> Column:
    return F.size(mentions(whole_text(text_col))).cast("long")


def redrawn_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The entities whose first surrogate was taken: ``kind``, ``identity`` and ``draw``.

    Entities are made distinct before they are compared, so the work follows their
    number, not that of their mentions.
    """
    found = docs.select(F.explode(mentions(whole_text(text_col))).alias("m")).select(F.explode(_entities(F.col("m.mention"), F.col("m.kind"))).alias("e"))
    entities = frozen(found.select("e.*").distinct().withColumn("draw", F.lit(0).cast("long")))
    real = entities.select(F.col("identity").alias("surrogate")).distinct().withColumn("real", F.lit(True))
    for _ in range(MOST_DRAWS):
        drawn = entities.withColumn("surrogate", F.lower(_surrogate(F.col("kind"), F.col("identity"), F.col("draw"), key)))
        first = Window.partitionBy("surrogate").orderBy("draw", "kind", "identity")
        taken = drawn.withColumn("place", F.row_number().over(first)).join(real, "surrogate", "left").withColumn(
            "again", (F.col("place") > 1) | F.col("real").isNotNull())
        checked = frozen(taken.select("kind", "identity", "draw", "again"))
        if checked.filter("again").isEmpty():
            return checked.filter("draw > 0").drop("again")
        entities = checked.select("kind", "identity", (F.col("draw") + F.col("again").cast("int")).alias("draw"))
    numbered = F.when(F.col("again"), F.monotonically_increasing_id() + MOST_DRAWS).otherwise(F.col("draw"))
    return frozen(checked.select("kind", "identity", numbered.alias("draw")).filter("draw > 0"))


def replace_personal_data(docs: DataFrame, key: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with every mention of personal data in ``text_col`` replaced.

    Texts without personal data, null ones included, stay as they are.  Phone and card
    numbers keep their separators, first digit and, while enough numbers are free, length; names keep title, gender, script and
    number of words; addresses lie in ranges that belong to nobody.  ``key`` is the secret that
    surrogates depend on (default: ``SURROGATE_KEY``).
    """
    key = default_key() if key is None else key
    redrawn = redrawn_entities(docs, key, text_col)
    text = F.col(f"doc.{text_col}")
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("_text_hash"))
    if redrawn.isEmpty():
        marked = marked.withColumn("_draws", F.lit(None).cast("map<string,bigint>"))
    else:
        held = F.flatten(F.transform(mentions(whole_text(text_col)), lambda m: _entities(m["mention"], m["kind"])))
        holders = docs.select(F.xxhash64(text_col).alias("_text_hash"), F.explode(F.array_distinct(held)).alias("e")).select("_text_hash", "e.*").distinct()
        draws = frozen(holders.join(redrawn, ["kind", "identity"]).groupBy("_text_hash").agg(F.map_from_entries(F.collect_set(
            F.struct(F.concat_ws(":", "kind", "identity"), "draw"))).alias("_draws")))
        marked = marked.join(F.broadcast(draws) if draws.count() <= MOST_BROADCAST else draws, "_text_hash", "left")

    marked = marked.withColumn("_names", full_names(text))
    names = F.col("_names")

    def surrogate(entity: Column) -> Column:
        draw = F.coalesce(F.try_element_at("_draws", F.concat_ws(":", entity["kind"], entity["identity"])), F.lit(0).cast("long"))
        return _surrogate(entity["kind"], entity["identity"], draw, key)

    # One step for each value that later ones use several times, so that it is computed once.
    surrogates = F.transform(_found(text, names), lambda m: F.struct(
        m["mention"], m["kind"], F.array_join(F.transform(_entities(m["mention"], m["kind"]), surrogate), " ").alias("surrogate")))
    written = F.transform(surrogates, lambda e: _written(e["mention"], e["kind"], e["surrogate"]))
    parts = F.zip_with(F.split(text, _pattern(names), -1), written, lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    changed = F.when(text.rlike(HINT), F.array_join(parts, "")).otherwise(text)
    return marked.select(*[changed.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
