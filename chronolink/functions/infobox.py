"""Reading the fields of infoboxes from wiki markup."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from chronolink.functions._util import as_col

INFOBOX_START = r"\{\{[Ii][Nn][Ff][Oo][Bb][Oo][Xx]"
_START = re.compile(INFOBOX_START)
_MARK = re.compile(r"\{\{|\}\}|\[\[|\]\]|\|")


def _parts(text: str, begin: int) -> tuple[list[str], int] | None:
    """The parts of the template whose content starts at ``begin``, and where it ends; None if it never does.

    Templates and links nest.  A link that isn't closed before its template ends is plain text.
    """
    opened = [("{{", [])]
    for found in _MARK.finditer(text, begin):
        mark = found.group()
        if mark == "|":
            opened[-1][1].append(found.end())
        elif mark in ("{{", "[["):
            opened.append((mark, []))
        elif mark == "]]":
            if opened[-1][0] == "[[":
                opened.pop()
        else:
            inside = [opened.pop()]
            while inside[-1][0] == "[[":
                inside.append(opened.pop())
            if not opened:
                starts = sorted(at for _, bars in inside for at in bars)
                ends = [at - 1 for at in starts[1:]] + [found.start()]
                return [text[a:b] for a, b in zip(starts, ends)], found.end()
    return None


def infobox_fields_of(text: str) -> dict[str, str] | None:
    """Field values of all infoboxes of a text, the last one of a repeated field; None if an infobox isn't closed."""
    fields = {}
    start = _START.search(text)
    while start:
        read = _parts(text, start.end())
        if read is None:
            return None
        parts, end = read
        for part in parts:
            field, _, value = (side.strip() for side in part.partition("="))
            if field and value:
                fields[field] = value
        start = _START.search(text, end)
    return fields


@F.pandas_udf(MapType(StringType(), StringType()))
def _fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: infobox_fields_of(t or ""))


def infobox_fields(text) -> Column:
    """Map of infobox fields to values: empty without infoboxes, NULL when one isn't closed."""
    return _fields(F.when(as_col(text).rlike(INFOBOX_START), as_col(text)))
