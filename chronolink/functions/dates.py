"""Revision time parsing, independent of the session time zone.

Revision times are text like ``2008-04-25T15:49:58Z`` (UTC).  Dirty values
occur: leading blanks, trailing text, missing ``Z``, fractional seconds,
impossible dates.  The rule: after optional leading spaces or tabs, the next 20
characters must read ``yyyy-MM-ddTHH:mm:ssZ`` and name a real UTC date and time;
anything after them is ignored.  Impossible dates (month 13, day 32, Feb 30)
never roll over; they do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolink.functions._util import as_col

# Leading blanks, then exactly one ISO-8601 UTC instant in whole seconds.
TIMESTAMP_PATTERN = r"^[ \t]*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)"
# 'X' reads the literal Z as the UTC offset, so the result is a true instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def revision_instant(ts) -> Column:
    """The UTC instant named by a revision's timestamp text, NULL if it does not parse."""
    return F.try_to_timestamp(F.regexp_extract(as_col(ts), TIMESTAMP_PATTERN, 1), F.lit(TIMESTAMP_FORMAT))


def utc_date(instant) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(instant)) / _MICROS_PER_DAY).cast("int"))


def utc_year(instant) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(instant))


def revision_calendar(ts) -> tuple[Column, Column, Column]:
    """``(revision_ts, revision_date, revision_year)`` of a timestamp text; all NULL if unparseable."""
    inst = revision_instant(ts)
    date = utc_date(inst)
    return inst, date, F.year(date)


def timestamp_to_millis(ts) -> Column:
    """Epoch milliseconds (UTC) of a timestamp text, or 0 when it does not parse."""
    return F.coalesce(F.unix_millis(revision_instant(ts)), F.lit(0).cast("bigint"))


def millis_to_date(millis) -> Column:
    """UTC calendar date of epoch milliseconds (0 gives 1970-01-01)."""
    return F.date_from_unix_date(F.floor(as_col(millis) / _MILLIS_PER_DAY).cast("int"))
