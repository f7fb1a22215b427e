"""Parsing of the text timestamps of the raw tables.

Times are stored as text ``yyyy-MM-dd HH:mm:ss`` without a zone. Anything else (NULL, ``''``,
``0000-00-00 00:00:00``, ``dd/MM/yyyy HH:mm``, an impossible date such as February 30) is
treated as missing rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of a stored time.
VALID_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time(col: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time as ``timestamp_ntz``, else NULL.

    The layout is checked with a regular expression and the calendar by a non-failing cast, so
    the result does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(VALID_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def is_valid_time(col: str | Column) -> Column:
    """True where ``col`` is a valid stored time (never NULL)."""
    return F.coalesce(parse_time(col).isNotNull(), F.lit(False))


def zoneless_seconds(ts: Column) -> Column:
    """Seconds since 1970 of a ``timestamp_ntz`` by the calendar alone, so that differences don't
    depend on the session time zone or its clock changes."""
    days = F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
