"""Parsing of date text without time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd HH:mm and yyyy-MM-dd HH:mm:ss.
_MINUTES = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"
_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def ts(text: str) -> Column:
    """A timestamp_ntz literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def parse_minute_or_second(c: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` text, trimmed of spaces, into a timestamp_ntz.

    Blank, null, other layouts and impossible dates give null and never fail,
    whatever the session's ANSI setting. No time zone is involved.
    """
    t = F.trim(c)
    full = (
        F.when(t.rlike(_SECONDS), t)
        .when(t.rlike(_MINUTES), F.concat(t, F.lit(":00")))
    )
    return full.try_cast("timestamp_ntz")
