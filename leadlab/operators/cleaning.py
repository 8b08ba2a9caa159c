"""Cleaning of the delivered lead file: blanks, sentinels, dates, keys, duplicates, gaps."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlab.functions.dates import parse_minute_or_second
from leadlab.functions.text import blank_to_null, strip_ws


def normalize_missing(df: DataFrame, text_cols: Sequence[str], sentinel_col: str | None = None,
                      sentinels: Iterable[int] = ()) -> DataFrame:
    """Blank text to null in ``text_cols``; sentinel codes to null in ``sentinel_col``.

    Other text is unchanged, surrounding spaces included.
    """
    changes = {c: blank_to_null(F.col(c)) for c in text_cols}
    if sentinel_col:
        c = F.col(sentinel_col)
        changes[sentinel_col] = F.when(~c.isin(list(sentinels)), c)
    return df.withColumns(changes)


def deduplicate(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (nulls compare equal).

    Spark aggregates map-side first, so a row repeated many times is reduced
    before the shuffle.
    """
    return df.dropDuplicates()


def parse_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` text columns into timestamp_ntz; anything else is null."""
    return df.withColumns({c: parse_minute_or_second(F.col(c)) for c in cols})


def clean_keys(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Strip surrounding white space from a key; inner spaces and case are kept."""
    return df.withColumn(out or col, strip_ws(F.col(col)))


def find_gaps(df: DataFrame, ts_col: str, min_days: int = 1) -> DataFrame:
    """Runs of calendar days with no row, between the first and last day with one.

    The distinct days of a table are bounded by its calendar span, so the
    ordered window below sees one row per day, however many rows there are.
    """
    days = df.select(F.to_date(F.col(ts_col)).alias("day")).where(F.col("day").isNotNull()).distinct()
    w = Window.orderBy("day")
    runs = days.select(F.lag("day").over(w).alias("prev"), "day")
    gaps = runs.where(F.datediff("day", "prev") > 1).select(
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev") - 1).cast("bigint").alias("days"),
    )
    return gaps.where(F.col("days") >= min_days)
