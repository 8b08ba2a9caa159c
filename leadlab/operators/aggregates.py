"""Per-key aggregates. Null keys are left out, as a group-by over leads expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen(df: DataFrame, key: str, ts: str, out: str = "first_seen") -> DataFrame:
    """Earliest time per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ts).alias(out))


def count_by(df: DataFrame, key: str, col: str, out: str = "lead_count") -> DataFrame:
    """Non-null values of ``col`` per non-null key (rows, not distinct values)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(col).alias(out))
