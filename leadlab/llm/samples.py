"""Bounded random samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or most of them if there are more: those with the smallest hashes of key, the same under any partitioning.

    A first cut by the hash itself leaves about twice as many rows as wanted, however many there
    are. So the last task, which puts them in order, isn't sent most rows by every other task.
    """
    draw, total = F.xxhash64(key), rows.count()
    if total > 4 * most:
        rows = rows.where(draw < int(2**64 * 2 * (most + 50) / total) - 2**63)
    return rows.orderBy(draw, key).limit(most)
