"""Sums of money amounts that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: Column) -> Column:
    """Sum of amounts, the same in any row order or partitioning.

    A sum of doubles depends on the order of the additions, so a re-run could
    differ in the last digits. Amounts are therefore added as decimals with 18
    places, more than a double of a cent or more holds. Null amounts are
    skipped; no amount at all gives null.
    """
    return F.sum(c.cast("decimal(38,18)")).cast("double")
