"""Hiding of single values, so that several persons share every combination of fields that is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlab.session import written

HIDDEN = "*"


def _to_show(rows: DataFrame, place: int, k: int) -> DataFrame:
    """(shown, value): values of the field at ``place`` that can be shown in their combination.

    Each has k persons in the combination. If the persons of all other values are too few to stay
    behind by themselves, the least frequent of these values stays with them.
    """
    hidden = rows.where(F.col("shown")[place].eqNullSafe(F.lit(HIDDEN))).select("person", "shown", F.col("own")[place].alias("value"))
    enough = hidden.groupBy("shown", "value").agg(F.count_distinct("person").alias("persons")).where(F.col("persons") >= k)
    enough = written(enough.where(~F.col("value").eqNullSafe(F.lit(HIDDEN))), "frequent")
    if enough.isEmpty():
        return enough.select("shown", "value")
    e = enough.select(F.col("shown").alias("s"), F.col("value").alias("v"))
    others = hidden.join(e, (F.col("shown") == F.col("s")) & F.col("value").eqNullSafe(F.col("v")), "left_anti").groupBy("shown").agg(F.count_distinct("person").alias("others"))
    least = enough.groupBy("shown").agg(F.min(F.struct("persons", "value")).alias("least"))
    stays = (F.coalesce("others", F.lit(k)) < k) & F.struct("persons", "value").eqNullSafe(F.col("least"))
    return written(enough.join(least, "shown").join(others, "shown", "left").where(~stays).select("shown", "value"), "to_show")


def with_shared_combinations(rows: DataFrame, fields: list[str], person: str, k: int) -> DataFrame:
    """``rows`` with values of ``fields`` hidden as '*' where needed: k persons share each combination that is left.

    All starts hidden, as one combination. Field by field, values that enough persons of a combination
    have are shown, until none can be any more; so earlier fields keep more of their values. Null is
    a value like any other. Rows without a person stay, but don't count. With fewer than k persons in
    all, no row is left. Each round counts persons per combination and value, and never gathers a combination's rows.
    """
    rest = [c for c in rows.columns if c not in fields and c != person]
    now = written(rows.select(F.struct(*rest).alias("rest"), F.col(person).alias("person"), F.array(*fields).alias("own"),
                              F.array_repeat(F.lit(HIDDEN), len(fields)).alias("shown")), "all_hidden")
    if now.agg(F.count_distinct("person")).first()[0] < k:
        now = now.limit(0)
    place, unchanged = 0, 0
    while unchanged < len(fields):
        found = _to_show(now, place, k)
        if found.isEmpty():
            unchanged += 1
        else:
            unchanged = 0
            found = found.select(F.col("shown").alias("s"), F.col("value").alias("v"), F.lit(True).alias("show"))
            open_now = (F.col("shown") == F.col("s")) & F.col("own")[place].eqNullSafe(F.col("v"))
            shown = F.transform("shown", lambda x, i: F.when(F.col("show") & (i == place), F.col("own")[place]).otherwise(x))
            now = written(now.join(found, open_now, "left").select("rest", "person", "own", shown.alias("shown")), "shown")
        place = (place + 1) % len(fields)
    return now.select("rest.*", *(F.col("shown")[i].alias(f) for i, f in enumerate(fields)))


def hidden_shares(rows: DataFrame, fields: list[str]) -> DataFrame:
    """(field, hidden_share): which part of each field's values is hidden; null in an empty table."""
    def share(field: str) -> Column:
        return F.avg(F.coalesce(F.col(field) == HIDDEN, F.lit(False)).cast("int")).alias(field)

    return rows.agg(*(share(f) for f in fields)).unpivot([], list(fields), "field", "hidden_share")
