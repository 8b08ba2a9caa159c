"""Projections, filters, joins and set operations on lead tables."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlab.functions.dates import ts
from leadlab.functions.text import contains_any_literal, is_in


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def drop_fields(df: DataFrame, deny: Iterable[str]) -> DataFrame:
    """Drop the listed columns by exact, case-sensitive name, keeping order.

    ``DataFrame.drop`` matches names case-insensitively by default, so a deny
    entry ``userId`` would also remove ``userid``; this filters the column
    list instead. Absent names are ignored.
    """
    deny = set(deny)
    return df.select(*[_quoted(c) for c in df.columns if c not in deny])


def select_fields(df: DataFrame, cols: Sequence[str] | None = None, not_in: DataFrame | None = None,
                  key: str | None = None) -> DataFrame:
    """Keep the named columns, or those ``not_in`` lacks plus ``key``."""
    if not_in is not None:
        other = set(not_in.columns)
        cols = [c for c in df.columns if c not in other]
        if key is not None and key not in cols:
            cols.append(key)
    return df.select(*[_quoted(c) for c in cols])


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` exactly; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_since(df: DataFrame, col: str, start: str) -> DataFrame:
    """Rows at or after a time; null never matches."""
    return df.where(F.col(col) >= ts(start))


def filter_between(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Rows in a closed time range; null never matches."""
    return df.where(F.col(col).between(ts(lo), ts(hi)))


def filter_contains_any(df: DataFrame, col: str, needles: Sequence[str], ignore_case: bool = True) -> DataFrame:
    """Rows whose text contains any needle as a literal substring."""
    return df.where(contains_any_literal(F.col(col), needles, ignore_case))


def split_at(col: str, cutoff: str, before: str = "early", after: str = "late") -> Column:
    """Label before/after a cutoff time; a null time gets no label."""
    t = ts(cutoff)
    return F.when(F.col(col) < t, F.lit(before)).when(F.col(col) >= t, F.lit(after))


def drop_keys(df: DataFrame, key: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose key is one of ``values``; null keys are removed too."""
    return df.where(F.col(key).isNotNull() & ~F.col(key).isin(list(values)))


def filter_not_in(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose value is not in ``values``, keeping null values."""
    return df.where(~is_in(F.col(col), values))


def blackout(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Remove a closed time range; rows with a null time are removed too."""
    c = F.col(col)
    return df.where((c < ts(lo)) | (c > ts(hi)))


def semi_join(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``parent`` (an ``IN`` subquery).

    Each row is kept at most once however often the key repeats in the
    parent. Spark broadcasts the keys if their measured size allows it;
    otherwise the join sort-merges and adaptive execution splits a hot key.
    """
    keys = parent.select(key).where(F.col(key).isNotNull())
    joined = df.join(keys, key, "left_semi")
    return joined.select(*[_quoted(c) for c in df.columns])


def left_join(df: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Ordinary left equi-join; clashing non-key names are an error."""
    clash = (set(df.columns) & set(right.columns)) - {key}
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    return df.join(right, key, "left")


def align_on_key(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Combine per-key tables into one, with the key as a column (full outer)."""
    return reduce(lambda a, b: a.join(b, key, "full"), frames)


def update_from(df: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with the patch's non-null values; never insert.

    Patch keys must be unique. Columns of the patch other than the key that
    ``df`` lacks are ignored; a null in the patch keeps the old value.
    """
    cols = [c for c in patch.columns if c != key and c in df.columns]
    p = patch.select(F.col(key), *[F.col(c).alias(f"_patch_{c}") for c in cols])
    joined = df.join(p, key, "left")
    return joined.select(*[
        F.coalesce(F.col(f"_patch_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
