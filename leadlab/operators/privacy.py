"""Pseudonymization: replace an identifying text with a dense integer code."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlab.session import persisted

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


@contextmanager
def dense_codes(values: DataFrame, col: str, out: str, start: int = 0):
    """Yield a table numbering the distinct non-null values of ``col`` densely,
    in code-point order: ``col`` and ``out`` (0-based, plus ``start``).

    Spark range-partitions and sorts the values, the sorted partitions are
    cached so that they stay fixed, and each value's code is its partition's
    offset plus its position inside the partition, so only one row per
    partition ever meets in one place. Values are cached, never written out,
    and the cache ends with the block. Spark compares strings by their UTF-8
    bytes, which is code-point order.
    """
    distinct = values.select(F.col(col).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    with persisted(distinct.orderBy("_value")) as ordered:
        mid = F.monotonically_increasing_id()
        numbered = ordered.select(
            "_value",
            F.shiftright(mid, _POSITION_BITS).alias("_part"),
            mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        )
        sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        # One row per partition of the sorted values: a bounded table, safe to broadcast.
        offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
        yield numbered.join(F.broadcast(offsets), "_part").select(
            F.col("_value").alias(col),
            (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint").alias(out),
        )


@contextmanager
def pseudonymized(df: DataFrame, col: str, out: str, start: int = 0, missing: int = -1, keep: bool = False,
                  values: DataFrame | None = None):
    """Yield ``df`` with ``col`` replaced by ``out``: the value's 0-based rank
    among the sorted distinct values (plus ``start``); null gets ``missing``.

    Values are exact text: case, spaces and '' are distinct values. The
    column is dropped unless ``keep`` is set. ``values``, a narrower table with
    the same values of ``col``, saves computing all of ``df`` to rank them. Run the actions that need the
    result inside the block. Adaptive execution splits a value that many
    rows share when the codes are joined back.
    """
    with dense_codes(df if values is None else values, col, "_code", start) as codes:
        codes = codes.withColumnRenamed(col, "_code_value")
        joined = df.join(codes, df[col] == codes["_code_value"], "left")
        coded = joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(missing).cast("bigint")))
        coded = coded.drop("_code", "_code_value")
        yield coded if keep else coded.drop(col)
