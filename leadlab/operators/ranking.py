"""Global ranks without sending a large table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlab.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def rank_by(df: DataFrame, col: str, out: str) -> DataFrame:
    """``df`` with ``out`` = SQL ``rank()`` by ascending ``col``: 1 + the number
    of rows with a strictly lower value. Rows whose value is null get null.

    Spark range-partitions and sorts the rows, which keeps equal values in one partition; the sorted
    table is checkpointed to the shared folder so that its partitions stay
    fixed; each row's rank is its partition's offset (rows in earlier
    partitions) plus its rank inside the partition, and only one row per
    partition meets in one place.
    """
    ranked_rows = df.where(F.col(col).isNotNull())
    rest = df.where(F.col(col).isNull()).withColumn(out, F.lit(None).cast("bigint"))
    shared_dir(df.sparkSession)
    ordered = ranked_rows.orderBy(col).checkpoint(eager=True)
    part = ordered.withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS))
    sizes = part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted rows: a bounded table, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.rank().over(Window.partitionBy("_part").orderBy(col))
    ranked = part.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + local).cast("bigint")).drop("_part", "_offset")
    return ranked.unionByName(rest)
