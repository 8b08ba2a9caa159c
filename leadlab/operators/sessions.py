"""Sessions: events of one key that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Whole microseconds since 1970 of a time without a zone, whatever the session's time zone.
_MICROS = "cast(cast(`{0}` - timestamp_ntz'1970-01-01' as interval second) as decimal(24, 6)) * 1000000"


def with_session_start(events: DataFrame, key: str, time: str, gap_seconds: int, out: str = "session_start") -> DataFrame:
    """``events`` with the first time of the session that each is in; events without a key or a time are left out.

    Two events of a key are in one session if they are at most the gap apart, directly or
    through others. Events in the same stretch of time as long as the gap always are, so they
    are reduced to its first and last one before a key's stretches are put in order. A key
    with any number of events thus sorts one row a stretch.
    """
    gap = gap_seconds * 1_000_000
    stretch = F.col("_at") - F.pmod("_at", F.lit(max(gap, 1)))
    events = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    events = events.withColumn("_at", F.expr(_MICROS.format(time)).cast("bigint")).withColumn("_stretch", stretch)
    stretches = events.groupBy(key, "_stretch").agg(F.min("_at").alias("_low"), F.max("_at").alias("_high"), F.min(time).alias("_first"))
    order = Window.partitionBy(key).orderBy("_stretch")
    opens = F.coalesce(F.col("_low") - F.lag("_high").over(order) > gap, F.lit(True))
    starts = stretches.withColumn("_opens", F.when(opens, F.col("_first"))).select(
        key, "_stretch", F.last("_opens", ignorenulls=True).over(order).alias(out))
    return events.join(starts, [key, "_stretch"]).drop("_at", "_stretch")
