"""Keyed folder tables that a merge rewrites only in part.

Rows are dealt out to a fixed number of buckets by their key's hash. Each merge
writes the buckets that change into a folder of its own, and last a manifest that
says in which folder each bucket's rows are now. Readers follow the newest complete
manifest, so they see all of a merge or nothing, and what a merge that stops half-way
has written is never read. One merge at a time may run on a table.

Folders that no manifest needs any more stay; remove them by the storage's own rules
once no reader uses an old manifest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlab.session import written
from leadlab.sources.versions import current_version, free_version, numbered_children


@dataclass(frozen=True)
class Manifest:
    """A table's version: how many buckets it has, its schema, and the version that last wrote each bucket with rows."""

    version: int
    buckets: int
    schema: StructType
    places: dict[int, int]


def manifest(spark: SparkSession, target: str) -> Manifest | None:
    """The newest complete manifest of the table in ``target``, or None if there is no table yet."""
    version = current_version(spark, f"{target}/manifest")
    if version is None:
        return None
    row = spark.read.schema("buckets int, schema string, places map<int,int>").parquet(f"{target}/manifest/v={version}").first()
    return Manifest(version, row.buckets, StructType.fromJson(json.loads(row.schema)), row.places)


def read_buckets(spark: SparkSession, target: str, only: Sequence[int] | None = None) -> DataFrame | None:
    """The table's rows, or those of some buckets; None if there is no table yet."""
    now = manifest(spark, target)
    if now is None:
        return None
    paths = [f"{target}/data/v={v}/_bucket={b}" for b, v in now.places.items() if only is None or b in only]
    return spark.read.schema(now.schema).parquet(*paths) if paths else spark.createDataFrame([], now.schema)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row with the largest ``order`` tuple.

    ``max_by`` aggregates map-side, so a key with millions of rows is
    reduced before the shuffle instead of sorted in one task.
    """
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_best")).select("_best.*")


def _written_with_buckets(rows: DataFrame, name: str) -> tuple[DataFrame, list[int]]:
    """The rows, written once, and the buckets that they are in, noted while they are written."""
    seen = Observation()
    table = written(rows.observe(seen, F.collect_set("_bucket").alias("buckets")), name)
    return table, seen.get["buckets"]


def merge_buckets(spark: SparkSession, target: str, batch: DataFrame, key: str, order: Sequence[str], buckets: int = 64) -> Manifest:
    """Merge ``batch`` into the table in ``target``; return the manifest that holds afterwards.

    Each non-null key keeps its row with the largest ``order`` tuple (nulls lowest) of the
    table and the batch; of equal ones the table's. Only buckets where a row of the batch wins are
    rewritten, and a batch that changes nothing makes no new version. To find out, only the
    key and ``order`` columns are read, of the buckets that the batch touches.

    ``buckets`` counts for a new table only; choose it so that a bucket stays below a gigabyte. The
    batch must have the table's columns; their order doesn't matter.
    """
    now = manifest(spark, target)
    if now is None:
        now = Manifest(0, buckets, batch.schema, {})
    elif set(batch.columns) != set(now.schema.names):
        raise ValueError(f"the batch must have the columns {now.schema.names}")
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(now.buckets)).cast("int").alias("_bucket")
    rows = latest_per_key(batch.select(*now.schema.names), key, order).select("*", bucket)
    if now.version:
        rows, touched = _written_with_buckets(rows, "batch")
        if now.places and touched:
            old = read_buckets(spark, target, touched).select(F.col(key).alias("_key"), F.struct(*order).alias("_order"))
            news = rows.join(old, rows[key] == old["_key"], "left").where(F.col("_order").isNull() | (F.struct(*order) > F.col("_order"))).drop("_key", "_order")
            rows, touched = _written_with_buckets(news, "news")
        if not touched:
            return now
        if set(touched) & set(now.places):
            rest = read_buckets(spark, target, touched).join(rows.select(key), key, "left_anti").select(*now.schema.names, bucket)
            rows = rows.unionByName(rest)
    version = free_version(spark, f"{target}/data", f"{target}/manifest")
    # Keys are unique here, so the buckets are even; one task writes each.
    rows.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{target}/data/v={version}")
    touched = numbered_children(spark, f"{target}/data/v={version}", "_bucket")
    places = now.places | dict.fromkeys(touched, version)
    spark.createDataFrame([(now.buckets, now.schema.json(), places)], "buckets int, schema string, places map<int,int>").coalesce(1).write.parquet(f"{target}/manifest/v={version}")
    return Manifest(version, now.buckets, now.schema, places)
