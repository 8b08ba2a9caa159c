"""Session helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and the tables a job writes for itself go below it, so that
    they survive the loss of any executor. Only a local-mode session with no
    such setting gets a fresh temporary folder, which is shared by
    construction there; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="leadlab-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


_made: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one job run.

    The path is remembered so that ``release_scratch`` can remove it once
    the caller no longer reads the job's result.
    """
    path = f"{shared_dir(spark)}/leadlab/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, written once to the shared folder and read from there.

    This cuts the lineage, so that lost executors cost no earlier work.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def written_in_buckets(table: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """The table, written once like ``written``, with its rows in so many buckets by ``key``.

    Grouping it by ``key`` later moves none of its rows. Spark keeps buckets only for tables of its
    catalog, so the table has an entry there while this function runs.
    """
    spark, path = table.sparkSession, scratch_path(table.sparkSession, name)
    entry = f"{name}_{uuid.uuid4().hex}"
    table.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(entry, format="parquet")
    rows = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return rows


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process's jobs created; return how many existed.

    Only paths handed out by ``scratch_path`` in this process are touched.
    Call it when the DataFrames read from them are no longer needed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _made:
        p = jvm.org.apache.hadoop.fs.Path(_made.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed += 1
    return removed


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` cached while the block runs, so several actions compute it once.

    A lost executor's blocks are recomputed from the lineage, which gives the
    same rows; the cache is released when the block ends.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
