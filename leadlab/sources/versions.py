"""Numbered sub-folders as versions: one counts only once its write has completed.

What a stopped write leaves behind stays where it is. Later writes take a number that no folder has yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders ``<prefix>=<n>`` of ``path`` (empty if none)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            tail = name[len(prefix) + 1:]
            if tail.isdigit():
                out.append(int(tail))
    return sorted(out)


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def complete_versions(spark: SparkSession, path: str, prefix: str = "v") -> list[int]:
    """The numbers of the complete sub-folders ``<prefix>=<n>``, in order."""
    return [n for n in numbered_children(spark, path, prefix) if is_complete(spark, f"{path}/{prefix}={n}")]


def current_version(spark: SparkSession, path: str) -> int | None:
    versions = complete_versions(spark, path)
    return versions[-1] if versions else None


def free_version(spark: SparkSession, *paths: str, prefix: str = "v") -> int:
    """The number after all that sub-folders ``<prefix>=<n>`` of the paths have, complete or not; 1 if there are none."""
    return max((n for path in paths for n in numbered_children(spark, path, prefix)), default=0) + 1


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write a stream's batch below ``sink``, unless an earlier attempt at the same batch has completed."""
    path = f"{sink}/batch_id={batch_id}"
    if not complete_versions(batch.sparkSession, path, "attempt"):
        batch.write.parquet(f"{path}/attempt={free_version(batch.sparkSession, path, prefix='attempt')}")


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows, with ``batch_id``, of all batches that ``write_batch`` has completed below ``sink``."""
    fs, done = _fs(spark, f"{sink}/batch_id=*/attempt=*/_SUCCESS")
    paths = [st.getPath().getParent().toString() for st in fs.globStatus(done) or []]
    schema = f"{schema}, batch_id bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, attempt int").option("basePath", sink).parquet(*paths).drop("attempt")
