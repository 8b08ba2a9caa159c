"""Codes that never shift: an append-only dictionary from a value's digest to its number.

Each load gives its new values the next free codes and writes them to a folder of
its own. Codes given once are never changed, so tables coded at different
times can be joined. The dictionary holds no values, only their digests; with a secret,
nobody can test whether a guessed value is in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab.operators.privacy import dense_codes
from leadlab.sources.versions import complete_versions, free_version

SCHEMA = "digest string, code bigint"


def _digest(value: Column, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(secret), value), 256)


def read_codes(spark: SparkSession, book: str) -> DataFrame:
    """(digest, code) of all values that complete loads have coded."""
    loads = complete_versions(spark, book, "load")
    return spark.read.schema(SCHEMA).parquet(*[f"{book}/load={n}" for n in loads]) if loads else spark.createDataFrame([], SCHEMA)


def add_codes(values: DataFrame, col: str, book: str, secret: str = "") -> bool:
    """Give each value of ``col`` that the dictionary in ``book`` lacks the next free code; return whether there was any.

    New values are numbered in code-point order, without gaps, from 0 on in an
    empty dictionary. Null gets no code. A load that stops half-way counts for
    nothing, and the next one uses its range again. One load at a time may run.
    """
    spark = values.sparkSession
    loads = complete_versions(spark, book, "load")
    new = values.select(F.col(col).alias("value")).where("value is not null").distinct()
    if loads:
        new = new.withColumn("digest", _digest(F.col("value"), secret)).join(read_codes(spark, book), "digest", "left_anti")
    # A load's codes all lie above those of the loads before it.
    start = spark.read.schema(SCHEMA).parquet(f"{book}/load={loads[-1]}").agg(F.max("code")).first()[0] + 1 if loads else 0
    with dense_codes(new, "value", "code", start) as codes:
        if codes.isEmpty():
            return False
        codes.select(_digest(F.col("value"), secret).alias("digest"), "code").write.parquet(f"{book}/load={free_version(spark, book, prefix='load')}")
    return True


def with_codes(df: DataFrame, col: str, out: str, book: str, missing: int = -1, secret: str = "") -> DataFrame:
    """``df`` with ``col`` replaced by its code; null and values that no load has seen get ``missing``."""
    codes = read_codes(df.sparkSession, book).select(F.col("digest").alias("_digest"), F.col("code").alias("_code"))
    joined = df.drop(out).withColumn("_digest", _digest(F.col(col), secret)).join(codes, "_digest", "left")
    return joined.withColumn(out, F.coalesce("_code", F.lit(missing).cast("bigint"))).drop("_digest", "_code", col)
