"""From raw documents to training sequences, in five stages.

1. Documents that the quality classifier rejects go.
2. Of each group of near-duplicates, one document stays.
3. Passages of 50 words or more that occur elsewhere go.
4. Secrets are replaced by a mark.
5. What is left is encoded and packed into sequences without padding.

Each stage takes (spark, docs, data_dir), works on all that the stage before has
kept, and returns the columns of the documents; the last one returns the packed
pieces. Run it with run(spark, data_dir), where data_dir holds
documents.parquet and labels.parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab.llm.near_duplicates import one_of_each_group
from leadlab.llm.packing import by_length, packed
from leadlab.llm.quality import classifier, held_out, scored
from leadlab.llm.repeated_passages import without_repeated_passages
from leadlab.llm.secrets import without_secrets
from leadlab.session import written
from leadlab.llm.tokens import tokenizer_definition


def _worked(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What work leaves of docs, with docs' columns; n_chars, if there is one, is counted anew.

    Columns other than doc_id and text travel under names that no operator uses for its own.
    """
    names = {n: n if n in ("doc_id", "text") else f"column_{k}" for k, n in enumerate(docs.columns)}
    done = work(docs.toDF(*names.values()))
    return done.select(*(F.length("text").cast(docs.schema[n].dataType).alias(n) if n == "n_chars" else F.col(own).alias(n) for n, own in names.items()))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more; a third of the labels stay unseen, to measure the classifier on."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    machine = classifier(docs, labels)
    return _worked(docs, lambda rows: scored(rows, machine).where("score >= 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _worked(docs, one_of_each_group)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that lose nothing keep their text as it is; one that loses all its words stays with an empty text."""
    return _worked(docs, lambda rows: without_repeated_passages(rows, length=50, rejoin=False))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _worked(docs, without_secrets)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of power-of-two length, written in a folder for each length first."""
    return by_length(packed(docs.select("doc_id", "text"), tokenizer_definition()))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
