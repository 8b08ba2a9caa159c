"""An index of the text pieces in a table's files, so that a search opens only files that can match.

For every file the index stores which sequences of three characters its texts
contain, letters in lower case. A text can contain a search term only if it
contains all of the term's sequences; so their posting lists, intersected, name
the files worth reading. Files that came after the last indexing are always read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Sequence
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlab.sources.versions import complete_versions, free_version

FILES, POSTINGS = "file string", "piece string, file string"


def _pieces(texts: list[str]) -> list[str]:
    """The different sequences of three characters in the texts, overlapping ones too; none in a shorter text."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype("int64")
    if len(chars) < 3:
        return []
    codes = chars[:-2] | chars[1:-1] << 21 | chars[2:] << 42
    inside = np.ones(len(codes), bool)
    ends = np.cumsum([len(t) for t in texts])
    for start in (ends - 2, ends - 1):  # sequences that run on into the next text
        inside[start[(start >= 0) & (start < len(codes))]] = False
    codes = pd.unique(codes[inside])
    found = np.stack([codes >> shift & 0x1FFFFF for shift in (0, 21, 42)], axis=1).astype("<u4").tobytes().decode("utf-32-le")
    return [found[i:i + 3] for i in range(0, len(found), 3)]


def _postings(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """(piece, file) of batches (text, file), repeated ones only from different runs of ``rows`` texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            texts = defaultdict(list)
            for text, file in zip(*(c.to_pylist() for c in batch.slice(start, rows).columns)):
                texts[file].append(text)
            for file, of_file in texts.items():
                pieces = _pieces(of_file)
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array([file] * len(pieces), pa.string())], ["piece", "file"])


def _read(spark: SparkSession, index: str, part: str, schema: str) -> DataFrame:
    runs = complete_versions(spark, f"{index}/files", "run")
    return spark.read.schema(schema).parquet(*[f"{index}/{part}/run={n}" for n in runs]) if runs else spark.createDataFrame([], schema)


def _listed(spark: SparkSession, path: str) -> set[str]:
    return set(spark.read.schema("_ string").parquet(path).inputFiles())


def update_index(spark: SparkSession, path: str, schema: str | StructType, column: str, index: str) -> int:
    """Index the files of the Parquet table in ``path`` that ``index`` doesn't know yet; return how many there were.

    Posting lists are sorted by piece, so a search reads few of their row groups. Files
    are taken to be immutable: one that is replaced under its old name must be indexed anew elsewhere.
    """
    new = sorted(_listed(spark, path) - {r.file for r in _read(spark, index, "files", FILES).collect()})
    if new:
        run = free_version(spark, f"{index}/postings", f"{index}/files", prefix="run")
        texts = spark.read.schema(schema).parquet(*map(unquote, new)).select(F.lower(column).alias("text"), F.input_file_name().alias("file"))
        postings = texts.where("text is not null").mapInArrow(_postings, POSTINGS).distinct()
        postings.repartitionByRange("piece", "file").sortWithinPartitions("piece").write.parquet(f"{index}/postings/run={run}")
        spark.createDataFrame([(f,) for f in new], FILES).write.parquet(f"{index}/files/run={run}")
    return len(new)


def files_with_any(spark: SparkSession, path: str, index: str, terms: Sequence[str]) -> list[str]:
    """The files of ``path`` that may have a text with one of the terms, case ignored. None that has one is missing."""
    files = _listed(spark, path)
    lowered = spark.createDataFrame([(t,) for t in terms], "term string").select("term", F.lower("term").alias("text")).collect()
    asked = {r.term: _pieces([r.text]) for r in lowered}
    if not asked:
        return []
    if not all(asked.values()):
        return sorted(map(unquote, files))
    wanted = spark.createDataFrame([(term, piece, len(pieces)) for term, pieces in asked.items() for piece in pieces], "term string, piece string, n int")
    postings = _read(spark, index, "postings", POSTINGS).where(F.col("piece").isin(sorted({p for pieces in asked.values() for p in pieces})))
    hits = postings.join(F.broadcast(wanted), "piece").groupBy("file", "term", "n").agg(F.count_distinct("piece").alias("found")).where("found = n")
    known = {r.file for r in _read(spark, index, "files", FILES).collect()}
    return sorted(map(unquote, (files - known) | (files & {r.file for r in hits.select("file").distinct().collect()})))
