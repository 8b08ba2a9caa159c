"""Training sequences without padding: each document is cut into pieces whose lengths are powers of two.

A document of n tokens gives as many pieces of the greatest length as fit, and
one for each binary digit of the rest. A piece is a sequence of its own, so no
sequence crosses documents, and a batch drawn from pieces of one length needs
no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.llm.bpe import encoding
from leadlab.llm.tokens import tokenizer_definition
from leadlab.session import scratch_path
from leadlab.llm.tasks import tidy
from leadlab.llm.words import binaries, slices, text_bytes


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to tokens: the longest as often as it fits, then each smaller one once at most."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


@tidy
def _cut(batches: Iterator[pa.RecordBatch], definition: str, longest: int, end: int) -> Iterator[pa.RecordBatch]:
    with encoding(definition) as (_, words):
        for batch in slices(batches, "text", 4 << 20):
            ids, ends = words.ids(*text_bytes(batch.column("text")))
            ids = np.insert(ids, ends, end)
            total = np.diff(ends, prepend=0) + 1
            lengths = [piece_lengths(n, longest) for n in total.tolist()]
            row = np.repeat(np.arange(batch.num_rows), [len(x) for x in lengths])
            length = np.array([n for x in lengths for n in x], np.int64)
            stop = np.cumsum(length)
            start = stop - length - (np.cumsum(total) - total)[row]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n).take(pa.array(row)) for n in names), *(pa.array(x) for x in (start, length, total[row])), binaries(ids, 4 * stop)], [*names, *MADE])


MADE = ("start", "length", "doc_tokens", "ids")


def packed(docs: DataFrame, definition: str, longest: int = 4096, end: int = 2) -> DataFrame:
    """A row for each piece: docs' columns but text, start, length, doc_tokens, ids, sequence_id and offset.

    ids are unsigned 32-bit little-endian numbers; each text's end with the id
    end, so an empty or null text is that id alone. longest must be a power of
    two. Each piece is a whole sequence (offset 0). by_length makes the buckets that batches are drawn from.
    sequence_id is unique within a run. docs' own columns of these names are replaced.
    """
    if longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    docs = docs.drop(*MADE, "sequence_id", "offset")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    pieces = docs.mapInArrow(partial(_cut, definition=definition, longest=longest, end=end), ", ".join([*kinds, "start bigint, length bigint, doc_tokens bigint, ids binary"]))
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def by_length(pieces: DataFrame, path: str | None = None) -> DataFrame:
    """Pieces that packed has made, written in a folder for each length (length=4096 and so on), and read from there.

    A batch drawn from one folder needs no padding. Every task writes its own files, so a length that most pieces
    have gathers nowhere. path: the folder to write to, by default a new one below the shared folder.
    """
    path = path or scratch_path(pieces.sparkSession, "pieces")
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)


def packed_documents(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packed(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), tokenizer_definition(tokenizer))
    return by_length(pieces).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
