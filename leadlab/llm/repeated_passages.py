"""Removal of word passages that occur elsewhere, by Rabin-Karp hashes of all windows.

1. Each task hashes every window of its texts and keeps one entry for each
   different hash, so a passage that a third of all texts share costs one entry
   a task. Entries are packed into one row for each bucket of hashes.
2. A bucket sees all entries of its hashes. It answers each task's row with
   the windows that other tasks have too.
3. Answers meet the task's list of texts and become, for each text, the
   intervals of words to remove: overlapping windows merge into maximal ones.

Texts travel once, to meet their intervals. Equal texts share these, since
their windows are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.llm.numbers import long, short
from leadlab.llm.tasks import tidy
from leadlab.llm.words import slices, text_bytes, windows, word_hashes

#: Text whose windows are compared in memory before anything is sent.
TEXT_AT_ONCE = 6 << 20
#: Bytes of text for each bucket of hashes; sets their number.
BUCKET_TEXT = 24 << 20


def _packed(numbers: np.ndarray, kind: str) -> bytes:
    return numbers.astype(kind).tobytes()


@tidy
def _ask(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, slice, hashes, places, texts, starts).

    One row of each slice, without hashes, lists its texts and their first words,
    and the windows that the slice itself has twice.
    """
    for batch in slices(batches, "text", TEXT_AT_ONCE):
        data, at = text_bytes(batch.column("text"))
        keys = [hashlib.md5(data[a:b]).digest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        hashes, first = word_hashes(data, at)
        begin, found = windows(hashes, first, length)
        if not len(found):
            continue
        order = np.argsort(found, kind="stable")
        ranked = found[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        once = new & np.append(new[1:], True)
        name = hashlib.md5(b"".join(keys)).digest()
        twice = np.sort(begin[order[~once]])
        able = np.flatnonzero(np.diff(first) >= length)
        rows = [(int.from_bytes(name[:4], "little") % buckets, name, None, _packed(np.diff(twice, prepend=0), "<u4"), b"".join(keys[i] for i in able), _packed(first[able], "<u8"))]
        single = np.zeros(len(found), bool)
        single[order[once]] = True
        begin, found = np.concatenate([begin[single], np.full((new & ~once).sum(), -1)]), np.concatenate([found[single], ranked[new & ~once]])
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order])) + 1
        for own in np.split(order, edges):
            asked = begin[own] >= 0
            rows.append((int(bucket[own[0]]), name, _packed(found[own], "<u8"), short(np.diff(begin[own[asked]], prepend=0)), None, None))
        yield pa.RecordBatch.from_pylist([dict(zip(ASKED.names, row)) for row in rows], ASKED)


ASKED = pa.schema([("bucket", pa.int64()), ("slice", pa.binary()), ("hashes", pa.binary()), ("places", pa.binary()), ("texts", pa.binary()), ("starts", pa.binary())])


def _answer(table: pa.Table) -> pa.Table:
    """For each slice's row of one bucket, the places of windows that another slice has; other rows as they are."""
    rows = table.select(["slice", "hashes", "places", "texts", "starts"]).to_pylist()
    asked = [row for row in rows if row["hashes"] is not None]
    if asked:
        found = np.concatenate([np.frombuffer(row["hashes"], "<u8") for row in asked])
        ranked = np.sort(found)
        repeated = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        hit = np.zeros(len(found), bool)
        if len(repeated):
            hit = repeated[np.minimum(np.searchsorted(repeated, found), len(repeated) - 1)] == found
        start = 0
        for row in asked:
            places = np.cumsum(long(row["places"]))
            row["places"] = _packed(np.diff(places[hit[start : start + len(places)]], prepend=0), "<u4")
            start += len(row["hashes"]) // 8
    return pa.Table.from_pylist([row for row in rows if row["places"] or row["texts"]], ANSWERED)


ANSWERED = pa.schema([(n, pa.binary()) for n in ("slice", "places", "texts", "starts")])


def _intervals(table: pa.Table, length: int) -> pa.Table:
    """The word intervals to remove from each text of one slice."""
    keys = starts = None
    places = []
    for row in table.to_pylist():
        places.append(np.cumsum(np.frombuffer(row["places"], "<u4"), dtype=np.int64))
        if row["texts"]:
            keys, starts = row["texts"], np.frombuffer(row["starts"], "<u8").astype(np.int64)
    places = np.unique(np.concatenate(places))
    text = np.searchsorted(starts, places, "right") - 1
    new = np.ones(len(places), bool)
    new[1:] = (text[1:] != text[:-1]) | (places[1:] > places[:-1] + length)
    begin = np.flatnonzero(new)
    owner = text[begin]
    spans = np.stack([places[begin], places[np.append(begin[1:], len(places)) - 1 if len(begin) else begin] + length], axis=1) - starts[owner][:, None]
    edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    return pa.table({
        "text_key": pa.array([keys[16 * i : 16 * i + 16] for i in owner[edges].tolist()], pa.binary()),
        "removed": pa.array([_packed(x, "<u8") for x in np.split(spans, edges[1:])] if len(edges) else [], pa.binary()),
    })


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(text_key, removed) for each different text of docs with a window that also starts elsewhere.

    text_key is the text's MD5; removed packs the begin and end word of each
    maximal interval as unsigned 64-bit little-endian numbers. docs needs a
    column text; a null text has no words. Two different windows are taken for
    equal with a chance of 2^-64.
    """
    def answer(table: pa.Table) -> pa.Table:
        return _answer(table)

    def intervals(table: pa.Table) -> pa.Table:
        return _intervals(table, length)

    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = texts.mapInArrow(partial(_ask, length=length, buckets=max(1, -(-size // BUCKET_TEXT))), "bucket bigint, slice binary, hashes binary, places binary, texts binary, starts binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "slice binary, places binary, texts binary, starts binary")
    return answered.groupBy("slice").applyInArrow(intervals, "text_key binary, removed binary").dropDuplicates(["text_key"])


@tidy
def _cut(batches: Iterator[pa.RecordBatch], rejoin: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        kept, counts, gone = [], [], []
        for text, removed in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("removed").to_pylist()):
            words = (text or b"").split()
            counts.append(len(words))
            spans = np.frombuffer(removed or b"", "<u8").reshape(-1, 2).tolist()
            gone.append(sum(b - a for a, b in spans))
            if spans or rejoin:
                for a, b in reversed(spans):
                    del words[a:b]
                text = b" ".join(words)
            kept.append(text)
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "removed")}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64())})


def without_repeated_passages(docs: DataFrame, length: int = 50, rejoin: bool = True) -> DataFrame:
    """docs with every word removed that a repeated window covers, and with n_words and n_removed.

    A word is covered if some window of so many consecutive words around it
    also starts anywhere else, in the same text or another; windows are judged
    on the texts as given, so all copies of a passage go. The words left are
    joined by one space; with rejoin=False, texts that lose nothing stay as they
    are. A null text counts as no words, and so does an empty one. All columns are kept, but
    docs' own n_words and n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "removed", "text_key")
    keyed = docs.withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    joined = keyed.join(repeated_passages(docs, length), "text_key", "left").drop("text_key")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return joined.mapInArrow(partial(_cut, rejoin=rejoin), f"{kinds}{', ' if kinds else ''}text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How many of each document's words windows of 35 words repeat elsewhere, and a digest of the words left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs, 35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
