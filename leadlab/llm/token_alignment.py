"""How the tokens of two tokenizers correspond: which ones share the same bytes of a text.

For each start of a token, an as-of join within its text finds the other
tokenizer's token that covers it. Both directions together give all overlaps. An
overlap whose tokens end at the same byte closes a group, the smallest stretch of text
that both tokenizers cut out as a whole. Within a group every token of one side
is linked with every token of the other.

A pair of ids is supported by as many texts as hold it linked. Tasks count a slice's pairs
first, so a pair that all texts hold costs one row a slice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from leadlab.llm.bpe import byte_letters
from leadlab.llm.numbers import long, short
from leadlab.llm.tokens import tokenizer_file
from leadlab.llm.tasks import tidy
from leadlab.llm.words import slices
from leadlab.session import written, written_in_buckets

#: Text whose pairs are counted together before they leave a task, and text whose tokens are in memory at once.
SLICE_TEXT, TEXT_AT_ONCE = 16 << 20, 1 << 20

#: How byte-level files of this kind cut a text before they merge bytes.
CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """A byte-level tokenizer file whose ids follow the order of merges; a text is encoded with a space before it."""

    #: White space that would be one part under CUT, but is too long for the library to find it.
    blank = regex.compile(r"(\p{White_Space}{1000,}(?!\P{White_Space}))")

    def __init__(self, definition: str):
        file = json.loads(definition)
        vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        if file["normalizer"] or not file["pre_tokenizer"].get("use_regex") or [vocabulary[a + b] for a, b in pairs] != list(range(256, 256 + len(pairs))):
            raise ValueError("this kind of tokenizer file can't be read")
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.bytes = [bytes(map(byte.__getitem__, name)) for name, i in sorted(vocabulary.items(), key=lambda x: x[1])[: 256 + len(pairs)]]
        self.sizes = np.array(list(map(len, self.bytes)))
        self.library = Encoding("", pat_str=CUT, mergeable_ranks={x: i for i, x in enumerate(self.bytes)}, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        if not (parts := self.blank.split(text))[1:]:
            return self.library.encode_ordinary(text)
        return [i for k, part in enumerate(parts) for i in (self.library._encode_single_piece(part) if k % 2 else self.library.encode_ordinary(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._ids(" " + text), np.int64) for text in texts]


class Pieces:
    """A sentencepiece model that itself puts a space before a text."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.bytes = [bytes([int(name[3:5], 16)]) if self.library.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(self.library.id_to_piece(list(range(size))))]
        self.sizes = np.array(list(map(len, self.bytes)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.library.encode(texts, num_threads=1)]


@lru_cache(1)
def _tokenizers(definition: str, model: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(definition), Pieces(model)


class Tokens:
    """One tokenizer's ids over several texts, and where in all their bytes each token starts and ends."""

    def __init__(self, ids: list[np.ndarray], sizes: np.ndarray):
        self.ids = np.concatenate(ids)
        self.count = np.array(list(map(len, ids)))
        self.text = np.repeat(np.arange(len(ids)), self.count)
        self.end = np.cumsum(sizes[self.ids])
        self.start = np.append(0, self.end)[:-1]
        self.table = pd.DataFrame({"start": self.start, "text": self.text, "token": np.arange(len(self.ids))})

    def covering(self, other: Tokens) -> np.ndarray:
        """The other side's token that covers each token's start."""
        return pd.merge_asof(self.table, other.table, on="start", by="text")["token_y"].to_numpy()

    def group_by(self, last: np.ndarray) -> None:
        """last: the tokens that end a group."""
        self.last = np.zeros(len(self.ids), bool)
        self.last[last] = True
        self.group = np.cumsum(self.last) - self.last


def grouped(one: Tokens, other: Tokens) -> None:
    """Give each token the number of its group; groups are numbered alike on both sides."""
    here = np.concatenate([np.arange(len(one.ids)), other.covering(one)])
    there = np.concatenate([one.covering(other), np.arange(len(other.ids))])
    same = one.end[here] == other.end[there]
    one.group_by(here[same])
    other.group_by(there[same])


@lru_cache(1)
def _signed(size: int) -> list[np.ndarray]:
    """The numbers below size as text, each followed by a comma, a bar or a semicolon."""
    return [np.array([f"{i}{sign}" for i in range(size)], object) for sign in ",|;"]


def written_groups(one: Tokens, other: Tokens) -> list[str]:
    """For each text its groups as a1,a2|b1;a3|b2,b3: both sides' ids in order."""
    inner, between, final = _signed(1 << 16)
    before = np.append(0, np.cumsum(np.bincount(other.group)))
    through = np.cumsum(np.bincount(one.group))
    parts = np.empty(len(one.ids) + len(other.ids), object)
    parts[np.arange(len(one.ids)) + before[one.group]] = np.where(one.last, between[one.ids], inner[one.ids])
    parts[np.arange(len(other.ids)) + through[other.group]] = np.where(other.last, final[other.ids], inner[other.ids])
    ends = np.cumsum(one.count + other.count).tolist()
    return ["".join(parts[a:b].tolist())[:-1] for a, b in zip([0, *ends], ends)]


def links(one: Tokens, other: Tokens, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, times), sorted by both: each text's different linked pairs of ids, as first id * width + second id.

    Ids that a group has several times are counted before they are paired, so a run of one letter makes few pairs.
    """
    text = one.text[one.last]
    (here, times), (there, others) = (np.unique(side.group << 32 | side.ids, return_counts=True) for side in (one, other))
    group = here >> 32
    edges = np.searchsorted(there >> 32, np.arange(len(text) + 1))
    room = np.diff(edges)[group]
    first = np.repeat(np.arange(len(here)), room)
    second = np.arange(len(first)) + np.repeat(edges[group] - np.cumsum(room) + room, room)
    pair = (here[first] & 0xFFFFFFFF) * width + (there[second] & 0xFFFFFFFF)
    order = np.lexsort((pair, text[group[first]]))
    text, pair, count = text[group[first]][order], pair[order], (times[first] * others[second])[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))) if len(pair) else np.zeros(0, np.int64)
    return text[new], pair[new], np.add.reduceat(count, new) if len(new) else count


@tidy
def _align(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    sides = _tokenizers(definition, model)
    width, seen = len(sides[1].bytes), 0
    for batch in slices(batches, "text", TEXT_AT_ONCE):
        texts = [x or "" for x in batch.column("text").to_pylist()]
        ids = [side.encode(texts) for side in sides]
        for k, text in enumerate(texts):
            if not text or any(b"".join(map(side.bytes.__getitem__, own[k].tolist())) != b" " + text.encode() for side, own in zip(sides, ids)):
                ids[0][k] = ids[1][k] = np.zeros(0, np.int64)
        one, other = (Tokens(own, side.sizes) for side, own in zip(sides, ids))
        grouped(one, other)
        text, pair, times = links(one, other, width)
        edges = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        own = list(zip(edges[:-1], edges[1:]))
        made = {
            "n_a": one.count, "n_b": other.count, "n_groups": np.bincount(one.text[one.last], minlength=len(texts)), "n_links": np.bincount(text, times, len(texts)).astype(np.int64),
            "groups": pa.array(written_groups(one, other), pa.string()), "slice": np.full(len(texts), TaskContext.get().partitionId() << 32 | seen // SLICE_TEXT),
            "pairs": pa.array([pair[a:b].astype("<u4").tobytes() for a, b in own], pa.binary()), "times": pa.array([short(times[a:b]) for a, b in own], pa.binary())}
        seen += sum(map(len, texts))
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names if n != "text"} | made)


MADE = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, slice bigint, pairs binary, times binary"


def aligned(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """docs' columns but text, and how the tokens of a space and the text correspond.

    definition and model are the contents of a byte-level tokenizer file (side a) and of a sentencepiece model
    (side b). n_a and n_b count tokens, n_groups groups and n_links linked pairs of tokens; groups lists both sides' ids, as
    written_groups has them. slice, pairs and times hold the links for with_support.

    Special tokens' names in a text are plain text. A null or empty text has no tokens, nor has one
    that either side doesn't give back byte by byte. Every row gives a row; docs' own columns of these names are replaced.
    """
    docs = docs.drop(*(kind.split()[0] for kind in MADE.split(", ")))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(partial(_align, definition=definition, model=model), ", ".join([*kinds, MADE]))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each slice have each pair; a slice that comes in two batches has two counts."""
    for batch in batches:
        of = batch.column("slice").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
        for a, b in zip(edges[:-1], edges[1:]):
            if a < b:
                pair, count = np.unique(np.frombuffer(b"".join(batch.column("pairs").slice(a, b - a).to_pylist()), "<u4"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), of[a])), pa.array(pair.astype(np.int64)), pa.array(count)], ["slice", "pair", "texts"])


def _add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The support of one slice's texts."""
    pair, place = np.unique(answers["pair"].to_numpy(), return_index=True)
    support, best = answers["support"].to_numpy()[place], answers["best"].to_numpy()[place]
    rows = table["pairs"].to_pylist()
    text = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows])
    at = np.searchsorted(pair, np.frombuffer(b"".join(rows), "<u4"))
    times = np.concatenate([np.zeros(0, np.int64), *map(long, table["times"].to_pylist())])
    total, most = np.zeros((2, len(rows)), np.int64)
    np.add.at(total, text, times * support[at])
    np.add.at(most, text, times * best[at])
    return table.drop(["slice", "pairs", "times"]).append_column("n_best", pa.array(most)).append_column("count_sum", pa.array(total))


def with_support(table: DataFrame, width: int) -> DataFrame:
    """A table that aligned has made, once written, with n_best and count_sum instead of slice, pairs and times.

    A pair's support is the number of the table's texts that hold it linked. count_sum adds it up over a text's links;
    n_best counts the links whose first id has no pair with more support. width: how many ids side b has.
    """
    counts = table.select("slice", "pairs").mapInArrow(_pairs, "slice bigint, pair bigint, texts bigint")
    support = written(counts.groupBy("pair").agg(F.sum("texts").alias("support")), "pairs").withColumn("a", F.expr(f"pair div {width}"))
    # One row for each id of side a at most.
    most = support.groupBy("a").agg(F.max("support").alias("most"))
    support = support.join(F.broadcast(most), "a").select("pair", "support", (F.col("support") == F.col("most")).alias("best"))
    answers = counts.select("slice", "pair").join(support, "pair").select("slice", "pair", "support", "best")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name not in ("slice", "pairs", "times")]

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        return _add_up(left, right)

    return table.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add_up, ", ".join([*kinds, "n_best bigint, count_sum bigint"]))


def document_token_alignment(spark, data_dir: str, folder: str | None = None) -> DataFrame:
    """How each document's tokens correspond between a byte-level and a sentencepiece tokenizer, and how well the corpus supports it."""
    definition, model = tokenizer_file("byte_bpe_50k.json", folder).decode(), tokenizer_file("piece_bpe_32k.model", folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    table = aligned(docs, definition, model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    table = table.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "slice", "pairs", "times")
    # with_support groups by slice; the links, most of the table, then stay where they are. A partition makes a few slices.
    table = written_in_buckets(table, "aligned", "slice", 4 * docs.rdd.getNumPartitions())
    return with_support(table, len(Pieces(model).bytes)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
