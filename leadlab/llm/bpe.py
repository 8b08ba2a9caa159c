"""Byte-pair encoding and decoding with a public tokenizer's file.

Each word's symbols stand in a row. A segment tree over them holds, for
every neighbouring pair, the pair's merge rank and place; its root is the
leftmost pair of the lowest rank. Merging that pair changes three leaves
and the nodes above them. Words of similar length are worked on together, one
merge each at a time, so the steps are numpy operations over all their trees.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlab.llm.tokens import Words, tokenizer_definition
from leadlab.llm.tasks import tidy
from leadlab.llm.words import binaries, slices, text_bytes

NONE = np.int64(1) << np.int64(62)
PLACE = np.int64(32)
#: Bytes that an encoder's memory of parts and their ids takes at most, and what an entry takes besides its text. Beyond it the memory starts anew.
MOST_MEMORY, ENTRY = 48 << 20, 200


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 for itself, the others from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Encoder:
    """A tokenizer file of the kind described in the README: byte letters, word-end marks, special tokens taken as they are."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model, vocabulary = file["model"], file["model"]["vocab"]
        steps = [x["type"] for x in file["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or file["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("this kind of tokenizer file can't be read")
        end, letters = model["end_of_word_suffix"], byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], np.int64)
        self.last = np.array([vocabulary[x + end] for x in letters], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.parts = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}") + "| ")
        self.forget()
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pair's merge rank; NONE if it never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        rank = self._rank(left, right)
        return np.where(rank < NONE, rank << PLACE | place, NONE)

    def _merge(self, parts: list[bytes], size: int) -> list[bytes]:
        """The ids of parts of at most size bytes."""
        n, lengths = len(parts), np.array([len(p) for p in parts])
        data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in parts), np.uint8).reshape(n, size)
        places, levels = np.arange(size), size.bit_length() - 1
        ids = np.full((n, size + 2), -1)
        ids[:, 1:-1] = np.where(places < lengths[:, None] - 1, self.inner[data], np.where(places == lengths[:, None] - 1, self.last[data], -1))
        after, before = np.tile(np.arange(1, size + 3), (n, 1)), np.tile(np.arange(-1, size + 1), (n, 1))
        tree = np.full((n, 2 * size), NONE)
        tree[:, size:] = self._leaf(ids[:, 1:-1], ids[:, 2:], places + 1)
        for level in range(levels - 1, -1, -1):
            tree[:, 1 << level : 2 << level] = tree[:, 2 << level : 4 << level].reshape(n, -1, 2).min(axis=2)
        flat = tree.reshape(-1)
        word = np.flatnonzero(tree[:, 1] < NONE)
        while len(word):
            top = tree[word, 1]
            left = top & ((1 << 32) - 1)
            right = after[word, left]
            beyond, previous = after[word, right], before[word, left]
            new = self.merged[top >> PLACE]
            ids[word, left], ids[word, right] = new, -1
            after[word, left], before[word, beyond] = beyond, left
            changed = self._leaf(new, ids[word, beyond], left)
            earlier = np.where(previous > 0, self._leaf(ids[word, previous], new, previous), changed)
            node = np.concatenate([left, right, np.where(previous > 0, previous, left)]) - 1 + size
            base = np.tile(word * (2 * size), 3)
            flat[base + node] = np.concatenate([changed, np.full(len(word), NONE), earlier])
            for _ in range(levels):
                node >>= 1
                child = base + 2 * node
                flat[base + node] = np.minimum(flat[child], flat[child + 1])
            word = word[flat[word * (2 * size) + 1] < NONE]
        kept = ids >= 0
        whole, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [whole[a:b] for a, b in zip([0, *ends], ends)]

    def _parts(self, text: str) -> list[str]:
        """Special tokens, lower-case runs of letters, single digits, runs of signs, and the spaces between words."""
        pieces = self.special_parts.split(text) if any(s in text for s in self.special) else [text]
        return [part for k, piece in enumerate(pieces) for part in (
            [piece] if k % 2 else self.parts.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()))]

    def forget(self) -> None:
        self.memory = 0
        self.known = {s: i.to_bytes(4, "little") for s, i in self.special.items()} | {" ": b""}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        parts = self._parts(b" ".join(words).decode())
        new = set(parts).difference(self.known)
        more = sum(map(len, new)) * 5 + ENTRY * len(new)
        if self.memory + more > MOST_MEMORY:
            self.forget()
            new = set(parts).difference(self.known)
        self.memory += more
        sizes: dict[int, list[str]] = {}
        for part in new:
            sizes.setdefault(1 << (len(part.encode()) - 1).bit_length(), []).append(part)
        for size, same in sizes.items():
            step = max(1, (1 << 18) // size)
            for k in range(0, len(same), step):
                own = same[k : k + step]
                self.known.update(zip(own, self._merge([p.encode() for p in own], size)))
        ids = list(map(self.known.__getitem__, parts))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), "<u4"), np.bincount(np.cumsum(lengths == 0), lengths, len(words)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, with a space between; the file names no other way to join them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@cache
def _encoder(definition: str) -> tuple[Encoder, Words]:
    one = Encoder(definition)
    return one, Words(one.encode)


@contextmanager
def encoding(definition: str) -> Iterator[tuple[Encoder, Words]]:
    """An encoder for one task. What it has learned goes when the task ends, as Spark keeps the process for other work."""
    one, words = _encoder(definition)
    try:
        yield one, words
    finally:
        one.forget()
        words.forget()


@tidy
def _encode(batches: Iterator[pa.RecordBatch], definition: str, back: str | None) -> Iterator[pa.RecordBatch]:
    with encoding(definition) as (one, words):
        for batch in slices(batches, "text", 4 << 20):
            kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            ids, ends = words.ids(*text_bytes(batch.column("text")))
            kept["ids"] = binaries(ids, 4 * ends)
            if back:
                kept[back] = pa.array(map(one.decode, np.split(ids, ends[:-1])), pa.string())
            yield pa.RecordBatch.from_pydict(kept)


def encoded(docs: DataFrame, definition: str, back: str | None = None) -> DataFrame:
    """docs with ids (unsigned 32-bit little-endian numbers) instead of text; a null or empty text has none.

    definition: the tokenizer file's contents. back: the name of a column for the text decoded from the
    ids again, if it is wanted. docs' own columns ids and back, if any, are replaced.
    """
    docs = docs.drop("ids", *([back] if back else []))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(partial(_encode, definition=definition, back=back), ", ".join([*kinds, "ids binary", *([f"`{back}` string"] if back else [])]))


def decoded(ids: str | Column, definition: str) -> Column:
    """The text of a column of ids; null stays null."""
    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        one = _encoder(definition)[0]
        return pa.array([None if x is None else one.decode(np.frombuffer(x, "<u4")) for x in column.to_pylist()], pa.string())

    return of(ids)


def document_tokens(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ids = encoded(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), tokenizer_definition(tokenizer), "decoded")
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
