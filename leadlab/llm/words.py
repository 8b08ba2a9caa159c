"""Words and word sequences of many texts at once, as 64-bit hashes in numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, so multi-byte characters stay whole. Hashes
depend on the bytes only: they are equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose per-byte arrays are in memory at once.
BYTES_AT_ONCE = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True



def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    """A factor of its own for each place in a word. Powers of one number won't do: some long words would then share a hash."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def _codes(fold_case: bool) -> np.ndarray:
    byte = np.arange(256)
    if fold_case:
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return np.where(SPACES, np.uint64(0), mixed(byte.astype(np.uint64) + np.uint64(1)))


CODES = {fold: _codes(fold) for fold in (False, True)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array, and where each text starts (one more entry than texts); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    at = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose values follow each other in data, up to these bytes; the inverse of text_bytes."""
    edges = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int, most_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices whose texts take about most_bytes at most (a longer text comes alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(int(np.searchsorted(ends, before + most_bytes, "right")), start + most_rows))
            yield batch.slice(start, stop - start)
            start = stop


def _cut(data: np.ndarray, at: np.ndarray, start: int) -> int:
    """End of the next block: after white space or at a text's end, so that no word is cut."""
    stop, size = start + BYTES_AT_ONCE, BYTES_AT_ONCE
    while stop < len(data):
        text_end = int(at[np.searchsorted(at, stop, "right") - 1])
        space = np.flatnonzero(SPACES[data[stop - size : stop]])
        best = max(text_end, stop - size + int(space[-1]) + 1 if len(space) else 0)
        if best > start:
            return best
        stop += size
    return len(data)


def word_hashes(data: np.ndarray, at: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the index of each text's first word (one more entry than texts)."""
    hashes, where = located_words(data, at, fold_case)
    return hashes, np.searchsorted(where, at)


def located_words(data: np.ndarray, at: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the word's first byte.

    fold_case: read A-Z as a-z.
    """
    codes, hashes, where, start = CODES[fold_case], [], [], 0
    while start < len(data):
        stop = _cut(data, at, start)
        block = data[start:stop]
        space = SPACES[block]
        first = ~space
        first[1:] &= space[:-1]
        edges = at[np.searchsorted(at, start) : np.searchsorted(at, stop)] - start
        first[edges] = ~space[edges]
        begin = np.flatnonzero(first)
        if len(begin):
            lengths = np.diff(begin, append=len(block))
            place = np.arange(begin[0], len(block)) - np.repeat(begin, lengths)
            factors = _factors(int(lengths.max()))
            hashes.append(mixed(np.add.reduceat(codes[block[begin[0] :]] * factors[place], begin - begin[0])))
            where.append(begin + start)
        start = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(where)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of the words i to i + length - 1 for every i; texts' borders are not looked at."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, part, span = np.zeros(n, np.uint64), 0, hashes, 1
    factor = np.full(1, 0xD6E8FEB86659FD93, np.uint64)
    while done < length:
        if length & span:
            out = out * factor + part[done : done + n]
            done += span
        if done < length:
            part = part[:-span] * factor + part[span:]
            span, factor = 2 * span, factor * factor
    return mixed(out)


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each window of so many words that lies within one text."""
    rolled = rolling(hashes, length)
    room = np.maximum(np.diff(first) - length + 1, 0)
    ends = np.cumsum(room)
    begin = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - room), room)
    return begin, rolled[begin]


def shingles(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word sequences of each text: text index and hash, sorted by both.

    A text with fewer words than length has its whole sequence as the one
    shingle; a text without words has none.
    """
    count = np.diff(first)
    room = np.where(count < length, np.minimum(count, 1), count - length + 1)
    ends = np.cumsum(room)
    text = np.repeat(np.arange(len(count)), room)
    found = np.zeros(len(text), np.uint64)
    inside = (count >= length)[text]
    found[inside] = windows(hashes, first, length)[1]
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        found[ends[short] - 1] = rolling(hashes, n)[first[short]] + np.uint64(n)
    for start, end in zip((ends - room).tolist(), ends.tolist()):
        found[start:end].sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]
