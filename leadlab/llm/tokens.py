"""Token ids of whole texts from the ids of their words.

A tokenizer that never joins text across white space gives each word the same
ids wherever it stands, so every process encodes a word once and looks it up later.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np

from leadlab.llm.words import located_words

#: Bytes that the words a process remembers take at most. Beyond it the memory starts anew.
MOST_MEMORY = 48 << 20


class Words:
    """encode gives the ids of words, one after the other, and how many each has."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.hashes, self.start, self.count, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        tokens, count = self.encode(words)
        start = np.cumsum(count) - count + len(self.tokens)
        order = np.argsort(both := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes, self.start, self.count = both[order], np.concatenate([self.start, start])[order], np.concatenate([self.count, count])[order]
        self.tokens = np.concatenate([self.tokens, tokens])

    def ids(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts as text_bytes gives them, and where each text's ids end."""
        hashes, where = located_words(data, at)
        different, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if 24 * (len(self.hashes) + len(different)) + self.tokens.nbytes > MOST_MEMORY:
            self.forget()
        new = np.flatnonzero(~np.isin(different, self.hashes, assume_unique=True))
        if len(new):
            begin = where[first[new]]
            end = np.append(where, len(data))[first[new] + 1]
            end = np.minimum(end, at[np.searchsorted(at, begin, "right")])
            whole = data.tobytes()
            self._learn(different[new], [whole[a:b].rstrip() for a, b in zip(begin.tolist(), end.tolist())])
        entry = np.searchsorted(self.hashes, different)[place]
        count = self.count[entry]
        ends = np.cumsum(count)
        steps = np.repeat(self.start[entry] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        return self.tokens[steps], np.append(0, ends)[np.searchsorted(where, at[1:])]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a tokenizer's file in a folder, by default the one that TOKENIZER_DIR names.

    The driver reads it and sends it along with the job, so executors need no file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file as text; word_bpe_49k.json in the folder TOKENIZER_DIR if no path is given."""
    return Path(path).read_text(encoding="utf-8") if path else tokenizer_file("word_bpe_49k.json").decode()
