"""One-permutation MinHash with optimal densification, for many sets at once."""

from __future__ import annotations

import numpy as np

from leadlab.llm.words import mixed


def signatures(owner: np.ndarray, hashes: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """A row of bins for each set: each bin keeps the smallest hash that falls into it.

    owner and hashes list the members, sorted by both. Each member is hashed
    once. An empty bin copies the first non-empty one of a random sequence of
    bins that is the same for all sets; so two bins agree with a probability
    equal to the sets' Jaccard likeness. Rows of empty sets hold zeros.
    """
    place = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    flat = owner * bins + place
    least = np.ones(len(flat), bool)
    least[1:] = flat[1:] != flat[:-1]
    out = np.zeros(sets * bins, np.uint64)
    filled = np.zeros(sets * bins, bool)
    out[flat[least]], filled[flat[least]] = hashes[least], True
    out, filled = out.reshape(sets, bins), filled.reshape(sets, bins)
    full = filled.sum(axis=1)
    alone = full == 1
    out[alone] = out[alone].max(axis=1, keepdims=True)
    row, column = np.nonzero(~filled & (full > 1)[:, None])
    step = 0
    while len(row):
        step += 1
        probes = mixed(np.arange(bins, dtype=np.uint64) + np.uint64(step << 32)) % np.uint64(bins)
        source = probes.astype(np.int64)[column]
        found = filled[row, source]
        out[row[found], column[found]] = out[row[found], source[found]]
        row, column = row[~found], column[~found]
    return out
