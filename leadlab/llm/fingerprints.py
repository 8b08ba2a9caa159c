"""Short fingerprints of texts that tell how alike two texts are, without the texts.

A text's word shingles are hashed once and fall into bins; each bin keeps the
smallest hash, empty bins borrow from others (optimal densification), and only
the lowest bits of each bin are stored. As these agree by chance too, the
likeness is corrected for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlab.llm.minhash import signatures
from leadlab.llm.words import shingles, slices, text_bytes, word_hashes

BINS = 512
BITS = 4
WORDS = 5


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 4 << 20, 2000):
        owner, found = shingles(*word_hashes(*text_bytes(part.column(0)), fold_case=True), WORDS)
        low = (signatures(owner, found, part.num_rows, BINS) & np.uint64(2**BITS - 1)).astype(np.uint8)
        low[np.bincount(owner, minlength=part.num_rows) == 0] = 0
        out += [row.tobytes().hex() for row in low[:, 0::2] << BITS | low[:, 1::2]]
    return pa.array(out, pa.string())


def fingerprint(text: str | Column) -> Column:
    """The text's fingerprint: 512 hexadecimal digits, one for each bin.

    It rests on the distinct sequences of five words, A-Z read as a-z; a shorter
    text is one sequence. A text without words, or null, has zeros only. Texts
    of any length are read whole.
    """
    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts)

    return of(text)


def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    if not len(one):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer("".join(x.to_pylist()).encode(), np.uint8).reshape(len(x), BINS) for x in (one, other))
    chance = 2.0**-BITS
    like = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    empty_a, empty_b = ((x == ord("0")).all(axis=1) for x in (a, b))
    return pa.array(np.where(empty_a | empty_b, (empty_a & empty_b).astype(float), like))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two fingerprints; the standard error is about 0.03 at most.

    Two texts without words are alike, one without words is like no other. A
    null fingerprint counts as that of a text without words.
    """
    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return _likeness(a, b)

    absent = F.lit("0" * BINS)
    return of(*(F.coalesce(F.col(x) if isinstance(x, str) else x, absent) for x in (one, other)))
