"""Quality rules for texts, kept as a ledger of failure bits.

Every rule is evaluated once for each text. The ledger holds the text's
measurements and one number whose bits are the rules it fails, so a policy is
a mask over these bits: changing it, or asking what each of its rules does,
reads the ledger and no text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlab.llm.words import SPACES, mixed, slices, text_bytes, windows, word_hashes

BYTE = np.arange(256)
CLASSES = {
    "word_chars": ~SPACES & (BYTE & 0xC0 != 0x80),
    "n_symbols": np.isin(BYTE, list(b"#*$%&|<>")),
    "n_capitals": (BYTE >= 65) & (BYTE <= 90),
    "n_small": (BYTE >= 97) & (BYTE <= 122),
    "n_shouts": BYTE == 33,
}
MEASURES = ("n_words", *CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

#: A rule's name and when a text fails it. A rule's place is its bit in every ledger, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capitals > 50 * (n_capitals + n_small)",
    "shouts": "100 * n_shouts > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of what is asked of a text: the names of the rules that it must not fail."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STRICT = Policy("strict", tuple(RULES))


def _repeated(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words of each text lie in a sequence of three that the text has more than once."""
    begin, found = windows(hashes, first, 3)
    text = np.searchsorted(first, begin, "right") - 1
    found = found ^ mixed(text.astype(np.uint64))
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    again = begin[order[np.append(same, False) | np.append(False, same)]] if len(order) else begin
    covered = np.zeros(len(hashes), np.int64)
    for k in range(3):
        covered[again + k] = 1
    return np.diff(np.append(0, np.cumsum(covered))[first])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = np.stack(list(CLASSES.values()), axis=1).astype(np.int64)
    for batch in slices(batches, "text", 4 << 20):
        data, at = text_bytes(batch.column("text"))
        hashes, first = word_hashes(data, at)
        sizes, lines, again = np.zeros((batch.num_rows, len(CLASSES)), np.int64), [], []
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            own = data[a:b]
            sizes[i] = np.bincount(own, minlength=256) @ classes
            worded = [line for line in own.tobytes().split(b"\n") if line and not line.isspace()]
            lines.append(len(worded))
            again.append(len(worded) - len(set(worded)))
        found = dict(zip(MEASURES, (np.diff(first), *sizes.T, np.array(lines), np.array(again), _repeated(hashes, first))))
        kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
        yield pa.RecordBatch.from_pydict(kept | {n: pa.array(x, pa.int64()) for n, x in found.items()})


def ledger(docs: DataFrame) -> DataFrame:
    """docs' columns but text, the measurements of each whole text, and failures: the bits of all rules that it fails.

    A null, empty or blank text has no words and fails few_words alone. Every row of docs gets one
    row, equal ones too. docs' own columns of these names are replaced.
    """
    docs = docs.drop(*MEASURES, "failures")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    measured = docs.mapInArrow(_measured, ", ".join([*kinds, *(f"{n} bigint" for n in MEASURES)]))
    bits = " | ".join(f"if({fails}, {1 << k}L, 0L)" for k, fails in enumerate(RULES.values()))
    return measured.withColumn("failures", F.expr(bits))


def passes(policy: Policy) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(table: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """(version, rule, failed, only): how many texts of a ledger fail each rule of each policy, and how many fail no other.

    The latter are those that the policy would keep without the rule. The ledger is
    reduced to one row for each different combination of bits first. A rule that
    no text fails has zeros, also where the ledger is empty.
    """
    asked = [(p.version, rule, 1 << list(RULES).index(rule), p.mask) for p in policies for rule in p.rules]
    asked = table.sparkSession.createDataFrame(asked, "version string, rule string, bit bigint, mask bigint")
    combined = table.groupBy("failures").agg(F.count("*").alias("texts"))
    return asked.join(F.broadcast(combined), F.expr("failures & bit != 0"), "left").groupBy("version", "rule").agg(
        F.coalesce(F.sum("texts"), F.lit(0)).alias("failed"), F.expr("coalesce(sum(texts) filter (where failures & mask = bit), 0)").alias("only"))


def document_rule_verdicts(spark, data_dir: str) -> DataFrame:
    """Each document's measurements, the rules it fails as bits, and whether the base and the strict policy keep it."""
    found = ledger(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(STRICT)).alias("kept"), "failures")
