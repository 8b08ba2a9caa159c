"""A text quality classifier: a factorisation machine on hashed words, the text's structure and, if asked for, metadata.

score = sigmoid(w0 + sum_i w_i x_i + sum_(i<j) <v_i, v_j> x_i x_j). The last sum
is taken in linear time, as half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2 over
the factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlab.llm.samples import sampled
from leadlab.llm.tasks import release, tidy
from leadlab.llm.words import SPACES, shingles, slices, text_bytes, word_hashes

WORD_BITS = 17
FACTORS = 8
#: Labelled texts that the model is fitted on at most; a random choice if there are more.
MOST_LABELLED = 20_000
#: Steps of equal width into which each measure of structure is cut.
STEPS = 24

BYTE = np.arange(256)
CLASSES = {
    "capital": (BYTE >= 65) & (BYTE <= 90),
    "digit": (BYTE >= 48) & (BYTE <= 57),
    "space": SPACES,
    "line": BYTE == 10,
    "stop": np.isin(BYTE, list(b".,;:?!'\"-")),
    "shout": BYTE == 33,
    "sign": (BYTE > 32) & (BYTE < 127) & ~np.isin(BYTE, list(b".,;:?!'\"-()")) & ~np.isin(BYTE, [*range(48, 58), *range(65, 91), *range(97, 123)]),
    "beyond": BYTE >= 128,
}
#: Measures of structure: log of the length, distinct words, words that repeat the one before, word length, and the share of each class of bytes.
MEASURES = ("length", "words", "distinct", "again", "word_length", "lines", *CLASSES)
SIZE = (1 << WORD_BITS) + len(MEASURES) * STEPS
#: Bits of a hashed metadata value; these features follow the others.
FACT_BITS = 12


def features(data: np.ndarray, at: np.ndarray, facts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) for all texts, sorted by text; every text has its measures, also an empty one.

    facts: a row of hashed metadata values for each text.
    """
    hashes, first = word_hashes(data, at, fold_case=True)
    owner, found = shingles(hashes, first, 1)
    texts, size, words = len(at) - 1, np.diff(at), np.diff(first)
    distinct = np.bincount(owner, minlength=texts)
    again = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1])))
    share = {}
    for name, table in CLASSES.items():
        total = np.zeros(texts)
        for i in np.flatnonzero(size):
            total[i] = np.count_nonzero(table[data[at[i] : at[i + 1]]])
        share[name] = total / np.maximum(size, 1)
    measures = np.stack([
        np.log1p(size) / 14, np.log1p(words) / 12, distinct / np.maximum(words, 1), np.diff(again[first]) / np.maximum(words, 1), size / np.maximum(words, 1) / 20, np.log1p(share["line"] * size) / 8,
        *(np.sqrt(s) for s in share.values())], axis=1)
    step = np.clip(measures * STEPS, 0, STEPS - 1).astype(np.int64) + np.arange(len(MEASURES)) * STEPS + (1 << WORD_BITS)
    if facts is not None:
        step = np.concatenate([step, SIZE + (facts & (1 << FACT_BITS) - 1)], axis=1)
    text = np.concatenate([owner, np.repeat(np.arange(texts), step.shape[1])])
    feature = np.concatenate([(found >> np.uint64(64 - WORD_BITS)).astype(np.int64), step.ravel()])
    value = np.concatenate([1 / np.sqrt(distinct[owner]), np.full(step.size, 0.5)])
    order = np.argsort(text, kind="stable")
    return text[order], feature[order].astype(np.int32), value[order].astype(np.float32)


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def _sums(self, start: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Margins, each text's factor sums, and each feature's share in them. No text may be without features."""
        own = self.factors[feature] * value[:, None]
        sums = np.add.reduceat(own, start)
        pairs = (sums**2).sum(axis=1) - np.add.reduceat((own**2).sum(axis=1), start)
        return self.bias + np.add.reduceat(self.weights[feature] * value, start) + pairs / 2, sums, own

    def score(self, data: np.ndarray, at: np.ndarray, facts: np.ndarray | None = None) -> np.ndarray:
        text, feature, value = features(data, at, facts)
        return 1 / (1 + np.exp(-self._sums(np.searchsorted(text, np.arange(len(at) - 1)), feature, value)[0].astype(np.float64)))


def hashed_values(metadata: tuple[str, ...]) -> Column:
    """A hash of each metadata column's name and value, read as text; null is a value of its own."""
    return F.array(*(F.xxhash64(F.lit(name), F.col(f"`{name.replace('`', '``')}`").cast("string")) for name in metadata)).cast("array<bigint>")


def _facts(column: pa.Array) -> np.ndarray | None:
    """hashed_values as a row of numbers for each text, or None without metadata."""
    facts = column.flatten().to_numpy()
    return facts.reshape(len(column), -1) if len(facts) else None


def fitted(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, metadata: tuple[str, ...] = (), rate: float = 0.1) -> Machine:
    """Fit by adaptive gradient steps over small groups of texts; rows are each text's features and values.

    Few texts are gone through more often than many, 6 to 60 times. Without rows, every score is 0.5.
    """
    size = SIZE + (1 << FACT_BITS if metadata else 0)
    if not rows:
        return Machine(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32), metadata)
    rounds = min(60, max(6, 30_000 // len(rows)))
    random = np.random.default_rng(7)
    machine = Machine(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, FACTORS)).astype(np.float32), metadata)
    seen, seen_factors, seen_bias = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32), 1e-3
    for _ in range(rounds):
        for group in np.array_split(random.permutation(len(rows)), -(-len(rows) // 64)):
            feature, value = (np.concatenate([rows[i][k] for i in group]) for k in (0, 1))
            lengths = np.array([len(rows[i][0]) for i in group])
            margin, sums, own = machine._sums(np.cumsum(lengths) - lengths, feature, value)
            error = ((1 / (1 + np.exp(-margin)) - labels[group]) / len(group)).astype(np.float32)
            each = np.repeat(error, lengths) * value
            different, place = np.unique(feature, return_inverse=True)
            step = np.bincount(place, each) + 1e-5 * machine.weights[different]
            seen[different] += step**2
            machine.weights[different] -= rate * step / np.sqrt(seen[different])
            slope = each[:, None] * (np.repeat(sums, lengths, axis=0) - own)
            step = np.stack([np.bincount(place, slope[:, k]) for k in range(FACTORS)], axis=1) + 1e-5 * machine.factors[different]
            seen_factors[different] += step**2
            machine.factors[different] -= rate * 0.3 * step / np.sqrt(seen_factors[different])
            seen_bias += float(error.sum()) ** 2
            machine.bias -= rate * float(error.sum()) / np.sqrt(seen_bias)
    return machine


@tidy
def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        text, feature, value = features(*text_bytes(batch.column("text")), _facts(batch.column("facts")))
        edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
        pairs = list(zip(edges[:-1], edges[1:]))
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "feature": [feature[a:b].tobytes() for a, b in pairs], "value": [value[a:b].tobytes() for a, b in pairs]})


def classifier(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, metadata: tuple[str, ...] = ()) -> Machine:
    """Fit a classifier on labels (doc_id, label 0 or 1) of docs (doc_id, text).

    Only labelled texts are read for it, most at most, drawn by a hash of the id;
    rows without a label or an id are left out. Without any labelled text every
    score is 0.5. metadata names columns of docs whose values are features too, each as a whole.
    """
    chosen = sampled(labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label")), "doc_id", most)
    texts = docs.select("doc_id", "text", hashed_values(metadata).alias("facts"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", "text", "facts").mapInArrow(_rows, "label int, feature binary, value binary")
    table = rows.toArrow().combine_chunks().sort_by([("feature", "ascending")])
    columns = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(table["feature"].to_pylist(), table["value"].to_pylist())]
    machine = fitted(columns, table["label"].to_numpy(), metadata)
    del table, columns
    release()
    return machine


@tidy
def _score(batches: Iterator[pa.RecordBatch], machine: Machine) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        *kept, facts = batch.columns
        yield pa.RecordBatch.from_arrays([*kept, pa.array(machine.score(*text_bytes(batch.column("text")), _facts(facts)))], [*batch.schema.names[:-1], "score"])


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """docs with score, the chance (0 to 1) that the text is good; null counts as empty. Only the text is read for it, and the metadata that the machine was fitted on.

    All rows and columns stay; docs' own column score, if any, is replaced.
    """
    kept = [f for f in docs.schema if f.name.lower() != "score"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    # Longer than any column's name, so it can't be one of them.
    spare = "facts_of_" + max(docs.columns, key=len)
    rows = docs.select(*(f"`{f.name}`" for f in kept), hashed_values(machine.metadata).alias(spare))
    return rows.mapInArrow(partial(_score, machine=machine), f"{kinds}, score double")


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from the fit, to measure the classifier on; about a third are."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark, data_dir: str) -> DataFrame:
    """Each document's quality score, from a classifier that has seen only labels of documents not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    return scored(docs, classifier(docs, labels)).select("doc_id", held_out("doc_id").alias("held_out"), "score", F.expr("cast(score >= 0.5 as int)").alias("predicted"))
