"""How much more a text looks like a target corpus than like the background: cross-entropy difference.

Two bigram models with the same words, order and smoothing are counted, one
from the target and one from all texts to score. A text's score is the mean,
over its words, of the target model's loss less the background model's.

Counts never meet in one place. Words and bigrams are known by 64-bit hashes.
Each task sends its slice's different ones, with their counts, to buckets; a
bucket adds them up and answers each slice with the sums, so a word or bigram
that all texts hold costs one entry a slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.llm.words import slices, text_bytes, windows, word_hashes

#: Weight of the single words' shares in the smoothing, in occurrences of the word before.
SMOOTHING = 50.0
TEXT_AT_ONCE = 12 << 20
#: Running words of both corpora for each bucket; sets their number.
BUCKET_WORDS = 4_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_AT_ONCE):
        words, count = np.unique(word_hashes(*text_bytes(batch.column("text")), fold_case=True)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(count)], ["word", "n"])


def sizes(target: DataFrame, background: DataFrame) -> tuple[int, int, int]:
    """Running words of the target and of the background, and different words of both together."""
    def counted(texts: DataFrame, ours: int) -> DataFrame:
        return texts.select("text").mapInArrow(_count_words, "word bigint, n bigint").select("word", (F.col("n") * ours).alias("target"), (F.col("n") * (1 - ours)).alias("background"))

    sums = counted(target, 1).unionByName(counted(background, 0)).groupBy("word").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    return tuple(n or 0 for n in sums.agg(F.sum("target"), F.sum("background"), F.count("*")).first())


def _terms(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and then of all bigrams within a text, and the first word of each bigram."""
    begin, pairs = windows(hashes, first, 2)
    return np.concatenate([hashes, pairs]), begin


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


ASKED = ["bucket", "slice", "terms", "counts", "ids", "words", "places", "first"]


def _ask(batches: Iterator[pa.RecordBatch], buckets: int, scored: bool) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, slice, terms as steps from one to the next, counts, ...); a row without terms keeps a slice's texts as places in its different words.

    Each bucket has an equal range of the hashes, so a slice's sorted terms are those of bucket 0, then of bucket 1 and so on.
    """
    borders = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    for position, batch in enumerate(slices(batches, "text", TEXT_AT_ONCE)):
        hashes, first = word_hashes(*text_bytes(batch.column("text")), fold_case=True)
        place = (TaskContext.get().partitionId(), position, batch.column("doc_id").to_pylist())
        name = hashlib.md5(hashes.tobytes() + first.tobytes() + repr(place).encode()).digest() if scored else None
        terms, count = np.unique(_terms(hashes, first)[0], return_counts=True)
        edges = [0, *np.searchsorted(terms, borders).tolist(), len(terms)]
        rows = [(k, name, _packed(np.diff(terms[a:b], prepend=np.uint64(0))), _packed(count[a:b].astype("<u4")), None, None, None, None) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        if scored:
            coded = pa.array(hashes).dictionary_encode()
            rows.append((int.from_bytes(name[:4], "little") % buckets, name, None, None, batch.column("doc_id").to_pylist(),
                         coded.dictionary.to_numpy().tobytes(), _packed(coded.indices.to_numpy().astype("<u4")), first.astype("<u8").tobytes()))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(batch.schema.field("doc_id").type), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*rows) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ASKED)


KEPT = ["slice", "bucket", "ids", "words", "places", "first"]


def _answer(table: pa.Table) -> pa.Table:
    """For each slice's row of one bucket, how often its terms occur in both corpora; the slices' texts as they are."""
    asked = table.filter(pc.is_valid(table["terms"]))
    kept = table.filter(pc.is_null(table["terms"])).select(KEPT)
    terms = [np.cumsum(_unpacked(x, "<u8"), dtype=np.uint64) for x in asked["terms"].to_pylist()]
    names = asked["slice"].to_pylist()
    rows = []
    if terms:
        different, place = np.unique(np.concatenate(terms), return_inverse=True)
        count = np.concatenate([_unpacked(x, "<u4") for x in asked["counts"].to_pylist()])
        ours = np.repeat([name is None for name in names], [len(x) for x in terms])
        sums = [np.bincount(place[own], count[own], len(different)).astype("<u8") for own in (ours, ~ours)]
        parts = np.split(place, np.cumsum([len(x) for x in terms])[:-1])
        rows = [(name, *(_packed(total[part]) for total in sums)) for name, part in zip(names, parts) if name is not None]
    answers = pa.table({
        "slice": pa.array([r[0] for r in rows], pa.binary()), "bucket": pa.array([table["bucket"][0].as_py()] * len(rows), pa.int64()),
        "target": pa.array([r[1] for r in rows], pa.binary()), "background": pa.array([r[2] for r in rows], pa.binary())})
    return pa.concat_tables([kept, answers], promote_options="default").select([*KEPT, "target", "background"])


def _score(table: pa.Table, totals: tuple[int, int], different: int) -> pa.Table:
    """The scores of one slice's texts."""
    own = table.filter(pc.is_valid(table["places"])).slice(0, 1)
    words, places, first = (own[c][0].as_py() for c in ("words", "places", "first"))
    first = np.frombuffer(first, "<u8").astype(np.int64)
    hashes = np.frombuffer(words, np.uint64)[_unpacked(places, "<u4")]
    terms, begin = _terms(hashes, first)
    place = np.unique(terms, return_inverse=True)[1]
    before, word, pair = place[begin], place[begin + 1], place[len(hashes) :]
    answers = table.filter(pc.is_valid(table["target"]))
    at = dict(zip(answers["bucket"].to_pylist(), range(answers.num_rows)))

    def loss(corpus: str, total: int) -> np.ndarray:
        """Each bigram's loss in nats."""
        count = np.concatenate([np.zeros(0), *(_unpacked(answers[corpus][at[k]].as_py(), "<u8") for k in sorted(at))])
        alone = (count[word] + 1) / (total + different + 1)
        return np.log(count[before] + SMOOTHING) - np.log(count[pair] + SMOOTHING * alone)

    text = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - 1, 0))
    worth = loss("target", totals[0]) - loss("background", totals[1])
    sums, count = np.bincount(text, worth, len(first) - 1), np.bincount(text, minlength=len(first) - 1)
    return pa.table({"doc_id": own["ids"].combine_chunks().flatten(), "n_words": pa.array(np.diff(first)), "score": pa.array(sums / np.maximum(count, 1))})


def domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, score) for each row of docs (doc_id, text); target needs a column text.

    The lower the score, the more a text is like the target: it is the mean loss
    difference in nats a word. A-Z are read as a-z. Texts of fewer than two words,
    null ones too, score 0. All texts are counted, with all their words, and each
    is scored whole. Rows with equal ids are scored one by one.
    """
    *totals, different = sizes(target, docs)
    buckets = max(1, -(-sum(totals) // BUCKET_WORDS))
    kind = dict(docs.dtypes)["doc_id"]
    texts = "ids array<{}>, words binary, places binary, first binary"
    rows = "bucket bigint, slice binary, terms binary, counts binary, " + texts
    asked = docs.select("doc_id", "text").mapInArrow(partial(_ask, buckets=buckets, scored=True), rows.format(kind))
    counted = target.select("text", F.lit(None).cast("bigint").alias("doc_id")).mapInArrow(partial(_ask, buckets=buckets, scored=False), rows.format("bigint")).withColumn("ids", F.lit(None).cast(f"array<{kind}>"))

    def score(table: pa.Table) -> pa.Table:
        return _score(table, totals, different)

    answered = asked.unionByName(counted).groupBy("bucket").applyInArrow(_answer, f"slice binary, bucket bigint, {texts.format(kind)}, target binary, background binary")
    return answered.groupBy("slice").applyInArrow(score, f"doc_id {kind}, n_words bigint, score double")


def dialogue_likeness(spark, data_dir: str) -> DataFrame:
    """How much more each document reads like the conversations than like the documents as a whole."""
    return domain_scores(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "conversations")))
