"""Near-duplicate embeddings: binary codes by iterative quantisation find candidates, the vectors themselves decide.

A rotation is learned that spreads the vectors evenly over the corners of a
cube; the signs after it are a vector's code. Codes are cut into short keys, and
each key is a table of its own (multi-index hashing): two vectors meet if any of
their keys agree. More rotations give more tables, as many as the wanted
recall takes. Each table's buckets are compared in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.llm.samples import sampled
from leadlab.operators.components import components
from leadlab.session import written

#: Vectors that the rotations are learned from at most; a random choice if there are more.
MOST_FITTED = 20_000
#: Vectors compared in one task at once.
BLOCK = 2048
#: Share of the pairs at exactly the threshold that may be missed; closer pairs are missed far less.
MISSED = 0.001
#: What a vector costs in each table besides its comparisons, in comparisons.
ROW_WORK = 64
#: Bits of a key where all vectors may share it.
SHORT_KEY = 2


def rotation(vectors: np.ndarray, start: int, centred: bool = True, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' mean, or zero if not centred, and a rotation of their principal axes that makes signs lose least."""
    mean = vectors.mean(axis=0) * centred
    axes = np.linalg.svd((vectors - mean).T @ (vectors - mean))[0]
    flat = (vectors - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(start).normal(size=axes.shape))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, axes @ turn


def _count(alike: float, missed: float) -> int:
    """How many tables it takes to miss that share of pairs whose keys agree with a chance of alike."""
    return math.ceil(math.log(missed) / math.log1p(-alike)) if alike < 1 else 1


def tables(rows: int, threshold: float, spread: float = 1.0) -> tuple[int, int, bool]:
    """Bits of a key, how many tables the wanted recall takes, and whether to centre, for the least work with so many vectors.

    spread is the squared distance from their mean that nearly all vectors have. The closer they
    are to it, the wider is the angle, seen from there, between two at the
    threshold, and the more tables it takes. Seen from zero the angle stays as it is, but vectors with
    a large common part share their keys. Short keys from there are best for few vectors and for
    those that are nearly all linked; they miss a thousandth of what others may.
    """
    plain = _count((1 - math.acos(threshold) / math.pi) ** SHORT_KEY, MISSED / 1000)
    best = (plain * (ROW_WORK + rows), SHORT_KEY, plain, False)
    angle = math.acos(max(-1.0, 1 - (1 - threshold) / max(spread, 1e-9)))
    for bits in range(4, 17):
        alike = (1 - angle / math.pi) ** bits
        if alike > 1e-9:
            count = _count(alike, MISSED)
            best = min(best, (count * (ROW_WORK + count + rows / 2**bits), bits, count, True))
    return best[1:]


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keys(batches: Iterator[pa.RecordBatch], turns: list[tuple[np.ndarray, np.ndarray]], bits: int, count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _unit(batch.column("vector"))
            signs = np.concatenate([((vectors - mean) @ turn >= 0)[:, : len(mean) // bits * bits] for mean, turn in turns], axis=1)
            keys = (signs[:, : bits * count].reshape(len(vectors), -1, bits) @ (1 << np.arange(bits))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int32()))], [*batch.schema.names, "keys"])


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """For each vector of one bucket: how many others it is linked to that no earlier table shows, and one vector of its component."""
    vectors, node, copies = _unit(table.column("vector")), table.column("node").to_numpy(), table.column("copies").to_numpy()
    keys, part, bucket = np.stack(table.column("keys").to_numpy()), table.column("part").to_numpy(), table.column("bucket")[0].as_py()
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    root = np.arange(len(node))
    while True:
        lower = np.where(near, root, len(node)).min(axis=1)
        lower = np.minimum(root, lower)[np.minimum(root, lower)]
        if (lower == root).all():
            break
        root = lower
    one, other = np.nonzero(near)
    counted = np.ones(len(one), bool)
    for earlier in range(bucket):
        counted &= keys[one, earlier] != keys[other, earlier]
    first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
    if first != second:
        counted &= part[one] != part[other]
    links = np.bincount(one[counted], copies[other[counted]], len(node)).astype(np.int64)
    return pa.table({"node": node, "links": links, "root": node[root]})


def _linked(sound: DataFrame, length: int, threshold: float) -> DataFrame:
    """(vec_id, n_links, component_id) of sound vectors that all have the same length."""
    nodes = written(sound.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    rows = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = _unit(sampled(nodes.select("node", "vector"), "node", MOST_FITTED).select("vector").toArrow()["vector"])
    spread = np.quantile(((sample - sample.mean(axis=0)) ** 2).sum(axis=1), 0.01)
    bits, count, centred = tables(rows, threshold, spread)
    bits = min(bits, length)
    turns = [rotation(sample, start, centred) for start in range(-(-count // (length // bits)))]
    kind = dict(nodes.dtypes)
    keyed = nodes.mapInArrow(partial(_keys, turns=turns, bits=bits, count=count), f"label {kind['label']}, vector {kind['vector']}, node {kind['node']}, copies bigint, keys array<int>")
    met = written(keyed, "codes").select("*", F.posexplode("keys").alias("bucket", "key"))
    place = ["label", "bucket", "key"]
    sizes = met.groupBy(*place).count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / BLOCK)).drop("count")
    dealt = met.join(sizes, place).withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    dealt = dealt.withColumn("with", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumn("first", F.least("part", "with")).withColumn("second", F.greatest("part", "with"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, threshold)

    found = written(dealt.groupBy(*place, "first", "second").applyInArrow(compare, f"node {kind['node']}, links bigint, root {kind['node']}").where("links > 0 or node != root"), "links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(roots, "node", "left").select("label", "vector", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    return sound.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between the rows of vectors (vec_id, embedding, label) with equal labels and a cosine of threshold or more.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable) and kept (vec_id = component_id). Null and zero
    vectors, ones with null or non-finite components, and rows with a null label or vec_id are
    linked with nothing. Vectors are linked with others of their length, one length after the
    other. Equal vectors are compared once and count as many times as they occur.
    """
    sound = vectors.select("vec_id", "label", F.col("embedding").alias("vector")).where(
        "vec_id is not null and label is not null and vector is not null and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    placed = vectors.sparkSession.createDataFrame([], f"vec_id {dict(vectors.dtypes)['vec_id']}, n_links bigint, component_id {dict(vectors.dtypes)['vec_id']}")
    for length in sound.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect():
        placed = placed.unionByName(_linked(sound.where(F.size("vector") == length["n"]), length["n"], threshold))
    rest = vectors.select("vec_id").join(placed.select("vec_id").distinct(), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.unionByName(rest).withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicates among the embeddings of each label, at a cosine of 0.93 or more."""
    return embedding_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.93)
