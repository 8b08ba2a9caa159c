"""Near-duplicate texts: one-permutation MinHash finds candidates, full shingle sets confirm them.

The work goes in these steps:

1. One pass over the texts makes each one's set of word shingles, a digest of
   the set and a signature cut into bands. Texts with equal sets are one node
   from here on, however many there are.
2. Nodes that agree in a band share a bucket. A bucket of n nodes gives n - 1
   edges, all to its smallest node. Connected by them, the nodes fall into
   families; two texts that are similar enough are in one family unless they
   differ in every band, which has a chance of about one in a million at the
   threshold and less above it.
3. Within a family, full sets decide which texts are linked. A family too large
   for one task is dealt out in blocks; see family_links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.operators.components import components
from leadlab.llm.minhash import signatures
from leadlab.session import written
from leadlab.llm.tasks import tidy
from leadlab.llm.words import mixed, shingles, slices, text_bytes, word_hashes

BANDS = 48
#: Shingles that one task compares at most; about 8 bytes each.
BLOCK = 2_000_000


def band_rows(percent: int) -> int:
    """Signature values in a band, so that two sets of this likeness agree in one with a chance of a quarter."""
    return max(1, int(math.log(0.25) / math.log(percent / 100))) if percent < 100 else 16


@tidy
def _sketches(batches: Iterator[pa.RecordBatch], words: int, rows: int, fold_case: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20, 2000):
        data, at = text_bytes(batch.column("text"))
        hashes, first = word_hashes(data, at, fold_case)
        owner, found = shingles(hashes, first, words)
        edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        signs = signatures(owner, found, batch.num_rows, BANDS * rows).reshape(-1, BANDS, rows)
        bands = np.zeros(signs.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(rows):
            bands = mixed(bands * np.uint64(31) + signs[:, :, k])
        sizes = np.diff(edges)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "text_key": pa.array([hashlib.md5(data[a:b]).digest() for a, b in zip(at[:-1], at[1:])], pa.binary()),
            "n_shingles": pa.array(sizes, pa.int64()),
            "node": pa.array([hashlib.md5(found[a:b]).digest() for a, b in zip(edges[:-1], edges[1:])], pa.binary(), mask=sizes == 0),
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel().view(np.int64))),
        })


def linked(owner: np.ndarray, found: np.ndarray, sets: int, percent: int) -> np.ndarray:
    """For each set the index of one set of its component, the same for all of the component.

    Sets are linked if 100 * intersection >= percent * union. A component is
    walked set by set, and each step looks only at sets not reached yet; so
    where most sets are alike, few steps look at many.
    """
    size = np.bincount(owner, minlength=sets)
    _, column, count = np.unique(found, return_inverse=True, return_counts=True)
    common = np.bincount(owner, weights=count[column], minlength=sets) / np.maximum(size, 1)
    met = count[column] > 1
    owner, column = owner[met], column[met]
    start = np.searchsorted(owner, np.arange(sets + 1))
    root, mark = np.arange(sets), np.zeros(len(count), np.int32)
    left = np.flatnonzero(np.diff(start))
    left = left[np.argsort(-common[left], kind="stable")]
    columns = np.concatenate([column[start[i] : start[i + 1]] for i in left]) if len(left) else column
    while len(left):
        queue, top = [left[0]], left[0]
        columns, left = columns[start[top + 1] - start[top] :], left[1:]
        while queue and len(left):
            one = queue.pop()
            own = column[start[one] : start[one + 1]]
            mark[own] = 1
            lengths = start[left + 1] - start[left]
            shared = np.add.reduceat(mark[columns], np.cumsum(lengths) - lengths)
            mark[own] = 0
            near = 100 * shared >= percent * (size[one] + size[left] - shared)
            if near.any():
                root[left[near]] = top
                queue += left[near].tolist()
                columns, left = columns[~np.repeat(near, lengths)], left[~near]
    return root


def _block_links(table: pa.Table, words: int, percent: int, fold_case: bool) -> pa.Table:
    data, at = text_bytes(table.column("text").combine_chunks())
    hashes, first = word_hashes(data, at, fold_case)
    root = linked(*shingles(hashes, first, words), table.num_rows, percent)
    node = table.column("node")
    return pa.table({"a": node, "b": node.take(pa.array(root))})


def family_links(texts: DataFrame, families: DataFrame, words: int, percent: int, fold_case: bool) -> DataFrame:
    """Links (a, b) that connect the same nodes as all links within the families do.

    texts: node, text, n_shingles. families: node, root. A family whose sets
    fit into one block is compared in one task. A larger one is dealt out in
    blocks. Each block connects its own texts first; then a text of each block's
    components stands for it, to connect the blocks; these texts are dealt out by
    their own size, as there are many where few are linked. What is by then outside
    the family's largest component meets all other blocks, so no link is missed,
    and the texts inside it, which are connected already, aren't compared again.
    """
    def compare(table: pa.Table) -> pa.Table:
        return _block_links(table, words, percent, fold_case)

    result = "a binary, b binary"
    blocks = texts.select("node", "n_shingles").join(families, "node").groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    members = written(texts.join(families, "node").join(blocks, "root").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")), "families")
    own = written(members.groupBy("root", "block").applyInArrow(compare, result), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return own
    heads = large.join(own.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
    parts = heads.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("parts"))
    heads = heads.join(parts, "root").withColumn("part", F.expr("pmod(xxhash64(node, 1), parts)"))
    links = own.unionByName(heads.groupBy("root", "part").applyInArrow(compare, result))
    now = large.join(components(links).withColumnRenamed("root", "top"), "node", "left").withColumn("top", F.coalesce("top", "node"))
    main = now.groupBy("root", "top").count().groupBy("root").agg(F.max_by("top", F.struct("count", "top")).alias("main"))
    rest = now.join(main, "root").where("top != main").drop("top", "main")
    parts = rest.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("parts"))
    rest = rest.join(parts, "root").withColumn("part", F.expr("pmod(xxhash64(node, 2), parts)"))
    guests = rest.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    hosts = large.join(parts, "root").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    meeting = guests.unionByName(hosts).select("root", "block", "part", "node", "text").groupBy("root", "block", "part")
    return written(links.unionByName(meeting.applyInArrow(compare, result)), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, fold_case: bool = True) -> DataFrame:
    """Groups of near-duplicate texts: a row for each row of docs (doc_id, text; other columns aren't read).

    Two texts are linked if the Jaccard likeness of their sets of word shingles
    is at least percent / 100, and texts connected by links form a component.
    Returns doc_id, text_key (MD5 of the text), n_shingles, root (names the
    component, also where ids are null or repeated; null for texts without
    words), component_id (the smallest doc_id of the component) and kept
    (doc_id = component_id).

    A text shorter than a shingle has its whole word sequence as its only one.
    Null texts and texts without words are linked with nothing and kept. Rows
    with a repeated doc_id are texts of their own; a null doc_id is never kept
    unless all ids of its component are null.
    """
    rows = band_rows(percent)
    sketches = written(
        docs.select("doc_id", "text").mapInArrow(
            partial(_sketches, words=words, rows=rows, fold_case=fold_case),
            f"doc_id {dict(docs.dtypes)['doc_id']}, text_key binary, n_shingles bigint, node binary, bands array<bigint>"), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min_by(F.struct("doc_id", "text_key", "n_shingles", "bands"), F.struct("doc_id", "text_key")).alias("one")).select("node", "one.*")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(buckets, "band").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    families = components(edges)
    chosen = nodes.select("node", "n_shingles", "text_key", F.col("doc_id").alias("id")).join(families, "node", "left_semi")
    texts = (docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")).join(chosen, "text_key")
             .where("doc_id <=> id").select("node", "n_shingles", "text").dropDuplicates(["node"]))
    roots = components(family_links(texts, families, words, percent, fold_case))
    placed = sketches.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root", "left").select(
        "doc_id", "text_key", "n_shingles", "root", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents, on three-word shingles with a likeness of 0.85 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=3, percent=85).drop("text_key", "root")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """docs without near-duplicates: of each group of similar texts, the one with the smallest doc_id stays.

    Texts without words, null ones too, are in no group and stay. A row that
    occurs several times with the same doc_id and text stays once. All
    columns are kept; docs needs doc_id and text.
    """
    groups = near_duplicates(docs, words, percent).where("kept")
    alone = groups.where("n_shingles = 0").select("doc_id", "text_key")
    chosen = groups.where("n_shingles > 0").groupBy("root").agg(F.min("component_id").alias("doc_id"), F.min("text_key").alias("text_key")).drop("root")
    chosen = alone.distinct().unionByName(chosen).select(F.col("doc_id").alias("_chosen_id"), F.col("text_key").alias("_text_key"))
    keyed = docs.withColumn("_text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    return keyed.join(chosen, "_text_key").where("doc_id <=> _chosen_id").dropDuplicates(["_text_key", "doc_id"]).select(docs.columns)
