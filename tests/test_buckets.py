"""Keyed folder tables: what a merge changes, and what it leaves alone."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from leadlab.session import written
from leadlab.sources import buckets
from leadlab.sources.buckets import manifest, merge_buckets, read_buckets

SCHEMA = "id long, at string, value string"


def merge(spark, target, rows, count=8):
    return merge_buckets(spark, target, spark.createDataFrame(rows, SCHEMA), "id", ["at"], count)


def rows_of(spark, target):
    return sorted(tuple(r) for r in read_buckets(spark, target).collect())


def test_one_row_rewrites_one_bucket_and_a_rerun_nothing(spark, tmp_path):
    target = str(tmp_path / "table")
    assert manifest(spark, target) is None and read_buckets(spark, target) is None
    first = merge(spark, target, [(i, "1", "old") for i in range(100)])
    assert first.version == 1 and set(first.places.values()) == {1} and len(first.places) == 8
    second = merge(spark, target, [(5, "2", "new")])
    assert sorted(second.places.values()) == [1] * 7 + [2]
    assert len(list(Path(target, "data", "v=2").glob("_bucket=*"))) == 1
    for again in ([(5, "2", "new")], [(5, "1", "older")], [(5, None, "undated")], [(None, "9", "no key")], []):
        assert merge(spark, target, again) == second
    assert rows_of(spark, target) == sorted([(i, "1", "old") for i in range(100) if i != 5] + [(5, "2", "new")])


def test_batches_in_any_order_give_the_latest_rows(spark, tmp_path):
    draw = random.Random(2)
    rows = [(draw.randrange(40), f"{n:03}", str(n)) for n in draw.sample(range(1000), 150)]
    want = sorted({row[0]: row for row in sorted(rows, key=lambda r: r[1])}.values())
    for order in (rows, rows[::-1]):
        target = str(tmp_path / str(order[0]))
        for k in (0, 50, 100, 50):
            merge(spark, target, order[k : k + 50], count=3)
        assert rows_of(spark, target) == want


def test_a_stopped_merge_is_not_seen_and_can_be_repeated(spark, tmp_path):
    target = str(tmp_path / "table")
    merge(spark, target, [(1, "1", "a"), (2, "1", "b")])
    # What a stop before the manifest leaves: data of the next version.
    spark.createDataFrame([(1, "5", "half", 0)], SCHEMA + ", _bucket int").write.partitionBy("_bucket").parquet(f"{target}/data/v=2")
    assert rows_of(spark, target) == [(1, "1", "a"), (2, "1", "b")]
    merge(spark, target, [(2, "3", "c")])
    assert rows_of(spark, target) == [(1, "1", "a"), (2, "3", "c")]


def test_empty_tables_and_other_columns(spark, tmp_path):
    target = str(tmp_path / "table")
    assert merge(spark, target, []).places == {} and rows_of(spark, target) == []
    with pytest.raises(ValueError):
        merge_buckets(spark, target, spark.createDataFrame([(1,)], "id long"), "id", ["id"])
    swapped = spark.createDataFrame([("v", 3, "1")], "value string, id long, at string")
    merge_buckets(spark, target, swapped, "id", ["at"])
    assert rows_of(spark, target) == [(3, "1", "v")]


def test_only_what_is_compared_is_staged(spark, tmp_path, monkeypatch):
    staged = []
    monkeypatch.setattr(buckets, "written", lambda table, name: staged.append(name) or written(table, name))
    target = str(tmp_path / "table")
    first = merge(spark, target, [(1, None, "a"), (1, "1", "b"), (2, None, None), (None, "9", "no key")])
    assert staged == [] and first.version == 1
    assert rows_of(spark, target) == [(1, "1", "b"), (2, None, None)]
    merge(spark, target, [(2, "1", "c"), (2, "1", "c"), (3, None, None), (None, None, None)])
    assert staged == ["batch", "news"]
    assert rows_of(spark, target) == [(1, "1", "b"), (2, "1", "c"), (3, None, None)]
