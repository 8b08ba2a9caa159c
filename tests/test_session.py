"""Tables that jobs write for themselves."""

from __future__ import annotations

from leadlab.session import written_in_buckets


def test_grouping_by_the_key_of_buckets_moves_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b"), (None, None), (7, "")]
    for given in (rows, []):
        table = written_in_buckets(spark.createDataFrame(given, "key bigint, text string").repartition(3), "grouped", "key", 4)
        assert sorted(map(tuple, table.collect()), key=str) == sorted(given, key=str)
        counts = table.groupBy("key").count()
        assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in counts.collect()} == ({(1, 2), (2, 1), (None, 2), (7, 1)} if given else set())
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("grouped")]
