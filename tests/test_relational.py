"""Projections, filters and joins on hand-built rows, including null and boundary cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlab.operators import relational as R
from leadlab.plans.audit import extract_leads, search_audit


def test_drop_fields_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "userid long, a long, b long")
    assert R.drop_fields(df, ["userId", "absent", "b"]).columns == ["userid", "a"]


def test_contains_any_is_literal_and_ignores_case(spark):
    rows = [(1, '{"x": "abc"}'), (2, '{"y": "AbC"}'), (3, '{"z": "a_c"}'), (4, '{"z": "aXc"}'), (5, None)]
    df = spark.createDataFrame(rows, "id long, data1 string")
    assert sorted(r.id for r in R.filter_contains_any(df, "data1", ["abc", "a_c"]).collect()) == [1, 2, 3]
    assert [r.id for r in R.filter_contains_any(df, "data1", ["a%c"]).collect()] == []


def test_semi_join_rules(spark):
    state = spark.createDataFrame(
        [(1, "2020-06-01 00:00:00"), (2, "2021-01-01 00:00:00"), (3, None)],
        "state_id long, createDate string").withColumn("createDate", F.col("createDate").cast("timestamp_ntz"))
    audit = spark.createDataFrame(
        [(10, 1, "1413"), (11, 2, "1413"), (12, 2, "1413"), (13, 9, "1413"), (14, None, "1413"),
         (15, 3, "1413"), (16, 2, "1413 "), (17, 2, None)],
        "audit_id long, state_id long, field2 string")
    got = sorted(r.audit_id for r in extract_leads(audit, state).collect())
    assert got == [11, 12]
    assert extract_leads(audit, state).columns == audit.columns


def test_search_window_is_closed(spark):
    state = spark.createDataFrame(
        [(1, "2021-10-01 00:00:00"), (2, "2021-10-15 23:59:59"), (3, "2021-10-16 00:00:00"), (4, "2021-09-30 23:59:59")],
        "state_id long, createDate string").withColumn("createDate", F.col("createDate").cast("timestamp_ntz"))
    audit = spark.createDataFrame([(i, i, "has CODE_1 in it") for i in range(1, 5)] + [(5, 1, None)],
                                  "audit_id long, state_id long, data1 string")
    assert sorted(r.audit_id for r in search_audit(audit, state, ["code_1"]).collect()) == [1, 2]


def test_junk_filters_differ_on_null(spark):
    df = spark.createDataFrame([("x",), (None,), ("",), ("Agent",), ("agent",)], "c string")
    assert sorted(r.c for r in R.filter_not_in(df, "c", ["Agent", "placeholder", ""]).collect()
                  if r.c is not None) == ["agent", "x"]
    assert R.filter_not_in(df, "c", [""]).where("c is null").count() == 1
    assert sorted(r.c for r in R.drop_keys(df, "c", ["Agent", ""]).collect()) == ["agent", "x"]


def test_blackout_bounds(spark):
    times = ["2021-02-28 23:59:59", "2021-03-01 00:00:00", "2021-03-31 00:00:00", "2021-03-31 00:00:01", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz"))
    assert sorted(r.id for r in R.blackout(df, "t", "2021-03-01 00:00:00", "2021-03-31 00:00:00").collect()) == [0, 3]


def test_cohort_split_boundary(spark):
    df = spark.createDataFrame([("2021-06-30 23:59:59",), ("2021-07-01 00:00:00",), (None,)], "t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz"))
    got = [r.c for r in df.select(R.split_at("t", "2021-07-01 00:00:00").alias("c")).collect()]
    assert got == ["early", "late", None]


def test_update_from_keeps_old_value_for_null_and_never_inserts(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    patch = spark.createDataFrame([(1, "A"), (2, None), (9, "Z")], "k long, v string")
    assert sorted(tuple(r) for r in R.update_from(df, patch, "k").collect()) == [(1, "A"), (2, "b"), (3, "c")]


def test_union_by_name_fills_missing_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, p string")
    b = spark.createDataFrame([(2, "y")], "id long, q string")
    rows = sorted(tuple(r) for r in R.union_by_name([a, b]).collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, None, "y")]


def test_left_join_rejects_name_clashes(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    try:
        R.left_join(a, a, "k")
    except ValueError:
        return
    raise AssertionError("expected a clash error")


def test_select_fields_by_list_or_by_other_table(spark):
    df = spark.createDataFrame([(1, 2, "x", "y")], "audit_id long, storageId long, a string, b string")
    base = spark.createDataFrame([(1, 2)], "audit_id long, storageId long")
    assert R.select_fields(df, ["b", "audit_id"]).columns == ["b", "audit_id"]
    assert R.select_fields(df, not_in=base, key="storageId").columns == ["a", "b", "storageId"]


def test_align_on_key_keeps_keys_of_either_side(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, first long")
    b = spark.createDataFrame([("y", 5), ("z", 6)], "k string, n long")
    rows = sorted(tuple(r) for r in R.align_on_key([a, b], "k").collect())
    assert rows == [("x", 1, None), ("y", 2, 5), ("z", None, 6)]


def test_table_scan_reads_a_view(spark):
    from leadlab.sources.tables import table_scan

    spark.createDataFrame([(1,)], "x long").createOrReplaceTempView("scan_me")
    assert table_scan(spark, "scan_me").collect()[0].x == 1


def test_time_filters(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00",), ("2020-12-31 23:59:59",), (None,)], "t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz"))
    assert R.filter_since(df, "t", "2021-01-01 00:00:00").count() == 1
    assert R.filter_between(df, "t", "2020-12-31 23:59:59", "2021-01-01 00:00:00").count() == 2


def test_rank_by_matches_sql_rank(spark):
    import random

    from leadlab.operators.ranking import rank_by

    rng = random.Random(3)
    rows = [(i, rng.choice([None, *[float(rng.randint(0, 40)) for _ in range(5)]])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    values = sorted(v for _, v in rows if v is not None)
    expected = {i: (None if v is None else 1 + sum(1 for x in values if x < v)) for i, v in rows}
    assert {r.id: r.r for r in rank_by(df, "v", "r").collect()} == expected
