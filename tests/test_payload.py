"""Payload decoding: validity rules, reasons and value text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from leadlab.functions.payload import decode_envelope, fields_map, value_of, without_ids


def envelope(fsid, content) -> str:
    return json.dumps({"formStorageId": fsid, "content": content})


def content(pairs, **extra) -> str:
    return json.dumps({"step1": [{"id": i, "value": v} for i, v in pairs], **extra})


# Made-up payloads covering every validity rule.
CASES = [
    (1, envelope("7", content([("a", "x")])), None),
    (2, envelope(7, content([("a", "x")])), None),
    (3, envelope("7", content([("a", "x")]))[:-9], "bad_json"),
    (4, json.dumps({"formStorageId": "7", "content": {"step1": []}}), "bad_envelope"),
    (5, "[1, 2]", "bad_json"),
    (6, '"text"', "bad_json"),
    (7, envelope("7", json.dumps({"step1": {"id": "a"}})), "no_step1"),
    (8, envelope("7", json.dumps({"step1": ["x"]})), "no_step1"),
    (9, envelope("x7", content([])), "bad_envelope"),
    (10, None, "null"),
    (11, envelope("7", "[1]"), "bad_envelope"),
    (12, envelope("7", ""), "bad_envelope"),
    (13, envelope(7, content([("a", "1"), ("a", "2")])), "repeated_id"),
    (14, envelope(7, json.dumps({"step1": [{"value": "v"}]})), "no_step1"),
    (15, envelope(7, json.dumps({"step2": []})), "no_step1"),
    (16, envelope(7, content([("a", "x")], step2=[1])), None),
    (17, json.dumps({"content": content([])}), "bad_envelope"),
    (18, envelope(7.5, content([])), "bad_envelope"),
]


def test_reasons(spark):
    df = spark.createDataFrame([(i, d) for i, d, _ in CASES], "audit_id long, data1 string")
    got = {r.audit_id: r.payload_error for r in decode_envelope(df).collect()}
    assert got == {i: reason for i, _, reason in CASES}


def test_invalid_rows_have_no_fields(spark):
    df = spark.createDataFrame([(i, d) for i, d, _ in CASES], "audit_id long, data1 string")
    for r in decode_envelope(df).collect():
        if r.payload_error is not None:
            assert r.form_storage_id is None and r.step1 is None


def test_values_as_text_and_unicode(spark):
    raw = ('{"formStorageId": "9", "content": "{\\"step1\\": [{\\"id\\": \\"n\\", \\"value\\": 12}, '
           '{\\"id\\": \\"z\\", \\"value\\": null}, {\\"id\\": \\"l\\", \\"value\\": [1,2]}, '
           '{\\"id\\": \\"e\\", \\"value\\": \\"Go\\\\u00e9\\"}, {\\"id\\": \\"r\\", \\"value\\": \\"Goé\\"}]}"}')
    df = spark.createDataFrame([(1, raw)], "audit_id long, data1 string")
    row = decode_envelope(df).select("form_storage_id", fields_map(F.col("step1")).alias("m")).first()
    assert row.form_storage_id == 9
    assert row.m == {"n": "12", "z": None, "l": "[1,2]", "e": "Goé", "r": "Goé"}


def test_field_helpers(spark):
    df = spark.createDataFrame([(1, envelope("1", content([("userId", "u"), ("userid", "k"), ("c", "x")])))],
                               "audit_id long, data1 string")
    d = decode_envelope(df)
    row = d.select(fields_map(without_ids(F.col("step1"), ["userId"])).alias("m"),
                   value_of(F.col("step1"), "c").alias("c"), value_of(F.col("step1"), "absent").alias("a")).first()
    assert row.m == {"userid": "k", "c": "x"}
    assert row.c == "x" and row.a is None


def test_filter_after_decode_parses_once(spark):
    df = spark.createDataFrame([(1, envelope("1", content([])))], "audit_id long, data1 string")
    plan = decode_envelope(df).where("payload_error is null")._jdf.queryExecution().optimizedPlan().toString()
    # One parse of the envelope and one of the content inside it.
    assert plan.count("parseJson") == 1 and plan.count("from_json(") == 1


def test_unpack_fields_discovers_columns(spark):
    from leadlab.functions.payload import unpack_fields

    rows = [(1, envelope("1", content([("b", "x"), ("a", "y")]))), (2, envelope("2", content([("c", "z")])))]
    d = decode_envelope(spark.createDataFrame(rows, "audit_id long, data1 string"))
    out = unpack_fields(d.select("audit_id", "step1"))
    assert out.columns == ["audit_id", "a", "b", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "y", "x", None), (2, None, None, "z")]
    assert unpack_fields(d.select("audit_id", "step1"), fields=["c"]).columns == ["audit_id", "c"]


def test_field_helpers_by_name_match_column_forms(spark):
    from leadlab.functions.payload import kept_fields, sql_string

    assert sql_string("it's a\\b") == "'it\\'s a\\\\b'"
    # Made-up field ids with a quote and a backslash.
    rows = [(1, envelope("1", content([("o'k", "1"), ("b\\s", "2"), ("c", "3")])))]
    d = decode_envelope(spark.createDataFrame(rows, "audit_id long, data1 string"))
    r = d.select(kept_fields("step1", ["o'k"]).alias("k"), value_of("step1", "b\\s").alias("v"),
                 fields_map(without_ids("step1", ["c"])).alias("m"),
                 fields_map(without_ids(F.col("step1"), ["c"])).alias("m2")).first()
    assert r.k == {"b\\s": "2", "c": "3"} and r.v == "2" and r.m == r.m2 == {"o'k": "1", "b\\s": "2"}


def test_only_exactly_one_json_object_counts(spark, tmp_path):
    from leadlab.functions.payload import decode_envelope, one_object
    from leadlab.operators.packing import expand_packed
    from leadlab.plans.delivered import split_packed

    # Made-up damage: blank text, text after the object, a second object, single quotes, NaN, other JSON.
    bad = ["", "  ", '{"a": 1} trailing', '{"a": 1}, {"a": 2}', '{"a": 1}{"a": 2}', "{'a': 1}", '{"a": NaN}', "[1]", "1", "null", '{"a": 1', None]
    good = ['{"a": 1}', ' {"a": null} ', "{}"]
    df = spark.createDataFrame([(x,) for x in bad + good], "data1 string")
    assert sorted(r.data1 for r in df.where(f"{one_object('data1')} IS NOT NULL").collect()) == sorted(good)
    whole, rest = split_packed(df, str(tmp_path / "loaded"))
    assert sorted(r.data1 for r in whole.collect()) == sorted(good) and rest.count() == len(bad)
    assert expand_packed(df, "data1", ["a"], bad_col="bad").where("bad").count() == len(bad)
    assert decode_envelope(df).where("payload_error IN ('bad_json', 'null')").count() == len(bad)
    inner = ['{"step1": []} x', "{'step1': []}", '{"step1": []}']
    import json

    wrapped = spark.createDataFrame([(json.dumps({"formStorageId": 1, "content": c}),) for c in inner], "data1 string")
    assert [r.payload_error for r in decode_envelope(wrapped).collect()] == ["bad_envelope", "bad_envelope", None]
