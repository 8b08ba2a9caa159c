"""Packing round trips, date parsing, key trimming, gaps and duplicates."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from leadlab.functions.dates import parse_minute_or_second
from leadlab.functions.text import strip_ws
from leadlab.operators.cleaning import deduplicate, find_gaps
from leadlab.operators.packing import expand_packed, pack_fields


def test_pack_then_expand_restores_values(spark):
    # Made-up form values with quotes, backslashes, non-ASCII text, spaces and nulls.
    rows = [
        (1, {"msg": 'say "hi"\\ there', "name": "Goé 玲"}, "CMP 1 ", 3, 10),
        (2, {"msg": None}, None, -1, 11),
        (3, {}, "", 0, None),
    ]
    df = spark.createDataFrame(rows, "audit_id long, fields map<string,string>, utm_campaign_8 string, "
                                     "VisitorId long, storageId long")
    packed = pack_fields(df, "fields", ["utm_campaign_8"], ["VisitorId", "storageId"], "data1", keep=["storageId"])
    assert packed.columns == ["audit_id", "storageId", "data1"]
    texts = {r.audit_id: json.loads(r.data1) for r in packed.collect()}
    assert texts[1] == {"msg": 'say "hi"\\ there', "name": "Goé 玲", "utm_campaign_8": "CMP 1 ",
                        "VisitorId": 3, "storageId": 10}
    assert texts[2] == {"msg": None, "utm_campaign_8": None, "VisitorId": -1, "storageId": 11}
    assert texts[3] == {"utm_campaign_8": "", "VisitorId": 0, "storageId": None}
    back = expand_packed(packed, "data1", ["msg", "name", "utm_campaign_8"], {"VisitorId": "VisitorId"}).collect()
    got = {r.audit_id: (r.msg, r.name, r.utm_campaign_8, r.VisitorId) for r in back}
    assert got == {1: ('say "hi"\\ there', "Goé 玲", "CMP 1 ", 3), 2: (None, None, None, -1), 3: (None, None, "", 0)}


def test_expand_flags_non_objects(spark):
    df = spark.createDataFrame([(1, "[1]"), (2, "{bad"), (3, '{"a": 1}'), (4, None)], "id long, data1 string")
    got = {r.id: (r.a, r.bad) for r in expand_packed(df, "data1", ["a"], bad_col="bad").collect()}
    assert got == {1: (None, True), 2: (None, True), 3: ("1", False), 4: (None, True)}


def test_parse_dates(spark):
    texts = ["2021-01-02 03:04:05", "2021-01-02 03:04", " 2021-01-02 03:04 ", "", None, "2021-02-30 10:00",
             "2021/01/02 03:04", "2021-01-02", "2021-01-02 03:04:05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_minute_or_second(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2021, 1, 2, 3, 4, 5), dt.datetime(2021, 1, 2, 3, 4), dt.datetime(2021, 1, 2, 3, 4),
                   None, None, None, None, None, None]


def test_strip_ws_is_idempotent(spark):
    df = spark.createDataFrame([("X ",), (" X",), ("\tX\n",), ("a b",), ("",), (None,)], "c string")
    once = [r.s for r in df.select(strip_ws(F.col("c")).alias("s")).collect()]
    twice = [r.s for r in df.select(strip_ws(strip_ws(F.col("c"))).alias("s")).collect()]
    assert once == twice == ["X", "X", "X", "a b", "", None]


def test_find_gaps_matches_brute_force(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=d) for d in [0, 1, 2, 5, 6, 10, 10, 11, 30]]
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(12)),) for d in days] + [(None,)], "t timestamp_ntz")
    got = sorted((r.gap_start, r.gap_end, r.days) for r in find_gaps(df, "t").collect())
    present = set(days)
    expected, d = [], min(days)
    while d <= max(days):
        if d not in present:
            start = d
            while d not in present:
                d += dt.timedelta(days=1)
            expected.append((start, d - dt.timedelta(days=1), (d - start).days))
        d += dt.timedelta(days=1)
    assert got == expected
    assert sorted(r.days for r in find_gaps(df, "t", min_days=3).collect()) == [3, 18]


def test_deduplicate_keeps_rows_that_differ(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a "), (None, None), (None, None)], "k long, v string")
    assert sorted(deduplicate(df).collect(), key=repr) == sorted(
        [(1, "a"), (1, "a "), (None, None)], key=repr)


def test_distinct_key_counts_like_text(spark):
    from leadlab.functions.text import distinct_key

    long_a, long_b = "x" * 100, "x" * 99 + "y"
    rows = [("a",), ("a",), ("A",), ("",), (None,), (long_a,), (long_a,), (long_b,), ("h:" + "0" * 64,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(F.count_distinct(distinct_key(F.col("v"))).alias("n")).first().n
    assert got == df.select(F.count_distinct("v").alias("n")).first().n == 6


def _python_parse(text):
    """Plain-Python statement of the accepted date layouts."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?", t)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) if g is not None else 0 for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def test_date_parsing_and_trimming_match_python_on_random_text(spark):
    import random

    rng = random.Random(11)
    pieces = ["2021-03-31 00:00", "2021-02-29 10:00", "2020-02-29 23:59:59", "1999-12-31 24:00",
              "2021-13-01 00:00", "2021-1-01 00:00", "", " ", "\t", "\n", "x", ":00", ":60", "0001-01-01 00:00"]

    def one():
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 2)))
        return None if rng.random() < 0.05 else rng.choice(["", " ", "  "]) + text + rng.choice(["", " ", "\t"])

    texts = [one() for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", parse_minute_or_second(F.col("t")).alias("p"), strip_ws(F.col("t")).alias("s")).collect()
    for r in got:
        t = texts[r.i]
        assert r.p == _python_parse(t), t
        assert r.s == (None if t is None else t.strip(" \t\n\r\f\v")), t


def test_pii_detectors_match_python_on_random_text(spark):
    import random
    import re

    from leadlab.functions.text import email_like, phone_like

    rng = random.Random(5)
    # Made-up fragments of contact details and free text.
    pieces = ["a", "Z", "7", "12345", "+65", " ", "-", "(", ")", "@", ".", "com", "co", "x_y", "%", "+", "é", "\n", ".c"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    rows = df.select("i", email_like(F.col("t")).alias("e"), phone_like(F.col("t")).alias("p")).collect()
    email = re.compile(r"[a-z0-9._%+\-]+@[a-z0-9._%+\-]+\.[a-z]{2,}", re.IGNORECASE | re.ASCII)
    for r in rows:
        t = texts[r.i]
        want_e = t is not None and email.search(t.strip(" ")) is not None
        want_p = t is not None and re.fullmatch(r"[0-9 +\-()]+", t) is not None and sum(c.isdigit() for c in t) >= 7
        assert (r.e, r.p) == (want_e, want_p), repr(t)
