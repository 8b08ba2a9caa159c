"""Sessions, path credit, shared combinations and recognised visitors against brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from leadlab.operators.anonymity import hidden_shares, with_shared_combinations
from leadlab.plans.advice import path_credits
from leadlab.sources.tables import PROCESS_AUDIT_SCHEMA
from leadlab.streaming.sessions import LOG_SCHEMA, sessions, start_submission_log

START = dt.datetime(1969, 12, 28)
LEADS = "audit_id bigint, createDate timestamp_ntz, VisitorId bigint, utm_campaign_8 string"


def expected_sessions(rows, gap):
    found = []
    for visitor in {r[0] for r in rows if r[0]}:
        mine = sorted((r for r in rows if r[0] == visitor), key=lambda r: r[2])
        parts = [[mine[0]]]
        for r in mine[1:]:
            parts[-1].append(r) if r[2] - parts[-1][-1][2] <= gap else parts.append([r])
        found += [(min(r[1] for r in p), p[0][2], p[-1][2], len({r[3] for r in p} - {None}), len({r[4] for r in p} - {None})) for p in parts]
    return sorted(found)


def test_sessions_match_brute_force(spark):
    draw = random.Random(1)
    hours = [0, 24, 48, 48.0000000003, 72.5, 97, 121.001, 121.002, 300]
    rows = [(draw.choice(["a", "b", "c", None]), i, START + dt.timedelta(hours=draw.choice(hours), microseconds=draw.choice([0, 0, 1])),
             draw.choice([1, 2, None]), draw.choice(["x", "y", None])) for i in range(60)]
    rows += [("d", 100, START, None, None), ("d", 101, START + dt.timedelta(days=1), 5, "x"), ("e", 102, START, 5, "x"), ("e", 103, START + dt.timedelta(days=1, microseconds=1), 5, "x")]
    for gap in (24, 1, 0):
        found = sessions(spark.createDataFrame(rows, LOG_SCHEMA), gap).collect()
        assert sorted(map(tuple, found)) == expected_sessions(rows, dt.timedelta(hours=gap))
    assert sessions(spark.createDataFrame([], LOG_SCHEMA)).count() == 0


def test_late_and_repeated_files_give_the_same_sessions(spark, tmp_path):
    def audit(i, hour, email, storage):
        content = json.dumps({"step1": [{"id": "emailAddress", "value": email}]})
        return {"audit_id": i, "createDate": START + dt.timedelta(hours=hour), "storageId": storage, "field2": "1", "data1": json.dumps({"formStorageId": storage, "content": content})}

    rows = [audit(1, 0, "One@x.org", 1), audit(2, 40, " one@x.org", 2), audit(3, 0, " ", 3), audit(4, 90, "one@x.org", 4), audit(5, 20, "one@x.org ", 1)]
    names = spark.createDataFrame([], PROCESS_AUDIT_SCHEMA).columns

    def land(part):
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in part], PROCESS_AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def catch_up():
        start_submission_log(spark, str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "state"), max_files_per_trigger=1).awaitTermination()
        log = spark.read.schema(LOG_SCHEMA).parquet(str(tmp_path / "log"))
        assert "@" not in str(log.collect())
        return sorted((r.session_id, r.submissions) for r in sessions(log).collect())

    land(rows[:2])
    land(rows[2:4])
    assert catch_up() == [(1, 1), (2, 1), (4, 1)]
    land(rows[4:])
    assert catch_up() == [(1, 2), (4, 1)] == catch_up()


def expected_credit(rows):
    """Credit by solving the expected number of leads anew without each campaign."""
    paths = {}
    for audit_id, at, visitor, campaign in sorted(r for r in rows):
        paths.setdefault(visitor, []).append((at, audit_id, campaign))
    paths = [[c for _, _, c in sorted(p)] for p in paths.values()]
    names = sorted({c for p in paths for c in p})
    steps = np.zeros((len(names) + 1, len(names) + 2))
    for p in paths:
        at = [0, *(names.index(c) + 1 for c in p), len(names) + 1]
        for a, b in zip(at, at[1:]):
            steps[a, b] += 1
    chance = steps / steps.sum(1, keepdims=True)

    def leads(without=None):
        go = chance[:, :-1].copy()
        if without is not None:
            go[:, without] = 0
        return np.linalg.solve(np.eye(len(go)) - go, np.ones(len(go)))[0] - 1

    effect = np.array([leads() - leads(i + 1) for i in range(len(names))])
    return dict(zip(names, effect / effect.sum() * sum(map(len, paths))))


def test_credit_matches_removal_of_each_campaign(spark):
    draw = random.Random(2)
    rows = [(i, START + dt.timedelta(hours=draw.randint(0, 80)), draw.randint(1, 25), draw.choice("aabcdé")) for i in range(120)]
    odd = [(900, None, 1, "a"), (901, START, None, "a"), (902, START, 1, None), (903, START, 1, "Agent")]
    found = {r.utm_campaign_8: r for r in path_credits(spark.createDataFrame(rows + odd, LEADS)).collect()}
    want = expected_credit(rows)
    assert {c: r.credit for c, r in found.items()} == pytest.approx(want)
    assert {c: r.leads for c, r in found.items()} == {c: sum(r[3] == c for r in rows) for c in want}


def test_credit_of_single_leads_and_of_none(spark):
    single = spark.createDataFrame([(i, START, i, "ab"[i % 3 == 0]) for i in range(9)], LEADS)
    assert {r.utm_campaign_8: (r.leads, r.credit) for r in path_credits(single).collect()} == {"a": (6, pytest.approx(6)), "b": (3, pytest.approx(3))}
    assert path_credits(single.limit(0)).count() == 0


def test_combinations_are_shared_and_nothing_is_hidden_needlessly(spark):
    draw = random.Random(3)
    fields = ["f", "g", "h"]
    for k, size in ((3, 150), (5, 60), (2, 40)):
        rows = [(i, draw.choice([None, *range(size // 3)]), draw.choice(["x", "y", "*", None]), draw.choice("pqrstu"), draw.choice("11112") if i % 2 else None) for i in range(size)]
        rows += [(size + i, 1, "only", "one", "visitor") for i in range(9)]
        own = {r[0]: r for r in rows}
        found = with_shared_combinations(spark.createDataFrame(rows, "id bigint, person bigint, f string, g string, h string"), fields, "person", k).collect()
        assert sorted(r.id for r in found) == sorted(own)
        groups = {}
        for r in found:
            assert all(r[f] in ("*", own[r.id][i + 2]) for i, f in enumerate(fields))
            groups.setdefault(tuple(r[f] for f in fields), []).append(own[r.id])

        def persons(part):
            return len({r[1] for r in part} - {None})

        for shown, part in groups.items():
            assert persons(part) >= k
            for i in (i for i in range(3) if shown[i] == "*"):
                for value in {r[i + 2] for r in part} - {"*"}:
                    same, rest = [r for r in part if r[i + 2] == value], [r for r in part if r[i + 2] != value]
                    assert persons(same) < k or (rest and persons(rest) < k)


def test_too_few_visitors_leave_no_row(spark):
    rows = spark.createDataFrame([(i, i % 4, "x") for i in range(20)], "id bigint, person bigint, f string")
    assert with_shared_combinations(rows, ["f"], "person", 5).count() == 0
    shown = with_shared_combinations(rows, ["f"], "person", 4)
    assert [tuple(r) for r in hidden_shares(shown, ["f"]).collect()] == [("f", 0.0)]
