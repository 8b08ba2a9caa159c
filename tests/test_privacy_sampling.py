"""Dense visitor codes and exact seeded samples, against brute force."""

from __future__ import annotations

from hashlib import md5
import random

import pytest
from leadlab.operators.privacy import pseudonymized


def test_codes_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, ""), (5, "B"), (6, "a")], "id long, email string")
    with pseudonymized(df, "email", "VisitorId") as coded:
        got = {r.id: r.VisitorId for r in coded.collect()}
        assert "email" not in coded.columns
    assert got == {1: 3, 2: 2, 3: -1, 4: 0, 5: 1, 6: 2}


def test_codes_match_brute_force_across_partitions(spark):
    rng = random.Random(7)
    # Made-up addresses with non-ASCII text, case variants and repeats.
    pool = [f"{rng.choice(['a', 'B', 'é', '玲', 'z'])}{rng.randint(0, 500)}@example.com" for _ in range(3000)]
    rows = [(i, rng.choice(pool) if i % 13 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, email string").repartition(7)
    order = {e: k for k, e in enumerate(sorted({e for _, e in rows if e is not None}))}
    with pseudonymized(df, "email", "code", keep=True) as coded:
        got = {r.id: r.code for r in coded.collect()}
    assert got == {i: (order[e] if e is not None else -1) for i, e in rows}
