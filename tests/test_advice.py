"""Suggested ids, periods, cost intervals and grades against brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from leadlab.operators.periods import steady_periods
from leadlab.operators.resampling import resampled_bounds
from leadlab.plans.advice import cost_intervals, rate_periods
from leadlab.plans.grading import graded
from leadlab.plans.leads import LEAD_SCHEMA, corrupt


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if (old := row) else row
        for j, y in enumerate(b, 1):
            row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
    return row[-1]


def test_periods_match_all_divisions():
    def score(counts, cuts):
        parts = [counts[a:b] for a, b in zip(cuts, cuts[1:])]
        return sum(sum(p) * math.log(sum(p) / len(p)) for p in parts if sum(p)) - len(parts) * math.log(len(counts))

    draw = random.Random(5)
    for _ in range(40):
        counts = draw.choices([0, 1, 2, 12], k=draw.randint(1, 9))
        size = len(counts)
        every = [(0, *cuts, size) for n in range(size) for cuts in itertools.combinations(range(1, size), n)]
        best = max(score(counts, c) for c in every)
        want = min((len(c), c) for c in every if score(counts, c) >= best - 1e-9)[1]
        assert steady_periods(np.array(counts)) == [(a, b - 1) for a, b in zip(want, want[1:])], counts


def test_an_outage_is_dated_to_the_day(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [(d, "gap", 20) for i, d in enumerate(days) if not 30 <= i < 36] + [(d, "steady", 5) for d in days] + [(days[3], "once", 2)]
    found = {}
    for r in rate_periods(spark.createDataFrame(rows, "day date, utm_campaign_8 string, leads bigint")).collect():
        found.setdefault(r.utm_campaign_8, []).append((r.start_day, r.end_day, r.leads))
    assert sorted(found["gap"]) == [(days[0], days[29], 600), (days[30], days[35], 0), (days[36], days[59], 480)]
    assert found["steady"] == [(days[0], days[59], 300)] and found["once"] == [(days[3], days[3], 2)]


def test_bounds_hold_for_many_draws():
    draw = np.random.default_rng(6)
    for sizes, groups, drawn in (([1], [4], 50), ([1, 2, 7], [30, 5, 1], 1000), ([1, 3], [500, 40], 600), ([3], [10], 10)):
        share = np.append(groups, drawn - sum(groups)) / drawn
        sums = draw.multinomial(drawn, share, 100_000)[:, :-1] @ sizes
        low, high = resampled_bounds(np.array(sizes), np.array(groups), drawn)
        assert (sums < low).mean() < 0.03 and (sums > high).mean() < 0.03
        assert (sums <= low).mean() > 0.02 and (sums >= high).mean() > 0.02


def test_cost_intervals_scale_with_spend(spark):
    visits = [("A", i % 90) for i in range(120)] + [("B", None)] * 40 + [("C", 5), (None, 700), ("D", 8)]
    leads = spark.createDataFrame(visits, "utm_campaign_8 string, VisitorId bigint")
    spend = [("A", "2021-01-01 00:00", 240.0), ("B", "2021-01-01 00:00", 40.0), ("C", "2021-01-01 00:00", 10.0), ("D", "2021-01-01 00:00", None), ("E", "2021-01-01 00:00", 1.0)]
    schema = "utm_campaign_8 string, start_date string, amount_spent double"
    found = {r.utm_campaign_8: r for r in cost_intervals(leads, spark.createDataFrame(spend, schema)).collect()}
    assert set(found) == {"A", "B", "C"} and found["A"].cost_per_lead == 2 and found["A"].low < 2 < found["A"].high and found["C"].high is None
    double = spark.createDataFrame([(c, d, 2 * x if x else x) for c, d, x in spend], schema)
    for r in cost_intervals(leads, double).collect():
        assert (r.low, r.cost_per_lead) == (2 * found[r.utm_campaign_8].low, 2 * found[r.utm_campaign_8].cost_per_lead)


def test_grades_of_perfect_careless_and_lost_submissions(spark, tmp_path):
    day = dt.datetime(2021, 6, 1)
    rows = [(i, 1, i, day, day, " C1" if i % 2 else None, {}, i % 7 - 1) for i in range(5000)] + [(9000, 1, 1, dt.datetime(2021, 3, 5), day, "C", {}, 3)]
    spark.createDataFrame(rows, LEAD_SCHEMA).write.parquet(str(tmp_path / "leads"))
    leads = spark.read.schema(LEAD_SCHEMA).parquet(str(tmp_path / "leads"))
    perfect = leads.withColumn("utm_campaign_8", F.trim("utm_campaign_8"))

    def grades(submission):
        found = {r.defect: tuple(r)[1:] for r in graded(submission, leads).collect()}
        assert all(n == sum(rest) for n, *rest in found.values())
        return found

    found = grades(perfect)
    assert {d: found[d][0] for d in ("sentinel", "suffix", "blank_dates")} == {"sentinel": 5, "suffix": 4000, "blank_dates": 500}
    assert all(n == right for n, right, _, _ in found.values())
    careless = grades(corrupt(leads))
    assert careless["blank_dates"][1] == 500 and 0 < careless["suffix"][2] <= 4000
    assert all(n == lost for n, _, _, lost in grades(perfect.limit(0)).values())
    assert all(n == wrong for n, _, wrong, _ in grades(perfect.union(perfect)).values())
