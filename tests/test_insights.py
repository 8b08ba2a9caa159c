"""Reports for the analyst's questions, on rows with results worked out by hand. The leads are made up."""

from __future__ import annotations

import datetime

from leadlab.plans.insights import against_year_rate, days_to_leads, defect_shares

SALES = "audit_id bigint, state_id bigint, createDate string, modifiedDate string, storageId bigint, data1 string"


def test_year_rate_is_a_ratio_of_sums(spark):
    rows = [("a", "2021-02-01", 10.0, 1, 10.0), ("b", "2021-03-01", 20.0, 9, 20 / 9), ("c", "2021-04-01", None, 5, None), ("d", "2020-12-31", 99.0, 1, 99.0), ("e", None, 9.0, 1, 9.0)]
    table = spark.createDataFrame(rows, "utm_campaign_8 string, start_date string, amount_spent double, leads bigint, cost_per_lead double").selectExpr("utm_campaign_8", "cast(start_date as timestamp_ntz) as start_date", "amount_spent", "leads", "cost_per_lead")
    found = {r.utm_campaign_8: (r.year_cost_per_lead, r.spend_at_year_rate) for r in against_year_rate(table, 2021).collect()}
    assert found == {"a": (3.0, 3.0), "b": (3.0, 27.0), "c": (3.0, 15.0)}


def test_defect_shares(spark):
    day, good = "2021-05-03 10:00:00", '{"VisitorId": 5, "utm_campaign_8": "a"}'
    rows = [(1, 1, day, day, 1, good), (1, 1, day, day, 1, good), (2, 1, day, " ", 1, '{"VisitorId": -1, "utm_campaign_8": "a "}'),
            (3, 1, day, day, 1, good), (3, 1, day, day, 2, good), (4, 1, "", day, 1, "not json")]
    found = {r.month: tuple(round(x, 3) for x in r[1:]) for r in defect_shares(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {datetime.date(2021, 5, 1): (5, 0.2, 0.2, 0.2, 0.2, 0.4, 0.8), None: (1, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0)}


def test_days_to_leads(spark):
    times = ["2021-01-03 23:00:00"] + ["2021-01-05 01:00:00"] * 9 + ["2021-02-01 00:00:00"] * 3
    clean = spark.createDataFrame([("a", t) for t in times] + [("b", "2020-12-30 00:00:00"), ("b", None), (None, times[0])], "utm_campaign_8 string, t string").selectExpr("utm_campaign_8", "cast(t as timestamp_ntz) as createDate")
    campaigns = spark.createDataFrame([("a ", "2021-01-01 12:00", 1.0), ("a", "2021-01-02 12:00", 1.0), ("b", "2021-01-01 00:00", 1.0), ("c", "2021-01-01 00:00", None)], "utm_campaign_8 string, start_date string, amount_spent double")
    found = {r.utm_campaign_8: tuple(r[2:]) for r in days_to_leads(clean, campaigns).collect()}
    assert found == {"a": (2, 4, None), "b": (-2, None, None), "c": (None, None, None)}
