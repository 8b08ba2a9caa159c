"""Properties of whole jobs on the small test tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadlab import config
from leadlab.plans import estimates, leads
from leadlab.plans.duckdb_sql import statements
from tests.compare import duck


@pytest.fixture(scope="module")
def lead_rows(spark, sf001):
    return leads.build_lead_table(spark, sf001)


def test_no_denied_field_or_address_survives(spark, sf001, lead_rows):
    fields = lead_rows.select(F.explode("fields")).collect()
    assert not {k for k, _ in fields} & set(config.FORM_DENY)
    assert not any(v and "@" in v for _, v in fields)
    packed = leads.pack(lead_rows).collect()
    for r in packed:
        obj = json.loads(r.data1)
        assert not set(obj) & set(config.FORM_DENY)
        assert not any(isinstance(v, str) and "@" in v for v in obj.values())


def test_visitor_codes_are_dense(lead_rows):
    codes = sorted({r.VisitorId for r in lead_rows.select("VisitorId").collect()} - {-1})
    assert codes == list(range(len(codes)))


def test_spend_per_lead_within_cohort_bounds(spark, sf001, lead_rows):
    rollup = leads.campaign_rollup_of(lead_rows)
    spend = leads.spend_of(rollup).collect()
    assert spend
    for r in spend:
        ratio = r.amount_spent / r.lead_count
        lo, hi = (3, 5) if r.cohort == "early" else (6, 10)
        assert lo <= ratio < hi
    fit = {r.cohort: r.rate for r in estimates.rate_fit(leads.spend_of(rollup)).collect()}
    assert 3 <= fit["early"] < 5 and 6 <= fit["late"] < 10


def test_spend_does_not_depend_on_partitioning(lead_rows):
    a = {r.utm_campaign_8: r.amount_spent for r in leads.spend_of(leads.campaign_rollup_of(lead_rows)).collect()}
    b = {r.utm_campaign_8: r.amount_spent
         for r in leads.spend_of(leads.campaign_rollup_of(lead_rows.repartition(5))).collect()}
    assert a == b


def test_corrupt_counts(lead_rows):
    out = leads.corrupt(lead_rows, hits=True)
    kept = lead_rows.where((F.col("createDate") < "2021-03-01") | (F.col("createDate") > "2021-03-31 00:00:00"))
    n = kept.count()
    eligible = kept.where(F.col("utm_campaign_8").isNull()
                          | ~F.col("utm_campaign_8").isin(*config.JUNK_CAMPAIGNS)).count()
    agg = out.agg(F.count("*").alias("n"), F.count_if("sentinel_hit").alias("s"),
                  F.count_if("suffix_hit").alias("x"), F.count_if("blank_hit").alias("b")).first()
    assert (agg.n, agg.s, agg.x, agg.b) == (n, min(5, n), min(4000, eligible), min(500, n))


def test_sketch_estimates_within_five_percent(spark, sf001, lead_rows):
    con = duck(sf001)
    exact = {r[0]: r[1] for r in con.sql(statements()["build_lead_table"].replace(
        "SELECT audit_id, state_id, storageId, createDate, modifiedDate, utm_campaign_8, fields, VisitorId FROM leads",
        "SELECT utm_campaign_8, count(DISTINCT VisitorId) FILTER (WHERE VisitorId <> -1) FROM leads "
        "WHERE utm_campaign_8 IS NOT NULL AND utm_campaign_8 NOT IN ('Agent', 'placeholder', '') GROUP BY 1"
    )).fetchall()}
    est = {r.utm_campaign_8: r.visitors for r in estimates.distinct_visitors_estimate(lead_rows).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_field_cardinality_within_five_percent(spark, sf001):
    from leadlab.sources.tables import read_audit
    from leadlab.plans.audit import field_pairs
    audit = read_audit(spark, sf001).where(F.col("field2") == "1413")
    exact = {r.field_id: r.n for r in field_pairs(audit, ("audit_id",)).groupBy("field_id")
             .agg(F.count_distinct("value").alias("n")).collect()}
    est = {r.field_id: r.distinct_values for r in estimates.field_cardinality_estimate(read_audit(spark, sf001)).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from leadlab.__main__ import main
    from leadlab.jobs import all_jobs

    assert len(all_jobs()) >= 60
    out = str(tmp_path / "rollup")
    main(["campaign_rollup", sf0001, out])
    assert spark.read.parquet(out).columns == ["utm_campaign_8", "start_date", "lead_count", "cohort"]


def test_packed_leads_parse_back_to_the_lead_table(lead_rows):
    packed = {r.audit_id: r for r in leads.pack(lead_rows).collect()}
    for r in lead_rows.collect():
        p = packed[r.audit_id]
        expected = {**(r.fields or {}), "utm_campaign_8": r.utm_campaign_8, "VisitorId": r.VisitorId,
                    "storageId": r.storageId}
        assert json.loads(p.data1) == expected
        assert (p.state_id, p.createDate, p.modifiedDate, p.storageId) == (
            r.state_id, r.createDate, r.modifiedDate, r.storageId)


def test_amounts_are_summed_unrounded(spark):
    from leadlab.plans.reports import spend_by_campaign

    rows = [("a", "2021-01-01 00:00", 1.0123456789), ("a ", "2021-02-01 00:00", 2.0), ("b", "2021-01-01 00:00", None)]
    found = {r.utm_campaign_8: r.amount_spent for r in spend_by_campaign(spark.createDataFrame(rows, "utm_campaign_8 string, start_date string, amount_spent double")).collect()}
    assert found == {"a": 3.0123456789, "b": None}


def test_rate_of_very_large_campaigns(spark):
    from leadlab.plans.estimates import rate_fit

    rows = [("early", 10_000_000_000, 4e10), ("early", 5, 20.0), ("late", 2, 16.0)]
    found = {r.cohort: r.rate for r in rate_fit(spark.createDataFrame(rows, "cohort string, lead_count bigint, amount_spent double")).collect()}
    assert abs(found["early"] - 4) < 1e-9 and found["late"] == 8


def test_small_groups_are_estimated_within_five_percent(spark):
    from pyspark.sql import functions as F

    from leadlab.plans.estimates import distinct_visitors_estimate

    leads = spark.range(30_000).select((F.col("id") % 2000).cast("string").alias("utm_campaign_8"), F.col("id").alias("VisitorId"))
    assert distinct_visitors_estimate(leads).where("abs(visitors - 15) > 0.75").count() == 0
