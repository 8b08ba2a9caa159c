"""The answer key undoes the damage, repeated submissions multiply, and one bad payload stops a strict load."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlab.plans import leads
from leadlab.plans.audit import extract_leads
from leadlab.plans.incremental import load_leads_if_valid, read_lead_target
from leadlab.sources.tables import read_audit, read_state

HIDDEN = ["createDate", "modifiedDate", "utm_campaign_8", "VisitorId"]


def test_answer_key_restores_the_leads(spark, sf0001):
    table = leads.leads_of(spark, sf0001)
    key = leads.damage(table)
    before = {r.audit_id: tuple(r[c] for c in HIDDEN) for r in table.collect()}
    after = {r.audit_id: tuple(r[c] for c in HIDDEN) for r in leads.corrupt(table).collect()}
    listed: dict = {}
    for r in key.collect():
        assert r.defect not in listed.setdefault(r.audit_id, set())
        listed[r.audit_id].add(r.defect)
        assert tuple(r[c] for c in HIDDEN) == before[r.audit_id]
    assert {i for i, d in listed.items() if "blackout" in d} == set(before) - set(after)
    assert all(after[i] == before[i] for i in set(after) - set(listed))
    assert sum("sentinel" in d for d in listed.values()) == min(5, len(after))
    assert sum("blank_dates" in d for d in listed.values()) == min(500, len(after))


def test_strict_load_keeps_the_old_table_on_a_bad_payload(spark, sf0001, tmp_path):
    audit, state, target = read_audit(spark, sf0001), read_state(spark, sf0001), str(tmp_path / "leads")
    errors = leads.decoded_extract(audit, state).where("payload_error is not null").select("audit_id", "payload_error").collect()
    total = extract_leads(audit, state).count()
    valid = audit.join(spark.createDataFrame(errors, "audit_id bigint, payload_error string"), "audit_id", "left_anti").select(audit.columns)
    first = min(errors)
    assert load_leads_if_valid(audit, state, target).collect() == [(total, len(errors), *first, 0)]
    assert read_lead_target(spark, target) is None
    some = valid.where(F.col("audit_id") % 2 == 0)
    n = load_leads_if_valid(some, state, target).first().loaded
    assert n == read_lead_target(spark, target).count() > 0
    assert load_leads_if_valid(audit, state, target).first().loaded == 0
    assert read_lead_target(spark, target).count() == n
    assert load_leads_if_valid(valid, state, target).first().loaded == total - len(errors) == read_lead_target(spark, target).count()
