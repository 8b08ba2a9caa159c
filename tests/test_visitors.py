"""Who the visitors are, on rows with results worked out by hand. Names, addresses and leads are made up."""

from __future__ import annotations

from itertools import combinations

from leadlab.functions.payload import value_of
from leadlab.plans.leads import decoded_extract, lead_values
from leadlab.sources.tables import read_audit, read_state


def test_lead_values_are_joined_after_decoding(spark, sf0001):
    audit, state = read_audit(spark, sf0001), read_state(spark, sf0001)
    values = lead_values(audit, state, ["firstName", "emailAddress"])
    expected = decoded_extract(audit, state).where("payload_error is null").select(
        "audit_id", value_of("step1", "firstName"), value_of("step1", "emailAddress"))
    assert sorted(map(tuple, values.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Generate")
