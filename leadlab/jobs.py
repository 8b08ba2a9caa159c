"""Every job by name, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadlab.plans import advice, audit, dataset, delivered, estimates, incremental, insights, leads, reports, visitors
from leadlab.streaming import ingest, sessions

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Job name to function of (spark, data_dir)."""
    modules = (advice, audit, leads, delivered, reports, insights, visitors, estimates, dataset, incremental, ingest, sessions)
    names = {
        advice: ["nearest_campaign_ids", "campaign_rate_periods", "cost_per_lead_interval", "campaign_path_credit"],
        audit: ["extract_form_leads", "search_audit_payloads", "indexed_payload_search", "payload_contains_any", "audit_rows_in_state_window",
                "audit_rows_of_recent_states", "filter_form_id", "drop_denied_audit_columns", "orphan_audit_rows",
                "repeated_submissions", "payload_error_quarantine", "form_field_inventory", "pii_leak_scan"],
        leads: ["decode_payload_envelope", "unpack_form_fields", "drop_denied_form_fields", "join_back_payload",
                "union_form_extracts", "pseudonymize_visitors", "build_lead_table", "campaign_rollup",
                "campaign_spending", "campaign_first_seen", "campaign_lead_counts", "campaign_cohort_split",
                "keep_non_junk_leads", "blackout_leads", "corrupt_leads", "pack_lead_fields", "sample_leads_exact",
                "inject_visitor_sentinel", "inject_campaign_suffix", "inject_blank_dates"],
        delivered: ["load_delivered_leads", "expand_packed_leads", "normalize_missing_values", "deduplicate_leads",
                    "parse_lead_dates", "parse_campaign_dates", "clean_campaign_keys", "find_date_gaps",
                    "clean_marketing_sales", "missing_value_profile"],
        reports: ["lead_summary_by_month", "campaign_cost_effectiveness", "cohort_cost_effectiveness",
                  "unmatched_campaigns", "campaign_id_collisions", "campaign_daily_leads", "visitor_repeat_leads",
                  "lead_source_mix", "campaign_cost_by_start_month", "conflicting_lead_records"],
        insights: ["year_cost_effectiveness", "lead_defect_scorecard", "campaign_launch_speed"],
        visitors: ["visitor_identity_groups", "stable_visitor_codes", "campaign_new_visitors", "reidentification_risk", "anonymous_lead_file"],
        estimates: ["cohort_rate_fit", "approx_distinct_visitors_by_campaign", "approx_top_campaigns",
                    "approx_form_field_cardinality"],
        dataset: ["build_assessment_dataset", "export_marketing_sales_csv", "export_campaigns_csv", "run_sql_file",
                  "snapshot_audit_table", "assessment_dataset_join_back", "damage_answer_key"],
        incremental: ["strict_lead_load"],
        ingest: ["stream_lead_ingest", "stream_campaign_daily_counts"],
        sessions: ["stream_visitor_sessions"],
    }
    return {n: getattr(m, n) for m in modules for n in names[m]}
