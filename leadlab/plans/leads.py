"""The lead table and everything derived from it.

``write_lead_table`` extracts the lead form's audit rows, decodes their
payloads in place, removes personal and redundant fields and replaces the
e-mail address with a dense visitor code. The campaign rollup, synthetic
spend, defect injection and packing all start from the written table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.dates import ts
from leadlab.functions.payload import decode_envelope, fields_map, kept_fields, valid_payloads, value_of
from leadlab.functions.text import is_in
from leadlab.operators.aggregates import count_by, first_seen
from leadlab.operators.packing import pack_fields
from leadlab.operators.privacy import pseudonymized
from leadlab.operators.relational import blackout, filter_equals, semi_join, split_at, update_from
from leadlab.operators.sampling import (
    inject_blanks, inject_suffix, inject_value, noisy_measure, sample_predicate, sample_predicates,
)
from leadlab.plans.audit import extract_leads, states_created_between
from leadlab.session import persisted, scratch_path
from leadlab.sources.tables import read_audit, read_state

LEAD_COLUMNS = ("audit_id", "state_id", "storageId", "createDate", "modifiedDate",
                "utm_campaign_8", "fields", "VisitorId")
LEAD_SCHEMA = ("audit_id bigint, state_id bigint, storageId bigint, createDate timestamp_ntz, "
               "modifiedDate timestamp_ntz, utm_campaign_8 string, fields map<string,string>, VisitorId bigint")


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------

def decoded_extract(audit: DataFrame, state: DataFrame, form_id: str = config.LEAD_FORM_ID,
                    since: str = config.STATE_SINCE) -> DataFrame:
    """The lead extract with its payloads decoded (``step1``, ``payload_error``)."""
    cols = ["audit_id", "state_id", "storageId", "field2", "createDate", "modifiedDate", "data1"]
    return decode_envelope(extract_leads(audit.select(*cols), state, form_id, since))


def lead_values(audit: DataFrame, state: DataFrame, fields: Sequence[str], form_id: str = config.LEAD_FORM_ID,
                since: str = config.STATE_SINCE) -> DataFrame:
    """``audit_id`` and the values of some form fields for every valid row of the lead extract.

    Payloads are decoded before the process instances are joined, so that the join
    shuffles these values alone. An inner join, since Spark would move a semi join below the decoding.
    """
    rows = valid_payloads(filter_equals(audit.select("audit_id", "state_id", "field2", "data1"), "field2", form_id))
    values = rows.select("audit_id", "state_id", *(value_of("step1", f).alias(f) for f in fields))
    return values.join(states_created_between(state, since).select("state_id").distinct(), "state_id").drop("state_id")


def clean_submissions(decoded: DataFrame, deny: Sequence[str] = config.FORM_DENY,
                      campaign_field: str = config.CAMPAIGN_FIELD,
                      email_field: str = config.EMAIL_FIELD, keep_invalid: bool = False) -> DataFrame:
    """Valid decoded rows as leads: campaign id and e-mail pulled out, denied fields removed.

    The e-mail address is kept in the ``_email`` column only until the
    visitor code replaces it. With ``keep_invalid`` the invalid rows stay,
    with their ``payload_error`` and null fields.
    """
    rows = decoded if keep_invalid else decoded.where(F.col("payload_error").isNull())
    steps = "step1"
    kept = kept_fields(steps, list(deny) + [campaign_field])
    cols = ["audit_id", "state_id", "storageId", "createDate", "modifiedDate"]
    return rows.select(
        *cols, *(["payload_error"] if keep_invalid else []),
        value_of(steps, campaign_field).alias("utm_campaign_8"),
        kept.alias("fields"),
        value_of(steps, email_field).alias("_email"),
    )


def write_lead_table(audit: DataFrame, state: DataFrame, out_dir: str, form_id: str = config.LEAD_FORM_ID,
                     since: str = config.STATE_SINCE, deny: Sequence[str] = config.FORM_DENY,
                     quarantine: bool = True) -> None:
    """Write the pseudonymized lead table to ``out_dir/leads`` and the
    undecodable extract rows to ``out_dir/quarantine``.

    Leads have ``LEAD_COLUMNS``; the quarantine has ``audit_id`` and
    ``reason``. ``VisitorId`` is the address's dense rank among the distinct
    addresses of the leads (exact text, code-point order), or -1 for a lead
    without one. Only ids, errors and addresses are cached between the passes;
    the form fields are decoded for the final write alone. Neither output holds
    a denied field or an address. Without ``quarantine`` only the lead table is
    written.
    """
    decoded = decoded_extract(audit, state, form_id, since)
    compact = clean_submissions(decoded, deny, keep_invalid=True)
    with persisted(compact.select("audit_id", "payload_error", "_email")) as rows:
        if quarantine:
            rows.where(F.col("payload_error").isNotNull()).select(
                "audit_id", F.col("payload_error").alias("reason")).write.parquet(
                f"{out_dir}/quarantine")
        valid = compact.where(F.col("payload_error").isNull()).drop("payload_error")
        addresses = rows.where(F.col("payload_error").isNull())
        with pseudonymized(valid, "_email", "VisitorId", values=addresses) as leads:
            leads.select(*LEAD_COLUMNS).write.parquet(f"{out_dir}/leads")


def campaign_rollup_of(leads: DataFrame, cutoff: str = config.COHORT_CUTOFF,
                       junk: Sequence[str] = config.JUNK_CAMPAIGNS) -> DataFrame:
    """Per real campaign: first lead time, lead count and cohort, in one aggregation."""
    real = leads.where(F.col("utm_campaign_8").isNotNull() & ~F.col("utm_campaign_8").isin(list(junk)))
    agg = real.groupBy("utm_campaign_8").agg(
        F.min("createDate").alias("start_date"),
        F.count(F.lit(1)).alias("lead_count"),
    )
    return agg.withColumn("cohort", split_at("start_date", cutoff))


def spend_of(rollup: DataFrame, seed: int = config.DEFAULT_SEED, rates: dict | None = None,
             jitter: float = config.SPEND_JITTER) -> DataFrame:
    """Synthetic spend per campaign: lead_count x cohort rate x a seeded factor in [1-j, 1+j).

    The factor is a hash of the seed and the campaign id, so it does not
    depend on partitioning or on the other campaigns.
    """
    rates = rates or config.COHORT_RATES
    rate = F.when(F.col("cohort") == "early", F.lit(rates["early"])).when(
        F.col("cohort") == "late", F.lit(rates["late"]))
    return noisy_measure(rollup, "lead_count", rate, "utm_campaign_8", jitter, seed, "spend", "amount_spent")


def defect_samples(kept: DataFrame, seed: int, key: str = "audit_id", sentinel_rows: int = config.SENTINEL_ROWS,
                   suffix_rows: int = config.SUFFIX_ROWS, blank_rows: int = config.BLANK_DATE_ROWS,
                   junk: Sequence[str] = config.JUNK_CAMPAIGNS) -> dict[str, Column]:
    """Which of the leads left after the blackout get each defect, as boolean Columns by defect name."""
    return sample_predicates(kept, key, seed, {
        "sentinel": (sentinel_rows, "sentinel", None),
        "suffix": (suffix_rows, "suffix", ~is_in(F.col("utm_campaign_8"), junk)),
        "blank_dates": (blank_rows, "blank_dates", None),
    })


def corrupt(leads: DataFrame, seed: int = config.DEFAULT_SEED, key: str = "audit_id", hits: bool = False) -> DataFrame:
    """Damage a lead table: blackout, sentinel visitor codes, campaign-id suffix, blank dates.

    The three samples are drawn independently from the rows left after the
    blackout and may overlap. ``key`` tells the leads apart; ``hits`` adds columns
    that say which sample a lead is in. ``leads`` should be materialized (a written table or checkpoint): the samples count and scan it.
    """
    kept = blackout(leads, "createDate", *config.BLACKOUT)
    hit = defect_samples(kept, seed, key)
    c = F.col
    out = kept.withColumns({
        "VisitorId": F.when(hit["sentinel"], F.lit(config.SENTINEL_VISITOR).cast("bigint")).otherwise(c("VisitorId")),
        "utm_campaign_8": F.when(hit["suffix"], F.concat(c("utm_campaign_8"), F.lit(config.SUFFIX))).otherwise(c("utm_campaign_8")),
        "createDate": F.when(~hit["blank_dates"], c("createDate")),
        "modifiedDate": F.when(~hit["blank_dates"], c("modifiedDate")),
    })
    return out.withColumns({"sentinel_hit": hit["sentinel"], "suffix_hit": hit["suffix"], "blank_hit": hit["blank_dates"]}) if hits else out


def damage(leads: DataFrame, seed: int = config.DEFAULT_SEED) -> DataFrame:
    """What ``corrupt`` does to each lead: a row for each defect, with the lead's values before it.

    A lead that the blackout removes has that one row; any other has up to
    three. Leads without a row are undamaged.
    """
    kept = blackout(leads, "createDate", *config.BLACKOUT)
    hit = defect_samples(kept, seed)
    low, high = (ts(t) for t in config.BLACKOUT)
    stays = F.coalesce((F.col("createDate") < low) | (F.col("createDate") > high), F.lit(False))
    defects = F.when(stays, F.array_compact(F.array(*[F.when(h, F.lit(name)) for name, h in hit.items()])))
    return leads.select("audit_id", F.explode(F.coalesce(defects, F.array(F.lit("blackout")))).alias("defect"),
                        "createDate", "modifiedDate", "utm_campaign_8", "VisitorId")


def pack(leads: DataFrame) -> DataFrame:
    """Fold form fields, campaign id, visitor code and submission id into ``data1`` text."""
    packed = pack_fields(leads, "fields", ["utm_campaign_8"], ["VisitorId", "storageId"], "data1",
                         keep=["storageId"])
    return packed.select("audit_id", "state_id", "createDate", "modifiedDate", "storageId", "data1")


# ---------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def build_lead_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     quarantine: bool = True) -> DataFrame:
    """Write the pseudonymized lead table and its quarantine; return the lead table.

    ``out_dir`` receives ``leads/`` and ``quarantine/``; by default a new
    folder below the shared folder. Only those two tables are written, and
    neither holds a denied field or an address.
    """
    out = out_dir or scratch_path(spark, "lead_table")
    write_lead_table(read_audit(spark, data_dir), read_state(spark, data_dir), out,
                     quarantine=quarantine)
    return spark.read.schema(LEAD_SCHEMA).parquet(f"{out}/leads")


def leads_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead table of the tables in ``data_dir``, built once into the shared
    folder and read from there, so that later steps never decode again."""
    return build_lead_table(spark, data_dir, quarantine=False)


def campaign_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, times and campaign id of every lead, straight from the audit rows.

    Jobs that need no form fields and no visitor codes start here: nothing is
    ranked or written.
    """
    decoded = decoded_extract(read_audit(spark, data_dir), read_state(spark, data_dir))
    return decoded.where(F.col("payload_error").isNull()).select(
        "audit_id", "createDate", "modifiedDate", value_of("step1", config.CAMPAIGN_FIELD).alias("utm_campaign_8"))


def sampled_leads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Some columns of ``campaign_leads``, written once, for samples that scan them several times."""
    path = scratch_path(spark, "sampled_leads")
    campaign_leads(spark, data_dir).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def pseudonymize_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor code of every valid lead-extract row; the address itself is dropped."""
    return leads_of(spark, data_dir).select("audit_id", "VisitorId")


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real campaign: first lead, lead count and early or late cohort."""
    return campaign_rollup_of(campaign_leads(spark, data_dir))


def campaign_spending(spark: SparkSession, data_dir: str, seed: int = config.DEFAULT_SEED,
                      out_dir: str | None = None) -> DataFrame:
    """Write and return the synthetic campaign spend table (id, start date, spend)."""
    out = out_dir or scratch_path(spark, "campaigns")
    spend = spend_of(campaign_rollup_of(campaign_leads(spark, data_dir)), seed)
    spend.select("utm_campaign_8", "start_date", "amount_spent").write.parquet(out)
    return spark.read.parquet(out)


def campaign_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest lead time of every non-null campaign id value, junk labels included."""
    return first_seen(campaign_leads(spark, data_dir), "utm_campaign_8", "createDate", "first_seen")


def campaign_lead_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per non-null campaign id value, junk labels included."""
    return count_by(campaign_leads(spark, data_dir), "utm_campaign_8", "audit_id", "lead_count")


def campaign_cohort_split(spark: SparkSession, data_dir: str, cutoff: str = config.COHORT_CUTOFF) -> DataFrame:
    """Every campaign id value (null and junk included) with its first lead and cohort."""
    leads = campaign_leads(spark, data_dir)
    first = leads.groupBy("utm_campaign_8").agg(F.min("createDate").alias("first_lead"))
    return first.withColumn("cohort", split_at("first_lead", cutoff))


def keep_non_junk_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose campaign id is null or not a junk label."""
    leads = campaign_leads(spark, data_dir)
    return leads.where(~is_in(F.col("utm_campaign_8"), config.JUNK_CAMPAIGNS)).select("audit_id", "utm_campaign_8")


def blackout_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads outside the March 2021 blackout (a null time is removed too)."""
    return blackout(campaign_leads(spark, data_dir), "createDate", *config.BLACKOUT).select("audit_id", "createDate")


def corrupt_leads(spark: SparkSession, data_dir: str, seed: int = config.DEFAULT_SEED) -> DataFrame:
    """The lead table after the blackout and the three seeded defects."""
    return corrupt(leads_of(spark, data_dir), seed).select(*LEAD_COLUMNS)


def pack_lead_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with form fields, campaign, visitor code and submission id packed into ``data1``."""
    return pack(leads_of(spark, data_dir))


def sample_leads_exact(spark: SparkSession, data_dir: str, n: int = config.SUFFIX_ROWS,
                       seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, leads) distinct leads, chosen repeatably by seeded hash."""
    leads = sampled_leads(spark, data_dir, "audit_id")
    return leads.where(sample_predicate(leads, n, "audit_id", seed, "sample"))


def inject_visitor_sentinel(spark: SparkSession, data_dir: str, n: int = config.SENTINEL_ROWS,
                            seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Every lead, with the visitor code set to 0 in min(n, leads) sampled leads."""
    leads = leads_of(spark, data_dir).select("audit_id", "VisitorId")
    return inject_value(leads, "VisitorId", config.SENTINEL_VISITOR, n, "audit_id", seed, "sentinel", "hit")


def inject_campaign_suffix(spark: SparkSession, data_dir: str, n: int = config.SUFFIX_ROWS,
                           suffix: str = config.SUFFIX, seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Every lead, with ``suffix`` appended to the campaign id of min(n, eligible) sampled non-junk leads."""
    leads = sampled_leads(spark, data_dir, "audit_id", "utm_campaign_8")
    eligible = ~is_in(F.col("utm_campaign_8"), config.JUNK_CAMPAIGNS)
    return inject_suffix(leads, "utm_campaign_8", suffix, n, eligible, "audit_id", seed, "suffix", "hit")


def inject_blank_dates(spark: SparkSession, data_dir: str, n: int = config.BLANK_DATE_ROWS,
                       seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Every lead, with both dates null in min(n, leads) sampled leads."""
    leads = sampled_leads(spark, data_dir, "audit_id", "createDate", "modifiedDate")
    return inject_blanks(leads, ["createDate", "modifiedDate"], n, "audit_id", seed, "blank_dates", "hit")


def drop_denied_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid payload's fields without the 13 personal or redundant ones."""
    d = valid_payloads(read_audit(spark, data_dir).select("audit_id", "data1"))
    return d.select("audit_id", kept_fields("step1", config.FORM_DENY).alias("fields"))


def unpack_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid payload as a field map, with its sorted field ids and submission id."""
    d = valid_payloads(read_audit(spark, data_dir).select("audit_id", "data1")).select(
        "audit_id", F.col("form_storage_id").alias("storageId"), fields_map("step1").alias("fields"))
    return d.withColumn("field_ids", F.array_sort(F.map_keys("fields")))


def decode_payload_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit row's payload decoded into submission id and field pairs, with validity."""
    d = decode_envelope(read_audit(spark, data_dir).select("audit_id", "data1"))
    return d.select("audit_id", "form_storage_id", "step1", F.col("payload_error").isNull().alias("valid"))


def join_back_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows joined to decoded payloads by submission id, as a pairwise join does.

    k audit rows sharing a submission id give k x k rows: this reproduces
    the multiplication a naive join-back causes, for inspection.
    """
    audit, state = read_audit(spark, data_dir), read_state(spark, data_dir)
    left = extract_leads(audit.select("audit_id", "state_id", "storageId", "field2"), state).select("audit_id", "storageId")
    decoded = decoded_extract(audit, state)
    right = decoded.where(F.col("payload_error").isNull()).select(
        F.col("audit_id").alias("payload_audit_id"), F.col("form_storage_id").alias("_key"),
        fields_map("step1").alias("fields"))
    joined = left.join(right, left["storageId"] == right["_key"], "left")
    return joined.select("audit_id", "payload_audit_id", "storageId", "fields")


def union_form_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded leads (form 1413) and feedback (form 1402) in one table, each with its own field.

    Both forms are read and decoded in one pass; a form's rows have null in
    the other form's column.
    """
    field_of = {"1413": "programme_interest_3", "1402": "feedback_score_1"}
    audit = read_audit(spark, data_dir).select("audit_id", "state_id", "field2", "data1").where(F.col("field2").isin(list(field_of)))
    rows = valid_payloads(semi_join(audit, states_created_between(read_state(spark, data_dir), config.STATE_SINCE), "state_id"))
    return rows.select("audit_id", "field2", *(
        F.when(F.col("field2") == form, value_of("step1", field)).alias(field) for form, field in field_of.items()))


def patch_campaigns(leads: DataFrame, patch: DataFrame) -> DataFrame:
    """Leads' campaign ids overwritten by a patch's non-null values, never adding rows."""
    return update_from(leads.select("audit_id", "utm_campaign_8"), patch, "audit_id")
