"""Jobs over the raw audit log: extracts, searches and data-quality checks.

Every job reads ``process_audit`` (and ``process_state`` where the process
instance matters) from a folder of Parquet tables with declared schemas.
Filters on plain columns come first so that Spark hands them to the Parquet
scan; JSON is parsed only for the rows that survive them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.dates import ts
from leadlab.functions.payload import decode_envelope
from leadlab.functions.text import contains_any_literal, distinct_key, email_like, phone_like
from leadlab.operators.relational import (
    drop_fields, filter_between, filter_equals, filter_since, semi_join,
)
from leadlab.session import scratch_path
from leadlab.sources.tables import SCHEMAS, read_audit, read_campaigns, read_state, table_path
from leadlab.sources.text_index import files_with_any, update_index


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------

def states_created_between(state: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Process instances created in [lo, hi]; an open end is unbounded, a null time never matches."""
    if lo is not None and hi is not None:
        return filter_between(state, "createDate", lo, hi)
    if lo is not None:
        return filter_since(state, "createDate", lo)
    if hi is not None:
        return state.where(F.col("createDate") <= ts(hi))
    return state.where(F.col("createDate").isNotNull())


def extract_leads(audit: DataFrame, state: DataFrame, form_id: str = config.LEAD_FORM_ID,
                  since: str = config.STATE_SINCE) -> DataFrame:
    """Audit rows of one form whose process instance was created at or after ``since``.

    The time filter applies to the process instance, not to the audit row.
    A null or unknown ``state_id`` excludes the row. Written as a filter and
    a left semi join, so each audit row appears at most once.
    """
    return semi_join(filter_equals(audit, "field2", form_id), states_created_between(state, since), "state_id")


def search_audit(audit: DataFrame, state: DataFrame, needles: Sequence[str],
                 lo: str = config.SEARCH_WINDOW[0], hi: str = config.SEARCH_WINDOW[1]) -> DataFrame:
    """Audit rows of any form whose raw payload mentions a needle (literal,
    case ignored) and whose process instance was created in [lo, hi]."""
    hits = audit.where(contains_any_literal(F.col("data1"), needles, ignore_case=True))
    return semi_join(hits, states_created_between(state, lo, hi), "state_id")


def with_state_created(audit: DataFrame, state: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Audit rows whose instance was created in [lo, hi], with that time as ``state_created``.

    ``state_id`` is unique in the state table, so the inner join keeps each
    audit row at most once.
    """
    s = states_created_between(state, lo, hi).select("state_id", F.col("createDate").alias("state_created"))
    return audit.where(F.col("state_id").isNotNull()).join(s, "state_id", "inner")


def top_spend_campaigns(campaigns: DataFrame, k: int = 2) -> list[str]:
    """The ``k`` campaign ids with the largest spend (ties by smaller id; null spend never chosen)."""
    rows = (campaigns.where(F.col("amount_spent").isNotNull() & F.col("utm_campaign_8").isNotNull())
            .orderBy(F.col("amount_spent").desc(), F.col("utm_campaign_8").asc())
            .select("utm_campaign_8").limit(k).collect())
    return [r[0] for r in rows]


def matched_needles(audit: DataFrame, needles: Sequence[str]) -> DataFrame:
    """``audit_id``, ``field2`` and the sorted list of needles each payload contains (case ignored)."""
    low = F.lower(F.col("data1"))
    arr = F.array(*[F.when(low.contains(F.lit(n.lower())), F.lit(n)) for n in sorted(set(needles))])
    out = audit.where(contains_any_literal(F.col("data1"), needles)).select(
        "audit_id", "field2", F.array_compact(arr).alias("matched"))
    return out


def orphans(audit: DataFrame, state: DataFrame) -> DataFrame:
    """Audit rows whose ``state_id`` is null or names no process instance."""
    a = audit.select("audit_id", "state_id", "field2")
    reason = F.when(F.col("state_id").isNull(), "null_state").otherwise("no_state")
    return a.join(state.select("state_id"), "state_id", "left_anti").select(
        "audit_id", "state_id", "field2", reason.alias("reason"))


def repeated(audit: DataFrame) -> DataFrame:
    """Submissions (``storageId``) recorded by two or more audit rows.

    Distinct payloads are counted by ``distinct_key`` rather than the text
    itself, so the distinct step shuffles a 64-character digest instead of
    payloads of up to tens of kilobytes.
    """
    h = distinct_key(F.col("data1"))
    return (audit.where(F.col("storageId").isNotNull())
            .groupBy("storageId")
            .agg(F.count(F.lit(1)).alias("audit_rows"),
                 F.min("audit_id").alias("first_audit_id"),
                 F.max("audit_id").alias("last_audit_id"),
                 F.min("createDate").alias("first_create"),
                 F.max("createDate").alias("last_create"),
                 F.count_distinct(F.when(F.col("data1").isNotNull(), h)).alias("distinct_payloads"))
            .where(F.col("audit_rows") >= 2))


def payload_errors(audit: DataFrame) -> DataFrame:
    """Audit rows whose payload is not valid, with the first reason that applies."""
    return (decode_envelope(audit.select("audit_id", "field2", "data1"))
            .where(F.col("payload_error").isNotNull())
            .select("audit_id", "field2", F.col("payload_error").alias("reason")))


def field_pairs(audit: DataFrame, keep: Sequence[str] = ("audit_id", "field2")) -> DataFrame:
    """One row per step1 pair of every valid payload: ``keep`` columns, ``field_id``, ``value``."""
    d = decode_envelope(audit.select(*set(keep) | {"data1"}))
    d = d.where(F.col("payload_error").isNull())
    return d.select(*keep, F.inline("step1")).withColumnRenamed("id", "field_id")


def field_inventory(audit: DataFrame) -> DataFrame:
    """Per form and field id: submissions carrying it, non-empty ones, distinct values.

    Distinct values are counted by ``distinct_key``, so free-text answers
    of many kilobytes are not shuffled whole for the distinct step.
    """
    pairs = field_pairs(audit, ("field2",))
    return pairs.groupBy("field2", "field_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("value").isNotNull() & (F.col("value") != "")).alias("non_empty"),
        F.count_distinct(distinct_key(F.col("value"))).alias("distinct_values"),
    )


def pii_scan(audit: DataFrame, deny: Sequence[str] = config.FORM_DENY) -> DataFrame:
    """Per field id, how many values look like e-mail addresses or phone numbers."""
    pairs = field_pairs(audit, ("audit_id",))
    counted = pairs.groupBy("field_id").agg(
        F.count_if(email_like(F.col("value"))).alias("email_like"),
        F.count_if(phone_like(F.col("value"))).alias("phone_like"),
    ).where((F.col("email_like") > 0) | (F.col("phone_like") > 0))
    return counted.withColumn("denied", F.col("field_id").isin(list(deny)))


# ---------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def extract_form_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of lead form 1413 whose process instance was created on or after 2021-01-01."""
    return extract_leads(read_audit(spark, data_dir), read_state(spark, data_dir))


def search_audit_payloads(spark: SparkSession, data_dir: str, needles: Sequence[str] | None = None) -> DataFrame:
    """Audit rows of any form that mention either of the two biggest-spend campaigns,
    for process instances created 1-15 October 2021."""
    if needles is None:
        needles = top_spend_campaigns(read_campaigns(spark, data_dir))
    return search_audit(read_audit(spark, data_dir), read_state(spark, data_dir), needles)


def indexed_payload_search(spark: SparkSession, data_dir: str, needles: Sequence[str] | None = None,
                           index: str | None = None) -> DataFrame:
    """The rows of ``search_audit_payloads``, read only from the files whose payloads can mention a needle.

    ``index`` is the folder of the payload index, which first learns the files that are new since its
    last use; by default a new folder below the shared folder.
    """
    if needles is None:
        needles = top_spend_campaigns(read_campaigns(spark, data_dir))
    index, path = index or scratch_path(spark, "payload_index"), table_path(data_dir, "process_audit")
    update_index(spark, path, SCHEMAS["process_audit"], "data1", index)
    files = files_with_any(spark, path, index, needles)
    reader = spark.read.schema(SCHEMAS["process_audit"])
    audit = reader.parquet(*files) if files else reader.parquet(path).limit(0)
    return search_audit(audit, read_state(spark, data_dir), needles)


def payload_contains_any(spark: SparkSession, data_dir: str, needles: Sequence[str] | None = None) -> DataFrame:
    """Audit rows whose raw payload contains any of the codes, with the codes found."""
    if needles is None:
        needles = top_spend_campaigns(read_campaigns(spark, data_dir))
    return matched_needles(read_audit(spark, data_dir), needles)


def audit_rows_in_state_window(spark: SparkSession, data_dir: str, lo: str = config.SEARCH_WINDOW[0],
                               hi: str = config.SEARCH_WINDOW[1]) -> DataFrame:
    """Audit rows of any form whose process instance was created within [lo, hi]."""
    audit = read_audit(spark, data_dir).select("audit_id", "state_id", "field2")
    return with_state_created(audit, read_state(spark, data_dir), lo, hi).select(
        "audit_id", "state_id", "field2", "state_created")


def audit_rows_of_recent_states(spark: SparkSession, data_dir: str, since: str = config.STATE_SINCE) -> DataFrame:
    """Audit rows of any form whose process instance was created at or after ``since``."""
    audit = read_audit(spark, data_dir).select("audit_id", "state_id", "field2", "createDate")
    return with_state_created(audit, read_state(spark, data_dir), since, None).select(
        "audit_id", "state_id", "field2", "createDate", "state_created")


def filter_form_id(spark: SparkSession, data_dir: str, form_id: str = config.LEAD_FORM_ID) -> DataFrame:
    """Audit rows of one form, the form id compared as exact text."""
    return filter_equals(read_audit(spark, data_dir), "field2", form_id).select(
        "audit_id", "field2", "state_id", "createDate", "storageId")


def drop_denied_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit table without its 22 redundant or personal columns."""
    return drop_fields(read_audit(spark, data_dir), config.AUDIT_DENY)


def orphan_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows that belong to no known process instance."""
    return orphans(read_audit(spark, data_dir), read_state(spark, data_dir))


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions recorded by more than one audit row."""
    return repeated(read_audit(spark, data_dir))


def payload_error_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit rows whose payload cannot be decoded, with the reason, and return them."""
    out = out_dir or scratch_path(spark, "payload_quarantine")
    payload_errors(read_audit(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def form_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form field id per form, with how often it is carried, filled and how varied it is."""
    return field_inventory(read_audit(spark, data_dir))


def pii_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form fields holding e-mail-like or phone-like values, and whether the deny-list removes them."""
    return pii_scan(read_audit(spark, data_dir))
