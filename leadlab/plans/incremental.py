"""Loads into folder tables: keyed merges, all-or-nothing loads and resumable extracts.

All keep their target as numbered sub-folders and write a commit marker last,
so a run that stops half-way leaves nothing a reader sees, and the next run
writes exactly the missing part under a number of its own.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.plans.audit import extract_leads
from leadlab.plans.leads import LEAD_SCHEMA, decoded_extract, write_lead_table
from leadlab.session import scratch_path
from leadlab.sources.buckets import merge_buckets, read_buckets
from leadlab.sources.tables import read_audit, read_state
from leadlab.sources.versions import complete_versions, current_version, free_version

EXTRACT_COLUMNS = ("audit_id", "state_id", "field2", "storageId", "createDate", "modifiedDate")


# ---------------------------------------------------------------------------
# Keyed merge: latest record per key
# ---------------------------------------------------------------------------

def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of a keyed target, or None before its first merge."""
    return read_buckets(spark, target)


def merge_latest(spark: SparkSession, target: str, batch: DataFrame, key: str = "storageId",
                 order: Sequence[str] = ("modifiedDate", "audit_id")) -> int:
    """Merge ``batch`` into the keyed folder table ``target``; return the version that holds afterwards.

    Each key keeps the row with the latest ``order`` values among the old
    target and the batch: rows are updated or inserted, never duplicated. Only
    the buckets of keys that change are rewritten; merging the same batch again changes nothing.
    """
    return merge_buckets(spark, target, batch, key, order).version


# ---------------------------------------------------------------------------
# All or nothing: the lead table is replaced only if every payload is valid
# ---------------------------------------------------------------------------

def load_leads_if_valid(audit: DataFrame, state: DataFrame, target: str) -> DataFrame:
    """Replace the lead table in ``target`` if every extracted payload is valid; otherwise leave it as it is.

    Returns one row: extracted and bad payloads, the first bad one with its
    reason, and the leads loaded. A load is a new version of the table, which
    readers (``read_lead_target``) see only once it is complete.
    """
    spark = audit.sparkSession
    bad = F.when(F.col("payload_error").isNotNull(), F.struct("audit_id", "payload_error"))
    found = decoded_extract(audit, state).agg(
        F.count(F.lit(1)).alias("extracted"), F.count("payload_error").alias("bad"), F.min(bad).alias("first")).first()
    if not found.bad:
        v = free_version(spark, f"{target}/versions", f"{target}/loaded")
        write_lead_table(audit, state, f"{target}/versions/v={v}", quarantine=False)
        spark.range(0).write.parquet(f"{target}/loaded/v={v}")
    first = found.first or (None, None)
    row = (found.extracted, found.bad, first[0], first[1], 0 if found.bad else found.extracted)
    return spark.createDataFrame([row], "extracted bigint, bad bigint, first_bad_audit_id bigint, first_bad_reason string, loaded bigint")


def read_lead_target(spark: SparkSession, target: str) -> DataFrame | None:
    """The lead table that ``load_leads_if_valid`` loaded last, or None."""
    v = current_version(spark, f"{target}/loaded")
    return None if v is None else spark.read.schema(LEAD_SCHEMA).parquet(f"{target}/versions/v={v}/leads")


def strict_lead_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the lead table only if every extracted payload is valid, and report what stopped it if not."""
    return load_leads_if_valid(read_audit(spark, data_dir), read_state(spark, data_dir), target or scratch_path(spark, "lead_target"))


# ---------------------------------------------------------------------------
# Resumable extract: new lead-form rows since the last committed run
# ---------------------------------------------------------------------------

def committed_runs(spark: SparkSession, target: str) -> list[int]:
    return complete_versions(spark, f"{target}/_progress", "run")


def high_water_mark(spark: SparkSession, target: str) -> int | None:
    runs = committed_runs(spark, target)
    if not runs:
        return None
    row = spark.read.parquet(f"{target}/_progress/run={runs[-1]}").first()
    return row["max_audit_id"]


def load_new_rows(spark: SparkSession, audit: DataFrame, state: DataFrame, target: str,
                  form_id: str = config.LEAD_FORM_ID, since: str = config.STATE_SINCE,
                  commit: bool = True) -> int | None:
    """Append the extract rows that arrived since the last committed run; return the run number.

    Rows arrive in ``audit_id`` order, so the committed high-water mark of
    ``audit_id`` separates loaded rows from new ones, late ``createDate``
    values included. The run first fixes its upper bound, then writes
    ``data/run=<n>`` under a free number, then commits the new
    mark. Without ``commit`` the marker is not written, which is what a stop
    between the two writes leaves behind. Returns None when nothing arrived.
    """
    mark = high_water_mark(spark, target)
    fresh = audit if mark is None else audit.where(F.col("audit_id") > F.lit(mark))
    upper = fresh.agg(F.max("audit_id")).first()[0]
    if upper is None:
        return None
    bounded = fresh.where(F.col("audit_id") <= F.lit(upper))
    run = free_version(spark, f"{target}/data", f"{target}/_progress", prefix="run")
    rows = extract_leads(bounded, state, form_id, since).select(*EXTRACT_COLUMNS)
    rows.write.parquet(f"{target}/data/run={run}")
    if commit:
        spark.createDataFrame([(run, upper)], "run bigint, max_audit_id bigint").coalesce(1).write.parquet(f"{target}/_progress/run={run}")
    return run


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row of the committed runs of an incremental extract target."""
    runs = committed_runs(spark, target)
    schema = ("audit_id bigint, state_id bigint, field2 string, storageId bigint, "
              "createDate timestamp_ntz, modifiedDate timestamp_ntz")
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/data/run={r}" for r in runs])


# ---------------------------------------------------------------------------
# Jobs: one scheduled run against a target folder
# ---------------------------------------------------------------------------

def incremental_lead_extract(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """One run of the resumable lead extract over the current tables; returns all rows loaded so far."""
    from leadlab.sources.tables import read_audit, read_state

    load_new_rows(spark, read_audit(spark, data_dir), read_state(spark, data_dir), target_dir)
    return loaded_rows(spark, target_dir)


def upsert_lead_table(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """Merge the current lead table into the keyed target (latest record per submission); return the target."""
    from leadlab.plans.leads import LEAD_COLUMNS, leads_of

    merge_latest(spark, target_dir, leads_of(spark, data_dir))
    return read_target(spark, target_dir).select(*LEAD_COLUMNS)
