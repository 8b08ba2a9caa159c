"""Visitors' form submissions, grouped into enquiries while audit rows stream in.

Each micro-batch appends its submissions to a log, without addresses, in a folder
of its own; a replay adds nothing. Sessions are read from the log, so a late
row extends or unites them however late it is, and neither the order of arrival
nor the division into batches matters. Nothing is kept in the stream's own state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlab import config
from leadlab.functions.payload import valid_payloads, value_of
from leadlab.functions.text import blank_to_null, strip_ws
from leadlab.operators.sessions import with_session_start
from leadlab.session import scratch_path
from leadlab.sources.versions import read_batches, write_batch
from leadlab.streaming.ingest import audit_stream, table_stream_source

LOG_SCHEMA = "visitor string, audit_id bigint, createDate timestamp_ntz, storageId bigint, field2 string"


def submissions(audit: DataFrame, secret: str = "") -> DataFrame:
    """Audit rows of any form with a valid payload and an address; ``visitor`` is a digest of the address.

    Case and surrounding white space don't matter in addresses. With a secret, nobody can test
    whether a guessed address is in the log.
    """
    rows = valid_payloads(audit.select("audit_id", "createDate", "storageId", "field2", "data1"))
    email = blank_to_null(F.lower(strip_ws(value_of("step1", config.EMAIL_FIELD))))
    return rows.select(F.sha2(F.concat(F.lit(secret), email), 256).alias("visitor"), "audit_id", "createDate", "storageId", "field2").where("visitor is not null")


def start_submission_log(spark: SparkSession, source_dir: str, log: str, checkpoint: str, glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None, available_now: bool = True, secret: str = "") -> StreamingQuery:
    """Start to log the submissions of a folder of audit files; with ``available_now`` stop once caught up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)

    rows = submissions(audit_stream(spark, source_dir, glob, max_files_per_trigger), secret)
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def sessions(log: DataFrame, gap_hours: int = 24) -> DataFrame:
    """One row for each session of a submission log: its smallest audit_id, first and last time, submissions and forms.

    A form that was logged again counts once.
    """
    rows = with_session_start(log, "visitor", "createDate", gap_hours * 3600)
    return rows.groupBy("visitor", "session_start").agg(
        F.min("audit_id").alias("session_id"), F.max("createDate").alias("session_end"),
        F.count_distinct("storageId").alias("submissions"), F.count_distinct("field2").alias("forms"),
    ).select("session_id", "session_start", "session_end", "submissions", "forms")


def stream_visitor_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the audit table into the submission log until caught up; return the visitors' sessions."""
    out = out_dir or scratch_path(spark, "visitor_sessions")
    source, glob = table_stream_source(spark, data_dir)
    start_submission_log(spark, source, f"{out}/log", f"{out}/checkpoint", glob=glob).awaitTermination()
    return sessions(read_batches(spark, f"{out}/log", LOG_SCHEMA))
