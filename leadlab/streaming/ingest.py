"""Streaming lead ingest and running daily campaign counts.

The audit log is read as a stream of Parquet files; the process-instance
table is a static table joined to every micro-batch. Sinks are folder
tables with a folder for each micro-batch. Of a batch that Spark replays after
a failure only one complete attempt counts, and the checkpoint makes a restart
continue after the last committed batch. Together that gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlab import config
from leadlab.functions.payload import decode_envelope, kept_fields, value_of
from leadlab.plans.audit import extract_leads
from leadlab.session import persisted, scratch_path
from leadlab.sources.tables import PROCESS_AUDIT_SCHEMA, read_state
from leadlab.sources.versions import read_batches, write_batch

LEAD_STREAM_COLUMNS = ("audit_id", "state_id", "storageId", "createDate", "utm_campaign_8", "fields")


def audit_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit Parquet files of ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(PROCESS_AUDIT_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def decoded_lead_stream(stream: DataFrame, state: DataFrame) -> DataFrame:
    """Lead-form rows of live process instances, with payloads decoded."""
    cols = ["audit_id", "state_id", "storageId", "field2", "createDate", "data1"]
    return decode_envelope(extract_leads(stream.select(*cols), state))


def privacy_clean(decoded: DataFrame) -> DataFrame:
    """Decoded rows as leads without denied fields or the address; invalid ones with their ``payload_error`` and null fields."""
    kept = kept_fields("step1", list(config.FORM_DENY) + [config.CAMPAIGN_FIELD])
    return decoded.select("audit_id", "state_id", "storageId", "createDate",
                          value_of("step1", config.CAMPAIGN_FIELD).alias("utm_campaign_8"),
                          kept.alias("fields"), "payload_error")


def _batch_writer(sink: str):
    """Write the leads and the quarantine of batches that ``privacy_clean`` made.

    Both come from one decoding, so the batch is cached meanwhile, without its raw payloads.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            write_batch(rows.where(F.col("payload_error").isNull()).select(*LEAD_STREAM_COLUMNS), f"{sink}/leads", batch_id)
            bad = rows.where(F.col("payload_error").isNotNull())
            write_batch(bad.select("audit_id", F.col("payload_error").alias("reason")), f"{sink}/quarantine", batch_id)
    return write


def start_lead_ingest(spark: SparkSession, source_dir: str, state: DataFrame, sink: str, checkpoint: str,
                      glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the lead ingest; returns the running ``StreamingQuery``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    decoded = decoded_lead_stream(audit_stream(spark, source_dir, glob, max_files_per_trigger), state)
    writer = privacy_clean(decoded).writeStream.foreachBatch(_batch_writer(sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream_source(spark: SparkSession, data_dir: str, name: str = "process_audit") -> tuple[str, str]:
    """``(folder, file glob)`` to stream a table kept as ``<name>.parquet``,
    whether that is one file or a folder of part files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return (path, "*.parquet") if _is_dir(spark, path) else (data_dir, f"{name}.parquet")


def read_lead_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the lead ingest has written (an empty table before its first batch)."""
    schema = ("audit_id bigint, state_id bigint, storageId bigint, createDate timestamp_ntz, "
              "utm_campaign_8 string, fields map<string,string>")
    return read_batches(spark, f"{sink}/leads", schema).select(*LEAD_STREAM_COLUMNS)


# ---------------------------------------------------------------------------
# Running daily counts
# ---------------------------------------------------------------------------

def daily_count_stream(decoded: DataFrame) -> DataFrame:
    """Running lead counts per day and real campaign.

    No watermark: a late row of any age updates its day. The state holds one
    count per (day, campaign), which the calendar and the campaign catalogue
    bound, not the number of leads.
    """
    leads = decoded.where(F.col("payload_error").isNull()).select(
        F.to_date("createDate").alias("day"),
        value_of("step1", config.CAMPAIGN_FIELD).alias("utm_campaign_8"))
    real = leads.where(F.col("utm_campaign_8").isNotNull()
                       & ~F.col("utm_campaign_8").isin(list(config.JUNK_CAMPAIGNS)))
    return real.groupBy("day", "utm_campaign_8").agg(F.count(F.lit(1)).alias("leads"))


def start_daily_counts(spark: SparkSession, source_dir: str, state: DataFrame, sink: str, checkpoint: str,
                       glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the running daily counts; each batch writes the counts it changed."""
    counts = daily_count_stream(decoded_lead_stream(audit_stream(spark, source_dir, glob, max_files_per_trigger),
                                                    state))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every (day, campaign) written by the running counts."""
    rows = read_batches(spark, sink, "day date, utm_campaign_8 string, leads bigint")
    return rows.groupBy("day", "utm_campaign_8").agg(F.max_by("leads", "batch_id").alias("leads"))


# ---------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def stream_lead_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the audit table through the lead ingest until caught up; return the lead sink."""
    out = out_dir or scratch_path(spark, "lead_stream")
    source, glob = table_stream_source(spark, data_dir)
    q = start_lead_ingest(spark, source, read_state(spark, data_dir), f"{out}/sink", f"{out}/checkpoint", glob=glob)
    q.awaitTermination()
    return read_lead_sink(spark, f"{out}/sink")


def stream_campaign_daily_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the audit table through the running daily counts until caught up; return the counts."""
    out = out_dir or scratch_path(spark, "daily_counts_stream")
    source, glob = table_stream_source(spark, data_dir)
    q = start_daily_counts(spark, source, read_state(spark, data_dir), f"{out}/sink", f"{out}/checkpoint", glob=glob)
    q.awaitTermination()
    return read_daily_counts(spark, f"{out}/sink")
