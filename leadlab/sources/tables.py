"""Declared schemas of the four source tables and their readers.

Sources are always read with a declared schema: no inference pass over the
files, and a file whose columns drift fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROCESS_AUDIT_SCHEMA = (
    "audit_id bigint, uuid_ string, companyId bigint, userId bigint, userName string, "
    "createDate timestamp_ntz, modifiedDate timestamp_ntz, state_id bigint, "
    "spPEProcessId bigint, spPEProcessStageId bigint, statusTypeId bigint, status bigint, "
    "type_ string, action string, doneBy bigint, nodeId bigint, groupId bigint, "
    "userIdSupervisor bigint, userIdAgent bigint, spPEClosedStageId bigint, storageId bigint, "
    "field1 string, field2 string, field3 string, field4 string, field5 string, "
    "data1 string, data2 string"
)

PROCESS_STATE_SCHEMA = (
    "state_id bigint, spPEProcessId bigint, companyId bigint, statusTypeId bigint, "
    "createDate timestamp_ntz, modifiedDate timestamp_ntz"
)

# The delivered lead file keeps its dates as text, exactly as written.
MARKETING_SALES_SCHEMA = (
    "audit_id bigint, state_id bigint, createDate string, modifiedDate string, "
    "storageId bigint, data1 string"
)

# The campaign spend file keeps its start dates as text, exactly as written.
CAMPAIGNS_SCHEMA = "utm_campaign_8 string, start_date string, amount_spent double"

SCHEMAS = {
    "process_audit": PROCESS_AUDIT_SCHEMA,
    "process_state": PROCESS_STATE_SCHEMA,
    "marketing_sales": MARKETING_SALES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a source table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four source tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "process_audit")


def read_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "process_state")


def read_marketing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_sales")


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Select a whole registered table or view by name."""
    return spark.table(name)
