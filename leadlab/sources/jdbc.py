"""Reading a query's result from a database over JDBC, in parallel."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, sql: str, partition_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, num_partitions: int | None = None,
                 properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a JDBC read that runs ``sql`` inside the database.

    The statement goes in ``dbtable`` as a subquery, because Spark refuses
    its ``query`` option together with ``partitionColumn``. With a partition
    column and bounds, Spark issues ``num_partitions`` range queries at once.
    """
    opts = {"url": url, "dbtable": f"({sql}) q"}
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(num_partitions))
    opts.update(dict(properties or {}))
    return opts


def jdbc_query(spark: SparkSession, url: str, sql: str, **kwargs) -> DataFrame:
    """Run ``sql`` in the database at ``url`` and load its result as a DataFrame."""
    return spark.read.format("jdbc").options(**jdbc_options(url, sql, **kwargs)).load()


# The lead extract in portable SQL for the source database, so that only the
# lead rows cross the network.
LEAD_EXTRACT_SQL = (
    "SELECT * FROM process_audit WHERE field2 = '{form_id}' AND state_id IN "
    "(SELECT state_id FROM process_state WHERE createDate >= TIMESTAMP '{since}')"
)
