"""Run a parameterized SQL statement kept in a file against registered tables."""

from __future__ import annotations

from pathlib import Path
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

# The lead extract in Spark SQL, with named parameters :form_id and :since.
LEAD_EXTRACT_SQL = Path(__file__).with_name("lead_extract.sql")


def sql_file_query(spark: SparkSession, path: str | Path, views: Mapping[str, DataFrame] | None = None,
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run the file's one statement.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text, so values with quotes or SQL in them are safe.
    """
    text = Path(path).read_text().strip().rstrip(";")
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))
