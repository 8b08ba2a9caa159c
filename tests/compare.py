"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import Row

TABLES = ("process_audit", "process_state", "marketing_sales", "campaigns")


def norm(v):
    """A hashable, engine-neutral form of a value: structs and maps become
    sorted item tuples, lists keep their order, doubles are rounded."""
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return ("{}", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not isinstance(v, tuple):
            pass
        return ("[]", tuple(norm(x) for x in v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows_of_duck(con, sql: str):
    res = con.sql(sql)
    return res.columns, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only spark: {sorted(sa - sb, key=repr)[:limit]}\nonly duckdb: {sorted(sb - sa, key=repr)[:limit]}"
