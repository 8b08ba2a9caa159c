"""Decoding of web-form payloads.

An audit row's ``data1`` holds a JSON envelope
``{"formStorageId": <id>, "content": "<JSON text>"}`` whose content, parsed
again, holds ``{"step1": [{"id": ..., "value": ...}, ...]}``. A payload is
valid when the envelope is a JSON object, ``formStorageId`` (JSON string or
number) reads as a bigint, ``content`` is a string holding a JSON object, and
that object's ``step1`` is an array of objects with distinct, non-null ids.
Other keys of the content (``step2``) are ignored.

Decoding is done with Spark's own JSON readers, so it runs inside the JVM and
scales with the table. Each stage is a separate projection: Catalyst keeps a
parse that feeds several columns evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP1_TYPE = "array<struct<id:string,value:string>>"
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Reasons a payload is not valid, in the order they are tested.
REASONS = ("null", "bad_json", "bad_envelope", "no_step1", "repeated_id")


def one_object(text: str) -> str:
    """SQL for the JSON object that the SQL expression ``text`` holds, as a variant; null unless it is exactly one object.

    Read as the only element of an array, blank text, text after the object,
    a second object, single quotes and NaN all fail.
    """
    return (f"transform(array(try_parse_json(concat('[', {text}, ']'))), v -> CASE WHEN "
            f"startswith(schema_of_variant(try_variant_get(v, '$[0]', 'variant')), 'OBJECT') "
            f"AND try_variant_get(v, '$[1]', 'variant') IS NULL THEN try_variant_get(v, '$[0]', 'variant') END)[0]")


def decode_envelope(df: DataFrame, col: str = "data1", prefix: str = "_p") -> DataFrame:
    """Add ``form_storage_id``, ``step1`` and ``payload_error`` to ``df``.

    ``payload_error`` is null for a valid payload and otherwise the first
    reason that applies: ``null`` (no payload), ``bad_json`` (not a JSON
    object), ``bad_envelope`` (id not a bigint, or content missing, not a
    string or not a JSON object), ``no_step1`` (step1 missing, not an array,
    or an element without id) or ``repeated_id``. ``form_storage_id`` and
    ``step1`` are null unless the payload is valid. Values are text: JSON
    strings unquoted, other JSON values as their JSON text, JSON null as null.

    The expressions are Spark SQL text, so building the plan costs a few
    calls into the JVM rather than hundreds.
    """
    env, fsid, content, ctype, etype, inner = (
        f"{prefix}_env", f"{prefix}_fsid", f"{prefix}_content", f"{prefix}_ctype",
        f"{prefix}_etype", f"{prefix}_inner",
    )
    data = f"`{col}`"
    out = df.selectExpr("*", f"{one_object(data)} AS {env}")
    out = out.selectExpr(
        "*",
        f"{env} IS NOT NULL AS {etype}",
        f"try_cast(try_variant_get({env}, '$.formStorageId', 'string') AS BIGINT) AS {fsid}",
        f"try_variant_get({env}, '$.content', 'string') AS {content}",
        f"schema_of_variant(try_variant_get({env}, '$.content', 'variant')) AS {ctype}",
    ).drop(env)
    # Read as the only element of an array, so that text after the object or a second object is refused too.
    out = out.selectExpr("*", f"from_json(concat('[', {content}, ']'), 'array<struct<step1 {STEP1_TYPE}>>', {_STRICT}) AS {inner}")
    steps = f"{inner}[0].step1"
    reason = f"""CASE
        WHEN {data} IS NULL THEN 'null'
        WHEN NOT {etype} THEN 'bad_json'
        WHEN {fsid} IS NULL OR {ctype} IS NULL OR {ctype} <> 'STRING' THEN 'bad_envelope'
        WHEN {inner} IS NULL OR size({inner}) <> 1 OR {inner}[0] IS NULL THEN 'bad_envelope'
        WHEN {steps} IS NULL OR exists({steps}, x -> x IS NULL OR x.id IS NULL) THEN 'no_step1'
        WHEN size(array_distinct(transform({steps}, x -> x.id))) < size({steps}) THEN 'repeated_id'
    END"""
    out = out.selectExpr("*", f"{reason} AS payload_error")
    # The decoded fields leave through a one-element inline (a Generate node).
    # Catalyst would otherwise copy the parse expressions into any later
    # filter on them and push that filter into the scan, parsing every
    # payload many times over.
    decoded = (f"inline(array(struct(payload_error, "
               f"CASE WHEN payload_error IS NULL THEN {fsid} END AS form_storage_id, "
               f"CASE WHEN payload_error IS NULL THEN {steps} END AS step1)))")
    return out.selectExpr(*[f"`{c}`" for c in df.columns], decoded)


def valid_payloads(df: DataFrame, col: str = "data1") -> DataFrame:
    """Rows of ``df`` with a valid payload, with ``form_storage_id`` and ``step1``."""
    return decode_envelope(df, col).where(F.col("payload_error").isNull()).drop("payload_error")


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _steps_sql(steps: str | Column) -> str | None:
    return f"`{steps}`" if isinstance(steps, str) else None


def fields_map(steps: str | Column) -> Column:
    """Map of every step1 id to its value (ids are distinct in a valid payload).

    ``steps`` is a column name or a Column of step1 pairs.
    """
    name = _steps_sql(steps)
    return F.expr(f"map_from_entries({name})") if name else F.map_from_entries(steps)


def without_ids(steps: str | Column, ids) -> Column:
    """step1 pairs whose id is not in ``ids`` (exact, case-sensitive)."""
    name = _steps_sql(steps)
    if name:
        deny = ", ".join(sql_string(i) for i in ids)
        return F.expr(f"filter({name}, x -> NOT array_contains(array({deny}), x.id))")
    deny_col = F.array(*[F.lit(i) for i in ids])
    return F.filter(steps, lambda x: ~F.array_contains(deny_col, x["id"]))


def kept_fields(steps: str, ids) -> Column:
    """Map of the step1 pairs of column ``steps`` whose id is not in ``ids``."""
    deny = ", ".join(sql_string(i) for i in ids)
    return F.expr(f"map_from_entries(filter(`{steps}`, x -> NOT array_contains(array({deny}), x.id)))")


def value_of(steps: str | Column, field_id: str) -> Column:
    """Value of one field id in step1; null when absent or JSON null."""
    name = _steps_sql(steps)
    if name:
        return F.expr(f"get(filter({name}, x -> x.id = {sql_string(field_id)}), 0).value")
    hit = F.filter(steps, lambda x: x["id"] == F.lit(field_id))
    return F.get(hit, 0)["value"]


def field_ids(df: DataFrame, steps: str = "step1") -> list[str]:
    """The distinct field ids of all submissions, in code-point order."""
    ids = df.select(F.explode(F.col(steps)["id"]).alias("id")).where(F.col("id").isNotNull()).distinct().orderBy("id")
    return [r.id for r in ids.collect()]


def unpack_fields(df: DataFrame, steps: str = "step1", fields: list[str] | None = None,
                  drop: bool = True) -> DataFrame:
    """One text column per field id (null when a submission lacks it).

    ``fields`` doubles as an allow-list; without it the ids are discovered
    over all submissions. Ids that differ only in case would clash as Spark
    column names and are refused.
    """
    names = fields if fields is not None else field_ids(df, steps)
    lowered = [n.lower() for n in names]
    if len(set(lowered)) < len(lowered):
        raise ValueError("field ids differ only in case")
    m = fields_map(F.col(steps))
    out = df.select("*", *[m[n].alias(n) for n in names])
    return out.drop(steps) if drop else out
