"""Packing form fields into one JSON text column, and expanding them again."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlab.functions.payload import one_object


def pack_json(text_map: Column, text_fields: dict[str, Column], number_fields: dict[str, Column]) -> Column:
    """One JSON object holding a map's entries, named text values and numbers.

    Map entries and text values are written as JSON strings or null, numbers
    as JSON numbers or null. Quotes, backslashes and non-ASCII text are
    escaped by Spark's JSON writer, so a parse gives back the same values.
    """
    strings = F.map_concat(text_map, F.create_map(*[x for k, v in text_fields.items() for x in (F.lit(k), v)])) \
        if text_fields else text_map
    left = F.to_json(strings)
    nums = F.to_json(F.struct(*[v.alias(k) for k, v in number_fields.items()]), {"ignoreNullFields": "false"})
    parts = [F.nullif(F.substring(left, F.lit(2), F.length(left) - F.lit(2)), F.lit(""))]
    if number_fields:
        parts.append(F.substring(nums, F.lit(2), F.length(nums) - F.lit(2)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def pack_fields(df: DataFrame, map_col: str, text_cols: Sequence[str], number_cols: Sequence[str],
                out: str = "data1", keep: Sequence[str] = ()) -> DataFrame:
    """Fold a field map plus named columns into one JSON text column ``out``.

    Columns named in ``keep`` stay as columns too (the key, for example);
    the packed columns are otherwise removed. Map entries that clash with a
    named column are dropped from the map so that every member is unique.
    """
    named = set(text_cols) | set(number_cols)
    m = F.map_filter(F.col(map_col), lambda k, v: ~F.array_contains(F.array(*[F.lit(c) for c in named]), k)) \
        if named else F.col(map_col)
    packed = pack_json(m, {c: F.col(c).cast("string") for c in text_cols}, {c: F.col(c) for c in number_cols})
    gone = (named | {map_col}) - set(keep)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in gone]
    return df.select(*rest, packed.alias(out))


def expand_packed(df: DataFrame, col: str, text_fields: Sequence[str], number_fields: dict[str, str] | None = None,
                  bad_col: str | None = None) -> DataFrame:
    """Turn a packed JSON object column back into columns.

    Text fields come back exactly as stored; ``number_fields`` maps a member
    name to its output column and is read as bigint. An absent member, JSON
    null or a value that is not a JSON object gives null. With ``bad_col``
    set, that column is true when the packed value is not a JSON object.
    """
    number_fields = number_fields or {}
    schema = ", ".join([f"`{f}` string" for f in list(text_fields) + list(number_fields)] + ["_bad string"])
    # The object check is a column of its own: written into each field's expression, it would parse the row once a field.
    parsed = df.withColumns({"_packed": F.from_json(F.col(col), schema, {"columnNameOfCorruptRecord": "_bad"}),
                             "_unfit": F.expr(f"{one_object(f'`{col}`')} IS NULL")})
    cols = [F.col(f"`{c}`") for c in df.columns if c not in set(text_fields) | set(number_fields.values())]
    bad = F.col("_unfit")
    out = [F.when(~bad, F.col("_packed").getField(f)).alias(f) for f in text_fields]
    out += [F.when(~bad, F.col("_packed").getField(f)).try_cast("bigint").alias(o) for f, o in number_fields.items()]
    if bad_col:
        out.append(bad.alias(bad_col))
    # The expanded columns leave through a one-element inline (a Generate
    # node), so a later filter on them cannot be pushed into the scan with a
    # copy of the JSON parse for every reference.
    return parsed.select(*cols, F.inline(F.array(F.struct(*out))))
