"""Render rows as message bodies, and parse bodies back into typed columns.

Three body formats:

* ``row``: ``[v1,v2,...]``, each value as its SQL cast to string (timestamps in UTC),
  null as ``null``, no quoting.  This is what a JMS writer sends for a generic row;
  it cannot be parsed back reliably.
* ``json``: one JSON object per row, null columns omitted, timestamps ISO-8601 UTC with
  six fraction digits, binary as base64.  Parses back to the same row.
* ``csv``: one CSV record of the flat columns, null as an empty unquoted field.  Parses
  back to the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, MapType, StructType, TimestampNTZType, TimestampType)

# Formats that keep every microsecond and name the zone, so a body parses back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
                "timeZone": "UTC", "ignoreNullFields": "true"}
CSV_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
               "timeZone": "UTC", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "", "emptyValue": "\"\"", "quote": "\"", "escape": "\"", "sep": ","}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "mode": "PERMISSIVE", "multiLine": "true"}


def _utc_text(c: Column) -> Column:
    """A TIMESTAMP as UTC wall-clock text, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    return wall.cast("string")


def value_text(df: DataFrame, name: str) -> Column:
    """One column's SQL string cast; timestamps rendered in UTC."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampType):
        return _utc_text(c)
    if isinstance(dtype, BinaryType):
        return c.cast("string")
    return c.cast("string")


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """``[a,b,null]`` text of each row: fields in column order, joined by commas."""
    cols = columns or df.columns
    parts = [F.coalesce(value_text(df, c), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def json_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of the row, null columns omitted."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def csv_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One CSV record of the flat columns, in order, without a header."""
    cols = columns or [f.name for f in df.schema.fields
                       if not isinstance(f.dataType, (ArrayType, MapType, StructType, BinaryType))]
    return F.to_csv(F.struct(*[F.col(c) for c in cols]), CSV_OPTIONS)


def encode_rows(df: DataFrame, fmt: str = "row", columns: list[str] | None = None) -> Column:
    """The body of each row in format ``row``, ``json`` or ``csv``."""
    if fmt == "row":
        return row_text(df, columns)
    if fmt == "json":
        return json_text(df, columns)
    if fmt == "csv":
        return csv_text(df, columns)
    raise ValueError(f"unknown body format {fmt!r}; use row, json or csv")


def from_json_body(content: Column, schema: StructType) -> Column:
    """Parse a JSON body written by ``json_text`` back into a struct of ``schema``."""
    return F.from_json(content, schema, JSON_OPTIONS)


def from_csv_body(content: Column, schema: StructType | str) -> Column:
    """Parse a CSV body; the struct carries ``_corrupt_record`` when the line does not fit."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return F.from_csv(content, F.lit(ddl + ", _corrupt_record string"),
                      {**CSV_READ_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"})


def flat_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (ArrayType, MapType, StructType, BinaryType))]


__all__ = ["encode_rows", "row_text", "json_text", "csv_text", "from_json_body", "from_csv_body", "flat_columns",
           "TimestampNTZType"]


# A complete quoted CSV field, doubled quotes inside; possessive, so long fields do
# not make the regex engine recurse once per character.
_QUOTED = r'"(?:[^"]++|"")*+"'


def parse_csv_content(df: DataFrame, fields: list[tuple[str, str]], content: str = "content",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns from one-line CSV bodies written by ``csv_text``, plus ``malformed``.

    A body is malformed when it does not hold exactly ``len(fields)`` fields (counted
    outside quotes; an unclosed quote counts as malformed) or when a non-empty field is
    not a valid value of its type.
    """
    c = F.col(content)
    ddl = ", ".join(f"{n} {t}" for n, t in fields)
    text_ddl = ", ".join(f"{n} string" for n, _ in fields)
    typed = F.from_csv(c, ddl, CSV_READ_OPTIONS)
    texts = F.from_csv(c, text_ddl, CSV_READ_OPTIONS)
    outside = F.regexp_replace(c, _QUOTED, "")
    n_fields = F.size(F.split(outside, ","))
    bad = F.coalesce(outside.contains('"') | (n_fields != len(fields)), F.lit(True))
    for n, _ in fields:
        bad = bad | (texts[n].isNotNull() & typed[n].isNull())
    return df.select(*keep, *[typed[n].alias(n) for n, _ in fields], F.coalesce(bad, F.lit(True)).alias("malformed"))


_SCALARS = ("bigint", "int", "smallint", "tinyint", "double", "float", "string", "boolean", "timestamp")


def parse_content(df: DataFrame, schema: StructType, fmt: str = "json", content: str = "content",
                  keep: tuple[str, ...] = ("messageId", "queue")) -> DataFrame:
    """Typed columns from message bodies plus ``malformed``, for JSON or CSV bodies.

    JSON bodies with a flat schema are read field by field with their JSON kinds
    checked (``payload.parse_json_content``); other schemas go through ``from_json``
    and are malformed when the body is not one JSON object or one of its values does not fit.  CSV bodies
    use ``parse_csv_content``.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if fmt == "csv":
        return parse_csv_content(df, fields, content, keep)
    if fmt != "json":
        raise ValueError("fmt must be 'json' or 'csv'")
    from queueframe.functions.payload import fitted, json_body, parse_json_content
    if all(t in _SCALARS or t.startswith("decimal") for _, t in fields):
        return parse_json_content(df, fields, content, keep)
    c = F.col(content)
    parsed = from_json_body(c, schema)
    malformed = F.when(c.isNull(), F.lit(False)).otherwise(parsed.isNull() | ~fitted(json_body(c), schema, written=True)[1] | json_body(c).isNull())
    return df.select(*keep, *[parsed[f.name].alias(f.name) for f in schema.fields], malformed.alias("malformed"))
