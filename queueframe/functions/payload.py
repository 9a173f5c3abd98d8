"""Typed access to JSON message bodies.

A body is parsed once into a VARIANT (``try_parse_json``), and fields are read from it
with their JSON kind checked, so that ``"12.5"`` is not taken for the number 12.5 and
``5.0`` is not taken for an integer.  Everything stays in JVM expressions.

``with_body`` plus ``read_fields`` (or ``events``) is the efficient path for several
fields of one body; the single-field helpers (``int_field``, ``string_field``, ...) are
plain column expressions for one-off use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DateType, IntegralType, MapType, NumericType, StringType,
                               StructType, TimestampNTZType, TimestampType)

# ISO-8601 date-time with a mandatory zone: 'Z' or a +HH:MM / -HH:MM offset.
ISO_TS_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# A body is an object candidate when its first non-blank character opens an object.
OBJECT_START = r"^\s*\{"
BLANK = r"^\s*$"

JSON_KINDS = ["array", "boolean", "null", "number", "object", "string"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(content: Column | str = "content") -> Column:
    """The body as a VARIANT when it is exactly one JSON value, else null.

    The parser stops after the first complete value and ignores what follows
    (``{...} xyz``, ``{...}{...}``).  Parsing ``[`` + body + ``]`` instead fails on such
    text, and the single element is the value; the cost is the same one parse.
    """
    c = _col(content)
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_body(content: Column | str = "content") -> Column:
    """The body as a VARIANT when it is one JSON object (white space around it ignored)."""
    c = _col(content)
    return F.when(c.rlike(OBJECT_START), strict_json(c))


def parses_as_json(content: Column | str = "content") -> Column:
    """True when the body is exactly one valid JSON value of any kind."""
    return strict_json(content).isNotNull()


# JSON kind by the leading word of schema_of_variant's type name.
_KIND_BY_TYPE = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
                 "BIGINT": "number", "INT": "number", "SMALLINT": "number", "TINYINT": "number",
                 "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number"}


def _type_word(value: Column) -> Column:
    """Leading word of a VARIANT value's type name: OBJECT, STRING, BIGINT, DECIMAL, ..."""
    return F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)


def variant_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string.

    One ``schema_of_variant`` call and one map lookup per value.
    """
    lookup = F.create_map(*[F.lit(x) for kv in _KIND_BY_TYPE.items() for x in kv])
    return F.element_at(lookup, _type_word(value))


def _field(body: Column, name: str) -> Column:
    return F.try_variant_get(body, f"$.{name}", "variant")


def field_kind(body: Column, name: str) -> Column:
    """Kind of a top-level field, or null when the key is absent."""
    return variant_kind(_field(body, name))


def _is_integer(value: Column) -> Column:
    return F.schema_of_variant(value) == "BIGINT"


def int_field(body: Column, name: str) -> Column:
    """A JSON integer field as BIGINT; null for any other kind."""
    v = _field(body, name)
    return F.when(_is_integer(v), F.try_variant_get(v, "$", "bigint"))


def number_field(body: Column, name: str) -> Column:
    """A JSON number field as DOUBLE; strings, booleans and the rest give null."""
    v = _field(body, name)
    return F.when(variant_kind(v) == "number", F.try_variant_get(v, "$", "double"))


def string_field(body: Column, name: str) -> Column:
    """A JSON string field; other kinds give null."""
    v = _field(body, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def timestamp_field(body: Column, name: str) -> Column:
    """An ISO-8601 string with zone or offset, converted to a UTC timestamp."""
    s = string_field(body, name)
    return F.when(s.rlike(ISO_TS_WITH_OFFSET), s.try_cast("timestamp"))


def with_body(df: DataFrame, content: str = "content", name: str = "_body") -> DataFrame:
    """Add the parsed body as column ``name`` (see ``json_body``), parsed once per row.

    Field reads and filters refer to the parsed body many times.  Spark pushes filters
    below the projection that parses it and substitutes the parse into every reference,
    which would parse a body once per reference.  Rows therefore pass through a
    one-row generator (``inline`` of a one-element array): filters on its output stay
    above it, and the body is parsed exactly once.
    """
    return once_per_row(df, {name: json_body(content)})


def once_per_row(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each computed exactly once per row (behind a one-row generator,
    as in ``with_body``), so later expressions and filters may refer to them freely."""
    row = F.struct(*[F.col(c) for c in df.columns], *[v.alias(k) for k, v in columns.items()])
    return df.select(F.inline(F.array(row)))


_NUMBER_WORDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]


def read_fields(df: DataFrame, fields: list[tuple[str, str]], body: str = "_body",
                flag: str | None = None) -> DataFrame:
    """Typed columns named like the fields, read from the parsed body column.

    Each field's value is located once and its kind looked up once per row; a value of
    the wrong JSON kind (or a timestamp that is not ISO-8601 with offset) reads as null.
    With ``flag``, a boolean column of that name marks rows where any present, non-null
    field had the wrong kind.
    """
    specs = []
    for i, (name, type_name) in enumerate(fields):
        kind = _KIND_OF_TYPE.get(type_name, "number" if type_name.startswith("decimal") else None)
        if kind is None:
            raise ValueError(f"unsupported field type {type_name}")
        specs.append((i, name, type_name, kind))
    d = once_per_row(df, {f"_v{i}": _field(F.col(body), name) for i, name, _, _ in specs})
    d = once_per_row(d, {f"_w{i}": _type_word(F.col(f"_v{i}")) for i, _, _, _ in specs})
    values, bad = {}, F.lit(False)
    for i, name, type_name, kind in specs:
        v, w = F.col(f"_v{i}"), F.col(f"_w{i}")
        if kind == "integer":
            value = F.when(w == "BIGINT", F.try_variant_get(v, "$", type_name))
        elif kind == "number":
            value = F.when(w.isin(*_NUMBER_WORDS), F.try_variant_get(v, "$", type_name))
        elif kind == "timestamp":
            text = F.when(w == "STRING", F.try_variant_get(v, "$", "string"))
            value = F.when(text.rlike(ISO_TS_WITH_OFFSET), text.try_cast("timestamp"))
        else:
            value = F.when(w == kind.upper(), F.try_variant_get(v, "$", type_name))
        values[name] = value
        bad = bad | F.coalesce(w.isNotNull() & (w != "VOID") & value.isNull(), F.lit(False))
    out = d.withColumns(values)
    if flag:
        out = out.withColumn(flag, bad)
    return out.drop(*[f"_v{i}" for i, *_ in specs], *[f"_w{i}" for i, *_ in specs])


# Texts that are read as a date, a time without zone and a time with one.
_TEXT_FORMS = {DateType: r"^\d{4}-\d{2}-\d{2}$", TimestampNTZType: r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$",
               TimestampType: ISO_TS_WITH_OFFSET}


def fitted(value: Column, data_type: DataType, word: Column | None = None, written: bool = False) -> tuple[Column, Column]:
    """(typed value, whether it fits) of a VARIANT value; missing values and JSON null fit as null.

    Integers take JSON integers in range, other numbers any JSON number, texts only texts.  Lists,
    structs and maps fit when all of their values do; in a list of structs every element has to
    be an object.  With ``written``, numbers also take the texts that Spark writes for NaN and infinities.
    """
    word = _type_word(value) if word is None else word
    name = data_type.simpleString()
    if isinstance(data_type, ArrayType):
        items = F.when(word == "ARRAY", F.try_variant_get(value, "$", "array<variant>"))
        is_item = (lambda e: _type_word(e) == "OBJECT") if isinstance(data_type.elementType, StructType) else (lambda e: F.lit(True))
        typed = F.transform(items, lambda e: fitted(e, data_type.elementType, written=written)[0])
        fits = F.forall(items, lambda e: is_item(e) & fitted(e, data_type.elementType, written=written)[1])
    elif isinstance(data_type, MapType):
        items = F.when(word == "OBJECT", F.try_variant_get(value, "$", "map<string, variant>"))
        typed = F.transform_values(items, lambda _, e: fitted(e, data_type.valueType, written=written)[0])
        fits = F.forall(F.map_values(items), lambda e: fitted(e, data_type.valueType, written=written)[1])
    elif isinstance(data_type, StructType):
        parts = {f.name: fitted(_field(value, f.name), f.dataType, written=written) for f in data_type}
        typed = F.when(word == "OBJECT", F.struct(*[v.alias(n) for n, (v, _) in parts.items()]))
        fits = word == "OBJECT"
        for _, ok in parts.values():
            fits = fits & ok
    else:
        text = F.when(word == "STRING", F.try_variant_get(value, "$", "string"))
        if type(data_type) in _TEXT_FORMS:
            typed = F.when(text.rlike(_TEXT_FORMS[type(data_type)]), text.try_cast(name))
        elif isinstance(data_type, BinaryType):
            typed = F.try_to_binary(text, F.lit("base64"))
        elif isinstance(data_type, StringType):
            typed = text
        elif isinstance(data_type, IntegralType):
            typed = F.when(word == "BIGINT", F.try_variant_get(value, "$", name))
        elif isinstance(data_type, NumericType):
            typed = F.when(word.isin(*_NUMBER_WORDS) | (F.lit(written) & text.isin("NaN", "Infinity", "-Infinity")), F.try_variant_get(value, "$", name))
        elif isinstance(data_type, BooleanType):
            typed = F.when(word == "BOOLEAN", F.try_variant_get(value, "$", name))
        else:
            raise ValueError(f"unsupported field type {name}")
        fits = typed.isNotNull()
    missing = value.isNull() | (word == "VOID")
    fits = F.coalesce(missing | fits, F.lit(False))
    return F.when(fits, typed), fits


def typed_fields(df: DataFrame, schema: StructType, rejected: str, body: str = "_body") -> DataFrame:
    """Add the fields of ``schema`` from the parsed body, nested ones included.

    A value that does not fit is null, and its name is in the sorted list ``rejected``.
    """
    found = once_per_row(df, {f"_v{i}": _field(F.col(body), f.name) for i, f in enumerate(schema)})
    found = once_per_row(found, {f"_w{i}": _type_word(F.col(f"_v{i}")) for i in range(len(schema))})
    values = {f.name: fitted(F.col(f"_v{i}"), f.dataType, F.col(f"_w{i}")) for i, f in enumerate(schema)}
    bad = F.array_compact(F.array(*[F.when(~values[n][1], F.lit(n)) for n in sorted(values)]))
    return (found.withColumns({**{n: v for n, (v, _) in values.items()}, rejected: bad})
            .drop(*[f"_{x}{i}" for i in range(len(schema)) for x in "vw"]))


def event_fields(df: DataFrame, ints=(), numbers=(), strings=(), timestamps=(), body: str = "_body") -> DataFrame:
    """Add typed columns, named like the fields, read from the parsed body column."""
    fields = ([(n, "bigint") for n in ints] + [(n, "double") for n in numbers] + [(n, "string") for n in strings]
              + [(n, "timestamp") for n in timestamps])
    return read_fields(df, fields, body)


def events(messages: DataFrame, ints=("eventId",), numbers=(), strings=(), timestamps=("ts",),
           require=("eventId", "ts"), keep=("jmsType",)) -> DataFrame:
    """Messages whose body is a JSON object carrying the required typed fields.

    Returns the ``keep`` envelope columns plus one typed column per named field; rows
    missing any ``require`` field (absent, null or of the wrong kind) are dropped.
    """
    df = with_body(messages.select(*dict.fromkeys([*keep, "content"])))
    df = event_fields(df, ints=ints, numbers=numbers, strings=strings, timestamps=timestamps)
    for n in require:
        df = df.filter(F.col(n).isNotNull())
    return df.drop("_body", *([] if "content" in keep else ["content"]))


_KIND_OF_TYPE = {"bigint": "integer", "int": "integer", "smallint": "integer", "tinyint": "integer",
                 "double": "number", "float": "number", "string": "string", "boolean": "boolean",
                 "timestamp": "timestamp"}


def _typed(body: Column, name: str, type_name: str) -> tuple[Column, Column]:
    """(value, wrong-kind flag) of one field read with the kind its type requires."""
    v = _field(body, name)
    kind = _KIND_OF_TYPE.get(type_name, "number" if type_name.startswith("decimal") else None)
    if kind is None:
        raise ValueError(f"unsupported field type {type_name}")
    if kind == "integer":
        value = F.when(_is_integer(v), F.try_variant_get(v, "$", type_name))
    elif kind == "number":
        value = F.when(variant_kind(v) == "number", F.try_variant_get(v, "$", type_name))
    elif kind == "timestamp":
        s = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        value = F.when(s.rlike(ISO_TS_WITH_OFFSET), s.try_cast("timestamp"))
    else:
        value = F.when(variant_kind(v) == kind, F.try_variant_get(v, "$", type_name))
    present = v.isNotNull() & (variant_kind(v) != "null")
    return value, present & value.isNull()


def parse_json_content(df: DataFrame, fields: list[tuple[str, str]], content: str = "content",
                       keep: tuple[str, ...] = ("messageId", "queue")) -> DataFrame:
    """Typed columns from JSON object bodies, plus ``malformed``.

    ``fields`` lists (name, SQL type).  A missing key or JSON null gives null.  A value
    of the wrong JSON kind, or a timestamp that is not ISO-8601 with offset, gives null
    and marks the row malformed; so does a body that is empty, not JSON or not an
    object.  A null body is not malformed.
    """
    c = F.col(content)
    d = read_fields(with_body(df.select(*dict.fromkeys([*keep, content])), content), fields, flag="_bad")
    malformed = F.when(c.isNull(), F.lit(False)).when(F.col("_body").isNull(), F.lit(True)).otherwise(F.col("_bad"))
    return d.select(*keep, *[F.col(n) for n, _ in fields], malformed.alias("malformed"))


def body_problem(content: Column, fields: list[tuple[str, str]]) -> Column:
    """Why a body fails a message schema: empty, not_json, not_object, bad_field; else null.

    Null bodies have no problem: they carry no payload to check.
    """
    body = strict_json(content)
    obj = F.when(content.rlike(OBJECT_START), body)
    bad = F.lit(False)
    for name, type_name in fields:
        bad = bad | F.coalesce(_typed(obj, name, type_name)[1], F.lit(False))
    return (F.when(content.isNull(), F.lit(None))
            .when(content.rlike(BLANK), "empty")
            .when(body.isNull(), "not_json")
            .when(obj.isNull(), "not_object")
            .when(bad, "bad_field"))


def with_body_problem(df: DataFrame, fields: list[tuple[str, str]], content: str = "content",
                      name: str = "reason") -> DataFrame:
    """Add ``body_problem`` as column ``name``, parsing and scanning each body once."""
    c = F.col(content)
    d = once_per_row(df, {"_any": strict_json(c), "_opens": c.rlike(OBJECT_START), "_blank": c.rlike(BLANK)})
    d = d.withColumn("_obj", F.when(F.col("_opens"), F.col("_any")))
    d = read_fields(d, fields, body="_obj", flag="_bad")
    reason = (F.when(c.isNull(), F.lit(None)).when(F.col("_blank"), "empty").when(F.col("_any").isNull(), "not_json")
              .when(F.col("_obj").isNull(), "not_object").when(F.col("_bad"), "bad_field"))
    return d.withColumn(name, reason).select(*df.columns, name)


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to whole UTC units of ``seconds`` (60 for minutes, 3600 for
    hours), by epoch arithmetic, so the result does not depend on the session time zone."""
    micros = F.unix_micros(_col(ts))
    unit = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, unit))
