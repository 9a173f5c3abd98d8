"""Message bodies of every JMS kind, rendered as envelope text.

A broker export carries one body column per kind: ``text`` (text messages), ``bytes``
(bytes messages, and serialized Java objects for kind ``object``), ``fields`` (map
messages) and ``items`` (stream messages).  Only text survives in the envelope, so the
other kinds are rendered or flagged here, with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.functions.envelope import ENVELOPE_COLUMNS


def _kind() -> Column:
    return F.col("bodyKind")


def utf8_text(b: Column) -> Column:
    """Bytes decoded as UTF-8, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def map_json(m: Column) -> Column:
    """Compact JSON object of a string map, keys sorted by code point, null values kept."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def decoded_content(kind: Column | None = None) -> Column:
    """The text a body renders to, by kind; null for undecodable or null bodies."""
    kind = _kind() if kind is None else kind
    return (F.when(kind == "text", F.col("text"))
            .when(kind == "bytes", utf8_text(F.col("bytes")))
            .when(kind == "map", map_json(F.col("fields")))
            .when(kind == "stream", F.to_json(F.col("items"))))


def decode_error(kind: Column | None = None) -> Column:
    """True for bodies that cannot be rendered: objects, invalid UTF-8, unknown kinds."""
    kind = _kind() if kind is None else kind
    bad_bytes = (kind == "bytes") & F.col("bytes").isNotNull() & utf8_text(F.col("bytes")).isNull()
    known = kind.isin("text", "bytes", "map", "stream")
    return F.coalesce(bad_bytes | ~known, F.lit(True))


def null_body(kind: Column | None = None) -> Column:
    """True when the body column of the row's kind is null (false for unknown kinds)."""
    kind = _kind() if kind is None else kind
    return (F.when(kind == "text", F.col("text").isNull())
            .when(kind.isin("bytes", "object"), F.col("bytes").isNull())
            .when(kind == "map", F.col("fields").isNull())
            .when(kind == "stream", F.col("items").isNull())
            .otherwise(F.lit(False)))


def decode_bodies(raw: DataFrame) -> DataFrame:
    """Envelope rows plus ``decodeError``; headers and queue as stored."""
    return raw.select(decoded_content().alias("content"), "correlationId", "jmsType", "messageId", "queue",
                      decode_error().alias("decodeError"))


def filter_text_messages(raw: DataFrame, on_other: str = "fail") -> DataFrame:
    """Let text messages through.

    ``on_other="fail"`` (the default) fails the job on the first non-text row, before
    anything downstream (a write, an acknowledgement) can commit; it returns envelope
    rows.  ``on_other="split"`` keeps every row with an ``accepted`` flag and the
    ``bodyKind``; content is null for rejected rows.  Use ``split_text_messages`` for
    the two frames.
    """
    accepted = F.coalesce(_kind() == "text", F.lit(False))
    if on_other == "fail":
        guard = F.when(~accepted, F.raise_error(F.concat(
            F.lit("non-text message "), F.coalesce(F.col("messageId"), F.lit("<no id>")),
            F.lit(" of kind "), F.coalesce(_kind(), F.lit("<null>")))))
        checked = raw.withColumn("_guard", guard).filter(F.col("_guard").isNull())
        return checked.select(F.col("text").alias("content"), *ENVELOPE_COLUMNS[1:])
    if on_other != "split":
        raise ValueError("on_other must be 'fail' or 'split'")
    return raw.select("bodyKind", F.when(accepted, F.col("text")).alias("content"), *ENVELOPE_COLUMNS[1:],
                      accepted.alias("accepted"))


def split_text_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted envelope rows, rejected raw rows)."""
    flagged = raw.withColumn("_accepted", F.coalesce(_kind() == "text", F.lit(False)))
    ok = flagged.filter("_accepted").select(F.col("text").alias("content"), *ENVELOPE_COLUMNS[1:])
    rejected = flagged.filter(~F.col("_accepted")).drop("_accepted")
    return ok, rejected


def body_kind_stats(raw: DataFrame) -> DataFrame:
    """Per body kind: rows, null bodies, undecodable rows and distinct message ids."""
    undecodable = ((_kind() == "bytes") & F.col("bytes").isNotNull() & utf8_text(F.col("bytes")).isNull()) | \
        (_kind() == "object") | ~F.coalesce(_kind().isin("text", "bytes", "map", "stream", "object"), F.lit(False))
    return raw.groupBy("bodyKind").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(null_body(), 1)).alias("n_null_body"),
        F.count(F.when(F.coalesce(undecodable, F.lit(True)), 1)).alias("n_undecodable"),
        F.count_distinct("messageId").alias("n_message_ids"))
