"""The message envelope: five nullable string columns, in this order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ENVELOPE_COLUMNS = ["content", "correlationId", "jmsType", "messageId", "queue"]
ENVELOPE_SCHEMA = StructType([StructField(name, StringType(), True) for name in ENVELOPE_COLUMNS])
ENVELOPE_DDL = ", ".join(f"{name} STRING" for name in ENVELOPE_COLUMNS)

QUEUE_PREFIX = "queue://"


def bare_queue(queue: Column | str = "queue") -> Column:
    """Destination name without one leading ``queue://`` as some providers report it."""
    col = F.col(queue) if isinstance(queue, str) else queue
    return F.when(col.startswith(QUEUE_PREFIX), col.substr(len(QUEUE_PREFIX) + 1, 1 << 30)).otherwise(col)


def with_bare_queue(df: DataFrame) -> DataFrame:
    return df.withColumn("queue", bare_queue("queue"))


def envelope(df: DataFrame) -> DataFrame:
    """Select the envelope columns of a frame that already carries them."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in ENVELOPE_COLUMNS])


def new_message_id() -> Column:
    """A fresh broker-style id, ``ID:`` and a random UUID."""
    return F.concat(F.lit("ID:"), F.expr("uuid()"))


def _as_column(value, df: DataFrame) -> Column:
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, Column):
        return value.cast("string")
    if value in df.columns:
        return F.col(value).cast("string")
    return F.lit(value).cast("string")


def to_envelope(df: DataFrame, queue, content=None, correlation_id=None, jms_type=None,
                message_id=None) -> DataFrame:
    """Project any table onto the envelope.

    ``queue`` is a literal name or a ``Column``.  Each header argument is a column
    name, a ``Column`` or a literal.  ``content``
    defaults to the row text of the whole row (see ``encode.row_text``), and
    ``message_id`` to a generated ``ID:<uuid>``.  Headers mapped from null stay null.
    """
    from queueframe.functions.encode import row_text

    body = row_text(df) if content is None else _as_column(content, df)
    mid = new_message_id() if message_id is None else _as_column(message_id, df)
    dest = queue if isinstance(queue, Column) else F.lit(queue)
    return df.select(body.alias("content"), _as_column(correlation_id, df).alias("correlationId"),
                     _as_column(jms_type, df).alias("jmsType"), mid.alias("messageId"),
                     dest.cast("string").alias("queue"))
