"""Transactional-outbox jobs: publish business rows as messages, find double writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType

from queueframe.functions.encode import from_json_body, json_text
from queueframe.sources.store import QueueStore



def _comparable(df: DataFrame, name: str):
    """A groupable, exactly comparable form of a column (maps become entry lists)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, MapType):
        return F.map_entries(F.col(name))
    return F.col(name)


def double_writes(outbox: DataFrame, id_col: str = "outbox_id", ignore=("outbox_id", "created_at")) -> DataFrame:
    """Groups of outbox entries equal in every column but id and creation time.

    Grouping treats nulls as equal and NaN as NaN; maps compare as ordered entry lists.
    Counts and first ids are partial aggregates; the id list is collected per group.
    """
    keys = [_comparable(outbox, c).alias(c) for c in outbox.columns if c not in ignore]
    grouped = outbox.groupBy(*keys).agg(F.min(id_col).alias("first_outbox_id"), F.count(F.lit(1)).alias("n_copies"),
                                        F.array_sort(F.collect_list(id_col)).alias("outbox_ids"))
    return grouped.filter(F.col("n_copies") > 1).select("first_outbox_id", "n_copies", "outbox_ids")


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """Envelope rows of outbox entries: JSON body, one queue per aggregate type."""
    return outbox.select(
        json_text(outbox).alias("content"),
        F.concat(F.col("aggregate_type"), F.lit(":"), F.col("aggregate_id").cast("string")).alias("correlationId"),
        F.col("event_type").alias("jmsType"),
        F.concat(F.lit("ID:outbox-"), F.col("outbox_id").cast("string")).alias("messageId"),
        F.concat(F.col("aggregate_type"), F.lit(".events")).alias("queue"))


def publish_outbox(store: QueueStore, outbox: DataFrame) -> DataFrame:
    """Publish outbox entries not yet published; returns the messages written by this run.

    The published messages themselves are the record of what was sent: an entry whose
    ``ID:outbox-<id>`` already sits in the store is skipped, and the write is one atomic
    publish, so a rerun or a retry after a crash sends nothing twice.
    """
    msgs = outbox_messages(outbox)
    sent = store.messages().filter(F.col("messageId").startswith("ID:outbox-")).select("messageId").distinct()
    fresh = msgs.join(sent, "messageId", "left_anti").select(*msgs.columns)
    return store.written(store.write(fresh))


def json_round_trip(outbox: DataFrame, store: QueueStore, queue: str = "outbox", id_col: str = "outbox_id") -> DataFrame:
    """Publish rows as JSON messages, read them back, parse and compare column by column.

    Floating columns also compare their text, so -0.0 must keep its sign; maps compare
    as ordered entry lists.
    """
    msgs = outbox.select(json_text(outbox).alias("content"), F.lit(None).cast("string").alias("correlationId"),
                         F.lit(None).cast("string").alias("jmsType"),
                         F.concat(F.lit("ID:"), F.col(id_col).cast("string")).alias("messageId"),
                         F.lit(queue).alias("queue"))
    back = store.written(store.write(msgs))
    parsed = back.select(from_json_body(F.col("content"), outbox.schema).alias("p")).select("p.*")
    a, b = outbox.alias("a"), parsed.alias("b")
    joined = a.join(b, F.col(f"a.{id_col}") == F.col(f"b.{id_col}"), "left")
    equal = F.lit(True)
    for f in outbox.schema.fields:
        x, y = F.col(f"a.{f.name}"), F.col(f"b.{f.name}")
        if isinstance(f.dataType, MapType):
            x, y = F.map_entries(x), F.map_entries(y)
        same = x.eqNullSafe(y)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            same = same & x.cast("string").eqNullSafe(y.cast("string"))
        equal = equal & same
    return joined.select(F.col(f"a.{id_col}").alias(id_col), F.coalesce(equal, F.lit(False)).alias("equal"))
