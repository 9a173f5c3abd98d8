"""Orders as nested documents, published as messages for services that want them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from queueframe.functions.encode import from_json_body, json_text
from queueframe.functions.envelope import ENVELOPE_COLUMNS
from queueframe.sources.store import QueueStore

QUEUE = "orders.documents"
LINE = StructType().add("l_linenumber", "integer").add("l_partkey", "long").add("l_quantity", "double").add("l_extendedprice", "double")
DOCUMENT = (StructType().add("o_orderkey", "long").add("o_totalprice", "double").add("order_date", "date").add("c_name", "string")
            .add("lines", ArrayType(LINE)))


def order_documents(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order: its customer's name and its line items, sorted by all of their values.

    Missing values sort first and NaN last.  Orders without lines have an empty list, those without a known
    customer no name.  Lists are begun where the lines are read, so few rows travel for an order with many lines.
    """
    listed = (lines.filter("l_orderkey IS NOT NULL").groupBy(F.col("l_orderkey").alias("o_orderkey"))
              .agg(F.sort_array(F.collect_list(F.struct(*LINE.names))).alias("lines")))
    names = customers.select(F.col("c_custkey").alias("o_custkey"), "c_name")
    return (orders.select("o_orderkey", "o_custkey", "o_totalprice", F.col("o_orderdate").cast("date").alias("order_date"))
            .join(names, "o_custkey", "left").join(listed, "o_orderkey", "left")
            .select("o_orderkey", "o_totalprice", "order_date", "c_name", F.coalesce("lines", F.array().cast(DOCUMENT["lines"].dataType)).alias("lines")))


def publish_order_documents(store: QueueStore, documents: DataFrame, queue: str = QUEUE) -> str | None:
    """Publish documents whose order has no message on ``queue`` yet, all at once or none; returns the write id."""
    none = F.lit(None).cast("string")
    messages = documents.select(json_text(documents).alias("content"), none.alias("correlationId"), F.lit("order.document").alias("jmsType"),
                                F.concat(F.lit("ID:order-"), F.col("o_orderkey").cast("string")).alias("messageId"), F.lit(queue).alias("queue"))
    sent = store.messages(queue).select("messageId")
    return store.write(messages.join(sent, "messageId", "left_anti").select(*ENVELOPE_COLUMNS))


def read_order_documents(store: QueueStore, queue: str = QUEUE) -> DataFrame:
    """The published documents as typed columns, with their message ids."""
    return store.messages(queue).select("messageId", from_json_body(F.col("content"), DOCUMENT).alias("d")).select("messageId", "d.*")
