"""Queue tables: messages and acknowledgement receipts as Parquet on shared storage.

Layout under a store root::

    _generations/<n>                                 current generation: highest n
    <gen>/messages/write=<write-id>/queue=<queue>/   envelope rows (Parquet)
    <gen>/acks/receipt_id=<receipt-id>/queue=<queue>/ messageId, acked_at
    <gen>/consumed/<receipt-id>/                     rows handed out by a consume
    _staging/<id>/                                   written first, then renamed into place

Compaction writes the pending messages into a new generation and then records it as
the newest entry under ``_generations``, so readers see the old tables or the new
ones, never a mix.

A store can be layered over existing tables of the same shape (for example a broker
export in ``queue_messages`` form and a receipt log in ``queue_acks`` form).  Those are
read in place and never rewritten; new messages and receipts go under the root.

A message is pending while no receipt names its (messageId, queue).  Rows without a
messageId can never be acknowledged and are always pending.  Every write is staged
and published with one directory rename, so readers see all of a write or none of it,
and a write id that is already published is skipped, which makes replays no-ops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from queueframe.functions.envelope import ENVELOPE_COLUMNS, QUEUE_PREFIX, bare_queue, new_message_id
from queueframe.sources import fs

MESSAGE_FILE_SCHEMA = StructType([
    StructField("content", StringType()), StructField("correlationId", StringType()),
    StructField("jmsType", StringType()), StructField("messageId", StringType()),
    StructField("write", StringType()), StructField("queue", StringType()),
])
ACK_FILE_SCHEMA = StructType([
    StructField("messageId", StringType()), StructField("acked_at", TimestampType()),
    StructField("receipt_id", StringType()), StructField("queue", StringType()),
])
ACK_COLUMNS = ["messageId", "queue", "receipt_id", "acked_at"]
_ACK_SCHEMA = StructType([ACK_FILE_SCHEMA[c] for c in ACK_COLUMNS])

FIRST_GENERATION = "gen-0"
SAVE_MODES = ("append", "errorifexists", "error", "default", "ignore", "overwrite")


class QueueStore:
    """Read, peek, publish and acknowledge messages kept as Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, base_messages: str | None = None,
                 base_acks: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_dir = f"{self.root}/_staging"
        fs.mkdirs(spark, self.staging_dir)
        self._bases = base_messages, base_acks
        self._locate()

    def _locate(self) -> None:
        """Find the current generation, which another store's compaction may have replaced."""
        self.generation = (fs.read_latest(self.spark, f"{self.root}/_generations") or FIRST_GENERATION).strip()
        # Tables the store was layered over belong to the first generation only; a
        # compaction folds them into its own output.
        self.base_messages, self.base_acks = self._bases if self.generation == FIRST_GENERATION else (None, None)
        gen = f"{self.root}/{self.generation}"
        self.messages_dir, self.acks_dir, self.consumed_dir = f"{gen}/messages", f"{gen}/acks", f"{gen}/consumed"
        for d in (self.messages_dir, self.acks_dir, self.consumed_dir):
            fs.mkdirs(self.spark, d)

    # ------------------------------------------------------------------ reading
    def messages(self, queue: str | None = None) -> DataFrame:
        """Every stored row, queue given as its bare name; repeated rows stay repeated."""
        self._locate()
        return self._messages(queue)

    def _messages(self, queue: str | None = None) -> DataFrame:
        written = self.spark.read.schema(MESSAGE_FILE_SCHEMA).parquet(self.messages_dir)
        if queue is not None:
            written = written.filter(F.col("queue") == queue)
        frames = [written.select(*ENVELOPE_COLUMNS)]
        if self.base_messages:
            base = self.spark.read.parquet(self.base_messages)
            if queue is not None:
                # Both spellings, so the filter reaches the Parquet scan as an IN list.
                base = base.filter(F.col("queue").isin(queue, QUEUE_PREFIX + queue))
            frames.insert(0, base.select(*[bare_queue("queue").alias(c) if c == "queue" else F.col(c)
                                           for c in ENVELOPE_COLUMNS]))
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def acks(self, queue: str | None = None) -> DataFrame:
        """Every acknowledgement row: messageId, queue, receipt_id, acked_at."""
        self._locate()
        return self._acks(queue)

    def _acks(self, queue: str | None = None) -> DataFrame:
        written = self.spark.read.schema(ACK_FILE_SCHEMA).parquet(self.acks_dir).select(*ACK_COLUMNS)
        if self.base_acks:
            base = self.spark.read.parquet(self.base_acks).select(
                "messageId", "queue", "receipt_id", F.col("acked_at").cast("timestamp"))
            written = base.unionByName(written)
        # Revocations lie in the receipt log as well, in folders that the read above passes over.
        revoked = f"{self.acks_dir}/receipt_id=*/_revoked"
        if fs.any_match(self.spark, revoked):
            written = written.join(self.spark.read.schema(_ACK_SCHEMA).parquet(revoked), ACK_COLUMNS, "left_anti")
        return written if queue is None else written.filter(F.col("queue") == queue)

    def pending(self, queue: str | None = None) -> DataFrame:
        """Messages not acknowledged on their queue (a peek: nothing is written)."""
        self._locate()  # once, so that messages and receipts are of one generation
        return pending_messages(self._messages(queue), self._acks(queue))

    # ------------------------------------------------------------------ writing
    def _publish(self, df: DataFrame, name: str, partition_by: list[str]) -> bool:
        """Stage ``df`` and move it to ``name`` in the current generation; false when that exists."""
        self._locate()
        if fs.exists(self.spark, f"{self.root}/{self.generation}/{name}"):
            return False
        stage = f"{self.staging_dir}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(stage)
        return self._place(stage, name)

    def _place(self, source: str, name: str) -> bool:
        """Move a folder to ``name`` in the current generation, and on to the next one if a
        compaction that has not read it takes over in between."""
        self._locate()
        used = self.generation
        if not fs.rename(self.spark, source, f"{self.root}/{used}/{name}"):
            return False
        self._locate()
        if self.generation != used:
            self._carry_over(used, [name])
        return True

    def _carry_over(self, replaced: str, names: list[str]) -> None:
        """Move those of ``names`` that the compaction of generation ``replaced`` has not read."""
        steps = f"{self.root}/_generations"
        order = [FIRST_GENERATION, *(fs.read_text(self.spark, f"{steps}/{n}").strip()
                                     for n in fs.list_names(self.spark, steps) if n.isdigit())]
        successor = order[order.index(replaced) + 1]
        folded = set((fs.read_text(self.spark, f"{self.root}/{successor}/_folded") or "").split("\n"))
        for name in names:
            if name not in folded:
                self._place(f"{self.root}/{replaced}/{name}", name)

    def _published(self, generation: str) -> list[str]:
        """Names of all writes and receipts of a generation."""
        return [f"{kind}/{n}" for kind in ("messages", "acks")
                for n in fs.list_names(self.spark, f"{self.root}/{generation}/{kind}") if "=" in n]

    def write(self, df: DataFrame, mode: str = "append", write_id: str | None = None,
              fill_ids: bool = True) -> str | None:
        """Append envelope rows as messages, one per row.

        The frame needs ``content`` and ``queue`` columns (missing headers are written as
        null); project other tables with ``to_envelope`` first.  ``overwrite`` is refused
        before anything is written, since sent messages cannot be taken back; the other
        save modes append.  A null messageId is replaced by a new ``ID:`` value unless
        ``fill_ids`` is false (rows that never had an id stay unacknowledgeable).  With a
        ``write_id`` the write happens at most once: a second write of the same id is a
        no-op and returns None.
        """
        mode = (mode or "append").lower()
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        if mode == "overwrite":
            raise ValueError("queue tables refuse save mode overwrite: sent messages cannot be replaced")
        if "content" not in df.columns:
            raise ValueError("frame has no content column; project it with to_envelope first")
        missing = [c for c in ENVELOPE_COLUMNS if c not in df.columns]
        if "queue" in missing:
            raise ValueError("frame has no queue column")
        rows = df.select(*[F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string").alias(c)
                           for c in ENVELOPE_COLUMNS])
        if fill_ids:
            rows = rows.withColumn("messageId", F.coalesce(F.col("messageId"), new_message_id()))
        write_id = write_id or uuid.uuid4().hex
        published = self._publish(rows, f"messages/write={write_id}", ["queue"])
        return write_id if published else None

    def write_batches(self, df: DataFrame, write_col: str = "write", fill_ids: bool = True) -> list[str]:
        """Publish many writes in one Spark job: ``write_col`` names each row's write id.

        All rows are staged in one job, partitioned by write id and queue; then each
        write id not yet published is renamed into place on its own, so each one is
        all-or-nothing and a write id published before is skipped.  Returns the write
        ids published by this call.
        """
        rows = df.select(*[F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string").alias(c)
                           for c in ENVELOPE_COLUMNS], F.col(write_col).cast("string").alias("write"))
        if fill_ids:
            rows = rows.withColumn("messageId", F.coalesce(F.col("messageId"), new_message_id()))
        stage = f"{self.staging_dir}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy("write", "queue").parquet(stage)
        names = [f"messages/{n}" for n in fs.list_names(self.spark, stage) if n.startswith("write=")]
        self._locate()
        used = self.generation
        moved = fs.rename_all(self.spark, [(f"{stage}/{n.split('/', 1)[1]}", f"{self.root}/{used}/{n}") for n in names])
        placed = [n for n, done in zip(names, moved) if done]
        self._locate()
        if self.generation != used:
            self._carry_over(used, placed)
        return [n[len("messages/write="):] for n in placed]

    def messages_by_write(self) -> DataFrame:
        """Stored rows with the id of the write that published them (``write``)."""
        return self.spark.read.schema(MESSAGE_FILE_SCHEMA).parquet(self.messages_dir)

    def written(self, write_id: str | None) -> DataFrame:
        """The rows of one published write (empty for None), queue included."""
        if write_id is None:
            return self.spark.createDataFrame([], _ENVELOPE_FILE_SCHEMA)
        return (self.spark.read.schema(MESSAGE_FILE_SCHEMA).option("basePath", self.messages_dir)
                .parquet(f"{self.messages_dir}/write={write_id}").select(*ENVELOPE_COLUMNS))

    def has_write(self, write_id: str) -> bool:
        self._locate()
        return fs.exists(self.spark, f"{self.messages_dir}/write={write_id}")

    def acknowledge(self, ids: DataFrame, receipt_id: str | None = None) -> str | None:
        """Write one receipt acknowledging the distinct non-null (messageId, queue) of ``ids``."""
        receipt_id = receipt_id or f"rcpt-{uuid.uuid4().hex}"
        rows = (ids.select("messageId", "queue").filter(F.col("messageId").isNotNull())
                .distinct().withColumn("acked_at", F.current_timestamp()))
        published = self._publish(rows, f"acks/receipt_id={receipt_id}", ["queue"])
        return receipt_id if published else None

    def publish_receipt(self, stage: str, receipt_id: str) -> bool:
        """Make a staged receipt folder, with all that lies in it, visible at once."""
        return self._place(stage, f"acks/receipt_id={receipt_id}")

    def revoke(self, queue: str, since: str, until: str) -> DataFrame:
        """Take back the acknowledgements written on ``queue`` from ``since`` until before ``until``.

        All of them are revoked with one rename, or none.  Returns the messages that wait again:
        those without any other acknowledgement on the queue.  A second call finds nothing to revoke,
        returns no rows and writes nothing.
        """
        at = F.col("acked_at")
        stage = f"{self.staging_dir}/{uuid.uuid4().hex}"
        wrong = self.acks(queue).filter((at >= F.lit(since).cast("timestamp")) & (at < F.lit(until).cast("timestamp"))).distinct()
        wrong.write.parquet(f"{stage}/_revoked")
        if self.spark.read.schema(_ACK_SCHEMA).parquet(f"{stage}/_revoked").isEmpty():
            return self.spark.createDataFrame([], _ENVELOPE_FILE_SCHEMA)
        receipt_id = f"revocation-{uuid.uuid4().hex}"
        self.publish_receipt(stage, receipt_id)
        ids = self.spark.read.schema(_ACK_SCHEMA).parquet(f"{self.acks_dir}/receipt_id={receipt_id}/_revoked").select("messageId").distinct()
        return self.pending(queue).join(ids, "messageId", "left_semi").select(*ENVELOPE_COLUMNS)

    def consume(self, queue: str, receipt_id: str | None = None) -> DataFrame:
        """Return the pending messages of ``queue`` and acknowledge them.

        The rows are stored first and the receipt written second, so a crash in between
        leaves them pending (redelivered, never lost).  The returned frame reads the
        stored rows and therefore gives the same answer on every action.
        """
        receipt_id = receipt_id or f"rcpt-{uuid.uuid4().hex}"
        self._publish(self.pending(queue), f"consumed/{receipt_id}", [])
        target = f"{self.consumed_dir}/{receipt_id}"
        taken = self.spark.read.schema(_ENVELOPE_FILE_SCHEMA).parquet(target)
        self.acknowledge(taken, receipt_id)
        return taken


    # ------------------------------------------------------------------ compaction
    def compact(self) -> DataFrame:
        """Keep only pending messages; drop acknowledged ones and every receipt.

        The pending rows (repeats included) are written as the single write of a new
        generation, which then becomes current.  Returns, per queue seen in messages or
        acks: rows_before, rows_after, acks_before and acks_after (always 0).

        Fails and changes nothing when messages or receipts arrive while it reads; those that
        arrive after that move on to the new generation, from stores opened before as well.
        """
        self._locate()
        replaced = self.generation
        names = self._published(replaced)
        before_rows = self.messages().groupBy("queue").agg(F.count(F.lit(1)).alias("rows_before"))
        before_acks = self.acks().groupBy("queue").agg(F.count(F.lit(1)).alias("acks_before"))
        report_path = f"{self.root}/_reports/compact-{uuid.uuid4().hex}"
        before_rows.join(before_acks, "queue", "full").write.parquet(report_path)
        new_gen = f"gen-{uuid.uuid4().hex[:16]}"
        # Nobody reads the new generation before it is recorded, so it needs no staging.
        self.pending().write.partitionBy("queue").parquet(f"{self.root}/{new_gen}/messages/write={new_gen}")
        fs.write_text(self.spark, f"{self.root}/{new_gen}/_folded", "\n".join(names))
        self._locate()
        if self.generation != replaced or self._published(replaced) != names:
            raise RuntimeError("the queues changed during the compaction; nothing was replaced, run it again")
        fs.write_next(self.spark, f"{self.root}/_generations", new_gen)
        self._locate()
        self._carry_over(replaced, self._published(replaced))
        after = self.messages().groupBy("queue").agg(F.count(F.lit(1)).alias("rows_after"))
        before = self.spark.read.parquet(report_path)
        return (before.join(after, "queue", "left")
                .select("queue", F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
                        F.coalesce("acks_before", F.lit(0)).cast("bigint").alias("acks_before"),
                        F.lit(0).cast("bigint").alias("acks_after")))


_ENVELOPE_FILE_SCHEMA = StructType([StructField(c, StringType()) for c in ENVELOPE_COLUMNS])


def pending_messages(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Rows of ``messages`` (bare queue) with no ack of the same (messageId, queue).

    Pending ids are found first on the narrow key columns alone (an anti join of
    message keys and ack keys); the messages, bodies included, are then semi-joined to
    those ids.  In a queue whose history is mostly acknowledged the pending ids are few,
    so Spark broadcasts them or prunes the message scan with a runtime Bloom filter, and
    acknowledged bodies are never shuffled.  Ids are near unique, so the key shuffles
    carry no hot value even when one queue holds most of the rows.  Rows without an id
    are always pending.
    """
    with_id = messages.filter(F.col("messageId").isNotNull())
    keys = with_id.select("messageId", "queue")
    open_ids = keys.join(acks.select("messageId", "queue"), on=["messageId", "queue"], how="left_anti")
    pending = with_id.join(open_ids, on=["messageId", "queue"], how="left_semi").select(*ENVELOPE_COLUMNS)
    return pending.unionByName(messages.filter(F.col("messageId").isNull()).select(*ENVELOPE_COLUMNS))
