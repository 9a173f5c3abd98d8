"""Tables that a stream fills with every key once, however late or often its rows arrive.

A stream's own deduplication forgets a key once the watermark has passed it, and drops rows that
come later, whether they repeat anything or not.  Here the table itself is the memory.  Copies of
a row carry the same event time, so the table is parted by event time and a micro-batch is
compared with the stored keys of its own parts only: times that the stream has left behind cost
nothing until a late row brings them up.

A micro-batch is staged and published with one rename, which also publishes its keys, so a stopped
run leaves nothing behind and a replayed batch is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from queueframe.operators.delivery import one_per_key
from queueframe.sources import fs

PART_COLUMN = "_part"
# Micro-batches that touch more parts are compared with all of them: a longer filter saves nothing.
MOST_PARTS = 5_000


class DistinctTable:
    """Rows of ``schema``, one for each ``keys``; rows in which one of the keys is null are all kept.

    ``time`` names the event time that all copies of a key share.  ``folders`` are further columns
    that part the table into folders, so that readers of one value read only its files.  A part holds
    ``hours`` hours of event time, always the same for one table; shorter parts suit busy streams.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str], time: str, folders: tuple[str, ...] = (),
                 hours: int = 24):
        self.spark, self.keys, self.time, self.schema, self.hours = spark, keys, time, schema, hours
        self.batches_dir, self.staging_dir = f"{root.rstrip('/')}/batches", f"{root.rstrip('/')}/_staging"
        # Folder names cannot tell an empty text from null, so the columns stay in the files too.
        self.folders = {f"_{c}": c for c in folders}
        fs.mkdirs(spark, self.batches_dir)
        fs.mkdirs(spark, self.staging_dir)

    def _stored(self) -> DataFrame:
        parts = [StructField(c, self.schema[name].dataType) for c, name in self.folders.items()]
        return self.spark.read.schema(StructType([*self.schema.fields, *parts, StructField(PART_COLUMN, LongType())])).parquet(self.batches_dir)

    def read(self, **folders: str) -> DataFrame:
        """All rows stored so far, or those with the given values in columns that part the table."""
        rows = self._stored()
        for name, value in folders.items():
            # The folder spares other files; it cannot tell an empty text from null, the column can.
            folder = F.col(f"_{name}").isNull() if value == "" else F.col(f"_{name}") == value
            rows = rows.filter(folder & (F.col(name) == value))
        return rows.select(self.schema.names)

    def write_batch(self, rows: DataFrame, stream_id: str, batch_id: int) -> bool:
        """Store the new keys of a micro-batch; false when it is already stored."""
        name = f"{self.batches_dir}/write={stream_id}-{batch_id}"
        if fs.exists(self.spark, name):
            return False
        part = F.floor(F.unix_micros(self.time) / (3_600_000_000 * self.hours))
        rows = rows.select(self.schema.names).withColumn(PART_COLUMN, part).persist()
        try:
            keyed = F.lit(True)
            for key in self.keys:
                keyed = keyed & F.col(key).isNotNull()
            touched = [r[0] for r in rows.filter(keyed).select(PART_COLUMN).distinct().limit(MOST_PARTS + 1).collect()]
            known = self._stored()
            if len(touched) <= MOST_PARTS:
                known = known.filter(F.col(PART_COLUMN).isin([h for h in touched if h is not None]) | F.lit(None in touched) & F.col(PART_COLUMN).isNull())
            new = one_per_key(rows.filter(keyed), self.keys).join(known.select(self.keys), self.keys, "left_anti").select(rows.columns)
            new = new.unionByName(rows.filter(~keyed)).withColumns({c: F.col(name) for c, name in self.folders.items()})
            stage = f"{self.staging_dir}/{uuid.uuid4().hex}"
            # One task for each part, more for a part with many rows.
            parts = [*self.folders, PART_COLUMN]
            new.hint("rebalance", *parts).write.partitionBy(*parts).parquet(stage)
        finally:
            rows.unpersist()
        return fs.rename(self.spark, stage, name)
