"""As-of joins: for each left row, the latest right row of the same key at or before it.

Spark has no as-of join operator.  A window over the union of both sides partitioned
by key alone would put a hot key in one task, so the position axis is cut into
buckets and the work split in two:

* inside a bucket, a running maximum over the union of left and right rows of one
  (key, bucket) finds the latest right row not after each left row;
* across buckets, each (key, bucket) gets the latest right row of all earlier buckets
  from a window over per-bucket summaries, whose count per key is bounded by the span
  of positions divided by the bucket width, not by the number of rows.

The answer is the in-bucket match when there is one, else the carried one.  The
default bucket is five minutes of event time: a key holding a third of all rows still
spreads over as many tasks as it has busy five-minute spans, while the carry window
sees one summary row per key and busy bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 300 * 1_000_000


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_pos: Column, right_pos: Column,
                right_cols: list[str], tie: Column | None = None, bucket: int = BUCKET_MICROS,
                name: str = "_match") -> DataFrame:
    """Add struct column ``name`` holding the right row with the greatest position not
    above the left row's (ties go to the greater ``tie``), or null when there is none.

    The struct has fields ``pos``, ``tie`` and one per ``right_cols`` entry.  Positions
    are BIGINT; use ``unix_micros(ts)`` for time, or its negation to look forward.
    """
    tie = tie if tie is not None else F.lit(0)
    val = F.struct(right_pos.cast("bigint").alias("pos"), tie.alias("tie"), *[F.col(c) for c in right_cols])
    r = (right.filter(F.col(key).isNotNull())
         .select(F.col(key).alias("_k"), right_pos.cast("bigint").alias("_pos"), F.lit(0).alias("_side"),
                 val.alias("_val")))
    r = r.withColumn("_b", F.floor(F.col("_pos") / F.lit(bucket)).cast("bigint"))
    lcols = left.columns
    l = (left.withColumn("_k", F.col(key)).withColumn("_pos", left_pos.cast("bigint"))
         .withColumn("_side", F.lit(1)).withColumn("_b", F.floor(F.col("_pos") / F.lit(bucket)).cast("bigint")))
    u = l.unionByName(r, allowMissingColumns=True)
    inner = (Window.partitionBy("_k", "_b").orderBy("_pos", "_side")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_within", F.max(F.when(F.col("_side") == 0, F.col("_val"))).over(inner))
    matched = u.filter(F.col("_side") == 1)
    summaries = r.groupBy("_k", "_b").agg(F.max("_val").alias("_bmax"))
    wanted = l.select("_k", "_b").distinct()
    c = wanted.unionByName(summaries, allowMissingColumns=True)
    c = c.withColumn("_carry", F.max("_bmax").over(
        Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)))
    carry = c.groupBy("_k", "_b").agg(F.max("_carry").alias("_carry"))
    out = matched.join(carry, on=["_k", "_b"], how="left")
    return out.select(*lcols, F.coalesce(F.col("_within"), F.col("_carry")).alias(name))
