"""How the backlog of every queue grew and shrank, exact to the microsecond.

A running count over a queue's whole history would order all of its messages in one task.  Changes are
summed per instant instead, then per second, hour and queue, and at each step a stretch of time
is one row: by how much the count changed over it, and how high it rose inside.  So no window
holds more than the microseconds of a second, the seconds of an hour or the hours of a queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND


def _start(unit: int) -> Column:
    return F.col("at") - F.pmod("at", F.lit(unit))


def _combined(stretches: DataFrame, unit: int) -> DataFrame:
    """Rows ``queue, at, first, change, top`` joined into stretches of ``unit`` microseconds.

    ``change`` is the sum of a stretch; ``top`` the highest count at any change in it, relative to
    the count before it; ``first`` its first change.
    """
    order = Window.partitionBy("queue", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("change").over(order) - F.col("change")
    return (stretches.withColumn("start", _start(unit)).withColumn("top", F.col("top") + before)
            .groupBy("queue", F.col("start").alias("at"))
            .agg(F.min("first").alias("first"), F.sum("change").alias("change"), F.max("top").alias("top")))


def queue_depth_timeline(stores: DataFrame, acks: DataFrame) -> DataFrame:
    """Per queue and hour in which a message came or went: ``n_stored, n_left, depth, peak_depth``.

    A message (messageId, queue) of ``stores`` waits from its first ``stored_at`` until its first
    ``acked_at`` in ``acks``, not at all if that is earlier, and for ever without one.  ``depth`` is
    the count at the end of the hour, ``peak_depth`` the highest in it, including messages that
    waited when it began.  Acknowledgements of other messages don't count.
    """
    none = F.lit(None).cast("timestamp")
    both = (stores.select("messageId", "queue", "stored_at", none.alias("acked_at"))
            .unionByName(acks.select("messageId", "queue", none.alias("stored_at"), "acked_at")))
    waits = (both.groupBy("messageId", "queue").agg(F.unix_micros(F.min("stored_at")).alias("enters"), F.unix_micros(F.min("acked_at")).alias("leaves"))
             .filter(F.col("enters").isNotNull()))
    leaves = F.when(F.col("leaves").isNotNull(), F.greatest("enters", "leaves"))
    moves = waits.select("queue", F.inline(F.array(F.struct(F.col("enters").alias("at"), F.lit(1).alias("stored"), F.lit(0).alias("left")),
                                                   F.struct(leaves.alias("at"), F.lit(0).alias("stored"), F.lit(1).alias("left"))))).filter("at IS NOT NULL")
    instants = moves.groupBy("queue", "at").agg(F.sum("stored").alias("stored"), F.sum("left").alias("left"))
    change = F.col("stored") - F.col("left")
    hours = _combined(_combined(instants.select("queue", "at", F.col("at").alias("first"), change.alias("change"), change.alias("top")), SECOND), HOUR)
    counts = moves.groupBy("queue", _start(HOUR).alias("at")).agg(F.sum("stored").alias("n_stored"), F.sum("left").alias("n_left"))
    depth = F.sum("change").over(Window.partitionBy("queue").orderBy("at"))
    before = F.col("depth") - F.col("change")
    # Messages that waited when the hour began count unless its very first instant changed them.
    peak = F.greatest(before + F.col("top"), F.when(F.col("first") > F.col("at"), before))
    return (hours.join(counts, ["queue", "at"]).withColumn("depth", depth)
            .select("queue", F.timestamp_micros("at").alias("hour"), "n_stored", "n_left", "depth", peak.alias("peak_depth")))
