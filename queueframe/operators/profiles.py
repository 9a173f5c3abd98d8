"""The history of account profiles, from messages that carry whole profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queueframe.functions.payload import events, utc_floor

PROFILE = ("email", "locale", "displayName")
PROFILE_TYPES = ("user.signup", "user.updated")


def _neighbour(rows: DataFrame, last: Column, shifted) -> DataFrame:
    """Per account and block, ``near``: the value ``last`` of the nearest block before or after it that has rows."""
    blocks = rows.groupBy("account", "block").agg(last.alias("near"))
    return blocks.select("account", "block", shifted("near").over(Window.partitionBy("account").orderBy("block")).alias("near"))


def account_profile_history(messages: DataFrame, block_seconds: int = 3_600) -> DataFrame:
    """One row per version of an account's profile: ``account``, its values, ``valid_from`` and ``valid_to``.

    A message starts a version unless its values equal those of the message before it in event time.
    Of several at one instant the greatest ``eventId`` counts, then the greatest values.
    Bodies without an integer ``eventId``, a text ``account`` and a zoned ``ts`` are skipped.

    Rows are compared inside blocks of ``block_seconds``.  Across blocks only one value per block
    travels, so an account with a large share of all messages is spread over many tasks.
    """
    seen = events(messages.filter(F.col("jmsType").isin(*PROFILE_TYPES)), strings=("account", *PROFILE), keep=(), require=("eventId", "ts", "account"))
    seen = (seen.groupBy("account", "ts").agg(F.max(F.struct("eventId", *PROFILE)).alias("o"))
            .select("account", "ts", utc_floor("ts", block_seconds).alias("block"), F.struct(*[F.col(f"o.{c}") for c in PROFILE]).alias("profile")))
    order = Window.partitionBy("account", "block").orderBy("ts")
    previous = F.coalesce(F.lag("profile").over(order), F.col("near"))
    versions = (seen.join(_neighbour(seen, F.max_by("profile", "ts"), F.lag), ["account", "block"])
                .withColumn("previous", previous).filter(~F.col("profile").eqNullSafe(F.col("previous"))).drop("near", "previous"))
    following = F.coalesce(F.lead("ts").over(order), F.col("near"))
    return (versions.join(_neighbour(versions, F.min("ts"), F.lead), ["account", "block"])
            .select("account", "profile.*", F.col("ts").alias("valid_from"), following.alias("valid_to")))
