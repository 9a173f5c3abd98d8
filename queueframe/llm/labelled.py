"""Bounded samples of labelled documents, the basis of every classifier trained here."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from queueframe.llm.common import stored, text_documents


def id_remainder(divisor: int) -> Column:
    """crc32 of ``doc_id`` as text modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """Distinct ``text, label`` of at most ``limit`` labelled documents for which ``learn`` holds.

    The sample is the same for the same tables: labels are taken in the order of a hash of
    their ids.  Only ids and labels of the sample (16 bytes each) are handed to the tasks.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & learn)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return stored(text_documents(documents).join(F.broadcast(chosen), "doc_id")
                  .select("text", "label").distinct(), "labelled-sample")
