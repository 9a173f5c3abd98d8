"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is written to the
shared folder before the next one starts.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import stored, without_ids
from queueframe.llm.decontamination import benchmark_leaks
from queueframe.llm.labelled import id_remainder
from queueframe.llm.ngram_join import one_of_each_group
from queueframe.llm.packing import pack_documents
from queueframe.llm.secrets import without_secrets
from queueframe.llm.toxicity import without_toxic
from queueframe.plans.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    return without_toxic(docs, table(spark, folder, "labels"), id_remainder(5) != 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_ids(docs, benchmark_leaks(docs, table(spark, folder, "benchmark")), "leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their text."""
    return without_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
