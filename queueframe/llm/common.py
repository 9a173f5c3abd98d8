"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from queueframe.session import scratch_dir, ship_package

BATCH_BYTES = 8_000_000


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder of ``spark.checkpoint.dir`` and read it back: later
    steps reuse it, and a lost executor never causes the steps before it to run again."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _return_memory() -> None:
    """Give freed memory back to the system.  Python workers live on from stage to stage, and what
    they keep adds up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors.

    Batches of long texts are handed on in slices of about ``BATCH_BYTES``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
                for at in range(0, batch.num_rows, rows):
                    yield batch.slice(at, rows)

        yield from task(slices())
        _return_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_documents(df: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, whatever other columns a table has."""
    return df.select("doc_id", "text")


def without_ids(documents: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``documents`` without those in ``ids``, a table of one column ``doc_id``; rows without an
    id stay.  The ids are stored first, so that Spark sees their true size and sends a small
    table to the documents instead of shuffling all texts."""
    return documents.join(stored(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(documents.columns)
