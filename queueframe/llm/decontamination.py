"""Benchmark passages in documents, verbatim or paraphrased, by latent semantic retrieval.

Documents are cut into overlapping passages.  Those that hold several telling words of the
benchmark become TF-IDF vectors; a randomised singular value decomposition, computed over
all of them by Spark, gives a latent space in which passages are compared with benchmark
items.  Candidates must then keep the item's words in order (longest common subsequence),
and those of its ending, where the answer stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import map_batches, stored, text_documents
from queueframe.plans.tables import table

PART_WORDS = 80  # longer items are compared in parts
PASSAGE_WORDS = 2 * PART_WORDS  # starting every PART_WORDS, so that each part fits into one
ITEMS_AT_ONCE = 5_000
LATENT = 128
TELLING_SHARE = 0.003  # a telling word is in at most this share of all passages
TELLING_WORDS = 3
LEAST_COSINE = 0.3
LEAST_COMMON = 0.55
LEAST_ANSWER = 0.4
LEAST_TELLING = 0.4  # of the weight of an item's telling words, so that common words don't decide
_EDGES = re.compile(r"[^\w\s]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return _EDGES.sub(" ", (text or "").lower()).split()


def common_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence; ``a`` is kept in the bits of a number."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    free = every
    for word in b:
        if met := free & places.get(word, 0):
            free = (free + met | free - met) & every
    return len(a) - free.bit_count()


def _passages(words: list, least: int = 1) -> Iterator[tuple[int, list]]:
    for at in range(0, max(len(words) - PART_WORDS, least), PART_WORDS):
        yield at, words[at:at + PASSAGE_WORDS]


def word_passages(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Number of passages with each word of ``vocabulary``, and of all passages under ``""``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value, {"": 0}
        for batch in batches:
            for text in batch.column(0):
                for _, passage in _passages(words_of(text.as_py())):
                    seen[""] += 1
                    for word in known.intersection(passage):
                        seen[word] = seen.get(word, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                         ["word", "n"])

    counts = map_batches(docs.select("text"), task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}  # one row a benchmark word


def _vectors(passages: list[list[str]], index: dict[str, int], weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1."""
    rows = np.zeros((len(passages), len(weights)), np.float32)
    for row, passage in zip(rows, passages):
        np.add.at(row, [index[w] for w in passage if w in index], 1)
    rows = np.log1p(rows) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_space(passages: DataFrame, items: np.ndarray, index: dict[str, int], weights: np.ndarray,
                 rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix with the items below it.

    Subspace iteration from a random start: each round multiplies the basis by the matrix
    and its transpose, block by block in the tasks, and orthogonalises the sum.  A task sends
    one matrix of telling words x ``LATENT``.
    """
    spark = passages.sparkSession
    basis = np.random.default_rng(5).normal(size=(len(weights), min(LATENT, len(weights)))).astype(np.float32)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((index, weights, basis))

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, weights, basis = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = _vectors([p.split(" ") for p in batch.column(0).slice(at, 256).to_pylist()], index, weights)
                    total += rows.T @ (rows @ basis)
            strip = 256
            yield pa.RecordBatch.from_arrays([pa.array(range(0, len(total), strip), pa.int32()), pa.array(
                [total[i:i + strip].tobytes() for i in range(0, len(total), strip)])], ["strip", "part"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for strip, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    sums[strip] = sums.get(strip, 0) + np.frombuffer(part, np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()],
                                                                                          pa.binary())], ["strip", "part"])

        parts = map_batches(passages.select("passage"), task, "strip int, part binary").repartition("strip")
        strips = sorted(map_batches(parts, add, "strip int, part binary").collect())
        moved = np.concatenate([np.frombuffer(r.part, np.float32) for r in strips]).reshape(basis.shape) if strips else 0
        # Items weigh as much as all passages, so that rarely copied ones keep their direction.
        scale = max(float(np.abs(moved).sum()), 1.0) / max(float(np.abs(items.T @ (items @ basis)).sum()), 1e-9)
        basis = np.linalg.qr(moved + scale * (items.T @ (items @ basis)))[0].astype(np.float32)
    return basis


def _leaks_of(docs: DataFrame, parts: list[tuple[int, list[str]]]) -> DataFrame:
    """Matches of up to ``ITEMS_AT_ONCE`` items, given as parts ``(item_id, words)``."""
    spark = docs.sparkSession
    seen = word_passages(docs, {w for _, words in parts for w in words})
    total = max(seen.get("", 0), 1)
    telling = set()
    for _, words in parts:
        rare = sorted(set(words), key=lambda w: (seen.get(w, 0), w))
        telling.update(rare[:TELLING_WORDS], (w for w in rare if seen.get(w, 0) <= TELLING_SHARE * total))
    index = {w: i for i, w in enumerate(sorted(telling))}
    weights = np.array([np.log((total + 1) / (seen.get(w, 0) + 1)) + 1 for w in sorted(telling)], np.float32)
    few = min([TELLING_WORDS, *(len(telling.intersection(words)) for _, words in parts)])
    known = spark.sparkContext.broadcast(telling)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = [], []
            for doc, text in zip(batch.column(0), batch.column(1)):
                for _, passage in _passages(words_of(text.as_py())):
                    if len(known.value.intersection(passage)) >= few:
                        ids.append(doc.as_py())
                        texts.append(" ".join(passage))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "passage"])

    passages = stored(map_batches(docs, choose, "doc_id long, passage string"), "telling-passages")
    items = _vectors([words for _, words in parts], index, weights)
    basis = latent_space(passages, items, index, weights)

    def place(rows: np.ndarray) -> np.ndarray:
        rows = rows @ basis
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    model = spark.sparkContext.broadcast((index, weights, place(items), parts))

    def telling_kept(words: list[str], passage: list[str]) -> float:
        index, weights = model.value[:2]
        worth = {w: float(weights[index[w]]) for w in words if w in index}
        return sum(worth[w] for w in worth.keys() & set(passage)) / sum(worth.values())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, latent, parts = model.value
        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = [p.split(" ") for p in some.column(1).to_pylist()]
                near = place(_vectors(texts, index, weights)) @ latent.T
                for row, item in np.argwhere(near >= LEAST_COSINE).tolist():
                    name, words = parts[item]
                    common = common_length(words, texts[row]) / len(words)
                    if common >= LEAST_COMMON and telling_kept(words, texts[row]) >= LEAST_TELLING:
                        answer = words[-max(len(words) // 4, 1):]
                        kept = common_length(answer, texts[row]) / len(answer)
                        if kept >= LEAST_ANSWER:
                            out.append((some.column(0)[row].as_py(), name, float(near[row, item]), common, kept))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))],
                ["doc_id", "item_id", "cosine", "words_kept", "answer_kept"])

    return map_batches(passages, compare, "doc_id long, item_id long, cosine double, words_kept double, answer_kept double")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, words_kept, answer_kept`` for every document with a passage of
    a benchmark item (``item_id, text``), one row a pair, with the values of its best passage.

    Documents and items without words match nothing.  Rows that repeat an id count as one
    document or item; other columns are ignored.  Large benchmarks are taken in blocks of
    about ``ITEMS_AT_ONCE`` items.
    """
    docs, found = text_documents(documents), []
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        rows = benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        parts = []
        for row in rows.collect():
            words = words_of(row.text)
            count = max(1, -(-len(words) // PART_WORDS))
            parts += [(row.item_id, [str(w) for w in part]) for part in np.array_split(words, count) if len(part)]
        if parts:
            found.append(_leaks_of(docs, parts))
    if not found:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, cosine double, words_kept double, answer_kept double")
    best = F.max(F.struct("words_kept", "answer_kept", "cosine")).alias("best")
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.cosine", "best.words_kept", "best.answer_kept"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
