"""Passages that repeat across or within documents, byte-exact and of any position.

Every string of ``length`` bytes holds an anchor: a short string whose hash is the least
around it, so equal strings hold equal anchors at equal places.  Occurrences of the same
anchor are sorted by what follows, as in a suffix array, and the bytes before them are the
columns of its Burrows-Wheeler transform.  Intervals of equal continuations are extended
backward byte by byte, all at once, until anchor and context reach ``length`` bytes; what
then still shares an interval is a repeat, and all but the first occurrence go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession, Window

from queueframe.llm.common import map_batches, stored, text_documents
from queueframe.llm.shingles import mix
from queueframe.plans.tables import table

ANCHOR = 32
# Contexts compared at once: some 50 MB.  More of one anchor are compared block by block.
BLOCK_CONTEXTS = 40_000


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text: in every string of ``length`` bytes, those
    with the least hash.  The third array is a hash of each anchor with its context, the
    ``length - ANCHOR`` bytes on both sides or as many as there are."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    word = data.astype(np.uint64)
    for size in (1, 2, 4):  # eight bytes from each place on as one number
        word = word[:-size] | word[size:] << np.uint64(8 * size)
    n = len(data) - ANCHOR + 1
    hashes = np.zeros(n, np.uint64)
    for at in range(0, ANCHOR, 8):
        hashes = (hashes ^ word[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes = mix(hashes)
    reach = length - ANCHOR
    least = _extreme(hashes, reach + 1, np.minimum)
    edge = np.zeros(reach, np.uint64)
    places = np.flatnonzero(hashes == _extreme(np.concatenate((edge, least, edge)), reach + 1, np.maximum))
    # Strings of ANCHOR bytes side by side cover the context; at an end of the text they overlap.
    context = (np.minimum(places, reach) * (reach + 1) + np.minimum(n - 1 - places, reach)).astype(np.uint64)
    for step in (*range(-reach, reach, ANCHOR), reach):
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) ^ hashes[np.clip(places + step, 0, n - 1)])
    return places, hashes[places], context


def _ids_by_depth(contexts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by group and context, and how many bytes each shares with the one before
    (-1 at the first of a group)."""
    padded = np.zeros((len(contexts), -(-contexts.shape[1] // 8) * 8), np.uint8)
    padded[:, :contexts.shape[1]] = contexts
    order = np.lexsort([*padded.view(">u8").T[::-1], groups])
    differ = contexts[order[1:]] != contexts[order[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), contexts.shape[1])
    shared[groups[order[1:]] != groups[order[:-1]]] = -1
    return order, np.concatenate(([-1], shared))


def repeated_strings(before: np.ndarray, after: np.ndarray, room: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For contexts in the order of their places: whether the string that starts ``o`` bytes
    before the anchor has an earlier equal in its group, for every ``o``.

    ``before`` holds the bytes before each anchor, nearest first, ``after`` those behind it,
    and ``room`` how many bytes the text has on both sides.
    """
    reach, m = after.shape[1], len(after)
    order, shared = _ids_by_depth(after, groups)
    back, back_shared = _ids_by_depth(before, groups)
    found = np.zeros((m, reach + 1), bool)
    ahead, behind = np.empty(m, np.int64), np.empty(m, np.int64)
    for o in range(reach + 1):
        ahead[order] = np.cumsum(shared < reach - o)  # intervals of equal continuations
        behind[back] = np.cumsum(back_shared < o)  # extended backward by o bytes
        rows = np.flatnonzero((room[:, 0] >= o) & (room[:, 1] >= reach - o))
        both = ahead[rows] * (m + 1) + behind[rows]
        sort = np.argsort(both, kind="stable")
        again = both[sort[1:]] == both[sort[:-1]]
        found[rows[sort[1:][again]], o] = True
    return found


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                                      ["doc_id", "start", "end"])


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, end`` of repeated byte ranges, which may overlap, for ``doc_id, text``."""
    reach = length - ANCHOR

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(_bytes_of(text.as_py()), length) for text in batch.column(1)]
            doc = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(places) for places, _, _ in found])
            at, anchor, same = (np.concatenate([f[k] for f in found]) for k in range(3))
            # Contexts that repeat within the batch need no partner from elsewhere.  They get
            # an anchor of their own, so that a passage of very many documents is spread.
            order = np.lexsort((at, doc, same, anchor))
            doc, at, anchor, same = doc[order], at[order], anchor[order], same[order]
            start = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (same[1:] != same[:-1])))[:len(at)]
            first = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
            copy = (doc != doc[first]) | (at != at[first])
            anchor[copy] = mix(doc[copy].astype(np.uint64) << np.uint64(32) ^ at[copy].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(same.view(np.int64), mask=copy), pa.array(doc, pa.int64()),
                 pa.array(at, pa.int32())], ["anchor", "same", "doc_id", "at"])

    # Equal contexts are compared once, as their first occurrence; the others repeat it whole.
    places = map_batches(docs, find, "anchor long, same long, doc_id long, at int").repartition("anchor")
    equal = Window.partitionBy("anchor", "same").orderBy("doc_id", "at")
    judged = (places.withColumn("copy", F.expr("same IS NULL") | (F.first("doc_id").over(equal) != F.col("doc_id"))
                                | (F.first("at").over(equal) != F.col("at")))
              .withColumn("n", F.sum(F.expr("IF(copy, 0, 1)")).over(Window.partitionBy("anchor")))
              .filter("copy OR n > 1"))
    judged = stored(judged.select("doc_id", "at", F.expr("IF(copy, NULL, anchor)").alias("anchor"),
                                  F.expr(f"IF(copy, NULL, CAST(ceil(n / {BLOCK_CONTEXTS}) AS INT))").alias("blocks")), "anchors")
    # The context may end before the text does or with it; ends behind the text mean its end.
    whole = judged.filter("anchor IS NULL").select(
        "doc_id", F.greatest(F.col("at") - reach, F.lit(0)).cast("long").alias("start"), (F.col("at") + length).cast("long").alias("end"))
    wanted = (judged.filter("anchor IS NOT NULL").groupBy("doc_id")
              .agg(F.collect_list(F.struct("at", "anchor", "blocks")).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The context of each wanted anchor: ``reach`` bytes on both sides, where there are any."""
        for batch in batches:
            for doc, text, some in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode("utf-8", "surrogatepass")
                at = [p["at"] for p in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["anchor"] for p in some], pa.int64()), pa.array([p["blocks"] for p in some], pa.int32()),
                     pa.array([doc] * len(at), pa.int64()), pa.array(at, pa.int32()), pa.array([min(p, reach) for p in at], pa.int32()),
                     pa.array([data[max(p - reach, 0):p + length] for p in at], pa.binary())],
                    ["anchor", "blocks", "doc_id", "at", "left", "context"])

    contexts = map_batches(docs.join(wanted, "doc_id"), cut,
                           "anchor long, blocks int, doc_id long, at int, left int, context binary")
    # A repeat has an earlier equal in some block, so every pair of blocks is compared.
    cards = (contexts.withColumn("own", F.pmod(F.xxhash64("doc_id", "at"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "doc_id", "at", "left", "context"))
    cards = cards.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")

    def judge(rows: pa.Table) -> pa.RecordBatch:
        doc, at, left = (rows[c].to_numpy() for c in ("doc_id", "at", "left"))
        text = rows["context"].to_pylist()
        key = np.stack([rows[c].to_numpy() for c in ("anchor", "i", "j")])
        groups = np.cumsum(np.concatenate(([0], (key[:, 1:] != key[:, :-1]).any(0))))
        order = np.lexsort((at, doc))
        whole = np.frombuffer(b"".join(bytes(reach - k) + t + bytes(length + k - len(t)) for k, t in zip(left.tolist(), text)),
                              np.uint8).reshape(-1, reach + length)[order]
        doc, at, left = doc[order], at[order], left[order]
        room = np.stack([left, np.array([len(t) for t in text])[order] - left - ANCHOR], 1)
        found = repeated_strings(whole[:, reach - 1::-1] if reach else whole[:, :0], whole[:, reach + ANCHOR:], room, groups[order])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        return _runs(doc[row], at[row] - last, at[row] - first + length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_CONTEXTS:
                rows = pa.Table.from_batches(held)
                key = np.stack([rows[c].to_numpy() for c in ("anchor", "i", "j")])
                starts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
                if len(starts):  # the last group may go on in the next batch
                    yield judge(rows.slice(0, starts[-1]))
                    held = rows.slice(starts[-1]).to_batches()
        if held and sum(b.num_rows for b in held):
            yield judge(pa.Table.from_batches(held))

    return whole.union(map_batches(cards, compare, "doc_id long, start long, end long"))


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, text_bytes, n_bytes, n_removed, n_spans``: every document without the bytes of
    strings of ``length`` bytes that start earlier too, in a document of smaller id or before
    in the same one.

    All strings are judged on the texts as given.  A null text counts as empty, and texts
    shorter than ``length`` stay whole, as do rows without an id.  Rows that repeat an id
    count as one document.  Other columns are ignored.
    """
    docs = text_documents(documents)
    runs = stored(repeated_runs(docs.filter("doc_id IS NOT NULL"), length), "repeated-runs")
    spans = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, counts = [], [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = _bytes_of(text)
                change = np.zeros(len(data) + 1, np.int32)
                for run in runs or ():
                    change[min(run["start"], len(data))] += 1
                    change[min(run["end"], len(data))] -= 1
                covered = np.cumsum(change[:-1]) > 0
                kept.append(data[~covered].tobytes())
                sizes.append(len(data))
                gone.append(int(covered.sum()))
                counts.append(int(np.count_nonzero(np.diff(np.concatenate(([0], covered.astype(np.int8)))) == 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.array(gone, pa.int64()), pa.array(counts, pa.int64())],
                                             ["doc_id", "text_bytes", "n_bytes", "n_removed", "n_spans"])

    return map_batches(docs.join(spans, "doc_id", "left"), remove,
                       "doc_id long, text_bytes binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses as repeats of 100 bytes or more, and a digest of the rest."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256"))
