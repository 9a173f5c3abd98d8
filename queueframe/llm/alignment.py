"""Which tokens of one tokenizer stand where those of another do, counted over a whole corpus.

Both tokenizers cut the same bytes.  Offsets where both end a token cut a text into groups, and
every A token of a group is linked to every B token of it.  Most groups are one A token and one B
token of the same bytes; which B token that is, is known from the vocabularies alone, so such
links are counted in vectors as long as the vocabulary.  Only pairs of other groups are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import byte_characters, map_batches, stored, text_documents
from queueframe.plans.tables import table

# Pairs whose counts are handed to every task.  With P pairs in all documents together, only
# those in more than P / FREQUENT_PAIRS documents are, so there are never more (16 bytes each).
FREQUENT_PAIRS = 500_000
BATCH_CHARS = 2_000_000
# How byte-level tokenizers part a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = re.compile(r"\S{1000}|\s{1000}")


class Vocabulary:
    """The tokens of a tokenizer as bytes, and the texts it writes in a digest."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


class ByteLevelTokenizer:
    """A byte-level tokenizer file, read by the faster of two libraries where both give the same ids.

    Such files number their tokens in the order of the merges that make them, so the ids serve as
    ranks.  Texts with very long unbroken runs stay with the library of the file, whose time does
    not grow with the square of a run.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True  # their names in a text are ordinary text
        special = {t["id"]: t["content"].encode() for t in json.loads(self.exact.to_str())["added_tokens"]}
        byte_of = byte_characters()
        self.vocabulary = Vocabulary([special.get(i) or bytes(map(byte_of.__getitem__, self.exact.id_to_token(i)))
                                      for i in range(self.exact.get_vocab_size())])
        ranks = {t: i for i, t in enumerate(self.vocabulary.tokens) if i not in special}
        self.fast = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if LONG_RUN.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


_byte_level = cache(ByteLevelTokenizer)


@cache
def _pieces(path: str) -> tuple:
    """(processor, vocabulary) of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Vocabulary([bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode()
                              for n in names])


@cache
def same_bytes(a_file: str, b_file: str) -> np.ndarray:
    """For each A id, the B id of the same bytes, or -1.  Of two such B ids it is the greater one:
    whole pieces follow the single bytes."""
    of_bytes = {t: i for i, t in enumerate(_pieces(b_file)[1].tokens)}
    return np.array([of_bytes.get(t, -1) for t in _byte_level(a_file).vocabulary.tokens], np.int64)


@cache
def _digest_texts(a_file: str, b_file: str) -> np.ndarray:
    """Each id as decimal digits with what may follow it: A ids before ',', A ids before '|', B ids
    before ',', B ids before ';'."""
    a, b = len(_byte_level(a_file).vocabulary.tokens), len(_pieces(b_file)[1].tokens)
    return np.array([f"{i}{end}" for n, end in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in range(n)], object)


def _runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, .., n-1 for each n of ``counts``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their numbers."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(numbers, first)


def aligned(texts: list[str], a_file: str, b_file: str) -> dict[str, list | np.ndarray]:
    """Groups and links of some texts, one entry a text in every column but the last four.

    ``same`` holds the distinct A ids that are linked to the B token of their bytes and ``pairs``
    the other linked ids as ``a * (size of B) + b``, each text's after the other's, with the links
    of each; ``n_same`` and ``n_pairs`` tell how many belong to a text.
    """
    tokenizer, (model, b_words) = _byte_level(a_file), _pieces(b_file)
    a_words = tokenizer.vocabulary
    size_a, size_b = len(a_words.tokens), len(b_words.tokens)
    spaced = [" " + t if t else "" for t in texts]
    ids_a = [tokenizer.ids(text) for text in spaced]
    ids_b = model.encode(texts, num_threads=1)
    for i, text in enumerate(spaced):
        data = text.encode()
        if (b"".join(map(a_words.tokens.__getitem__, ids_a[i].tolist())) != data) or (b"".join(map(b_words.tokens.__getitem__, ids_b[i])) != data):
            ids_a[i], ids_b[i] = np.empty(0, np.int64), []  # the tokenizer changed the text
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
    a, b = np.concatenate(ids_a), np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
    end_a, end_b = np.cumsum(a_words.lengths[a]), np.cumsum(b_words.lengths[b])
    is_end = np.zeros((end_a[-1] if len(a) else 0) + 1, bool)
    is_end[end_a] = True
    cuts_b = is_end[end_b]
    is_end[:] = False
    is_end[end_b] = True
    cuts_a = is_end[end_a]
    last_a, last_b = np.flatnonzero(cuts_a), np.flatnonzero(cuts_b)  # the last tokens of each group
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
    text_of = np.repeat(np.arange(len(texts)), n_a)[last_a]

    # Digest: the A ids of a group, then its B ids.
    words = np.empty(len(a) + len(b), object)
    known = _digest_texts(a_file, b_file)
    words[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = known[a + size_a * cuts_a]
    words[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = known[2 * size_a + b + size_b * cuts_b]
    ends = np.cumsum(n_a + n_b).tolist()
    digests = [hashlib.sha256("".join(words[s:e])[:-1].encode()).hexdigest() if e > s else "" for s, e in zip([0, *ends], ends)]

    # Links: groups of one token each with the expected partner need no pairs.
    same = same_bytes(a_file, b_file)
    plain = (in_a == 1) & (in_b == 1) & (same[a[last_a]] == b[last_b])
    keys, links = text_of[plain] * size_a + a[last_a[plain]], np.ones(plain.sum(), np.int64)
    odd_a, odd_b = ~plain[group_a], ~plain[group_b]
    ua, ca = _summed(group_a[odd_a] * size_a + a[odd_a], np.ones(odd_a.sum(), np.int64))
    ub, cb = _summed(group_b[odd_b] * size_b + b[odd_b], np.ones(odd_b.sum(), np.int64))
    partners = np.bincount(ub // size_b, minlength=len(in_b))
    each = partners[ua // size_a]
    at = np.repeat((np.cumsum(partners) - partners)[ua // size_a], each) + _runs(each)
    pair_a, pair_b, pair_links = np.repeat(ua % size_a, each), ub[at] % size_b, np.repeat(ca, each) * cb[at]
    pair_text = text_of[np.repeat(ua // size_a, each)]
    expected = same[pair_a] == pair_b  # such a pair can also stand in a larger group
    same_keys, same_links = _summed(np.concatenate((keys, pair_text[expected] * size_a + pair_a[expected])),
                                    np.concatenate((links, pair_links[expected])))
    size = size_a * size_b
    pair_keys, pair_links = _summed((pair_text * size + pair_a * size_b + pair_b)[~expected], pair_links[~expected])
    count = len(texts)
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of, minlength=count),
            "n_links": np.bincount(text_of, weights=in_a * in_b, minlength=count).astype(np.int64), "groups_sha256": digests,
            "n_same": np.bincount(same_keys // size_a, minlength=count), "n_pairs": np.bincount(pair_keys // size, minlength=count),
            "same": same_keys % size_a, "same_links": same_links, "pairs": pair_keys % size, "pair_links": pair_links}


def _lists(numbers: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(numbers, kind))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned_documents(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per document its counts and digest, a row number, and its linked ids with their links."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts, at = batch.column(0), [t or "" for t in batch.column(1).to_pylist()], 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= BATCH_CHARS):
                    chars += len(texts[end])
                    end += 1
                out = aligned(texts[at:end], a_file, b_file)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + end - at)), ids.slice(at, end - at), *[pa.array(out[c], pa.int64()) for c in _COUNTS],
                     pa.array(out["groups_sha256"]), _lists(out["same"], out["n_same"], pa.int32()), _lists(out["same_links"], out["n_same"], pa.int64()),
                     _lists(out["pairs"], out["n_pairs"], pa.int64()), _lists(out["pair_links"], out["n_pairs"], pa.int64())],
                    ["row", "doc_id", *_COUNTS, "groups_sha256", "same", "same_links", "pairs", "pair_links"])
                row, at = row + end - at, end

    return map_batches(text_documents(documents), task, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                       "groups_sha256 string, same array<int>, same_links array<long>, pairs array<long>, pair_links array<long>")


def _counted_ids(lists: DataFrame, size: int) -> DataFrame:
    """How many documents hold each id below ``size``: one vector a task, then summed."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["a", "n"])

    return map_batches(lists, task, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    """A table of at most ``size`` rows ``a, n`` as a vector."""
    rows = counts.toArrow()
    out = np.zeros(size, np.int64)
    out[rows["a"].to_numpy()] = rows["n"].to_numpy()
    return out


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Groups, links and how common the links are, for every document.

    ``a_file`` is a byte-level tokenizer, which reads each text behind a space, ``b_file`` a
    SentencePiece model, which adds that space itself; both must exist on every executor.  Returns
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of A and B,
    groups, links, links whose pair of ids is in as many documents as any of its A id, the
    documents of all links' pairs summed, and the SHA-256 of ``a1,a2|b1;a3|b2,b3``, the ids group
    by group.  A null or empty text, and one that a tokenizer changes, has no tokens: zeros and an
    empty digest.  Repeated rows count as often as they occur, rows without an id stay, and other
    columns are ignored.
    """
    same = same_bytes(a_file, b_file)
    size, size_b = len(same), len(_pieces(b_file)[1].tokens)
    docs = stored(_aligned_documents(documents, a_file, b_file), "aligned-documents")
    pair_counts = stored(docs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    same_counts = _vector(_counted_ids(docs.select("same"), size), size)
    best = np.maximum(same_counts, _vector(pair_counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n").alias("n")), size))
    total = pair_counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = pair_counts.filter(F.col("n") * FREQUENT_PAIRS > total).orderBy("pair").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(
        (same_counts, best, np.append(frequent["pair"].to_numpy(), -1), np.append(frequent["n"].to_numpy(), 0)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_counts, best, pairs, counts = shared.value
        for batch in batches:
            held, links = batch.column("pairs"), batch.column("pair_links").flatten().to_numpy()
            keys = held.flatten().to_numpy()
            text = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
            at = np.searchsorted(pairs[:-1], keys)
            known = pairs[at] == keys
            n = np.where(known, counts[at], 0)
            ids, same_links = batch.column("same").flatten().to_numpy(), batch.column("same_links").flatten().to_numpy()
            text_same = np.repeat(np.arange(batch.num_rows), batch.column("same").value_lengths().to_numpy())
            of_text, links_all = np.concatenate((text, text_same)), np.concatenate((links, same_links))
            n_all, top = np.concatenate((n, same_counts[ids])), np.concatenate((best[keys // size_b], best[ids]))
            sums, bests = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, of_text, links_all * n_all)
            np.add.at(bests, of_text, links_all * (n_all == top))
            rare = np.bincount(text[~known], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("row", "doc_id", *_COUNTS, "groups_sha256")], pa.array(bests), pa.array(sums),
                 _lists(keys[~known], rare, pa.int64()), _lists(links[~known], rare, pa.int64()), _lists(best[keys[~known] // size_b], rare, pa.int64())],
                ["row", "doc_id", *_COUNTS, "groups_sha256", "n_best", "count_sum", "rare", "links", "best"])

    scored = stored(map_batches(docs, task, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                "n_best long, count_sum long, rare array<long>, links array<long>, best array<long>"), "scored-documents")
    # The pairs of few documents: each is in too few to make a large group.
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), "links", "best")))
    rare = (rare.join(pair_counts, "pair").groupBy("row")
            .agg(F.sum(F.col("links") * F.col("n")).alias("more"), F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best")))
    return (scored.drop("rare", "links", "best").join(rare, "row", "left")
            .select("doc_id", *_COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
    return align_tokenizers(table(spark, folder, "documents"), *[os.path.join(os.environ["TOKENIZER_DIR"], f)
                                                                 for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
