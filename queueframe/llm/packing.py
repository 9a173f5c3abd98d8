"""Packing tokenised documents into training sequences of a fixed length.

Pieces are packed best-fit, longest first, and a local search then empties sequences:
underfull ones move pieces to, or swap them with, others whenever that makes the sum of
squared fills grow, so the room gathers in a few sequences until these are empty.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import byte_characters, map_batches, stored, text_documents
from queueframe.plans.tables import table

# Pieces packed by one task.  A larger group packs no tighter: each leaves less than one
# sequence unfilled, one in several thousand.
GROUP_PIECES = 40_000
PLAIN_WORD = r"^(\pL+)([[:punct:]]*)$"
LONG_WORD = 1_000  # the time of the faster merges can grow with the square of a word


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


@cache
def _word_merges(path: str) -> tuple | None:
    """The merges of a vocabulary in a library that applies them several times as fast, and for each
    id whether it ends a word.  There a space stands for the mark that ends a word.

    Byte-level files number their tokens in the order of the merges that make them, so the ids serve
    as ranks.  ``None`` for other files, and if some of the tokens, read as words, get other ids.
    """
    from tiktoken import Encoding

    tokenizer = _tokenizer(path)
    file = json.loads(tokenizer.to_str())
    mark = file["model"].get("end_of_word_suffix")
    if not mark or "ByteLevel" not in json.dumps(file["pre_tokenizer"]):
        return None
    special, byte_of = {t["content"] for t in file["added_tokens"]}, byte_characters()
    ranks = {bytes(map(byte_of.__getitem__, token.removesuffix(mark))) + b" " * token.endswith(mark): i
             for token, i in file["model"]["vocab"].items() if token not in special}
    merges = Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in ranks.items() if token.endswith(b" ")]] = True
    sample = " ".join([token.decode() for token in ranks if token.isalpha() and token.isascii()][::10])
    lower = tokenizer.normalizer.normalize_str(sample) if tokenizer.normalizer else sample
    same = merges.encode(lower + " ") == tokenizer.encode(sample, add_special_tokens=False).ids
    return (merges, ends) if same else None


def _normalised(words: pa.Array, tokenizer) -> pa.Array:
    """Words without white space as the tokenizer reads them."""
    if not len(words) or not tokenizer.normalizer:
        return words
    texts = (" ".join(words[i:i + 1_000].to_numpy(zero_copy_only=False)) for i in range(0, len(words), 1_000))
    return pc.split_pattern(pa.array(map(tokenizer.normalizer.normalize_str, texts)), " ").flatten()


def _word_ids(words: pa.Array, tokenizer_file: str) -> pa.LargeListArray:
    """The ids of each word.  Words of letters with or without punctuation behind them are merged together."""
    tokenizer, fast = _tokenizer(tokenizer_file), _word_merges(tokenizer_file)
    plain = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), pc.less(pc.binary_length(words), LONG_WORD if fast else 0))
    at = np.flatnonzero(plain)
    read = _normalised(words.take(at), tokenizer)
    still = np.flatnonzero(pc.match_substring_regex(read, PLAIN_WORD))  # a capital can turn into a letter and a mark
    at, ids, cuts = at[still], np.empty(0, "<u4"), np.zeros(1, np.int64)
    if len(at):
        merges, ends = fast
        parted = pc.utf8_rtrim(pc.replace_substring_regex(read.take(still), PLAIN_WORD, r"\1 \2"), " ")
        ids = merges.encode_to_numpy(" ".join(parted.to_numpy(zero_copy_only=False)) + " ").astype("<u4")
        last = np.cumsum(1 + pc.count_substring(parted, " ").to_numpy()) - 1
        cuts = np.concatenate((cuts, np.flatnonzero(ends[ids])[last] + 1))
    rest = np.setdiff1d(np.arange(len(words)), at, assume_unique=True)
    others = [np.array(coded.ids, "<u4") for i in range(0, len(rest), 2_000)
              for coded in tokenizer.encode_batch_fast(words.take(rest[i:i + 2_000]).to_pylist(), add_special_tokens=False)]
    cuts = np.concatenate((cuts, cuts[-1] + np.cumsum([len(x) for x in others], dtype=np.int64)))
    return pa.LargeListArray.from_arrays(cuts, np.concatenate((ids, *others))).take(np.argsort(np.concatenate((at, rest))))


def token_ids(texts: list[str] | pa.Array, tokenizer_file: str) -> Iterator[np.ndarray]:
    """Ids of each text by a tokenizer that drops white space, never joins words across it, and
    parts letters from the punctuation behind them.

    Such a tokenizer treats every word alike wherever it stands, so each distinct word of the
    texts is tokenised once.
    """
    words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    places = words.flatten().dictionary_encode()
    found = _word_ids(places.dictionary, tokenizer_file).take(places.indices)
    ids, ends = found.flatten().to_numpy(), found.offsets.to_numpy()[words.offsets.to_numpy()]
    return (ids[a:b] for a, b in zip(ends, ends[1:]))


def document_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of at most
    ``length``: ``doc_id, piece, start, length, ids_crc32``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            out: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1).fill_null(""), tokenizer_file)):
                ids = np.concatenate((ids, end))
                out.extend((doc, i, i * length, min(length, len(ids) - i * length),
                            zlib.crc32(ids[i * length:(i + 1) * length])) for i in range(-(-len(ids) // length)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(text_documents(documents), task, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Pieces (their numbers) by sequence: longest first, each to the fullest sequence it fits."""
    bins: list[list[int]] = []
    by_space: dict[int, list[int]] = {}
    spaces: list[int] = []  # the distinct free spaces in order, at most ``room`` of them
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(spaces, n)
        if at < len(spaces):
            space = spaces[at]
            b = by_space[space].pop()
            if not by_space[space]:
                del by_space[space], spaces[at]
            bins[b].append(i)
        else:
            space, b = room, len(bins)
            bins.append([i])
        left = space - n
        if left:
            if left not in by_space:
                by_space[left] = []
                insort(spaces, left)
            by_space[left].append(b)
    return bins


def _sums(members: list[int], lengths: np.ndarray) -> dict[int, tuple[int, ...]]:
    """Every total length of one or two pieces of a sequence, with pieces that have it."""
    alike: dict[int, list[int]] = {}
    for i in members:
        alike.setdefault(int(lengths[i]), []).append(i)
    sums: dict[int, tuple[int, ...]] = {n: (some[0],) for n, some in alike.items()}
    distinct = sorted(alike)  # few: together they fit into the sequence
    for k, n in enumerate(distinct):
        if len(alike[n]) > 1:
            sums.setdefault(2 * n, tuple(alike[n][:2]))
        for m in distinct[k + 1:]:
            sums.setdefault(n + m, (alike[n][0], alike[m][0]))
    return sums


def empty_sequences(bins: list[list[int]], lengths: np.ndarray, room: int) -> list[list[int]]:
    """Local search among all sequences, from the emptiest on.

    A sequence gives one or two pieces to a fuller one, for none or one in return.  Of all such
    exchanges with all others, the one that adds most to the sum of squared fills is made, until
    none adds anything; the sum grows with every exchange, so the search ends.
    Sequences left without pieces disappear.  It stops early once all free room together is
    less than a sequence, when none can be emptied any more.
    """
    bins = [list(b) for b in bins]
    fill = np.array([int(lengths[b].sum()) for b in bins])
    free = room * len(bins) - int(fill.sum())
    home = np.empty(len(lengths), np.int64)
    for k, members in enumerate(bins):
        home[members] = k

    def partners() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What can be asked in return (no piece: -1), its length and its sequence.  Full sequences stay as they are."""
        open_bins = np.flatnonzero((fill > 0) & (fill < room))
        asked = np.flatnonzero((fill < room)[home])
        return (np.concatenate((np.full(len(open_bins), -1), asked)),
                np.concatenate((np.zeros(len(open_bins), np.int64), lengths[asked])), np.concatenate((open_bins, home[asked])))

    changed = True
    while changed and free >= room:
        changed, full = False, None
        for a in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[a] < room and free >= room:
                if full is None or full > len(bins) // 50:  # leave out those filled since
                    (piece, back, owner), full = partners(), 0
                    place = np.full(len(lengths), -1)
                    place[piece[piece >= 0]] = np.flatnonzero(piece >= 0)
                sums = _sums(bins[a], lengths)
                fitting = np.zeros(2 * room + 1, np.int64)  # the largest sum within each space
                fitting[list(sums)] = list(sums)
                fitting = np.maximum.accumulate(fitting)
                theirs = fill[owner]
                gain = fitting[room - theirs + back] - back
                worth = np.where((gain > 0) & (theirs >= fill[a]) & (owner != a), gain * (theirs - fill[a] + gain), 0)
                k = int(worth.argmax())
                if not worth[k]:
                    break
                b, more = int(owner[k]), int(gain[k])
                give, take = sums[more + int(back[k])], [int(piece[k])] if piece[k] >= 0 else []
                bins[a] = [i for i in bins[a] if i not in give] + take
                bins[b] = [i for i in bins[b] if i not in take] + list(give)
                for members, new in ((give, b), (take, a)):
                    home[list(members)] = new
                    owner[place[list(members)]] = new
                fill[a], fill[b], changed = fill[a] - more, fill[b] + more, True
                full += int(fill[b] == room)
                free -= room * (not bins[a])
    return [b for b in bins if b]


def packed(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the search finds."""
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def place(rows: pa.Table) -> pa.RecordBatch:
            group, lengths = rows["grp"][0].as_py(), rows["length"].to_numpy()
            sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
            for k, members in enumerate(empty_sequences(best_fit(lengths, length), lengths, length)):
                sequence[members] = group * 2**32 + k
                offset[members] = np.cumsum(lengths[members]) - lengths[members]
            done = rows.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            return done.combine_chunks().to_batches()[0]

        held: list[pa.RecordBatch] = []  # one group's rows: about GROUP_PIECES of them
        for batch in batches:
            group = batch.column("grp").to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and held[-1].column("grp")[0].as_py() != group[a]:
                    yield place(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield place(pa.Table.from_batches(held))

    dealt = (pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
             .repartition(groups, "grp").sortWithinPartitions("grp", "doc_id", "piece"))
    return map_batches(dealt, task, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = 4096) -> DataFrame:
    """Every document as token pieces placed in sequences of at most ``length`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Only documents
    longer than a sequence are cut.  A null or empty text is the single ``end_id``.  Repeated
    rows are packed one by one, rows without an id as well, and other columns are ignored.
    ``tokenizer_file`` must exist on every executor.
    """
    return packed(stored(document_pieces(documents, tokenizer_file, end_id, length), "token-pieces"), length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens of the tokenizer ``word_bpe_49k.json``."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
