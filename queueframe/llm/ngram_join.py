"""Groups of near-copies: an exact Jaccard similarity join of word n-gram sets.

Two documents link when their sets of word shingles have a Jaccard similarity of at least
``percent`` / 100.  The join finds every group that such links connect:

1. Shingles get one global order, rare ones first.  Two similar sets share a shingle that
   is among the first few of both, so only those beginnings are compared.  Copies with
   equal sets are folded into one set before.
2. All sets that share such a shingle join the family of the smallest document with it:
   one row a set and shingle, however many documents share a shingle.
3. The beginnings bound what two sets of a family can share at most, which sifts out
   documents that have no possible partner in it.
4. The other members' whole sets go into prefix trees (:class:`SetTrie`), which find all
   similar sets.  A large family is split into blocks, and each pair of blocks is compared
   in a task of its own; a task reports only as many links as connect what it found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import map_batches, stored, text_documents, without_ids
from queueframe.llm.shingles import shingle_hashes
from queueframe.operators.components import component_labels
from queueframe.plans.tables import table

# A shingle counts as common from this share of all repeated shingle uses, so that there are
# never more than 2**20 of them (8 MB) to hand to the tasks.
COMMON_SHARE = 2**-20
COMMON_LEAST = 16
# Shingles of one block of a family; two blocks and their tree fill some 50 MB.
BLOCK_SHINGLES = 400_000


class SetTrie:
    """Sets of shingles in one global order, stored as a tree of shared beginnings.

    Each node holds a run of shingles, the smallest and largest set size below it, and the
    numbers of the sets that end there.
    """

    def __init__(self) -> None:
        self.root: list = [np.empty(0, np.uint64), {}, 1 << 60, 0, []]

    def add(self, items: np.ndarray, name: int) -> None:
        node, n = self.root, len(items)
        while True:
            node[2], node[3] = min(node[2], n), max(node[3], n)
            if not len(items):
                node[4].append(name)
                return
            child = node[1].get(int(items[0]))
            if child is None:
                node[1][int(items[0])] = [items, {}, n, n, [name]]
                return
            k = min(len(items), len(child[0]))
            differ = np.flatnonzero(child[0][:k] != items[:k])
            same = int(differ[0]) if len(differ) else k
            if same < len(child[0]):  # split the run where the two sets part
                rest = [child[0][same:], child[1], child[2], child[3], child[4]]
                child[:] = [child[0][:same], {int(rest[0][0]): rest}, child[2], child[3], []]
            node, items = child, items[same:]

    def similar(self, queries: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """``(set in the tree, queries with a Jaccard similarity of percent / 100 or more)``.

        All queries walk the tree together.  The overlaps counted along a shared beginning
        serve every set below it, and a subtree is left when even a full match of what
        remains could bring no query to the threshold.
        """
        sizes = np.array([len(q) for q in queries])
        items = np.concatenate(queries)
        order = np.argsort(items, kind="stable")
        owners, items = np.repeat(np.arange(len(queries)), sizes)[order], items[order]
        stack = [(self.root, np.zeros(len(queries), np.int64), 0)]
        while stack:
            (run, children, least, most, names), overlap, depth = stack.pop()
            if len(run):
                first, last = np.searchsorted(items, run, "left"), np.searchsorted(items, run, "right")
                met = [owners[a:b] for a, b in zip(first.tolist(), last.tolist()) if a < b]
                if met:
                    overlap = overlap + np.bincount(np.concatenate(met), minlength=len(queries))
                depth += len(run)
            if names:
                hits = np.flatnonzero(100 * overlap >= percent * (sizes + depth - overlap))
                for name in names if len(hits) else ():
                    yield name, hits
            # The most that a query can share with a set below, and the least union with it.
            best = np.minimum(overlap + (most - depth), sizes)
            if ((100 + percent) * best >= percent * (sizes + np.maximum(least, best))).any():
                stack.extend((child, overlap, depth) for child in children.values())


def stars(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The fewest links that connect the same nodes: each node to the smallest one it reaches."""
    root: dict[int, int] = {}

    def root_of(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in links:
        x, y = root_of(a), root_of(b)
        root[max(x, y)] = min(x, y)
    return [(x, root_of(x)) for x in list(root) if root[x] != x]


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common shingles, sorted, and the number of documents seen with each.

    Tasks count over all documents and report what they met more than once, which is
    enough to order shingles; the join's answer does not depend on the order chosen.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(sets):
            values, n = np.unique(np.concatenate(sets), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[n > 1].view(np.int64)), pa.array(n[n > 1])],
                                              ["shingle", "n"])
        sets, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(shingle_hashes(text.as_py(), width))
                held += len(sets[-1])
                if held > 8_000_000:
                    yield report(sets)
                    sets, held = [], 0
        if sets:
            yield report(sets)

    counts = (map_batches(docs.select("text"), count, "shingle long, n long").groupBy("shingle")
              .agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON_LEAST))
    counts = stored(counts, "common-shingles")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = counts.filter(F.col("n") >= total * COMMON_SHARE).toArrow()
    values = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy()[order]


def _counts_of(items: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    values, n = common
    if not len(values):
        return np.zeros(len(items), np.int64)
    at = np.minimum(np.searchsorted(values, items), len(values) - 1)
    return np.where(values[at] == items, n[at], 0)


def shingle_prefixes(docs: DataFrame, width: int, percent: int, common: Broadcast) -> DataFrame:
    """Per document: the size of its set, a digest of it, and its rarest shingles.

    Sets of sizes ``m <= n`` with the wanted similarity share at least
    ``2 * percent / (100 + percent) * m`` shingles, so one of the first ``n_short`` of the
    smaller set is in the prefix of the larger.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes, short = [], [], [], []
            for text in batch.column(1):
                items = shingle_hashes(text.as_py(), width)
                n = len(items)
                sizes.append(n)
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).hexdigest())
                order = np.argsort(_counts_of(items, common.value), kind="stable")
                prefixes.append(items[order[:n - -(-percent * n // 100) + 1 if n else 0]].view(np.int64))
                short.append(n - -(-2 * percent * n // (100 + percent)) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(short, pa.int64())],
                ["doc_id", "n_shingles", "digest", "prefix", "n_short"])

    return map_batches(docs, task, "doc_id long, n_shingles long, digest string, prefix array<long>, n_short long")


def block_pairs(families: DataFrame) -> DataFrame:
    """Families ``family, id, n`` cut into blocks of about ``BLOCK_SHINGLES`` shingles: a row for
    each pair of blocks ``i <= j`` that a document takes part in, ``own`` being its own."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return (families.join(blocks, "family")
            .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id"))


def dealt(cards: DataFrame, *columns: str) -> DataFrame:
    """Rows of one family and pair of blocks side by side in one task."""
    key = ["family", "i", "j"]
    return cards.repartition(*key).sortWithinPartitions(*key).select(*key, *columns)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """The rows of each family and pair of blocks, as ``(key, rows)``."""
    group, rows = None, []
    for batch in batches:
        for family, i, j, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if group != (family, i, j):
                if len(rows) > 1:
                    yield group, rows
                group, rows = (family, i, j), []
            rows.append(row)
    if len(rows) > 1:
        yield group, rows


def possible_partners(sizes: np.ndarray, prefixes: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets could be similar to another one, judging by the beginnings of both.

    What two sets share is in both beginnings, or behind the beginning that ends first.
    """
    lengths = np.array([len(p) for p in prefixes])
    items = np.concatenate(prefixes)
    order = np.argsort(items, kind="stable")
    owners, items = np.repeat(np.arange(len(sizes)), lengths)[order], items[order]
    found = np.zeros(len(sizes), bool)
    for k, prefix in enumerate(prefixes):
        first, last = np.searchsorted(items, prefix, "left"), np.searchsorted(items, prefix, "right")
        met = np.concatenate([owners[a:b] for a, b in zip(first.tolist(), last.tolist())])
        most = np.bincount(met, minlength=len(sizes)) + np.maximum(sizes[k] - lengths[k], sizes - lengths)
        fits = (100 + percent) * np.minimum(most, np.minimum(sizes[k], sizes)) >= percent * (sizes[k] + sizes)
        fits[k] = False
        found[k] = fits.any()
    return found


def sifted(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows ``family, id, n`` of ``families`` that may have a similar set in their family."""
    # Half of each hash is enough: a chance match only keeps a document for the exact check.
    short = sets.select("id", "n", F.transform("prefix", lambda x: F.shiftright(x, 32).cast("int")).alias("prefix"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for (family, _, _), rows in _groups(batches):
            some = possible_partners(np.array([n for _, n, _ in rows]), [np.array(p, np.int32) for _, _, p in rows], percent)
            kept += [(family, name, n) for (name, n, _), keep in zip(rows, some.tolist()) if keep]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in kept], pa.int64()) for k in range(3)], ["family", "id", "n"])

    return map_batches(dealt(block_pairs(families).join(short.hint("merge"), "id"), "id", "n", "prefix"), task,
                       "family long, id long, n long").distinct()


def family_links(families: DataFrame, docs: DataFrame, width: int, percent: int, common: Broadcast) -> DataFrame:
    """Links ``a, b`` that connect all similar sets of each family (``family, id, n``)."""
    cards = dealt(block_pairs(families).join(docs.withColumnRenamed("doc_id", "id").hint("merge"), "id"), "own", "id", "text")

    def links_of(i: int, j: int, members: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int]]:
        tree, queries, names = SetTrie(), [], []
        for own, name, items in members:
            if own == i:  # common shingles first: near-copies then share long beginnings
                tree.add(items[np.argsort(-_counts_of(items, common.value), kind="stable")], name)
            if own == j:
                queries.append(items)
                names.append(name)
        if not queries:
            return []
        return stars((name, names[q]) for name, hits in tree.similar(queries, percent) for q in hits.tolist())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, i, j), rows in _groups(batches):
            sets = [(own, name, shingle_hashes(text, width)) for own, name, text in rows]
            found = links_of(i, j, [x for x in sets if len(x[2])])
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return map_batches(cards, task, "a long, b long")


def near_copy_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of similarity ``percent``
    / 100 or more between sets of ``width``-word shingles.  Texts that are null, empty or
    all white space have no shingles and link with nothing.  A row without ``doc_id`` is
    returned with a null group and links with nothing; rows that repeat a ``doc_id`` count
    as one document and all get its group.  Other columns are ignored.
    """
    docs = text_documents(documents)
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(docs, width))
    described = stored(shingle_prefixes(docs, width, percent, common), "shingle-prefixes")
    usable = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = usable.groupBy("digest").agg(F.min("doc_id").alias("id"))
    same = stored(usable.select("doc_id", "digest").join(first, "digest").filter("doc_id <> id")
                  .select(F.col("doc_id").alias("a"), F.col("id").alias("b")), "equal-sets")
    # Neither side of these joins has a bounded size, so they are shuffle joins at any size.
    sets = (usable.join(same.select(F.col("a").alias("doc_id")).hint("merge"), "doc_id", "left_anti")
            .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "prefix", "n_short"))
    uses = sets.select(F.posexplode("prefix").alias("at", "shingle"), "id", "n_short").select(
        "shingle", "id", F.expr("at < n_short").alias("short"))
    firsts = (uses.groupBy("shingle").agg(F.min("id").alias("family"), F.count(F.lit(1)).alias("uses"), F.max("short").alias("short"))
              .filter("uses > 1 AND short").select("shingle", "family"))
    families = stored(uses.select("shingle", "id").join(firsts, "shingle").select("family", "id").distinct(), "families")
    sizes = sets.groupBy("id").agg(F.max("n").alias("n"))
    families = stored(sifted(families.join(sizes, "id").select("family", "id", "n"), sets, percent), "sifted-families")
    labels = component_labels(family_links(families, docs, width, percent, common).union(same))
    return (described.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near-copies, that of smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = near_copy_groups(documents, width, percent)
    left = without_ids(documents, groups.filter("doc_id <> component_id"), "near-copies")
    repeated = stored(left.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated-ids")
    return (left.join(repeated, "doc_id", "left_anti")
            .unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(documents.columns))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all documents, by 4-word shingles and a similarity of 0.85."""
    return near_copy_groups(table(spark, folder, "documents"), width=4, percent=85)
