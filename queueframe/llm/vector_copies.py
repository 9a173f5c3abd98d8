"""Near-copies among embedding vectors by product quantisation.

Vectors are kept in inverted lists around coarse centroids, each coded by the nearest
codeword of its residual in every subspace.  A query visits its nearest lists, reads the
distance to every code there from small tables, and all that could be close enough, given how
far each vector lies from its code, is compared exactly, in double precision.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import map_batches, stored
from queueframe.llm.ngram_join import stars
from queueframe.operators.components import component_labels
from queueframe.plans.tables import table

SAMPLE_VECTORS = 20_000  # the index is fitted on these and holds all vectors
LIST_VECTORS = 500  # wanted mean length of a list
MOST_LISTS = 4_096
SUBSPACES = 8
CODEWORDS = 64
PROBES = 24
BLOCK_VECTORS = 4_096  # longer lists are searched in blocks of about this size
ROUNDING = 1e-7  # more than the rounding errors of a coded similarity


def nearest(rows: np.ndarray, centers: np.ndarray, count: int = 1) -> np.ndarray:
    """Numbers of the ``count`` nearest centers of every row, nearest first."""
    far = (centers**2).sum(1) - 2 * rows @ centers.T
    if count == 1:
        return far.argmin(1)[:, None]
    some = np.argpartition(far, count - 1, 1)[:, :count] if count < len(centers) else np.tile(np.arange(len(centers)), (len(rows), 1))
    return np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1, kind="stable"), 1)


def centers_of(rows: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """k-means centers from a fixed start; at most one a row."""
    centers = rows[np.random.default_rng(3).permutation(len(rows))[:count]].copy()
    for _ in range(steps):
        own = nearest(rows, centers)[:, 0]
        sums = np.zeros_like(centers)
        np.add.at(sums, own, rows)
        n = np.bincount(own, minlength=len(centers))
        centers[n > 0] = sums[n > 0] / n[n > 0, None]
    return centers


class ProductQuantiser:
    """Coarse centroids and one codebook a subspace, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.coarse = centers_of(sample, lists)
        residuals = sample - self.coarse[nearest(sample, self.coarse)[:, 0]]
        self.cuts = np.linspace(0, sample.shape[1], SUBSPACES + 1).astype(int)
        self.books = [centers_of(residuals[:, a:b], CODEWORDS) for a, b in zip(self.cuts, self.cuts[1:])]

    def codes(self, rows: np.ndarray, of_list: int) -> np.ndarray:
        """Codeword numbers of each vector's residual, one a subspace."""
        rest = rows - self.coarse[of_list]
        return np.stack([nearest(rest[:, a:b], book)[:, 0] for a, b, book in zip(self.cuts, self.cuts[1:], self.books)], 1)

    def similarities(self, queries: np.ndarray, codes: np.ndarray, of_list: int) -> np.ndarray:
        """Approximate cosines of queries with coded vectors, summed from tables."""
        total = np.repeat((queries @ self.coarse[of_list])[:, None], len(codes), 1)
        for k, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            total += (queries[:, a:b] @ self.books[k].T)[:, codes[:, k]]
        return total

    def least_similarities(self, rows: np.ndarray, codes: np.ndarray, of_list: int, threshold: float) -> np.ndarray:
        """For each coded vector, the lowest coded similarity of any query whose cosine with the
        vector itself is ``threshold`` or more: such a query can lie on the side away from the code."""
        coded = self.coarse[of_list] + np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], 1)
        length = np.linalg.norm(coded, axis=1)
        cosine = np.einsum("ij,ij->i", rows, coded) / np.maximum(length, 1e-300)
        angle = np.arccos(np.clip(cosine, -1, 1)) + np.arccos(np.clip(threshold, -1, 1))
        return length * np.cos(np.minimum(angle, np.pi)) - ROUNDING


def _unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length 1 in double precision; None where a vector can't be compared."""
    out = []
    for values in column.to_pylist():
        row = np.array(values if values and None not in values else [np.nan], float)
        with np.errstate(all="ignore"):
            row = row / np.abs(row).max() if len(row) else row
            row = row / np.linalg.norm(row)
        out.append(row if np.isfinite(row).all() else None)
    return out


def vector_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other vectors found with a cosine of ``threshold`` or more, and
    ``component_id`` is the smallest ``vec_id`` reachable over such links.  Vectors that are
    null, empty, zero or hold null or non-finite values link with nothing, nor do vectors of
    different lengths with each other or rows without an id.  Equal vectors are folded into
    one before the search.  Rows that repeat an id share its group; other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if r is None else r.tobytes() for r in _unit_vectors(batch.column(1))]
            digests = [r and hashlib.blake2b(r, digest_size=16).hexdigest() for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string()), pa.array(rows, pa.binary())],
                                             ["vec_id", "digest", "vector"])

    every = stored(map_batches(vectors.select("vec_id", "embedding"), describe, "vec_id long, digest string, vector binary"),
                   "unit-vectors")
    usable = every.filter("digest IS NOT NULL AND vec_id IS NOT NULL")
    folded = stored(usable.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                 F.first("vector").alias("vector")), "distinct-vectors")
    found = []
    for size in [r.size for r in folded.select(F.length("vector").alias("size")).distinct().collect()]:
        found.append(_found_links(folded.filter(F.length("vector") == size), threshold))
    if not found:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = stored(links, "vector-links")
    counts = links.filter("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    members = usable.select("vec_id", "digest").join(folded.select("digest", "id", "copies"), "digest")
    same = members.filter("vec_id <> id").select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    labels = component_labels(links.filter("b IS NOT NULL").select("a", "b").union(same))
    linked = (members.join(counts, "id", "left").groupBy("vec_id")
              .agg(F.max(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    return (every.select("vec_id").join(linked, "vec_id", "left").join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _found_links(folded: DataFrame, threshold: float) -> DataFrame:
    """For distinct vectors of one length: rows ``a, null, n`` with links of ``a`` counted, and
    rows ``a, b, 0`` of links that connect what was found.

    Two close vectors mostly find each other, and each counts the other.  Where only one visits
    the other's list, its search counts the link for both."""
    sample = folded.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).toArrow()["vector"].to_pylist()
    lists = int(min(MOST_LISTS, max(1, folded.count() // LIST_VECTORS)))
    index = folded.sparkSession.sparkContext.broadcast(ProductQuantiser(np.stack([np.frombuffer(v) for v in sample]), lists))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's own list first, then the others that it visits."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                rows = np.stack([np.frombuffer(v) for v in batch.column(1).slice(at, 2_000).to_pylist()])
                near = nearest(rows, index.value.coarse, min(PROBES, lists))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 2_000), pa.array(near.tolist(), pa.list_(pa.int32()))],
                                                 ["id", "lists"])

    dealt = map_batches(folded.select("id", "vector"), deal, "id long, lists array<int>")
    cards = stored(dealt.join(folded.select("id", "vector", "copies"), "id"), "dealt-vectors")
    parts = (cards.groupBy(F.col("lists")[0].alias("list"))
             .agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("parts")))
    held = (cards.withColumn("list", F.col("lists")[0]).join(parts, "list")
            .select("list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(0).alias("role"), "id", "vector", "copies",
                    "lists"))
    asked = (cards.withColumn("list", F.explode("lists")).join(parts, "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("role"), "id",
                     "vector", "copies", F.slice("lists", 1, 1).alias("lists")))
    searches = held.union(asked).repartition("list", "part").sortWithinPartitions("list", "part", "role")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block: its vectors come first and stay, the queries stream past.  Held vectors
        come with all lists that they visit, queries with their own."""
        group, ids, rows, copies, visits, codes, least = None, [], [], [], [], None, None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in ((a, b) for x, y in zip(cuts, cuts[1:]) for a in range(x, y, 1_000) for b in (min(a + 1_000, y),)):
                key, role = tuple(keys[:2, a].tolist()), keys[2, a]
                some = np.stack([np.frombuffer(v) for v in batch.column(4).slice(a, b - a).to_pylist()])
                names, weights = batch.column(3).slice(a, b - a).to_numpy(), batch.column(5).slice(a, b - a).to_numpy()
                lists_of = batch.column(6).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if key != group:
                    group, ids, rows, copies, visits, codes = key, [], [], [], [], None
                if role == 0:
                    ids.append(names)
                    rows.append(some)
                    copies.append(weights)
                    visits.append(lists_of)
                    continue
                if codes is None:
                    ids, rows, copies, visits = (np.concatenate(x) for x in (ids, rows, copies, visits))
                    codes = index.value.codes(rows, key[0])
                    least = index.value.least_similarities(rows, codes, key[0], threshold)
                q, v = np.nonzero(index.value.similarities(some, codes, key[0]) >= least)
                exact = np.concatenate([np.einsum("ij,ij->i", some[q[i:i + 50_000]], rows[v[i:i + 50_000]])
                                        for i in range(0, len(q), 50_000)] or [np.empty(0)])
                close = (exact >= threshold) & (names[q] != ids[v])
                q, v = q[close], v[close]
                n = np.bincount(q, copies[v], len(names)).astype(np.int64)
                missed = np.concatenate([(visits[v[i:i + 50_000]] != lists_of[q[i:i + 50_000]]).all(1)
                                         for i in range(0, len(q), 50_000)] or [np.empty(0, bool)])
                n_held = np.bincount(v[missed], weights[q[missed]], len(ids)).astype(np.int64)
                seen, seen_held = np.flatnonzero(n), np.flatnonzero(n_held)
                joined = stars(zip(names[q].tolist(), ids[v].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*names[seen].tolist(), *ids[seen_held].tolist(), *(x for x, _ in joined)], pa.int64()),
                     pa.array([None] * (len(seen) + len(seen_held)) + [y for _, y in joined], pa.int64()),
                     pa.array([*n[seen].tolist(), *n_held[seen_held].tolist(), *[0] * len(joined)], pa.int64())], ["a", "b", "n"])

    return map_batches(searches, search, "a long, b long, n long")


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all embeddings, linked from a cosine of 0.9."""
    return vector_groups(table(spark, folder, "embeddings"))
