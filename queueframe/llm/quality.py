"""Quality of whole texts by attention over their passages.

A label says whether a document is good, not which passage spoils it.  Every passage (a
line, cut after ``PASSAGE_WORDS`` words) is encoded; gated attention weights, learned from
the document labels, say how much each passage matters; the weighted sum of the
encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from queueframe.llm.common import map_batches, text_documents
from queueframe.llm.labelled import id_remainder, labelled_sample
from queueframe.plans.tables import table

SAMPLE_DOCUMENTS = 12_000
PASSAGE_WORDS = 120
HIDDEN = 16
_CLASSES = np.array([0 if c in (32, 9, 10, 13) else 1 if 97 <= c <= 122 or c >= 128 else 2 if 65 <= c <= 90 else
                     3 if 48 <= c <= 57 else 4 if c in b".,;:'\"-()" else 5 if c in b"|<>{}[]\\/=_+" else 6
                     for c in range(256)])
N_TRAITS = 13


def passage_traits(text: str | None) -> np.ndarray:
    """One row of numbers per passage: shares of character classes, repetition of words,
    lengths, and how words begin and end.  A text without words is one row of zeros."""
    rows = []
    for line in (text or "").split("\n"):
        words = line.split()
        for at in range(0, len(words), PASSAGE_WORDS):
            part = words[at:at + PASSAGE_WORDS]
            n = len(part)
            data = np.frombuffer("".join(part).encode("utf-8", "replace"), np.uint8)
            kinds = np.bincount(_CLASSES[data], minlength=7)[1:] / len(data)
            rows.append((*kinds, len(set(part)) / n, sum(map(str.__eq__, part, part[1:])) / n,
                         min(len(data) / n, 40) / 10, np.log1p(n) / 5, sum(len(w) == 1 for w in part) / n,
                         sum(not w[-1].isalnum() for w in part) / n, 1.0))
    return np.array(rows, np.float64) if rows else np.zeros((1, N_TRAITS))


class PassageAttention:
    """Gated-attention classifier over bags of passages, with its own gradient steps."""

    def __init__(self, seed: int = 7) -> None:
        r = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(N_TRAITS), np.ones(N_TRAITS)
        self.p = {"encode": r.normal(0, 0.4, (N_TRAITS + 1, HIDDEN)), "tanh": r.normal(0, 0.3, (HIDDEN, HIDDEN)),
                  "gate": r.normal(0, 0.3, (HIDDEN, HIDDEN)), "weigh": r.normal(0, 0.3, HIDDEN),
                  "score": r.normal(0, 0.3, HIDDEN), "base": np.zeros(1)}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        x = np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])
        h = np.tanh(x @ p["encode"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (t * g) @ p["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(h * a[:, None], starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes,
                "y": 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["base"], -30, 30)))}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, miss = self.p, (f["y"] - labels) / len(labels)
        over = np.repeat(miss, f["sizes"])[:, None] * p["score"]
        along = (over * f["h"]).sum(1)
        de = f["a"] * (along - np.repeat(np.add.reduceat(f["a"] * along, starts), f["sizes"]))
        dt = de[:, None] * p["weigh"] * f["g"] * (1 - f["t"]**2)
        dg = de[:, None] * p["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (over * f["a"][:, None] + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - f["h"]**2)
        return {"encode": f["x"].T @ dh, "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "weigh": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ miss, "base": np.array([miss.sum()])}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 256) -> None:
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        order, step = np.random.default_rng(11), 0
        for _ in range(epochs):
            shuffled = order.permutation(len(bags))
            for at in range(0, len(bags), batch):
                some, step = shuffled[at:at + batch], step + 1
                starts = np.cumsum([0] + [len(bags[i]) for i in some])[:-1]
                slopes = self.gradients(self.forward(np.concatenate([bags[i] for i in some]), starts), starts, labels[some])
                for k, d in slopes.items():
                    d = d + 1e-5 * self.p[k]
                    first[k], second[k] = 0.9 * first[k] + 0.1 * d, 0.999 * second[k] + 0.001 * d * d
                    self.p[k] -= 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [passage_traits(text.as_py()) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([b.astype(np.float32).tobytes() for b in bags])],
                                         ["label", "bag"])


def quality_scores(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``doc_id, score`` for every document: 0 to 1, higher where a label of good quality is likelier.

    Learns from at most ``SAMPLE_DOCUMENTS`` labelled documents for which ``learn`` (a
    condition on ``doc_id``) holds; without any, every score is 0.5.  A null text counts as
    empty.  Repeated rows are scored one by one, rows without an id as well, and other
    columns are ignored.
    """
    sample = labelled_sample(documents, labels, "quality", F.lit(True) if learn is None else learn, SAMPLE_DOCUMENTS)
    known = map_batches(sample, _bags, "label int, bag binary").toPandas()
    net = PassageAttention()
    if len(known):
        net.fit([np.frombuffer(b, np.float32).reshape(-1, N_TRAITS).astype(float) for b in known["bag"]],
                known["label"].to_numpy(float))
    else:
        net.p["score"][:] = 0

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [passage_traits(text.as_py()) for text in batch.column(1)]
            scores = np.empty(0)
            if bags:
                scores = net.forward(np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags])[:-1])["y"]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return map_batches(text_documents(documents), task, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from learning."""
    scores = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), id_remainder(4) != 2)
    return scores.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
