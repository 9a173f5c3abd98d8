"""Toxicity of whole texts by weak supervision.

Many voters each look for one thing: lexicon voters for a word, pattern voters for a
beginning shared by several words.  A generative model estimates how often each votes on
toxic and on clean documents, and how strongly voters repeat each other, which lowers
their weight.  A linear classifier then learns from the model's posterior labels, and
scores every document by the words it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from queueframe.llm.common import map_batches, text_documents
from queueframe.llm.labelled import id_remainder, labelled_sample
from queueframe.plans.tables import table

SAMPLE_DOCUMENTS = 12_000
FEATURES = 4_096
VOTERS = 300
LABEL_ODDS = 50
_WORD = re.compile(r"[^\W\d_]+")


def traits(text: str | None) -> set[str]:
    """The lower-cased words of a text, and the four-letter beginnings of longer ones."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:4] + "*" for w in words if len(w) > 4}


def trait_counts(sample: DataFrame) -> DataFrame:
    """Per trait, the toxic and the clean documents of the sample that hold it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(traits(text))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[1][x] for x in names], pa.int64()),
                                              pa.array([seen[0][x] for x in names], pa.int64())], ["trait", "toxic", "clean"])

    return (map_batches(sample, task, "trait string, toxic long, clean long").groupBy("trait")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, steps: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from a 0/1 matrix of votes (documents x voters).

    Its steps estimate the share of toxic documents, each voter's rates on both classes,
    and the correlation of voters within a class.  The given label starts the model and
    stays one more voter, right ``LABEL_ODDS`` times as often as it is wrong.  A
    voter that does not vote abstains; that all abstain is evidence of its own.
    """
    votes = np.column_stack([votes, ~votes.any(1)]).astype(np.float32)
    belief = labels.astype(float)
    for _ in range(steps):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        on_toxic = (belief @ votes + 0.5) / (belief.sum() + 1)
        on_clean = ((1 - belief) @ votes + 0.5) / ((1 - belief).sum() + 1)
        apart = votes - np.outer(belief, on_toxic) - np.outer(1 - belief, on_clean)
        spread = np.sqrt((apart**2).sum(0)) + 1e-9
        together = apart.T @ apart / np.outer(spread, spread)
        # Voters that repeat each other share one voter's weight where they vote together;
        # weak correlations are chance.
        repeated = np.maximum(votes @ np.where(together > 0.3, together, 0), 1)
        odds = np.log(share / (1 - share)) + np.log(LABEL_ODDS) * (2 * labels - 1) + (votes / repeated) @ np.log(on_toxic / on_clean)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def linear_classifier(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, features: int,
                      steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 rows with soft labels: weights and intercept."""
    weights, moment, scale = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(rows, weights[columns], len(target)) + weights[-1]
        miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.append(np.bincount(columns, miss[rows], features), miss.sum()) / len(target)
        slope[:-1] += ridge * weights[:-1]
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(sample: DataFrame) -> tuple[dict[str, float], float]:
    """Weight per trait and intercept, from a bounded table ``text, label``."""
    counts = trait_counts(sample)
    # Traits that separate the classes best, by a signed chi-squared-like strength.
    strength = (F.col("toxic") - F.col("clean") * 0.15) / F.sqrt(F.col("toxic") + F.col("clean") + 4)
    top = counts.filter("toxic + clean >= 3").orderBy(F.abs(strength).desc(), "trait").limit(FEATURES).toPandas()
    names = {t: i for i, t in enumerate(top["trait"])}

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(names[t] for t in traits(text) if t in names) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(held, pa.list_(pa.int32()))], ["label", "held"])

    docs = map_batches(sample, hold, "label int, held array<int>").toPandas()
    labels = docs["label"].to_numpy(float)
    if not len(docs) or labels.min() == labels.max():
        share = float(labels.mean()) if len(docs) else 0.0
        return {}, float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    rows = np.repeat(np.arange(len(docs)), docs["held"].map(len))
    columns = np.concatenate(docs["held"].to_list()).astype(np.int64)
    precision = top["toxic"] / (top["toxic"] + top["clean"] + 0.5)
    voters = top.index[(precision > 0.8) & (top["toxic"] >= 8)].to_numpy()[:VOTERS]
    place = np.full(len(top), len(voters))
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(docs), len(voters) + 1), bool)
    votes[rows, place[columns]] = True
    belief = posterior_labels(votes[:, :-1], labels) if len(voters) else labels
    weights, intercept = linear_classifier(rows, columns, belief, len(top))
    return {t: float(weights[i]) for t, i in names.items()}, intercept


def _scorer(documents: DataFrame, labels: DataFrame, learn: Column | None) -> Callable[[pa.Array], np.ndarray]:
    """A function for tasks that scores a column of texts."""
    weights, intercept = train(labelled_sample(documents, labels, "toxic", F.lit(True) if learn is None else learn,
                                               SAMPLE_DOCUMENTS))
    model = documents.sparkSession.sparkContext.broadcast(weights)  # at most FEATURES entries

    def scores(texts: pa.Array) -> np.ndarray:
        known = model.value
        odds = np.array([sum(known[t] for t in traits(text.as_py()) if t in known) for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(odds + intercept, -30, 30)))

    return scores


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``doc_id, score`` for every document: 0 to 1, higher where a toxic label is likelier.

    Learns from at most ``SAMPLE_DOCUMENTS`` labelled documents for which ``learn`` (a
    condition on ``doc_id``) holds; without labels of both kinds every score is the same.
    A null text counts as empty.  Repeated rows are scored one by one, rows without an id
    as well, and other columns are ignored.
    """
    scores = _scorer(documents, labels, learn)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1)))], ["doc_id", "score"])

    return map_batches(text_documents(documents), task, "doc_id long, score double")


def without_toxic(documents: DataFrame, labels: DataFrame, learn: Column | None = None, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score below ``limit``."""
    scores, text = _scorer(documents, labels, learn), documents.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(text)) < limit))

    return map_batches(documents, task, documents.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    scores = toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), id_remainder(5) != 0)
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
