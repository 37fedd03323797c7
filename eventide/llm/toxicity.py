"""Toxicity classifier: logistic regression over hashed words, word pairs and skip-grams.

Training is FTRL-proximal: each weight has its own learning rate, which falls as
the weight is used, and an L1 penalty keeps all but the telling features at
exactly zero. What is left is a short list of hashes with weights that every task
can hold. Labelled texts are dealt into parts of bounded size; each part fits its
own weights and the model is their mean.

A feature counts once per document however often it occurs, so a short insult in a
very long text weighs as much as in a short one. Null and empty texts have no features and
score what the intercept says.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table
from eventide.llm.quality import held_out
from eventide.llm.wordhash import ALPHANUMERIC, mix, text_slices, words
from eventide.session import ship_package

THRESHOLD = 0.5
#: At most about this many labelled rows are used for fitting, drawn by a hash of their id.
MAX_TRAINING_ROWS = 50_000
#: Labelled text that one task fits at a time.
PART_BYTES = 16 << 20
EPOCHS = 6
#: First learning rate, its damping, and the L1 and L2 penalties.
RATE, DAMPING, L1, L2 = 3.0, 1.0, 3.0, 0.1
#: Features in fewer documents of a part than this are left out; the L1 penalty would hold most of them at zero.
LEAST_DOCUMENTS = 4
_NEXT, _FAR = mix(np.arange(11, 13, dtype=np.uint64)) | np.uint64(1)


def features(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, pair of neighbours and pair around one word; ``first`` is each text's first word."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [(text, hashes)]
    for gap, factor in ((1, _NEXT), (2, _FAR)):
        pair = mix(hashes[:-gap] * factor + hashes[gap:])
        inside = text[:-gap] == text[gap:]
        found.append((text[:-gap][inside], pair[inside]))
    return np.concatenate([t for t, _ in found]), np.concatenate([f for _, f in found])


def _documents(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, _, data, offsets in text_slices(column):
        _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(features(hashes[a:b], np.array([0, b - a]))[1])


class Ftrl:
    """Weights of ``n`` features and an intercept, learned one document at a time."""

    def __init__(self, n: int):
        self.z, self.squares = np.zeros(n + 1), np.zeros(n + 1)
        self.l1 = np.full(n + 1, L1)
        self.l1[n] = 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, l1 = self.z[at], self.l1[at]
        over = np.maximum(np.abs(z) - l1, 0.0)
        return -np.sign(z) * over / ((DAMPING + np.sqrt(self.squares[at])) / RATE + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a document whose features are ``at``, the intercept among them."""
        w = self.weights(at)
        error = _sigmoid(w.sum()) - label
        before = self.squares[at]
        after = before + error * error
        self.z[at] += error - (np.sqrt(after) - np.sqrt(before)) / RATE * w
        self.squares[at] = after


def _sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_part(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, intercept) learned from some labelled texts; only weights other than zero."""
    found = list(_documents(texts))
    known, documents = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
    known = known[documents >= LEAST_DOCUMENTS]
    model, rows = Ftrl(len(known)), []
    for own in found:
        at = np.searchsorted(known, own[np.isin(own, known, assume_unique=True)])
        rows.append(np.append(at, len(known)))
    for _ in range(EPOCHS):
        for at, label in zip(rows, labels):
            model.learn(at, label)
    w = model.weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return known[kept], w[kept], float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxicity: an intercept plus the weight of each known feature in a text, features ascending."""

    intercept: float
    known: np.ndarray
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        out, sieve = np.full(len(column), self.intercept), np.zeros(1 << 20, bool)
        sieve[self.known & np.uint64(len(sieve) - 1)] = True
        for row, end, data, offsets in text_slices(column):
            _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
            text, found = features(hashes, first)
            likely = np.flatnonzero(sieve[found & np.uint64(len(sieve) - 1)])
            text, found = text[likely], found[likely]
            at = np.minimum(np.searchsorted(self.known, found), max(len(self.known) - 1, 0))
            hit = self.known[at] == found
            once = np.unique(text[hit] * len(self.known) + at[hit])
            if len(once):
                out[row:end] += np.bincount(once // len(self.known), self.weights[once % len(self.known)], end - row)
        return _sigmoid(out)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, label)`` marks 0 or 1.

    Other labels are ignored. Without both labels the model is a constant: the
    smoothed share of label 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    n, toxic = labels.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        share = (toxic + 1) / (n + 2)
        return ToxicityModel(math.log(share / (1 - share)), np.zeros(0, np.uint64), np.zeros(0))
    if n > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_rows // n)
    # The labels are bounded by max_rows, so texts stay where they are read.
    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def fit(rows: pa.Table) -> pa.Table:
        # In a fixed order, so that the same rows always give the same model.
        rows = rows.sort_by([("place", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        known, weights, intercept = fit_part(rows["text"].combine_chunks(), rows["label"].to_numpy())
        return pa.table({"feature": pa.array([None, *known.view(np.int64).tolist()], pa.int64()),
                         "weight": pa.array([intercept, *weights.tolist()], pa.float64())})

    place = F.xxhash64("doc_id", F.lit("place"))
    fitted = (rows.withColumn("place", place).withColumn("part", F.pmod("place", F.lit(parts)))
              .groupBy("part").applyInArrow(fit, "feature long, weight double"))
    mean = {r.feature: r.weight / parts for r in fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).collect()}
    intercept = mean.pop(None)
    known = np.array(list(mean), np.int64).view(np.uint64)
    order = np.argsort(known)
    return ToxicityModel(intercept, known[order], np.array(list(mean.values()), float)[order])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every row of ``docs(doc_id, text)``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.score(batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``. Of repeated doc_ids one toxic text rejects all."""
    toxic = score_toxicity(docs, model).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from a score of 0.5 on).

    Learns from the labelled documents outside the held-out fifth.
    """
    docs = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
