"""Importance resampling: draw the documents that look most like a target collection.

A pre-tokenizer, a regular expression with nothing trained, splits each text
into words with their offsets. Every window over those offsets is a feature, and
features are counted in hashed buckets, once for the corpus and once for the
target. What a bucket gains is the logarithm of how much likelier it is in the
target; a document's weight is the mean gain of its features. Adding Gumbel noise
to the weights and keeping the highest sums draws without replacement in
proportion to them.

Letters A-Z count as a-z. Words are runs of digits, letters and characters
beyond ASCII. A null text has no words. A text without features weighs 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from eventide.llm.common import corpus_table, stored
from eventide.operators.sequence import row_numbers
from eventide.session import ship_package

BUCKETS = 10_000
#: Gains, noise and scores are counted in thousandths, rounded down.
SCALE = 1000
SEED = 2024
LEAST_WORDS, PERCENT = 20, 10

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_SEPARATOR = re.compile(_SEPARATORS.encode())
#: Long texts are split piece by piece, each cut at the first separator after so many bytes.
_PIECE = 1 << 17


@cache
def _splitter() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(_SEPARATORS + "+"), "removed")


def _pieces(text: bytes) -> Iterator[str]:
    """The text as characters that stand for one byte each, so that offsets count bytes."""
    start = 0
    while start < len(text):
        cut = _SEPARATOR.search(text, start + _PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end].decode("latin-1")
        start = end


def word_runs(text: bytes, shortest: int = 1, longest: int = 1) -> tuple[int, list[bytes]]:
    """Number of words, and every run of ``shortest`` to ``longest`` consecutive words, joined by one space."""
    words, sizes = [], []
    for piece in _pieces(text.lower()):
        found = _splitter().pre_tokenize_str(piece)
        words += [word for word, _ in found]
        sizes += [end - start for _, (start, end) in found]
    joined = " ".join(words).encode("latin-1")
    end = np.cumsum(np.array(sizes, np.int64) + 1) - 1
    start, end = (end - sizes).tolist(), end.tolist()
    return len(words), [joined[a:b] for n in range(shortest, longest + 1) for a, b in zip(start, end[n - 1:])]


def feature_buckets(docs: DataFrame, shortest: int = 1, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, n_words and the bucket of every feature, repeats included."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                counts, found = [], []
                for text in rows["text"]:
                    n, runs = word_runs(text.as_py() or b"", shortest, longest)
                    counts.append(n)
                    found.append(np.fromiter((crc32(r) % buckets for r in runs), np.int32, len(runs)))
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.record_batch([rows["doc_id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(
                    offsets, np.concatenate(found))], ["doc_id", "n_words", "buckets"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket: as many numbers as buckets, whatever the corpus."""
    out = np.zeros(buckets)
    for row in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        out[row["bucket"]] = row["count"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, both smoothed by one."""
    n = len(corpus)
    ratio = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratio], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Adds n_features and weight, the mean gain of a document's features, to doc_id and n_words."""
    ship_package(features.sparkSession)
    shared = features.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["buckets"]
            sizes = found.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(shared.value[found.flatten().to_numpy()])])
            end = np.cumsum(sizes)
            weight = (sums[end] - sums[end - sizes]) // np.maximum(sizes, 1)
            yield pa.record_batch([batch["doc_id"], batch["n_words"], pa.array(sizes), pa.array(weight)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    kind = dict(features.dtypes)["doc_id"]
    return features.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Noise that depends on the seed and the id only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / float(1 << 32))))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     shortest: int = 1, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Weight and draw the rows of ``docs(doc_id, text)`` towards ``target(text)``.

    Returns doc_id, n_features, weight, score and rank per row. ``percent`` of the
    documents with ``least_words`` words or more are drawn, highest score first
    and the smaller doc_id first among equals; all others have no rank. The
    place of a document follows from the count of each score, so no task sorts
    the corpus.
    """
    features = stored(feature_buckets(docs, shortest, longest, buckets), "features")
    aim = feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), shortest, longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(aim, buckets))
    scored = stored(weigh(features, gains).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "weights")
    enough = scored.where(F.col("n_words") >= least_words)
    drawn = percent * enough.count() // 100
    placed = row_numbers(enough.withColumn("lower", -F.col("score")), [], [F.col("doc_id")], ["lower"], "place")
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")).union(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``, all columns as they were. Options as for ``importance_ranks``; doc_id must be unique."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the texts of the table ``benchmark``, and its rank if it is drawn."""
    return importance_ranks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
