"""Benchmark decontamination: word pairs as seeds, then Smith-Waterman alignment.

Every two neighbouring words of a benchmark item are a seed. Where one occurs in
a document, the words around it are aligned with the item, so edited and partly
reworded copies score by what they still share. No seed is left out for being
common or rare: an edited copy may keep any of them. Most places share too few
words with the item to reach the wanted score, which a bit set per place shows
before anything is aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table
from eventide.llm.wordhash import ALPHANUMERIC, shingles, text_slices, words
from eventide.session import ship_package

SEED_WORDS = 2
#: Fewer matching words than this can't be told from ordinary text, however short the item.
LEAST_WORDS = 3
#: Share of the best possible alignment score from which a passage counts as a copy.
SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, 1, 1
#: Items of twice as many words or more are scored in overlapping parts of at least this length, so that a long quote counts by itself.
PART_WORDS = 64
#: Benchmark text handled at once. A larger benchmark is searched for in several passes, so what each task holds has a bound.
BLOCK_BYTES = 16 << 20
_SIEVE = 1 << 22


@dataclass
class Sketch:
    """Bits for the words of one item, from which follows how many of its words a place can hold at most."""

    words: np.ndarray
    bits: np.ndarray
    levels: list[tuple[int, np.uint64]]

    @staticmethod
    def of(item: np.ndarray) -> Sketch:
        own, times = np.unique(item, return_counts=True)
        bits = np.uint64(1) << (np.arange(len(own)) % 64).astype(np.uint64)
        held = np.bincount(np.arange(len(own)) % 64, times, 64).astype(int)
        steps = [0, *np.unique(held[held > 0]).tolist()]
        return Sketch(own, bits, [(b - a, np.bitwise_or.reduce(bits[:64][held[:len(bits[:64])] >= b])) for a, b in zip(steps[:-1], steps[1:])])

    def most(self, there: np.ndarray) -> np.ndarray:
        """How many words of the item can be where these bits were found."""
        return sum(n * np.bitwise_count(there & mask).astype(np.int64) for n, mask in self.levels)


@dataclass
class Seeds:
    """Sorted n-gram hashes with the item and word position that each stands for, and the items' words.

    A long item stands here as several, one for each of its parts, with the same id.

    ``texts`` holds words as positions in ``vocabulary``, the sorted hashes of all words of the items.
    """

    grams: np.ndarray
    items: np.ndarray
    at: np.ndarray
    texts: list[np.ndarray]
    sketches: list[Sketch]
    ids: list[int]
    vocabulary: np.ndarray
    sieve: np.ndarray

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in grams, row of this table) of every occurrence of a seed."""
        there = np.flatnonzero(self.sieve[grams & np.uint64(_SIEVE - 1)])
        low, high = (np.searchsorted(self.grams, grams[there], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(there, n), np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word in the vocabulary, or its length for other words."""
        at = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes
        return np.where(known, at, len(self.vocabulary))


def _parts(n: int) -> list[tuple[int, int]]:
    """Where the parts of an item of n words begin and end: side by side, and again shifted by half a part."""
    halves = 2 * max(1, n // PART_WORDS)
    edges = [n * i // halves for i in range(halves + 1)]
    return list(zip(edges[:-2], edges[2:]))


def _all_seeds(items: list[tuple[int, str | None]]) -> Seeds:
    texts, ids, grams, owner, at = [], [], [], [], []
    for rows_from, rows_to, data, offsets in text_slices(pa.array([t for _, t in items], pa.string())):
        _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
        codes, begin = shingles(hashes, first, SEED_WORDS)
        for i in range(rows_to - rows_from):
            n = int(first[i + 1] - first[i])
            for a, b in _parts(n) if n >= LEAST_WORDS else ():
                grams.append(codes[begin[i] + a:begin[i] + b - SEED_WORDS + 1])
                owner.append(np.full(len(grams[-1]), len(texts)))
                at.append(np.arange(len(grams[-1])))
                texts.append(hashes[first[i] + a:first[i] + b])
                ids.append(items[rows_from + i][0])
    grams, owner, at, every = (np.concatenate(x) if x else np.zeros(0, t) for x, t in (
        (grams, np.uint64), (owner, np.int64), (at, np.int64), (texts, np.uint64)))
    order, sieve, vocabulary = np.argsort(grams, kind="stable"), np.zeros(_SIEVE, bool), np.unique(every)
    sieve[grams & np.uint64(_SIEVE - 1)] = True
    texts = [np.searchsorted(vocabulary, t).astype(np.int32) for t in texts]
    return Seeds(grams[order], owner[order], at[order], texts, [Sketch.of(t) for t in texts], ids, vocabulary, sieve)


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words, first word per text, n-grams, word where each n-gram begins)."""
    for row, _, data, offsets in text_slices(column, 2 << 20):
        _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
        codes, begin = shingles(hashes, first, SEED_WORDS)
        start = np.repeat(first[:-1] - begin[:-1], np.diff(begin)) + np.arange(len(codes))
        yield row, hashes, first, codes, start


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment of the item's words with each row of ``windows``, as a share of a perfect copy's score."""
    steps = np.arange(windows.shape[1], dtype=np.int32) * GAP
    row, best = np.zeros(windows.shape, np.int32), np.zeros(len(windows), np.int32)
    for word in item:
        here = np.where(windows == word, MATCH, -MISMATCH).astype(np.int32)
        here[:, 1:] += row[:, :-1]
        here = np.maximum(np.maximum(here, row - GAP), 0)
        row = np.maximum.accumulate(here + steps, axis=1) - steps
        best = np.maximum(best, row.max(axis=1))
    return best / (MATCH * len(item))


def _places(seeds: Seeds, codes: np.ndarray, start: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item, texts, blocks) of all places worth a look: the item would begin in this block of item lengths."""
    where, which = seeds.hits(codes)
    at, item = start[where], seeds.items[which]
    text = np.searchsorted(first, at, "right") - 1
    block = (at - seeds.at[which] - first[text]) // np.array([len(t) for t in seeds.texts])[item]
    # Blocks begin at -1, so each text has room for two more than it has words.
    room = first + 2 * np.arange(len(first))
    found = np.unique(item * room[-1] + room[text] + block + 1)
    for own in np.split(found, np.flatnonzero(np.diff(found // room[-1])) + 1):
        if len(own):
            place = own % room[-1]
            text = np.searchsorted(room, place, "right") - 1
            yield int(own[0] // room[-1]), text, place - room[text] - 1


def _leaks(column: pa.Array, seeds: Seeds, similarity: float) -> Iterator[tuple[int, int, float]]:
    """(row, item id, similarity) of every text and item that align well enough."""
    other, longest = len(seeds.vocabulary), max(len(t) for t in seeds.texts)
    bits = np.zeros(other + 1, np.uint64)
    for row, hashes, first, codes, start in _grams(column):
        numbers = np.concatenate([np.full(2 * longest, other), seeds.numbers(hashes), np.full(4 * longest, other)])
        best: dict[tuple[int, int], float] = {}
        for item, texts, blocks in _places(seeds, codes, start, first):
            words_ = seeds.texts[item]
            m = len(words_)
            enough = max(similarity, LEAST_WORDS / m)
            sketch = seeds.sketches[item]
            # A copy that scores half has at most as many words put in as the item has, so it ends within two lengths.
            around = np.lib.stride_tricks.sliding_window_view(numbers[2 * (longest - m):], 4 * m)
            begin = first[texts] + (blocks + 1) * m
            bits[sketch.words] = sketch.bits
            there = [np.bitwise_or.reduce(bits.take(around[begin[i:i + 512]]), axis=1) for i in range(0, len(begin), 512)]
            bits[sketch.words] = 0
            likely = sketch.most(np.concatenate(there)) / m >= enough
            texts, begin = texts[likely], begin[likely]
            for i in range(0, len(texts), 4096):
                text, places = texts[i:i + 4096], begin[i:i + 4096, None] - 2 * m + np.arange(4 * m)
                inside = (places >= first[text][:, None]) & (places < first[text + 1][:, None])
                for t, score in zip(text, align(words_, np.where(inside, around[begin[i:i + 4096]], other))):
                    if score >= enough:
                        found = row + int(t), seeds.ids[item]
                        best[found] = max(best.get(found, 0.0), float(score))
        yield from ((*found, score) for found, score in best.items())


def seed_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Seeds]:
    """Seeds of ``benchmark(item_id, text)``, one bounded block of items after another."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        seeds = _all_seeds([(r.item_id, r.text) for r in own])
        if seeds.texts:
            yield seeds


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in ``docs(doc_id, text)``: doc_id, item_id and similarity, 1 for a whole copy.

    Of an item of 128 words or more, the part that is copied best counts.
    One row per document row and item. Words are letters and digits, case
    apart. Null and empty texts hold nothing; items of fewer than three words
    can't be told from ordinary text and are not searched for; repeated rows are
    each reported; other columns are ignored. A copy is found if any two
    neighbouring words of the item are still together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = None
    for seeds in seed_blocks(benchmark):
        shared = spark.sparkContext.broadcast(seeds)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_leaks(batch.column(1), shared.value, similarity))
                rows, items, scores = zip(*found) if found else ((), (), ())
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                                       pa.array(scores, pa.float64())], names=["doc_id", "item_id", "similarity"])

        part = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, "doc_id bigint, item_id bigint, similarity double")
        out = part if out is None else out.union(part)
    return out if out is not None else spark.createDataFrame([], "doc_id bigint, item_id bigint, similarity double")


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item, with all their columns."""
    spark = docs.sparkSession
    ship_package(spark)
    at = docs.columns.index("text")
    for seeds in seed_blocks(benchmark):
        shared = spark.sparkContext.broadcast(seeds)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in _leaks(batch.column(at), shared.value, similarity)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that all documents give away."""
    return find_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
