"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits space again and again along a random direction, at a sparse
place near the middle; vectors close to the split go to both sides. Similar
vectors then share a leaf in nearly every tree. Within leaves all pairs are
compared exactly, and what the trees find is united.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import connected_components, corpus_table, stored
from eventide.session import ship_package

COSINE = 0.95
TREES = 6
LEAF = 512
#: Vectors, drawn by a hash of their id, on which the splits are fitted. Every vector is then routed.
SAMPLE = 20_000
#: A leaf with more vectors is compared in pairs of blocks of this size, by different tasks.
BLOCK = 2048


@dataclass
class Tree:
    """Splits as parallel lists; a child below zero is leaf number -child - 1."""

    directions: list[np.ndarray] = field(default_factory=list)
    cuts: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, sample: np.ndarray, size: float, scale: float, margin: float, random: np.random.Generator) -> int:
        """Split the sample until a leaf would hold about ``size`` vectors; returns the node's number."""
        if len(sample) * scale > size and len(sample) >= 16:
            for _ in range(4):
                direction = random.normal(size=sample.shape[1])
                direction /= np.linalg.norm(direction)
                along = np.sort(sample @ direction)
                places = np.quantile(along, np.linspace(0.3, 0.7, 17))
                near = np.searchsorted(along, places + margin, "right") - np.searchsorted(along, places - margin)
                best = int(near.argmin())
                if near[best] <= 0.4 * len(along):
                    node, cut = len(self.cuts), float(places[best])
                    self.directions.append(direction)
                    self.cuts.append(cut)
                    self.children.append([0, 0])
                    at = sample @ direction
                    self.children[node] = [self.grow(part, size, scale, margin, random)
                                           for part in (sample[at <= cut + margin], sample[at >= cut - margin])]
                    return node
        self.leaves += 1
        return -self.leaves

    def route(self, unit: np.ndarray, margin: float) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows) for all leaves that rows of ``unit`` fall in."""
        open_ = [(0 if self.cuts else -1, np.arange(len(unit)))]
        while open_:
            node, rows = open_.pop()
            if node < 0:
                yield -node - 1, rows
            elif len(rows):
                at = unit[rows] @ self.directions[node]
                left, right = self.children[node]
                open_ += [(left, rows[at <= self.cuts[node] + margin]), (right, rows[at >= self.cuts[node] - margin])]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spill(dimension: int, cosine: float) -> float:
    """Half the typical distance, along a random direction, of two unit vectors at the threshold."""
    return 0.5 * float(np.sqrt((2 - 2 * cosine) / dimension))


def fit_forest(sample: np.ndarray, total: int, trees: int, leaf: int, cosine: float) -> list[Tree]:
    forest, margin = [], _spill(sample.shape[1], cosine)
    for seed in range(trees):
        forest.append(Tree())
        forest[-1].grow(_unit(sample), leaf, total / len(sample), margin, np.random.default_rng(seed))
    return forest


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row that it is connected to."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _compare(cosine: float):
    """Links between the vectors of one pair of blocks: counts per vector, and one edge to its local root."""
    def run(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id", ignore_index=True)
        vectors = np.stack(own["embedding"].to_numpy()).astype(np.float64)
        norms, leaf = np.linalg.norm(vectors, axis=1), int(own["leaf"].iloc[0])
        linked = vectors @ vectors.T / np.outer(norms, norms) >= cosine
        np.fill_diagonal(linked, False)
        blocks = own["block"].to_numpy()
        if own["first"].iloc[0] != own["second"].iloc[0]:
            linked &= blocks[:, None] != blocks[None, :]
        some = np.flatnonzero(linked.any(axis=1))
        own, linked = own.iloc[some], linked[np.ix_(some, some)]
        ids, weights = own["vec_id"].to_numpy(), own["copies"].to_numpy()
        roots = ids[_local_roots(linked)] if len(ids) else ids
        # A pair is counted in the first leaf that both vectors share.
        earlier = [leaves[leaves < leaf] for leaves in own["leaves"]]
        known, places = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]), return_inverse=True)
        member = np.zeros((len(ids), len(known)), np.float32)
        member[np.repeat(np.arange(len(ids)), [len(e) for e in earlier]), places] = 1
        fresh = linked & (member @ member.T == 0)
        return pd.DataFrame({"vec_id": ids, "root": roots, "n": fresh @ weights})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, trees: int = TREES, leaf: int = LEAF,
                           sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """Link the vectors of ``vectors(vec_id, embedding)`` whose cosine is at least ``cosine``.

    Returns per vector vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included) and kept (vec_id =
    component_id). Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing; others only with vectors of their own length.
    A repeated vec_id counts as one vector, the smallest of its embeddings. Rows
    with a null vec_id are left out, other columns ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(vectors.where("vec_id is not null").groupBy("vec_id").agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding")), "vectors")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    # Equal vectors meet once; the smallest id stands for its copies.
    classes = stored(rows.where(finite).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    forests, leaves = {}, 0
    # Only vectors of one length can be compared, so each length has a forest and leaves of its own.
    for length, total in classes.groupBy(F.size("embedding")).count().collect():
        own = classes.where(F.size("embedding") == length)
        drawn = own.where(F.pmod(F.xxhash64("first_id"), F.lit(1_000_000)) <= 1_000_000 * sample // total).select("embedding").limit(2 * sample)
        fitted = np.array(drawn.toPandas()["embedding"].tolist()).reshape(-1, length)
        forests[length] = leaves, fit_forest(fitted, total, trees, leaf, cosine)
        leaves += sum(tree.leaves for tree in forests[length][1])
    shared = spark.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, found = batch["embedding"], [np.zeros((2, 0), np.int64)]
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                own, (base, forest) = np.flatnonzero(lengths == length), shared.value[length]
                unit = _unit(vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, length))
                for tree in forest:
                    found += [np.stack([own[rows], np.full(len(rows), base + at)]) for at, rows in tree.route(unit, _spill(length, cosine))]
                    base += tree.leaves
            row, leaves = np.concatenate(found, axis=1)
            order = np.lexsort((leaves, row))
            ends = np.searchsorted(row[order], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(leaves[order], pa.int64()))],
                                  names=["embedding", "vec_id", "copies", "leaves"])

    placed = stored(classes.mapInArrow(place, "embedding array<double>, vec_id bigint, copies bigint, leaves array<bigint>"), "leaves")
    members = placed.select("*", F.explode("leaves").alias("leaf"))
    counts = members.groupBy("leaf").agg(F.ceil(F.count("*") / block).alias("blocks"))
    members = members.join(counts, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "leaf", "vec_id", "copies", "embedding", "leaves", "block",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    found = stored(members.groupBy("leaf", "first", "second").applyInPandas(_compare(cosine), "vec_id bigint, root bigint, n bigint"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    ids = rows.select("vec_id", "embedding").join(classes, "embedding", "left").select("vec_id", "first_id", "copies")
    copies = ids.where("vec_id <> first_id").select(F.col("vec_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).union(copies))
    return (ids.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))
