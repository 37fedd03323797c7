"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct five-word shingles. Every permutation
of the shingle hashes yields two signature values, its minimum and its maximum,
so a signature costs half the hash evaluations of plain MinHash. Bands of
signature values propose pairs; a pair counts only after its full sets confirm
the similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import connected_components, corpus_table, deal_by_split, own_split, same_splits, split_rows, stored
from eventide.llm.wordhash import mix, shingles, text_slices, words
from eventide.session import ship_package

WORDS = 5
PERCENT = 75
ROWS = 5
#: Bands over minima plus as many over maxima. A pair at 75 % similarity is missed with probability
#: (1 - 0.75^5)^48 = 2e-6, a closer one far less often.
BANDS = 24
#: Permutations per value in a band. The surplus only sharpens the estimate that decides which pairs are worth a full comparison.
SURPLUS = 2
#: Parts in which the copies of one set are dealt.
PARTS = 64


def _distinct_sets(column: pa.Array, n: int) -> Iterator[list[np.ndarray]]:
    for _, _, data, offsets in text_slices(column):
        _, _, hashes, first = words(data, offsets)
        codes, begin = shingles(hashes, first, n)
        yield [np.unique(codes[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def _sign(codes: np.ndarray, steps: np.ndarray, rows: int, banded: int) -> tuple[np.ndarray, np.ndarray]:
    """One key per band (the minima of the permutations in groups of rows, then the maxima), and a byte of every value."""
    short = (codes >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(steps), 2**32 - 1, np.uint32), np.zeros(len(steps), np.uint32)
    for at in range(0, len(short), 2048):
        under = (short[None, at:at + 2048] ^ (steps[:, None] >> np.uint32(7))) * steps[:, None]
        low, high = np.minimum(low, under.min(axis=1)), np.maximum(high, under.max(axis=1))
    bands = np.concatenate([low[:banded], high[:banded]]).astype(np.uint64).reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for r in range(rows):
        keys = mix(keys + bands[:, r] * np.uint64(2 * r + 3))
    return keys, (np.concatenate([low, high]) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


SIGNED = pa.schema([("doc_id", pa.int64()), ("split", pa.int64()), ("n_shingles", pa.int64()), ("sum_a", pa.int64()), ("sum_b", pa.int64()),
                    ("bands", pa.list_(pa.int64())), ("tips", pa.list_(pa.int64()))])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)))


def _signatures(n: int, rows: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = mix(np.arange(1, SURPLUS * rows * bands + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            sizes, sums, others, keys, tips = [], [], [], [], []
            for sets in _distinct_sets(batch.column(1), n):
                for codes in sets:
                    sizes.append(len(codes))
                    sums.append(codes.sum(dtype=np.uint64))
                    others.append(mix(codes).sum(dtype=np.uint64))
                    own, tip = _sign(codes, steps, rows, rows * bands) if len(codes) else (np.zeros(0, np.uint64), np.zeros(0, np.uint8))
                    keys.append(own)
                    tips.append(np.pad(tip, (0, -len(tip) % 8)).view(np.int64))
            split = pa.array(np.full(len(batch), own_split(), np.int64))
            yield pa.record_batch([
                batch.column(0), split, pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(others, np.uint64).view(np.int64)), _lists(keys), _lists(tips)], names=SIGNED.names)
    return run


def _full_sets(n: int, asked: str):
    """The sets of the documents put aside for this task, as sorted 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = split_rows(asked)
        for batch in batches if wanted is not None else ():
            own = batch.filter(pc.is_in(batch.column(0), wanted["doc_id"].combine_chunks()))
            at = 0
            for sets in _distinct_sets(own.column(1), n):
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32) * 8
                yield pa.record_batch([own.column(0).slice(at, len(sets)), pa.Array.from_buffers(
                    pa.binary(), len(sets), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(sets).tobytes())])], names=["doc_id", "codes"])
                at += len(sets)
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                a, b = (np.frombuffer(side[i].as_buffer(), np.uint64) for side in (left, right))
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("left")), "a")
    return (left.join(sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("right")), "b").select("a", "b", "left", "right")
            .mapInArrow(_confirm(percent), "a bigint, b bigint"))


def _alike(a: str, b: str, values: int, percent: int) -> Column:
    """Whether two signatures agree in nearly enough values: up to 4.5 standard errors below the threshold."""
    share = percent / 100
    most = values * (1 - share) + 4.5 * math.sqrt(values * share * (1 - share))
    def fold(z: Column) -> Column:
        """One bit for each byte that isn't zero."""
        for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            z = z.bitwiseOR(F.shiftrightunsigned(z, shift)).bitwiseAND(F.lit(mask))
        return F.bit_count(z)

    bytes_ = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda acc, z: acc + fold(z))
    return bytes_ <= int(most)


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, rows: int = ROWS,
                    bands: int = BANDS) -> DataFrame:
    """Near-duplicate groups of ``docs(doc_id, text)``: one row per document.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id). Other columns are
    ignored. A null or wordless text has no shingles and links with nothing;
    rows with a null doc_id are left out, and repeated doc_ids count as one
    document with the first of its texts in text order.

    Equal sets are grouped first, so exact copies meet once. In each band every
    document is compared with the band's pivot, the document that shares most
    bands with others; what then still lies in different components of one band
    is compared pair by pair where the whole signatures agree. ``docs`` is read
    twice and must give the same rows each time, as a stored table does.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with same_splits(docs.sparkSession):
        signed = stored(docs.mapInArrow(_signatures(n, rows, bands), "doc_id bigint, split bigint, n_shingles bigint, sum_a bigint, "
                                        "sum_b bigint, bands array<bigint>, tips array<bigint>"), "signatures").where("doc_id is not null")
        # One set may be that of a third of all documents, so what joins with its members is dealt in parts.
        one_set = ["n_shingles", "sum_a", "sum_b"]
        parted = signed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
        parts = parted.where("n_shingles > 0").groupBy(*one_set, "part").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
        same = parts.groupBy(*one_set).agg(F.min("least").alias("first_id"), F.sum("rows").alias("rows"))
        firsts = signed.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        members = firsts.select("doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
        shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        members = stored(members.join(shared, "band"), "bands")
        weight = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
        asked = deal_by_split(signed.select("doc_id", "split").join(weight.select("doc_id"), "doc_id", "left_semi"), "asked")
        sets = stored(docs.mapInArrow(_full_sets(n, asked), "doc_id bigint, codes binary"), "shingle-sets")
        if sets.count() != spark.read.schema("doc_id bigint").parquet(asked).count():
            raise RuntimeError("the second pass over the documents did not find all that the first one asked for")
    members = stored(members.join(weight, "doc_id"), "weighted-bands")
    pivots = members.groupBy("band").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "size")).alias("p"))
    pivots = pivots.select("band", (-F.col("p.id")).alias("pivot"), F.col("p.size").alias("pivot_size"))
    fits = f"100 * least(size, pivot_size) >= {percent} * greatest(size, pivot_size)"
    tried = stored(members.join(pivots, "band").where("doc_id <> pivot").where(fits)
                   .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    links = stored(_confirmed(sets, tried, percent), "links")
    groups = connected_components(links)

    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    largest = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("kinds")).where("kinds > 1")
    placed = placed.join(largest.select("band", F.col("most.component").alias("largest")), "band")
    placed = stored(placed.join(signed.select("doc_id", "bands", "tips"), "doc_id").where("array_contains(bands, band)"), "mixed-bands")
    # Members of a band's largest component need no comparison with each other, only with the rest.
    other = placed.select("band", F.col("doc_id").alias("b"), F.col("size").alias("pivot_size"), F.col("component").alias("to"),
                          F.col("bands").alias("other_bands"), F.col("tips").alias("other_tips"))
    rest = (placed.where("component <> largest").join(other, "band")
            .where("component <> to and (to = largest or doc_id > b)").where(fits)
            # Two documents often share several bands; the first one that they share proposes the pair.
            .where("band = array_intersect(bands, other_bands)[0]")
            .where(_alike("tips", "other_tips", 2 * SURPLUS * rows * bands, percent))
            .select(F.col("doc_id").alias("a"), "b").distinct())
    more = stored(_confirmed(sets, rest, percent), "links")
    repeated = parts.drop("rows").join(same.where("rows > 1"), one_set).select(*one_set, "part", "first_id")
    copies = parted.join(repeated, [*one_set, "part"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links.union(more).union(copies))
    return (signed.select("doc_id", "n_shingles").distinct()
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate group.

    Rows with a null doc_id have no group and stay; of a repeated doc_id one row stays.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
