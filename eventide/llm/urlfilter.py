"""URL filtering with host rules and an exact blocklist held in a cascade of Bloom filters.

The cascade is built over the complete universe of hosts in the corpus. Its
first level encodes the listed hosts, the second the unlisted hosts that the
first lets through, the third the listed hosts that the second catches, and so
on until a level errs on nobody. Membership is then exact for every host of the
universe, at a few bits per listed host and without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, stored
from eventide.llm.wordhash import mix
from eventide.session import ship_package

#: (verdict, host, path): a rule fits its host and all subdomains where the path begins with the rule's.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Hosts whose name holds one of these parts are listed as unwanted.
UNWANTED = ["adult", "ads-track", "casino", "free-bets", "pills", "spam"]
HASHES = 4
BITS_PER_KEY = 6
#: A filter level larger than this is never broadcast: keys are dealt to more, smaller cascades instead.
MAX_LEVEL_BYTES = 32 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null or where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), parts, 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(F.coalesce(url, F.lit("")), parts, 2))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, under in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(under)
        out = F.when(fits, F.struct(F.lit(of + under).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _places(a: np.ndarray, b: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    base = mix(a.astype(np.int64).view(np.uint64) + np.uint64(level))
    step = mix(b.astype(np.int64).view(np.uint64) + np.uint64(level)) | np.uint64(1)
    return np.stack([(base + np.uint64(i) * step) % np.uint64(n_bits) for i in range(HASHES)])


def _caught(a: np.ndarray, b: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    at = _places(a, b, level, len(bits) * 64)
    return ((bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _filter_bits(keys: DataFrame, level: int, n_words: int) -> np.ndarray:
    """The Bloom filter of the keys (a, b): each task sets bits of its own, words meet by OR."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(n_words, np.uint64)
        for batch in batches:
            at = _places(batch.column(0).to_numpy(), batch.column(1).to_numpy(), level, n_words * 64).ravel()
            np.bitwise_or.at(own, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        used = np.flatnonzero(own)
        yield pa.record_batch([pa.array(used), pa.array(own[used].view(np.int64))], names=["word", "bits"])

    words = (keys.select("a", "b").mapInArrow(fill, "word bigint, bits bigint")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    out = np.zeros(n_words, np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _passes(level: int, bits: np.ndarray):
    shared = SparkSession.getActiveSession().sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def caught(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_caught(a.to_numpy(), b.to_numpy(), level, shared.value))
    return caught


def _member(levels: list[np.ndarray]):
    """Exact membership for the universe: the parity of the first level that rejects the key."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def judge(a: pd.Series, b: pd.Series) -> pd.Series:
        first, second = a.to_numpy(), b.to_numpy()
        verdict, open_ = np.zeros(len(a), bool), np.ones(len(a), bool)
        for level, bits in enumerate(shared.value):
            passed = _caught(first, second, level, bits)
            verdict[open_ & ~passed] = level % 2 == 1
            open_ &= passed
        verdict[open_] = len(shared.value) % 2 == 1
        return pd.Series(verdict)
    return judge


def build_cascade(keys: DataFrame, max_level_bytes: int = MAX_LEVEL_BYTES) -> list[list[np.ndarray]]:
    """Filter cascades over the universe ``keys(a, b, listed)``, one per share of the keys.

    a and b are two 64-bit hashes of a key. Keys are dealt to as many shares as
    keep every level below max_level_bytes, so what is broadcast has a bound.
    """
    keys = stored(keys.select("a", "b", "listed").distinct(), "filter-keys")
    shares = 1 + keys.where("listed").count() * BITS_PER_KEY // 8 // max_level_bytes
    cascades = []
    for share in range(shares):
        own, levels, side = keys.where(F.pmod("a", F.lit(shares)) == share), [], True
        inside, outside = own.where("listed"), own.where("not listed")
        while (n := inside.count()) or not levels:
            n_words = max(1, n * BITS_PER_KEY // 64 + 1)
            if n_words * 8 > 2 * max_level_bytes:
                raise ValueError(f"a filter level of {n_words * 8} bytes exceeds the broadcast bound")
            bits = _filter_bits(inside, len(levels), n_words)
            level = len(levels)
            levels.append(bits)
            inside, outside = stored(outside.where(_passes(level, bits)("a", "b")), "filter-errors"), inside
        cascades.append(levels)
    return cascades


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: Column) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``.

    ``listed`` says of a column ``host`` whether it is on the blocklist; it is
    evaluated once per distinct host. Returns page_id, host, path, rule (null
    where none fits) and verdict: the longest fitting rule's, else block for
    listed hosts and allow for others. Rows with a null page_id or url, repeated
    rows and empty tables are ordinary input; other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    key = (F.xxhash64(F.col("host")).alias("a"), F.xxhash64(F.lit("second"), F.col("host")).alias("b"))
    universe = rows.select("host").distinct().select(*key, F.coalesce(listed, F.lit(False)).alias("listed"))
    cascades = build_cascade(universe)
    judged = rows.select("*", *key, longest_rule(F.col("host"), F.col("path"), rules).alias("own"))
    parts = [judged.where(F.pmod("a", F.lit(len(cascades))) == i).withColumn("member", _member(levels)("a", "b"))
             for i, levels in enumerate(cascades)]
    return reduce(DataFrame.union, parts).select(
        "page_id", "host", "path", "own.rule",
        F.coalesce("own.verdict", F.when(F.col("member"), "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the URLs of all pages, with hosts of unwanted names on the blocklist."""
    listed = F.col("host").rlike("|".join(UNWANTED))
    return filter_urls(corpus_table(spark, folder, "pages"), RULES, listed)
