"""Helpers shared by the corpus operators: tables, lineage cuts, graph components."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage: a lost executor costs a reread, never a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """Component of every linked node: (node, component), component the smallest node reachable.

    Alternates large-star and small-star steps, so long chains close in a
    logarithmic number of rounds. Each step is a minimum per node (combined
    before the shuffle) and an equi-join, so a hub with a third of all links is
    never gathered anywhere. Nodes without links do not appear. Self links and
    repeated links change nothing.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    for _ in range(max_rounds):
        roots = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        open_nodes = roots.where("n > 1").select("u").union(
            roots.select(F.col("m").alias("u")).join(roots.select("u"), "u", "left_semi"))
        if open_nodes.isEmpty():
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select(F.col("v"), F.col("v")).distinct()))
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m")
                 .select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


_CORES = "spark.sql.leafNodeDefaultParallelism"
_CUTS = (_CORES, "spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionNum", "spark.sql.files.maxPartitionBytes",
         "spark.sql.files.openCostInBytes")


@contextmanager
def same_splits(spark: SparkSession) -> Iterator[None]:
    """Inside, every pass over a stored table is cut into the same scan tasks.

    Spark derives the size of a split from the cores registered when a pass
    begins, so an executor that comes or goes would move rows to other tasks.
    The number found on entry holds for all passes. Fails if a setting that
    decides the cuts was changed meanwhile, since the results could be wrong.
    """
    before = spark.conf.get(_CORES, None)
    if before is None:
        spark.conf.set(_CORES, spark.sparkContext.defaultParallelism)
    held = [spark.conf.get(key, None) for key in _CUTS]
    try:
        yield
        if held != [spark.conf.get(key, None) for key in _CUTS]:
            raise RuntimeError("the settings for splitting files changed between two passes over one table")
    finally:
        if before is None:
            spark.conf.unset(_CORES)


def deal_by_split(info: DataFrame, name: str) -> str:
    """Write ``info`` (with a column ``split``) so that each scan task finds its own rows in one folder.

    Lets a second pass over a stored table use facts about its rows without
    shuffling the table: ``split`` is the number of the scan task that read the
    row in the first pass, see ``own_split``. Both passes must run inside one
    ``same_splits`` and read the same columns of the same files, and the second
    must be stored before it is combined with other data.
    """
    path = scratch_path(info.sparkSession, name)
    info.repartition("split").write.partitionBy("split").parquet(path)
    return path


def own_split() -> int:
    """The number of the scan task that runs this Python worker."""
    return TaskContext.get().partitionId()


def split_rows(path: str) -> pa.Table | None:
    """What ``deal_by_split`` has put aside for this task, or None."""
    system, root = open_folder(f"{path}/split={own_split()}")
    if system.get_file_info(root).type == fs.FileType.NotFound:
        return None
    return ds.dataset(root, filesystem=system, format="parquet").to_table()


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder that tasks read or write without Spark."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
