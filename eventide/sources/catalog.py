"""Catalog tables: load with create/replace/append semantics, and read by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from eventide.session import scratch_path


def catalog_write(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Load ``df`` into catalog table ``name``.

    ``overwrite`` creates or replaces it, ``append`` adds rows, ``ignore``
    leaves an existing table unchanged and ``error`` refuses one. Column
    names and types are kept as declared. The files of a replaced table stay in
    the warehouse until its owner removes them.
    """
    if mode not in ("overwrite", "append", "ignore", "error"):
        raise ValueError(f"unknown mode {mode!r}")
    writer = df.write.mode(mode).format("parquet")
    exists = df.sparkSession.catalog.tableExists(name)
    if mode == "overwrite" or not exists:
        # Each new or replaced table gets a fresh folder in the warehouse, so that
        # neither files left by another session nor readers of the old rows are in the way.
        warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
        writer = writer.option("path", f"{warehouse}/{name}-{uuid.uuid4().hex[:12]}")
    writer.saveAsTable(name)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row of catalog table ``name``."""
    return spark.table(name)


def merge_days(rows: DataFrame, name: str, keys: Sequence[str], newest: Column, day: str = "day") -> None:
    """Merge ``rows`` into table ``name``, partitioned by ``day``: one row per ``keys``, the rest by the aggregate ``newest``.

    Only the days that ``rows`` touch are rewritten. Loading rows again changes
    nothing, provided that ``newest`` is a minimum, a maximum or the like.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c != day] + [day]
    if not spark.catalog.tableExists(name):
        rows.select(*columns).limit(0).write.partitionBy(day).format("parquet").saveAsTable(name)
    touched = spark.table(name).join(rows.select(day).distinct(), day, "left_semi")
    merged = rows.select(*columns).union(touched.select(*columns)).groupBy(*keys).agg(newest).select(*columns)
    # A table can't be read and replaced in one go, so the merged days are written aside first.
    aside = scratch_path(spark, "merged-days")
    merged.write.parquet(aside)
    (spark.read.schema(merged.schema).parquet(aside).repartition(day, keys[0]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(name))
