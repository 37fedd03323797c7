"""Jobs over the profile cell table and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import cells as C
from eventide.session import scratch_path
from eventide.sources.tables import read_table

SCAN_START = "u000000010"
PROFILE_COLUMNS = {"name": ("personal", "name"), "city": ("personal", "city"),
                   "title": ("professional", "title")}


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "cells"), read_table(spark, folder, "cell_mutations")


def cells_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells overwritten by put mutations, newest version winning."""
    return C.upsert(*_tables(spark, folder))


_CUR = """
WITH cur AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM cells GROUP BY ALL)
"""

CELLS_UPSERT_SQL = """
WITH u AS (
  SELECT row_key, family, qualifier, version, value, 0 AS src, -1 AS seq FROM cells
  UNION ALL
  SELECT row_key, family, qualifier, write_ms, value, 1, seq FROM cell_mutations
  WHERE op = 'put' AND row_key IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                      ORDER BY version DESC, src DESC, seq DESC) AS k FROM u)
SELECT row_key, family, qualifier, version, value FROM r WHERE k = 1
"""


def cells_append(spark: SparkSession, folder: str) -> DataFrame:
    """Each appended cell's current value followed by its appended pieces."""
    return C.append(*_tables(spark, folder))


CELLS_APPEND_SQL = _CUR + """
, a AS (SELECT row_key, family, qualifier, string_agg(value, '' ORDER BY seq) AS tail FROM cell_mutations
        WHERE op = 'append' AND row_key IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT a.row_key, a.family, a.qualifier, coalesce(cur.value, '') || a.tail AS value
FROM a LEFT JOIN cur USING (row_key, family, qualifier)
"""


def cells_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Counter cells plus their deltas, a missing cell counting as zero."""
    return C.increment(*_tables(spark, folder))


CELLS_INCREMENT_SQL = _CUR + """
, i AS (SELECT row_key, family, qualifier, sum(CAST(trim(value) AS BIGINT)) AS s FROM cell_mutations
        WHERE op = 'increment' AND row_key IS NOT NULL AND qualifier IS NOT NULL
          AND regexp_matches(trim(value), '^[+-]?[0-9]+$') GROUP BY ALL)
SELECT i.row_key, i.family, i.qualifier,
       coalesce(CASE WHEN regexp_matches(trim(cur.value), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(cur.value) AS BIGINT) END, 0)
         + i.s AS total
FROM i LEFT JOIN cur USING (row_key, family, qualifier)
"""


def cells_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells left after row, row-family and whole-family deletes."""
    return C.delete(*_tables(spark, folder))


CELLS_DELETE_SQL = """
SELECT c.* FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_row' AND m.row_key = c.row_key)
  AND NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete_family' AND m.row_key = c.row_key
                  AND m.family = c.family)
  AND NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'drop_family' AND m.family = c.family)
"""


def cells_get(spark: SparkSession, folder: str) -> DataFrame:
    """Latest name, city and title for the row keys that received puts."""
    cells, muts = _tables(spark, folder)
    keys = muts.where((F.col("op") == "put") & F.col("row_key").isNotNull()).select("row_key").distinct()
    return C.get(cells, keys, PROFILE_COLUMNS)


CELLS_GET_SQL = _CUR + """
, k AS (SELECT DISTINCT row_key FROM cell_mutations WHERE op = 'put' AND row_key IS NOT NULL)
SELECT k.row_key,
       max(CASE WHEN family = 'personal' AND qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN family = 'personal' AND qualifier = 'city' THEN value END) AS city,
       max(CASE WHEN family = 'professional' AND qualifier = 'title' THEN value END) AS title
FROM k LEFT JOIN cur USING (row_key) GROUP BY k.row_key
"""


def cells_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All cells from row key u000000010 on, in byte order."""
    return C.scan(read_table(spark, folder, "cells"), SCAN_START)


CELLS_SCAN_SQL = f"""
SELECT * FROM cells WHERE row_key >= '{SCAN_START}' ORDER BY row_key, family, qualifier, version DESC
"""


def cells_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole change log replayed onto the profile table; written as its new version."""
    result = C.apply_changes(*_tables(spark, folder))
    path = scratch_path(spark, "cells_version")
    result.write.parquet(path)
    return spark.read.parquet(path)
