"""Search-index output as bulk NDJSON: an index action line, then the document.

Ids are stable, so a replayed batch overwrites the same documents; delivery
itself is at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, index: str, id_col: str, json_col: str) -> DataFrame:
    """Two NDJSON lines per document in one text column ``value``."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    return docs.select(F.concat(action, F.lit("\n"), F.col(json_col)).alias("value"))


def write_bulk(docs: DataFrame, index: str, id_col: str, json_col: str, path: str) -> str:
    """Write bulk request bodies as text files ready to post to the index."""
    bulk_lines(docs, index, id_col, json_col).write.text(path)
    return path
