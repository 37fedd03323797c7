"""File outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_split(df: DataFrame, column: str, path: str, mode: str = "error") -> str:
    """Write one output folder per value of ``column`` (``column=value/``) below ``path``."""
    df.write.mode(mode).partitionBy(column).parquet(path)
    return path
