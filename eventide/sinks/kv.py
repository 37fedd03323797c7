"""Key-value hash outputs: the latest record per field of a named hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_records(df: DataFrame, name: str, field: Column, value: Column) -> DataFrame:
    """Rows as ``(hash_name, field, value)`` entries of the hash ``name``."""
    return df.select(F.lit(name).alias("hash_name"), field.cast("string").alias("field"),
                     value.cast("string").alias("value"))


def write_hash(records: DataFrame, client_factory: Callable[[], object], batch: int = 500) -> None:
    """Send entries with ``HSET`` through a client made once per partition.

    ``client_factory`` returns an object with ``hset(name, mapping=...)``
    (for example a Redis client). Writes are idempotent, so a retried task
    simply writes the same fields again.
    """
    def send(rows):
        client = client_factory()
        pending: dict[str, dict[str, str]] = {}
        count = 0
        for r in rows:
            pending.setdefault(r["hash_name"], {})[r["field"]] = r["value"]
            count += 1
            if count >= batch:
                for name, mapping in pending.items():
                    client.hset(name, mapping=mapping)
                pending, count = {}, 0
        for name, mapping in pending.items():
            client.hset(name, mapping=mapping)

    records.foreachPartition(send)
