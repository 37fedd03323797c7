"""Rows as topic messages, and delivery to a message broker.

Spark's Kafka sink delivers at least once: a retried task can publish a
message twice. Messages therefore carry stable keys so consumers can drop
replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def csv_value(cols: Sequence[str | Column]) -> Column:
    """Fields joined by ',' in decimal; a null field becomes empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(",", *parts)


def to_messages(df: DataFrame, topic: str, value_cols: Sequence[str | Column],
                key: Column | None = None, partition: Column | None = None) -> DataFrame:
    """Project rows to ``topic, key, value[, partition]`` message columns."""
    cols = [F.lit(topic).alias("topic"),
            (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
            csv_value(value_cols).alias("value")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def publish(messages: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Write messages to Kafka as UTF-8, in batch or as a stream (at least once).

    Needs the spark-sql-kafka package on the classpath.
    """
    payload = messages.select(
        *[c for c in ("topic", "partition") if c in messages.columns],
        F.encode(F.col("key"), "UTF-8").alias("key") if "key" in messages.columns else F.lit(None).alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"))
    if messages.isStreaming:
        return (payload.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint)
                .start())
    payload.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    return None
