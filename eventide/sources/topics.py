"""Topic records: stored broker records, or a live Kafka subscription.

A subscription tracks its progress in the streaming checkpoint rather than
in consumer-group offsets, so a restart resumes exactly where the last
committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import TOPIC_RECORDS, read_table


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stored records of one topic (the filter reaches the Parquet scan)."""
    return read_table(spark, folder, "topic_records").where(F.col("topic") == name)


def subscribe(spark: SparkSession, bootstrap_servers: str, name: str,
              start: str = "earliest") -> DataFrame:
    """A Kafka subscription with the same columns as the stored records.

    Needs the spark-sql-kafka package on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", name)
           .option("startingOffsets", start)
           .option("failOnDataLoss", "true")
           .load())
    return raw.select(
        F.col("topic"), F.col("partition").cast("int"), F.col("offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"))


SCHEMA = TOPIC_RECORDS
