"""eventide: event analytics on Spark.

Windowed traffic metrics, leaderboards, fraud and timeout detection, payment
reconciliation, sensor alerts, log ingestion and wide-column maintenance,
written as DataFrame transformations that Catalyst plans and Spark runs.

Layout:
    sources    readers with declared schemas (tables, topics, files, JDBC, catalog)
    sinks      writers (topics, search index, key-value hash, JDBC upsert, catalog)
    functions  column-level helpers (strict parsing, JSON flattening, tokenizing)
    operators  DataFrame -> DataFrame building blocks (windows, ranking, ordered scans,
               detectors, joins, cells, user-supplied processing)
    plans      the named jobs: (spark, folder) -> DataFrame over the input tables
    streaming  the continuous forms of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
