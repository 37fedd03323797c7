"""Word jobs over the note files: tokens, counts, running counts and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens, words
from eventide.operators import sequence
from eventide.session import use_utc
from eventide.sources.files import lines_under

NOTES = "/data/notes/"
# Lines are cut into ranges of this many per file for ordered scans.
LINE_BUCKET = 1 << 16
# Stand-in arrival for the windowed count: the k-th line arrives k ms after this.
ARRIVAL_BASE_MS = 1709510400000  # 2024-03-04 00:00:00 UTC


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return lines_under(spark, folder, NOTES)


def tokens(lines: DataFrame) -> DataFrame:
    """One row per lower-cased word: path, line_no, token_no (from 1), word."""
    return lines.select("path", "line_no", F.posexplode(words(F.col("line"))).alias("_pos", "word")).select(
        "path", "line_no", (F.col("_pos") + 1).cast("int").alias("token_no"), "word")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Note lines split into lower-cased word tokens."""
    return tokens(_notes(spark, folder))


_TOKENS = """
WITH t AS (
  SELECT path, line_no, unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'),
                                           lambda x: x <> '')) AS word
  FROM file_lines WHERE starts_with(path, '/data/notes/')
)
"""

TOKENIZE_LINES_SQL = """
WITH l AS (
  SELECT path, line_no, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w
  FROM file_lines WHERE starts_with(path, '/data/notes/')
)
SELECT path, line_no, CAST(i AS INTEGER) AS token_no, w[i] AS word
FROM l CROSS JOIN range(1, len(w) + 1) r(i)
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word over all note lines."""
    return tokens(_notes(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM t GROUP BY word"


def word_count_sql(spark: SparkSession, folder: str, view: str = "note_tokens") -> DataFrame:
    """The word count as SQL over a registered view of (word, frequency) tokens."""
    tokens(_notes(spark, folder)).select("word", F.lit(1).cast("bigint").alias("frequency")) \
        .createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM {view} GROUP BY word")


WORD_COUNT_SQL_SQL = _TOKENS + "SELECT word, count(*) AS frequency FROM t GROUP BY word"


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each case-kept token in reading order (path, line_no, token_no).

    Counts are numbered per word within ranges of lines and stitched across
    ranges, so a very common word is not one task.
    """
    lines = _notes(spark, folder)
    toks = lines.select("path", "line_no", F.posexplode(space_tokens(F.col("line"))).alias("_pos", "word"))
    toks = toks.withColumn("token_no", (F.col("_pos") + 1).cast("int")).withColumn(
        "_lb", F.floor(F.col("line_no") / LINE_BUCKET))
    counted = sequence.row_numbers(toks, ["word"], [F.col("path"), F.col("line_no"), F.col("token_no")],
                                   ["path", "_lb"], "count_so_far")
    return counted.select("path", "line_no", "token_no", "word", "count_so_far")


RUNNING_WORD_COUNT_SQL = """
WITH l AS (
  SELECT path, line_no, list_filter(regexp_split_to_array(line, '[ \t\n\r\f\x0b]+'), lambda x: x <> '') AS w
  FROM file_lines WHERE starts_with(path, '/data/notes/')
), t AS (SELECT path, line_no, CAST(i AS INTEGER) AS token_no, w[i] AS word FROM l CROSS JOIN range(1, len(w) + 1) r(i))
SELECT path, line_no, token_no, word,
       row_number() OVER (PARTITION BY word ORDER BY path, line_no, token_no) AS count_so_far
FROM t
"""


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per one-second window of stand-in arrival time.

    Lines are numbered in (path, line_no) order with a bucketed scan (no
    single-partition window), the k-th line arriving k ms after the base.
    """
    lines = _notes(spark, folder).withColumn("_lb", F.floor(F.col("line_no") / LINE_BUCKET))
    numbered = sequence.row_numbers(lines, [], [F.col("path"), F.col("line_no")], ["path", "_lb"], "_k")
    arrival = F.lit(ARRIVAL_BASE_MS) + F.col("_k") - 1
    timed = numbered.withColumn("_ws", arrival - F.pmod(arrival, F.lit(1000)))
    toks = timed.select("_ws", F.explode(words(F.col("line"))).alias("word"))
    counts = toks.groupBy("_ws", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.timestamp_millis("_ws").alias("window_start"),
                         F.timestamp_millis(F.col("_ws") + 1000).alias("window_end"), "word", "count")


WINDOWED_WORD_COUNT_SQL = f"""
WITH l AS (
  SELECT line, {ARRIVAL_BASE_MS} + row_number() OVER (ORDER BY path, line_no) - 1 AS t
  FROM file_lines WHERE starts_with(path, '/data/notes/')
), t AS (
  SELECT t - t % 1000 AS ws,
         unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
  FROM l
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 1000) * 1000) AS window_end, word,
       count(*) AS count
FROM t GROUP BY ws, word
"""
