"""Top-n per group and printable leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``, numbered from 1.

    ``order`` must break every tie so the result is deterministic. Spark plans
    a partial group limit before the shuffle, so at most ``n`` rows per group
    and map partition cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= n))


def leaderboard_report(ranked: DataFrame, window_end: str, rank: str, key: str, count: str,
                       key_label: str = "ItemId", stars: int = 50) -> DataFrame:
    """One text block per window listing ``rank``, ``key`` and ``count``.

    The block is a line of stars, ``Time:`` and the window end minus one
    millisecond, one ``No:r-->Label:k-->Count:n`` line per rank, and a closing
    line of stars; every line ends with a newline.
    """
    line = F.format_string(f"No:%d-->{key_label}:%s-->Count:%d", F.col(rank),
                           F.col(key).cast("string"), F.col(count))
    bar = F.repeat(F.lit("*"), stars)
    per_window = (ranked.groupBy(window_end)
                        .agg(F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"),
                                                                  line.alias("l")))).alias("_lines")))
    stamp = F.date_format(F.col(window_end) - F.expr("INTERVAL 1 MILLISECOND"),
                          "yyyy-MM-dd HH:mm:ss.SSS")
    body = F.array_join(F.transform(F.col("_lines"), lambda x: x["l"]), "\n")
    report = F.concat(bar, F.lit("\n"), F.lit("Time:"), stamp, F.lit("\n"),
                      body, F.lit("\n"), bar, F.lit("\n"))
    return per_window.select(window_end, report.alias("report"))
