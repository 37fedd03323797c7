"""Event-time windows over integer epoch columns.

Times are integer epochs in any unit (seconds or milliseconds); sizes and
slides are given in the same unit. Windows are aligned to the epoch: a window
starts at every multiple of ``slide`` and holds ``start <= t < start + size``.

Counting over heavily overlapping windows (an hour sliding by five seconds puts
each row in 720 windows) is done with panes: rows are first counted per pane of
``gcd(size, slide)``, which Spark combines map-side, and only the pane counts
are spread over the windows that contain them. Before spreading, pane counts
are clustered by key and a block of time, so the map-side combine of the
window counts sees neighbouring panes together and the final shuffle carries
about one partial count per output row instead of one per pane and window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(t: Column, step: int) -> Column:
    """Largest multiple of ``step`` that is <= t (correct for negative t)."""
    return t - F.pmod(t, F.lit(step))


def ceil_to(t: Column, step: int) -> Column:
    """Smallest multiple of ``step`` that is >= t."""
    return t + F.pmod(-t, F.lit(step))


def window_starts(t: Column, size: int, slide: int, width: int = 1) -> Column:
    """Array of the starts of every window that wholly contains ``[t, t + width)``."""
    hi = floor_to(t, slide)
    lo = ceil_to(t + F.lit(width - size), slide)
    return F.sequence(lo, hi, F.lit(slide))


#: Rows that one task of a large aggregation gets; their groups take some hundred MB at most.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int | None:
    """Tasks that the rows of ``df`` need, or None if the session's shuffle partitions suffice."""
    tasks = math.ceil(df.count() / ROWS_PER_TASK)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, tasks: int | None, *by: str) -> DataFrame:
    """Rows dealt by the columns ``by`` to ``tasks``, where an aggregation over them then runs; without a number, as they are."""
    return df.repartition(tasks, *by) if tasks else df


def with_windows(df: DataFrame, time_col: Column | str, size: int, slide: int | None = None,
                 start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window containing it), with integer bounds.

    Meant for few windows per row; use :func:`window_counts` for counts over
    heavily overlapping windows.
    """
    slide = slide or size
    t = _c(time_col)
    if slide == size:
        out = df.withColumn(start, floor_to(t, size))
    else:
        out = df.withColumn(start, F.explode(window_starts(t, size, slide)))
    return out.withColumn(end, F.col(start) + F.lit(size))


def window_counts(df: DataFrame, time_col: Column | str, size: int, slide: int,
                  keys: Sequence[str] = (), count: str = "count",
                  start: str = "window_start", end: str = "window_end",
                  weight: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Rows (or ``weight``) summed per key and sliding window, via panes.

    Returns ``keys..., start, end, count`` for every non-empty window; rows
    with a null time are ignored. Many keys in a large table need more ``tasks``
    than the session's shuffle partitions, see :func:`tasks_for`.
    """
    t = _c(time_col)
    pane = math.gcd(size, slide)
    per_window = size // slide
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    timed = df.where(t.isNotNull()).select(*keys, floor_to(t, pane).alias("_pane"), w.alias("_n"))
    panes = dealt(timed, tasks, *keys, "_pane").groupBy(*keys, "_pane").agg(F.sum("_n").alias("_n"))
    if per_window > 2 and pane == slide:
        return (_between_changes(panes, keys, size, slide, start, count, tasks)
                .withColumn(end, F.col(start) + F.lit(size)).select(*keys, start, end, count))
    if per_window > 2:
        # Cluster pane counts by key and a block of time before spreading them,
        # so that the partial aggregation below combines overlapping windows.
        block = max(size, pane) * 4
        panes = panes.repartition(*[F.col(k) for k in keys], floor_to(F.col("_pane"), block))
    if per_window == 1 and pane == size:
        spread = panes.withColumnRenamed("_pane", start)
    else:
        spread = panes.withColumn(start, F.explode(window_starts(F.col("_pane"), size, slide, pane)))
    return (spread.groupBy(*keys, start)
                  .agg(F.sum("_n").alias(count))
                  .withColumn(end, F.col(start) + F.lit(size))
                  .select(*keys, start, end, count))


def _between_changes(panes: DataFrame, keys: Sequence[str], size: int, slide: int, start: str, count: str,
                     tasks: int | None) -> DataFrame:
    """Count per key and window, from where counts change instead of a copy of each pane per window.

    A pane adds to the first window that holds it and is taken off after the
    last one. Running sums over these changes give the counts, and windows
    between two changes repeat the earlier one. Each block of time starts anew,
    so no key's history meets in one task.
    """
    block, pane = 4 * size, F.col("_pane")
    first, after = pane - F.lit(size - slide), pane + F.lit(slide)
    here = floor_to(pane, block)

    def change(at: Column, n: Column) -> Column:
        return F.struct(at.alias("at"), floor_to(at, block).alias("block"), n.alias("n"))

    changes = F.array(
        change(first, F.col("_n")),
        F.when(floor_to(first, block) < here, change(here, F.col("_n"))),
        F.when(floor_to(after, block) == here, change(after, -F.col("_n"))))
    moved = (panes.select(*keys, F.explode(changes).alias("_c")).where("_c is not null")
             .select(*keys, F.col("_c.block").alias("_block"), F.col("_c.at").alias("_at"), F.col("_c.n").alias("_n")))
    steps = dealt(moved, tasks, *keys, "_block").groupBy(*keys, "_block", "_at").agg(F.sum("_n").alias("_n"))
    ordered = Window.partitionBy(*keys, "_block").orderBy("_at")
    return (steps.select(*keys, F.sum("_n").over(ordered).alias(count), "_at",
                         F.coalesce(F.lead("_at").over(ordered), F.col("_block") + F.lit(block)).alias("_next"))
            .where(F.col(count) > 0)
            .select(*keys, count, F.explode(F.sequence(F.col("_at"), F.col("_next") - F.lit(slide), F.lit(slide).cast("bigint"))).alias(start)))


def to_timestamp_s(c: Column | str) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_c(c))


def to_timestamp_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_c(c))
