"""Periods that open with an event: the first event after one has ended opens the next.

Where a period begins depends on where the one before it ended, so a plain scan
would take a key's events one by one. Instead every event is linked to the one
that would open the next period if it opened one itself, and the links are
followed in doubling steps from each key's first event: ten rounds of joins
cover a thousand periods, for all keys at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import sequence
from eventide.session import written

DAY = 86_400


def _next_openers(seconds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, t and next: the key's first event more than a day after t, if there is one.

    It lies in the next calendar day or begins a later one. Each window holds one key's distinct
    seconds of two days, so a busy key spreads over as many tasks as it has days.
    """
    asks = seconds.select(*keys, (F.col("day") + 1).alias("day"), (F.col("t") + DAY).alias("at"), F.lit(0).alias("kind"), "t")
    events = seconds.select(*keys, "day", F.col("t").alias("at"), F.lit(1).alias("kind"), "t")
    # From late to early, so that the running minimum is the nearest event after the row.
    later = Window.partitionBy(*keys, "day").orderBy(F.col("at").desc(), "kind").rowsBetween(Window.unboundedPreceding, 0)
    near = asks.union(events).withColumn("near", F.min(F.when(F.col("kind") == 1, F.col("at"))).over(later)).where("kind = 0")
    days = Window.partitionBy(*keys).orderBy("day")
    firsts = seconds.groupBy(*keys, "day").agg(F.min("t").alias("first")).select(
        *keys, (F.col("day") + 1).alias("day"), F.when(F.lead("day").over(days) == F.col("day") + 1, F.lead("first", 2).over(days))
        .otherwise(F.lead("first").over(days)).alias("far"))
    return near.join(firsts, [*keys, "day"]).select(*keys, "t", F.coalesce("near", "far").alias("next")).where("next is not null")


def period_starts(events: DataFrame, keys: Sequence[str], time_s: str, max_rounds: int = 40) -> DataFrame:
    """keys and period_start_s of every 24-hour period; both its first and its last second belong to it."""
    keys = list(keys)
    seconds = written(events.select(*keys, F.col(time_s).alias("t"), F.floor(F.col(time_s) / DAY).alias("day")).distinct(), "seconds")
    jumps = written(_next_openers(seconds, keys), "jumps")
    starts = written(seconds.groupBy(*keys).agg(F.min("t").alias("t")), "starts")
    for _ in range(max_rounds):
        found = written(starts.join(jumps, [*keys, "t"]).select(*keys, F.col("next").alias("t")), "starts")
        if found.isEmpty():
            return starts.withColumnRenamed("t", "period_start_s")
        starts = starts.union(found)
        onward = jumps.select(*keys, F.col("t").alias("next"), F.col("next").alias("then"))
        jumps = written(jumps.join(onward, [*keys, "next"]).select(*keys, "t", F.col("then").alias("next")), "jumps")
    raise RuntimeError(f"a key has more than {2 ** max_rounds} periods")


def numbered_in_periods(events: DataFrame, keys: Sequence[str], time_s: str, order: Sequence[str]) -> DataFrame:
    """Adds period_start_s and n, the event's number within its period by ``order``, to every event."""
    starts = period_starts(events, keys, time_s)
    both = starts.withColumn("_day", F.explode(F.array(*[F.floor(F.col("period_start_s") / DAY) + i for i in (0, 1)])))
    placed = events.withColumn("_day", F.floor(F.col(time_s) / DAY)).join(both, [*keys, "_day"]).where(
        F.col(time_s).between(F.col("period_start_s"), F.col("period_start_s") + DAY))
    hourly = placed.withColumn("_hour", F.floor(F.col(time_s) / 3600))
    return sequence.row_numbers(hourly, [*keys, "period_start_s"], [F.col(c) for c in order], ["_hour"], "n").select(
        *events.columns, "period_start_s", "n")
