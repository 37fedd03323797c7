"""App marketing jobs: counts per channel and behaviour over sliding windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.journeys import funnel
from eventide.operators.process import WindowFunction, window_apply
from eventide.operators.windows import to_timestamp_ms, window_counts
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "marketing_events")


def without_uninstalls(df: DataFrame) -> DataFrame:
    """Drop rows whose behaviour is exactly 'UNINSTALL' (other spellings stay)."""
    return df.where(~F.col("behavior").eqNullSafe("UNINSTALL"))


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per channel and behaviour in 30-minute windows sliding every 10 seconds."""
    rows = without_uninstalls(_events(spark, folder))
    c = window_counts(rows, "epoch_ms", 1_800_000, 10_000, keys=["channel", "behavior"], count="event_count")
    return c.select("channel", "behavior", to_timestamp_ms("window_start").alias("window_start"),
                    to_timestamp_ms("window_end").alias("window_end"), "event_count")


MARKETING_BY_CHANNEL_SQL = """
WITH b AS (SELECT channel, behavior, epoch_ms - ((epoch_ms % 10000) + 10000) % 10000 AS hi
           FROM marketing_events WHERE behavior <> 'UNINSTALL'),
w AS (SELECT channel, behavior, hi - 10000 * i AS ws FROM b CROSS JOIN range(0, 180) t(i))
SELECT channel, behavior, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 1800000) * 1000) AS window_end, count(*) AS event_count
FROM w GROUP BY channel, behavior, ws
"""


def marketing_total(spark: SparkSession, folder: str) -> DataFrame:
    """All non-uninstall events in one-hour windows sliding every 10 seconds, labelled 'total'."""
    rows = without_uninstalls(_events(spark, folder))
    c = window_counts(rows, "epoch_ms", 3_600_000, 10_000, count="event_count")
    return c.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"),
                    to_timestamp_ms("window_start").alias("window_start"),
                    to_timestamp_ms("window_end").alias("window_end"), "event_count")


MARKETING_TOTAL_SQL = """
WITH b AS (SELECT epoch_ms - ((epoch_ms % 10000) + 10000) % 10000 AS hi
           FROM marketing_events WHERE behavior <> 'UNINSTALL'),
w AS (SELECT hi - 10000 * i AS ws FROM b CROSS JOIN range(0, 360) t(i))
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 3600000) * 1000) AS window_end, count(*) AS event_count
FROM w GROUP BY ws
"""

CHANNEL_HOUR_SCHEMA = ("channel string, window_start timestamp, events bigint, users bigint, "
                       "top_behavior string")


class ChannelHour(WindowFunction):
    """Events, distinct users and the commonest behaviour of one channel and hour.

    Users are counted exactly up to ``keep``; above, they are estimated from the ``keep`` smallest
    hashes of their ids, with a standard error of 1 / sqrt(keep).
    """

    fields = "behaviors array<string>, counts array<bigint>, events bigint, users array<bigint>"

    def __init__(self, keep: int = 4096):
        self.keep = keep

    def part(self, rows):
        counts = rows["behavior"].value_counts()
        users = np.unique(pd.util.hash_array(rows["user_id"].dropna().unique().astype(object)) >> np.uint64(1))
        return {"behaviors": list(counts.index), "counts": counts.tolist(), "events": len(rows),
                "users": users[:self.keep].astype(np.int64)}

    def join(self, a, b):
        counts = Counter(dict(zip(a["behaviors"], a["counts"]))) + Counter(dict(zip(b["behaviors"], b["counts"])))
        return {"behaviors": list(counts), "counts": list(counts.values()), "events": a["events"] + b["events"],
                "users": np.union1d(a["users"], b["users"])[:self.keep]}

    def result(self, key, part):
        n = len(part["users"])
        top = min(zip(part["behaviors"], part["counts"]), key=lambda c: (-c[1], c[0]), default=(None, 0))[0]
        return {"channel": key[0], "window_start": pd.Timestamp(int(key[1]), unit="ms"), "events": part["events"],
                "users": n if n < self.keep else round((n - 1) / (float(part["users"][-1]) / 2**63)), "top_behavior": top}


def window_apply_demo(spark: SparkSession, folder: str) -> DataFrame:
    """A user-supplied function run over every channel and hour of marketing events."""
    rows = _events(spark, folder).select("channel", "behavior", "user_id", "epoch_ms")
    return window_apply(rows, "epoch_ms", 3_600_000, ChannelHour(), CHANNEL_HOUR_SCHEMA, keys=["channel"])


FUNNEL = ("BROWSE", "CLICK", "INSTALL", "PURCHASE")


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, how many users browse, then click, then install, then purchase."""
    counts = funnel(read_table(spark, folder, "marketing_events"), FUNNEL)
    start = F.max("users").over(Window.partitionBy("channel"))
    return counts.select("channel", "step", "behavior", "users", (F.col("users") / start).alias("share"))


CHANNEL_FUNNEL_SQL = """
WITH m AS (SELECT DISTINCT user_id, channel, trim(behavior) AS b, epoch_ms AS t FROM marketing_events),
s1 AS (SELECT user_id, channel, min(t) AS t FROM m WHERE b = 'BROWSE' GROUP BY ALL),
s2 AS (SELECT m.user_id, m.channel, min(m.t) AS t FROM m JOIN s1 s ON m.user_id = s.user_id
       AND m.channel IS NOT DISTINCT FROM s.channel AND m.t >= s.t WHERE b = 'CLICK' GROUP BY ALL),
s3 AS (SELECT m.user_id, m.channel, min(m.t) AS t FROM m JOIN s2 s ON m.user_id = s.user_id
       AND m.channel IS NOT DISTINCT FROM s.channel AND m.t >= s.t WHERE b = 'INSTALL' GROUP BY ALL),
s4 AS (SELECT m.user_id, m.channel, min(m.t) AS t FROM m JOIN s3 s ON m.user_id = s.user_id
       AND m.channel IS NOT DISTINCT FROM s.channel AND m.t >= s.t WHERE b = 'PURCHASE' GROUP BY ALL),
u AS (SELECT channel, 1 AS step FROM s1 UNION ALL SELECT channel, 2 FROM s2
      UNION ALL SELECT channel, 3 FROM s3 UNION ALL SELECT channel, 4 FROM s4),
c AS (SELECT DISTINCT channel FROM s1),
k AS (SELECT * FROM (VALUES (1, 'BROWSE'), (2, 'CLICK'), (3, 'INSTALL'), (4, 'PURCHASE')) v(step, behavior)),
n AS (SELECT c.channel, k.step, k.behavior, count(u.step) AS users FROM c CROSS JOIN k
      LEFT JOIN u ON u.step = k.step AND u.channel IS NOT DISTINCT FROM c.channel GROUP BY ALL)
SELECT channel, step, behavior, users, users / max(users) OVER (PARTITION BY channel) AS share FROM n
"""
