"""Jobs over the user-behaviour log: hot items, page views, visitors, warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import behavior as B
from eventide.operators import journeys as J
from eventide.operators.ranking import leaderboard_report as _report
from eventide.operators.windows import to_timestamp_s
from eventide.session import use_utc
from eventide.sinks.topics import to_messages
from eventide.sources.catalog import catalog_scan, catalog_write
from eventide.sources.tables import read_table

# One day of the log: 2024-03-05 00:00:00 to 23:59:59 UTC, both ends included.
RANGE_LO = 1709596800
RANGE_HI = 1709683199


def _log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "behavior_log")


def hot_items(spark: SparkSession, folder: str, table: str = "hot_items") -> DataFrame:
    """Top three viewed items per one-hour window sliding by five minutes, written to the catalog table ``table``."""
    top = B.hot_items(B.views(_log(spark, folder)))
    catalog_write(top.select(to_timestamp_s("window_end").alias("window_end"),
                             F.col("rank").cast("int").alias("rank"), "item_id", "view_count"), table)
    return catalog_scan(spark, table)


HOT_ITEMS_SQL = """
WITH v AS (
  SELECT item_id, epoch_s - ((epoch_s % 300) + 300) % 300 AS s0
  FROM behavior_log WHERE trim(behavior) = 'pv' AND epoch_s IS NOT NULL
), w AS (
  SELECT item_id, s0 - 300 * i AS ws FROM v CROSS JOIN range(0, 12) t(i)
), c AS (
  SELECT ws, item_id, count(*) AS view_count FROM w GROUP BY ws, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS rank FROM c
)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       item_id, view_count
FROM r WHERE rank <= 3
"""


def item_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """View count of every item in every one-hour window sliding by five minutes."""
    counts = B.item_window_counts(B.views(_log(spark, folder)))
    return counts.select(to_timestamp_s("window_start").alias("window_start"),
                         to_timestamp_s("window_end").alias("window_end"), "item_id", "view_count")


ITEM_WINDOW_COUNTS_SQL = """
WITH v AS (
  SELECT item_id, epoch_s - ((epoch_s % 300) + 300) % 300 AS s0
  FROM behavior_log WHERE trim(behavior) = 'pv' AND epoch_s IS NOT NULL
), w AS (SELECT item_id, s0 - 300 * i AS ws FROM v CROSS JOIN range(0, 12) t(i))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, count(*) AS view_count
FROM w GROUP BY ws, item_id
"""


def leaderboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """One printable block per window with the hot-items ranking."""
    return _report(hot_items(spark, folder), "window_end", "rank", "item_id", "view_count")


def range_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top three items by views over one whole UTC day, warehouse style."""
    top = B.range_top_items(_log(spark, folder), RANGE_LO, RANGE_HI, 3)
    return top.select(F.col("rank").cast("int"), "item_id", "pv_count")


RANGE_TOP_ITEMS_SQL = f"""
WITH s AS (
  SELECT item_id, sum(CASE WHEN trim(behavior) = 'pv' THEN 1 ELSE 0 END) AS pv_count
  FROM behavior_log WHERE epoch_s BETWEEN {RANGE_LO} AND {RANGE_HI} GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY pv_count DESC, item_id) AS INTEGER) AS rank,
       item_id, CAST(pv_count AS BIGINT) AS pv_count
FROM s ORDER BY pv_count DESC, item_id LIMIT 3
"""


def hot_items_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Top three items for hour windows anchored at the first event, stepped by 300 s."""
    top = B.anchored_hot_items(_log(spark, folder))
    return top.select("window_end", F.col("rank").cast("int"), "item_id", "pv_count")


HOT_ITEMS_ANCHORED_SQL = """
WITH rows AS (
  SELECT item_id, epoch_s, CASE WHEN trim(behavior) = 'pv' THEN 1 ELSE 0 END AS pv
  FROM behavior_log WHERE epoch_s IS NOT NULL
), b AS (SELECT min(epoch_s) AS first, max(epoch_s) AS last FROM rows),
w AS (
  SELECT item_id, pv, first + 300 * k AS e, last
  FROM rows CROSS JOIN b,
       range(greatest(1, CAST(ceil((epoch_s - first) / 300.0) AS BIGINT)),
             CAST(floor((epoch_s - first + 3600) / 300.0) AS BIGINT) + 1) t(k)
), s AS (
  SELECT e AS window_end, item_id, sum(pv) AS pv_count FROM w WHERE e <= last GROUP BY e, item_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pv_count DESC, item_id) AS rank,
         count(*) OVER (PARTITION BY window_end) AS items
  FROM s
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, CAST(pv_count AS BIGINT) AS pv_count
FROM r WHERE rank <= 3 AND items >= 3
"""


def behavior_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest event time of the behaviour log."""
    return B.time_bounds(_log(spark, folder))


BEHAVIOR_TIME_BOUNDS_SQL = """
SELECT min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
FROM behavior_log WHERE epoch_s IS NOT NULL
"""


def behavior_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Ten rows of the log, unordered (a quick look, not a sample)."""
    return _log(spark, folder).limit(n)


def item_behavior_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases and all events."""
    return B.item_day_totals(_log(spark, folder)).select(
        "day", "item_id", "pv", "buy", "cart", "fav", "events")


ITEM_BEHAVIOR_TOTALS_SQL = """
SELECT CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day, item_id,
       CAST(sum(CASE WHEN trim(behavior) = 'pv' THEN 1 ELSE 0 END) AS BIGINT) AS pv,
       CAST(sum(CASE WHEN trim(behavior) = 'buy' THEN 1 ELSE 0 END) AS BIGINT) AS buy,
       CAST(sum(CASE WHEN trim(behavior) = 'cart' THEN 1 ELSE 0 END) AS BIGINT) AS cart,
       CAST(sum(CASE WHEN trim(behavior) = 'fav' THEN 1 ELSE 0 END) AS BIGINT) AS fav,
       count(*) AS events
FROM behavior_log WHERE epoch_s IS NOT NULL GROUP BY 1, 2
"""


def _hour_bounds(df: DataFrame) -> list:
    return [to_timestamp_s("window_start").alias("window_start"),
            to_timestamp_s("window_end").alias("window_end")]


def page_views_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per tumbling UTC hour."""
    pv = B.hourly_page_views(B.views(_log(spark, folder)))
    return pv.select(*_hour_bounds(pv), "pv_count")


_VIEW_HOURS = """
WITH v AS (
  SELECT user_id, epoch_s, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS hs
  FROM behavior_log WHERE trim(behavior) = 'pv' AND epoch_s IS NOT NULL
)
"""

PAGE_VIEWS_HOURLY_SQL = _VIEW_HOURS + """
SELECT make_timestamp(hs * 1000000) AS window_start, make_timestamp((hs + 3600) * 1000000) AS window_end,
       count(*) AS pv_count FROM v GROUP BY hs
"""


def unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct viewers per tumbling UTC hour."""
    uv = B.hourly_visitors(B.views(_log(spark, folder)))
    return uv.select(*_hour_bounds(uv), "uv_count")


UNIQUE_VISITORS_HOURLY_SQL = _VIEW_HOURS + """
SELECT make_timestamp(hs * 1000000) AS window_start, make_timestamp((hs + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv_count FROM v GROUP BY hs
"""


def unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers per hour as set bits of a 2^29-bit one-hash bitmap (never above exact)."""
    uv = B.hourly_visitor_bitmap(B.views(_log(spark, folder)))
    return uv.select(*_hour_bounds(uv), "uv_count")


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers per hour, exact up to 16,384 and estimated with 0.8 % standard error above."""
    uv = B.hourly_visitors_approx(B.views(_log(spark, folder)))
    return uv.select(*_hour_bounds(uv), "visitors_estimate")


def running_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, one update per new visitor with the count so far."""
    r = B.running_visitors(B.views(_log(spark, folder)))
    return r.select(to_timestamp_s("window_end").alias("window_end"), "user_id",
                    to_timestamp_s("first_s").alias("first_ts"), "visitors_so_far")


RUNNING_UNIQUE_VISITORS_SQL = _VIEW_HOURS + """
, f AS (SELECT hs, user_id, min(epoch_s) AS first_s FROM v GROUP BY hs, user_id)
SELECT make_timestamp((hs + 3600) * 1000000) AS window_end, user_id,
       make_timestamp(first_s * 1000000) AS first_ts,
       row_number() OVER (PARTITION BY hs ORDER BY first_s, user_id) AS visitors_so_far
FROM f
"""


def bucket_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour rows placed in six partitions by a sixteen-bucket hash of the user."""
    return B.bucket_partition(_log(spark, folder))


BUCKET_PARTITION_SQL = """
SELECT user_id, item_id, category_id, behavior, epoch_s,
       CAST(floor((((user_id % 16) + 16) % 16) * 6 / 16) AS INTEGER) AS bucket
FROM behavior_log
"""


def behavior_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Messages for the user_behavior topic, one comma-separated value per row."""
    log = _log(spark, folder)
    return to_messages(log, "user_behavior",
                       ["user_id", "item_id", "category_id", "behavior", "epoch_s"]).select("topic", "value")


BEHAVIOR_TOPIC_PUBLISH_SQL = """
SELECT 'user_behavior' AS topic,
       concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 coalesce(CAST(epoch_s AS VARCHAR), '')) AS value
FROM behavior_log
"""


def item_hourly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and hour, the share of its viewers who buy it later within the hour."""
    c = B.hourly_conversion(_log(spark, folder))
    return c.select(to_timestamp_s("hour").alias("window_start"), to_timestamp_s(F.col("hour") + 3600).alias("window_end"),
                    "item_id", "viewers", "buyers", (F.col("buyers") / F.col("viewers")).alias("conversion"))


ITEM_HOURLY_CONVERSION_SQL = """
WITH e AS (
  SELECT item_id, user_id, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS hs, epoch_s, trim(behavior) AS b
  FROM behavior_log WHERE epoch_s IS NOT NULL AND trim(behavior) IN ('pv', 'buy')
), u AS (
  SELECT hs, item_id, user_id, min(epoch_s) FILTER (b = 'pv') AS seen, max(epoch_s) FILTER (b = 'buy') AS bought
  FROM e GROUP BY hs, item_id, user_id
)
SELECT make_timestamp(hs * 1000000) AS window_start, make_timestamp((hs + 3600) * 1000000) AS window_end, item_id,
       count(*) AS viewers, count(*) FILTER (bought > seen) AS buyers,
       count(*) FILTER (bought > seen) / count(*) AS conversion
FROM u WHERE seen IS NOT NULL GROUP BY hs, item_id
"""


def visitor_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, how many are active each number of days later."""
    r = J.daily_retention(_log(spark, folder))
    return r.select(F.to_date(to_timestamp_s(F.col("cohort") * J.DAY_S)).alias("cohort_day"), "days_later", "cohort_users",
                    "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


VISITOR_RETENTION_DAILY_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, (epoch_s - ((epoch_s % 86400) + 86400) % 86400) // 86400 AS d
  FROM behavior_log WHERE epoch_s IS NOT NULL
), f AS (SELECT user_id, min(d) AS c FROM a GROUP BY user_id),
n AS (SELECT c, count(*) AS cohort_users FROM f GROUP BY c),
x AS (SELECT c, CAST(d - c AS INTEGER) AS days_later, count(*) AS active_users FROM a JOIN f USING (user_id) GROUP BY ALL)
SELECT CAST(make_timestamp(c * 86400000000) AS DATE) AS cohort_day, days_later, cohort_users, active_users,
       active_users / cohort_users AS retention
FROM x JOIN n USING (c)
"""
