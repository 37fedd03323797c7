"""Ad-click jobs: province counts over sliding hours and the daily click cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import strip
from eventide.operators import detect as D
from eventide.operators.journeys import credit_purchases
from eventide.operators.periods import numbered_in_periods
from eventide.operators.windows import to_timestamp_s, window_counts
from eventide.session import scratch_path, use_utc, written
from eventide.sources.tables import read_table


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "ad_clicks")


def province_counts(clicks: DataFrame, size: int = 3600, slide: int = 5, weight: Column | None = None) -> DataFrame:
    """Clicks per trimmed province and sliding window; the end is written as UTC text.

    A row counts as ``weight`` clicks, by default one. While a stream still adds
    rows, windows that end after its newest row are incomplete.
    """
    rows = clicks.withColumn("province", strip("province"))
    counts = window_counts(rows, "epoch_s", size, slide, keys=["province"], count="click_count", weight=weight)
    return counts.select(F.date_format(to_timestamp_s("window_end"), "yyyy-MM-dd HH:mm:ss").alias("window_end"),
                         "province", "click_count")


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks per province in one-hour windows sliding every five seconds."""
    return province_counts(_clicks(spark, folder))


_PROVINCE = """
WITH b AS (SELECT trim(province) AS province, epoch_s - ((epoch_s % 5) + 5) % 5 AS hi FROM {src}),
w AS (SELECT province, hi - 5 * i AS ws FROM b CROSS JOIN range(0, 720) t(i))
SELECT strftime(make_timestamp((ws + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end, province,
       count(*) AS click_count
FROM w GROUP BY ws, province
"""

AD_CLICKS_BY_PROVINCE_SQL = _PROVINCE.format(src="ad_clicks")


def click_cap_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 clicks of each user on each ad per UTC day."""
    return D.click_cap_filter(_clicks(spark, folder))


_NUMBERED = """
WITH n AS (
  SELECT *, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY epoch_s, line_no) AS n
  FROM ad_clicks
)
"""

CLICK_CAP_FILTER_SQL = _NUMBERED + """
SELECT user_id, ad_id, province, city, epoch_s, line_no FROM n WHERE n <= 100
"""


def click_blacklist_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """One warning per user, ad and UTC day with more than 100 clicks."""
    return D.click_blacklist_warnings(_clicks(spark, folder))


CLICK_BLACKLIST_WARNINGS_SQL = _NUMBERED + """
SELECT user_id, ad_id, day, epoch_s AS warn_epoch_s, 'Click over 100 times today.' AS msg FROM n WHERE n = 101
"""


def ad_clicks_capped_by_province(spark: SparkSession, folder: str, warnings: str | None = None) -> DataFrame:
    """Province counts over clicks that pass the daily cap; warnings go to the folder ``warnings`` (a fresh one if not given)."""
    clicks = _clicks(spark, folder)
    numbered = D.click_numbers(clicks)
    D.click_blacklist_warnings(clicks).write.parquet(warnings or scratch_path(spark, "click_blacklist_warnings"))
    return province_counts(numbered.where(F.col("n") <= 100).select(*clicks.columns))


AD_CLICKS_CAPPED_BY_PROVINCE_SQL = _NUMBERED.replace("FROM ad_clicks", "FROM ad_clicks") + \
    ", passed AS (SELECT * FROM n WHERE n <= 100)" + _PROVINCE.format(src="passed").replace("WITH b AS", ", b AS")


def click_cap_periods(spark: SparkSession, folder: str, limit: int = 100, passed: str | None = None,
                      warnings: str | None = None) -> DataFrame:
    """Billable clicks: at most ``limit`` per user and ad in each 24 hours that a click opens.

    Returns one row per period. The passing clicks go to the folder ``passed``
    and one warning per period with blocked ones to ``warnings`` (fresh folders if not given).
    """
    clicks = _clicks(spark, folder)
    numbered = written(numbered_in_periods(clicks, ["user_id", "ad_id"], "epoch_s", ["epoch_s", "line_no"]), "numbered_clicks")
    numbered.where(F.col("n") <= limit).select(*clicks.columns).write.parquet(passed or scratch_path(spark, "passed_clicks"))
    periods = numbered.groupBy("user_id", "ad_id", "period_start_s").agg(
        F.count("*").alias("clicks"), F.count_if(F.col("n") <= limit).alias("passed"), F.count_if(F.col("n") > limit).alias("blocked"),
        F.min(F.when(F.col("n") == limit + 1, F.col("epoch_s"))).alias("warn_epoch_s"))
    periods.where("blocked > 0").select("user_id", "ad_id", "period_start_s", "warn_epoch_s", F.lit(
        f"Click over {limit} times in 24 hours.").alias("msg")).write.parquet(warnings or scratch_path(spark, "period_warnings"))
    return periods


def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: its clicks, the purchases credited to them and their buyers."""
    clicks = _clicks(spark, folder)
    log = read_table(spark, folder, "behavior_log")
    bought = log.where(F.col("epoch_s").isNotNull() & (strip("behavior") == "buy")).select("user_id", "item_id", "epoch_s").distinct()
    credited = credit_purchases(clicks, bought).where("click is not null").groupBy(F.col("click.ad_id").alias("ad_id")).agg(
        F.count("*").alias("purchases"), F.countDistinct("user_id").alias("buyers"))
    return (clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(credited, "ad_id", "left")
            .na.fill(0, ["purchases", "buyers"]).select("ad_id", "clicks", "purchases", "buyers"))


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id, epoch_s FROM behavior_log WHERE epoch_s IS NOT NULL AND trim(behavior) = 'buy'),
c AS (
  SELECT p.user_id, p.item_id, p.epoch_s, arg_max(a.ad_id, (a.epoch_s, a.line_no)) AS ad_id
  FROM p JOIN ad_clicks a ON a.user_id = p.user_id AND a.epoch_s BETWEEN p.epoch_s - 86400 AND p.epoch_s GROUP BY ALL
), n AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM c GROUP BY ad_id)
SELECT a.ad_id, a.clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ad_id) a LEFT JOIN n USING (ad_id)
"""
