"""User-behaviour metrics: views, hot items, page views and visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.parsing import strip
from eventide.operators import sequence
from eventide.operators.ranking import top_n
from eventide.operators.windows import dealt, floor_to, tasks_for, to_timestamp_s, window_counts

HOUR = 3600
BEHAVIORS = ("pv", "buy", "cart", "fav")


def views(behavior_log: DataFrame) -> DataFrame:
    """Page views: behaviour exactly 'pv' once trimmed, with a known time."""
    return behavior_log.where((strip("behavior") == "pv") & F.col("epoch_s").isNotNull())


def behavior_flags(df: DataFrame, behavior: str = "behavior") -> DataFrame:
    """Add 0/1 columns pv, buy, cart and fav for the trimmed behaviour."""
    b = strip(behavior)
    return df.withColumns({name: F.when(b == name, 1).otherwise(0) for name in BEHAVIORS})


def item_window_counts(view_rows: DataFrame, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Views per item and sliding window: window_start, window_end (epoch s), item_id, view_count."""
    return window_counts(view_rows, "epoch_s", size, slide, keys=["item_id"], count="view_count", tasks=tasks_for(view_rows))


def hot_items(view_rows: DataFrame, size: int = HOUR, slide: int = 300, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per sliding window.

    Ties on the count go to the smaller item id. Returns window_end (epoch s),
    rank, item_id, view_count.
    """
    counts = item_window_counts(view_rows, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hourly_page_views(view_rows: DataFrame) -> DataFrame:
    return window_counts(view_rows, "epoch_s", HOUR, HOUR, count="pv_count")


def _hour(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", floor_to(F.col("epoch_s"), HOUR))


def hourly_visitors(view_rows: DataFrame) -> DataFrame:
    """Exact distinct users per hour (planned as a two-level aggregation)."""
    return (_hour(view_rows).groupBy("window_start")
            .agg(F.count_distinct("user_id").alias("uv_count"))
            .withColumn("window_end", F.col("window_start") + HOUR))


def visitor_bit(user_id: Column, bits: int = 29, base: int = 61) -> Column:
    """One-hash bitmap position of a user id written in decimal.

    h starts at 0 and, for each character c, becomes (h * base + code(c))
    mod 2**bits. Taking the modulus at every step gives the same bits as the
    plain fold while never overflowing.
    """
    mod = 1 << bits
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(chars, F.lit(0).cast("bigint"),
                       lambda h, c: F.pmod(h * base + F.ascii(c), F.lit(mod)))


def hourly_visitor_bitmap(view_rows: DataFrame, bits: int = 29) -> DataFrame:
    """Set bits of a 2**bits one-hash bitmap per hour.

    Each hour's bitmap is built in fixed-size chunks with Spark's bitmap
    aggregates, so memory per group is bounded whatever the traffic, and the
    chunk counts are summed per hour.
    """
    bit = visitor_bit(F.col("user_id"), bits)
    chunks = (_hour(view_rows).withColumn("_bit", bit)
              .groupBy("window_start", F.bitmap_bucket_number("_bit").alias("_chunk"))
              .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_bit"))).alias("_set")))
    return (chunks.groupBy("window_start").agg(F.sum("_set").cast("bigint").alias("uv_count"))
                  .withColumn("window_end", F.col("window_start") + HOUR))


def hourly_visitors_approx(view_rows: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimate of distinct users per hour from a theta sketch of 2^log_size entries.

    The count is exact up to that many users; above, its standard error is
    2^(-log_size / 2), 0.8 % by default.
    """
    return (_hour(view_rows).groupBy("window_start")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_size)).cast("double").alias("visitors_estimate"))
            .withColumn("window_end", F.col("window_start") + HOUR))


def running_visitors(view_rows: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Per hour, the visitor count as it grows with each new visitor.

    Each (hour, user) gets its first view time; users are numbered within the
    hour by that time, then id. Numbering runs per minute bucket and is
    stitched across buckets, so a busy hour is not one task.
    """
    first = (_hour(view_rows).groupBy("window_start", "user_id")
             .agg(F.min("epoch_s").alias("first_s")))
    first = first.withColumn("_minute", floor_to(F.col("first_s"), bucket_s))
    numbered = sequence.row_numbers(first, ["window_start"], [F.col("first_s"), F.col("user_id")],
                                    ["_minute"], name="visitors_so_far")
    return numbered.withColumn("window_end", F.col("window_start") + HOUR).drop("_minute")


def time_bounds(behavior_log: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Earliest and latest epoch_s, overall or within an inclusive range."""
    df = behavior_log.where(F.col("epoch_s").isNotNull())
    if lo is not None:
        df = df.where(F.col("epoch_s") >= lo)
    if hi is not None:
        df = df.where(F.col("epoch_s") <= hi)
    return df.agg(F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"))


def range_top_items(behavior_log: DataFrame, lo: int, hi: int, n: int = 3) -> DataFrame:
    """Top ``n`` items by summed pv flag within ``lo <= epoch_s <= hi``."""
    flagged = behavior_flags(behavior_log.where(F.col("epoch_s").between(lo, hi)))
    sums = flagged.groupBy("item_id").agg(F.sum("pv").cast("bigint").alias("pv_count"))
    top = sums.orderBy(F.col("pv_count").desc(), F.col("item_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("pv_count").desc(), F.col("item_id")))
    return top.select(rank.alias("rank"), "item_id", "pv_count")


def anchored_hot_items(behavior_log: DataFrame, size: int = HOUR, slide: int = 300,
                       n: int = 3) -> DataFrame:
    """Top ``n`` items for windows anchored at the first event.

    Window ends are ``first + slide*k`` (k >= 1) up to the last event, and a
    window holds ``end - size <= epoch_s <= end``. Only windows holding at
    least ``n`` distinct items are reported. The bounds are scalar subqueries.
    """
    rows = behavior_flags(behavior_log.where(F.col("epoch_s").isNotNull()))
    bounds = behavior_log.where(F.col("epoch_s").isNotNull())
    first = bounds.select(F.min("epoch_s")).scalar()
    last = bounds.select(F.max("epoch_s")).scalar()
    tasks = tasks_for(bounds)
    rel = F.col("epoch_s") - first
    # Rows are grouped per slide-long pane relative to the anchor; a row on a
    # pane edge also belongs to the window that ends exactly at it.
    placed = rows.select("item_id", F.floor(rel / slide).cast("bigint").alias("_k"),
                         (F.pmod(rel, F.lit(slide)) == 0).alias("_edge"), "pv")
    panes = (dealt(placed, tasks, "item_id", "_k", "_edge")
             .groupBy("item_id", "_k", "_edge").agg(F.sum("pv").cast("bigint").alias("_pv")))
    k_lo = F.when(F.col("_edge"), F.col("_k")).otherwise(F.col("_k") + 1)
    k_hi = F.floor((F.col("_k") * slide + size) / slide).cast("bigint")
    spread = panes.withColumn("_we", F.explode(F.sequence(F.greatest(k_lo, F.lit(1)), k_hi)))
    spread = spread.withColumn("window_end", first + F.col("_we") * slide).where(F.col("window_end") <= last)
    # Each pane is now in a dozen windows.
    spread = dealt(spread.select("window_end", "item_id", "_pv"), tasks and 4 * tasks, "window_end", "item_id")
    sums = spread.groupBy("window_end", "item_id").agg(F.sum("_pv").alias("pv_count"))
    ranked = top_n(sums, ["window_end"], [F.col("pv_count").desc(), F.col("item_id")], n)
    full = ranked.withColumn("_items", F.count(F.lit(1)).over(Window.partitionBy("window_end")))
    return full.where(F.col("_items") >= n).select("window_end", "rank", "item_id", "pv_count")


def item_day_totals(behavior_log: DataFrame) -> DataFrame:
    """Per UTC day and item: pv, buy, cart, fav and all events."""
    rows = behavior_flags(behavior_log.where(F.col("epoch_s").isNotNull()))
    day = F.to_date(to_timestamp_s("epoch_s"))
    return (rows.groupBy(day.alias("day"), "item_id")
                .agg(*[F.sum(b).cast("bigint").alias(b) for b in BEHAVIORS],
                     F.count(F.lit(1)).alias("events")))


def user_bucket(user_id: Column, partitions: int = 6, buckets: int = 16) -> Column:
    """Partition of a user: floor((user_id mod buckets) * partitions / buckets)."""
    return F.floor(F.pmod(user_id, F.lit(buckets)) * partitions / buckets).cast("int")


def bucket_partition(df: DataFrame, partitions: int = 6, buckets: int = 16) -> DataFrame:
    """Place each row in output partition ``user_bucket(user_id)`` exactly."""
    with_bucket = df.withColumn("bucket", user_bucket(F.col("user_id"), partitions, buckets))
    return with_bucket.repartitionById(partitions, "bucket")


def hourly_conversion(log: DataFrame) -> DataFrame:
    """(hour, item_id, viewers, buyers): users who view an item in an hour, and those who buy it at a later second of it."""
    kind = strip(F.col("behavior"))
    when = {k: F.when(kind == k, F.col("epoch_s")) for k in ("pv", "buy")}
    acts = log.where(F.col("epoch_s").isNotNull() & kind.isin("pv", "buy")).select(
        floor_to(F.col("epoch_s"), 3600).alias("hour"), "item_id", "user_id", when["pv"].alias("seen"), when["buy"].alias("bought"))
    tasks = tasks_for(log)
    users = (dealt(acts, tasks, "hour", "item_id", "user_id").groupBy("hour", "item_id", "user_id")
             .agg(F.min("seen").alias("seen"), F.max("bought").alias("bought")))
    seen = users.where("seen is not null").select("hour", "item_id", "seen", "bought")
    return dealt(seen, tasks, "hour", "item_id").groupBy("hour", "item_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("bought") > F.col("seen")).alias("buyers"))
