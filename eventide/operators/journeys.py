"""What users do over time: retention, funnels and credit for purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.parsing import strip

DAY_S = 86400


def _day(seconds: str) -> str:
    return f"(({seconds} - pmod({seconds}, {DAY_S})) div {DAY_S})"


def daily_retention(log: DataFrame) -> DataFrame:
    """(cohort, days_later, cohort_users, active_users); ``cohort`` is the users' first day, in days since 1970.

    Rows are reduced to one per user and day before anything else, so neither
    a busy user nor repeated rows weigh more than their days.
    """
    active = log.where("epoch_s is not null").selectExpr("user_id", f"{_day('epoch_s')} AS day").distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort"))
    users = (active.join(first, "user_id")
             .groupBy("cohort", (F.col("day") - F.col("cohort")).cast("int").alias("days_later"))
             .agg(F.count("*").alias("active_users")))
    # Everyone in a cohort is active on its first day, the fullest one.
    return users.withColumn("cohort_users", F.max("active_users").over(Window.partitionBy("cohort")))


def funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """(channel, step, behavior, users): distinct users per channel who take the steps in order of time.

    Taking each step as early as possible leaves the most room for the next, so
    one earliest time per user and step is enough.
    """
    rows = events.select(F.col("user_id"), F.struct("channel").alias("place"), strip("behavior").alias("behavior"), "epoch_ms")
    taken = rows.where(F.col("behavior") == steps[0]).groupBy("user_id", "place").agg(F.min("epoch_ms").alias("t0"))
    for k, word in enumerate(steps[1:], 1):
        later = rows.where(F.col("behavior") == word).select(
            F.col("user_id").alias("_u"), F.col("place").alias("_p"), F.col("epoch_ms").alias("_t"))
        on = (F.col("user_id") == F.col("_u")) & (F.col("place") == F.col("_p")) & (F.col("_t") >= F.col(f"t{k - 1}"))
        times = [f"t{i}" for i in range(k)]
        taken = taken.join(later, on, "left").groupBy("user_id", "place", *times).agg(F.min("_t").alias(f"t{k}"))
    counts = taken.groupBy("place").agg(*[F.count(f"t{i}").alias(f"n{i}") for i in range(len(steps))])
    table = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(word).alias("behavior"), F.col(f"n{i}").alias("users"))
                      for i, word in enumerate(steps)])
    return counts.select(F.col("place.channel").alias("channel"), F.inline(table))


def credit_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each purchase with ``click``: the buyer's latest click (epoch_s, line_no, ad_id) up to 24 hours before, or null.

    A day's purchases need only that day's clicks and the last click of the
    day before, so a busy user's rows are spread over their days.
    """
    click = F.struct("epoch_s", "line_no", "ad_id").alias("click")
    clicked = clicks.select("user_id", "epoch_s", click, F.lit(None).cast("bigint").alias("item_id"))
    bought = purchases.select("user_id", "epoch_s", F.lit(None).cast(clicked.schema["click"].dataType).alias("click"), "item_id")
    rows = clicked.union(bought).withColumn("day", F.expr(_day("epoch_s")))
    # Of equal times, clicks come before purchases.
    order = Window.partitionBy("user_id", "day").orderBy("epoch_s", F.col("click").isNull(), "click.line_no")
    same_day = rows.withColumn("seen", F.last("click", ignorenulls=True).over(order)).where("click is null")
    day_before = (clicked.withColumn("day", F.expr(_day("epoch_s")) + 1)
                  .groupBy("user_id", "day").agg(F.max("click").alias("before")))
    found = same_day.join(day_before, ["user_id", "day"], "left").withColumn("click", F.coalesce("seen", "before"))
    return found.select("user_id", "item_id", "epoch_s", F.when(F.col("click.epoch_s") >= F.col("epoch_s") - DAY_S, F.col("click")).alias("click"))
