"""Detectors: login attacks, order timeouts and click fraud.

Order-sensitive rules are restated over explicit order columns; each is a set
of aggregations, equi-joins and bucketed ordered scans, so no single task
holds all rows of a busy user, order or ad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import strip
from eventide.operators import sequence
from eventide.operators.windows import to_timestamp_s

HOUR = 3600
LINE_BUCKET = 1 << 20


def _typed(df: DataFrame, column: str = "event_type") -> DataFrame:
    return df.withColumn(column, strip(column))


def _is_fail() -> F.Column:
    return F.coalesce(F.col("event_type") == "fail", F.lit(False))


def login_fail_burst(logins: DataFrame, within: int = 2) -> DataFrame:
    """First of two or more failures that share a check ``within`` s after a login.

    A failure at t belongs to the check at m + within, where m is the user's
    earliest event in [t - within, t]. Event seconds are whole numbers, so m
    is found by offering every event second s to the times s..s+within and
    keeping the smallest offer: an aggregation and an equi-join instead of a
    per-user scan. Both sides grow with the logins, so neither is broadcast.
    """
    events = _typed(logins)
    seconds = events.select("user_id", "epoch_s").distinct()
    offers = seconds.select("user_id", F.col("epoch_s").alias("m"),
                            F.explode(F.sequence(F.col("epoch_s"), F.col("epoch_s") + within)).alias("t"))
    earliest = offers.groupBy("user_id", "t").agg(F.min("m").alias("m"))
    fails = events.where(_is_fail())
    checked = fails.join(earliest.hint("merge"), (fails.user_id == earliest.user_id) & (fails.epoch_s == earliest.t)) \
                   .select(fails["*"], (F.col("m") + within).alias("check_epoch_s"))
    grouped = checked.groupBy("user_id", "check_epoch_s").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("epoch_s", "line_no", "ip", "event_type")).alias("_first"))
    return grouped.where(F.col("_n") >= 2).select(
        "user_id", "_first.ip", "_first.event_type", "_first.epoch_s", "_first.line_no", "check_epoch_s")


def login_fail_consecutive(logins: DataFrame, within: int = 2) -> DataFrame:
    """In arrival (line_no) order, a failure right after a failure less than ``within`` s earlier."""
    events = _typed(logins).withColumn("_fail", _is_fail()).withColumn(
        "_b", F.floor(F.col("line_no") / LINE_BUCKET))
    prev = sequence.previous(events, ["user_id"], [F.col("line_no")], ["_b"], ["_fail", "epoch_s"])
    hits = prev.where(F.col("_fail") & F.coalesce(F.col("prev__fail"), F.lit(False)) &
                      (F.col("epoch_s") < F.col("prev_epoch_s") + within))
    return hits.select("user_id", "ip", "event_type", "epoch_s", "line_no")


def login_fail_pattern(logins: DataFrame, within: int = 2) -> DataFrame:
    """Pattern 'failure, next event a failure less than ``within`` s later' in event-time order.

    Matches may overlap: three quick failures give two matches.
    """
    events = _typed(logins).withColumn("_fail", _is_fail()).withColumn(
        "_b", F.floor(F.col("epoch_s") / HOUR))
    order = [F.col("epoch_s"), F.col("line_no")]
    prev = sequence.previous(events, ["user_id"], order, ["_b"], ["_fail", "epoch_s", "line_no"])
    hits = prev.where(F.col("_fail") & F.coalesce(F.col("prev__fail"), F.lit(False)) &
                      (F.col("epoch_s") - F.col("prev_epoch_s") < within))
    return hits.select("user_id", "epoch_s", "event_type", "line_no",
                       F.col("prev_line_no").alias("first_line_no"))


def order_events_typed(orders: DataFrame) -> DataFrame:
    """Order events whose trimmed type is exactly 'create' or 'pay'."""
    typed = _typed(orders)
    return typed.where(F.col("event_type").isin("create", "pay"))


def first_creates(events: DataFrame) -> DataFrame:
    """Each order's first create in (epoch_s, line_no) order, as ``c`` (epoch_s, line_no)."""
    return (events.where(F.col("event_type") == "create").groupBy("order_id")
                  .agg(F.min(F.struct("epoch_s", "line_no")).alias("c")))


def order_payment_status(orders: DataFrame, within: int = 900) -> DataFrame:
    """Per created order: 'success' with the first later pay less than ``within`` s after, else 'timeout'."""
    events = order_events_typed(orders)
    creates = first_creates(events)
    pays = events.where(F.col("event_type") == "pay").select(
        "order_id", F.struct("epoch_s", "line_no").alias("p"), strip("tx_id").alias("tx_id"))
    cand = pays.join(creates, "order_id").where(
        (F.col("p") > F.col("c")) & (F.col("p.epoch_s") - F.col("c.epoch_s") < within))
    first_pay = cand.groupBy("order_id").agg(F.min(F.struct("p", "tx_id")).alias("m"))
    out = creates.join(first_pay, "order_id", "left")
    return out.select(
        "order_id", F.col("c.epoch_s").alias("create_epoch_s"),
        F.when(F.col("m").isNotNull(), "success").otherwise("timeout").alias("status"),
        F.col("m.p.epoch_s").alias("pay_epoch_s"), F.col("m.tx_id").alias("tx_id"))


def order_timeout_alert(orders: DataFrame, timeout: int = 900) -> DataFrame:
    """Created orders with no pay at or before create + ``timeout`` (a pay before the create counts).

    One aggregation per order: the first create and the earliest pay.
    """
    events = order_events_typed(orders)
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.struct("epoch_s", "line_no"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("epoch_s"))).alias("first_pay"))
    deadline = F.col("c.epoch_s") + timeout
    late = per_order.where(F.col("c").isNotNull() &
                           (F.col("first_pay").isNull() | (F.col("first_pay") > deadline)))
    return late.select("order_id", deadline.alias("deadline_epoch_s"), F.lit("order timeout").alias("msg"))


def click_numbers(clicks: DataFrame) -> DataFrame:
    """Number each user's clicks on an ad within a UTC day, by (epoch_s, line_no): column ``n``."""
    df = clicks.withColumn("day", F.to_date(to_timestamp_s("epoch_s"))) \
               .withColumn("_b", F.floor(F.col("epoch_s") / HOUR))
    return sequence.row_numbers(df, ["user_id", "ad_id", "day"], [F.col("epoch_s"), F.col("line_no")],
                                ["_b"], "n").drop("_b")


def click_cap_filter(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` clicks per user, ad and UTC day; later ones are blocked."""
    return click_numbers(clicks).where(F.col("n") <= limit).select(*clicks.columns)


def click_blacklist_warnings(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """One warning per user, ad and day, at the click that exceeds ``limit``."""
    over = click_numbers(clicks).where(F.col("n") == limit + 1)
    return over.select("user_id", "ad_id", "day", F.col("epoch_s").alias("warn_epoch_s"),
                       F.lit(f"Click over {limit} times today.").alias("msg"))
