"""Joins: payment reconciliation and the even/odd item join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import strip


def payments(orders: DataFrame) -> DataFrame:
    """Earliest pay per trimmed tx_id, by (epoch_s, line_no): tx_id, order_id, pay_epoch_s."""
    pays = orders.where(strip("event_type") == "pay").withColumn("tx_id", strip("tx_id")) \
                 .where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    return pays.groupBy("tx_id").agg(F.min(F.struct("epoch_s", "line_no", "order_id")).alias("_p")).select(
        "tx_id", F.col("_p.order_id").alias("order_id"), F.col("_p.epoch_s").alias("pay_epoch_s"))


def receipts_first(receipts: DataFrame) -> DataFrame:
    """Earliest receipt per trimmed tx_id, by epoch_s then channel (nulls last)."""
    rows = receipts.where(F.col("tx_id").isNotNull()).withColumn("tx_id", strip("tx_id"))
    key = F.struct("epoch_s", F.col("pay_channel").isNull().alias("_nulls"), "pay_channel")
    return rows.groupBy("tx_id").agg(F.min(key).alias("_r")).select(
        "tx_id", F.col("_r.pay_channel").alias("pay_channel"), F.col("_r.epoch_s").alias("receipt_epoch_s"))


def reconcile(orders: DataFrame, receipts: DataFrame, tolerance: int | None = None) -> DataFrame:
    """Full outer join of kept payments and receipts on tx_id.

    Both sides are aggregated by tx_id first, so the join reuses their
    partitioning. With ``tolerance`` a pair also needs
    ``|receipt - pay| <= tolerance`` seconds; otherwise both sides stay
    unmatched.
    """
    p = payments(orders)
    r = receipts_first(receipts)
    joined = p.join(r, "tx_id", "full_outer")
    both = F.col("order_id").isNotNull() & F.col("receipt_epoch_s").isNotNull() & \
        F.col("pay_epoch_s").isNotNull()
    if tolerance is not None:
        both = both & (F.abs(F.col("receipt_epoch_s") - F.col("pay_epoch_s")) <= tolerance)
    return joined.withColumn("_both", both)


def tx_match(orders: DataFrame, receipts: DataFrame, tolerance: int | None = None) -> DataFrame:
    j = reconcile(orders, receipts, tolerance)
    return j.where("_both").select("tx_id", "order_id", "pay_epoch_s", "pay_channel", "receipt_epoch_s")


def tx_unmatched(orders: DataFrame, receipts: DataFrame, tolerance: int | None = None) -> DataFrame:
    j = reconcile(orders, receipts, tolerance).where(~F.col("_both"))
    pay_side = j.where(F.col("pay_epoch_s").isNotNull()).select(
        "tx_id", F.lit("pay").alias("side"), "order_id", F.col("pay_epoch_s").alias("epoch_s"),
        F.lit(None).cast("string").alias("pay_channel"))
    receipt_side = j.where(F.col("receipt_epoch_s").isNotNull()).select(
        "tx_id", F.lit("receipt").alias("side"), F.lit(None).cast("bigint").alias("order_id"),
        F.col("receipt_epoch_s").alias("epoch_s"), "pay_channel")
    return pay_side.unionByName(receipt_side)


def refunds_due(orders: DataFrame, receipts: DataFrame, within: int = 900) -> DataFrame:
    """Confirmed payments that no order keeps: tx_id, order_id, pay_epoch_s, pay_channel and reason.

    An order keeps its earliest confirmed payment made up to ``within`` seconds after
    its create. Others are ``double``; the rest came ``late`` or name ``no_order``.
    """
    paid = tx_match(orders, receipts)
    created = orders.where(strip("event_type") == "create").groupBy("order_id").agg(F.min("epoch_s").alias("created"))
    known = paid.join(created, "order_id", "left").withColumn("in_time", F.col("pay_epoch_s") <= F.col("created") + within)
    kept = known.where("in_time").groupBy("order_id").agg(F.min(F.struct("pay_epoch_s", "tx_id")).alias("first")).select(F.col("first.tx_id"))
    reason = F.when(F.col("created").isNull(), "no_order").when(~F.col("in_time"), "late").otherwise("double")
    return known.join(kept, "tx_id", "left_anti").select("tx_id", "order_id", "pay_epoch_s", "pay_channel", reason.alias("reason"))


def parity_join(items: DataFrame, id_col: str = "id", on: str = "name") -> DataFrame:
    """Pairs of (even-id row, odd-id row) with equal ``on``; repeats join again.

    An equi-join: adaptive execution splits a hot name's partition when
    its pairs make it far larger than the others.
    """
    even = items.where(F.pmod(F.col(id_col), F.lit(2)) == 0).select(F.col(id_col).alias("even_id"), on)
    odd = items.where(F.pmod(F.col(id_col), F.lit(2)) == 1).select(F.col(id_col).alias("odd_id"), on)
    return even.join(odd, on).select("even_id", "odd_id", on)
