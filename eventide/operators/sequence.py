"""Ordered scans per key that stay spread out when one key is huge.

Row numbers, previous-row values and running aggregates need a key's rows in
order. A plain analytic window sends every row of a key to one task, so a key
that holds a third of the data would hold a third of the work. Here each key
is cut into buckets of its order (an hour of event time, a range of arrival
numbers): the analytic window runs per (key, bucket), a small per-bucket table
carries what a bucket needs from the buckets before it, and a join on
(key, bucket) puts the two together. The per-bucket table has one row per
non-empty bucket, so its per-key window is far smaller than the rows.

``bucket`` is a list of column names already present in ``df``; it must not
decrease along ``order`` within a key, and ``order`` must break every tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def _join_back(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join per-bucket values back to the rows by keys that are never null.

    Plain equality lets the join use the partitioning of the window before it,
    so the rows are shuffled once.
    """
    renamed = table
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"_b_{k}")
    cond = [rows[k] == renamed[f"_b_{k}"] for k in on]
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_b_{k}" for k in on])


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                bucket: Sequence[str], name: str = "rn") -> DataFrame:
    """Add ``name``: the row's position (from 1) within its key in ``order``."""
    local = df.withColumn("_lrn", F.row_number().over(
        Window.partitionBy(*keys, *bucket).orderBy(*order)))
    sizes = df.groupBy(*keys, *bucket).agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.select(*keys, *bucket, F.coalesce(
        F.sum("_bn").over(Window.partitionBy(*keys).orderBy(*bucket)
                          .rowsBetween(_UNBOUNDED, -1)), F.lit(0)).alias("_off"))
    out = _join_back(local, offsets, [*keys, *bucket])
    return out.withColumn(name, F.col("_lrn") + F.col("_off")).drop("_lrn", "_off")


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             bucket: Sequence[str], cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each c: its value on the key's previous row.

    The first row of a key gets nulls; ``prefix + 'exists'`` tells a missing
    previous row from a null value.
    """
    w = Window.partitionBy(*keys, *bucket).orderBy(*order)
    local = df.withColumn("_lrn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(_plain(order))])
    last = (df.groupBy(*keys, *bucket)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_last")))
    carry = last.select(*keys, *bucket, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(*bucket)).alias("_carry"))
    out = _join_back(local, carry, [*keys, *bucket])
    first = F.col("_lrn") == 1
    for c in cols:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    out = out.withColumn(prefix + "exists", ~first | F.col("_carry").isNotNull())
    return out.drop("_lrn", "_carry", *[f"_lag_{c}" for c in cols])


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            bucket: Sequence[str], value: str, how: str, name: str,
            inclusive: bool = True) -> DataFrame:
    """Add ``name``: the running ``how`` ('sum', 'max', 'min' or 'count') of ``value``.

    With ``inclusive=False`` only strictly earlier rows count (null on a key's
    first row for 'max' and 'min').
    """
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[how]
    local = df.withColumn("_loc", fn(value).over(
        Window.partitionBy(*keys, *bucket).orderBy(*order)
        .rowsBetween(_UNBOUNDED, 0 if inclusive else -1)))
    totals = df.groupBy(*keys, *bucket).agg(fn(value).alias("_tot"))
    merge = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}[how]
    before = totals.select(*keys, *bucket, merge("_tot").over(
        Window.partitionBy(*keys).orderBy(*bucket).rowsBetween(_UNBOUNDED, -1)).alias("_pre"))
    out = _join_back(local, before, [*keys, *bucket])
    if how in ("sum", "count"):
        combined = F.when(F.col("_pre").isNull(), F.col("_loc")).otherwise(F.col("_pre") + F.col("_loc"))
    elif how == "max":
        combined = F.greatest("_loc", "_pre")
    else:
        combined = F.least("_loc", "_pre")
    return out.withColumn(name, combined).drop("_loc", "_pre")


def _plain(order: Sequence[Column]) -> list[Column]:
    """Order columns without their sort direction (all callers sort ascending)."""
    return list(order)
