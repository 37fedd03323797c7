"""Raw lines to typed rows, with rejected lines kept and labelled.

A bad line never fails the job: parsing yields typed columns plus a
``reject_reason`` ('empty', 'field_count', 'bad_number', 'bad_time'), null for
good lines. Callers keep both outputs, so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import drop_one_cr, finite_double, strict_int, strict_long, strip

BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


def _fields(value: Column, drop_trailing_commas: bool) -> Column:
    v = drop_one_cr(value)
    if drop_trailing_commas:
        v = F.regexp_replace(v, r",+\z", "")
    return F.transform(F.split(v, ","), lambda x: strip(x))


def parse_behavior(records: DataFrame, value: str = "value") -> DataFrame:
    """Comma-separated behaviour lines to typed columns and a reject reason.

    One trailing carriage return and any trailing commas are dropped, fields
    are trimmed, and exactly five are required; ids and the time must be
    whole decimal numbers in range.
    """
    f = _fields(F.col(value), True)
    parsed = records.withColumn("_f", f).withColumns({
        "_uid": strict_long(F.get(F.col("_f"), 0)),
        "_iid": strict_long(F.get(F.col("_f"), 1)),
        "_cid": strict_int(F.get(F.col("_f"), 2)),
        "_ts": strict_long(F.get(F.col("_f"), 4)),
    })
    reason = (F.when(F.col(value).isNull() | (strip(value) == ""), "empty")
               .when(F.size("_f") != 5, "field_count")
               .when(F.col("_uid").isNull() | F.col("_iid").isNull() | F.col("_cid").isNull() |
                     F.col("_ts").isNull(), "bad_number"))
    parsed = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parsed.withColumns({
        "user_id": F.when(ok, F.col("_uid")),
        "item_id": F.when(ok, F.col("_iid")),
        "category_id": F.when(ok, F.col("_cid")),
        "behavior": F.when(ok, F.get(F.col("_f"), 3)),
        "epoch_s": F.when(ok, F.col("_ts")),
    }).drop("_f", "_uid", "_iid", "_cid", "_ts")


def parse_sensor(records: DataFrame, value: str = "value") -> DataFrame:
    """``id,epoch_s,temperature[,...]`` lines; extra fields are ignored."""
    parsed = records.withColumn("_f", _fields(F.col(value), False)).withColumns({
        "_ts": strict_long(F.get(F.col("_f"), 1)),
        "_t": finite_double(F.get(F.col("_f"), 2)),
    })
    reason = (F.when(F.col(value).isNull() | (strip(value) == ""), "empty")
               .when(F.size("_f") < 3, "field_count")
               .when(F.col("_ts").isNull() | F.col("_t").isNull(), "bad_number"))
    parsed = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parsed.withColumns({
        "sensor_id": F.when(ok, F.get(F.col("_f"), 0)),
        "epoch_s": F.when(ok, F.col("_ts")),
        "temperature": F.when(ok, F.col("_t")),
    }).drop("_f", "_ts", "_t")


def parse_items(records: DataFrame, value: str = "value") -> DataFrame:
    """``id,name`` lines with a whole-number id; other lines are dropped."""
    parsed = records.withColumn("_f", _fields(F.col(value), False))
    parsed = parsed.withColumn("id", strict_long(F.get(F.col("_f"), 0)))
    return parsed.where((F.size("_f") == 2) & F.col("id").isNotNull()).withColumn(
        "name", F.get(F.col("_f"), 1)).drop("_f")


ACCESS_TIME = "dd/MM/yyyy:HH:mm:ss"


def parse_access_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Seven space-separated fields ``ip user - time zone method url``.

    One trailing carriage return is dropped and the line is split on single
    spaces (a double space makes an empty field). The time is read as UTC
    whatever the zone field says.
    """
    parsed = lines.withColumn("_f", F.split(drop_one_cr(F.col(line)), " ")).withColumn(
        "_ts", F.try_to_timestamp(F.get(F.col("_f"), 3), F.lit(ACCESS_TIME)))
    reason = (F.when(F.col(line).isNull() | (strip(line) == ""), "empty")
               .when(F.size("_f") != 7, "field_count")
               .when(F.col("_ts").isNull(), "bad_time"))
    parsed = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parsed.withColumns({
        "ip": F.when(ok, F.get(F.col("_f"), 0)),
        "user_id": F.when(ok, F.get(F.col("_f"), 1)),
        "ts": F.when(ok, F.col("_ts")),
        "method": F.when(ok, F.get(F.col("_f"), 5)),
        "url": F.when(ok, F.get(F.col("_f"), 6)),
    }).drop("_f", "_ts")


# Declared layouts of comma-separated lines, field by field.
ORDER_LINE = "order_id bigint, event_type string, tx_id string, epoch_s bigint"
RECEIPT_LINE = "tx_id string, pay_channel string, epoch_s bigint"
CLICK_LINE = "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint"
LOGIN_LINE = "user_id bigint, ip string, event_type string, epoch_s bigint"


def parse_delimited(lines: DataFrame, layout: str, value: str = "value") -> DataFrame:
    """Comma-separated lines to the fields of ``layout`` (text and bigint) and a reject reason.

    One trailing carriage return and any trailing commas are dropped and fields
    are trimmed. Rejected lines keep their other columns; their fields are null.
    """
    fields = [f.split() for f in layout.split(",")]
    pieces = [F.get(F.col("_f"), i) for i in range(len(fields))]
    typed = {f"_p{i}": strict_long(p) if kind == "bigint" else p for i, (p, (_, kind)) in enumerate(zip(pieces, fields))}
    parsed = lines.withColumn("_f", _fields(F.col(value), True)).withColumns(typed)
    unread = F.lit(False)
    for i, (_, kind) in enumerate(fields):
        if kind == "bigint":
            unread = unread | F.col(f"_p{i}").isNull()
    parsed = parsed.withColumn("reject_reason", F.when(F.col(value).isNull() | (strip(value) == ""), "empty")
                               .when(F.size("_f") != len(fields), "field_count").when(unread, "bad_number"))
    return parsed.withColumns({name: F.when(F.col("reject_reason").isNull(), F.col(f"_p{i}"))
                               for i, (name, _) in enumerate(fields)}).drop("_f", *typed)


def parse_keyed(records: DataFrame, value: str = "value") -> DataFrame:
    """``key,time[,...]`` lines to event_key and event_time; what follows the time is ignored."""
    parsed = records.withColumn("_f", _fields(F.col(value), False)).withColumn("_t", strict_long(F.get(F.col("_f"), 1)))
    parsed = parsed.withColumn("reject_reason", F.when(F.col(value).isNull() | (strip(value) == ""), "empty")
                               .when(F.size("_f") < 2, "field_count").when(F.col("_t").isNull(), "bad_number"))
    ok = F.col("reject_reason").isNull()
    return parsed.withColumns({"event_key": F.when(ok, F.get(F.col("_f"), 0)), "event_time": F.when(ok, F.col("_t"))}).drop("_f", "_t")


def write_rejects(parsed: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows with their reason to ``path``; return all rows."""
    parsed.where(F.col("reject_reason").isNotNull()).write.parquet(path)
    return parsed
