"""Sensor readings: routing, running values, count windows, alerts and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import reading_ok
from eventide.operators import sequence
from eventide.operators.windows import floor_to

# Arrival numbers are cut into ranges of this many for ordered scans.
SEQ_BUCKET = 1 << 20
# Event time (ms) is cut into hours for ordered scans.
HOUR_MS = 3_600_000

ALERT = T.StructType([T.StructField("deadline_ms", T.LongType()),
                      T.StructField("temperature", T.DoubleType())])


def valid(readings: DataFrame) -> DataFrame:
    """Readings with a temperature that is neither null nor NaN."""
    return readings.where(reading_ok("temperature"))


def _by_seq(df: DataFrame) -> DataFrame:
    return df.withColumn("_b", F.floor(F.col("seq") / SEQ_BUCKET))


def route(readings: DataFrame, threshold: float = 30.0, column: str = "route") -> DataFrame:
    """Tag each reading 'high' (above ``threshold``) or 'low'."""
    return readings.withColumn(column, F.when(F.col("temperature") > threshold, "high").otherwise("low"))


def union_with_routes(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """All readings plus a copy of each whose sensor id carries '-high' or '-low'."""
    base = readings.select("sensor_id", "seq", "epoch_ms", "temperature")
    suffix = F.when(F.col("temperature") > threshold, "-high").otherwise("-low")
    routed = base.withColumn("sensor_id", F.concat("sensor_id", suffix))
    return base.unionByName(routed)


def connect(left: DataFrame, right: DataFrame, left_cols: list[Column],
            right_cols: list[Column]) -> DataFrame:
    """Map two differently shaped inputs onto one schema and union them."""
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def connect_status(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """High readings become warnings and low ones healthy, as one output."""
    tagged = route(readings, threshold)
    high = tagged.where(F.col("route") == "high").select("seq", "sensor_id", "temperature")
    low = tagged.where(F.col("route") == "low").select("sensor_id", "seq", "temperature")
    return connect(
        high, low,
        [F.col("seq"), F.col("sensor_id"), F.col("temperature"), F.lit("warning").alias("status")],
        [F.col("seq"), F.col("sensor_id"), F.col("temperature"), F.lit("healthy").alias("status")])


def running_value(readings: DataFrame, how: str, name: str) -> DataFrame:
    """Running max or sum of temperature per sensor in arrival (seq) order."""
    out = sequence.running(_by_seq(readings), ["sensor_id"], [F.col("seq")], ["_b"],
                           "temperature", how, name)
    return out.drop("_b")


def reading_numbers(readings: DataFrame) -> DataFrame:
    """Number each sensor's readings from 1 in arrival order (column ``n``)."""
    return sequence.row_numbers(_by_seq(readings), ["sensor_id"], [F.col("seq")], ["_b"], "n").drop("_b")


def count_tumbling_max(readings: DataFrame, size: int = 5) -> DataFrame:
    """Maximum of every ``size`` consecutive readings of a sensor; partial groups give nothing."""
    numbered = reading_numbers(readings).withColumn("group_no", F.floor((F.col("n") - 1) / size) + 1)
    groups = numbered.groupBy("sensor_id", "group_no").agg(
        F.count(F.lit(1)).alias("_size"), F.max_by("seq", "n").alias("last_seq"),
        F.max("temperature").alias("max_temperature"))
    return groups.where(F.col("_size") == size).select(
        "sensor_id", F.col("group_no").cast("bigint"), "last_seq", "max_temperature")


def count_sliding_sum(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading n, the sum of readings max(1, n-size+1)..n.

    Each reading is sent to the (at most ``size/slide`` rounded up) emitting
    readings whose window holds it, and the sums are plain aggregates.
    """
    numbered = reading_numbers(readings)
    n = F.col("n")
    first_target = n + F.pmod(-n, F.lit(slide))
    spread = numbered.withColumn("reading_no", F.explode(F.sequence(first_target, n + size - 1, F.lit(slide))))
    sums = spread.groupBy("sensor_id", "reading_no").agg(
        F.sum("temperature").alias("window_sum"),
        F.max(F.when(n == F.col("reading_no"), F.col("seq"))).alias("seq"))
    return sums.where(F.col("seq").isNotNull()).select("sensor_id", "reading_no", "seq", "window_sum")


def temperature_jump(readings: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Readings differing from the sensor's previous one (by seq) by >= threshold."""
    prev = sequence.previous(_by_seq(readings), ["sensor_id"], [F.col("seq")], ["_b"], ["temperature"])
    jumps = prev.where(F.col("prev_exists") &
                       (F.abs(F.col("temperature") - F.col("prev_temperature")) >= threshold))
    return jumps.select("sensor_id", "seq", "prev_temperature", "temperature")


def _rising_alerts(rises: Column, terminator: Column, duration: int) -> Column:
    """Walk one run of consecutive rises and list the deadlines that fire.

    ``rises`` is the run's readings in order as (epoch_ms, temperature);
    ``terminator`` the time of the non-rise that ends the run, null at the
    end of input. The first rise sets a deadline; a rise after the deadline
    first fires it (with the temperature applied last) and then sets a new
    one; a deadline still pending fires at the end unless the terminator
    comes at or before it.
    """
    start = F.struct(F.lit(None).cast("bigint").alias("d"), F.lit(None).cast("double").alias("t"),
                     F.array().cast(T.ArrayType(ALERT)).alias("out"))

    def step(acc, x):
        fire = acc["d"].isNotNull() & (x["e"] > acc["d"])
        out = F.when(fire, F.array_append(acc["out"], F.struct(acc["d"].alias("deadline_ms"),
                                                                acc["t"].alias("temperature"))))\
               .otherwise(acc["out"])
        d = F.when(acc["d"].isNull() | fire, x["e"] + duration).otherwise(acc["d"])
        return F.struct(d.alias("d"), x["v"].alias("t"), out.alias("out"))

    def finish(acc):
        last = acc["d"].isNotNull() & (terminator.isNull() | (terminator > acc["d"]))
        return F.when(last, F.array_append(acc["out"], F.struct(acc["d"].alias("deadline_ms"),
                                                                acc["t"].alias("temperature"))))\
                .otherwise(acc["out"])

    return F.aggregate(rises, start, step, finish)


def temperature_rising(readings: DataFrame, duration: int = 1000) -> DataFrame:
    """Alerts for temperatures that keep rising for ``duration`` ms.

    Readings are applied per sensor in (epoch_ms, seq) order. Consecutive
    rises form runs; a run starts after a non-rise, which cancels whatever
    was pending, so runs are independent. Each run's deadlines are worked out
    from its own readings and the time of the reading that ends it.
    """
    df = readings.withColumn("_b", F.floor(F.col("epoch_ms") / HOUR_MS))
    order = [F.col("epoch_ms"), F.col("seq")]
    prev = sequence.previous(df, ["sensor_id"], order, ["_b"], ["temperature"])
    rise = F.col("prev_exists") & (F.col("temperature") > F.col("prev_temperature"))
    flagged = prev.withColumn("_rise", rise).withColumn("_starts", F.when(rise, 0).otherwise(1))
    runs = sequence.running(flagged, ["sensor_id"], order, ["_b"], "_starts", "sum", "run")
    per_run = runs.groupBy("sensor_id", "run").agg(
        F.min(F.when(~F.col("_rise"), F.col("epoch_ms"))).alias("lead_ms"),
        F.array_sort(F.collect_list(F.when(F.col("_rise"), F.struct(
            F.col("epoch_ms").alias("e"), F.col("seq").alias("s"), F.col("temperature").alias("v")))))
         .alias("rises"))
    nxt = per_run.select("sensor_id", (F.col("run") - 1).alias("run"), F.col("lead_ms").alias("term_ms"))
    joined = per_run.where(F.size("rises") > 0).join(nxt, ["sensor_id", "run"], "left")
    alerts = joined.select("sensor_id", F.explode(_rising_alerts(F.col("rises"), F.col("term_ms"), duration))
                           .alias("a"))
    return alerts.select("sensor_id", F.col("a.deadline_ms").alias("deadline_ms"),
                         F.col("a.temperature").alias("temperature"))


def late_event_audit(readings: DataFrame, delay_ms: int = 3000, window_ms: int = 3000,
                     bucket: str = "1 minute", marker: str | None = None) -> DataFrame:
    """Flag readings that arrive behind the watermark of a bounded-disorder stream.

    With ``marker`` only the readings of that sensor move the watermark.

    In arrival order (recv_ts, seq) the watermark before a row is the greatest
    earlier event time minus ``delay_ms``. The running maximum is taken per
    arrival bucket and stitched with the maxima of earlier buckets; no window
    spans the whole table.
    """
    df = readings.withColumn("_b", F.date_trunc("minute", "recv_ts") if bucket == "1 minute"
                             else F.window("recv_ts", bucket).start)
    df = df.withColumn("_clock", F.when(F.col("sensor_id") == marker, F.col("epoch_ms")) if marker else F.col("epoch_ms"))
    seen = sequence.running(df, [], [F.col("recv_ts"), F.col("seq")], ["_b"], "_clock", "max",
                            "_seen", inclusive=False)
    wm = F.col("_seen") - delay_ms
    closes = floor_to(F.col("epoch_ms"), window_ms) + window_ms
    return seen.select(
        "seq", "sensor_id", "epoch_ms", wm.alias("watermark_ms"),
        F.coalesce(F.col("epoch_ms") < wm, F.lit(False)).alias("is_late"),
        F.coalesce(closes <= wm, F.lit(False)).alias("window_closed"))


def loss_report(audited: DataFrame) -> DataFrame:
    """Per sensor of a late-event audit: readings, how many are late or lost to their window, and the longest delay."""
    late_by = F.when(F.col("is_late"), F.col("watermark_ms") - F.col("epoch_ms"))
    return audited.groupBy("sensor_id").agg(
        F.count("*").alias("readings"), F.count_if("is_late").alias("late"), F.count_if("window_closed").alias("lost"),
        F.max(late_by).alias("max_late_ms"))


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's row with the greatest seq."""
    return readings.groupBy("sensor_id").agg(
        F.max_by(F.struct(*[c for c in readings.columns if c != "sensor_id"]), "seq").alias("r")
    ).select("sensor_id", "r.*")


def java_double_text(x: Column) -> Column:
    """Shortest decimal text of a double that reads back to it, with a fraction digit.

    Spark's cast to string prints the shortest round-trip digits; whole
    values get '.0'. Magnitudes outside [1e-3, 1e7) use exponent notation.
    """
    s = x.cast("string")
    return (F.when(x.isNull(), F.lit("null"))
             .when(F.isnan(x), F.lit("NaN"))
             .when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0")))
             .otherwise(s))


def session_summary(readings: DataFrame, gap_ms: int = 2000) -> DataFrame:
    """Per sensor session: rows closer than ``gap_ms`` (inclusive) share a session.

    Breaks are found with the previous reading in event-time order and
    numbered with a running sum; both scans are bucketed by hour.
    """
    df = readings.withColumn("_b", F.floor(F.col("epoch_ms") / HOUR_MS))
    order = [F.col("epoch_ms"), F.col("seq")]
    prev = sequence.previous(df, ["sensor_id"], order, ["_b"], ["epoch_ms"])
    brk = F.when(F.col("prev_exists") & (F.col("epoch_ms") - F.col("prev_epoch_ms") > gap_ms), 1).otherwise(0)
    sessions = sequence.running(prev.withColumn("_brk", brk), ["sensor_id"], order, ["_b"], "_brk", "sum", "_sid")
    arrival = F.struct("recv_ts", "seq")
    return sessions.groupBy("sensor_id", "_sid").agg(
        F.min("epoch_ms").alias("session_start"), (F.max("epoch_ms") + gap_ms).alias("session_end"),
        F.count(F.lit(1)).alias("reading_count"),
        F.min_by("epoch_ms", arrival).alias("first_epoch_ms"),
        F.max_by("epoch_ms", arrival).alias("last_epoch_ms")).drop("_sid")
