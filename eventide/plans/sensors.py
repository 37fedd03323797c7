"""Jobs over sensor readings: alerts, routing, running values and event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import sensors as S
from eventide.operators.process import RisingRule, keyed_process
from eventide.operators.windows import to_timestamp_ms, with_windows
from eventide.session import scratch_path, use_utc
from eventide.sinks.files import write_split
from eventide.sinks.kv import hash_records
from eventide.sinks.jdbc import upsert_latest
from eventide.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "sensor_readings")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return S.valid(_readings(spark, folder))


_VALID = "WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))\n"


def temperature_jump(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that jump by 2 degrees or more from the sensor's previous reading."""
    return S.temperature_jump(_valid(spark, folder))


TEMPERATURE_JUMP_SQL = _VALID + """
, p AS (SELECT sensor_id, seq, temperature,
               lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temperature FROM r)
SELECT sensor_id, seq, prev_temperature, temperature FROM p
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) >= 2.0
"""


def temperature_rising(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for temperatures that keep rising for one second."""
    return S.temperature_rising(_valid(spark, folder))


def sensor_route(spark: SparkSession, folder: str) -> DataFrame:
    """Readings split into a high (above 30) and a low output, written as two folders."""
    tagged = S.route(_valid(spark, folder)).select("seq", "sensor_id", "temperature", "route")
    out = scratch_path(spark, "sensor_route")
    write_split(tagged, "route", out)
    return spark.read.parquet(out).select("seq", "sensor_id", "temperature", F.col("route").cast("string"))


SENSOR_ROUTE_SQL = _VALID + """
SELECT seq, sensor_id, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route FROM r
"""


def sensor_union(spark: SparkSession, folder: str) -> DataFrame:
    """All readings plus their routed copies with a '-high' or '-low' suffix."""
    return S.union_with_routes(_valid(spark, folder))


SENSOR_UNION_SQL = _VALID + """
SELECT sensor_id, seq, epoch_ms, temperature FROM r
UNION ALL
SELECT sensor_id || CASE WHEN temperature > 30 THEN '-high' ELSE '-low' END, seq, epoch_ms, temperature FROM r
"""


def sensor_connect_status(spark: SparkSession, folder: str) -> DataFrame:
    """High and low readings mapped into one status output."""
    return S.connect_status(_valid(spark, folder))


SENSOR_CONNECT_STATUS_SQL = _VALID + """
SELECT seq, sensor_id, temperature, CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status FROM r
"""


def running_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum temperature per sensor, one row per reading."""
    return S.running_value(_valid(spark, folder), "max", "max_so_far").select(
        "seq", "sensor_id", "temperature", "max_so_far")


RUNNING_MAX_TEMPERATURE_SQL = _VALID + """
SELECT seq, sensor_id, temperature,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_so_far
FROM r
"""


def running_sum_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of temperatures per sensor, one row per reading."""
    return S.running_value(_valid(spark, folder), "sum", "sum_so_far").select(
        "seq", "sensor_id", "temperature", "sum_so_far")


RUNNING_SUM_TEMPERATURE_SQL = _VALID + """
SELECT seq, sensor_id, temperature,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sum_so_far
FROM r
"""


def count_tumbling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum of every five consecutive readings of a sensor."""
    return S.count_tumbling_max(_valid(spark, folder))


COUNT_TUMBLING_MAX_SQL = _VALID + """
, n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM r)
SELECT sensor_id, CAST((n - 1) // 5 + 1 AS BIGINT) AS group_no, max(seq) AS last_seq,
       max(temperature) AS max_temperature
FROM n GROUP BY sensor_id, (n - 1) // 5 HAVING count(*) = 5
"""


def count_sliding_sum(spark: SparkSession, folder: str) -> DataFrame:
    """At every second reading, the sum of the sensor's latest five readings."""
    return S.count_sliding_sum(_valid(spark, folder))


COUNT_SLIDING_SUM_SQL = _VALID + """
, n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM r),
s AS (SELECT sensor_id, n, seq,
             sum(temperature) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS w
      FROM n)
SELECT sensor_id, CAST(n AS BIGINT) AS reading_no, seq, w AS window_sum FROM s WHERE n % 2 = 0
"""


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived behind a three-second bounded-disorder watermark."""
    return S.late_event_audit(_readings(spark, folder))


LATE_EVENT_AUDIT_SQL = """
WITH w AS (
  SELECT seq, sensor_id, epoch_ms,
         max(epoch_ms) OVER (ORDER BY recv_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000
           AS watermark_ms
  FROM sensor_readings
)
SELECT seq, sensor_id, epoch_ms, watermark_ms,
       coalesce(epoch_ms < watermark_ms, false) AS is_late,
       coalesce(epoch_ms - (((epoch_ms % 3000) + 3000) % 3000) + 3000 <= watermark_ms, false) AS window_closed
FROM w
"""


def _arrival_summary(windowed: DataFrame, group: list[str]) -> DataFrame:
    arrival = F.struct("recv_ts", "seq")
    return windowed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min_by("epoch_ms", arrival).alias("first_epoch_ms"),
        F.max_by("epoch_ms", arrival).alias("last_epoch_ms"))


def tumbling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and three-second window: count, first and last arrival, bounds."""
    w = with_windows(_readings(spark, folder), "epoch_ms", 3000)
    return _arrival_summary(w, ["sensor_id", "window_start", "window_end"])


_ARRIVAL = """count(*) AS reading_count, arg_min(epoch_ms, (recv_ts, seq)) AS first_epoch_ms,
       arg_max(epoch_ms, (recv_ts, seq)) AS last_epoch_ms"""

TUMBLING_SUMMARY_SQL = f"""
WITH w AS (SELECT *, epoch_ms - (((epoch_ms % 3000) + 3000) % 3000) AS ws FROM sensor_readings)
SELECT sensor_id, ws AS window_start, ws + 3000 AS window_end, {_ARRIVAL}
FROM w GROUP BY sensor_id, ws
"""


def sliding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and ten-second window sliding by three: summary plus joined keys."""
    w = with_windows(_readings(spark, folder), "epoch_ms", 10_000, 3000)
    s = _arrival_summary(w, ["sensor_id", "window_start", "window_end"])
    keys = F.array_join(F.array_repeat(F.col("sensor_id"), F.col("reading_count").cast("int")), "_")
    return s.withColumn("keys", keys)


SLIDING_SUMMARY_SQL = f"""
WITH b AS (SELECT *, epoch_ms - (((epoch_ms % 3000) + 3000) % 3000) AS hi FROM sensor_readings),
w AS (SELECT b.*, hi - 3000 * i AS ws FROM b CROSS JOIN range(0, 4) t(i) WHERE hi - 3000 * i + 10000 > epoch_ms)
SELECT sensor_id, ws AS window_start, ws + 10000 AS window_end, {_ARRIVAL},
       repeat(sensor_id || '_', CAST(count(*) - 1 AS INTEGER)) || sensor_id AS keys
FROM w GROUP BY sensor_id, ws
"""


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor session with a two-second gap: summary with start and end."""
    return S.session_summary(_readings(spark, folder))


SESSION_SUMMARY_SQL = f"""
WITH g AS (
  SELECT *, CASE WHEN epoch_ms - lag(epoch_ms) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, seq) > 2000
                 THEN 1 ELSE 0 END AS brk FROM sensor_readings
), s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY epoch_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, min(epoch_ms) AS session_start, max(epoch_ms) + 2000 AS session_end, {_ARRIVAL}
FROM s GROUP BY sensor_id, sid
"""


def tumbling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temperature per sensor and 15-second arrival-time window."""
    df = _valid(spark, folder).withColumn("_t", F.unix_micros("recv_ts"))
    w = with_windows(df, "_t", 15_000_000)
    return w.groupBy("sensor_id", "window_start").agg(F.min("temperature").alias("min_temperature")).select(
        "sensor_id", F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros(F.col("window_start") + 15_000_000).alias("window_end"), "min_temperature")


TUMBLING_MIN_SQL = _VALID + """
, w AS (SELECT *, time_bucket(INTERVAL 15 SECOND, recv_ts::TIMESTAMP) AS ws FROM r)
SELECT sensor_id, ws AS window_start, ws + INTERVAL 15 SECOND AS window_end, min(temperature) AS min_temperature
FROM w GROUP BY sensor_id, ws
"""


def sliding_argmin(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temperature per sensor in 15-second arrival windows sliding by five, with its arrival."""
    df = _valid(spark, folder).withColumn("_t", F.unix_micros("recv_ts"))
    w = with_windows(df, "_t", 15_000_000, 5_000_000)
    best = F.min(F.struct("temperature", "recv_ts", "seq")).alias("m")
    return w.groupBy("sensor_id", "window_start").agg(best).select(
        "sensor_id", F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros(F.col("window_start") + 15_000_000).alias("window_end"),
        F.col("m.temperature").alias("min_temperature"), F.col("m.recv_ts").alias("min_recv_ts"),
        F.col("m.seq").alias("min_seq"))


SLIDING_ARGMIN_SQL = _VALID + """
, b AS (SELECT *, time_bucket(INTERVAL 5 SECOND, recv_ts::TIMESTAMP) AS hi FROM r),
w AS (SELECT b.*, hi - i * INTERVAL 5 SECOND AS ws FROM b CROSS JOIN range(0, 3) t(i)),
m AS (SELECT sensor_id, ws, min((temperature, recv_ts, seq)) AS m FROM w GROUP BY sensor_id, ws)
SELECT sensor_id, ws AS window_start, ws + INTERVAL 15 SECOND AS window_end, m[1] AS min_temperature,
       m[2] AS min_recv_ts, m[3] AS min_seq FROM m
"""


def window_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's arrival numbers per one-minute window, with the list size."""
    w = with_windows(_readings(spark, folder), "epoch_ms", 60_000)
    return w.groupBy("sensor_id", "window_start", "window_end").agg(
        F.array_sort(F.collect_list("seq")).alias("seqs"), F.count(F.lit(1)).alias("reading_count"))


WINDOW_COLLECT_SQL = """
WITH w AS (SELECT *, epoch_ms - (((epoch_ms % 60000) + 60000) % 60000) AS ws FROM sensor_readings)
SELECT sensor_id, ws AS window_start, ws + 60000 AS window_end, list_sort(list(seq)) AS seqs,
       count(*) AS reading_count
FROM w GROUP BY sensor_id, ws
"""


def sensor_latest_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's latest record as a field of the hash named 'sensor'."""
    latest = S.latest_per_sensor(_readings(spark, folder))
    value = F.concat(F.lit("Sensor(id="), F.col("sensor_id"), F.lit(", timestamp="),
                     F.col("epoch_ms").cast("string"), F.lit(", temperature="),
                     S.java_double_text(F.col("temperature")), F.lit(")"))
    return hash_records(latest, "sensor", F.col("sensor_id"), value)


def sensor_latest_upsert(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Upsert each sensor's latest temperature into the relational table sensor_test."""
    readings = _valid(spark, folder).select("sensor_id", "temperature", "seq")
    return upsert_latest(spark, readings, "sensor_test", ["sensor_id"], "seq", ["temperature"], url=url)


SENSOR_LATEST_UPSERT_SQL = _VALID + """
SELECT sensor_id, arg_max(temperature, seq) AS temperature FROM r GROUP BY sensor_id
"""


def keyed_process_demo(spark: SparkSession, folder: str) -> DataFrame:
    """A user rule run per sensor in order with deadlines (see operators.process)."""
    return keyed_process(_valid(spark, folder), ["sensor_id"], "epoch_ms", ["epoch_ms", "seq"], RisingRule(1000),
                         "sensor_id string, deadline_ms bigint, temperature double")


def sensor_loss_report(spark: SparkSession, folder: str, marker: str = "sensor_hot_0001", delay_ms: int = 10_000) -> DataFrame:
    """What each sensor loses when the readings of one marker sensor alone move the stream's clock."""
    return S.loss_report(S.late_event_audit(_readings(spark, folder), delay_ms, marker=marker))


SENSOR_LOSS_REPORT_SQL = """
WITH w AS (
  SELECT *, max(CASE WHEN sensor_id = 'sensor_hot_0001' THEN epoch_ms END)
              OVER (ORDER BY recv_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm
  FROM sensor_readings
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (epoch_ms < wm) AS late,
       count(*) FILTER (epoch_ms - ((epoch_ms % 3000) + 3000) % 3000 + 3000 <= wm) AS lost,
       max(wm - epoch_ms) FILTER (epoch_ms < wm) AS max_late_ms
FROM w GROUP BY sensor_id
"""
