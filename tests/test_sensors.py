import math
import os

import pandas as pd
import pytest

from eventide.plans import sensors as P
from tests.oracle import assert_same, rows_of

CASES = [
    (P.temperature_jump, P.TEMPERATURE_JUMP_SQL),
    (P.sensor_route, P.SENSOR_ROUTE_SQL),
    (P.sensor_union, P.SENSOR_UNION_SQL),
    (P.sensor_connect_status, P.SENSOR_CONNECT_STATUS_SQL),
    (P.running_max_temperature, P.RUNNING_MAX_TEMPERATURE_SQL),
    (P.running_sum_temperature, P.RUNNING_SUM_TEMPERATURE_SQL),
    (P.count_tumbling_max, P.COUNT_TUMBLING_MAX_SQL),
    (P.count_sliding_sum, P.COUNT_SLIDING_SUM_SQL),
    (P.late_event_audit, P.LATE_EVENT_AUDIT_SQL),
    (P.tumbling_summary, P.TUMBLING_SUMMARY_SQL),
    (P.sliding_summary, P.SLIDING_SUMMARY_SQL),
    (P.session_summary, P.SESSION_SUMMARY_SQL),
    (P.tumbling_min, P.TUMBLING_MIN_SQL),
    (P.sliding_argmin, P.SLIDING_ARGMIN_SQL),
    (P.window_collect, P.WINDOW_COLLECT_SQL),
    (P.sensor_latest_upsert, P.SENSOR_LATEST_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


def rising_model(readings: pd.DataFrame, duration: int = 1000) -> list[tuple]:
    """Straight sequential reading of the rising-temperature rule."""
    ok = readings[readings.temperature.notna()].sort_values(["sensor_id", "epoch_ms", "seq"])
    out = []
    for sensor, g in ok.groupby("sensor_id", sort=False):
        prev, deadline = None, None
        for t, v in zip(g.epoch_ms, g.temperature):
            if deadline is not None and t > deadline:
                out.append((sensor, deadline, prev))
                deadline = None
            if prev is not None:
                if v > prev:
                    if deadline is None:
                        deadline = t + duration
                else:
                    deadline = None
            prev = v
        if deadline is not None:
            out.append((sensor, deadline, prev))
    return sorted(out)


@pytest.mark.parametrize("job", [P.temperature_rising, P.keyed_process_demo])
def test_rising_matches_sequential_model(spark, sf001, odd, job):
    for folder in (sf001, odd):
        pdf = pd.read_parquet(os.path.join(folder, "sensor_readings.parquet"))
        pdf = pdf[pdf.temperature.notna() & ~pdf.temperature.apply(lambda x: x is not None and math.isnan(x))]
        got = sorted(tuple(r) for r in job(spark, folder).collect())
        assert got == rising_model(pdf)


def test_rising_small_cases(spark):
    # Invented readings: a rise cancelled by a tie, a cancelled rise then one held
    # to the end of input, and chained deadlines within one run of rises
    rows = [("a", 1, 0, 10.0), ("a", 2, 500, 11.0), ("a", 3, 1200, 12.0), ("a", 4, 1300, 12.0),
            ("b", 5, 0, 5.0), ("b", 6, 100, 6.0), ("b", 7, 200, 4.0), ("b", 8, 5000, 9.0),
            ("c", 9, 0, 1.0), ("c", 10, 300, 2.0), ("c", 11, 1400, 3.0)]
    df = spark.createDataFrame(rows, "sensor_id string, seq bigint, epoch_ms bigint, temperature double")
    from eventide.operators.sensors import temperature_rising
    got = sorted(tuple(r) for r in temperature_rising(df).collect())
    assert got == [("b", 6000, 9.0), ("c", 1300, 2.0), ("c", 2400, 3.0)]


def test_latest_hash(spark, sf001):
    got = {r.field: r.value for r in P.sensor_latest_hash(spark, sf001).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "sensor_readings.parquet"))
    last = pdf.sort_values("seq").groupby("sensor_id").tail(1)
    for r in last.itertuples():
        t = r.temperature
        text = "null" if t is None or pd.isna(t) else repr(float(t))
        assert got[r.sensor_id] == f"Sensor(id={r.sensor_id}, timestamp={r.epoch_ms}, temperature={text})"
