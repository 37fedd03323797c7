from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import logins, marketing
from eventide.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("rows_per_batch", [50, 10_000])
def test_window_apply_profile(spark, odd, rows_per_batch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    windows = defaultdict(list)
    for r in read_table(spark, odd, "marketing_events").where("epoch_ms is not null").collect():
        windows[r.channel, r.epoch_ms // 3_600_000 * 3600].append(r)
    want = {}
    for key, rows in windows.items():
        counts = Counter(r.behavior for r in rows if r.behavior is not None)
        want[key] = len(rows), len({r.user_id for r in rows} - {None}), min(counts, key=lambda b: (-counts[b], b), default=None)
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_per_batch)
    try:
        got = marketing.window_apply_demo(spark, odd).withColumn("window_start", F.unix_seconds("window_start")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_users_of_a_busy_window_are_estimated():
    count = marketing.ChannelHour(keep=1024)
    parts = [count.part(pd.DataFrame({"behavior": "x", "user_id": [f"u{i % 50_000}" for i in range(at, at + 9000)]})) for at in range(0, 90_000, 9000)]
    out = count.result(("web", 0), reduce(count.join, parts))
    assert out["events"] == 90_000 and abs(out["users"] - 50_000) < 5000


def test_fail_bursts_join_without_a_broadcast(spark, tmp_path, capsys):
    # Made-up logins; the plan must not depend on how few they are.
    rows = [(1, "10.0.0.1", "fail", 100, 1), (1, "10.0.0.1", "fail", 101, 2), (2, "10.0.0.2", "fail", 100, 3)]
    spark.createDataFrame(rows, SCHEMAS["login_events"]).write.parquet(f"{tmp_path}/login_events.parquet")
    found = logins.login_fail_burst(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, "10.0.0.1", "fail", 100, 1, 102)]
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
