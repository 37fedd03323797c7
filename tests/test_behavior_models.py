import collections
import os

import pandas as pd

from eventide.plans import behavior as P


def _views(folder):
    log = pd.read_parquet(os.path.join(folder, "behavior_log.parquet"))
    ok = log.behavior.notna() & (log.behavior.str.strip() == "pv") & log.epoch_s.notna()
    v = log[ok].copy()
    v["hour"] = (v.epoch_s // 3600) * 3600
    return v


def _bit(user_id: int) -> int:
    h = 0
    for ch in str(user_id):
        h = (h * 61 + ord(ch)) % (1 << 29)
    return h


def test_bitmap_counts_match_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        v = _views(folder)
        want = {int(h): len({_bit(int(u)) for u in g.user_id}) for h, g in v.groupby("hour")}
        got = {r.h: r.uv_count for r in P.unique_visitors_bitmap(spark, folder).selectExpr(
            "unix_seconds(window_start) AS h", "uv_count").collect()}
        exact = {int(h): g.user_id.nunique() for h, g in v.groupby("hour")}
        assert set(got) == set(want)
        for h, n in got.items():
            assert n == want[h] and n <= exact[h]


def test_approx_visitors_within_five_percent(spark, sf001):
    v = _views(sf001)
    exact = {int(h): g.user_id.nunique() for h, g in v.groupby("hour")}
    rows = P.unique_visitors_approx(spark, sf001).selectExpr(
        "unix_seconds(window_start) AS h", "visitors_estimate").collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.visitors_estimate - exact[r.h]) <= 0.05 * exact[r.h]


def test_leaderboard_text(spark, sf001):
    top = {(r.e, r.rank): (r.item_id, r.view_count) for r in P.hot_items(spark, sf001).selectExpr(
        "unix_micros(window_end) AS e", "rank", "item_id", "view_count").collect()}
    report = P.leaderboard_report(spark, sf001).selectExpr("unix_micros(window_end) AS e", "report")
    for r in report.limit(50).collect():
        lines = r.report.split("\n")
        assert lines[0] == "*" * 50 and lines[-2] == "*" * 50 and lines[-1] == ""
        assert lines[1].startswith("Time:") and lines[1].endswith(".999")
        for k, line in enumerate(lines[2:-2], start=1):
            item, count = top[(r.e, k)]
            assert line == f"No:{k}-->ItemId:{item}-->Count:{count}"


def test_preview_rows_come_from_the_table(spark, sf001):
    log = pd.read_parquet(os.path.join(sf001, "behavior_log.parquet"))
    table = collections.Counter(tuple(None if pd.isna(x) else x for x in r)
                                for r in log.itertuples(index=False, name=None))
    got = collections.Counter(tuple(r) for r in P.behavior_preview(spark, sf001).collect())
    assert sum(got.values()) == min(10, len(log))
    for row, n in got.items():
        assert table[row] >= n
