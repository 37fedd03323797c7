"""Click periods, live totals, refunds and sensor losses against plain versions."""

import random
from collections import defaultdict

import pytest

from eventide.operators.periods import numbered_in_periods
from eventide.plans import ads
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def periods(rows):
    """(key, period start, number) of every (key, second, line), one after another."""
    out, last = [], {}
    for key, second, line in sorted(rows):
        start, n = last.get(key, (None, 0))
        last[key] = (start, n + 1) if start is not None and second <= start + 86_400 else (second, 1)
        out.append((key, second, line, *last[key]))
    return out


def test_periods_open_with_an_event(spark):
    draw = random.Random(1)
    rows = [(key, draw.choice([86_400, 86_401, 1, 0, 50_000]) * draw.randint(0, 60), i) for i, key in enumerate(draw.choices(range(8), k=1500))]
    # Long silences, and one event exactly a day after another.
    rows += [(9, 0, 1), (9, 86_400, 2), (9, 86_401, 3), (9, 900_000, 4), (10, -5, 5), (10, 86_395, 6), (10, 86_396, 7)]
    got = numbered_in_periods(spark.createDataFrame(rows, "key long, s long, line long"), ["key"], "s", ["s", "line"])
    assert sorted(map(tuple, got.select("key", "s", "line", "period_start_s", "n").collect())) == sorted(periods(rows))
    assert numbered_in_periods(got.limit(0).select("key", "s", "line"), ["key"], "s", ["s", "line"]).isEmpty()


def test_click_cap_periods(spark, sf001):
    passed, warnings = scratch_path(spark, "passed"), scratch_path(spark, "warnings")
    clicks = read_table(spark, sf001, "ad_clicks")
    want = defaultdict(lambda: [0, 0, 0, None])
    for (user, ad), second, _, start, n in periods([((r.user_id, r.ad_id), r.epoch_s, r.line_no) for r in clicks.collect()]):
        own = want[user, ad, start]
        own[0], own[1 if n <= 20 else 2] = own[0] + 1, own[1 if n <= 20 else 2] + 1
        own[3] = second if n == 21 else own[3]
    got = ads.click_cap_periods(spark, sf001, 20, passed, warnings)
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == dict(want)
    kept = spark.read.parquet(passed)
    assert kept.columns == clicks.columns and kept.count() == sum(w[1] for w in want.values()) and kept.exceptAll(clicks).isEmpty()
    assert spark.read.parquet(warnings).count() == sum(w[2] > 0 for w in want.values()) > 0
