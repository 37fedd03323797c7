import pytest

from eventide.operators import windows
from eventide.plans import behavior as P
from tests.oracle import assert_same

CASES = [
    (P.hot_items, P.HOT_ITEMS_SQL),
    (P.item_window_counts, P.ITEM_WINDOW_COUNTS_SQL),
    (P.range_top_items, P.RANGE_TOP_ITEMS_SQL),
    (P.hot_items_anchored, P.HOT_ITEMS_ANCHORED_SQL),
    (P.behavior_time_bounds, P.BEHAVIOR_TIME_BOUNDS_SQL),
    (P.item_behavior_totals, P.ITEM_BEHAVIOR_TOTALS_SQL),
    (P.page_views_hourly, P.PAGE_VIEWS_HOURLY_SQL),
    (P.unique_visitors_hourly, P.UNIQUE_VISITORS_HOURLY_SQL),
    (P.running_unique_visitors, P.RUNNING_UNIQUE_VISITORS_SQL),
    (P.bucket_partition, P.BUCKET_PARTITION_SQL),
    (P.behavior_topic_publish, P.BEHAVIOR_TOPIC_PUBLISH_SQL),
    (P.item_hourly_conversion, P.ITEM_HOURLY_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", [
    (P.item_window_counts, P.ITEM_WINDOW_COUNTS_SQL), (P.hot_items, P.HOT_ITEMS_SQL), (P.hot_items_anchored, P.HOT_ITEMS_ANCHORED_SQL),
    (P.item_hourly_conversion, P.ITEM_HOURLY_CONVERSION_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_long_tables_get_more_tasks(spark, sf001, monkeypatch, job, sql):
    asked = []
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 2000)
    frame = type(spark.range(0))
    monkeypatch.setattr(frame, "repartition", lambda df, n, *by, f=frame.repartition: asked.append(n) or f(df, n, *by))
    assert_same(job(spark, sf001), sf001, sql)
    assert asked and min(asked) > 8
