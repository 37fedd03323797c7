"""Details of log parsing on small made-up lines."""

import json

from eventide.functions.parsing import drop_one_cr
from eventide.operators.process import OrderTimeoutRule


def test_one_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "s string")
    assert [r[0] for r in rows.select(drop_one_cr("s")).collect()] == ["a\r", "a", "a\r\n"]


def _timeouts(events):
    """Alerts for one order whose events come in order, each followed by a long silence."""
    rule, alerts = OrderTimeoutRule(), []
    state = dict.fromkeys(rule.fields())
    for t, kind in events:
        rule.pass_time((7,), state, t, alerts.append)
        rule.event((7,), state, t, {"event_type": kind}, alerts.append)
        rule.pass_time((7,), state, t + 1_000_000, alerts.append)
        assert rule.forget(state) >= t + 7 * 86_400_000
    return alerts


def test_decided_orders_stay_decided():
    assert _timeouts([(1_000_000, "create"), (6_000_000, "create")]) == [{"order_id": 7, "deadline_epoch_s": 1900, "msg": "order timeout"}]


def test_old_payment_settles_a_late_create():
    assert not _timeouts([(0, "pay"), (48 * 3_600_000, "create")])
