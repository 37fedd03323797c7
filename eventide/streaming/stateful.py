"""Rules over one key's events in order, on a stream.

Spark does not order a key's rows within or across micro-batches. Rows are
therefore kept per key in state and released in order once the event-time
watermark has passed them, which is exactly when no earlier row can still
arrive. Released rows go through the same rule as in batch, see
``operators.process``. The state holds each key's rows within the disorder bound
and the rule's few typed fields, until the rule says that they can be forgotten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from eventide.operators.process import Rule, fields
from eventide.session import ship_package

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OrderedRule(StatefulProcessor):
    """Holds rows back until the watermark has passed them, then feeds them to the rule by ``order``, key by key.

    One state entry holds the keys of a share: each access to state costs a call to the
    JVM, which per key would take far longer than the rule itself.
    """

    def __init__(self, rule: Rule, keys: str, columns: str, time_ms: str, order: Sequence[str], schema: str) -> None:
        self.rule, self.keys, self.columns, self.schema = rule, keys, columns, schema
        self.time_ms, self.order = time_ms, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", f"{self.keys}, {self.columns}")
        self.known = handle.getListState("known", f"{self.keys}, {self.rule.state}")
        self.width, self.names, self.out = len(fields(self.keys)), fields(self.columns), fields(self.schema)
        self.at, *by = [self.width + self.names.index(c) for c in (self.time_ms, *self.order)]
        self.place = itemgetter(*by)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        first = next(rows)
        pick = itemgetter(*map(first.__fields__.index, [*fields(self.keys), *self.names]))
        new = [pick(row) for row in chain([first], rows)]
        self.waiting.appendList(new)
        self.handle.registerTimer(max(min(row[self.at] for row in new), timerValues.getCurrentWatermarkInMs()) + 1)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo) -> Iterator[Row]:
        now, out = timerValues.getCurrentWatermarkInMs(), []
        ready, later, before = defaultdict(list), [], list(self.known.get())
        for row in self.waiting.get():
            (ready[row[:self.width]] if row[self.at] < now else later).append(row)
        states = {row[:self.width]: dict(zip(self.rule.fields(), row[self.width:])) for row in before}
        awaited, wake, kept = {row[:self.width] for row in later}, [row[self.at] for row in later], []
        for own in dict.fromkeys([*states, *ready]):
            state = states.get(own) or dict.fromkeys(self.rule.fields())
            for row in sorted(ready.get(own, ()), key=self.place):
                self.rule.pass_time(own, state, row[self.at], out.append)
                self.rule.event(own, state, row[self.at], dict(zip(self.names, row[self.width:])), out.append)
            self.rule.pass_time(own, state, now, out.append)
            due, end = self.rule.deadline(state), self.rule.forget(state)
            if own in awaited or due is not None or end is None or end >= now:
                kept.append((*own, *(state[c] for c in self.rule.fields())))
                wake += [t for t in (due, end) if t is not None]
        if ready:
            self.waiting.put(later) if later else self.waiting.clear()
        if kept != before:
            self.known.put(kept) if kept else self.known.clear()
        if wake:
            self.handle.registerTimer(max(min(wake), now) + 1)
        return map(Row(*self.out), *zip(*([r[c] for c in self.out] for r in out))) if out else iter(())


#: Shares that the keys are dealt to. A job's checkpoint depends on it.
SHARES = 1024


def ordered_process(stream: DataFrame, keys: Sequence[str], time_ms: str, order: Sequence[str], rule: Rule,
                    schema: str, columns: str) -> DataFrame:
    """Apply ``rule`` per key to rows in ``order`` once the watermark passes ``time_ms``.

    ``stream`` must carry a watermark; ``time_ms`` is the row's event time in
    epoch milliseconds. ``columns`` are those the rule reads, as DDL text. Output
    rows follow ``schema`` and are appended as they are decided. The state is
    kept in RocksDB, on the executors' disks and in the checkpoint.
    """
    spark = stream.sparkSession
    ship_package(spark)
    spark.conf.set(STORE, ROCKSDB)
    kinds = dict(stream.dtypes)
    held = OrderedRule(rule, ", ".join(f"{c} {kinds[c]}" for c in keys), columns, time_ms, list(order), schema)
    shares = stream.withColumn("share", F.pmod(F.hash(*keys), F.lit(SHARES)))
    return shares.groupBy("share").transformWithState(held, schema, "append", "eventtime")
