"""User-supplied processing: ordered stateful rules per key, and functions per window.

These are the escape hatch for logic that built-in expressions cannot state.
``keyed_process`` hash-partitions by key and sorts each partition by key and
order, then streams the sorted rows through the rule in Arrow batches; only
one key's state is held at a time, so memory does not grow with a key's
history. ``window_apply`` runs a pandas function over windows part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package


class Rule:
    """A stateful rule over one key's events in order of time, for tables and streams alike.

    The state is a dict with the fields of ``state`` (a schema as DDL text), all null
    at first. ``event`` applies a row (a dict) at time ``t`` and may call ``emit`` with
    a dict. A rule that waits names the time in ``deadline``; ``fire`` is called once
    events later than it are known to be next, or none are left. Past ``forget``,
    a stream drops the key's state. Times are epoch milliseconds.
    """

    state: str

    def event(self, key: tuple, state: dict, t: int, row: dict, emit: Callable[[dict], None]) -> None:
        raise NotImplementedError

    def deadline(self, state: dict) -> int | None:
        return None

    def fire(self, key: tuple, state: dict, emit: Callable[[dict], None]) -> None:
        return None

    def forget(self, state: dict) -> int | None:
        return None

    def pass_time(self, key: tuple, state: dict, t: float, emit: Callable[[dict], None]) -> None:
        """Fire every deadline before ``t``."""
        while (due := self.deadline(state)) is not None and due < t:
            self.fire(key, state, emit)

    def fields(self) -> list[str]:
        return fields(self.state)


def fields(schema: str) -> list[str]:
    """The column names of a schema given as DDL text."""
    return [field.split()[0] for field in schema.split(",")]


class RisingRule(Rule):
    """A rise sets a deadline ``duration`` ms later; a reading that doesn't rise cancels it.

    A deadline reports the latest reading before it.
    """

    state = "previous double, due bigint"

    def __init__(self, duration: int = 1000, value: str = "temperature"):
        self.duration, self.value = duration, value

    def event(self, key, state, t, row, emit):
        before, state["previous"] = state["previous"], row[self.value]
        if before is None or row[self.value] <= before:
            state["due"] = None
        elif state["due"] is None:
            state["due"] = t + self.duration

    def deadline(self, state):
        return state["due"]

    def fire(self, key, state, emit):
        emit({"sensor_id": key[0], "deadline_ms": state["due"], "temperature": state["previous"]})
        state["due"] = None


class FailPairRule(Rule):
    """Two failures of a user that follow each other less than ``within`` ms apart."""

    state = "failed boolean, at bigint, line_no bigint"

    def __init__(self, within: int = 2000):
        self.within = within

    def event(self, key, state, t, row, emit):
        fail = row["event_type"] == "fail"
        if fail and state["failed"] and t - state["at"] < self.within:
            emit({"user_id": key[0], "epoch_s": t // 1000, "event_type": "fail", "line_no": row["line_no"], "first_line_no": state["line_no"]})
        state.update(failed=fail, at=t, line_no=row["line_no"])

    def forget(self, state):
        return state["at"] + self.within


class OrderTimeoutRule(Rule):
    """An order's first create sets a deadline, and a payment up to it settles the order.

    ``memory`` ms after an order's last event it is forgotten; until then events sent again change nothing.
    """

    state = "due bigint, settled boolean, at bigint"

    def __init__(self, timeout: int = 900_000, memory: int = 7 * 86_400_000):
        self.timeout, self.memory = timeout, memory

    def event(self, key, state, t, row, emit):
        state["at"] = t
        if row["event_type"] == "pay":
            state["settled"] = True
        elif state["due"] is None:
            state["due"] = t + self.timeout

    def deadline(self, state):
        return None if state["settled"] else state["due"]

    def fire(self, key, state, emit):
        emit({"order_id": key[0], "deadline_epoch_s": state["due"] // 1000, "msg": "order timeout"})
        state["settled"] = True

    def forget(self, state):
        return state["at"] + self.memory


class ClickCapRule(Rule):
    """The first ``limit`` clicks of a user on an ad pass each UTC day; the next one gives a warning. The day ends the key."""

    state = "clicks bigint, until bigint"

    def __init__(self, limit: int = 100):
        self.limit = limit

    def event(self, key, state, t, row, emit):
        state.update(clicks=(state["clicks"] or 0) + 1, until=(key[2] + 1) * 86_400_000)
        if state["clicks"] <= self.limit + 1:
            outcome = "passed" if state["clicks"] <= self.limit else "warning"
            emit({"outcome": outcome, "user_id": key[0], "ad_id": key[1], "province": row["province"], "epoch_s": t // 1000})

    def forget(self, state):
        return state["until"]


def keyed_process(df: DataFrame, keys: Sequence[str], time_ms: str, order: Sequence[str], rule: Rule, schema: str) -> DataFrame:
    """Run ``rule`` over each key's rows in ``order``, which begins with ``time_ms``; returns what it emits as ``schema``.

    Rows are hash-partitioned by key and sorted within partitions (Spark's
    external sort spills), then read in order by one Python worker per
    partition. ``streaming.stateful.ordered_process`` runs the same rule on a stream.
    """
    ship_package(df.sparkSession)
    keys, columns, out_cols = list(keys), df.columns, fields(schema)
    parted = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, out = None, {}, []
        for pdf in batches:
            for row in pdf[columns].to_dict("records"):
                key = tuple(row[k] for k in keys)
                if key != current:
                    if current is not None:
                        rule.pass_time(current, state, float("inf"), out.append)
                    current, state = key, dict.fromkeys(rule.fields())
                rule.pass_time(key, state, row[time_ms], out.append)
                rule.event(key, state, row[time_ms], row, out.append)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=out_cols)
                out = []
        if current is not None:
            rule.pass_time(current, state, float("inf"), out.append)
        if out:
            yield pd.DataFrame(out, columns=out_cols)

    return parted.mapInPandas(run, schema)


class WindowFunction:
    """A function of all rows of a window, made of parts that merge, so that a busy window never sits in one frame.

    ``part`` sums up some rows (a DataFrame) as a dict with the fields of ``fields``, a
    schema as DDL text; ``join`` merges two such dicts; ``result`` turns the last one into
    an output row. How the rows are cut into parts must not matter.
    """

    fields: str

    def part(self, rows: pd.DataFrame) -> dict:
        raise NotImplementedError

    def join(self, a: dict, b: dict) -> dict:
        raise NotImplementedError

    def result(self, key: tuple, part: dict) -> dict:
        raise NotImplementedError


#: Groups that the parts of one window are merged in before they meet.
SHARES = 64


def window_apply(df: DataFrame, time_col: str, size: int, fn: WindowFunction, schema: str, keys: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to all rows of each tumbling window (and key).

    ``time_col`` is an integer epoch; rows without a time are left out. The key passed to
    ``fn.result`` is ``(*keys, window_start)``. With no keys the windows are global.
    """
    ship_package(df.sparkSession)
    start = F.col(time_col) - F.pmod(F.col(time_col), F.lit(size))
    rows = df.where(F.col(time_col).isNotNull()).withColumn("window_start", start)
    names, kinds, own = [*keys, "window_start"], dict(rows.dtypes), fields(fn.fields)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            found = [[*(None if pd.isna(k) else k for k in key), (task + number) % SHARES, *map(fn.part(group).get, own)]
                     for key, group in batch.groupby(names, dropna=False, sort=False)]
            yield pd.DataFrame(found, columns=[*names, "share", *own])

    def merged(group: pd.DataFrame) -> dict:
        return reduce(fn.join, group[own].to_dict("records"))

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, *map(merged(group).get, own)]], columns=[*names, "share", *own])

    def finish(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([fn.result(key, merged(group))], columns=fields(schema))

    partial = ", ".join([*(f"{c} {kinds[c]}" for c in names), "share int", fn.fields])
    shares = rows.mapInPandas(parts, partial).groupBy(*names, "share").applyInPandas(merge, partial)
    return shares.groupBy(*names).applyInPandas(finish, schema)
