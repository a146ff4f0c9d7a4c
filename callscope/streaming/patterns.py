"""Runs of consecutive events per key on a stream, in event-time order.

Rows of a key arrive out of order, so they are held in list state until the
watermark has passed their event time: no earlier row can arrive after that
(later ones are dropped as late by Spark).  When an event-time timer fires,
the settled rows are taken in the order of (event time, id), after what is
kept of earlier ones.  Every match is emitted once, when its last row settles.
Choose the watermark delay larger than the disorder of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StructField, StructType


class SettledEventsProcessor(StatefulProcessor):
    """Holds the events of a key until their order is settled, then passes them to ``settle``."""

    def __init__(self, flags: list[str], time_unit_ms: int, key_name: str):
        self.columns = ["id", "t", *flags]
        self.unit = time_unit_ms
        self.key_name = key_name

    def events_schema(self) -> StructType:
        types = [LongType()] * 2 + [BooleanType()] * (len(self.columns) - 2)
        return StructType([StructField(name, of) for name, of in zip(self.columns, types)])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.events_schema())

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            values = [(int(r[0]), int(r[1]), *[bool(x) for x in r[2:]])
                      for r in pdf[self.columns].itertuples(index=False)]
            self.buffer.appendList(values)
            for t in sorted({v[1] for v in values}):
                self.handle.registerTimer(t * self.unit)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        held = list(self.buffer.get())
        settled = sorted((tuple(r) for r in held if r[1] * self.unit < watermark), key=lambda r: (r[1], r[0]))
        if not settled:
            return
        waiting = [r for r in held if r[1] * self.unit >= watermark]
        self.buffer.clear()
        if waiting:
            self.buffer.put(waiting)
        found = self.settle(settled)
        if found:
            yield pd.DataFrame([[key[0], *row] for row in found], columns=[self.key_name, *self.result_columns])

    def close(self) -> None:
        pass


class ConsecutiveRunProcessor(SettledEventsProcessor):
    """Match ``k`` consecutive settled rows of a key that meet the steps in turn; keeps the last ``k - 1``."""

    def __init__(self, k: int, within: int, time_unit_ms: int = 1000, key_name: str = "key"):
        super().__init__([f"p{i}" for i in range(k)], time_unit_ms, key_name)
        self.k = k
        self.within = within
        self.result_columns = [f"id{i}" for i in range(k)] + [f"t{i}" for i in range(k)]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.tail = handle.getListState("tail", self.events_schema())

    def settle(self, settled: list[tuple]) -> list[list]:
        tail = list(self.tail.get())
        seq = tail + settled
        out = []
        for end in range(max(len(tail), self.k - 1), len(seq)):
            # A match ends at a newly settled row; earlier ones were emitted before.
            run = seq[end - self.k + 1:end + 1]
            if all(run[i][2 + i] for i in range(self.k)) and run[-1][1] - run[0][1] < self.within:
                out.append([r[0] for r in run] + [r[1] for r in run])
        self.tail.clear()
        keep = seq[-(self.k - 1):] if self.k > 1 else []
        if keep:
            self.tail.put(keep)
        return out


class ClosedRunProcessor(SettledEventsProcessor):
    """Match a run of repeated events and the event that closes it.

    Of a run only its length, its first time and its last ``least`` times are
    kept, however long it gets.
    """

    def __init__(self, least: int, within: int, time_unit_ms: int = 1000, key_name: str = "key"):
        super().__init__(["repeated", "closing"], time_unit_ms, key_name)
        self.least = least
        self.within = within
        self.result_columns = ["closed_by", "closed_at", "n_events", "first_at"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        names = ["n_events", "first_at", *[f"last{i}" for i in range(self.least)]]
        self.run = handle.getValueState("run", StructType([StructField(n, LongType()) for n in names]))

    def settle(self, settled: list[tuple]) -> list[list]:
        n_events, first, *last = self.run.get() if self.run.exists() else [0, 0, *[0] * self.least]
        out, before = [], None
        for event_id, at, repeated, closing in settled:
            if event_id == before:
                continue  # a copy: it has the same time, so it settles together with the first one
            before = event_id
            if repeated:
                n_events, first, last = n_events + 1, first if n_events else at, [*last[1:], at]
                continue
            if closing and n_events >= self.least and at - last[0] < self.within:
                out.append([event_id, at, n_events, first])
            n_events = 0
        if n_events:
            self.run.update((n_events, first, *last))
        else:
            self.run.clear()
        return out


def _settling_events(events: DataFrame, key: str, time_col: str, id_col: str, flags: dict[str, Column],
                     time_unit_ms: int, max_disorder: str) -> DataFrame:
    return (events.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .withColumn("__ts", F.timestamp_millis(F.col(time_col) * F.lit(time_unit_ms)))
            .withWatermark("__ts", max_disorder)
            .select(key, "__ts", F.col(id_col).alias("id"), F.col(time_col).alias("t"),
                    *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()]))


def consecutive_runs_stream(events: DataFrame, key: str, time_col: str, id_col: str,
                            steps: list[Column], within: int, time_unit_ms: int,
                            max_disorder: str) -> DataFrame:
    """Runs of ``len(steps)`` consecutive events per key on a stream (append mode).

    ``time_col`` is a number of ``time_unit_ms`` milliseconds (seconds: 1000).
    Returns the key and ``id{i}``, ``t{i}`` for each step i from 0.
    """
    k = len(steps)
    rows = _settling_events(events, key, time_col, id_col, {f"p{i}": s for i, s in enumerate(steps)},
                            time_unit_ms, max_disorder)
    schema = ", ".join([f"`{key}` string"] + [f"id{i} bigint" for i in range(k)]
                       + [f"t{i} bigint" for i in range(k)])
    return rows.groupBy(key).transformWithStateInPandas(
        ConsecutiveRunProcessor(k, within, time_unit_ms, key), schema, "append", "EventTime")


def login_break_ins_stream(logins: DataFrame, least: int = 3, within_s: int = 10,
                           max_disorder: str = "5 minutes") -> DataFrame:
    """Successful logins that end a rapid run of failed ones, on a stream (append mode).

    Gives the rows of ``sequences.login_break_ins``, each when the watermark
    has passed the successful login.
    """
    flags = {"repeated": F.col("event_type") == "fail", "closing": F.col("event_type") == "success"}
    found = (_settling_events(logins, "user_name", "event_time", "id", flags, 1000, max_disorder).groupBy("user_name")
             .transformWithStateInPandas(ClosedRunProcessor(least, within_s, 1000, "user_name"),
                                         "user_name string, closed_by bigint, closed_at bigint, n_events bigint, "
                                         "first_at bigint", "append", "EventTime"))
    return found.select(F.col("closed_by").alias("success_id"), "user_name", F.col("closed_at").alias("success_time"),
                        F.col("n_events").alias("n_failures"), F.col("first_at").alias("first_failure_time"))


def failed_login_runs_stream(logins: DataFrame, within_s: int = 10,
                             steps: list[Column] | None = None,
                             max_disorder: str = "5 minutes") -> DataFrame:
    """Failed-login runs on a stream of login events (append mode)."""
    steps = steps or [F.col("event_type") == "fail"] * 3
    k = len(steps)
    matched = consecutive_runs_stream(logins, "user_name", "event_time", "id", steps, within_s,
                                      1000, max_disorder)
    names = ["first", "second", "third"] + [f"step{i}" for i in range(4, k + 1)]
    return matched.select("user_name",
                          *[F.col(f"id{i}").alias(f"{names[i]}_id") for i in range(k)],
                          *[F.col(f"t{i}").alias(f"{names[i]}_time") for i in range(k)])


def failed_call_runs_stream(calls: DataFrame, within_ms: int = 10_000,
                            max_disorder: str = "5 minutes") -> DataFrame:
    """Three consecutive failed calls of a caller within ``within_ms`` on a stream."""
    steps = [F.col("call_type") == "fail"] * 3
    matched = consecutive_runs_stream(calls, "call_out", "call_time", "seq", steps, within_ms,
                                      1, max_disorder)
    return matched.select("call_out", F.col("id0").alias("first_seq"), F.col("id1").alias("second_seq"),
                          F.col("id2").alias("third_seq"), F.col("t0").alias("first_time"),
                          F.col("t2").alias("third_time"))
