"""Failed-call alerts on a stream, with per-callee state and timers.

Each callee has one pending deadline at most, and a timer fires it:

* No clock column: the real processing clock of the running stream
  (wall-clock alerts).  Deadlines are 8 s after the moment the failure is
  processed and fire on processing-time timers.  All calls of a batch are
  processed at one moment, so callees share state and timers in groups.
* ``clock_col=<column>``: a time column stands in for the clock (for replays).
  The stream needs a watermark on that column; deadlines fire on event-time
  timers when the watermark passes them, and a deadline passed by a later row
  of the same callee fires before that row is applied.

A ``fail`` sets a deadline when none is pending; any other type arriving
strictly before the deadline cancels it; a deadline that fires gives one
alert and clears the state.  State and timers live in the checkpoint
(RocksDB state store), so they survive restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Microseconds since the epoch: a pandas timestamp would be read in the session's time zone.
ALERT_SCHEMA = "call_in string, alert_us bigint"

# Groups of callees on the processing clock; a checkpoint is tied to their number.
CALLEE_GROUPS = 256


def use_rocksdb_state(spark) -> None:
    """Select the RocksDB state store, which timers and list state need."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class FailureAlertProcessor(StatefulProcessor):
    """Pending-deadline state machine of one callee; times are microseconds, timers the next millisecond."""

    def __init__(self, timeout_us: int = 8_000_000):
        self.timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.deadline = handle.getValueState("deadline", StructType([StructField("us", LongType())]))

    def _alert(self, key, us: int) -> pd.DataFrame:
        return pd.DataFrame({"call_in": [key[0]], "alert_us": [us]})

    @staticmethod
    def _timer(us: int) -> int:
        return -(-us // 1000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        pdf = pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")
        pending = self.deadline.get()[0] if self.deadline.exists() else None
        out = []
        for t, is_fail in zip(pdf["clock_us"].tolist(), pdf["is_fail"].tolist()):
            if pending is not None and t >= pending:
                # The deadline passed before this row: it fires first.
                out.append(self._alert(key, pending))
                self.handle.deleteTimer(self._timer(pending))
                pending = None
            if is_fail:
                if pending is None:
                    pending = t + self.timeout_us
                    self.handle.registerTimer(self._timer(pending))
            elif pending is not None:
                self.handle.deleteTimer(self._timer(pending))
                pending = None
        if pending is None:
            self.deadline.clear()
        else:
            self.deadline.update((pending,))
        if out:
            yield pd.concat(out, ignore_index=True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.deadline.exists():
            us = self.deadline.get()[0]
            self.deadline.clear()
            yield self._alert(key, us)

    def close(self) -> None:
        pass


class WallClockAlertProcessor(StatefulProcessor):
    """Pending deadlines of a group of callees on the processing clock.

    Whatever the number of a callee's calls in a batch, the last failure and
    the last other call decide what is pending after it, as all of them have
    the same time.  A batch sets one deadline, so a group needs one timer for it.
    """

    def __init__(self, timeout_us: int = 8_000_000):
        self.timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", StructType([StructField("call_in", StringType()),
                                                                  StructField("us", LongType())]))

    def _split_due(self, now_us: int) -> tuple[pd.DataFrame, dict[str, int]]:
        """Alerts of the deadlines that have passed, and the deadlines that have not."""
        pending = dict(self.pending.get())
        due = [(callee, us) for callee, us in pending.items() if us <= now_us]
        return (pd.DataFrame(due, columns=["call_in", "alert_us"]),
                {callee: us for callee, us in pending.items() if us > now_us})

    def _store(self, pending: dict[str, int]) -> None:
        if pending:
            self.pending.put(list(pending.items()))
        else:
            self.pending.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        due, pending = self._split_due(now_ms * 1000)
        last = None
        for pdf in rows:
            found = pdf.groupby(["call_in", "is_fail"], sort=False)["seq"].max()
            last = found if last is None else pd.concat([last, found]).groupby(level=[0, 1], sort=False).max()
        is_fail = last.index.get_level_values("is_fail").to_numpy(dtype=bool)
        others = last[~is_fail].droplevel("is_fail").to_dict()
        for callee in others:
            pending.pop(callee, None)
        deadline = now_ms * 1000 + self.timeout_us
        for callee, seq in last[is_fail].droplevel("is_fail").items():
            if callee not in pending and (callee not in others or seq > others[callee]):
                pending[callee] = deadline
        if deadline in pending.values():
            self.handle.registerTimer(-(-deadline // 1000))
        self._store(pending)
        if len(due):
            yield due

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due, pending = self._split_due(timerValues.getCurrentProcessingTimeInMs() * 1000)
        if len(due):
            self._store(pending)
            yield due

    def close(self) -> None:
        pass


def failure_alerts_stream(calls: DataFrame, clock_col: str | None = None, timeout_s: int = 8,
                          watermark_delay: str = "10 seconds") -> DataFrame:
    """Alerts (``call_in, alert_ts``) from a stream of calls; run it in append or update mode.

    With ``clock_col`` unset the real processing clock drives the alerts.
    """
    rows = calls.filter(F.col("call_in").isNotNull() & F.col("call_type").isNotNull())
    is_fail = (F.col("call_type") == "fail").alias("is_fail")
    if clock_col is None:
        group = F.pmod(F.hash("call_in"), F.lit(CALLEE_GROUPS)).alias("callee_group")
        grouped = rows.select(group, "call_in", "seq", is_fail).groupBy("callee_group")
        processor, mode = WallClockAlertProcessor(timeout_s * 1_000_000), "ProcessingTime"
    else:
        grouped = (rows.withWatermark(clock_col, watermark_delay)
                   .select("call_in", "seq", clock_col, F.unix_micros(F.col(clock_col)).alias("clock_us"), is_fail)
                   .groupBy("call_in"))
        processor, mode = FailureAlertProcessor(timeout_s * 1_000_000), "EventTime"
    alerts = grouped.transformWithStateInPandas(processor, ALERT_SCHEMA, "append", mode)
    return alerts.select("call_in", F.timestamp_micros("alert_us").alias("alert_ts"))
