"""Event-time window counts on a stream with the per-row watermark rule.

Spark's own watermark moves once per micro-batch, so it cannot judge every
arriving row against the largest event time seen before that row.  This
processor runs inside ``foreachBatch``: for each micro-batch it replays the
per-row watermark (carrying the largest event time of earlier batches),
adds the accepted rows to the open windows, emits what the windows emit, and
stores the open windows and the carried maximum as the state of that batch.

With allowed lateness a window *fires* once when the watermark passes its
last millisecond (emitting its on-time count), then accepts late rows for
the lateness period, emitting a *correction* with the new total for each
one, and is dropped when the lateness has passed.  Rows refused by every
window they belong to can be written to a separate late-row output.

Outputs are Parquet tables partitioned by ``batch_id``, written with overwrite
per batch, so a batch retried after a failure replaces its own results and
nothing is counted twice.  Of the state the last ``KEPT_STATES`` versions are
kept: each replaces the oldest one, never the one that a retried batch starts
from.  The state table can be read directly for inspection.  Keep the folders
on shared storage next to the stream's checkpoint.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators.ordered import (bucket_stats, buckets_from_stats, prefix_max_before,
                                         rows_per_bucket_setting, running_count)
from callscope.operators.windows import assign_windows

# Versions of the state that are kept, at least 2.
KEPT_STATES = 3

_STATE_SCHEMA = ("kind string, sid string, w_start bigint, w_end bigint, n bigint, "
                 "n_late bigint, fired boolean")

_OUT_COLS = ["sid", "w_start", "w_end", "n", "n_late", "kind", "seq"]


class _StateTable:
    """The state after each of the last batches, in ``KEPT_STATES`` folders that take turns."""

    def __init__(self, path: str):
        self.path = path
        # (batch id, folder) of the last version written by this object.
        self.last: tuple[int, str] | None = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest version written for a batch before ``batch_id``, if any."""
        if batch_id == 0:
            return None
        if self.last is not None and self.last[0] == batch_id - 1:
            return spark.read.parquet(self.last[1]).drop("batch_id")
        try:
            versions = spark.read.parquet(self.path).drop("turn")
        except AnalysisException:
            return None
        newest = versions.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("b")).first()["b"]
        return None if newest is None else versions.filter(F.col("batch_id") == newest).drop("batch_id")

    def write(self, state: DataFrame, batch_id: int) -> None:
        folder = os.path.join(self.path, f"turn={batch_id % KEPT_STATES}")
        state.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(folder)
        self.last = (batch_id, folder)


class ExactWindowCounts:
    """``foreachBatch`` function counting rows per station and window.

    ``output_path`` receives every emission: ``kind`` is ``fired`` (the
    on-time count, once per window) or ``corrected`` (the new total after the
    late row ``seq``).  ``results`` gives the fired counts and
    ``final_counts`` the totals after all corrections.  Call ``flush`` at the
    end of a bounded input to fire the windows still open.
    """

    def __init__(self, state_path: str, output_path: str, size_ms: int = 5000,
                 slide_ms: int | None = None, delay_ms: int = 3000, lateness_ms: int = 0,
                 late_path: str | None = None, time_col: str = "call_time",
                 order_col: str = "seq", key: str = "sid"):
        self.state_path = state_path
        self.output_path = output_path
        self.size_ms = size_ms
        self.slide_ms = slide_ms or size_ms
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms
        self.late_path = late_path
        self.time_col = time_col
        self.order_col = order_col
        self.key = key
        self._state = _StateTable(state_path)

    def _write(self, df: DataFrame, path: str, tag: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={tag}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self._process(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        prev = self._state.before(spark, batch_id)
        carry = None
        open_windows = None
        if prev is not None:
            prev = prev.persist()
            m = prev.filter(F.col("kind") == "max").select("n").first()
            carry = None if m is None else m["n"]
            open_windows = prev.filter(F.col("kind") == "window").select(
                "sid", "w_start", "w_end", "n", "n_late", "fired")
        rows = batch.filter(F.col(self.time_col).isNotNull()).select(
            F.col(self.key).alias("sid"), F.col(self.order_col).alias("seq"),
            F.col(self.time_col).alias("call_time"))
        stats = rows.agg(*bucket_stats("seq"), F.max("call_time").alias("__max")).first()
        buckets = buckets_from_stats("seq", stats["__q"], int(stats["__n"]),
                                     rows_per_bucket_setting(rows),
                                     spark.sparkContext.defaultParallelism)
        timed = prefix_max_before(rows, "seq", "call_time", "__m", buckets=buckets)
        seen = F.greatest(F.col("__m"), F.lit(carry).cast("bigint"))
        timed = timed.withColumn("wm", seen - F.lit(self.delay_ms))
        last = F.col("w_end") - F.lit(1)
        windowed = (assign_windows(timed.filter(F.col("sid").isNotNull()), self.size_ms, self.slide_ms)
                    .withColumn("counted", F.col("wm").isNull()
                                | (F.col("wm") < last + F.lit(self.lateness_ms)))
                    .withColumn("late", F.col("wm").isNotNull() & (F.col("wm") >= last)))
        if self.late_path:
            refused = windowed.groupBy("seq").agg(F.max(F.col("counted").cast("int")).alias("c"))
            late_rows = batch.join(refused.filter(F.col("c") == 0).select(
                F.col("seq").alias(self.order_col)), self.order_col, "left_semi")
            self._write(late_rows, self.late_path, str(batch_id))
        counted = windowed.filter("counted")
        per_window = counted.groupBy("sid", "w_start", "w_end").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"))
        if open_windows is None:
            merged = per_window.withColumn("fired", F.lit(False))
            before = None
        else:
            merged = (open_windows.unionByName(per_window.withColumn("fired", F.lit(False)))
                      .groupBy("sid", "w_start", "w_end")
                      .agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"),
                           F.max("fired").alias("fired")))
            before = open_windows.select("sid", "w_start", F.col("n").alias("n_before"))
        maxes = [v for v in (carry, stats["__max"]) if v is not None]
        new_max = max(maxes) if maxes else None
        if new_max is None:
            fire_now, final_now = F.lit(False), F.lit(False)
        else:
            wm_now = F.lit(new_max - self.delay_ms)
            fire_now = ~F.col("fired") & (wm_now >= last)
            final_now = wm_now >= last + F.lit(self.lateness_ms)
        merged = merged.withColumn("fire_now", fire_now).withColumn("final_now", final_now).persist()
        # A window whose first rows are already late has no on-time firing.
        emissions = merged.filter(F.col("fire_now") & (F.col("n") > F.col("n_late"))).select(
            "sid", "w_start", "w_end", (F.col("n") - F.col("n_late")).alias("n"),
            F.lit(0).cast("bigint").alias("n_late"), F.lit("fired").alias("kind"),
            F.lit(None).cast("bigint").alias("seq"))
        if self.lateness_ms > 0:
            emissions = emissions.unionByName(self._corrections(counted, before))
        self._write(emissions.select(*_OUT_COLS), self.output_path, str(batch_id))
        state = merged.filter(~F.col("final_now")).select(
            F.lit("window").alias("kind"), "sid", "w_start", "w_end", "n", "n_late",
            (F.col("fired") | F.col("fire_now")).alias("fired"))
        if new_max is not None:
            state = state.unionByName(spark.createDataFrame(
                [("max", None, None, None, int(new_max), None, None)], _STATE_SCHEMA))
        self._state.write(state, batch_id)
        merged.unpersist()
        if prev is not None:
            prev.unpersist()

    def _corrections(self, counted: DataFrame, before: DataFrame | None) -> DataFrame:
        """The total after each late-accepted row: earlier batches plus this batch so far."""
        running = running_count(counted.select("sid", "w_start", "w_end", "seq", "late"),
                                ["sid", "w_start"], ["seq"], "__k")
        late = running.filter("late")
        if before is not None:
            late = late.join(before, ["sid", "w_start"], "left")
        else:
            late = late.withColumn("n_before", F.lit(None).cast("bigint"))
        total = F.coalesce(F.col("n_before"), F.lit(0)) + F.col("__k")
        return late.select("sid", "w_start", "w_end", total.alias("n"),
                           F.lit(None).cast("bigint").alias("n_late"),
                           F.lit("corrected").alias("kind"), "seq")

    def flush(self, spark: SparkSession) -> None:
        """End of input: every window not yet fired fires with its on-time count."""
        prev = self._state.before(spark, 1 << 62)
        if prev is not None:
            pending = prev.filter((F.col("kind") == "window") & ~F.col("fired")
                                  & (F.col("n") > F.col("n_late"))).select(
                "sid", "w_start", "w_end", (F.col("n") - F.col("n_late")).alias("n"),
                F.lit(0).cast("bigint").alias("n_late"), F.lit("fired").alias("kind"),
                F.lit(None).cast("bigint").alias("seq"))
            self._write(pending, self.output_path, "end")

    def _emissions(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output_path).drop("batch_id")

    def results(self, spark: SparkSession) -> DataFrame:
        """On-time counts of every fired window, across runs (``sid, window_start, window_end, n``)."""
        fired = self._emissions(spark).filter(F.col("kind") == "fired")
        return fired.select(F.col("sid").alias(self.key),
                            F.timestamp_millis("w_start").alias("window_start"),
                            F.timestamp_millis("w_end").alias("window_end"), "n")

    def final_counts(self, spark: SparkSession) -> DataFrame:
        """Per window, the total after all corrections and the number of late-accepted rows."""
        e = self._emissions(spark)
        return (e.groupBy("sid", "w_start", "w_end")
                .agg(F.max("n").alias("n"), F.count_if(F.col("kind") == "corrected").alias("n_late"))
                .select(F.col("sid").alias(self.key),
                        F.timestamp_millis("w_start").alias("window_start"),
                        F.timestamp_millis("w_end").alias("window_end"), "n", "n_late"))

    def corrections(self, spark: SparkSession) -> DataFrame:
        """Every corrected total, with the late row that caused it."""
        c = self._emissions(spark).filter(F.col("kind") == "corrected")
        return c.select(F.col("sid").alias(self.key),
                        F.timestamp_millis("w_start").alias("window_start"),
                        F.timestamp_millis("w_end").alias("window_end"), "seq", "n")


def start_window_counts(calls: DataFrame, state_path: str, output_path: str, checkpoint: str,
                        trigger_interval: str = "5 seconds", available_now: bool = False,
                        **settings) -> StreamingQuery:
    """Count calls per station and window from a stream; restart with the same folders to continue.

    Consumed input is committed every ``trigger_interval``.  ``settings`` are
    those of ``ExactWindowCounts``, whose ``results`` read the output.  Files of
    one batch may arrive in any order, but batches must follow ``seq``.
    """
    counter = ExactWindowCounts(state_path, output_path, **settings)
    writer = calls.writeStream.foreachBatch(counter).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": trigger_interval}
    return writer.trigger(**trigger).start()


class ExactWindowMeasures:
    """``foreachBatch`` function for value windows with the per-row watermark rule.

    ``measure`` is ``"success_duration"`` (``sd``, the sum of durations of
    entered successful rows, null when all are null) or ``"longest_call"``
    (the entered successful call with the largest duration, the larger
    ``seq`` on ties).  Rows of every type advance the watermark.  Each window
    is emitted once, when no later row can enter it; ``flush`` emits the rest
    at the end of a bounded input.  State and output are written per batch id
    as in ``ExactWindowCounts``.
    """

    _CALL = ["seq", "call_out", "call_in", "call_time", "duration"]

    def __init__(self, state_path: str, output_path: str, measure: str, size_ms: int = 10_000,
                 slide_ms: int | None = 5000, delay_ms: int = 3000):
        if measure not in ("success_duration", "longest_call"):
            raise ValueError("measure is 'success_duration' or 'longest_call'")
        self.state_path = state_path
        self.output_path = output_path
        self.measure = measure
        self.size_ms = size_ms
        self.slide_ms = slide_ms or size_ms
        self.delay_ms = delay_ms
        self._state = _StateTable(state_path)

    def _aggregate(self, rows: DataFrame) -> DataFrame:
        keys = ["sid", "w_start", "w_end"]
        if self.measure == "success_duration":
            return rows.groupBy(*keys).agg(F.sum("duration").alias("sd"),
                                           F.count("duration").alias("n_dur"),
                                           F.count(F.lit(1)).alias("n_ok"))
        best = F.max_by(F.struct(*self._CALL), F.struct("duration", "seq"))
        return rows.groupBy(*keys).agg(best.alias("b")).select(*keys, *[F.col(f"b.{c}").alias(c)
                                                                        for c in self._CALL])

    def _merge(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        both = state.unionByName(batch)
        keys = ["sid", "w_start", "w_end"]
        if self.measure == "success_duration":
            return both.groupBy(*keys).agg(F.sum("sd").alias("sd"), F.sum("n_dur").alias("n_dur"),
                                           F.sum("n_ok").alias("n_ok"))
        return self._aggregate(both)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self._process(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        prev = self._state.before(spark, batch_id)
        carry = None
        open_windows = None
        if prev is not None:
            prev = prev.persist()
            m = prev.filter(F.col("kind") == "max").select("max_seen").first()
            carry = None if m is None else m["max_seen"]
            open_windows = prev.filter(F.col("kind") == "window").drop("kind", "max_seen")
        rows = batch.filter(F.col("call_time").isNotNull())
        stats = rows.agg(*bucket_stats("seq"), F.max("call_time").alias("__max")).first()
        buckets = buckets_from_stats("seq", stats["__q"], int(stats["__n"]),
                                     rows_per_bucket_setting(rows),
                                     spark.sparkContext.defaultParallelism)
        timed = prefix_max_before(rows, "seq", "call_time", "__m", buckets=buckets)
        timed = timed.withColumn("wm", F.greatest(F.col("__m"), F.lit(carry).cast("bigint"))
                                 - F.lit(self.delay_ms))
        ok = (F.col("call_type") == "success") & F.col("sid").isNotNull()
        if self.measure == "longest_call":
            ok = ok & F.col("duration").isNotNull()
        entered = (assign_windows(timed.filter(ok), self.size_ms, self.slide_ms)
                   .filter(F.col("wm").isNull() | (F.col("wm") < F.col("w_end") - F.lit(1))))
        per_window = self._aggregate(entered)
        merged = per_window if open_windows is None else self._merge(open_windows, per_window)
        maxes = [v for v in (carry, stats["__max"]) if v is not None]
        new_max = max(maxes) if maxes else None
        closed = F.lit(False) if new_max is None else (
            F.lit(new_max - self.delay_ms) >= F.col("w_end") - F.lit(1))
        merged = merged.withColumn("closed", closed).persist()
        self._emit(merged.filter("closed"), str(batch_id))
        state = merged.filter(~F.col("closed")).drop("closed").withColumn("kind", F.lit("window")) \
            .withColumn("max_seen", F.lit(None).cast("bigint"))
        if new_max is not None:
            # One marker row carries the largest event time seen so far.
            cols = merged.drop("closed").dtypes
            marker = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in cols],
                                           F.lit("max").alias("kind"),
                                           F.lit(int(new_max)).alias("max_seen"))
            state = state.unionByName(marker)
        self._state.write(state, batch_id)
        merged.unpersist()
        if prev is not None:
            prev.unpersist()

    def _emit(self, windows: DataFrame, tag: str) -> None:
        bounds = [F.col("sid"), F.timestamp_millis("w_start").alias("window_start"),
                  F.timestamp_millis("w_end").alias("window_end")]
        if self.measure == "success_duration":
            out = windows.select(*bounds, F.when(F.col("n_dur") > 0, F.col("sd")).cast("bigint").alias("sd"))
        else:
            out = windows.select(*bounds, *self._CALL)
        out.write.mode("overwrite").parquet(os.path.join(self.output_path, f"batch_id={tag}"))

    def flush(self, spark: SparkSession) -> None:
        """End of input: emit every window still open."""
        prev = self._state.before(spark, 1 << 62)
        if prev is not None:
            self._emit(prev.filter(F.col("kind") == "window"), "end")

    def results(self, spark: SparkSession) -> DataFrame:
        """Every window emitted so far, across runs."""
        return spark.read.parquet(self.output_path).drop("batch_id")
