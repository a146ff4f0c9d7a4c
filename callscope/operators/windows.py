"""Event-time and arrival-time windows over calls, with an exactly replayed watermark.

Windows are half-open ``[s, e)`` and aligned to epoch 0.  Event time is
``call_time`` in epoch milliseconds.  The watermark seen by a row is the largest
event time among rows that arrived before it (smaller ``seq``, any station or
type) minus a delay.  A row enters window ``[s, e)`` unless a watermark exists
and ``wm >= e - 1 ms + lateness``.  This is how an event-time stream with a
bounded out-of-orderness watermark judges each arriving row; the batch replay
here gives the same answer for any split of the input into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.timefmt import millis_to_ts
from callscope.operators.aggregates import is_success
from callscope.operators.ordered import prefix_max_before

BOUNDED_DELAY_MS = 3000
ORDERED_DELAY_MS = 1


def with_watermark_replay(calls: DataFrame, delay_ms: int, time_col: str = "call_time",
                          order_col: str = "seq", wm_col: str = "wm",
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Drop rows without event time and add the replayed watermark ``wm`` (null before any row)."""
    timed = calls.filter(F.col(time_col).isNotNull())
    out = prefix_max_before(timed, order_col, time_col, "__maxseen",
                            rows_per_bucket=rows_per_bucket)
    return out.withColumn(wm_col, F.col("__maxseen") - F.lit(delay_ms)).drop("__maxseen")


def window_starts(time_col: str, size_ms: int, slide_ms: int | None = None) -> Column:
    """Array of the starts of every window of ``size_ms`` every ``slide_ms`` holding the time."""
    slide = slide_ms or size_ms
    if size_ms % slide:
        raise ValueError("window size must be a multiple of the slide")
    t = F.col(time_col)
    last = t - F.pmod(t, F.lit(slide))
    return F.array(*[last - F.lit(i * slide) for i in range(size_ms // slide)])


def assign_windows(df: DataFrame, size_ms: int, slide_ms: int | None = None,
                   time_col: str = "call_time") -> DataFrame:
    """One row per (row, window) with ``w_start`` and ``w_end`` in epoch ms."""
    out = df.withColumn("w_start", F.explode(window_starts(time_col, size_ms, slide_ms)))
    return out.withColumn("w_end", F.col("w_start") + F.lit(size_ms))


def entered(wm_col: str = "wm", lateness_ms: int = 0) -> Column:
    """True when the row is accepted by its window ``[w_start, w_end)``."""
    return F.col(wm_col).isNull() | (F.col(wm_col) < F.col("w_end") - F.lit(1) + F.lit(lateness_ms))


def window_bounds() -> list[Column]:
    return [millis_to_ts("w_start").alias("window_start"), millis_to_ts("w_end").alias("window_end")]


def event_windows(calls: DataFrame, size_ms: int, slide_ms: int | None, delay_ms: int,
                  lateness_ms: int = 0,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Rows of stations expanded to their windows, with ``wm`` and an ``entered`` flag.

    Rows without a station still advance the watermark but are removed here.
    """
    timed = with_watermark_replay(calls, delay_ms, rows_per_bucket=rows_per_bucket)
    windowed = assign_windows(timed.filter(F.col("sid").isNotNull()), size_ms, slide_ms)
    return windowed.withColumn("entered", entered("wm", lateness_ms))


def tumbling_call_counts(calls: DataFrame, size_ms: int = 5000,
                         delay_ms: int = BOUNDED_DELAY_MS,
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Entered rows of any type per station and window: ``sid, window_start, window_end, n``."""
    rows = event_windows(calls, size_ms, None, delay_ms, rows_per_bucket=rows_per_bucket)
    return (rows.filter("entered").groupBy("sid", "w_start", "w_end")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("sid", *window_bounds(), "n"))


# Successful talk time per station and tumbling window, as SQL over a registered view
# whose rows already carry their window and acceptance flag.
TUMBLING_SUCCESS_SQL = """
SELECT sid, sum(duration) AS sd
FROM {view}
WHERE entered AND call_type = 'success'
GROUP BY sid, w_start
"""

# Successful talk time per station over sliding windows, as SQL over a registered view.
SLIDING_SUCCESS_SQL = """
SELECT sid,
       timestamp_millis(w_start) AS window_start,
       timestamp_millis(w_end) AS window_end,
       sum(duration) AS sd
FROM {view}
WHERE entered AND call_type = 'success'
GROUP BY sid, w_start, w_end
"""


def windowed_success_sql(spark: SparkSession, calls: DataFrame, sql: str, size_ms: int,
                         slide_ms: int | None, delay_ms: int = BOUNDED_DELAY_MS,
                         view: str = "station_call_windows",
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Register the windowed calls as ``view`` and run the SQL text over it."""
    rows = event_windows(calls, size_ms, slide_ms, delay_ms, rows_per_bucket=rows_per_bucket)
    rows.createOrReplaceTempView(view)
    return spark.sql(sql.format(view=view))


def longest_call(calls: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000,
                 delay_ms: int = BOUNDED_DELAY_MS,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Longest entered successful call per station and window; equal durations go to the larger seq.

    ``max_by`` is a partial aggregate, so each window is reduced per partition
    before the shuffle, like an incremental reduce.
    """
    rows = event_windows(calls, size_ms, slide_ms, delay_ms, rows_per_bucket=rows_per_bucket)
    cands = rows.filter(F.col("entered") & is_success() & F.col("duration").isNotNull())
    best = F.max_by(F.struct("seq", "call_out", "call_in", "call_time", "duration"),
                    F.struct("duration", "seq"))
    return (cands.groupBy("sid", "w_start", "w_end").agg(best.alias("b"))
            .select("sid", *window_bounds(), "b.seq", "b.call_out", "b.call_in",
                    "b.call_time", "b.duration"))


def arrival_window_counts(df: DataFrame, size: str = "5 seconds", slide: str | None = None,
                          clock: Column | str | None = None, key: str = "sid") -> DataFrame:
    """Count rows per key in windows of processing time.

    ``clock`` is the column standing in for the processing clock; by default
    each row is stamped with the time it is processed.
    """
    clock_col = F.current_timestamp() if clock is None else (
        F.col(clock) if isinstance(clock, str) else clock)
    stamped = df.filter(F.col(key).isNotNull()).withColumn("__clock", clock_col)
    win = F.window("__clock", size, slide) if slide else F.window("__clock", size)
    return (stamped.groupBy(key, win.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def window_apply(df: DataFrame, key: str, clock: str, size: str, fn,
                 schema: str | None = None) -> DataFrame:
    """Hand all rows of each key's tumbling window to a window function.

    ``fn`` is either a function of no arguments returning Spark aggregate
    columns (evaluated incrementally, the fast path) or a pandas function
    ``(pdf) -> pdf`` run per key and window with ``applyInPandas``, which then
    receives every row of the window together; ``schema`` gives its output.
    """
    grouped = df.withColumn("__w", F.window(clock, size)).withColumns({
        "window_start": F.col("__w.start"), "window_end": F.col("__w.end")}).drop("__w")
    if schema is None:
        aggs = fn()
        return grouped.groupBy(key, "window_start", "window_end").agg(*aggs)
    return grouped.groupBy(key, "window_start", "window_end").applyInPandas(fn, schema)
