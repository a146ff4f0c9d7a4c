"""Event-time window jobs on streams with Spark's own watermark.

These are the continuous forms of the window jobs: each window is emitted
once, in append mode, when the watermark passes its end.  Spark judges late
rows per micro-batch (the watermark moves between batches), so which rows are
dropped as late can differ from the per-row replay in
``callscope.operators.windows``; ``callscope.streaming.exact`` gives the
per-row rule on a stream.

Conditions that do not mention the time column are kept *inside* the
aggregates, and empty groups are removed by a filter on an aggregate value.
A filter on a column (even a grouping column, written after the aggregate) is
pushed below ``withWatermark``, and rows it removes would no longer advance
event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TS = "event_ts"


def with_event_time(calls: DataFrame, delay: str = "3 seconds",
                    time_col: str = "call_time") -> DataFrame:
    """Add ``event_ts`` from epoch milliseconds and declare the watermark on it."""
    return (calls.filter(F.col(time_col).isNotNull())
            .withColumn(EVENT_TS, F.timestamp_millis(F.col(time_col)))
            .withWatermark(EVENT_TS, delay))


def tumbling_counts_stream(calls: DataFrame, size: str = "5 seconds",
                           delay: str = "3 seconds") -> DataFrame:
    """Rows of any type per station and tumbling window; rows without station only advance time."""
    timed = with_event_time(calls, delay)
    agg = (timed.groupBy(F.window(EVENT_TS, size).alias("w"), "sid")
           .agg(F.count(F.when(F.col("sid").isNotNull(), 1)).alias("n")))
    return (agg.filter(F.col("n") > 0)
            .select("sid", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


# Successful talk time per station and window, as SQL over a watermarked streaming view.
SLIDING_SUCCESS_STREAM_SQL = """
SELECT sid, window.start AS window_start, window.end AS window_end, sd FROM (
  SELECT window(event_ts, '{size}', '{slide}') AS window, sid,
         sum(CASE WHEN call_type = 'success' THEN duration END) AS sd,
         count(CASE WHEN call_type = 'success' AND sid IS NOT NULL THEN 1 END) AS n_success
  FROM {view}
  GROUP BY window(event_ts, '{size}', '{slide}'), sid
) WHERE n_success > 0
"""


def success_duration_stream_sql(spark: SparkSession, calls: DataFrame, view: str,
                                size: str = "10 seconds", slide: str = "5 seconds",
                                delay: str = "3 seconds") -> DataFrame:
    """Register the watermarked stream as ``view`` and run the SQL text over it."""
    with_event_time(calls, delay).createOrReplaceTempView(view)
    return spark.sql(SLIDING_SUCCESS_STREAM_SQL.format(view=view, size=size, slide=slide))


def longest_call_stream(calls: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                        delay: str = "3 seconds") -> DataFrame:
    """Longest successful call per station and window; the ordering is null for other rows."""
    timed = with_event_time(calls, delay)
    ok = (F.col("call_type") == "success") & F.col("duration").isNotNull() & F.col("sid").isNotNull()
    order = F.when(ok, F.struct("duration", "seq"))
    best = F.max_by(F.struct("seq", "call_out", "call_in", "call_time", "duration"), order)
    agg = timed.groupBy(F.window(EVENT_TS, size, slide).alias("w"), "sid").agg(
        best.alias("b"), F.count(F.when(ok, 1)).alias("n_ok"))
    return (agg.filter(F.col("n_ok") > 0)
            .select("sid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "b.seq", "b.call_out", "b.call_in", "b.call_time", "b.duration"))
