"""Windows that accept late rows for a while, and rows too late for every window.

With windows of 10 s every 5 s, a 2 s watermark delay and 5 s of allowed
lateness, a row is counted in window ``[s, e)`` unless ``wm >= e - 1 ms + 5 s``.
It is late-accepted when also ``wm >= e - 1 ms``: the window has already fired
and emits a corrected total.  A row refused by all of its windows is a late row.
Counts and late rows come from the same replayed watermark, so they agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.timefmt import millis_to_ts
from callscope.operators.ordered import running_count
from callscope.session import materialize
from callscope.operators.windows import assign_windows, with_watermark_replay

LATE_DELAY_MS = 2000
ALLOWED_LATENESS_MS = 5000


def _refused_by_all(size_ms: int, slide_ms: int, lateness_ms: int):
    # The latest window holding t ends at floor(t / slide) * slide + size; a row
    # refused by that window is refused by every earlier one too.
    t = F.col("call_time")
    last_end = t - F.pmod(t, F.lit(slide_ms)) + F.lit(size_ms)
    return F.col("wm").isNotNull() & (F.col("wm") >= last_end - F.lit(1) + F.lit(lateness_ms))


def late_window_counts(calls: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000,
                       delay_ms: int = LATE_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                       rows_per_bucket: int | None = None) -> DataFrame:
    """Final count and number of late-accepted rows per station and window."""
    timed = with_watermark_replay(calls, delay_ms, rows_per_bucket=rows_per_bucket)
    rows = assign_windows(timed.filter(F.col("sid").isNotNull()), size_ms, slide_ms)
    last = F.col("w_end") - F.lit(1)
    counted = F.col("wm").isNull() | (F.col("wm") < last + F.lit(lateness_ms))
    late = F.col("wm").isNotNull() & (F.col("wm") >= last)
    return (rows.filter(counted).groupBy("sid", "w_start", "w_end")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))
            .select("sid", millis_to_ts("w_start").alias("window_start"),
                    millis_to_ts("w_end").alias("window_end"), "n", "n_late"))


def late_window_corrections(calls: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000,
                            delay_ms: int = LATE_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                            rows_per_bucket: int | None = None) -> DataFrame:
    """Every corrected total a window emits: one row per late-accepted row of a window.

    ``n`` is the window's count including that row and every counted row that
    arrived before it.  The running count per window is bucketed by arrival
    order, so a busy station's windows are never counted in one task.
    """
    timed = with_watermark_replay(calls, delay_ms, rows_per_bucket=rows_per_bucket)
    rows = assign_windows(timed.filter(F.col("sid").isNotNull()), size_ms, slide_ms)
    last = F.col("w_end") - F.lit(1)
    counted = rows.filter(F.col("wm").isNull() | (F.col("wm") < last + F.lit(lateness_ms)))
    counted = counted.withColumn("is_late", F.col("wm").isNotNull() & (F.col("wm") >= last))
    # Written once: the running count plans its buckets, numbers rows and sums ranges from it.
    counted = materialize(counted.select("sid", "w_start", "w_end", "seq", "is_late"))
    running = running_count(counted,
                            ["sid", "w_start"], ["seq"], "n", rows_per_bucket=rows_per_bucket)
    return (running.filter("is_late")
            .select("sid", millis_to_ts("w_start").alias("window_start"),
                    millis_to_ts("w_end").alias("window_end"), "seq", "n"))


def with_late_flag(calls: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000,
                   delay_ms: int = LATE_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Rows with event time, each with ``is_late``: refused by every window it belongs to."""
    timed = with_watermark_replay(calls, delay_ms, rows_per_bucket=rows_per_bucket)
    return timed.withColumn("is_late", _refused_by_all(size_ms, slide_ms, lateness_ms))


def late_rows(calls: DataFrame, **kwargs) -> DataFrame:
    """The separate output of rows too late for all their windows (stations only)."""
    flagged = with_late_flag(calls, **kwargs)
    return (flagged.filter(F.col("is_late") & F.col("sid").isNotNull())
            .select("seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration"))


def late_row_rate_by_station(calls: DataFrame, **kwargs) -> DataFrame:
    """Per station: rows with event time and how many of them were late."""
    flagged = with_late_flag(calls, **kwargs)
    return (flagged.filter(F.col("sid").isNotNull()).groupBy("sid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_late").alias("n_late")))


def late_outputs(calls: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000,
                 delay_ms: int = LATE_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                 rows_per_bucket: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Window counts and late rows from one replay of the watermark.

    The watermarked rows are written once to the shared checkpoint folder and
    both outputs are derived from that copy, so they always agree.
    """
    timed = materialize(with_watermark_replay(calls, delay_ms, rows_per_bucket=rows_per_bucket))
    rows = assign_windows(timed.filter(F.col("sid").isNotNull()), size_ms, slide_ms)
    last = F.col("w_end") - F.lit(1)
    counted = F.col("wm").isNull() | (F.col("wm") < last + F.lit(lateness_ms))
    late = F.col("wm").isNotNull() & (F.col("wm") >= last)
    counts = (rows.filter(counted).groupBy("sid", "w_start", "w_end")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))
              .select("sid", millis_to_ts("w_start").alias("window_start"),
                      millis_to_ts("w_end").alias("window_end"), "n", "n_late"))
    late_rows_out = (timed.filter(_refused_by_all(size_ms, slide_ms, lateness_ms)
                                  & F.col("sid").isNotNull())
                     .select("seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration"))
    return counts, late_rows_out


def late_window_emissions(calls: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000,
                          delay_ms: int = LATE_DELAY_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Every total a window emits: its on-time firing, then one correction per late row.

    ``kind`` is ``fired`` (``n`` is the on-time count, ``seq`` null) or
    ``corrected`` (``n`` after the late row ``seq``).  A window whose counted
    rows are all late has corrections only.
    """
    counts = late_window_counts(calls, size_ms, slide_ms, delay_ms, lateness_ms, rows_per_bucket)
    fired = (counts.filter(F.col("n") > F.col("n_late"))
             .select("sid", "window_start", "window_end", F.lit("fired").alias("kind"),
                     F.lit(None).cast("bigint").alias("seq"), (F.col("n") - F.col("n_late")).alias("n")))
    corrected = (late_window_corrections(calls, size_ms, slide_ms, delay_ms, lateness_ms, rows_per_bucket)
                 .select("sid", "window_start", "window_end", F.lit("corrected").alias("kind"), "seq", "n"))
    return fired.unionByName(corrected)


def window_delay_choice(calls: DataFrame, shares: tuple[int, ...] = (900, 950, 990, 999), size_ms: int = 5000,
                        rows_per_bucket: int | None = None) -> DataFrame:
    """The least watermark delay with which a share of the calls is in time for its tumbling window.

    ``shares`` are in 1000.  Returns ``per_1000, delay_ms, n_late`` (calls still
    late with that delay), and nothing where no call has a station and a time.
    Each call has a least delay of its own, so one replay answers all shares.
    """
    timed = with_watermark_replay(calls, 0, rows_per_bucket=rows_per_bucket).filter(F.col("sid").isNotNull())
    t = F.col("call_time")
    window_end = t - F.pmod(t, F.lit(size_ms)) + size_ms
    needed = F.greatest(F.lit(0), F.coalesce(F.col("wm") - window_end + 2, F.lit(0))).cast("bigint")
    delays = materialize(timed.groupBy(needed.alias("delay_ms")).agg(F.count("*").alias("n")))
    total = delays.agg(F.sum("n")).first()[0] or 0
    # Summed within blocks of about a minute, which hold few delays each, and over the blocks before them.
    delays = delays.withColumn("block", F.shiftright("delay_ms", 16))
    earlier = delays.groupBy("block").agg(F.sum("n").alias("n_block")).select(
        "block", (F.sum("n_block").over(Window.orderBy("block")) - F.col("n_block")).alias("n_earlier"))
    in_time = (delays.withColumn("n_here", F.sum("n").over(Window.partitionBy("block").orderBy("delay_ms")))
               .join(earlier, "block").withColumn("n_in_time", F.col("n_earlier") + F.col("n_here")))
    wanted = F.array(*map(F.lit, shares)).cast("array<bigint>")
    reached = F.filter(wanted, lambda share: (F.col("n_in_time") * 1000 >= share * total)
                       & ((F.col("n_in_time") - F.col("n")) * 1000 < share * total))
    return in_time.select(F.explode(reached).alias("per_1000"), "delay_ms",
                          (F.lit(total) - F.col("n_in_time")).cast("bigint").alias("n_late"))
