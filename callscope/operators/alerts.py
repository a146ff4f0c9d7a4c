"""Alerts when a callee's failed call is not followed soon by a call of another kind.

Per callee, in arrival order, with a clock column standing in for processing
time: a ``fail`` sets a deadline at its clock plus the timeout when none is
pending (later failures leave it); any other type (``busy``, ``barring``,
variants such as ``FAIL``) arriving strictly before the deadline cancels it; a
deadline that is not cancelled fires once, giving an alert at the deadline,
and clears the state.  Deadlines still pending at the end of input fire.

After any non-failure the state is empty, so a callee's rows split into
independent *runs*: the failures between two non-failures plus the
non-failure that ends them.  A run is cut into independent *segments* wherever
two consecutive failures are at least the timeout apart (the pending deadline
has fired by then, so the state is empty).  Runs and segments are numbered in
one sort per callee; only callees with more calls than a bucket holds need the
bucketed running counts.  A segment whose failures all fall before its first
deadline has at most one alert, decided in SQL from a summary; these are nearly
all segments.  Longer ones are distributed by ``(callee, run, segment)`` and
folded in arrival order by a pandas function that streams over the sorted
partition, so memory stays constant however long a segment is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.ordered import (plan_buckets, previous_value, rows_per_bucket_setting, running_count,
                                         running_sum)
from callscope.session import materialize, written

ALERT_TIMEOUT_S = 8

_FOLD_SCHEMA = "call_in string, alert_us long"


def _fold_runs(timeout_us: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = None
        deadline = None
        for pdf in batches:
            keys = list(zip(pdf["call_in"].to_numpy(), pdf["run"].to_numpy(), pdf["seg"].to_numpy()))
            clocks = pdf["clock_us"].to_numpy(dtype=np.int64)
            fails = pdf["is_fail"].to_numpy(dtype=bool)
            out_key: list[str] = []
            out_ts: list[int] = []
            for i in range(len(pdf)):
                if keys[i] != cur_key:
                    if deadline is not None:
                        out_key.append(cur_key[0])
                        out_ts.append(deadline)
                    cur_key, deadline = keys[i], None
                t = int(clocks[i])
                if fails[i]:
                    if deadline is None:
                        deadline = t + timeout_us
                    elif t >= deadline:
                        out_key.append(cur_key[0])
                        out_ts.append(deadline)
                        deadline = t + timeout_us
                else:
                    if deadline is not None and t >= deadline:
                        out_key.append(cur_key[0])
                        out_ts.append(deadline)
                    deadline = None
            if out_key:
                yield pd.DataFrame({"call_in": out_key, "alert_us": out_ts})
        if deadline is not None:
            yield pd.DataFrame({"call_in": [cur_key[0]], "alert_us": [deadline]})
    return fold


def failure_alerts(calls: DataFrame, clock_col: str = "arrival_ts",
                   timeout_s: int = ALERT_TIMEOUT_S, key: str = "call_in",
                   order_col: str = "seq", partitions: int | None = None,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """One row per alert: ``call_in`` and ``alert_ts`` (the deadline)."""
    summary, folded = _judged_segments(calls, clock_col, timeout_s, key, order_col, partitions, rows_per_bucket)
    found = summary.filter("fires").select("call_in", "alert_us").unionByName(folded)
    return found.select("call_in", F.timestamp_micros("alert_us").alias("alert_ts"))


def _judged_segments(calls: DataFrame, clock_col: str, timeout_s: int, key: str, order_col: str,
                     partitions: int | None, rows_per_bucket: int | None) -> tuple[DataFrame, DataFrame]:
    """All segments with their failures, first deadline and whether it fires; and the alerts of the long ones."""
    timeout_us = timeout_s * 1_000_000
    rows = (calls.filter(F.col(key).isNotNull() & F.col("call_type").isNotNull())
            .select(F.col(key).alias("call_in"), order_col,
                    F.unix_micros(F.col(clock_col)).alias("clock_us"),
                    (F.col("call_type") == "fail").alias("is_fail")))
    limit = rows_per_bucket or rows_per_bucket_setting(calls)
    seg_key = ["call_in", "run", "seg"]
    # Written once: the summary and the fold of long segments both read it.
    segments = materialize(_segments(rows, order_col, timeout_us, limit))
    deadline = F.col("first_fail") + F.lit(timeout_us)
    short = F.col("last_fail") < deadline
    summary = materialize(
        segments.groupBy(*seg_key)
        .agg(F.count_if("is_fail").alias("n_failures"),
             F.min(F.when(F.col("is_fail"), F.col("clock_us"))).alias("first_fail"),
             F.max(F.when(F.col("is_fail"), F.col("clock_us"))).alias("last_fail"),
             F.max(F.when(~F.col("is_fail"), F.col("clock_us"))).alias("ended"))
        .select(*seg_key, "n_failures", deadline.alias("alert_us"), (~short).alias("is_long"),
                (short & (F.col("ended").isNull() | (F.col("ended") >= deadline))).alias("fires")))
    long_segments = written(summary.filter("is_long").select(*seg_key, "n_failures"), "long-failure-segments")
    long_rows = segments.join(long_segments.filter(F.col("n_failures") <= limit), seg_key, "left_semi")
    parts = partitions or int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = long_rows.repartition(parts, *seg_key).sortWithinPartitions(*seg_key, order_col)
    folded = ordered.select(*seg_key, "clock_us", "is_fail").mapInPandas(_fold_runs(timeout_us), _FOLD_SCHEMA)
    big = long_segments.filter(F.col("n_failures") > limit)
    if big.limit(1).count():
        # Segments larger than a bucket: the chain is found by pointer doubling.
        folded = folded.unionByName(_chain_alerts(segments.join(big, seg_key, "left_semi"), order_col,
                                                  timeout_us, rows_per_bucket))
    return summary, folded


def _chain_alerts(segments: DataFrame, order_col: str, timeout_us: int,
                  rows_per_bucket: int | None) -> DataFrame:
    """Alerts of large segments without folding any segment in one task.

    In a segment the failures, ranked 1..n in arrival order, start a chain: the
    first failure, then repeatedly the first failure at or after the current
    deadline.  ``next(i)`` (that failure's rank) comes from a bucketed running
    count over the failure times merged with the deadlines.  Pointer doubling
    then builds ``next`` applied 2^k times, and the chain from rank 1 is
    expanded level by level; every step is a join on ``(segment, rank)``, so
    no key is hot.  Each chain link's deadline fires, except that the last one
    is cancelled by an ending call that arrives before it.
    """
    key = ["call_in", "run", "seg"]
    fails = segments.filter("is_fail").select(*key, order_col, "clock_us")
    ranked = materialize(running_count(fails, key, [order_col], "i",
                                       rows_per_bucket=rows_per_bucket))
    items = ranked.select(*key, F.col("clock_us").alias("x"), F.lit(1).cast("bigint").alias("kind"), "i")
    probes = ranked.select(*key, (F.col("clock_us") + F.lit(timeout_us)).alias("x"),
                           F.lit(0).cast("bigint").alias("kind"), "i")
    # Failures strictly before each deadline (a failure at the deadline comes after it).
    before = running_sum(items.unionByName(probes), key, ["x", "kind", "i"], "kind", "__before",
                         rows_per_bucket=rows_per_bucket)
    sizes = ranked.groupBy(*key).agg(F.max("i").alias("__n"))
    link = (before.filter(F.col("kind") == 0).join(sizes, key)
            .select(*key, "i", F.when(F.col("__before") + 1 <= F.col("__n"), F.col("__before") + 1)
                    .alias("j")))
    levels = [materialize(link)]
    longest = sizes.agg(F.max("__n")).first()[0] or 1
    for _ in range(max(1, int(longest).bit_length())):
        a = levels[-1]
        b = a.select(*key, F.col("i").alias("j"), F.col("j").alias("__j2"))
        levels.append(materialize(a.join(b, [*key, "j"], "left")
                                  .select(*key, "i", F.col("__j2").alias("j"))))
    chain = ranked.filter(F.col("i") == 1).select(*key, "i")
    for level in reversed(levels):
        step = (chain.join(level, [*key, "i"]).filter(F.col("j").isNotNull())
                .select(*key, F.col("j").alias("i")))
        chain = materialize(chain.unionByName(step))
    links = chain.join(ranked, [*key, "i"]).select(*key, "i", "clock_us")
    last = links.groupBy(*key).agg(F.max("i").alias("__last"))
    ends = segments.filter(~F.col("is_fail")).select(*key, F.col("clock_us").alias("__end"))
    deadline = F.col("clock_us") + F.lit(timeout_us)
    fires = ((F.col("i") < F.col("__last")) | F.col("__end").isNull() | (F.col("__end") >= deadline))
    return (links.join(last, key).join(ends, key, "left").filter(fires)
            .select("call_in", deadline.alias("alert_us")))


def _segments(rows: DataFrame, order_col: str, timeout_us: int, limit: int) -> DataFrame:
    """The failures and the calls that end their runs, numbered by ``run`` and segment (``seg``).

    A failure at least ``timeout_us`` after the run's previous failure starts a
    segment; the run's ending call belongs to the last one.
    """
    busy = written(rows.groupBy("call_in").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > limit)
                   .select("call_in"), "busy-callees")
    row = F.struct("is_fail", "clock_us")
    order = Window.partitionBy("call_in").orderBy(order_col)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    some_busy = busy.limit(1).count() > 0
    # Few callees have more calls than a bucket holds.
    others = rows.join(F.broadcast(busy), "call_in", "left_anti") if some_busy else rows
    numbered = (_starts(others.withColumn("__prev", F.lag(row).over(order)), timeout_us)
                .withColumn("run", F.sum("__new_run").over(so_far))
                .withColumn("seg", F.sum("__new_seg").over(so_far)))
    if some_busy:
        calls = rows.join(F.broadcast(busy), "call_in", "left_semi").withColumn("__row", row)
        buckets = plan_buckets(calls, order_col, limit)
        starts = materialize(_starts(previous_value(calls, ["call_in"], [order_col], "__row", "__prev", buckets=buckets)
                                     .drop("__row"), timeout_us))
        runs = running_sum(starts, ["call_in"], [order_col], "__new_run", "run", buckets)
        numbered = numbered.unionByName(running_sum(runs, ["call_in"], [order_col], "__new_seg", "seg", buckets))
    return numbered.drop("__new_run", "__new_seg")


def _starts(rows: DataFrame, timeout_us: int) -> DataFrame:
    """Mark where runs and segments start, given each call's previous one; calls outside all runs are left out."""
    after_fail = F.coalesce(F.col("__prev.is_fail"), F.lit(False))
    apart = F.coalesce(F.col("clock_us") - F.col("__prev.clock_us") >= F.lit(timeout_us), F.lit(False))
    return (rows.filter(F.col("is_fail") | after_fail)
            .withColumn("__new_run", (F.col("is_fail") & ~after_fail).cast("bigint"))
            .withColumn("__new_seg", (F.col("is_fail") & (~after_fail | apart)).cast("bigint"))
            .drop("__prev"))


def alerts_per_hour(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC hour of alert time (hour arithmetic on the instant)."""
    hour = F.timestamp_micros(F.unix_micros("alert_ts") - F.pmod(F.unix_micros("alert_ts"), F.lit(3_600_000_000)))
    return alerts.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n_alerts"))


def callee_alert_summary(calls: DataFrame, clock_col: str = "arrival_ts",
                         timeout_s: int = ALERT_TIMEOUT_S,
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Per callee with a failure: alerts, failures and the longest run of consecutive failures.

    A run is the failures between two other calls of the callee in arrival
    order; its length is the sum over its segments, so no callee is ever gathered.
    """
    summary, folded = _judged_segments(calls, clock_col, timeout_s, "call_in", "seq", None, rows_per_bucket)
    counted = summary.select("call_in", "run", "n_failures",
                             F.coalesce(F.col("fires").cast("bigint"), F.lit(0)).alias("n_alerts"))
    found = folded.select("call_in", F.lit(None).cast("bigint").alias("run"),
                          F.lit(0).cast("bigint").alias("n_failures"), F.lit(1).cast("bigint").alias("n_alerts"))
    runs = (counted.unionByName(found).groupBy("call_in", "run")
            .agg(F.sum("n_failures").alias("len"), F.sum("n_alerts").alias("n_alerts")))
    return runs.groupBy("call_in").agg(F.sum("n_alerts").alias("n_alerts"), F.sum("len").alias("n_failures"),
                                       F.max("len").alias("longest_fail_run"))
