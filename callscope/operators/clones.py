"""Callers that talk at several base stations at once, the sign of a cloned SIM card.

A caller is present at a station from the start of a call there until no call of
theirs is left there.  Presences change one by one, so clashes are found by
running sums in time order; the helpers of ``callscope.operators.ordered`` cut
the calls of a busy desk into time ranges that run in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.ordered import Buckets, apart_when_busy, plan_buckets, running_sum
from callscope.session import materialize


def call_bounds(calls: DataFrame) -> DataFrame:
    """``call_out, sid, at, ends``: two rows for each call in progress, its start and its end.

    Only successful calls with both keys, a start above 0 (0 is an unset clock)
    and a duration above 0 count, and none whose end exceeds 64 bits.
    """
    end = F.try_add("call_time", F.try_multiply(F.col("duration"), F.lit(1000)))
    good = calls.filter((F.col("call_type") == "success") & F.col("sid").isNotNull() & F.col("call_out").isNotNull()
                        & (F.col("call_time") > 0) & (F.col("duration") > 0) & end.isNotNull())
    bounds = F.array(F.struct(F.col("call_time").alias("at"), F.lit(False).alias("ends")),
                     F.struct(end.alias("at"), F.lit(True).alias("ends")))
    return good.select("call_out", "sid", F.inline(bounds))


def presence_changes(calls: DataFrame, buckets: Buckets) -> DataFrame:
    """``call_out, sid, at, arrives``: when a caller's calls at a station begin and end; touching calls are one.

    Starts come before ends of the same instant, so the calls in progress only
    drop to none where no other call goes on.
    """
    step = F.when(F.col("ends"), -1).otherwise(1)
    bounds = call_bounds(calls)
    if buckets.n > 1:  # the totals of the ranges read them again
        bounds = materialize(bounds)
    counted = running_sum(bounds, ["call_out", "sid"], ["at", "ends"], step, "n_calls", buckets)
    return (counted.filter("n_calls = if(ends, 0, 1)")
            .select("call_out", "sid", "at", (~F.col("ends")).alias("arrives")))


def cloned_callers(calls: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Every longest span in which a caller has calls in progress at two or more stations.

    Returns ``call_out, clash_start, clash_end, n_stations`` with times in epoch
    ms, the end being the first instant after the clash.  The stations may
    change within a clash.  Order of arrival and copies of calls do not matter.
    """
    buckets = plan_buckets(call_bounds(calls), "at", rows_per_bucket, key="call_out")
    # Few calls take part in a clash.  Written down, they are counted apart from the tasks that sort all calls.
    changes = materialize(apart_when_busy(calls, "call_out", buckets, _changes_in_clashes))
    stations = changes.groupBy("call_out", "clash", "sid").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("staying").alias("staying"),
        F.min_by("arrives", "at").alias("came_during"))
    return stations.groupBy("call_out", "clash").agg(
        F.min("first").alias("clash_start"), F.max("last").alias("clash_end"),
        (F.count_if("came_during") + F.max("staying")).alias("n_stations")).drop("clash")


def _changes_in_clashes(calls: DataFrame, buckets: Buckets) -> DataFrame:
    """``call_out, clash, sid, at, arrives, staying``: presences that begin or end while others make a clash."""
    moment = Window.partitionBy("call_out", "at")
    step = F.when(F.col("arrives"), 1).otherwise(-1)
    changes = (presence_changes(calls, buckets).withColumn("arrivals", F.count_if("arrives").over(moment))
               .withColumn("net", F.sum(step).over(moment)))
    if buckets.n > 1:  # the totals of the ranges read them again
        changes = materialize(changes)
    present = (running_sum(changes, ["call_out"], ["at"], step, "n", buckets, with_ties=True)
               .withColumn("n_before", F.col("n") - F.col("net"))
               .withColumn("begins", (F.col("n") >= 2) & (F.col("n_before") < 2)))
    clashes = running_sum(present, ["call_out"], ["at"], F.col("begins").cast("bigint"), "clash", buckets, with_ties=True)
    # At most one station is there before a clash and stays; it may have no change of its own until the clash is over.
    staying = F.when(F.col("begins"), F.col("n") - F.col("arrivals")).otherwise(0)
    return (clashes.filter(F.when(F.col("arrives"), F.col("n") >= 2).otherwise(F.col("n_before") >= 2))
            .select("call_out", "clash", "sid", "at", "arrives", staying.alias("staying")))
