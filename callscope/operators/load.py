"""How many calls each station carries at once.

A call adds one at its start and takes one away at its end, so the load is the
running sum of these steps in time order.  The sum goes through the bucketed
helpers of ``callscope.operators.ordered``: the steps of a busy station are cut
into time ranges that run in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.ordered import next_rows, plan_buckets, running_sum
from callscope.schemas import CALL_FIELDS
from callscope.session import materialize


def load_steps(calls: DataFrame) -> DataFrame:
    """``sid, at, step``: by how much the number of calls in progress changes at an instant.

    Copies of a call (equal in all six fields) count once.  Only successful
    calls with a station, a start and a duration above 0 are in progress, from
    their start up to, but not including, their end.  Steps of one instant are
    added up, and instants without a change are left out: a call that starts
    as another one ends does not raise the load.
    """
    good = calls.filter((F.col("call_type") == "success") & F.col("sid").isNotNull()
                        & F.col("call_time").isNotNull() & (F.col("duration") > 0))
    end = F.col("call_time") + F.col("duration") * 1000
    steps = F.array(F.struct(F.col("call_time").alias("at"), F.lit(1).alias("step")),
                    F.struct(end.alias("at"), F.lit(-1).alias("step")))
    return (good.select(*CALL_FIELDS).distinct().select("sid", F.explode(steps).alias("s"))
            .groupBy("sid", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step")).filter("step != 0"))


def station_load(calls: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """``sid, at, until, n_calls``: the calls in progress at each station between two changes."""
    steps = materialize(load_steps(calls))
    buckets = plan_buckets(steps, "at", rows_per_bucket)
    loads = running_sum(steps, ["sid"], ["at"], "step", "n_calls", buckets)
    return (next_rows(loads, ["sid"], ["at"], ["at"], 1, buckets=buckets)
            .filter("n_calls > 0").select("sid", "at", F.col("next1_at").alias("until"), "n_calls"))


def station_peak_load(calls: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Per station the most calls in progress at once, when first, and for how many ms in all.

    Returns ``sid, peak_calls, peak_start, peak_ms``.  Arrival order does not
    matter.  The time spent at each load is added up first, so the last step
    sees one row for each station and load.
    """
    per_load = (station_load(calls, rows_per_bucket).groupBy("sid", "n_calls")
                .agg(F.min("at").alias("first"), F.sum(F.col("until") - F.col("at")).alias("ms")))
    peak = F.max(F.struct("n_calls", "first", "ms")).alias("peak")
    return per_load.groupBy("sid").agg(peak).select(
        "sid", F.col("peak.n_calls").alias("peak_calls"), F.timestamp_millis("peak.first").alias("peak_start"),
        F.col("peak.ms").alias("peak_ms"))
