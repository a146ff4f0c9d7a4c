"""Keyed aggregates over calls: per station, caller, type and hour.

All are plain ``groupBy`` aggregates, so Spark combines partial results per
partition before the shuffle; a station holding a tenth of all rows sends one
partial row per partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.timefmt import MS_PER_HOUR, floor_to, millis_to_ts, utc_date_of_millis

SUCCESS = "success"


def is_success(col: str = "call_type"):
    """A successful call: the type is exactly ``success`` (case and spaces count)."""
    return F.coalesce(F.col(col) == F.lit(SUCCESS), F.lit(False))


def station_call_counts(calls: DataFrame) -> DataFrame:
    """``log_count`` per station over rows with a station, of any type."""
    return (calls.filter(F.col("sid").isNotNull())
            .groupBy("sid").agg(F.count("sid").alias("log_count")))


# Total successful talk time per station, as SQL text over a registered view.
SUCCESS_DURATION_SQL = """
SELECT sid, sum(duration) AS d_c
FROM {view}
WHERE call_type = 'success' AND sid IS NOT NULL
GROUP BY sid
"""


def success_duration_by_station(spark: SparkSession, calls: DataFrame,
                                view: str = "station_calls") -> DataFrame:
    """Register ``calls`` as ``view`` and sum successful durations per station in SQL.

    The sum is null for a station whose successful rows all lack a duration.
    Works on a streaming frame too (update or complete mode).
    """
    calls.createOrReplaceTempView(view)
    return spark.sql(SUCCESS_DURATION_SQL.format(view=view))


def caller_usage_summary(calls: DataFrame) -> DataFrame:
    """Per caller: all rows, successful rows and their summed duration (0 when none)."""
    ok = is_success()
    return (calls.filter(F.col("call_out").isNotNull())
            .groupBy("call_out")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count_if(ok).alias("n_success"),
                 F.coalesce(F.sum(F.when(ok, F.col("duration"))), F.lit(0))
                 .cast("bigint").alias("success_duration")))


def station_type_counts(calls: DataFrame) -> DataFrame:
    """Rows per station and call type as stored; null is a type of its own."""
    return (calls.filter(F.col("sid").isNotNull())
            .groupBy("sid", "call_type").agg(F.count(F.lit(1)).alias("n")))


def station_hourly_summary(calls: DataFrame) -> DataFrame:
    """Per station and UTC hour of call start: calls, successes and successful talk time."""
    ok = is_success()
    hour = millis_to_ts(floor_to("call_time", MS_PER_HOUR))
    return (calls.filter(F.col("sid").isNotNull() & F.col("call_time").isNotNull())
            .groupBy("sid", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count_if(ok).alias("n_success"),
                 F.coalesce(F.sum(F.when(ok, F.col("duration"))), F.lit(0))
                 .cast("bigint").alias("success_duration")))


def station_failure_rate_hourly(calls: DataFrame) -> DataFrame:
    """Per station and UTC hour: calls, failed, busy and barred calls, and the failure share."""
    hour = millis_to_ts(floor_to("call_time", MS_PER_HOUR))
    typ = F.col("call_type")
    return (calls.filter(F.col("sid").isNotNull() & F.col("call_time").isNotNull())
            .groupBy("sid", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_calls"), F.count_if(typ == "fail").alias("n_fail"),
                 F.count_if(typ == "busy").alias("n_busy"), F.count_if(typ == "barring").alias("n_barring"))
            .withColumn("fail_rate", F.col("n_fail") / F.col("n_calls")))


def station_peak_hours(calls: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest UTC hours of each station by call count (earlier hour first on ties).

    Hours are counted first, so the ranking window sees one row per station
    and hour, never the calls themselves.
    """
    hourly = station_hourly_summary(calls).select("sid", "hour_start", "n_calls")
    w = Window.partitionBy("sid").orderBy(F.col("n_calls").desc(), F.col("hour_start").asc())
    return (hourly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("sid", "rank", "hour_start", "n_calls"))


def caller_reach(calls: DataFrame) -> DataFrame:
    """Per caller and UTC day of call start: successful calls and distinct callees reached.

    Spark plans the distinct count as two aggregations, the first on
    (caller, day, callee), so a busy outbound desk is reduced per partition
    before its rows meet in one place.
    """
    ok = calls.filter(is_success() & F.col("call_out").isNotNull() & F.col("call_time").isNotNull())
    day = utc_date_of_millis("call_time")
    return (ok.groupBy("call_out", day.alias("call_date"))
            .agg(F.count(F.lit(1)).alias("n_success"),
                 F.count_distinct("call_in").alias("n_callees")))
