"""Jobs over typed call records.  Each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.timefmt import utc_millis_text
from callscope.operators import aggregates, alerts, enrich, lateness, routing, sketches, windows
from callscope.operators.clones import cloned_callers as _cloned_callers
from callscope.operators.dedup import merge_calls, redelivered_calls as _redelivered
from callscope.operators.load import station_peak_load as _station_peak_load
from callscope.operators.ordered import running_count, running_sum
from callscope.operators.sequences import callee_busy_streaks as _callee_busy_streaks
from callscope.operators.sequences import failed_call_runs as _failed_call_runs
from callscope.operators.sequences import gap_from_first, gap_from_previous
from callscope.operators.sequences import repeat_call_pairs as _repeat_call_pairs
from callscope.operators.sequences import station_handover_gaps as _station_handover_gaps
from callscope.operators.statements import caller_statements as _caller_statements
from callscope.operators.words import changelog_rows
from callscope.schemas import CALL_TABLE_COLUMNS
from callscope.sinks.files import call_lines_by_bucket
from callscope.sources.tables import read_table


def calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_records")


def directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "phone_book")


def station_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per base station, all types and copies counted."""
    df = calls(spark, folder)
    df.createOrReplaceTempView("station_log")
    return aggregates.station_call_counts(spark.table("station_log"))


def station_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-station count as retract and add rows in arrival order."""
    rows = calls(spark, folder).filter(F.col("sid").isNotNull()).select("seq", "sid")
    running = running_count(rows, ["sid"], ["seq"], "log_count")
    return changelog_rows(running, ["sid"], "log_count")


def success_duration_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Successful talk time per station, as SQL over a registered view."""
    return aggregates.success_duration_by_station(spark, calls(spark, folder))


def running_success_duration(spark: SparkSession, folder: str) -> DataFrame:
    """For every successful call, its station's successful talk time so far."""
    rows = (calls(spark, folder)
            .filter(aggregates.is_success() & F.col("sid").isNotNull()
                    & F.col("duration").isNotNull())
            .select("seq", "sid", "duration"))
    return running_sum(rows, ["sid"], ["seq"], "duration", "total").select("seq", "sid", "total")


def gap_from_first_call(spark: SparkSession, folder: str) -> DataFrame:
    """Per caller, distance of each later call from the first non-zero call time."""
    return gap_from_first(calls(spark, folder))


def gap_from_previous_call(spark: SparkSession, folder: str) -> DataFrame:
    """Per caller, time since the previous call in arrival order, non-zero gaps only."""
    return gap_from_previous(calls(spark, folder))


def caller_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.caller_usage_summary(calls(spark, folder))


def station_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.station_type_counts(calls(spark, folder))


def station_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.station_hourly_summary(calls(spark, folder))


def approx_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_callers(calls(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_duration_quantiles(calls(spark, folder))


def redelivered_calls(spark: SparkSession, folder: str) -> DataFrame:
    return _redelivered(calls(spark, folder))


def failed_call_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for failed calls not followed within 8 s by another kind of call."""
    return alerts.failure_alerts(calls(spark, folder))


def alerts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alerts_per_hour(alerts.failure_alerts(calls(spark, folder)))


def named_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Failure alerts with the callee's directory name."""
    found = alerts.failure_alerts(calls(spark, folder))
    named = enrich.attach_directory(found, directory(spark, folder), "call_in")
    return named.select("call_in", "alert_ts", "listed", "name")


def failed_call_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _failed_call_runs(calls(spark, folder))


def late_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_window_counts(calls(spark, folder))


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected window totals emitted when late rows are still accepted."""
    return lateness.late_window_corrections(calls(spark, folder))


def late_window_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every total the late-data windows emit: on-time firings and corrections."""
    return lateness.late_window_emissions(calls(spark, folder))


def callee_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per callee: failure alerts, failed calls and the longest run of consecutive failures."""
    return alerts.callee_alert_summary(calls(spark, folder))


def station_failure_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and hour: failed, busy and barred calls and the failure share."""
    return aggregates.station_failure_rate_hourly(calls(spark, folder))


def repeat_call_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Caller and callee pairs that call again within 60 seconds, and how often after a failure."""
    return _repeat_call_pairs(calls(spark, folder))


def station_handover_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calls switching base station within 10 seconds of the caller's previous call."""
    return _station_handover_gaps(calls(spark, folder))


def caller_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct callees each caller reached by successful calls, per UTC day."""
    return aggregates.caller_reach(calls(spark, folder))


def station_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest hours of every station."""
    return aggregates.station_peak_hours(calls(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_rows(calls(spark, folder))


def late_row_rate_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_row_rate_by_station(calls(spark, folder))


def success_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every call tagged Success or Not Success; ``routing.select_branch`` picks a branch."""
    return routing.tag_success(calls(spark, folder))


def success_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Every call with its route, main (successful) or side (all others)."""
    return routing.route_success(calls(spark, folder))


def call_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Caller, callee and UTC start and end text of every successful call."""
    rows = calls(spark, folder).filter(
        aggregates.is_success() & F.col("call_time").isNotNull() & F.col("duration").isNotNull())
    end = F.col("call_time") + F.col("duration") * F.lit(1000)
    return rows.select("seq", "call_out", "call_in",
                       utc_millis_text("call_time").alias("start_text"),
                       utc_millis_text(end).alias("end_text"))


def caller_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls with caller and callee replaced by directory names where listed."""
    return enrich.lookup_names(calls(spark, folder), directory(spark, folder))


def directory_misses(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.directory_misses(calls(spark, folder), directory(spark, folder))


def calls_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the relational sink appends, in the table's column order (callee first)."""
    return calls(spark, folder).select(*CALL_TABLE_COLUMNS)


def rolling_call_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each call as a text line with its hourly bucket ``yyyy-MM-dd--HH`` of arrival (UTC).

    These are the rows ``callscope.sinks.files.start_rolling_files`` writes.
    """
    return call_lines_by_bucket(calls(spark, folder))


def tumbling_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_call_counts(calls(spark, folder))


def tumbling_success_duration(spark: SparkSession, folder: str) -> DataFrame:
    return windows.windowed_success_sql(spark, calls(spark, folder),
                                        windows.TUMBLING_SUCCESS_SQL, 5000, None)


def sliding_success_duration(spark: SparkSession, folder: str) -> DataFrame:
    return windows.windowed_success_sql(spark, calls(spark, folder),
                                        windows.SLIDING_SUCCESS_SQL, 10_000, 5000)


def longest_call_bounded(spark: SparkSession, folder: str) -> DataFrame:
    return windows.longest_call(calls(spark, folder), delay_ms=windows.BOUNDED_DELAY_MS)


def longest_call_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return windows.longest_call(calls(spark, folder), delay_ms=windows.ORDERED_DELAY_MS)


def arrival_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.arrival_window_counts(calls(spark, folder), "5 seconds", clock="arrival_ts")


def arrival_sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.arrival_window_counts(calls(spark, folder), "10 seconds", "5 seconds",
                                         clock="arrival_ts")


def call_archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after merging all call records into an empty archive."""
    archive, _ = merge_calls(None, calls(spark, folder))
    return archive


def station_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls in progress at once per station, when first and for how long."""
    return _station_peak_load(calls(spark, folder))


def callee_busy_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive busy answers per callee, to find lines that stay busy."""
    return _callee_busy_streaks(calls(spark, folder))


def caller_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Itemised daily statement of each caller, with names and running talk time."""
    return _caller_statements(calls(spark, folder), directory(spark, folder))


def cloned_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in which a caller talks at two or more stations at once, to find cloned SIM cards."""
    return _cloned_callers(calls(spark, folder))


def window_delay_choice(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark delay that counts 90, 95, 99 and 99.9% of all calls in time."""
    return lateness.window_delay_choice(calls(spark, folder))
