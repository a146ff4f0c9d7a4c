"""Jobs over raw call lines, the directory and login events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import feeds, routing, windows
from callscope.operators.enrich import directory_conflicts as _directory_conflicts
from callscope.operators.dedup import dedup_logins, distinct_calls_from_lines
from callscope.operators.sequences import failed_login_runs as _failed_login_runs
from callscope.operators.sequences import login_break_ins as _login_break_ins
from callscope.operators.sequences import login_sessions as _login_sessions
from callscope.operators.sequences import suspicious_login_users as _suspicious
from callscope.schemas import CALL_FIELDS
from callscope.sources import csv_table
from callscope.sources.call_lines import parse_call_lines as _parse, parse_with_counters
from callscope.sources.directory import dedup_directory
from callscope.sources.tables import read_table
from callscope.sources.topics import topic_calls


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_lines")


def parse_call_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calls from good lines; bad lines go to the quarantine output."""
    calls, _ = _parse(lines(spark, folder))
    return calls.select("seq", *CALL_FIELDS, "arrival_ts")


def call_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines as a registered CSV table, selected through SQL as add-only change rows."""
    csv_table.register_call_table(lines(spark, folder), "call_table", keep=["seq"])
    return csv_table.select_changelog(spark, "call_table", keep=["seq"])


def ingest_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of lines read, parsed and quarantined, from the same read as the ingest."""
    classified, obs = parse_with_counters(lines(spark, folder))
    # One pass writes nothing but fills the counters, as a real ingest's write would.
    classified.write.format("noop").mode("overwrite").save()
    got = obs.get
    return spark.createDataFrame(
        [(got["n_lines"], got["n_good"], got["n_bad"], got["n_short"])],
        "n_lines bigint, n_good bigint, n_bad bigint, n_short bigint")


def call_ingest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct calls from the lines with their call date, as loaded into the call table."""
    calls, _ = distinct_calls_from_lines(lines(spark, folder))
    return calls


def call_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Call records from the line files and the station topic."""
    return feeds.feed_records(lines(spark, folder), read_table(spark, folder, "topic_messages"))


def call_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """What a first load of both feeds does with every record."""
    return feeds.first_load_outcomes(call_feed(spark, folder))


def window_apply_count(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed calls per station and 5 s arrival window, counted by the window function."""
    calls, _ = _parse(lines(spark, folder))
    return windows.window_apply(calls, "sid", "arrival_ts", "5 seconds",
                                lambda: [F.count(F.lit(1)).alias("n")])


def union_call_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Calls from the records table, the raw lines and the station topic, all kept."""
    recs = read_table(spark, folder, "call_records").select(*CALL_FIELDS)
    parsed, _ = _parse(lines(spark, folder))
    topic, _ = topic_calls(read_table(spark, folder, "topic_messages"))
    return routing.union_all([recs, parsed.select(*CALL_FIELDS), topic.select(*CALL_FIELDS)])


def phone_directory_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_directory(read_table(spark, folder, "phone_book"))


def directory_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers the directory lists under several distinct names."""
    return _directory_conflicts(read_table(spark, folder, "phone_book"))


def logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_events")


def failed_login_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _failed_login_runs(logins(spark, folder))


def suspicious_login_users(spark: SparkSession, folder: str) -> DataFrame:
    return _suspicious(logins(spark, folder))


def login_break_ins(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins that end a rapid run of failed ones."""
    return _login_break_ins(logins(spark, folder))


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful login with what ended its session."""
    return _login_sessions(logins(spark, folder))


def login_ingest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = dedup_logins(logins(spark, folder))
    return good
