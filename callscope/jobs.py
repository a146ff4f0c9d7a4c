"""Catalog of batch jobs by name, and a command line to run one as a standalone job.

    python -m callscope.jobs <job> --input <folder of tables> --output <path> [--format parquet]
    python -m callscope.jobs batch_word_count --text-input <text files> --output <path>
    python -m callscope.jobs parse_call_lines --input <folder> --output <table> --quarantine <table> [--strict]

Each job reads the tables it needs from the input folder and writes its result.
Word-count jobs can read plain text files instead (``--text-input``).  With
``--quarantine`` an ingest job loads into its output table instead: rows already
there are skipped, and what it cannot accept goes to the quarantine table.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import dedup, feeds, words
from callscope.operators.compaction import compact_call_files
from callscope.operators.sketches import frequent_words
from callscope.plans import calls, lines, text, topics
from callscope.session import build_session
from callscope.sources.call_lines import BadLineError, parse_call_lines
from callscope.sources.csv_table import csv_records
from callscope.sources.tables import read_table
from callscope.sources.text_files import read_text_lines
from callscope.sources.topics import topic_calls

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module, names in (
        (calls, ["station_call_counts", "station_count_changelog", "success_duration_by_station",
                 "running_success_duration", "gap_from_first_call", "gap_from_previous_call",
                 "caller_usage_summary", "station_type_counts", "approx_distinct_callers",
                 "approx_duration_quantiles", "named_failure_alerts", "redelivered_calls",
                 "failed_call_alerts", "alerts_per_hour", "failed_call_runs",
                 "late_row_rate_by_station", "late_rows", "late_window_counts",
                 "late_window_corrections", "late_window_emissions", "callee_alert_summary",
                 "station_failure_rate_hourly", "station_peak_hours", "caller_reach", "repeat_call_pairs", "station_handover_gaps", "success_split",
                 "success_side_output", "call_spans", "caller_name_lookup", "directory_misses",
                 "calls_jdbc_append", "rolling_call_files", "tumbling_call_counts",
                 "tumbling_success_duration", "sliding_success_duration", "longest_call_bounded",
                 "longest_call_ordered", "arrival_tumbling_count", "arrival_sliding_count",
                 "station_hourly_summary", "call_archive_merge", "station_peak_load",
                 "callee_busy_streaks", "caller_statements", "cloned_callers", "window_delay_choice"]),
        (lines, ["parse_call_lines", "call_table_scan", "ingest_quality_counts",
                 "call_ingest_dedup", "call_feed_load", "window_apply_count", "union_call_streams",
                 "phone_directory_dedup", "directory_conflicts", "failed_login_runs", "suspicious_login_users",
                 "login_break_ins", "login_sessions", "login_ingest_dedup"]),
        (text, ["batch_word_count", "ranked_word_count", "running_word_count",
                "comma_file_word_count", "udtf_word_count", "word_count_changelog",
                "word_count_hash_upsert", "resumable_word_count", "tokenize_lines",
                "observed_counts", "approx_word_counts"]),
        (topics, ["topic_value_ingest", "topic_pair_ingest", "topic_call_ingest",
                  "topic_call_window_counts", "topic_key_counts", "topic_pair_latest",
                  "connect_word_pairs", "word_count_topic_publish"]),
    )
    for name in names
}


# Jobs that need only the lines themselves, so they can read plain text files.
TEXT_FILE_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "batch_word_count": words.word_counts,
    "ranked_word_count": words.ranked_word_counts,
    "comma_file_word_count": lambda df: words.word_counts(df, sep=","),
    "approx_word_counts": frequent_words,
}


def _load_call_lines(spark: SparkSession, folder: str, table: str, quarantine: str) -> None:
    calls, bad = parse_call_lines(read_table(spark, folder, "call_lines"))
    dedup.append_new(spark, calls, table, ["seq"])
    dedup.append_new(spark, bad, quarantine, ["seq"])


def _load_topic_calls(spark: SparkSession, folder: str, table: str, quarantine: str) -> None:
    calls, bad = topic_calls(read_table(spark, folder, "topic_messages"), topics.STATION_FEED)
    dedup.append_new(spark, calls, table, ["partition_id", "msg_offset"])
    dedup.append_new(spark, bad, quarantine, ["partition_id", "msg_offset"])


def _load_call_table(spark: SparkSession, folder: str, table: str, quarantine: str) -> None:
    dedup.append_new(spark, lines.call_table_scan(spark, folder), table, ["seq"])
    dedup.append_new(spark, _bad_csv_lines(spark, folder), quarantine, ["seq"])


def _bad_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_records(read_table(spark, folder, "call_lines")).filter("not parses").select("seq", "line")


# Ingest jobs as loads that can be run again: (spark, input folder, table, quarantine table).
LOADS: dict[str, Callable[[SparkSession, str, str, str], object]] = {
    "parse_call_lines": _load_call_lines,
    "call_table_scan": _load_call_table,
    "topic_call_ingest": _load_topic_calls,
    "call_ingest_dedup": lambda spark, folder, table, bad: dedup.load_calls_by_date(
        spark, read_table(spark, folder, "call_lines"), table, bad),
    "call_feed_load": lambda spark, folder, table, bad: feeds.load_call_feed(
        spark, lines.call_feed(spark, folder), table, bad),
    "call_file_compaction": compact_call_files,  # the input folder holds the hourly text files
    "login_ingest_dedup": lambda spark, folder, table, bad: dedup.load_logins(
        spark, read_table(spark, folder, "login_events"), table, bad),
    "call_archive_merge": lambda spark, folder, table, bad: dedup.merge_into_archive(
        spark, read_table(spark, folder, "call_records"), table, bad),
}

# Loads of call lines, which strict mode refuses when a line does not parse.
STRICT_CHECKS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "parse_call_lines": lambda spark, folder: parse_call_lines(read_table(spark, folder, "call_lines"))[1],
    "call_ingest_dedup": lambda spark, folder: parse_call_lines(read_table(spark, folder, "call_lines"))[1],
    "call_table_scan": _bad_csv_lines,
    "call_feed_load": lambda spark, folder: feeds.rejected_records(lines.call_feed(spark, folder)),
    "topic_call_ingest": lambda spark, folder: topic_calls(
        read_table(spark, folder, "topic_messages"), topics.STATION_FEED)[1],
}


def run_load(spark: SparkSession, name: str, input_folder: str, table: str, quarantine: str,
             strict: bool = False) -> None:
    """Load new rows into ``table`` and refused ones into ``quarantine``; strict mode loads nothing if any is refused."""
    if strict:
        bad = STRICT_CHECKS[name](spark, input_folder)
        first = bad.orderBy(*[c for c in ("at", "partition_id", "msg_offset", "seq") if c in bad.columns]).first()
        if first:
            raise BadLineError(f"line does not parse: {first.asDict()}")
    LOADS[name](spark, input_folder, table, quarantine)


def run_text_job(spark: SparkSession, name: str, text_path: str, output: str,
                 fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Run a word-count job over text files and write its result."""
    TEXT_FILE_JOBS[name](read_text_lines(spark, text_path)).write.mode(mode).format(fmt).save(output)


def run_job(spark: SparkSession, name: str, input_folder: str, output: str,
            fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Run one job over the tables in ``input_folder`` and write its result to ``output``."""
    JOBS[name](spark, input_folder).write.mode(mode).format(fmt).save(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted({*JOBS, *LOADS}))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding <table>.parquet files")
    source.add_argument("--text-input", help="text files of lines (word-count jobs only)")
    parser.add_argument("--output", required=True, help="where the result is written")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists",
                        help="what to do when the output exists (Spark save mode)")
    parser.add_argument("--quarantine", help="table of refused rows; loads into --output (ingest jobs only)")
    parser.add_argument("--strict", action="store_true", help="with --quarantine: fail on a line that does not parse")
    args = parser.parse_args(argv)
    if args.quarantine and (args.job not in LOADS or not args.input):
        parser.error(f"{args.job} with these arguments has no quarantine")
    if args.job not in JOBS and not args.quarantine:
        parser.error(f"{args.job} needs --quarantine")
    if args.strict and not (args.quarantine and args.job in STRICT_CHECKS):
        parser.error("--strict needs --quarantine and a job that parses call lines")
    spark = build_session(f"callscope-{args.job}")
    if args.quarantine:
        run_load(spark, args.job, args.input, args.output, args.quarantine, args.strict)
        for path in (args.output, args.quarantine):
            rows = spark.read.parquet(path).count() if dedup.table_exists(spark, path) else 0
            print(f"{path}: {rows} rows")
    elif args.text_input:
        if args.job not in TEXT_FILE_JOBS:
            parser.error(f"{args.job} does not read text files")
        run_text_job(spark, args.job, args.text_input, args.output, args.format, args.mode)
    else:
        run_job(spark, args.job, args.input, args.output, args.format, args.mode)


if __name__ == "__main__":
    main()
