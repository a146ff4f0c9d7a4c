"""Every job with an exact definition equals its expected-result SQL run by DuckDB."""

import pytest

from callscope.jobs import JOBS
from callscope.operators.ordered import ROWS_PER_BUCKET_CONF
from callscope.plans import calls_sql, lines_sql, text_sql

from testkit import data_folder, duck, rows_of, sql_rows

EXPECTED = {
    name: getattr(mod, f"{name.upper()}_SQL")
    for mod in (calls_sql, lines_sql, text_sql)
    for name in JOBS
    if hasattr(mod, f"{name.upper()}_SQL")
}

# Jobs that order rows per key; they are also run with tiny buckets so that
# the hot-key path (several buckets per key) is exercised.
ORDERED = ["station_count_changelog", "running_success_duration", "gap_from_previous_call",
           "failed_call_alerts", "named_failure_alerts", "failed_call_runs",
           "late_window_counts", "late_rows", "tumbling_call_counts",
           "sliding_success_duration", "longest_call_bounded", "longest_call_ordered",
           "failed_login_runs", "login_break_ins", "login_sessions", "station_peak_load",
           "callee_busy_streaks", "caller_statements", "cloned_callers", "window_delay_choice",
           "running_word_count",
           "word_count_changelog"]


def test_expected_sql_covers_most_jobs():
    assert len(EXPECTED) >= 50


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_expected_sql(spark, name, folder_name):
    folder = data_folder(folder_name)
    got = rows_of(JOBS[name](spark, folder))
    want = sql_rows(duck(folder), EXPECTED[name])
    assert got == want


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_job_with_small_buckets(spark, name):
    folder = data_folder("sf0.001")
    spark.conf.set(ROWS_PER_BUCKET_CONF, "97")
    try:
        got = rows_of(JOBS[name](spark, folder))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == sql_rows(duck(folder), EXPECTED[name])
