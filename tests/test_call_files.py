"""Hourly call files and their compaction, with open files, interrupted runs and lines that do not parse."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.operators import compaction
from callscope.schemas import CALL_FIELDS
from callscope.sinks.files import call_lines_by_bucket, write_hour_files
from callscope.sources.tables import read_table

from testkit import data_folder, rows_of


@pytest.fixture
def places():
    base = tempfile.mkdtemp(prefix="call-files-")
    return [os.path.join(base, name) for name in ("files", "table", "refused")]


def write_file(folder, hour, name, text):
    os.makedirs(os.path.join(folder, hour), exist_ok=True)
    with open(os.path.join(folder, hour, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_written_files_come_back_as_the_same_calls(spark, places):
    files, table, refused = places
    calls = read_table(spark, data_folder("odd"), "call_records")
    first = calls.filter("seq % 2 = 0")
    write_hour_files(first, files, "batch-0")
    write_hour_files(first, files, "batch-0")  # repeated after a failure
    hours = {r.bucket for r in call_lines_by_bucket(first).select("bucket").distinct().collect()}
    assert set(os.listdir(files)) == hours
    jobs.main(["call_file_compaction", "--input", files, "--output", table, "--quarantine", refused])
    write_hour_files(calls.filter("seq % 2 = 1"), files, "batch-1")
    for _ in range(2):
        jobs.main(["call_file_compaction", "--input", files, "--output", table, "--quarantine", refused])
    want = calls.select(F.date_format("arrival_ts", "yyyy-MM-dd--HH").alias("bucket"), *CALL_FIELDS)
    assert rows_of(compaction.read_compacted(spark, table)) == rows_of(want)
    assert compaction.read_refused(spark, table, refused).count() == 0


def test_stopped_runs_and_open_files(spark, places):
    files, table, refused = places
    assert_lines = "StationLog(a,1,2,busy,5,0)\n"
    write_file(files, "2026-03-02--09", "part-0", assert_lines)
    write_file(files, "2026-03-02--09", "part-1.in-progress", assert_lines * 3)
    write_file(files, "2026-03-02--10", "_part-2", assert_lines * 5)
    # A run that ends before its commit: its rows do not count, and its files are read again.
    compaction.write_run(spark, compaction.new_files(spark, files, table), table, refused, "stopped")
    assert compaction.read_compacted(spark, table).count() == 0
    assert compaction.compact_call_files(spark, files, table, refused) == 1
    assert compaction.read_compacted(spark, table).count() == 1
    os.rename(os.path.join(files, "2026-03-02--09", "part-1.in-progress"), os.path.join(files, "2026-03-02--09", "part-1"))
    assert compaction.compact_call_files(spark, files, table, refused) == 1
    assert compaction.compact_call_files(spark, files, table, refused) == 0
    assert compaction.read_compacted(spark, table).count() == 4


def test_lines_are_typed_or_refused(spark, places):
    files, table, refused = places
    good = ["StationLog( a ,,null,x\r,null,-7)", "StationLog(null,1,2,(b),9223372036854775807,+3)"]
    bad = ["", "StationLog(a,1,2,x,5)", "StationLog(a,1,2,x,5,6,7)", "StationLog(a,1,2,x,5.0,6)", "StationLog(a,1,2,x,,6)",
           "StationLog(a,1,2,x,9223372036854775808,6)", " StationLog(a,1,2,x,5,6)", "StationLog(a,1,2,x,5,6)\r", "StationLog(", ")"]
    write_file(files, "2026-03-02--23", "part-0", "\n".join(good + bad))
    compaction.compact_call_files(spark, files, table, refused)
    hour = "2026-03-02--23"
    assert rows_of(compaction.read_compacted(spark, table)) == sorted(
        [(hour, " a ", "", None, "x\r", None, -7), (hour, None, "1", "2", "(b)", 2**63 - 1, 3)], key=repr)
    assert rows_of(compaction.read_refused(spark, table, refused)) == sorted([(hour, line) for line in bad], key=repr)


def test_only_files_with_refused_lines_are_read_again(spark, places, monkeypatch):
    files, table, refused = places
    good = "StationLog(a,1,2,busy,5,0)\n"
    write_file(files, "2026-03-02--09", "all-good", good * 3)
    write_file(files, "2026-03-02--10", "with refused", good + "made up for the test\n" + good)

    class ReadOnce(compaction.Observation):
        @property
        def get(self):
            found = super().get
            os.remove(os.path.join(files, "2026-03-02--09", "all-good"))
            return found

    monkeypatch.setattr(compaction, "Observation", ReadOnce)
    assert compaction.compact_call_files(spark, files, table, refused) == 2
    assert compaction.read_compacted(spark, table).count() == 5
    assert rows_of(compaction.read_refused(spark, table, refused)) == [("2026-03-02--10", "made up for the test")]


def test_run_without_a_good_line(spark, places):
    files, table, refused = places
    write_file(files, "2026-03-02--09", "part-0", "made up for the test\n\n")
    assert compaction.compact_call_files(spark, files, table, refused) == 1
    assert compaction.compact_call_files(spark, files, table, refused) == 0
    assert compaction.read_compacted(spark, table).count() == 0
    assert rows_of(compaction.read_refused(spark, table, refused)) == [("2026-03-02--09", ""), ("2026-03-02--09", "made up for the test")]
