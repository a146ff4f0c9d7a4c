"""Ingest jobs run twice from the command line: every input row ends in one output, once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.operators.dedup import read_archive
from callscope.schemas import CALL_FIELDS
from callscope.sources.call_lines import BadLineError
from callscope.sources.tables import read_table

from testkit import data_folder, rows_of


def load_twice(job: str) -> tuple[str, str]:
    base = tempfile.mkdtemp(prefix="ingest-")
    table, refused = os.path.join(base, "table"), os.path.join(base, "refused")
    for _ in range(2):
        jobs.main([job, "--input", data_folder("odd"), "--output", table, "--quarantine", refused])
    return table, refused


@pytest.mark.parametrize("job, source, keys", [
    ("parse_call_lines", "call_lines", ["seq"]),
    ("call_table_scan", "call_lines", ["seq"]),
    ("topic_call_ingest", "topic_messages", ["partition_id", "msg_offset"]),
    ("login_ingest_dedup", "login_events", ["id"]),
])
def test_every_row_is_loaded_or_refused_once(spark, job, source, keys):
    table, refused = (spark.read.parquet(path).select(*keys) for path in load_twice(job))
    rows = read_table(spark, data_folder("odd"), source)
    if source == "topic_messages":
        rows = rows.where("topic = 'station-feed'")
    if job == "call_table_scan":
        rows = rows.where("line != ''")
    if source == "login_events":
        rows = rows.dropDuplicates(keys)
    assert refused.count() > 0
    assert rows_of(table.unionByName(refused)) == rows_of(rows.select(*keys))


def test_distinct_calls_are_loaded_once(spark):
    table, refused = (spark.read.parquet(path) for path in load_twice("call_ingest_dedup"))
    assert table.count() == table.select(*CALL_FIELDS).distinct().count()
    good, _ = jobs.parse_call_lines(read_table(spark, data_folder("odd"), "call_lines"))
    assert rows_of(table.select(*CALL_FIELDS)) == rows_of(good.select(*CALL_FIELDS).distinct())
    lines = read_table(spark, data_folder("odd"), "call_lines").count()
    assert good.count() + refused.count() == lines


def test_archive_merge_refuses_rows_once(spark):
    table, refused = load_twice("call_archive_merge")
    calls = read_table(spark, data_folder("odd"), "call_records")
    keyed = F.col("call_out").isNotNull() & F.col("call_time").isNotNull()
    assert rows_of(spark.read.parquet(refused).select("seq")) == rows_of(calls.where(~keyed).select("seq"))
    assert read_archive(spark, table).count() == calls.where(keyed).select("call_out", "call_time").distinct().count()


def test_strict_mode_loads_nothing(spark):
    base = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(BadLineError):
        jobs.main(["parse_call_lines", "--input", data_folder("odd"), "--output", os.path.join(base, "t"),
                   "--quarantine", os.path.join(base, "q"), "--strict"])
    assert os.listdir(base) == []
