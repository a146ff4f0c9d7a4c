"""The two-feed call load against a row-by-row version, run again, overlapping and interrupted."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.operators import feeds
from callscope.plans.lines import call_feed, call_feed_load
from callscope.schemas import CALL_FIELDS
from callscope.sources.call_lines import BadLineError

from testkit import data_folder, rows_of

CONTROLS = "".join(map(chr, range(0x21)))


def parsed(line):
    """The six fields of a call line, or None."""
    fields = [] if line is None else line.split(",")
    while fields and not fields[-1]:
        fields.pop()
    if len(fields) < 6:
        return None
    fields = [f.strip(CONTROLS) for f in fields[:6]]
    for i in (4, 5):
        digits = fields[i][1:] if fields[i][:1] in ("+", "-") else fields[i]
        if not (digits.isascii() and digits.isdigit()) or not -2**63 <= int(fields[i]) < 2**63:
            return None
        fields[i] = int(fields[i])
    return tuple(fields)


def outcomes_by_hand(records):
    calls = {}
    rows = [(r, parsed(None if r.raw is None else bytes(r.raw).decode("utf-8", "replace"))) for r in records]
    for r, call in rows:
        if call:
            calls.setdefault(call, []).append((r.at, r.source, r.partition_id or 0, r.position))
    first = {min(found) for found in calls.values()}
    return sorted(((r.source, r.partition_id, r.position, "rejected" if not call else "loaded" if (
        r.at, r.source, r.partition_id or 0, r.position) in first else "copy") for r, call in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_record_has_the_right_outcome(spark, folder):
    want = outcomes_by_hand(call_feed(spark, data_folder(folder)).collect())
    assert {o for *_, o in want} == {"loaded", "copy", "rejected"}
    assert rows_of(call_feed_load(spark, data_folder(folder))) == want


def test_overlapping_and_repeated_loads_add_nothing_twice(spark):
    base = tempfile.mkdtemp(prefix="feed-")
    table, refused = os.path.join(base, "calls"), os.path.join(base, "refused")
    # A call time beyond all dates, made up for the test.
    lines = spark.createDataFrame([(10**6, None, f"station_1,1,2,success,{2**62},3")], "seq bigint, arrival_ts timestamp, line string")
    messages = spark.createDataFrame([], "topic string, partition_id int, msg_offset bigint, msg_ts timestamp, value binary")
    records = call_feed(spark, data_folder("odd")).unionByName(feeds.feed_records(lines, messages))
    some = records.filter(F.pmod(F.xxhash64("position"), F.lit(3)) == 0)
    feeds.load_call_feed(spark, some, table, refused)
    for _ in range(2):
        outcomes = feeds.load_call_feed(spark, records, table, refused).groupBy("outcome").count().collect()
        counts = {r.outcome: r["count"] for r in outcomes}
        calls = spark.read.parquet(table)
        assert calls.count() == calls.select(*CALL_FIELDS).distinct().count() == counts["loaded"]
        assert calls.filter("call_date is null").count() >= 1
        assert spark.read.parquet(refused).count() == counts["rejected"]
        assert sum(counts.values()) == records.count()


def test_feed_job_from_the_command_line(spark):
    base = tempfile.mkdtemp(prefix="feed-job-")
    where = ["call_feed_load", "--input", data_folder("odd"), "--output", os.path.join(base, "t"),
             "--quarantine", os.path.join(base, "q")]
    with pytest.raises(BadLineError):
        jobs.main([*where, "--strict"])
    assert os.listdir(base) == []
    jobs.main(where)
    first = spark.read.parquet(os.path.join(base, "t")).count()
    jobs.main(where)
    assert spark.read.parquet(os.path.join(base, "t")).count() == first > 0
