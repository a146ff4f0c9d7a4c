"""Stream jobs from the command line, stopped and started again, and batches that fail before their commit."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope import schemas, stream_jobs
from callscope.operators import windows as batch_windows
from callscope.operators.sequences import login_break_ins
from callscope.plans import topics as topic_jobs
from callscope.sinks.topic import last_published, publish_to_folder
from callscope.sources.tables import read_table
from callscope.streaming import exact
from callscope.streaming.topics import word_count_records
from callscope.streaming.wordcount import latest_counts

from testkit import data_folder, rows_of


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="stream-jobs-")


def slices(spark, table, order, parts):
    """The rows of a table in ``parts`` steps of arrival."""
    rows = read_table(spark, data_folder("sf0.001"), table)
    edges = rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    low = F.lit(0)
    for edge in edges:
        low = low + (F.col(order) > edge).cast("int")
    return [rows.filter(low == i) for i in range(parts)]


def run_job(base, job):
    stream_jobs.main([job, "--input", base, "--output", os.path.join(base, "out"),
                      "--checkpoint", os.path.join(base, "checkpoint"), "--once"])


def test_interrupted_window_counts_are_exact_and_keep_few_states(spark, base, monkeypatch):
    state, out, source = (os.path.join(base, name) for name in ("state", "out", "source"))
    process, fail_in = exact.ExactWindowCounts._process, {2, 5}

    def interrupted(self, session, batch, batch_id):
        process(self, session, batch, batch_id)
        if batch_id in fail_in:  # everything is written, but the stream never learns of it
            fail_in.remove(batch_id)
            raise RuntimeError("made up: the machine is gone")

    monkeypatch.setattr(exact.ExactWindowCounts, "_process", interrupted)
    for part in slices(spark, "call_records", "seq", 7):
        part.write.mode("append").parquet(source)
        for _ in range(2):
            stream = spark.readStream.schema(schemas.CALL_RECORDS).parquet(source)
            query = exact.start_window_counts(stream, state, out, os.path.join(base, "checkpoint"), available_now=True)
            try:
                query.awaitTermination()
            except Exception as stopped:
                assert "made up" in str(stopped)
    assert not fail_in
    counter = exact.ExactWindowCounts(state, out)
    counter.flush(spark)
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    assert rows_of(counter.results(spark)) == rows_of(batch_windows.tumbling_call_counts(calls))
    assert len([f for f in os.listdir(state) if f.startswith("turn=")]) == exact.KEPT_STATES


def test_word_counts_from_topic_to_topic(spark, base):
    for part in slices(spark, "topic_messages", "msg_offset", 3):
        part.write.mode("append").parquet(os.path.join(base, "topic_messages.parquet"))
        run_job(base, "word_count_topic_publish")
    want = rows_of(topic_jobs.word_count_topic_publish(spark, data_folder("sf0.001")))
    assert rows_of(last_published(spark, os.path.join(base, "out"))) == want
    # The last batch again, as after a failure: no commit, the same offsets and state.
    commits = os.path.join(base, "checkpoint", "commits")
    os.rename(os.path.join(commits, "2"), os.path.join(base, "commit-2"))
    for name in (".2.crc",):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(base, "commit-2.crc"))
    run_job(base, "word_count_topic_publish")
    assert os.path.exists(os.path.join(commits, "2"))
    assert rows_of(last_published(spark, os.path.join(base, "out"))) == want


def test_word_counts_of_text_files(spark, base):
    source = os.path.join(base, "source")
    os.makedirs(source)
    for i, text in enumerate(["a b a", "b c"]):
        with open(os.path.join(source, f"{i}.txt"), "w", encoding="utf-8") as out:
            out.write(text + "\n")
        stream_jobs.main(["resumable_word_count", "--text-input", source, "--output", os.path.join(base, "out"),
                          "--checkpoint", os.path.join(base, "checkpoint"), "--once"])
    assert rows_of(latest_counts(spark, os.path.join(base, "out"))) == [("a", 2), ("b", 2), ("c", 1)]


def test_published_values_never_fall(spark, base):
    source = os.path.join(base, "source")
    for part in slices(spark, "topic_messages", "msg_offset", 3):
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.TOPIC_MESSAGES).parquet(source)
        publish_to_folder(word_count_records(stream), os.path.join(base, "out"), os.path.join(base, "checkpoint"),
                          trigger={"availableNow": True}).awaitTermination()
    values = {}
    for r in spark.read.parquet(os.path.join(base, "out")).orderBy("batch_id").collect():
        assert int(r.value) > values.get(r.key, 0)
        values[r.key] = int(r.value)


def test_window_counts_of_a_topic(spark, base):
    end = "station_end,1,2,busy,9000000000000,0"  # made up: moves event time past all windows
    far = spark.createDataFrame([("station-feed", 99, 0, None, None, bytearray(end.encode()))], schemas.TOPIC_MESSAGES)
    # All records arrive at once, so that none is late.
    for part in (read_table(spark, data_folder("sf0.001"), "topic_messages"), far):
        part.write.mode("append").parquet(os.path.join(base, "topic_messages.parquet"))
        run_job(base, "topic_call_window_counts")
    want = rows_of(topic_jobs.topic_call_window_counts(spark, data_folder("sf0.001")))
    assert rows_of(spark.read.parquet(os.path.join(base, "out"))) == want


def test_pattern_and_file_jobs_start(spark, base):
    logins = read_table(spark, data_folder("sf0.001"), "login_events")
    last = spark.createDataFrame([(10**9, "end", "logout", 4_000_000_000)], schemas.LOGIN_EVENTS)
    for part in (logins, last):
        part.write.mode("append").parquet(os.path.join(base, "login_events.parquet"))
        run_job(base, "login_break_ins")
    assert rows_of(spark.read.parquet(os.path.join(base, "out"))) == rows_of(login_break_ins(logins))
    with pytest.raises(SystemExit):
        stream_jobs.main(["login_break_ins", "--kafka", "localhost:9092", "--checkpoint", base])
