"""Stream forms replayed from staged files, with stops and restarts, against the batch forms."""

import datetime as dt
import json
import os
import sys
import tempfile
import time

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators import alerts as batch_alerts
from callscope.operators import windows as batch_windows
from callscope.operators.ordered import running_count, running_sum
from callscope.operators.sequences import gap_from_first, gap_from_previous
from callscope.operators.words import changelog_rows, word_counts
from callscope.sinks.files import call_lines_by_bucket, start_rolling_files
from callscope.sinks.kv import BATCH_ROWS, _batches, upsert_hash, upsert_latest
from callscope.sources.tables import read_table
from callscope.streaming import keyed, wordcount
from callscope.streaming.alerts import (CALLEE_GROUPS, WallClockAlertProcessor, failure_alerts_stream,
                                        use_rocksdb_state)
from callscope.streaming.exact import ExactWindowCounts
from callscope.streaming.windows import tumbling_counts_stream

from testkit import data_folder, rows_of


def stage(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:04d}")
        part.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"{i:04d}.parquet")
                os.rename(os.path.join(path, f), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))


def run_available(query_builder, timeout=180):
    q = query_builder()
    q.awaitTermination(timeout)
    assert not q.isActive


@pytest.fixture(scope="module")
def staged_calls(spark):
    folder = tempfile.mkdtemp(prefix="calls-stream-")
    df = read_table(spark, data_folder("sf0.001"), "call_records")
    stage(spark, df, "seq", 4, folder)
    return folder


def stream_of(spark, folder, schema, files_per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def _memory(spark, df, name, mode="append"):
    ck = tempfile.mkdtemp(prefix="ck-")
    run_available(lambda: df.writeStream.format("memory").queryName(name).outputMode(mode)
                  .option("checkpointLocation", ck).trigger(availableNow=True).start())
    return spark.table(name)


def test_keyed_streams_equal_batch(spark, staged_calls):
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    s = stream_of(spark, staged_calls, schemas.CALL_RECORDS)
    st = s.filter(F.col("sid").isNotNull())
    got = _memory(spark, keyed.changelog_stream(st, "sid", ["seq"], "log_count"), "chg")
    want = changelog_rows(running_count(calls.filter(F.col("sid").isNotNull()), ["sid"], ["seq"],
                                        "log_count"), ["sid"], "log_count")
    assert rows_of(got) == rows_of(want)

    ok = s.filter((F.col("call_type") == "success") & F.col("sid").isNotNull() & F.col("duration").isNotNull())
    got = _memory(spark, keyed.running_sum_stream(ok, "sid", "seq", "duration", "total"), "rsum")
    okb = calls.filter((F.col("call_type") == "success") & F.col("sid").isNotNull()
                       & F.col("duration").isNotNull())
    want = running_sum(okb, ["sid"], ["seq"], "duration", "total").select("seq", "sid", "total")
    assert rows_of(got) == rows_of(want)

    got = _memory(spark, keyed.gap_stream(s, "first"), "gfirst")
    assert rows_of(got) == rows_of(gap_from_first(calls))
    got = _memory(spark, keyed.gap_stream(s, "previous"), "gprev")
    assert rows_of(got) == rows_of(gap_from_previous(calls))


def test_exact_window_counts_survive_restarts(spark, staged_calls):
    base = tempfile.mkdtemp(prefix="exact-")
    counter = ExactWindowCounts(os.path.join(base, "state"), os.path.join(base, "out"))
    ck = os.path.join(base, "ck")
    src = os.path.join(base, "src")
    os.makedirs(src)
    files = sorted(f for f in os.listdir(staged_calls) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        # Each run sees one more file: a stop and a restart from the checkpoint.
        os.link(os.path.join(staged_calls, f), os.path.join(src, f))
        os.utime(os.path.join(src, f), (1_000_000 + i, 1_000_000 + i))
        s = stream_of(spark, src, schemas.CALL_RECORDS)
        run_available(lambda: s.writeStream.foreachBatch(counter).option("checkpointLocation", ck)
                      .trigger(availableNow=True).start())
    counter.flush(spark)
    got = counter.results(spark)
    want = batch_windows.tumbling_call_counts(read_table(spark, data_folder("sf0.001"), "call_records"))
    assert rows_of(got) == rows_of(want)
    assert spark.read.parquet(os.path.join(base, "state")).filter("kind = 'max'").count() >= 1


def test_resumable_word_count(spark):
    base = tempfile.mkdtemp(prefix="wc-")
    text = read_table(spark, data_folder("sf0.001"), "text_lines")
    stage(spark, text, "line_no", 3, os.path.join(base, "all"))
    src, ck, out = (os.path.join(base, n) for n in ("src", "ck", "out"))
    os.makedirs(src)
    for i, f in enumerate(sorted(os.listdir(os.path.join(base, "all")))):
        if not f.endswith(".parquet"):
            continue
        os.link(os.path.join(base, "all", f), os.path.join(src, f))
        os.utime(os.path.join(src, f), (1_000_000 + i, 1_000_000 + i))
        lines = stream_of(spark, src, schemas.TEXT_LINES)
        run_available(lambda: wordcount.start_word_count(lines, ck, out, available_now=True))
    got = wordcount.latest_counts(spark, out)
    assert rows_of(got) == rows_of(word_counts(text))
    state = wordcount.read_count_state(spark, ck)
    assert state.count() == got.count()


def test_alert_stream_with_clock_column(spark):
    t0 = dt.datetime(2026, 3, 2, microsecond=24)
    events = [("fail", 0), ("fail", 3), ("fail", 8), ("fail", 20), ("busy", 25), ("busy", 100)]
    rows = [(i + 1, "s", "X", "B", typ, 0, 0, t0 + dt.timedelta(seconds=sec))
            for i, (typ, sec) in enumerate(events)]
    folder = tempfile.mkdtemp(prefix="alerts-")
    df = spark.createDataFrame(rows, schemas.CALL_RECORDS)
    stage(spark, df, "seq", 3, folder)
    use_rocksdb_state(spark)
    s = stream_of(spark, folder, schemas.CALL_RECORDS)
    got = _memory(spark, failure_alerts_stream(s, clock_col="arrival_ts", watermark_delay="1 second"),
                  "alerts_stream")
    secs = sorted(int((r["alert_ts"] - t0).total_seconds()) for r in got.collect())
    assert secs == [8, 16]
    assert sorted(r["alert_ts"] for r in got.collect()) == [t0 + dt.timedelta(seconds=8), t0 + dt.timedelta(seconds=16)]
    assert sorted(r["alert_ts"] for r in batch_alerts.failure_alerts(df).collect())[:2] == \
        [t0 + dt.timedelta(seconds=8), t0 + dt.timedelta(seconds=16)]


def test_wall_clock_alerts_share_timers(spark):
    """Thousands of callees with failures need no timer each, and every one gets its alert."""
    callees = spark.range(3000).select(F.col("id").cast("string").alias("call_in"), "id")
    fails = callees.select((2 * F.col("id")).alias("seq"), "call_in", F.lit("fail").alias("call_type"))
    others = (callees.filter("id % 3 = 0")
              .select((2 * F.col("id") + 1).alias("seq"), "call_in", F.lit("busy").alias("call_type")))
    folder, ck = tempfile.mkdtemp(prefix="wall-clock-"), tempfile.mkdtemp(prefix="ck-")
    rows = fails.unionByName(others)
    rows.coalesce(1).write.mode("append").parquet(folder)
    use_rocksdb_state(spark)
    alerts = failure_alerts_stream(spark.readStream.schema(rows.schema).parquet(folder), timeout_s=1)
    q = (alerts.writeStream.format("memory").queryName("wall_clock").outputMode("append")
         .option("checkpointLocation", ck).trigger(processingTime="1 second").start())
    end = time.time() + 120
    while spark.table("wall_clock").count() < 2000 and time.time() < end:
        assert q.exception() is None
        time.sleep(1)
    timers = [op["customMetrics"]["numRegisteredTimers"] for p in q.recentProgress for op in p["stateOperators"]]
    q.stop()
    assert (sorted(int(r["call_in"]) for r in spark.table("wall_clock").collect())
            == [i for i in range(3000) if i % 3])
    assert 0 < max(timers) <= CALLEE_GROUPS


class GroupState:
    """Stands in for the handle, the list state and the clock of one group of callees."""

    def __init__(self):
        self.rows, self.now_ms, self.timers = [], 0, set()

    def getListState(self, name, schema):
        return self

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = rows

    def clear(self):
        self.rows = []

    def registerTimer(self, ms):
        self.timers.add(ms)

    def getCurrentProcessingTimeInMs(self):
        return self.now_ms


def test_wall_clock_deadlines_match_the_row_rule():
    rng = np.random.default_rng(5)
    state, processor = GroupState(), WallClockAlertProcessor(8_000_000)
    processor.init(state)
    got, want, pending = [], [], {}
    for batch in range(60):
        state.now_ms += int(rng.integers(500, 6000))
        now = state.now_ms * 1000
        n = int(rng.integers(1, 9))
        pdf = pd.DataFrame({"call_in": rng.choice(list("ABCDE"), n), "seq": batch * 10 + rng.permutation(n),
                            "is_fail": rng.random(n) < 0.7})
        for frame in processor.handleInputRows((0,), iter([pdf[:n // 2], pdf[n // 2:]]), state):
            got += frame.itertuples(index=False, name=None)
        if any(ms <= state.now_ms for ms in state.timers):
            state.timers = {ms for ms in state.timers if ms > state.now_ms}
            for frame in processor.handleExpiredTimer((0,), state, None):
                got += frame.itertuples(index=False, name=None)
        want += [(callee, us) for callee, us in pending.items() if us <= now]
        pending = {callee: us for callee, us in pending.items() if us > now}
        for row in pdf.sort_values("seq").itertuples():
            if row.is_fail:
                pending.setdefault(row.call_in, now + 8_000_000)
            else:
                pending.pop(row.call_in, None)
        assert dict(state.rows) == pending
        assert {-(-us // 1000) for us in pending.values()} <= state.timers
    assert want and sorted(got) == sorted(want)


def test_native_tumbling_stream_closes_windows(spark):
    rows = [(1, "s", "A", "B", "busy", 1000, 0, None), (2, "s", "A", "B", "busy", 4999, 0, None),
            (3, "s", "A", "B", "busy", 5000, 0, None), (4, None, "A", "B", "busy", 60000, 0, None),
            (5, None, "A", "B", "busy", 120000, 0, None), (6, None, "A", "B", "busy", 180000, 0, None)]
    folder = tempfile.mkdtemp(prefix="tumble-")
    # Spark emits a closed window in the batch after the watermark passes it,
    # so later rows without a station keep batches coming.
    stage(spark, spark.createDataFrame(rows, schemas.CALL_RECORDS), "seq", 3, folder)
    s = stream_of(spark, folder, schemas.CALL_RECORDS)
    got = _memory(spark, tumbling_counts_stream(s), "tumble")
    assert sorted((r["n"]) for r in got.collect()) == [1, 2]


class FileHash:
    """A stand-in hash store kept in a JSON file, made up for the test (worker processes share it)."""

    def __init__(self, path):
        self.path = path

    def _load(self):
        if not os.path.exists(self.path):
            return {}
        with open(self.path) as fh:
            return json.load(fh)

    def hset(self, name, key, value):
        data = self._load()
        data.setdefault(name, {})[key] = value
        with open(self.path, "w") as fh:
            json.dump(data, fh)

    def hmget(self, name, keys):
        table = self._load().get(name, {})
        return [table.get(k) for k in keys]

    def pipeline(self):
        return _Pipe(self)

    def close(self):
        open(self.path + ".closed", "w").close()


class _Pipe:
    def __init__(self, client):
        self.client, self.ops = client, []

    def hset(self, *args):
        self.ops.append(args)

    def execute(self):
        for op in self.ops:
            self.client.hset(*op)


# Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_hash_upserts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kv-"), "store.json")
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "word string, n bigint").coalesce(1)
    upsert_hash(counts, "t_wc", "word", "n", lambda: FileHash(path))
    assert FileHash(path)._load()["t_wc"] == {"a": "3", "b": "1"}
    assert os.path.exists(path + ".closed")
    ts = dt.datetime(2026, 3, 2)
    pairs = spark.createDataFrame(
        [("k", "new", ts + dt.timedelta(seconds=5), 0, 7), ("k", "old", ts, 1, 9)],
        "key string, value string, msg_ts timestamp, partition_id int, msg_offset bigint").coalesce(1)
    upsert_latest(pairs, "latest", "key", "value", ["msg_ts", "partition_id", "msg_offset"],
                  lambda: FileHash(path))
    replay = pairs.filter(F.col("value") == "old")
    upsert_latest(replay, "latest", "key", "value", ["msg_ts", "partition_id", "msg_offset"],
                  lambda: FileHash(path))
    assert FileHash(path)._load()["latest"] == {"k": "new"}


def test_store_batches_are_bounded():
    rows = range(2 * BATCH_ROWS + 1)
    batches = list(_batches(rows))
    assert [len(b) for b in batches] == [BATCH_ROWS, BATCH_ROWS, 1] and sum(batches, []) == list(rows)


def test_rolling_files_sink(spark, staged_calls):
    base = tempfile.mkdtemp(prefix="roll-")
    s = stream_of(spark, staged_calls, schemas.CALL_RECORDS, files_per_trigger=2)
    q = start_rolling_files(s, os.path.join(base, "out"), os.path.join(base, "ck"), "1 second")
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.status["isDataAvailable"]
                                      or len(q.recentProgress) < 3):
        time.sleep(1)
    q.stop()
    hour = F.regexp_extract("_metadata.file_path", "/([^/]+)/[^/]+/[^/]+$", 1)
    files = spark.read.option("recursiveFileLookup", "true").text(os.path.join(base, "out"))
    got = files.select(hour.alias("bucket"), F.col("value").alias("line"))
    want = call_lines_by_bucket(read_table(spark, data_folder("sf0.001"), "call_records"))
    assert rows_of(got) == rows_of(want)


def test_failed_login_runs_stream_matches_batch(spark):
    from callscope.operators.sequences import failed_login_runs
    from callscope.streaming.patterns import failed_login_runs_stream
    use_rocksdb_state(spark)
    logins = read_table(spark, data_folder("sf0.001"), "login_events")
    late = spark.createDataFrame([(10**9, "zz_end", "success", 4_000_000_000)], schemas.LOGIN_EVENTS)
    folder = tempfile.mkdtemp(prefix="logins-")
    # Slices in event-time order; a last far-future row moves the watermark past everything.
    stage(spark, logins.unionByName(late), "event_time", 4, folder)
    s = stream_of(spark, folder, schemas.LOGIN_EVENTS)
    got = _memory(spark, failed_login_runs_stream(s, max_disorder="0 seconds"), "login_runs")
    assert rows_of(got) == rows_of(failed_login_runs(logins))


def test_call_line_ingest_stream(spark):
    from callscope.sources.call_lines import parse_call_lines
    from callscope.streaming.ingest import start_call_line_ingest
    base = tempfile.mkdtemp(prefix="ingest-")
    lines = read_table(spark, data_folder("sf0.001"), "call_lines")
    stage(spark, lines, "seq", 3, os.path.join(base, "src"))
    s = stream_of(spark, os.path.join(base, "src"), schemas.CALL_LINES)
    start_call_line_ingest(s, os.path.join(base, "calls"), os.path.join(base, "bad"),
                           os.path.join(base, "ck"), available_now=True).awaitTermination(120)
    good, bad = parse_call_lines(lines)
    assert rows_of(spark.read.parquet(os.path.join(base, "calls")).drop("batch_id")) == rows_of(good)
    assert rows_of(spark.read.parquet(os.path.join(base, "bad")).drop("batch_id")) == rows_of(bad)


def test_sql_and_table_function_on_streams(spark, staged_calls):
    from callscope.functions.udtf import register_split_words
    from callscope.operators.aggregates import station_call_counts, success_duration_by_station
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    s = stream_of(spark, staged_calls, schemas.CALL_RECORDS)
    got = _memory(spark, success_duration_by_station(spark, s, view="calls_stream"), "sd_stream", "complete")
    assert rows_of(got) == rows_of(success_duration_by_station(spark, calls, view="calls_table"))
    got = _memory(spark, station_call_counts(s), "counts_stream", "complete")
    assert rows_of(got) == rows_of(station_call_counts(calls))

    text = read_table(spark, data_folder("sf0.001"), "text_lines")
    folder = tempfile.mkdtemp(prefix="text-")
    stage(spark, text, "line_no", 2, folder)
    fn = register_split_words(spark)
    stream_of(spark, folder, schemas.TEXT_LINES).createOrReplaceTempView("lines_stream")
    q = spark.sql(f"SELECT word, sum(c) AS c FROM lines_stream, LATERAL {fn}(line) GROUP BY word")
    got = _memory(spark, q, "udtf_stream", "complete")
    text.createOrReplaceTempView("lines_table")
    want = spark.sql(f"SELECT word, sum(c) AS c FROM lines_table, LATERAL {fn}(line) GROUP BY word")
    assert rows_of(got) == rows_of(want)


def test_counters_readable_after_each_batch(spark):
    from callscope.operators.words import word_counts_with_counters
    text = read_table(spark, data_folder("sf0.001"), "text_lines")
    folder = tempfile.mkdtemp(prefix="counted-")
    stage(spark, text, "line_no", 3, folder)
    listener = wordcount.CounterListener("line_counters")
    spark.streams.addListener(listener)
    try:
        lines = wordcount.observed_line_counters(stream_of(spark, folder, schemas.TEXT_LINES))
        _memory(spark, wordcount.word_count_stream(lines), "observed_wc", "complete")
        time.sleep(2)
    finally:
        spark.streams.removeListener(listener)
    _, line_obs, _ = word_counts_with_counters(text)
    counts, line_obs, word_obs = word_counts_with_counters(text)
    counts.write.format("noop").mode("overwrite").save()
    assert sum(b["n_lines"] for b in listener.batches) == line_obs.get["n_lines"]
    assert sum(b["n_tokens"] for b in listener.batches) == line_obs.get["n_tokens"]


def test_exact_late_windows_on_a_stream(spark):
    from callscope.operators import lateness
    base = tempfile.mkdtemp(prefix="late-")
    counter = ExactWindowCounts(os.path.join(base, "state"), os.path.join(base, "out"),
                                size_ms=10_000, slide_ms=5000, delay_ms=2000, lateness_ms=5000,
                                late_path=os.path.join(base, "late"))
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    stage(spark, calls, "seq", 4, os.path.join(base, "all"))
    src, ck = os.path.join(base, "src"), os.path.join(base, "ck")
    os.makedirs(src)
    for i, f in enumerate(sorted(f for f in os.listdir(os.path.join(base, "all")) if f.endswith(".parquet"))):
        # Each run sees one more file: a stop and a restart from the checkpoint.
        os.link(os.path.join(base, "all", f), os.path.join(src, f))
        os.utime(os.path.join(src, f), (1_000_000 + i, 1_000_000 + i))
        s = stream_of(spark, src, schemas.CALL_RECORDS)
        run_available(lambda: s.writeStream.foreachBatch(counter).option("checkpointLocation", ck)
                      .trigger(availableNow=True).start())
    counter.flush(spark)
    assert rows_of(counter.final_counts(spark)) == rows_of(lateness.late_window_counts(calls))
    assert rows_of(counter.corrections(spark)) == rows_of(lateness.late_window_corrections(calls))
    late = spark.read.parquet(os.path.join(base, "late")).drop("batch_id")
    want = lateness.late_rows(calls)
    assert rows_of(late.select(*want.columns)) == rows_of(want)


def test_failed_call_runs_and_running_words_on_streams(spark, staged_calls):
    from callscope.operators.sequences import failed_call_runs
    from callscope.operators.words import running_word_counts, tokenize
    from callscope.streaming.patterns import failed_call_runs_stream
    use_rocksdb_state(spark)
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    late = spark.createDataFrame([(10**18, None, "zz_end", None, "busy", 4_000_000_000_000, 0, None)],
                                 schemas.CALL_RECORDS)
    folder = tempfile.mkdtemp(prefix="runs-")
    stage(spark, calls.unionByName(late), "call_time", 4, folder)
    s = stream_of(spark, folder, schemas.CALL_RECORDS)
    got = _memory(spark, failed_call_runs_stream(s, max_disorder="0 seconds"), "call_runs")
    assert rows_of(got) == rows_of(failed_call_runs(calls))

    text = read_table(spark, data_folder("sf0.001"), "text_lines")
    tfolder = tempfile.mkdtemp(prefix="running-")
    stage(spark, text, "line_no", 3, tfolder)
    toks = tokenize(stream_of(spark, tfolder, schemas.TEXT_LINES), keep=["line_no"], token_col="word")
    got = _memory(spark, keyed.running_count_stream(toks, "word", ["line_no", "pos"], "n"), "running_words")
    assert rows_of(got.select("line_no", "pos", "word", "n")) == rows_of(running_word_counts(text))


def test_topic_ingest_and_unions_on_streams(spark):
    from callscope.operators import routing
    from callscope.sources.topics import int_pairs, topic_calls
    from callscope.streaming.ingest import topic_call_ingest_writer
    from callscope.functions.text import utf8_text
    base = tempfile.mkdtemp(prefix="topic-")
    recs = read_table(spark, data_folder("odd"), "topic_messages")
    stage(spark, recs.withColumn("__o", F.col("msg_offset") * 100 + F.col("partition_id")), "__o", 3,
          os.path.join(base, "src"))
    from pyspark.sql import types as T
    staged_schema = T.StructType(schemas.TOPIC_MESSAGES.fields + [T.StructField("__o", T.LongType())])
    s = stream_of(spark, os.path.join(base, "src"), staged_schema).drop("__o")
    q = (s.writeStream.foreachBatch(topic_call_ingest_writer(os.path.join(base, "calls"), os.path.join(base, "bad")))
         .option("checkpointLocation", os.path.join(base, "ck")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    good, bad = topic_calls(recs)
    assert rows_of(spark.read.parquet(os.path.join(base, "calls")).drop("batch_id")) == rows_of(good)
    assert rows_of(spark.read.parquet(os.path.join(base, "bad")).drop("batch_id")) == rows_of(bad)

    bare = s.filter((F.col("topic") == "word-feed") & F.col("value").isNotNull())
    merged = routing.connect_map(int_pairs(s, "kv-feed"), [F.col("word"), F.col("n")],
                                 bare, [utf8_text("value").alias("word"), F.lit(1).cast("int").alias("n")])
    got = _memory(spark, routing.union_all([merged, merged]), "connected")
    batch_bare = recs.filter((F.col("topic") == "word-feed") & F.col("value").isNotNull())
    want = routing.connect_map(int_pairs(recs, "kv-feed"), [F.col("word"), F.col("n")],
                               batch_bare, [utf8_text("value").alias("word"), F.lit(1).cast("int").alias("n")])
    assert rows_of(got) == rows_of(routing.union_all([want, want]))


@pytest.mark.parametrize("measure", ["success_duration", "longest_call"])
def test_exact_value_windows_survive_restarts(spark, staged_calls, measure):
    from callscope.streaming.exact import ExactWindowMeasures
    base = tempfile.mkdtemp(prefix=f"measure-{measure}-")
    proc = ExactWindowMeasures(os.path.join(base, "state"), os.path.join(base, "out"), measure)
    ck, src = os.path.join(base, "ck"), os.path.join(base, "src")
    os.makedirs(src)
    files = sorted(f for f in os.listdir(staged_calls) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.link(os.path.join(staged_calls, f), os.path.join(src, f))
        os.utime(os.path.join(src, f), (1_000_000 + i, 1_000_000 + i))
        s = stream_of(spark, src, schemas.CALL_RECORDS)
        run_available(lambda: s.writeStream.foreachBatch(proc).option("checkpointLocation", ck)
                      .trigger(availableNow=True).start())
    proc.flush(spark)
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    if measure == "success_duration":
        want = batch_windows.windowed_success_sql(spark, calls, batch_windows.SLIDING_SUCCESS_SQL,
                                                  10_000, 5000)
    else:
        want = batch_windows.longest_call(calls)
    assert rows_of(proc.results(spark)) == rows_of(want)


def test_arrival_windows_on_a_stream(spark, staged_calls):
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    s = stream_of(spark, staged_calls, schemas.CALL_RECORDS)
    got = _memory(spark, batch_windows.arrival_window_counts(s, "10 seconds", "5 seconds", clock="arrival_ts"),
                  "arrival_stream", "complete")
    want = batch_windows.arrival_window_counts(calls, "10 seconds", "5 seconds", clock="arrival_ts")
    assert rows_of(got) == rows_of(want)
    # With no clock column each row is stamped with the time it is processed.
    stamped = _memory(spark, batch_windows.arrival_window_counts(s, "5 seconds"), "processing_stream", "complete")
    assert stamped.agg(F.sum("n")).first()[0] == calls.filter(F.col("sid").isNotNull()).count()


def test_native_value_windows_equal_replay_without_late_rows(spark):
    from callscope.streaming.windows import longest_call_stream, success_duration_stream_sql
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    top = calls.agg(F.max("call_time")).first()[0]
    # A row far in the future, without station, closes every window.
    closer = spark.createDataFrame([(10**18, None, "x", "y", "busy", top + 10 * 86_400_000, 0, None)],
                                   schemas.CALL_RECORDS)
    folder = tempfile.mkdtemp(prefix="native-")
    stage(spark, calls.unionByName(closer), "seq", 3, folder)
    day = 86_400_000
    s = stream_of(spark, folder, schemas.CALL_RECORDS)
    got = _memory(spark, longest_call_stream(s, delay="1 day"), "longest_native")
    assert rows_of(got) == rows_of(batch_windows.longest_call(calls, delay_ms=day))
    s = stream_of(spark, folder, schemas.CALL_RECORDS)
    got = _memory(spark, success_duration_stream_sql(spark, s, "calls_native", delay="1 day"), "sd_native")
    want = batch_windows.windowed_success_sql(spark, calls, batch_windows.SLIDING_SUCCESS_SQL, 10_000, 5000,
                                              delay_ms=day, view="calls_replay")
    assert rows_of(got) == rows_of(want)
