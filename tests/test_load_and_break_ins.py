"""Calls in progress and guessed passwords, against brute force on made-up rows and as a restarted stream."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators.load import station_load, station_peak_load
from callscope.operators.sequences import login_break_ins
from callscope.sources.tables import read_table
from callscope.streaming.alerts import use_rocksdb_state
from callscope.streaming.patterns import login_break_ins_stream

from testkit import data_folder, rows_of

CALLS = "sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"


def made_up_calls(seed):
    rng = random.Random(seed)
    return [(rng.choice(["hot"] * 5 + ["a", "b", None]), str(i), rng.choice(["x", None]),
             rng.choice(["success"] * 8 + ["fail", None]), rng.choice([rng.randint(0, 60) * 500, None] + [i * 250] * 5),
             rng.choice([None, -1, 0, 1, 1, 2, 3, 7])) for i in range(400)]


@pytest.mark.parametrize("rows_per_bucket", [17, 100_000])
def test_peak_load_equals_counting_every_instant(spark, rows_per_bucket):
    rows = made_up_calls(1)
    calls = spark.createDataFrame(rows + rows[:50], CALLS)  # some calls are delivered twice
    want = []
    for sid in ("hot", "a", "b"):
        spans = [(r[4], r[4] + r[5] * 1000) for r in rows if r[0] == sid and r[3] == "success"
                 and r[4] is not None and (r[5] or 0) > 0]
        at = {t: sum(s <= t < e for s, e in spans) for t in range(0, 120_000, 250)}  # all times are multiples of 250
        peak = max(at.values())
        want.append((sid, peak, min(t for t in at if at[t] == peak), 250 * sum(n == peak for n in at.values())))
    got = station_peak_load(calls, rows_per_bucket).withColumn("peak_start", F.unix_millis("peak_start"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_touching_calls_do_not_overlap(spark):
    calls = spark.createDataFrame([("a", "1", "2", "success", 0, 5), ("a", "3", "4", "success", 5_000, 5)], CALLS)
    assert [tuple(r) for r in station_load(calls).collect()] == [("a", 0, 10_000, 1)]
    assert station_peak_load(calls.limit(0)).collect() == []


def made_up_logins(seed, count=900):
    rng, t, rows = random.Random(seed), 0, []
    for i in range(count):
        t += rng.choice([0, 1, 1, 2, 6])
        rows.append((i, rng.choice(["probe"] * 6 + ["ann", "bob", None]),
                     rng.choice(["fail"] * 9 + ["success"] * 3 + ["logout", "FAIL", None]), rng.choice([t] * 30 + [None])))
    return rows


def break_ins_by_hand(rows):
    out, runs = [], {}
    for event_id, user, kind, t in sorted((r for r in rows if r[1] and r[3] is not None), key=lambda r: (r[3], r[0])):
        run = runs.setdefault(user, [])
        if kind == "fail":
            run.append(t)
            continue
        if kind == "success" and len(run) >= 3 and t - run[-3] < 10:
            out.append((event_id, user, t, len(run), run[0]))
        runs[user] = []
    return sorted(out)


@pytest.mark.parametrize("rows_per_bucket", [23, 100_000])
def test_break_ins_equal_brute_force(spark, rows_per_bucket):
    rows = made_up_logins(2) + [(5_000 + i, "long", "fail", i) for i in range(300)] + [(6_000, "long", "success", 300)]
    logins = spark.createDataFrame(rows + rows[::7], schemas.LOGIN_EVENTS)  # every seventh event comes twice
    got = login_break_ins(logins, rows_per_bucket=rows_per_bucket).collect()
    want = break_ins_by_hand(rows)
    assert len(want) > 10 and sorted(map(tuple, got)) == want


def test_break_ins_of_a_restarted_stream_equal_the_table(spark):
    use_rocksdb_state(spark)
    base = tempfile.mkdtemp(prefix="break-ins-")
    source, found, state = (os.path.join(base, name) for name in ("source", "found", "state"))
    logins = read_table(spark, data_folder("sf0.001"), "login_events").withColumn("n", F.monotonically_increasing_id())
    rows = logins.count()
    last = spark.createDataFrame([(10**9, "end", "logout", 4_000_000_000)], schemas.LOGIN_EVENTS)
    for part in [logins.where(F.floor(F.col("n") * 4 / rows) == i).drop("n") for i in range(4)] + [last]:
        part.coalesce(1).write.mode("append").parquet(source)
        events = spark.readStream.schema(schemas.LOGIN_EVENTS).parquet(source)
        query = (login_break_ins_stream(events).writeStream.format("parquet").option("path", found)
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
    want = rows_of(login_break_ins(logins))
    assert want and rows_of(spark.read.parquet(found)) == want
