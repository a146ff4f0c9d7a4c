"""Re-runnable loads, archive merges, routed writes, branches and window functions."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from callscope import schemas
from callscope.operators import routing, windows
from callscope.operators.dedup import (distinct_calls_from_lines, load_calls_by_date, load_logins,
                                       merge_calls, merge_into_archive, read_archive)
from callscope.operators.enrich import lookup_names
from callscope.sources.tables import read_table

from testkit import data_folder, rows_of


def test_call_load_is_rerunnable(spark):
    base = tempfile.mkdtemp(prefix="load-")
    lines = read_table(spark, data_folder("odd"), "call_lines")
    table, bad = os.path.join(base, "calls"), os.path.join(base, "bad")
    first_half = lines.filter(F.col("seq") <= lines.approxQuantile("seq", [0.5], 0.0)[0])
    load_calls_by_date(spark, first_half, table, bad)
    load_calls_by_date(spark, lines, table, bad)
    load_calls_by_date(spark, lines, table, bad)
    want, quarantine = distinct_calls_from_lines(lines)
    got = spark.read.parquet(table)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    assert spark.read.parquet(bad).count() == quarantine.count()
    assert {r[0] for r in got.select("call_date").distinct().collect()} == \
        {r[0] for r in want.select("call_date").distinct().collect()}


def test_login_load_is_rerunnable(spark):
    base = tempfile.mkdtemp(prefix="logins-")
    logins = read_table(spark, data_folder("odd"), "login_events")
    load_logins(spark, logins, os.path.join(base, "t"), os.path.join(base, "q"))
    load_logins(spark, logins, os.path.join(base, "t"), os.path.join(base, "q"))
    got = spark.read.parquet(os.path.join(base, "t"))
    assert got.count() == got.select("id").distinct().count()
    assert got.count() + spark.read.parquet(os.path.join(base, "q")).count() == \
        logins.select("id").distinct().count()


def test_archive_merge_order_and_repeats(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    calls = read_table(spark, data_folder("odd"), "call_records")
    cut = calls.approxQuantile("seq", [0.5], 0.0)[0]
    early, late = calls.filter(F.col("seq") <= cut), calls.filter(F.col("seq") > cut)
    quarantine = os.path.join(base, "q")
    merge_into_archive(spark, early, os.path.join(base, "a"), quarantine)
    merge_into_archive(spark, late, os.path.join(base, "a"), quarantine)
    merge_into_archive(spark, late, os.path.join(base, "a"), quarantine)
    whole, _ = merge_calls(None, calls)
    assert rows_of(read_archive(spark, os.path.join(base, "a"))) == rows_of(whole)


def test_routes_and_branches(spark):
    base = tempfile.mkdtemp(prefix="routes-")
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    routing.write_routes(routing.route_success(calls), base)
    main = spark.read.parquet(os.path.join(base, "route=main"))
    side = spark.read.parquet(os.path.join(base, "route=side"))
    assert main.count() == calls.filter(F.col("call_type") == "success").count()
    assert main.count() + side.count() == calls.count()
    tagged = routing.tag_success(calls)
    assert routing.select_branch(tagged, "Success").count() == main.count()
    multi = routing.with_tags(calls, {"ok": F.col("call_type") == "success",
                                      "long": F.col("duration") > 100})
    both = routing.select_branch(multi, "ok", "tags").filter(F.array_contains("tags", "long"))
    assert both.count() == calls.filter((F.col("call_type") == "success") & (F.col("duration") > 100)).count()


def test_window_function_receives_whole_windows(spark):
    calls = read_table(spark, data_folder("sf0.001"), "call_records").filter(F.col("sid").isNotNull())

    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sid": [pdf["sid"].iloc[0]], "window_start": [pdf["window_start"].iloc[0]],
                             "window_end": [pdf["window_end"].iloc[0]], "n": [len(pdf)]})

    by_pandas = windows.window_apply(calls, "sid", "arrival_ts", "5 seconds", count_rows,
                                     schema="sid string, window_start timestamp, window_end timestamp, n long")
    by_sql = windows.window_apply(calls, "sid", "arrival_ts", "5 seconds",
                                  lambda: [F.count(F.lit(1)).alias("n")])
    assert rows_of(by_pandas) == rows_of(by_sql)


def test_name_lookup_on_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    calls = read_table(spark, data_folder("sf0.001"), "call_records")
    calls.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "src"))
    stream = spark.readStream.schema(schemas.CALL_RECORDS).parquet(os.path.join(folder, "src"))
    directory = read_table(spark, data_folder("sf0.001"), "phone_book")
    q = (lookup_names(stream, directory).writeStream.format("memory").queryName("named_stream")
         .option("checkpointLocation", os.path.join(folder, "ck")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert rows_of(spark.table("named_stream")) == rows_of(lookup_names(calls, directory))


def test_jdbc_commit_statements_are_idempotent():
    import duckdb
    from callscope.sinks.jdbc import commit_statements
    # An in-memory stand-in for the target database, made up for the test.
    con = duckdb.connect()
    cols = "sid VARCHAR, call_in VARCHAR, call_out VARCHAR, call_type VARCHAR, call_time BIGINT, duration BIGINT"
    con.execute(f"CREATE TABLE calls ({cols})")
    con.execute(f"CREATE TABLE calls_staging ({cols}, stream_id VARCHAR, batch_id BIGINT)")
    con.execute("CREATE TABLE calls_batches (stream_id VARCHAR, batch_id BIGINT)")
    rows = [("s1", "189", "186", "busy", 1000, 0), ("s2", "188", "185", "success", 2000, 7)]
    for stream, row in (("it's a", rows[0]), ("it's a", rows[0]), ("b", rows[1])):
        # A retried batch stages its rows again and commits again; another stream has a batch of the same number.
        con.execute("INSERT INTO calls_staging VALUES (?, ?, ?, ?, ?, ?, ?, ?)", [*row, stream, 5])
        for stmt in commit_statements("calls", "calls_staging", "calls_batches", stream, 5):
            con.execute(stmt)
    assert sorted(con.execute("SELECT * FROM calls").fetchall()) == sorted(rows)
    assert con.execute("SELECT count(*) FROM calls_batches").fetchone()[0] == 2
    assert con.execute("SELECT count(*) FROM calls_staging").fetchone()[0] == 0
