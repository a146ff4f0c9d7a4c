"""Small exact cases for the token, parsing, gap, pattern, alert and lateness rules."""

import datetime as dt

from pyspark.sql import functions as F

from callscope.functions.text import ctl_trim, jvm_split, strict_long, utf8_or_null_text, utf8_text
from callscope.operators import alerts, lateness, sequences, windows
from callscope.operators.enrich import lookup_names
from callscope.sources.call_lines import parse_call_lines
from callscope.sources.csv_table import csv_records

CALL_SCHEMA = ("seq bigint, sid string, call_out string, call_in string, call_type string, "
               "call_time bigint, duration bigint, arrival_ts timestamp")

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def calls(spark, rows):
    """rows: (seq, sid, call_out, call_in, call_type, call_time_ms, duration, arrival_seconds)."""
    full = [(s, sid, o, i, t, ct, d, T0 + dt.timedelta(seconds=a)) for s, sid, o, i, t, ct, d, a in rows]
    return spark.createDataFrame(full, CALL_SCHEMA)


def test_jvm_split_rules(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("x\t y\r",)], "line string")
    got = [r[0] for r in df.select(jvm_split("line", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\t", "y\r"]]


def test_jvm_split_on_regex_metacharacters(spark):
    df = spark.createDataFrame([("a|b||",), ("a.b",)], "line string")
    assert [r[0] for r in df.select(jvm_split("line", "|")).collect()] == [["a", "b"], ["a.b"]]
    assert [r[0] for r in df.select(jvm_split("line", ".")).collect()] == [["a|b||"], ["a", "b"]]


def test_ctl_trim_and_strict_long(spark):
    df = spark.createDataFrame([("\t 12\r\n",), ("1.5",), ("+7",), ("-3",), ("12s",),
                                ("99999999999999999999",), ("",)], "v string")
    got = [r[0] for r in df.select(strict_long(ctl_trim("v"))).collect()]
    assert got == [12, None, 7, -3, None, None, None]


def test_parse_call_lines_rules(spark):
    # Made-up call lines for the test, including malformed ones.
    lines = [
        (1, "\tst_1 , 186 ,189,success,\t1000 ,5\r"),
        (2, "st_2,186,189,busy,2000,0,extra,fields"),
        (3, "st_3,186,189,fail,3000"),
        (4, "st_4,186,189,success,4000,1.5"),
        (5, "st_5,186,189,success,5000,7,,,"),
        (6, ""),
        (7, ",,,,,"),
        (8, "sid,call_out,call_in,call_type,call_time,duration"),
        (9, ",,,,6000,1"),
    ]
    df = spark.createDataFrame(lines, "seq bigint, line string")
    good, bad = parse_call_lines(df)
    g = {r["seq"]: r for r in good.collect()}
    assert sorted(g) == [1, 2, 5, 9]
    assert (g[1]["sid"], g[1]["call_out"], g[1]["call_time"], g[1]["duration"]) == ("st_1", "186", 1000, 5)
    assert g[9]["sid"] == "" and g[9]["call_type"] == ""
    assert sorted(r["seq"] for r in bad.collect()) == [3, 4, 6, 7, 8]


def test_csv_records_need_exactly_six_untrimmed_fields(spark):
    df = spark.createDataFrame([(1, "a,b,c,d,1,2"), (2, "a,b,c,d,1,2,"), (3, "a,b,c,d, 1,2"),
                                (4, ",,,,-1,+2"), (5, "")], "seq bigint, line string")
    got = {r["seq"]: r for r in csv_records(df).collect()}
    assert 5 not in got
    assert [got[i]["parses"] for i in (1, 2, 3, 4)] == [True, False, False, True]
    assert (got[4]["f1"], got[4]["f5"], got[4]["f6"]) == ("", -1, 2)


def test_utf8_decoding_matches_maximal_subpart_replacement(spark):
    # Made-up byte strings, some deliberately invalid UTF-8.
    samples = [b"ok", b"ab\xffcd", b"\xe2\x82", b"\xf0\x9f\x98\x80x", b"\xc3\x28", b"\xed\xa0\x80",
               b"\xf4\x90\x80\x80", b"", None]
    df = spark.createDataFrame([(bytearray(s) if s is not None else None,) for s in samples], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    want = [s.decode("utf-8", "replace") if s is not None else None for s in samples]
    assert got == want
    assert df.select(utf8_or_null_text("b")).collect()[-1][0] == "null"


def test_gaps_from_first_and_previous(spark):
    rows = [(i + 1, "s", "A", "B", "busy", t, 0, i) for i, t in enumerate([10, 14, 14, 7])]
    df = calls(spark, rows)
    assert sorted(r["gap"] for r in sequences.gap_from_first(df).collect()) == [3, 4, 4]
    assert [r["gap"] for r in sequences.gap_from_previous(df).orderBy("seq").collect()] == [4, 7]


def test_gap_from_first_skips_leading_zero_times(spark):
    rows = [(1, "s", "A", "B", "busy", 0, 0, 0), (2, "s", "A", "B", "busy", 50, 0, 1),
            (3, "s", "A", "B", "busy", 0, 0, 2), (4, "s", "A", "B", "busy", 80, 0, 3)]
    got = {r["seq"]: r["gap"] for r in sequences.gap_from_first(calls(spark, rows)).collect()}
    assert got == {3: 50, 4: 30}


def _logins(spark, rows):
    return spark.createDataFrame(rows, "id bigint, user_name string, event_type string, event_time bigint")


def test_failed_login_runs_rules(spark):
    rows = [(1, "u", "fail", 0), (2, "u", "fail", 1), (3, "u", "success", 2), (4, "u", "fail", 3)]
    assert sequences.failed_login_runs(_logins(spark, rows)).count() == 0
    rows = [(1, "a", "fail", 0), (2, "a", "fail", 5), (3, "a", "fail", 10),
            (4, "b", "fail", 0), (5, "b", "fail", 5), (6, "b", "fail", 9)]
    got = sequences.failed_login_runs(_logins(spark, rows)).collect()
    assert [(r["user_name"], r["first_id"], r["third_id"]) for r in got] == [("b", 4, 6)]
    rows = [(i, "c", "fail", t) for i, t in enumerate([57, 58, 60, 62])]
    got = sorted((r["first_time"], r["second_time"], r["third_time"])
                 for r in sequences.failed_login_runs(_logins(spark, rows)).collect())
    assert got == [(57, 58, 60), (58, 60, 62)]


def _alert_times(spark, events):
    rows = [(i + 1, "s", "X", "B", typ, 0, 0, sec) for i, (typ, sec) in enumerate(events)]
    out = alerts.failure_alerts(calls(spark, rows)).collect()
    return sorted(int((r["alert_ts"] - T0).total_seconds()) for r in out)


def test_failure_alert_rules(spark):
    events = [("fail", 0), ("fail", 3), ("fail", 8), ("fail", 20), ("busy", 25)]
    assert _alert_times(spark, events) == [8, 16]
    assert _alert_times(spark, [("fail", 0), ("busy", 7)]) == []
    assert _alert_times(spark, [("fail", 0), ("success", 8)]) == [8]
    assert _alert_times(spark, [("fail", 0), ("FAIL", 3)]) == []
    assert _alert_times(spark, [("fail", 0)]) == [8]


def test_window_boundaries_and_longest_tie(spark):
    rows = [(1, "s", "A", "B", "success", 4999, 3, 0), (2, "s", "A", "B", "success", 5000, 3, 1)]
    got = sorted((r["window_start"], r["n"]) for r in windows.tumbling_call_counts(calls(spark, rows)).collect())
    assert [n for _, n in got] == [1, 1]
    rows = [(1, "s", "A", "B", "success", 1000, 9, 0), (2, "s", "C", "D", "success", 2000, 9, 1)]
    best = windows.longest_call(calls(spark, rows)).collect()
    assert {r["seq"] for r in best} == {2}


def test_lateness_example(spark):
    times = [101, 113, 104, 118, 103, 106]
    rows = [(i + 1, "s", "A", "B", "busy", t * 1000, 0, i) for i, t in enumerate(times)]
    df = calls(spark, rows)
    counts = {int(r["window_start"].timestamp()) - int(dt.datetime(1970, 1, 1).timestamp()): (r["n"], r["n_late"])
              for r in lateness.late_window_counts(df).collect()}
    assert {k: v[0] for k, v in counts.items()} == {95: 1, 100: 2, 105: 2, 110: 2, 115: 1}
    assert sum(v[1] for v in counts.values()) >= 2
    assert [r["call_time"] for r in lateness.late_rows(df).collect()] == [103000]


def test_lookup_names_rules(spark):
    # Numbers and names are made up for the test.
    rows = [(1, "s", "111", "222", "success", 0, 1, 0), (2, "s", "333", None, "success", 0, 1, 1),
            (3, "s", "111", "444", "busy", 0, 1, 2)]
    directory = spark.createDataFrame([("111", "Ann"), ("111", "Bob"), ("222", None), ("+86 333", "Cy")],
                                      "phone_number string, name string")
    got = {r["seq"]: (r["call_out"], r["call_in"]) for r in lookup_names(calls(spark, rows), directory).collect()}
    assert got == {1: ("Ann", None), 2: ("333", None)}


def test_text_file_jobs_and_python_split(spark, scratch_dir):
    import os
    from callscope.functions.udtf import register_python_split, register_split_words
    from callscope.jobs import run_text_job
    from callscope.sources.text_files import read_text_lines
    path = os.path.join(scratch_dir, "words.txt")
    with open(path, "w") as fh:
        fh.write("hello world\nhello spark\n")
    out = os.path.join(scratch_dir, "counts")
    run_text_job(spark, "batch_word_count", path, out)
    got = {r["word"]: r["n"] for r in spark.read.parquet(out).collect()}
    assert got == {"hello": 2, "world": 1, "spark": 1}
    read_text_lines(spark, path).createOrReplaceTempView("some_lines")
    fn = register_python_split(spark, lambda s: s.strip().split(" "))
    py = {r[0]: r[1] for r in spark.sql(
        f"SELECT word, sum(c) FROM some_lines, LATERAL {fn}(line) GROUP BY word").collect()}
    sql_fn = register_split_words(spark)
    jvm = {r[0]: r[1] for r in spark.sql(
        f"SELECT word, sum(c) FROM some_lines, LATERAL {sql_fn}(line) GROUP BY word").collect()}
    assert py == jvm == got


def test_standalone_job_writes_its_result(spark, scratch_dir):
    import os
    from callscope.jobs import JOBS, main
    out = os.path.join(scratch_dir, "hourly")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["station_hourly_summary", "--input", folder, "--output", out])
    got = spark.read.parquet(out)
    assert got.count() == JOBS["station_hourly_summary"](spark, folder).count()


def test_late_counts_and_rows_from_one_run_agree(spark):
    import os
    from callscope.sources.tables import read_table
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = read_table(spark, folder, "call_records")
    counts, late = lateness.late_outputs(df)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, lateness.late_window_counts(df).collect()))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, lateness.late_rows(df).collect()))
    # Every counted row is in some window's count; a late row is in none.
    late_seqs = {r["seq"] for r in late.collect()}
    flagged = lateness.with_late_flag(df).filter(F.col("sid").isNotNull())
    assert {r["seq"] for r in flagged.filter("is_late").collect()} == late_seqs


def test_csv_files_lenient_and_strict(spark, scratch_dir):
    import os
    import pytest
    from callscope.sources.csv_table import read_csv_files
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder, exist_ok=True)
    # Made-up call records for the test, one of them malformed.
    with open(os.path.join(folder, "calls.csv"), "w") as fh:
        fh.write("st_1,186,189,success,1000,5\n st_2,186,,busy,2000,0\nst_3,186,189,fail,abc,0\n")
    rows = sorted(tuple(r) for r in read_csv_files(spark, folder).collect())
    assert rows == [(" st_2", "186", "", "busy", 2000, 0), ("st_1", "186", "189", "success", 1000, 5)]
    with pytest.raises(Exception):
        read_csv_files(spark, folder, strict=True).collect()


def test_table_stream_from_one_file(spark):
    import os
    import tempfile
    from callscope.sources.tables import read_stream_table
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stream = read_stream_table(spark, folder, "login_events")
    q = (stream.writeStream.format("memory").queryName("login_stream")
         .option("checkpointLocation", tempfile.mkdtemp(prefix="ck-")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert spark.table("login_stream").count() == spark.read.parquet(os.path.join(folder, "login_events.parquet")).count()
