"""Approximate jobs within their stated bounds, and topic decoding against Python."""

import collections

import pytest

from callscope.operators import sketches
from callscope.plans import calls, lines, text, topics
from callscope.sources.tables import read_table

from testkit import data_folder, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_callers_within_five_percent(spark, folder_name):
    folder = data_folder(folder_name)
    got = {r["sid"]: r["approx_callers"] for r in calls.approx_distinct_callers(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT sid, count(DISTINCT call_out) FROM call_records "
        "WHERE sid IS NOT NULL AND call_out IS NOT NULL GROUP BY sid").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_duration_quantiles_rank_bounds(spark):
    folder = data_folder("sf0.01")
    got = calls.approx_duration_quantiles(spark, folder).collect()
    values = collections.defaultdict(list)
    for sid, d in duck(folder).execute(
            "SELECT sid, duration FROM call_records WHERE call_type = 'success' "
            "AND sid IS NOT NULL AND duration IS NOT NULL").fetchall():
        values[sid].append(d)
    assert len(got) == len(values)
    for r in got:
        d = sorted(values[r["sid"]])
        n = len(d)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert v in d
            below = sum(1 for x in d if x < v)
            at_or_below = sum(1 for x in d if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_frequent_words_bounds(spark):
    folder = data_folder("sf0.01")
    exact = {r["word"]: r["n"] for r in text.batch_word_count(spark, folder).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_n"] for r in text.approx_word_counts(spark, folder).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + 0.0005 * total


def test_frequent_words_with_tiny_summaries(spark):
    df = spark.createDataFrame([("a a a b",), ("a c d e",), ("f a b",)] * 50, "line string").repartition(4)
    got = {r["word"]: r["est_n"] for r in sketches.frequent_words(df, support=0.2, error=0.1).collect()}
    assert "a" in got and 250 <= got["a"] <= 250 + 0.1 * 600
    assert "c" not in got


def _python_records(spark, folder):
    return read_table(spark, folder, "topic_messages").collect()


def test_topic_decoding_matches_python(spark):
    folder = data_folder("odd")
    recs = _python_records(spark, folder)

    def dec(b, null_text):
        return null_text if b is None else bytes(b).decode("utf-8", "replace")

    want_pairs = sorted((r["partition_id"], r["msg_offset"], dec(r["key"], "null"), dec(r["value"], "null"))
                        for r in recs if r["topic"] == "kv-feed")
    got_pairs = sorted(tuple(r) for r in topics.topic_pair_ingest(spark, folder).collect())
    assert got_pairs == want_pairs
    want_vals = sorted(((r["partition_id"], r["msg_offset"], dec(r["value"], None))
                        for r in recs if r["topic"] == "word-feed"), key=repr)
    got_vals = sorted((tuple(r) for r in topics.topic_value_ingest(spark, folder).collect()), key=repr)
    assert got_vals == want_vals
    counts = collections.Counter(dec(r["key"], "null") for r in recs if r["topic"] == "kv-feed")
    assert {r["key"]: r["n"] for r in topics.topic_key_counts(spark, folder).collect()} == counts


def test_connect_word_pairs_matches_python(spark):
    import re
    folder = data_folder("odd")
    recs = _python_records(spark, folder)
    want = []
    for r in recs:
        if r["topic"] == "kv-feed" and r["key"] is not None and r["value"] is not None:
            try:
                k, v = bytes(r["key"]).decode("utf-8"), bytes(r["value"]).decode("utf-8")
            except UnicodeDecodeError:
                continue
            if re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31:
                want.append((k, int(v)))
        elif r["topic"] == "word-feed" and r["value"] is not None:
            want.append((bytes(r["value"]).decode("utf-8", "replace"), 1))
    got = [tuple(r) for r in topics.connect_word_pairs(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_latest_pair_per_key_matches_python(spark):
    folder = data_folder("odd")
    best = {}
    for r in _python_records(spark, folder):
        if r["topic"] != "kv-feed":
            continue
        k = "null" if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        v = "null" if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        order = (r["msg_ts"], r["partition_id"], r["msg_offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, v, r["msg_ts"])
    got = {r["key"]: (r["value"], r["msg_ts"]) for r in topics.topic_pair_latest(spark, folder).collect()}
    assert got == {k: (v, ts) for k, (_, v, ts) in best.items()}


def test_topic_calls_and_union(spark):
    folder = data_folder("odd")
    ingested = topics.topic_call_ingest(spark, folder).count()
    station = sum(1 for r in _python_records(spark, folder) if r["topic"] == "station-feed")
    assert 0 < ingested <= station
    total = (read_table(spark, folder, "call_records").count()
             + lines.parse_call_lines(spark, folder).count() + ingested)
    assert lines.union_call_streams(spark, folder).count() == total
