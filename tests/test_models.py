"""Random inputs against short row-at-a-time models of the sequential rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callscope.operators import alerts, lateness, sequences
from callscope.operators.ordered import ROWS_PER_BUCKET_CONF

T0 = dt.datetime(2026, 3, 2)
CALLS = ("seq bigint, sid string, call_out string, call_in string, call_type string, "
         "call_time bigint, duration bigint, arrival_ts timestamp")
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _small_buckets(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "4")


# --- failure alerts -------------------------------------------------------

def alert_model(rows, timeout=8):
    """rows: (callee, type, second) in arrival order; returns sorted (callee, alert second)."""
    pending, out = {}, []
    for callee, typ, t in rows:
        d = pending.get(callee)
        if d is not None and t >= d:
            out.append((callee, d))
            pending.pop(callee)
            d = None
        if typ == "fail":
            if d is None:
                pending[callee] = t + timeout
        elif d is not None:
            pending.pop(callee)
    out.extend(pending.items())
    return sorted(out)


alert_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]),
                                st.sampled_from(["fail", "fail", "fail", "fail", "busy", "FAIL", "success"]),
                                st.integers(0, 12)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(alert_rows)
def test_alerts_match_model(spark, rows):
    _small_buckets(spark)
    t, timed = 0, []
    for callee, typ, step in rows:
        t += step
        timed.append((callee, typ, t))
    df = spark.createDataFrame(
        [(i + 1, "s", "X", c, typ, 0, 0, T0 + dt.timedelta(seconds=sec)) for i, (c, typ, sec) in enumerate(timed)],
        CALLS)
    got = sorted((r["call_in"], int((r["alert_ts"] - T0).total_seconds()))
                 for r in alerts.failure_alerts(df).collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == alert_model(timed)


# --- failed-login runs ----------------------------------------------------

def runs_model(rows, within=10):
    out = []
    for user in {r[1] for r in rows}:
        ev = sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0]))
        for a, b, c in zip(ev, ev[1:], ev[2:]):
            if a[2] == b[2] == c[2] == "fail" and c[3] - a[3] < within:
                out.append((user, a[0], b[0], c[0], a[3], b[3], c[3]))
    return sorted(out)


login_rows = st.lists(st.tuples(st.sampled_from(["u", "v"]),
                                st.sampled_from(["fail", "fail", "fail", "success", "FAIL", None]),
                                st.integers(0, 40)), min_size=1, max_size=40)


@SETTINGS
@given(login_rows)
def test_login_runs_match_model(spark, rows):
    _small_buckets(spark)
    full = [(i, u, typ, t) for i, (u, typ, t) in enumerate(rows)]
    df = spark.createDataFrame(full, "id bigint, user_name string, event_type string, event_time bigint")
    got = sorted(tuple(r) for r in sequences.failed_login_runs(df).collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == runs_model(full)


# --- lateness -------------------------------------------------------------

def lateness_model(rows, size=10_000, slide=5000, delay=2000, late=5000):
    """rows: (seq, sid, call_time) in arrival order; returns ({(sid, start): (n, n_late)}, late seqs)."""
    counts, late_rows, seen = {}, [], None
    for seq, sid, t in rows:
        wm = None if seen is None else seen - delay
        refused_all = True
        for start in {t - (t % slide) - k * slide for k in range(size // slide)}:
            last = start + size - 1
            if wm is None or wm < last + late:
                refused_all = False
                if sid is not None:
                    n, nl = counts.get((sid, start), (0, 0))
                    counts[(sid, start)] = (n + 1, nl + (wm is not None and wm >= last))
        if refused_all and sid is not None:
            late_rows.append(seq)
        seen = t if seen is None else max(seen, t)
    return counts, sorted(late_rows)


late_input = st.lists(st.tuples(st.sampled_from(["s1", "s2", None]), st.integers(-6, 20)),
                      min_size=1, max_size=40)


@SETTINGS
@given(late_input)
def test_lateness_matches_model(spark, rows):
    _small_buckets(spark)
    base, t, full = 100_000, 0, []
    for i, (sid, step) in enumerate(rows):
        t = max(0, t + step * 1000)
        full.append((i + 1, sid, base + t))
    df = spark.createDataFrame([(s, sid, "a", "b", "busy", ct, 0, T0) for s, sid, ct in full], CALLS)
    got = {(r["sid"], int(r["window_start"].timestamp() * 1000) - int(dt.datetime(1970, 1, 1).timestamp() * 1000)):
           (r["n"], r["n_late"]) for r in lateness.late_window_counts(df).collect()}
    got_late = sorted(r["seq"] for r in lateness.late_rows(df).collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    counts, late = lateness_model(full)
    assert got == counts
    assert got_late == late


# --- gaps -----------------------------------------------------------------

gap_input = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 5)), min_size=1, max_size=30)


@SETTINGS
@given(gap_input)
def test_gaps_match_model(spark, rows):
    _small_buckets(spark)
    df = spark.createDataFrame([(i + 1, "s", c, "x", "busy", t, 0, T0) for i, (c, t) in enumerate(rows)], CALLS)
    first = sorted(tuple(r) for r in sequences.gap_from_first(df).collect())
    prev = sorted(tuple(r) for r in sequences.gap_from_previous(df).collect())
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    anchor, last, want_first, want_prev = {}, {}, [], []
    for i, (c, t) in enumerate(rows):
        seq = i + 1
        if anchor.get(c):
            want_first.append((seq, c, abs(t - anchor[c])))
        elif t != 0:
            anchor[c] = t
        if c in last and t != last[c]:
            want_prev.append((seq, c, abs(t - last[c])))
        last[c] = t
    assert first == sorted(want_first)
    assert prev == sorted(want_prev)


def test_alerts_on_a_long_dense_failing_stretch(spark):
    import random
    rnd = random.Random(7)
    rows, t = [], 0
    for i in range(400):
        if i in (150, 151, 320):
            rows.append(("HOT", "busy", t))
        else:
            rows.append(("HOT", "fail", t))
        t += 1 if i < 200 else rnd.choice([0, 1, 2, 3, 5, 7])
    rows.append(("COLD", "fail", 3))
    rows.sort(key=lambda r: r[2])
    spark.conf.set(ROWS_PER_BUCKET_CONF, "16")
    try:
        df = spark.createDataFrame(
            [(i + 1, "s", "X", c, typ, 0, 0, T0 + dt.timedelta(seconds=sec)) for i, (c, typ, sec) in enumerate(rows)],
            CALLS)
        got = sorted((r["call_in"], int((r["alert_ts"] - T0).total_seconds()))
                     for r in alerts.failure_alerts(df).collect())
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == alert_model(rows)
