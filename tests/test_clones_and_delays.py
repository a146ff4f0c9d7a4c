"""Callers at two stations at once and the choice of a delay, against brute force on made-up calls."""

import random

import pytest

from callscope.operators.clones import cloned_callers
from callscope.operators.lateness import window_delay_choice
from callscope.operators.windows import tumbling_call_counts

CALLS = "seq bigint, sid string, call_out string, call_type string, call_time bigint, duration bigint"


def clashes_by_hand(rows, until):
    """Look at every second."""
    out = []
    for caller in {r[2] for r in rows} - {None}:
        spans = [(r[1], r[4], r[4] + r[5] * 1000) for r in rows if r[2] == caller and r[1] and r[3] == "success"
                 and (r[4] or 0) > 0 and (r[5] or 0) > 0]
        begun, seen = None, set()
        for t in range(0, until, 1000):
            here = {sid for sid, start, end in spans if start <= t < end}
            if len(here) >= 2:
                begun, seen = t if begun is None else begun, seen | here
            elif begun is not None:
                out.append((caller, begun, t, len(seen)))
                begun, seen = None, set()
    return sorted(out)


@pytest.mark.parametrize("rows_per_bucket", [13, 100_000])
def test_clashes_equal_looking_at_every_second(spark, rows_per_bucket):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.choice(["desk"] * 4 + ["x", "y", None]),
             rng.choice(["success"] * 9 + ["fail", None]), rng.choice([rng.randint(0, 900) * 1000] * 9 + [None]),
             rng.choice([None, -1, 0, 1, 1, 2, 3, 5, 30])) for i in range(600)]
    want = clashes_by_hand(rows, 1_000_000)
    calls = spark.createDataFrame(rows + rows[:90], CALLS)  # some calls are delivered twice
    assert len(want) > 20 and sorted(map(tuple, cloned_callers(calls, rows_per_bucket).collect())) == want


def test_stations_that_hand_over_at_one_instant(spark):
    def call(sid, start, seconds):
        return 0, sid, "x", "success", start, seconds

    long_call = call("a", 1_000, 60)
    calls = spark.createDataFrame([long_call, call("b", 5_000, 5), call("c", 10_000, 5), call("b", 30_000, 5),
                                   call("d", 61_000, 9), call("e", 1_000, 2 ** 62)], CALLS)
    assert sorted(map(tuple, cloned_callers(calls).collect())) == [("x", 5_000, 15_000, 3), ("x", 30_000, 35_000, 2)]
    assert cloned_callers(calls.limit(0)).collect() == []


def test_changes_at_the_edges_of_a_clash(spark):
    """A station left as a clash begins, or reached as it ends, is no part of it; one that is left and reached again counts once."""
    calls = spark.createDataFrame([(0, sid, "x", "success", start * 1000, seconds) for sid, start, seconds in [
        ("a", 1, 9), ("b", 10, 10), ("c", 10, 5), ("d", 15, 5), ("e", 20, 10),  # b with c, then with d; a and e only touch
        ("a", 40, 20), ("b", 45, 15), ("a", 60, 5), ("c", 60, 9)]], CALLS)  # a goes on as b is followed by c
    for rows_per_bucket in (1, 3, None):
        assert sorted(map(tuple, cloned_callers(calls, rows_per_bucket).collect())) == [
            ("x", 10_000, 20_000, 3), ("x", 45_000, 65_000, 3)]


def test_chosen_delay_is_the_least_that_counts_enough(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", None]), "x", "success", rng.choice([None] + [i * 700 - int(rng.expovariate(1 / 4000))] * 9), 1)
            for i in range(400)]
    calls = spark.createDataFrame(rows, CALLS)
    total = sum(r[1] is not None and r[4] is not None for r in rows)

    def in_time(delay):
        return sum(r.n for r in tumbling_call_counts(calls, delay_ms=delay).collect())

    found = {r.per_1000: r for r in window_delay_choice(calls, shares=(500, 900, 999), rows_per_bucket=50).collect()}
    assert set(found) == {500, 900, 999}
    for share, row in found.items():
        assert in_time(row.delay_ms) == total - row.n_late and 1000 * (total - row.n_late) >= share * total
        assert row.delay_ms == 0 or 1000 * in_time(row.delay_ms - 1) < share * total
    assert window_delay_choice(calls.limit(0)).collect() == []
