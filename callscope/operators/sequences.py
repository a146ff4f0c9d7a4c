"""Per-key sequences in order: gaps between calls and runs of consecutive events.

Keys here are callers and users, and a few of them (outbound desks, a probing
account) hold a large share of rows.  Everything ordered goes through the
bucketed helpers of ``callscope.operators.ordered`` so no key is sorted in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.dedup import first_deliveries
from callscope.operators.ordered import (Buckets, apart_when_busy, next_rows, plan_buckets, previous_value,
                                         running_sum)
from callscope.session import written


def gap_from_first(calls: DataFrame, key: str = "call_out", time_col: str = "call_time",
                   order_col: str = "seq") -> DataFrame:
    """Per caller, the distance in ms from each later row to the caller's anchor.

    The anchor is the time of the caller's first row (in arrival order) whose
    time is not 0; that row and earlier ones give nothing; zero gaps are kept.
    The anchor is a plain aggregate (combined per partition), written down and
    joined back by key, so that Spark splits a hot caller's rows.
    """
    rows = calls.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    anchors = (rows.filter(F.col(time_col) != 0).groupBy(key)
               .agg(F.min_by(F.struct(F.col(order_col).alias("a_seq"),
                                      F.col(time_col).alias("a_time")),
                             F.col(order_col)).alias("a")))
    joined = rows.join(written(anchors.select(F.col(key).alias("a_key"), "a"), "anchors"), F.col(key) == F.col("a_key"))
    return (joined.filter(F.col(order_col) > F.col("a.a_seq"))
            .select(order_col, key, F.abs(F.col(time_col) - F.col("a.a_time")).alias("gap")))


def gap_from_previous(calls: DataFrame, key: str = "call_out", time_col: str = "call_time",
                      order_col: str = "seq",
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Per caller, ms since the caller's previous row in arrival order; first rows and 0 gaps drop."""
    rows = calls.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull()) \
        .select(order_col, key, time_col)
    prev = previous_value(rows, [key], [order_col], time_col, "__prev",
                          rows_per_bucket=rows_per_bucket)
    gap = F.abs(F.col(time_col) - F.col("__prev"))
    return (prev.filter(F.col("__prev").isNotNull()).select(order_col, key, gap.alias("gap"))
            .filter(F.col("gap") != 0))


def consecutive_matches(events: DataFrame, key: str, order_cols: list[str],
                        steps: list[Column], time_col: str, within: int,
                        carry: list[str],
                        rows_per_bucket: int | None = None) -> DataFrame:
    """Find runs of ``len(steps)`` consecutive events of one key meeting the steps in turn.

    Events of a key are ordered by ``order_cols``; any event between two steps
    breaks the run (strict contiguity), matches may overlap, and the last
    step's time minus the first's must be below ``within``.  ``carry`` names
    the columns reported per step.  Returns the key and, for each step i
    (1-based), ``s{i}_{c}`` for every carried column.
    """
    k = len(steps)
    if k < 1:
        raise ValueError("at least one step is needed")
    flags = [f"__p{i}" for i in range(k)]
    base = events.select(key, *sorted(set(order_cols) | set(carry) | {time_col}),
                         *[F.coalesce(s, F.lit(False)).alias(f) for s, f in zip(steps, flags)])
    cols = sorted(set(carry) | {time_col} | set(flags))
    ahead = next_rows(base, [key], order_cols, cols, k - 1, prefix="__n",
                      rows_per_bucket=rows_per_bucket) if k > 1 else base

    def step_col(i: int, c: str) -> Column:
        return F.col(c) if i == 0 else F.col(f"__n{i}_{c}")

    cond = F.col(flags[0])
    for i in range(1, k):
        cond = cond & F.coalesce(step_col(i, flags[i]), F.lit(False))
    cond = cond & ((step_col(k - 1, time_col) - F.col(time_col)) < F.lit(within))
    picks = [step_col(i, c).alias(f"s{i + 1}_{c}") for i in range(k) for c in carry]
    return ahead.filter(cond).select(key, *picks)


def failed_login_runs(logins: DataFrame, within_s: int = 10, steps: list[Column] | None = None,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Three consecutive failed logins of a user within ``within_s`` seconds of event time."""
    steps = steps or [F.col("event_type") == "fail"] * 3
    rows = logins.filter(F.col("user_name").isNotNull() & F.col("event_time").isNotNull())
    m = consecutive_matches(rows, "user_name", ["event_time", "id"], steps, "event_time",
                            within_s, ["id", "event_time"], rows_per_bucket)
    n = len(steps)
    names = ["first", "second", "third"] + [f"step{i}" for i in range(4, n + 1)]
    return m.select("user_name",
                    *[F.col(f"s{i + 1}_id").alias(f"{names[i]}_id") for i in range(n)],
                    *[F.col(f"s{i + 1}_event_time").alias(f"{names[i]}_time") for i in range(n)])


def suspicious_login_users(logins: DataFrame, **kwargs) -> DataFrame:
    """Users with at least one failed-login run: how many runs and when the first began."""
    runs = failed_login_runs(logins, **kwargs)
    return (runs.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.min("first_time").alias("first_match_time")))


def closed_runs(events: DataFrame, key: str, order_cols: list[str], repeated: Column, closing: Column,
                least: int, within: int, rows_per_bucket: int | None = None) -> DataFrame:
    """Find runs of at least ``least`` consecutive ``repeated`` events of a key that a ``closing`` event ends.

    Events of a key follow ``order_cols``: an integer time, then an id.  The
    last ``least`` events of the run must begin less than ``within`` before the
    closing one.  Any other event in between ends the run without a match.
    Returns ``key, closed_by, closed_at, n_events, first_at``.  A run may have
    any length: its events are numbered by what came before them and added up,
    never gathered.
    """
    time, event_id = order_cols
    rows = events.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, time, event_id, F.coalesce(repeated, F.lit(False)).alias("repeated"),
        F.coalesce(closing, F.lit(False)).alias("closing"))
    buckets = plan_buckets(rows, time, rows_per_bucket)
    others = (~F.col("repeated")).cast("bigint")
    numbered = running_sum(rows, [key], order_cols, others, "run", buckets)
    ahead = next_rows(numbered, [key], order_cols, [time, event_id, "repeated", "closing"], least, "n", buckets)
    ends_run = F.col(f"n{least}_closing") & (F.col(f"n{least}_{time}") - F.col(time) < within)
    for i in range(1, least):
        ends_run = ends_run & F.col(f"n{i}_repeated")
    end = F.struct(F.col(f"n{least}_{event_id}").alias("id"), F.col(f"n{least}_{time}").alias("at"))
    return (ahead.filter("repeated").groupBy(key, "run")
            .agg(F.count(F.lit(1)).alias("n_events"), F.min(time).alias("first_at"),
                 F.max(F.when(ends_run, end)).alias("end"))
            .filter("end is not null")
            .select(key, F.col("end.id").alias("closed_by"), F.col("end.at").alias("closed_at"), "n_events", "first_at"))


def login_break_ins(logins: DataFrame, least: int = 3, within_s: int = 10,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Successful logins right after at least ``least`` failed ones, the last of these within ``within_s`` seconds.

    Rows with one id are copies of one event.  Types are compared exactly, so
    a variant such as ``FAIL`` ends a run like any other event.
    """
    runs = closed_runs(logins.dropDuplicates(["id"]), "user_name", ["event_time", "id"],
                       F.col("event_type") == "fail", F.col("event_type") == "success", least, within_s, rows_per_bucket)
    return runs.select(F.col("closed_by").alias("success_id"), "user_name", F.col("closed_at").alias("success_time"),
                       F.col("n_events").alias("n_failures"), F.col("first_at").alias("first_failure_time"))


def failed_call_runs(calls: DataFrame, within_ms: int = 10_000,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Three consecutive failed calls of a caller, first to third under ``within_ms``."""
    rows = calls.filter(F.col("call_out").isNotNull() & F.col("call_time").isNotNull())
    steps = [F.col("call_type") == "fail"] * 3
    m = consecutive_matches(rows, "call_out", ["call_time", "seq"], steps, "call_time",
                            within_ms, ["seq", "call_time"], rows_per_bucket)
    return m.select("call_out",
                    F.col("s1_seq").alias("first_seq"), F.col("s2_seq").alias("second_seq"),
                    F.col("s3_seq").alias("third_seq"),
                    F.col("s1_call_time").alias("first_time"),
                    F.col("s3_call_time").alias("third_time"))


def repeat_call_pairs(calls: DataFrame, within_ms: int = 60_000,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Caller and callee pairs that call again less than ``within_ms`` later.

    Calls of a pair are ordered by call time, then seq.  A call is a repeat
    start when the pair's next call follows it within the bound.  One row per
    pair with a repeat: calls, repeats, and repeats whose first call failed
    (type exactly ``fail``).  The next call comes from the bucketed ``lead``,
    so a busy pair (a desk calling a hotline) is never sorted in one task.
    """
    rows = (calls.filter(F.col("call_out").isNotNull() & F.col("call_in").isNotNull()
                         & F.col("call_time").isNotNull())
            .select("call_out", "call_in", "seq", "call_time",
                    F.coalesce(F.col("call_type") == "fail", F.lit(False)).alias("failed")))
    ahead = next_rows(rows, ["call_out", "call_in"], ["call_time", "seq"], ["call_time"], 1,
                      prefix="__n", rows_per_bucket=rows_per_bucket)
    repeat = F.coalesce(F.col("__n1_call_time") - F.col("call_time") < F.lit(within_ms), F.lit(False))
    return (ahead.groupBy("call_out", "call_in")
            .agg(F.count(F.lit(1)).alias("n_calls"), F.count_if(repeat).alias("n_repeats"),
                 F.count_if(repeat & F.col("failed")).alias("n_repeats_after_fail"))
            .filter(F.col("n_repeats") > 0))


def station_handover_gaps(calls: DataFrame, within_ms: int = 10_000,
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Calls placed from another base station less than ``within_ms`` after the caller's previous call.

    A caller's calls with a station and a call time are ordered by call time,
    then seq.  One row per call whose previous call used a different station
    and started less than ``within_ms`` before it: ``call_out, seq, prev_sid,
    sid, gap`` (ms).  The previous call comes from the bucketed ``lag``.
    """
    rows = (calls.filter(F.col("call_out").isNotNull() & F.col("sid").isNotNull()
                         & F.col("call_time").isNotNull())
            .select("call_out", "seq", "sid", "call_time",
                    F.struct("call_time", "sid").alias("__cur")))
    prev = previous_value(rows, ["call_out"], ["call_time", "seq"], "__cur", "__prev",
                          rows_per_bucket=rows_per_bucket)
    gap = F.col("call_time") - F.col("__prev.call_time")
    return (prev.filter(F.col("__prev").isNotNull() & (F.col("__prev.sid") != F.col("sid"))
                        & (gap < F.lit(within_ms)))
            .select("call_out", "seq", F.col("__prev.sid").alias("prev_sid"), "sid", gap.alias("gap")))


def callee_busy_streaks(calls: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Longest series of consecutive busy answers of each callee, in arrival order.

    A call delivered again counts where it came first.  Calls are numbered by
    the other calls before them, so a streak is a group of its own and no
    callee's calls are gathered.
    """
    rows = calls.filter(F.col("call_in").isNotNull())
    return apart_when_busy(rows, "call_in", plan_buckets(rows, "seq", rows_per_bucket, key="call_in"), _busy_streaks)


def _busy_streaks(calls: DataFrame, buckets: Buckets) -> DataFrame:
    once = first_deliveries(calls)
    busy = F.coalesce(F.col("call_type") == "busy", F.lit(False))
    numbered = running_sum(once.select("call_in", "seq", "arrival_ts", busy.alias("busy")), ["call_in"], ["seq"],
                           (~F.col("busy")).cast("bigint"), "run", buckets)
    answers = numbered.filter("busy").select("call_in", "run", "seq", "arrival_ts")
    if buckets.n == 1:  # no streak is long: count apart from the tasks that sort all calls, which lowers their memory
        answers = answers.repartition("call_in", "run")
    return (answers.groupBy("call_in", "run")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_busy"),
                 F.min_by("arrival_ts", "seq").alias("first_ts"), F.max_by("arrival_ts", "seq").alias("last_ts"))
            .drop("run"))


def login_sessions(logins: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Each successful login with the user's next login or logout, which ends the session.

    Rows with one id are one event; all other event types are ignored.  A
    session that nothing ends yet has nulls for its end.
    """
    rows = (logins.filter(F.col("event_type").isin("success", "logout") & F.col("user_name").isNotNull()
                          & F.col("event_time").isNotNull()).dropDuplicates(["id"]))
    ahead = next_rows(rows, ["user_name"], ["event_time", "id"], ["id", "event_time", "event_type"], 1,
                      rows_per_bucket=rows_per_bucket)
    ended_by = F.when(F.col("next1_event_type") == "success", "login").otherwise(F.col("next1_event_type"))
    return (ahead.filter("event_type = 'success'")
            .select(F.col("id").alias("login_id"), "user_name", F.col("event_time").alias("login_time"),
                    F.col("next1_id").alias("end_id"), F.col("next1_event_time").alias("end_time"),
                    ended_by.alias("ended_by")))
