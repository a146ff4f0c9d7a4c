"""Expected-result SQL (DuckDB dialect) stating what the call-record jobs return.

Each constant computes the same result as the job of the same name, written
directly over the ``call_records`` and ``phone_book`` tables with plain window
functions and joins.  The test suite runs them with DuckDB and compares.
Timestamps are produced as UTC wall-clock ``TIMESTAMP`` values.
"""

STATION_CALL_COUNTS_SQL = """
SELECT sid, count(*) AS log_count
FROM call_records WHERE sid IS NOT NULL GROUP BY sid
"""

STATION_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT sid, count(*) AS n FROM call_records WHERE sid IS NOT NULL GROUP BY sid)
SELECT true AS is_add, sid, CAST(unnest(range(1, n + 1)) AS BIGINT) AS log_count FROM c
UNION ALL
SELECT false AS is_add, sid, CAST(unnest(range(1, n)) AS BIGINT) AS log_count FROM c
"""

SUCCESS_DURATION_BY_STATION_SQL = """
SELECT sid, CAST(sum(duration) AS BIGINT) AS d_c
FROM call_records WHERE call_type = 'success' AND sid IS NOT NULL GROUP BY sid
"""

RUNNING_SUCCESS_DURATION_SQL = """
SELECT seq, sid,
       CAST(sum(duration) OVER (PARTITION BY sid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM call_records
WHERE call_type = 'success' AND sid IS NOT NULL AND duration IS NOT NULL
"""

GAP_FROM_FIRST_CALL_SQL = """
WITH r AS (
  SELECT seq, call_out, call_time FROM call_records
  WHERE call_out IS NOT NULL AND call_time IS NOT NULL
), a AS (
  SELECT call_out, min(seq) AS a_seq FROM r WHERE call_time <> 0 GROUP BY call_out
)
SELECT r.seq, r.call_out, abs(r.call_time - anchor.call_time) AS gap
FROM r JOIN a USING (call_out)
JOIN r AS anchor ON anchor.seq = a.a_seq
WHERE r.seq > a.a_seq
"""

GAP_FROM_PREVIOUS_CALL_SQL = """
SELECT seq, call_out, gap FROM (
  SELECT seq, call_out,
         abs(call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY seq)) AS gap
  FROM call_records WHERE call_out IS NOT NULL AND call_time IS NOT NULL
) WHERE gap IS NOT NULL AND gap <> 0
"""

CALLER_USAGE_SUMMARY_SQL = """
SELECT call_out, count(*) AS n_calls,
       count(*) FILTER (WHERE call_type = 'success') AS n_success,
       CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS success_duration
FROM call_records WHERE call_out IS NOT NULL GROUP BY call_out
"""

STATION_TYPE_COUNTS_SQL = """
SELECT sid, call_type, count(*) AS n
FROM call_records WHERE sid IS NOT NULL GROUP BY sid, call_type
"""

REDELIVERED_CALLS_SQL = """
SELECT sid, call_out, call_in, call_type, call_time, duration,
       count(*) AS n_copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM call_records
GROUP BY sid, call_out, call_in, call_type, call_time, duration
HAVING count(*) >= 2
"""

# Failure alerts: runs of failures per callee are cut at every other call; in a
# run the first failure starts a chain and each later start is the first
# failure at or after the previous deadline (8 s after the start).  A chain
# link fires when another link follows it or when the run's ending call is
# missing or comes at or after the deadline.
FAILED_CALL_ALERTS_SQL = """
WITH RECURSIVE r AS (
  SELECT call_in, seq, epoch_us(arrival_ts) AS t, call_type = 'fail' AS f
  FROM call_records WHERE call_in IS NOT NULL AND call_type IS NOT NULL
), g AS (
  SELECT call_in, seq, t, f,
         coalesce(sum(CASE WHEN f THEN 0 ELSE 1 END) OVER (
           PARTITION BY call_in ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM r
), fails AS (
  SELECT call_in, run, t, row_number() OVER (PARTITION BY call_in, run ORDER BY seq) AS k
  FROM g WHERE f
), term AS (
  SELECT call_in, run, t AS c FROM g WHERE NOT f
), nxt AS (
  SELECT a.call_in, a.run, a.t, min(b.t) AS nt
  FROM fails a LEFT JOIN fails b
    ON a.call_in = b.call_in AND a.run = b.run AND b.t >= a.t + 8000000
  GROUP BY a.call_in, a.run, a.t
), chain(call_in, run, t) AS (
  SELECT call_in, run, t FROM fails WHERE k = 1
  UNION
  SELECT n.call_in, n.run, n.nt
  FROM chain c JOIN nxt n ON n.call_in = c.call_in AND n.run = c.run AND n.t = c.t
  WHERE n.nt IS NOT NULL
)
SELECT c.call_in, make_timestamp(c.t + 8000000) AS alert_ts
FROM chain c
JOIN nxt n ON n.call_in = c.call_in AND n.run = c.run AND n.t = c.t
LEFT JOIN term ON term.call_in = c.call_in AND term.run = c.run
WHERE n.nt IS NOT NULL OR term.c IS NULL OR term.c >= c.t + 8000000
"""

ALERTS_PER_HOUR_SQL = (
    "WITH alerts AS (" + FAILED_CALL_ALERTS_SQL + ")\n"
    "SELECT date_trunc('hour', alert_ts) AS hour_start, count(*) AS n_alerts\n"
    "FROM alerts GROUP BY 1"
)

CALLEE_ALERT_SUMMARY_SQL = (
    "WITH alerts AS (" + FAILED_CALL_ALERTS_SQL + "),\n"
    "r AS (SELECT call_in, call_type = 'fail' AS f,\n"
    "       sum(CASE WHEN call_type = 'fail' THEN 0 ELSE 1 END) OVER (\n"
    "         PARTITION BY call_in ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp\n"
    "     FROM call_records WHERE call_in IS NOT NULL AND call_type IS NOT NULL),\n"
    "runs AS (SELECT call_in, grp, count(*) AS len FROM r WHERE f GROUP BY call_in, grp),\n"
    "c AS (SELECT call_in, sum(len) AS n_failures, max(len) AS longest_fail_run FROM runs GROUP BY call_in),\n"
    "a AS (SELECT call_in, count(*) AS n_alerts FROM alerts GROUP BY call_in)\n"
    "SELECT c.call_in, coalesce(a.n_alerts, 0) AS n_alerts, CAST(c.n_failures AS BIGINT) AS n_failures,\n"
    "       c.longest_fail_run\n"
    "FROM c LEFT JOIN a USING (call_in)"
)

NAMED_FAILURE_ALERTS_SQL = (
    "WITH alerts AS (" + FAILED_CALL_ALERTS_SQL + "),\n"
    "d AS (SELECT phone_number, min(name) AS name FROM phone_book GROUP BY phone_number)\n"
    "SELECT a.call_in, a.alert_ts, d.phone_number IS NOT NULL AS listed, d.name\n"
    "FROM alerts a LEFT JOIN d ON a.call_in = d.phone_number"
)

FAILED_CALL_RUNS_SQL = """
WITH o AS (
  SELECT call_out, seq, call_time, coalesce(call_type = 'fail', false) AS f,
         lead(seq, 1) OVER w AS seq2, lead(seq, 2) OVER w AS seq3,
         lead(call_time, 2) OVER w AS t3,
         lead(coalesce(call_type = 'fail', false), 1) OVER w AS f2,
         lead(coalesce(call_type = 'fail', false), 2) OVER w AS f3
  FROM call_records WHERE call_out IS NOT NULL AND call_time IS NOT NULL
  WINDOW w AS (PARTITION BY call_out ORDER BY call_time, seq)
)
SELECT call_out, seq AS first_seq, seq2 AS second_seq, seq3 AS third_seq,
       call_time AS first_time, t3 AS third_time
FROM o WHERE f AND f2 AND f3 AND t3 - call_time < 10000
"""

# Rows with event time and the replayed watermark (largest earlier event time).
_WATERMARKED = """
SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS maxseen
FROM call_records WHERE call_time IS NOT NULL
"""

LATE_WINDOW_COUNTS_SQL = f"""
WITH t AS ({_WATERMARKED}),
w AS (
  SELECT sid, maxseen - 2000 AS wm, s, s + 10000 AS e
  FROM t, (SELECT unnest([0, 5000]) AS back) b,
       LATERAL (SELECT call_time - ((call_time % 5000) + 5000) % 5000 - back AS s) x
  WHERE sid IS NOT NULL
)
SELECT sid, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) AS n, count(*) FILTER (WHERE wm IS NOT NULL AND wm >= e - 1) AS n_late
FROM w WHERE wm IS NULL OR wm < e - 1 + 5000
GROUP BY sid, s, e
"""

LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH t AS ({_WATERMARKED}),
w AS (
  SELECT sid, seq, maxseen - 2000 AS wm, s, s + 10000 AS e
  FROM t, (SELECT unnest([0, 5000]) AS back) b,
       LATERAL (SELECT call_time - ((call_time % 5000) + 5000) % 5000 - back AS s) x
  WHERE sid IS NOT NULL
), c AS (
  SELECT sid, seq, s, e, wm IS NOT NULL AND wm >= e - 1 AS is_late,
         count(*) OVER (PARTITION BY sid, s ORDER BY seq) AS n
  FROM w WHERE wm IS NULL OR wm < e - 1 + 5000
)
SELECT sid, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, seq, n
FROM c WHERE is_late
"""

LATE_WINDOW_EMISSIONS_SQL = f"""
SELECT sid, window_start, window_end, 'fired' AS kind, CAST(NULL AS BIGINT) AS seq, n - n_late AS n
FROM ({LATE_WINDOW_COUNTS_SQL}) WHERE n > n_late
UNION ALL
SELECT sid, window_start, window_end, 'corrected' AS kind, seq, n
FROM ({LATE_WINDOW_CORRECTIONS_SQL})
"""

_LATE_FLAGGED = f"""
SELECT *, (maxseen IS NOT NULL
           AND maxseen - 2000 >= call_time - ((call_time % 5000) + 5000) % 5000 + 15000 - 1) AS is_late
FROM ({_WATERMARKED})
"""

LATE_ROWS_SQL = f"""
SELECT seq, sid, call_out, call_in, call_type, call_time, duration
FROM ({_LATE_FLAGGED}) WHERE is_late AND sid IS NOT NULL
"""

LATE_ROW_RATE_BY_STATION_SQL = f"""
SELECT sid, count(*) AS n_rows, count(*) FILTER (WHERE is_late) AS n_late
FROM ({_LATE_FLAGGED}) WHERE sid IS NOT NULL GROUP BY sid
"""


def _event_windows(size: int, slide: int, delay: int) -> str:
    backs = ", ".join(str(i * slide) for i in range(size // slide))
    return f"""
SELECT t.*, s, s + {size} AS e, maxseen - {delay} AS wm
FROM ({_WATERMARKED}) t, (SELECT unnest([{backs}]) AS back) b,
     LATERAL (SELECT call_time - ((call_time % {slide}) + {slide}) % {slide} - back AS s) x
WHERE sid IS NOT NULL
"""


TUMBLING_CALL_COUNTS_SQL = f"""
SELECT sid, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) AS n
FROM ({_event_windows(5000, 5000, 3000)}) WHERE wm IS NULL OR wm < e - 1
GROUP BY sid, s, e
"""

TUMBLING_SUCCESS_DURATION_SQL = f"""
SELECT sid, CAST(sum(duration) AS BIGINT) AS sd
FROM ({_event_windows(5000, 5000, 3000)})
WHERE (wm IS NULL OR wm < e - 1) AND call_type = 'success'
GROUP BY sid, s
"""

SLIDING_SUCCESS_DURATION_SQL = f"""
SELECT sid, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       CAST(sum(duration) AS BIGINT) AS sd
FROM ({_event_windows(10000, 5000, 3000)})
WHERE (wm IS NULL OR wm < e - 1) AND call_type = 'success'
GROUP BY sid, s, e
"""


def _longest(delay: int) -> str:
    return f"""
SELECT sid, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       seq, call_out, call_in, call_time, duration
FROM ({_event_windows(10000, 5000, delay)})
WHERE (wm IS NULL OR wm < e - 1) AND call_type = 'success' AND duration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sid, s ORDER BY duration DESC, seq DESC) = 1
"""


LONGEST_CALL_BOUNDED_SQL = _longest(3000)
LONGEST_CALL_ORDERED_SQL = _longest(1)

ARRIVAL_TUMBLING_COUNT_SQL = """
SELECT sid, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS n
FROM (SELECT sid, epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 5000000) AS s
      FROM call_records WHERE sid IS NOT NULL)
GROUP BY sid, s
"""

ARRIVAL_SLIDING_COUNT_SQL = """
SELECT sid, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS n
FROM (SELECT sid, epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 5000000) - back AS s
      FROM call_records, (SELECT unnest([0, 5000000]) AS back) b WHERE sid IS NOT NULL)
GROUP BY sid, s
"""

STATION_HOURLY_SUMMARY_SQL = """
SELECT sid, make_timestamp((call_time - ((call_time % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS n_calls, count(*) FILTER (WHERE call_type = 'success') AS n_success,
       CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS success_duration
FROM call_records WHERE sid IS NOT NULL AND call_time IS NOT NULL
GROUP BY 1, 2
"""

CALL_ARCHIVE_MERGE_SQL = """
SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
FROM call_records WHERE call_out IS NOT NULL AND call_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_out, call_time ORDER BY seq DESC) = 1
"""

SUCCESS_SPLIT_SQL = """
SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
       CASE WHEN call_type = 'success' THEN 'Success' ELSE 'Not Success' END AS branch
FROM call_records
"""

SUCCESS_SIDE_OUTPUT_SQL = """
SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
       CASE WHEN call_type = 'success' THEN 'main' ELSE 'side' END AS route
FROM call_records
"""

CALL_SPANS_SQL = """
SELECT seq, call_out, call_in,
       strftime(epoch_ms(call_time), '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(epoch_ms(call_time + 1000 * duration), '%Y-%m-%d %H:%M:%S') AS end_text
FROM call_records
WHERE call_type = 'success' AND call_time IS NOT NULL AND duration IS NOT NULL
"""

CALLER_NAME_LOOKUP_SQL = """
WITH d AS (SELECT phone_number, min(name) AS name FROM phone_book GROUP BY phone_number)
SELECT c.seq, c.sid,
       CASE WHEN o.phone_number IS NOT NULL THEN o.name ELSE c.call_out END AS call_out,
       CASE WHEN i.phone_number IS NOT NULL THEN i.name ELSE c.call_in END AS call_in,
       c.call_type, c.call_time, c.duration, make_timestamp(epoch_us(c.arrival_ts)) AS arrival_ts
FROM call_records c
LEFT JOIN d o ON o.phone_number = c.call_out
LEFT JOIN d i ON i.phone_number = c.call_in
WHERE c.call_type = 'success'
"""

DIRECTORY_MISSES_SQL = """
WITH ok AS (SELECT call_out, call_in FROM call_records WHERE call_type = 'success'),
nums AS (
  SELECT call_out AS number FROM ok WHERE call_out IS NOT NULL
  UNION SELECT call_in FROM ok WHERE call_in IS NOT NULL
)
SELECT number,
       (SELECT count(*) FROM ok WHERE ok.call_out = nums.number) AS as_caller,
       (SELECT count(*) FROM ok WHERE ok.call_in = nums.number) AS as_callee
FROM nums
WHERE number NOT IN (SELECT phone_number FROM phone_book)
"""

CALLS_JDBC_APPEND_SQL = """
SELECT sid, call_in, call_out, call_type, call_time, duration FROM call_records
"""

ROLLING_CALL_FILES_SQL = """
SELECT strftime(make_timestamp(epoch_us(arrival_ts)), '%Y-%m-%d--%H') AS bucket,
       'StationLog(' || coalesce(sid, 'null') || ',' || coalesce(call_out, 'null') || ','
       || coalesce(call_in, 'null') || ',' || coalesce(call_type, 'null') || ','
       || coalesce(CAST(call_time AS VARCHAR), 'null') || ','
       || coalesce(CAST(duration AS VARCHAR), 'null') || ')' AS line
FROM call_records
"""

STATION_FAILURE_RATE_HOURLY_SQL = """
SELECT sid, make_timestamp((call_time - ((call_time % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS n_calls, count(*) FILTER (WHERE call_type = 'fail') AS n_fail,
       count(*) FILTER (WHERE call_type = 'busy') AS n_busy,
       count(*) FILTER (WHERE call_type = 'barring') AS n_barring,
       count(*) FILTER (WHERE call_type = 'fail') / count(*) AS fail_rate
FROM call_records WHERE sid IS NOT NULL AND call_time IS NOT NULL
GROUP BY 1, 2
"""

STATION_PEAK_HOURS_SQL = f"""
SELECT sid, row_number() OVER (PARTITION BY sid ORDER BY n_calls DESC, hour_start) AS rank,
       hour_start, n_calls
FROM ({STATION_HOURLY_SUMMARY_SQL})
QUALIFY rank <= 3
"""

CALLER_REACH_SQL = """
SELECT call_out, CAST(epoch_ms(call_time) AS DATE) AS call_date,
       count(*) AS n_success, count(DISTINCT call_in) AS n_callees
FROM call_records
WHERE call_type = 'success' AND call_out IS NOT NULL AND call_time IS NOT NULL
GROUP BY 1, 2
"""

REPEAT_CALL_PAIRS_SQL = """
SELECT call_out, call_in, count(*) AS n_calls,
       count(*) FILTER (WHERE nxt - call_time < 60000) AS n_repeats,
       count(*) FILTER (WHERE nxt - call_time < 60000 AND coalesce(call_type = 'fail', false))
         AS n_repeats_after_fail
FROM (SELECT call_out, call_in, call_type, call_time,
             lead(call_time) OVER (PARTITION BY call_out, call_in ORDER BY call_time, seq) AS nxt
      FROM call_records
      WHERE call_out IS NOT NULL AND call_in IS NOT NULL AND call_time IS NOT NULL)
GROUP BY call_out, call_in
HAVING count(*) FILTER (WHERE nxt - call_time < 60000) > 0
"""

STATION_HANDOVER_GAPS_SQL = """
SELECT call_out, seq, prev_sid, sid, call_time - prev_time AS gap
FROM (SELECT call_out, seq, sid, call_time,
             lag(sid) OVER w AS prev_sid, lag(call_time) OVER w AS prev_time
      FROM call_records
      WHERE call_out IS NOT NULL AND sid IS NOT NULL AND call_time IS NOT NULL
      WINDOW w AS (PARTITION BY call_out ORDER BY call_time, seq))
WHERE prev_sid IS NOT NULL AND prev_sid <> sid AND call_time - prev_time < 10000
"""

STATION_PEAK_LOAD_SQL = """
WITH c AS (SELECT DISTINCT sid, call_out, call_in, call_type, call_time, duration FROM call_records
           WHERE call_type = 'success' AND sid IS NOT NULL AND call_time IS NOT NULL AND duration > 0),
s AS (SELECT sid, call_time AS t, 1 AS step FROM c
      UNION ALL SELECT sid, call_time + 1000 * duration, -1 FROM c),
i AS (SELECT sid, t, sum(step) AS step FROM s GROUP BY sid, t),
n AS (SELECT sid, t, sum(step) OVER (PARTITION BY sid ORDER BY t) AS n_calls,
             lead(t) OVER (PARTITION BY sid ORDER BY t) AS next_t FROM i),
p AS (SELECT sid, max(n_calls) AS peak_calls FROM n GROUP BY sid)
SELECT sid, CAST(peak_calls AS BIGINT) AS peak_calls, make_timestamp(min(t) * 1000) AS peak_start,
       CAST(sum(next_t - t) AS BIGINT) AS peak_ms
FROM n JOIN p USING (sid) WHERE n_calls = peak_calls GROUP BY sid, peak_calls
"""

_FIRST_DELIVERIES = """SELECT sid, call_out, call_in, call_type, call_time, duration, min(seq) AS seq,
       arg_min(arrival_ts, seq) AS arrival_ts FROM call_records GROUP BY ALL"""

CALLEE_BUSY_STREAKS_SQL = f"""
WITH r AS (
  SELECT *, count(*) FILTER (call_type IS DISTINCT FROM 'busy') OVER (PARTITION BY call_in ORDER BY seq) AS run
  FROM ({_FIRST_DELIVERIES}) WHERE call_in IS NOT NULL)
SELECT call_in, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_busy,
       arg_min(arrival_ts, seq) AS first_ts, arg_max(arrival_ts, seq) AS last_ts
FROM r WHERE call_type = 'busy' GROUP BY call_in, run
"""

CALLER_STATEMENTS_SQL = f"""
WITH i AS (
  SELECT *, CAST(make_timestamp(call_time * 1000) AS DATE) AS call_date FROM ({_FIRST_DELIVERIES})
  WHERE call_type = 'success' AND call_out IS NOT NULL AND call_time IS NOT NULL AND duration > 0),
n AS (SELECT phone_number, min(name) AS callee_name FROM phone_book GROUP BY phone_number)
SELECT seq, call_out, call_date, row_number() OVER w AS item_no, call_in, callee_name, call_time, duration,
       CAST(sum(duration) OVER w AS BIGINT) AS total
FROM i LEFT JOIN n ON call_in = phone_number
WINDOW w AS (PARTITION BY call_out, call_date ORDER BY call_time, seq)
"""

# Looks at every span between two changes and counts the stations that have a call in it.
CLONED_CALLERS_SQL = """
WITH c AS (
  SELECT DISTINCT call_out, sid, call_time::HUGEINT AS s, call_time::HUGEINT + 1000 * duration::HUGEINT AS e
  FROM call_records WHERE call_type = 'success' AND sid IS NOT NULL AND call_out IS NOT NULL
    AND call_time > 0 AND duration > 0 AND call_time::HUGEINT + 1000 * duration::HUGEINT <= 9223372036854775807),
b AS (SELECT call_out, s AS t FROM c UNION SELECT call_out, e FROM c),
g AS (SELECT call_out, t, lead(t) OVER (PARTITION BY call_out ORDER BY t) AS u FROM b),
m AS (SELECT g.call_out, t, u, list(DISTINCT sid) AS sids FROM g JOIN c ON c.call_out = g.call_out AND s <= t AND e > t
      GROUP BY g.call_out, t, u HAVING count(DISTINCT sid) >= 2),
f AS (SELECT *, t IS DISTINCT FROM lag(u) OVER (PARTITION BY call_out ORDER BY t) AS begins FROM m),
k AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY call_out ORDER BY t) AS clash FROM f)
SELECT call_out, min(t)::BIGINT AS clash_start, max(u)::BIGINT AS clash_end,
       len(list_distinct(flatten(list(sids))))::BIGINT AS n_stations
FROM k GROUP BY call_out, clash
"""

WINDOW_DELAY_CHOICE_SQL = """
WITH t AS (SELECT sid, call_time - (call_time % 5000 + 5000) % 5000 + 5000 AS e, max(call_time) OVER (
             ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM call_records WHERE call_time IS NOT NULL),
d AS (SELECT greatest(0, coalesce(seen - e + 2, 0)) AS delay, count(*) AS n FROM t WHERE sid IS NOT NULL GROUP BY 1),
r AS (SELECT delay, sum(n) OVER (ORDER BY delay) AS n_in_time, sum(n) OVER () AS total FROM d)
SELECT per_1000::BIGINT, min(delay)::BIGINT AS delay_ms, min(total - n_in_time) FILTER (first)::BIGINT AS n_late
FROM (SELECT *, delay = min(delay) OVER (PARTITION BY per_1000) AS first
      FROM r, (VALUES (900), (950), (990), (999)) AS s(per_1000) WHERE n_in_time * 1000 >= per_1000 * total)
GROUP BY per_1000
"""
