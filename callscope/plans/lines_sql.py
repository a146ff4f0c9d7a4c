"""Expected-result SQL (DuckDB dialect) for the jobs over call lines, the directory and logins."""

# Good lines and their fields: split at commas after dropping trailing commas
# (trailing empty fields), trimmed of characters up to U+0020.
_FIELDS = r"""
SELECT seq, arrival_ts, line, f,
       len(f) AS n_fields,
       CASE WHEN len(f) >= 6 THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t5,
       CASE WHEN len(f) >= 6 THEN regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t6
FROM (SELECT seq, arrival_ts, line,
             CASE WHEN regexp_replace(line, ',+$', '') = '' THEN [] ELSE
               string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM call_lines)
"""

_CLASSIFIED = rf"""
SELECT *,
       coalesce(n_fields >= 6
         AND regexp_full_match(t5, '[+-]?[0-9]+') AND TRY_CAST(t5 AS BIGINT) IS NOT NULL
         AND regexp_full_match(t6, '[+-]?[0-9]+') AND TRY_CAST(t6 AS BIGINT) IS NOT NULL, false) AS good
FROM ({_FIELDS})
"""

_GOOD_CALLS = rf"""
SELECT seq, arrival_ts,
       regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sid,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_out,
       regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_in,
       regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_type,
       CAST(t5 AS BIGINT) AS call_time, CAST(t6 AS BIGINT) AS duration
FROM ({_CLASSIFIED}) WHERE good
"""

PARSE_CALL_LINES_SQL = f"""
SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
FROM ({_GOOD_CALLS})
"""

INGEST_QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS n_lines, count(*) FILTER (WHERE good) AS n_good,
       count(*) FILTER (WHERE NOT good) AS n_bad,
       count(*) FILTER (WHERE NOT good AND n_fields < 6) AS n_short
FROM ({_CLASSIFIED})
"""

CALL_INGEST_DEDUP_SQL = f"""
SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
       sid, call_out, call_in, call_type, call_time, duration,
       CAST(epoch_ms(call_time) AS DATE) AS call_date
FROM ({_GOOD_CALLS})
QUALIFY row_number() OVER (
  PARTITION BY sid, call_out, call_in, call_type, call_time, duration ORDER BY seq) = 1
"""

CALL_TABLE_SCAN_SQL = """
SELECT seq, true AS is_add, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4,
       CAST(f[5] AS BIGINT) AS f5, CAST(f[6] AS BIGINT) AS f6
FROM (SELECT seq, string_split(line, ',') AS f FROM call_lines WHERE line <> '')
WHERE len(f) = 6
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
"""

WINDOW_APPLY_COUNT_SQL = f"""
SELECT sid, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS n
FROM (SELECT sid, epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 5000000) AS s FROM ({_GOOD_CALLS}))
GROUP BY sid, s
"""

PHONE_DIRECTORY_DEDUP_SQL = """
SELECT phone_number, min(name) AS name FROM phone_book GROUP BY phone_number
"""


def _login_runs() -> str:
    return """
SELECT user_name, id AS first_id, id2 AS second_id, id3 AS third_id,
       event_time AS first_time, t2 AS second_time, t3 AS third_time
FROM (
  SELECT user_name, id, event_time, coalesce(event_type = 'fail', false) AS f,
         lead(id, 1) OVER w AS id2, lead(id, 2) OVER w AS id3,
         lead(event_time, 1) OVER w AS t2, lead(event_time, 2) OVER w AS t3,
         lead(coalesce(event_type = 'fail', false), 1) OVER w AS f2,
         lead(coalesce(event_type = 'fail', false), 2) OVER w AS f3
  FROM login_events WHERE user_name IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id)
) WHERE f AND f2 AND f3 AND t3 - event_time < 10
"""


FAILED_LOGIN_RUNS_SQL = _login_runs()

SUSPICIOUS_LOGIN_USERS_SQL = f"""
SELECT user_name, count(*) AS n_matches, min(first_time) AS first_match_time
FROM ({_login_runs()}) GROUP BY user_name
"""

LOGIN_INGEST_DEDUP_SQL = """
SELECT DISTINCT id, user_name, event_type, event_time,
       make_timestamp(event_time * 1000000) AS event_ts
FROM login_events WHERE user_name IS NOT NULL AND event_time IS NOT NULL
"""

DIRECTORY_CONFLICTS_SQL = """
SELECT phone_number, count(*) AS n_names, list_sort(list(name)) AS names
FROM (SELECT DISTINCT phone_number, name FROM phone_book WHERE name IS NOT NULL)
GROUP BY phone_number HAVING count(*) > 1
"""

LOGIN_BREAK_INS_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events WHERE user_name IS NOT NULL AND event_time IS NOT NULL),
r AS (
  SELECT *, coalesce(event_type = 'fail', false) AS failed, lag(event_time, 3) OVER w AS third_last,
         count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER w AS others
  FROM e WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id)),
f AS (SELECT user_name, others, count(*) AS n_failures, min(event_time) AS first_failure_time
      FROM r WHERE failed GROUP BY user_name, others)
SELECT r.id AS success_id, r.user_name, r.event_time AS success_time, f.n_failures, f.first_failure_time
FROM r JOIN f ON f.user_name = r.user_name AND f.others = r.others - 1
WHERE r.event_type = 'success' AND f.n_failures >= 3 AND r.event_time - r.third_last < 10
"""

LOGIN_SESSIONS_SQL = """
SELECT id AS login_id, user_name, event_time AS login_time, end_id, end_time,
       CASE end_type WHEN 'success' THEN 'login' ELSE end_type END AS ended_by
FROM (SELECT *, lead(id) OVER w AS end_id, lead(event_time) OVER w AS end_time, lead(event_type) OVER w AS end_type
      FROM (SELECT DISTINCT * FROM login_events WHERE event_type IN ('success', 'logout')
            AND user_name IS NOT NULL AND event_time IS NOT NULL)
      WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id))
WHERE event_type = 'success'
"""
