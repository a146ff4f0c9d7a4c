"""Expected-result SQL (DuckDB dialect) for the jobs over lines of text.

Tokens follow JVM split rules: trailing separators are stripped first, an
empty line gives one empty token and a line of only separators none.
"""


def _tokens(sep: str = " ", trim: bool = False) -> str:
    text = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')" if trim else "line"
    return f"""
SELECT line_no, i - 1 AS pos, toks[i] AS token FROM (
  SELECT line_no, toks, unnest(generate_series(1, len(toks))) AS i FROM (
    SELECT line_no,
           CASE WHEN {text} = '' THEN ['']
                WHEN rtrim({text}, '{sep}') = '' THEN []
                ELSE string_split(rtrim({text}, '{sep}'), '{sep}') END AS toks
    FROM text_lines))
"""


TOKENIZE_LINES_SQL = f"SELECT line_no, CAST(pos AS INTEGER) AS pos, token FROM ({_tokens()})"

BATCH_WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({_tokens()}) GROUP BY token"

RANKED_WORD_COUNT_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word ASC) AS rank
FROM ({BATCH_WORD_COUNT_SQL})
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_no, CAST(pos AS INTEGER) AS pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_no, pos) AS n
FROM ({_tokens()})
"""

COMMA_FILE_WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({_tokens(',')}) GROUP BY token"

UDTF_WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS c FROM ({_tokens(trim=True)}) GROUP BY token"

WORD_COUNT_CHANGELOG_SQL = f"""
WITH c AS ({UDTF_WORD_COUNT_SQL})
SELECT true AS is_add, word, CAST(unnest(range(1, c + 1)) AS BIGINT) AS c FROM c
UNION ALL
SELECT false AS is_add, word, CAST(unnest(range(1, c)) AS BIGINT) AS c FROM c
"""

WORD_COUNT_HASH_UPSERT_SQL = f"""
SELECT word AS field, CAST(n AS VARCHAR) AS value FROM ({BATCH_WORD_COUNT_SQL})
"""

RESUMABLE_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL

OBSERVED_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT count(*) FROM ({_tokens()})) AS n_tokens,
       (SELECT count(DISTINCT token) FROM ({_tokens()})) AS n_words
"""
