"""Reference SQL (DuckDB dialect) for the ``text_lines`` jobs."""

# Classic split at runs of non-word characters: leading empty token kept,
# trailing ones dropped, '' -> [''], separators only -> [].
_WORD_TOKENS = r"""
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END
"""

WORD_TOKENS_BY_POSITION = f"""
SELECT line_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_WORD_TOKENS} AS toks FROM text_lines)
"""

CHAR_TOKENS_BY_POSITION = r"""
SELECT line_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token
FROM (SELECT line_id, regexp_extract_all(line, '(?s).') AS toks FROM text_lines)
"""

_WORD_OCCURRENCES = r"""
WITH occ AS (
  SELECT line_id, arrival_ts, unnest(range(1, len(w) + 1)) AS pos, unnest(w) AS word
  FROM (SELECT *, regexp_extract_all(line, '[A-Za-z0-9_]+') AS w FROM text_lines))
"""

RUNNING_WORD_COUNTS = _WORD_OCCURRENCES + r"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM occ
"""

SLIDING_WORD_COUNTS = _WORD_OCCURRENCES + r"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, word, count(*) AS count
FROM (SELECT word, (epoch_us(arrival_ts) // 1000000) * 1000000 - k * 1000000 AS s
      FROM occ, range(0, 5) AS r(k))
GROUP BY s, word
"""

SLIDING_CHAR_COUNTS = r"""
WITH occ AS (SELECT arrival_ts, unnest(regexp_extract_all(line, '(?s).')) AS token FROM text_lines)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, token, count(*) AS count
FROM (SELECT token, (epoch_us(arrival_ts) // 1000000) * 1000000 - k * 1000000 AS s
      FROM occ, range(0, 5) AS r(k))
GROUP BY s, token
"""

_FILE_TOKENS = f"""
WITH ft AS (
  SELECT line_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token
  FROM (SELECT line_id, {_WORD_TOKENS} AS toks FROM text_lines WHERE source = 'file-words'))
"""

FILE_WORD_COUNTS = _FILE_TOKENS + """
SELECT token AS word, count(*) AS count FROM ft WHERE token <> '' GROUP BY token
"""

FIRST_THREE_FILE_WORDS = _FILE_TOKENS + """
SELECT token AS word, count(*) AS count FROM ft WHERE token <> '' GROUP BY token ORDER BY word LIMIT 3
"""

FILE_TOKEN_TUPLE_FIELDS = _FILE_TOKENS + """
SELECT line_id, pos, 1 AS f1, 2 AS f2 FROM ft
"""

SLIDING_LINE_FOLDS = r"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 120000000) AS window_end,
       'a' || string_agg(line, '' ORDER BY arrival_ts, line_id) AS folded, count(*) AS lines
FROM (SELECT line, arrival_ts, line_id, (epoch_us(arrival_ts) // 60000000) * 60000000 - k * 60000000 AS s
      FROM text_lines, range(0, 2) AS r(k))
GROUP BY s
"""

_SIDE_TOKENS = f"""
WITH st AS (
  SELECT line_id, arrival_ts, side, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token
  FROM (SELECT line_id, arrival_ts, CASE WHEN source = 'socket-a' THEN 1 ELSE 2 END AS side,
               {_WORD_TOKENS} AS toks
        FROM text_lines WHERE source IN ('socket-a', 'socket-b')))
"""

SESSION_TOKEN_PAIRS = _SIDE_TOKENS + r"""
, s AS (
  SELECT *, CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) <= 5000000 THEN 0 ELSE 1 END AS brk
  FROM st WINDOW w AS (PARTITION BY token ORDER BY arrival_ts, line_id, pos)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY token ORDER BY arrival_ts, line_id, pos ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT l.token, l.line_id AS left_id, r.line_id AS right_id,
       l.token || '9001' || l.token || '|' || l.token || '9001' || l.token AS joined
FROM g l JOIN g r ON l.token = r.token AND l.sid = r.sid
WHERE l.side = 1 AND r.side = 2
"""

TUMBLING_TOKEN_PAIRS = _SIDE_TOKENS + r"""
SELECT make_timestamp((epoch_us(l.arrival_ts) // 10000000) * 10000000) AS window_start, l.token,
       l.line_id AS left_id, r.line_id AS right_id
FROM st l JOIN st r ON l.token = r.token
  AND epoch_us(l.arrival_ts) // 10000000 = epoch_us(r.arrival_ts) // 10000000
WHERE l.side = 1 AND r.side = 2
"""

SIDE_KEYED_LINES = r"""
SELECT CASE WHEN source = 'socket-a' THEN 1 ELSE 2 END AS side,
       CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS key,
       line_id, line
FROM text_lines WHERE source IN ('socket-a', 'socket-b')
"""

SOCKET_A_LINES_TO_TWO_SINKS = r"""
SELECT '1' AS sink, line_id, line, 1 AS count FROM text_lines WHERE source = 'socket-a'
UNION ALL
SELECT '2' AS sink, line_id, line, 1 AS count FROM text_lines WHERE source = 'socket-a'
"""

ALL_LINES = "SELECT line_id, line FROM text_lines"
