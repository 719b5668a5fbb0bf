"""Reference SQL (DuckDB dialect) for the ``keyed_values`` jobs."""

# Valid rows: trimmed of spaces and tabs, two fields, value a strict 32-bit integer.
KEYED_VALUES = r"""
WITH raw AS (
  SELECT line_seq, arrival_ts, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM keyed_values),
kv AS (
  SELECT line_seq, arrival_ts, p[1] AS key, TRY_CAST(p[2] AS INTEGER) AS value
  FROM (SELECT *, regexp_split_to_array(t, '[ \t]+') AS p FROM raw)
  WHERE t <> '' AND len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+')
    AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL)
"""

RUNNING_TOTALS = KEYED_VALUES + r"""
SELECT key, line_seq, value,
       sum(value::BIGINT) OVER (PARTITION BY key ORDER BY arrival_ts, line_seq ROWS UNBOUNDED PRECEDING) AS total
FROM kv
"""

PRIOR_TOTALS = KEYED_VALUES + r"""
SELECT key, line_seq, value,
       coalesce(sum(value::BIGINT) OVER (PARTITION BY key ORDER BY arrival_ts, line_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
FROM kv
"""

RUNNING_MINIMUM_WITH_FIRST_ROW = KEYED_VALUES + r"""
SELECT key, line_seq,
       min(value) OVER w AS min_value, first_value(line_seq) OVER w AS carried_seq
FROM kv WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, line_seq ROWS UNBOUNDED PRECEDING)
"""

RUNNING_ARG_MINIMUM = KEYED_VALUES + r"""
SELECT key, line_seq, m.s AS min_seq, m.v AS min_value FROM (
  SELECT *, min({'v': value, 'a': arrival_ts, 's': line_seq}) OVER
             (PARTITION BY key ORDER BY arrival_ts, line_seq ROWS UNBOUNDED PRECEDING) AS m
  FROM kv)
"""

RUNNING_FOLDED_TEXT = KEYED_VALUES + r"""
SELECT key, line_seq,
       'start' || string_agg('-' || value::VARCHAR, '') OVER
          (PARTITION BY key ORDER BY arrival_ts, line_seq ROWS UNBOUNDED PRECEDING) AS folded
FROM kv
"""

PAIR_AVERAGES = KEYED_VALUES + r"""
, n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ts, line_seq) AS p FROM kv)
SELECT key, (p + 1) // 2 AS batch_no, min(line_seq) AS first_seq, max(line_seq) AS last_seq,
       CAST(trunc(sum(value::BIGINT) / 2) AS INTEGER) AS average
FROM n GROUP BY key, (p + 1) // 2 HAVING count(*) = 2
"""

EXPIRING_PAIR_AVERAGES = KEYED_VALUES + r"""
, n AS (
  SELECT *, row_number() OVER w AS p,
         CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) < 1000000 THEN 0 ELSE 1 END AS st
  FROM kv WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, line_seq)),
c AS (
  SELECT *, max(CASE WHEN st = 1 THEN p END) OVER (PARTITION BY key ORDER BY arrival_ts, line_seq
                                                   ROWS UNBOUNDED PRECEDING) AS chain
  FROM n)
SELECT key, min(line_seq) AS first_seq, max(line_seq) AS last_seq,
       CAST(trunc(sum(value::BIGINT) / 2) AS INTEGER) AS average
FROM c GROUP BY key, chain, (p - chain) // 2 HAVING count(*) = 2
"""

VALUE_ONE_SEGMENTS = KEYED_VALUES + r"""
, n AS (
  SELECT *, coalesce(count(*) FILTER (WHERE value = 1) OVER
             (ORDER BY arrival_ts, line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM kv),
b AS (
  SELECT seg, count(*) AS count, list(value ORDER BY arrival_ts, line_seq) AS vals
  FROM n WHERE value <> 1 GROUP BY seg)
SELECT c.line_seq AS end_seq, b.count, b.vals, array_to_string(b.vals, ' ') AS text
FROM b JOIN n c ON c.value = 1 AND c.seg = b.seg
"""

VALUE_TAGS = KEYED_VALUES + r"""
SELECT line_seq, value, CASE WHEN value > 5 THEN '>5' ELSE '<=5' END AS tag FROM kv
"""

KEY_SESSIONS = r"""
WITH k AS (
  SELECT line_seq, arrival_ts, regexp_split_to_array(t, '[ \t]+')[1] AS key
  FROM (SELECT *, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM keyed_values) WHERE t <> ''),
s AS (
  SELECT *, CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) <= 5000000 THEN 0 ELSE 1 END AS brk
  FROM k WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, line_seq)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY arrival_ts, line_seq ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT key, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       count(*) AS events
FROM g GROUP BY key, sid
"""
