"""Reference SQL (DuckDB dialect) for the clock and JSON-reading jobs."""

TICK_EVENTS = r"""
WITH t AS (
  SELECT line_seq, arrival_ts, regexp_extract(line, '^([^ \t]+) ([0-9]+)$', 1) AS key,
         TRY_CAST(regexp_extract(line, '^([^ \t]+) ([0-9]+)$', 2) AS BIGINT) AS event_ms
  FROM tick_lines WHERE regexp_full_match(line, '[^ \t]+ [0-9]+')),
tv AS (SELECT * FROM t WHERE event_ms IS NOT NULL),
st AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - 5000 AS wm,
         (event_ms // 10000) * 10000 AS ws
  FROM tv)
"""

WATERMARK_STAMPED_TICKS = TICK_EVENTS + r"""
SELECT line_seq, key, event_ms, make_timestamp(ws * 1000) AS window_start, wm AS watermark,
       coalesce(ws + 10000 <= wm, false) AS is_late
FROM st
"""

TICK_WINDOW_COUNTS = TICK_EVENTS + r"""
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS count
FROM st WHERE NOT coalesce(ws + 10000 <= wm, false) GROUP BY key, ws
"""

REORDERED_TICKS = TICK_EVENTS + r"""
, k AS (
  SELECT *, max(epoch_us(arrival_ts)) OVER (ORDER BY arrival_ts, line_seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS awm
  FROM tv)
SELECT key, make_timestamp((event_ms // 10000) * 10000 * 1000) AS window_start, event_ms, line_seq,
       row_number() OVER (PARTITION BY key, event_ms // 10000 ORDER BY event_ms, line_seq) AS pos
FROM k WHERE awm IS NULL OR ((event_ms // 10000) * 10000 + 10000) * 1000 > awm
"""

SLIDING_TYPE_COUNTS = r"""
WITH j AS (
  SELECT line_seq, arrival_ts,
         CASE WHEN json_type(value, '$.type') = 'VARCHAR' THEN json_extract_string(value, '$.type') END AS type,
         json_extract_string(value, '$.timestamp') AS ts
  FROM json_ticks WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
v AS (SELECT line_seq, arrival_ts, type, TRY_CAST(ts AS BIGINT) AS ms FROM j
      WHERE type IS NOT NULL AND regexp_full_match(ts, '[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL),
s AS (SELECT *, max(ms) OVER (ORDER BY arrival_ts, line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 5000 AS wm FROM v),
w AS (SELECT *, (ms // 5000) * 5000 - k * 5000 AS ws FROM s, range(0, 2) AS r(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, type,
       count(*) AS count, arg_min(line_seq, {'a': arrival_ts, 's': line_seq}) AS first_seq
FROM w WHERE wm IS NULL OR ws + 10000 > wm GROUP BY ws, type
"""

PRICE_RUNS_AFTER_B = r"""
WITH RECURSIVE p AS (
  SELECT line_seq, arrival_ts, regexp_split_to_array(regexp_replace(line, ',+$', ''), ',') AS f,
         regexp_replace(line, ',+$', '') AS t
  FROM priced_lines),
ev AS (
  SELECT line_seq, arrival_ts, f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS price, f[3] AS type,
         row_number() OVER (ORDER BY arrival_ts, line_seq) AS rn
  FROM p WHERE t <> '' AND len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL),
starts AS (
  SELECT b.line_seq AS begin_seq, b.arrival_ts AS bts, n.rn, n.price::BIGINT AS s
  FROM ev b JOIN ev n ON n.rn = b.rn + 1
  WHERE b.type = 'B' AND n.name LIKE 'A%' AND n.price < 4
    AND epoch_us(n.arrival_ts) - epoch_us(b.arrival_ts) < 60000000),
walk(begin_seq, bts, rn, s, taken) AS (
  SELECT begin_seq, bts, rn, s, true FROM starts
  UNION ALL
  SELECT w.begin_seq, w.bts, e.rn,
         CASE WHEN e.name LIKE 'A%' AND w.s + e.price < 4 THEN w.s + e.price ELSE w.s END,
         e.name LIKE 'A%' AND w.s + e.price < 4
  FROM walk w JOIN ev e ON e.rn = w.rn + 1
  WHERE epoch_us(e.arrival_ts) - epoch_us(w.bts) < 60000000)
SELECT w.begin_seq, e.line_seq, e.name, e.price, e.type, w.s AS price_sum
FROM walk w JOIN ev e ON e.rn = w.rn WHERE w.taken
"""

DEVICE_SILENCES = """
WITH readings AS (
    SELECT line_seq, arrival_ts, value ->> '$.device' AS device FROM json_ticks
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.device') = 'VARCHAR'),
followed AS (
    SELECT *, arrival_ts + INTERVAL 4 HOURS AS due,
           lead(arrival_ts) OVER (PARTITION BY device ORDER BY arrival_ts, line_seq) AS next_ts FROM readings),
quiet AS (SELECT * FROM followed WHERE coalesce(next_ts >= due, true) AND due <= (SELECT max(arrival_ts) FROM json_ticks))
SELECT device, 'silent' AS status, line_seq AS last_seq, due AS alert_ts FROM quiet
UNION ALL SELECT device, 'back', line_seq, next_ts FROM quiet WHERE next_ts IS NOT NULL
"""
