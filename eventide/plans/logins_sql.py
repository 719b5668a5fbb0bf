"""Reference SQL (DuckDB dialect) for the login jobs, written as plain window queries.

Each constant states what its job returns over a ``login_lines`` view; the
tests run it in DuckDB and compare with the Spark job.  The queries use
unpartitioned or per-user windows and self-joins freely: they are
specifications, not the way the jobs run.
"""

# Valid login events: trimmed of spaces, tabs and CR, exactly three fields.
LOGIN_EVENTS = r"""
WITH raw AS (
  SELECT line_seq, arrival_ts,
         regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t
  FROM login_lines),
ev AS (
  SELECT line_seq, arrival_ts, p[1] AS user_id, p[2] AS time, p[3] AS type,
         epoch_us(arrival_ts) AS us
  FROM (SELECT *, regexp_split_to_array(t, '[ \t]+') AS p FROM raw)
  WHERE t <> '' AND len(p) = 3)
"""

LOGIN_TYPED = LOGIN_EVENTS + r"""
SELECT line_seq, arrival_ts, user_id, make_timestamp(CAST(time AS BIGINT) * 1000) AS event_ts, type
FROM ev WHERE regexp_full_match(time, '[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL
"""

FAILED_LOGIN_PAIRS = LOGIN_EVENTS + r"""
, b AS (
  SELECT *, lead(line_seq) OVER w AS s2, lead(us) OVER w AS us2, lead(user_id) OVER w AS u2,
         lead(type) OVER w AS t2, lead(time) OVER w AS tm2
  FROM ev WHERE type = 'B'
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT u2 AS user_id, t2 AS type, tm2 AS timestamp, line_seq AS first_seq, s2 AS second_seq
FROM b WHERE s2 IS NOT NULL AND us2 - us < 1000000
"""

FAILED_LOGIN_PAIRS_ANY_USER = LOGIN_EVENTS + r"""
, b AS (
  SELECT *, lead(line_seq) OVER w AS s2, lead(us) OVER w AS us2, lead(user_id) OVER w AS u2,
         lead(type) OVER w AS t2, lead(time) OVER w AS tm2
  FROM ev WHERE type = 'B'
  WINDOW w AS (ORDER BY arrival_ts, line_seq))
SELECT u2 AS user_id, t2 AS type, tm2 AS timestamp, line_seq AS first_seq, s2 AS second_seq
FROM b WHERE s2 IS NOT NULL AND us2 - us < 1000000
"""

A_THEN_NEXT_B = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, lead(line_seq) OVER w AS s2, lead(type) OVER w AS t2, lead(us) OVER w AS us2
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT user_id, line_seq AS first_seq, s2 AS second_seq
FROM n WHERE type = 'a' AND t2 = 'b' AND us2 - us < 60000000
"""

A_THEN_NEXT_NOT_B = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, lead(line_seq) OVER w AS s2, lead(type) OVER w AS t2, lead(us) OVER w AS us2
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT user_id, line_seq AS first_seq, s2 AS next_seq
FROM n WHERE type = 'a' AND s2 IS NOT NULL AND t2 <> 'b' AND us2 - us < 60000000
"""

A_THEN_FIRST_LATER_B = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, first_value(CASE WHEN type = 'b' THEN {'s': line_seq, 'us': us} END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb
  FROM ev)
SELECT user_id, line_seq AS first_seq, nb.s AS second_seq
FROM n WHERE type = 'a' AND nb IS NOT NULL AND nb.us - us < 60000000
"""

A_THEN_ANY_LATER_B = LOGIN_EVENTS + r"""
SELECT a.user_id, a.line_seq AS first_seq, b.line_seq AS second_seq
FROM ev a JOIN ev b ON a.user_id = b.user_id
WHERE a.type = 'a' AND b.type = 'b'
  AND (b.arrival_ts > a.arrival_ts OR (b.arrival_ts = a.arrival_ts AND b.line_seq > a.line_seq))
  AND b.us - a.us < 60000000
"""

A_LOOP_THEN_B_PREFIXES = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, first_value(CASE WHEN type = 'b' THEN {'s': line_seq, 'us': us} END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb
  FROM ev),
a AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq) AS r
  FROM n WHERE type = 'a')
SELECT j.user_id, i.line_seq AS start_seq, j.line_seq AS end_seq, j.nb.s AS b_seq,
       j.r - i.r + 1 AS a_count
FROM a j JOIN a i ON i.user_id = j.user_id AND i.r <= j.r
WHERE j.nb IS NOT NULL AND j.nb.us - i.us < 60000000
"""

A_GREEDY_LOOP_THEN_B = LOGIN_EVENTS + r"""
, c AS (
  SELECT *, count(*) FILTER (WHERE type = 'a') OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq
                                                    ROWS UNBOUNDED PRECEDING) AS ca
  FROM ev),
n AS (
  SELECT *, first_value(CASE WHEN type = 'b' THEN {'s': line_seq, 'us': us, 'ca': ca} END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb
  FROM c)
SELECT user_id, line_seq AS start_seq, nb.s AS b_seq, nb.ca - ca + 1 AS a_count
FROM n WHERE type = 'a' AND nb IS NOT NULL AND nb.us - us < 60000000
"""

A_RUNS_TWO_TO_FOUR = LOGIN_EVENTS + r"""
, a AS (
  SELECT *, lead(line_seq, 1) OVER w AS e2, lead(line_seq, 2) OVER w AS e3, lead(line_seq, 3) OVER w AS e4
  FROM ev WHERE type = 'a' WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT user_id, line_seq AS start_seq, e AS end_seq, n AS a_count FROM (
  SELECT user_id, line_seq, e2 AS e, 2 AS n FROM a UNION ALL
  SELECT user_id, line_seq, e3, 3 FROM a UNION ALL
  SELECT user_id, line_seq, e4, 4 FROM a) WHERE e IS NOT NULL
"""

A_THEN_TWO_A_B_GROUPS = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, lead(line_seq) OVER w AS s2, lead(type) OVER w AS t2,
         first_value(CASE WHEN type = 'a' THEN line_seq END IGNORE NULLS) OVER f AS na,
         first_value(CASE WHEN type = 'b' THEN line_seq END IGNORE NULLS) OVER f AS nb
  FROM ev
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq),
         f AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT r1.user_id, r1.line_seq AS one_seq, r1.s2 AS two_one_1, r2.nb AS two_two_1,
       r3.na AS two_one_2, r4.nb AS two_two_2
FROM n r1 JOIN n r2 ON r2.line_seq = r1.s2
          JOIN n r3 ON r3.line_seq = r2.nb
          JOIN n r4 ON r4.line_seq = r3.na
WHERE r1.type = 'a' AND r1.t2 = 'a' AND r4.nb IS NOT NULL
"""

FOUR_ROW_MATCHES_SKIP_TO_SECOND_STAGE = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, row_number() OVER w AS p, lead(line_seq, 3) OVER w AS e
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT user_id, line_seq AS start_seq, e AS end_seq FROM n WHERE e IS NOT NULL AND p % 2 = 1
"""

FOUR_ROW_MATCHES_SKIP_PAST_LAST = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, row_number() OVER w AS p, lead(line_seq, 3) OVER w AS e
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT user_id, line_seq AS start_seq, e AS end_seq FROM n WHERE e IS NOT NULL AND p % 4 = 1
"""

LOGIN_THEN_TWO_A_WITH_TIMEOUTS = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, lead(line_seq, 1) OVER w AS s1, lead(type, 1) OVER w AS t1, lead(us, 1) OVER w AS u1,
         lead(line_seq, 2) OVER w AS s2, lead(type, 2) OVER w AS t2, lead(us, 2) OVER w AS u2,
         lead(arrival_ts, 2) OVER w AS a2
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq)),
s AS (
  SELECT *, CASE
      WHEN s1 IS NULL OR u1 - us >= 10000000 THEN 'timeout'
      WHEN t1 <> 'a' THEN NULL
      WHEN s2 IS NULL OR u2 - us >= 10000000 THEN 'timeout'
      WHEN t2 <> 'a' THEN NULL
      ELSE 'match' END AS status
  FROM n)
SELECT status, user_id, line_seq AS start_seq,
       CASE WHEN status = 'match' THEN s2 ELSE line_seq END AS report_seq,
       CASE WHEN status = 'match' THEN t2 ELSE type END AS type,
       CASE WHEN status = 'match' THEN a2 ELSE arrival_ts END AS arrival_ts
FROM s WHERE status IS NOT NULL
"""

A_RUNS_TO_B_SKIP_TO_LAST = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, first_value(CASE WHEN type = 'b' THEN {'s': line_seq, 'us': us, 'u': user_id, 't': type, 'tm': time}
                        END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb
  FROM ev),
m AS (
  SELECT *, arg_min(line_seq, {'a': arrival_ts, 's': line_seq}) OVER (PARTITION BY nb.s) AS match_id
  FROM n WHERE type = 'a' AND nb IS NOT NULL AND nb.us - us < 60000000)
SELECT match_id, 'one' AS stage, line_seq, user_id, type, time AS timestamp FROM m
UNION ALL
SELECT DISTINCT match_id, 'two', nb.s, nb.u, nb.t, nb.tm FROM m
"""

A_THEN_B_BY_EVENT_TIME = LOGIN_EVENTS + r"""
, t AS (
  SELECT *, CAST(time AS BIGINT) AS ms FROM ev
  WHERE regexp_full_match(time, '[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL),
n AS (
  SELECT *, first_value(CASE WHEN type = 'b' THEN {'s': line_seq, 'ms': ms, 'u': user_id, 't': type, 'tm': time}
                        END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY ms, type, line_seq
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nb
  FROM t)
SELECT line_seq AS match_id, 'one' AS stage, line_seq, user_id, type, time AS timestamp
FROM n WHERE type = 'a' AND nb IS NOT NULL AND nb.ms - ms < 1000
UNION ALL
SELECT line_seq, 'two', nb.s, nb.u, nb.t, nb.tm
FROM n WHERE type = 'a' AND nb IS NOT NULL AND nb.ms - ms < 1000
"""

CONTIGUOUS_RUNS_BY_FIRST_EVENT = LOGIN_EVENTS + r"""
, n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, line_seq) AS p,
         count(*) OVER (PARTITION BY user_id) AS c
  FROM ev)
SELECT user_id, line_seq AS first_seq, type, time AS timestamp, c - p + 1 AS matches
FROM n
"""

LOGIN_QUARANTINE = r"""
WITH raw AS (
  SELECT line_seq, line, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM login_lines),
f AS (SELECT *, CASE WHEN t = '' THEN 0 ELSE len(regexp_split_to_array(t, '[ \t]+')) END AS n,
             regexp_split_to_array(t, '[ \t]+')[2] AS tm FROM raw)
SELECT line_seq, line,
       CASE WHEN n <> 3 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM f
WHERE n <> 3 OR NOT regexp_full_match(tm, '[0-9]+') OR TRY_CAST(tm AS BIGINT) IS NULL
"""

LONGEST_FAILURE_RUNS = LOGIN_EVENTS + r"""
, marked AS (
  SELECT *, count(*) FILTER (WHERE type <> 'B') OVER w AS run, lead(type) OVER w AS following
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq)),
runs AS (
  SELECT user_id, count(*) AS size, min(arrival_ts) AS since, arg_min(line_seq, (arrival_ts, line_seq)) AS start_seq,
         arg_max(line_seq, (arrival_ts, line_seq)) AS end_seq
  FROM marked WHERE type = 'B' GROUP BY user_id, run),
best AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY size DESC, since, start_seq) = 1)
SELECT user_id, count(*) AS logins, count(*) FILTER (WHERE type = 'B') AS failures, coalesce(any_value(size), 0) AS longest,
       any_value(start_seq) AS start_seq, any_value(end_seq) AS end_seq, any_value(following) FILTER (WHERE line_seq = end_seq) AS next_type
FROM marked LEFT JOIN best USING (user_id) GROUP BY user_id
"""

# At most one C may stand between the failures and the successful login.
BREAK_INS = LOGIN_EVENTS + r"""
, marked AS (
  SELECT *, count(*) FILTER (WHERE type <> 'B') OVER w AS run, lag(type) OVER w AS before, lag(line_seq) OVER w AS before_seq
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, line_seq))
SELECT a.user_id, arg_min(b.line_seq, (b.arrival_ts, b.line_seq)) AS start_seq, count(*) AS failures,
       CASE WHEN a.before = 'C' THEN a.before_seq END AS optional_seq, a.line_seq AS end_seq
FROM marked a JOIN marked b ON b.user_id = a.user_id AND b.type = 'B' AND a.us - b.us < 60000000
     AND b.run = a.run - 1 - CASE WHEN a.before = 'C' THEN 1 ELSE 0 END
WHERE a.type = 'A' GROUP BY a.user_id, a.before, a.before_seq, a.line_seq HAVING count(*) > 1
"""
