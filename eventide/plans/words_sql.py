"""Reference SQL (DuckDB dialect) for the topic, word-table and word-file jobs."""

LINES_TOPIC_RECORDS = r"""
SELECT topic, kafka_partition, kafka_offset, msg_key, value FROM topic_messages
WHERE regexp_full_match(topic, 'lines-test-[0-9]')
"""

_LINES_TOKENS = r"""
WITH v AS (
  SELECT topic, kafka_partition, kafka_offset, regexp_replace(value, ',+$', '') AS t FROM topic_messages
  WHERE regexp_full_match(topic, 'lines-test-[0-9]') AND value IS NOT NULL AND value <> ''),
tok AS (
  SELECT topic, kafka_partition, kafka_offset, unnest(range(1, len(p) + 1)) AS pos,
         regexp_replace(unnest(p), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
  FROM (SELECT *, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS p FROM v))
"""

LINES_TOPIC_TOKENS = _LINES_TOKENS + "SELECT topic, kafka_partition, kafka_offset, pos, token FROM tok"

LINES_TOKEN_FANOUT = _LINES_TOKENS + r"""
SELECT unnest(['a', 'b', CASE WHEN contains(token, 'hello') THEN 'a' ELSE 'b' END, 'index']) AS sink,
       token AS name, 1 AS count
FROM tok
"""

FRUIT_RECORDS = r"""
WITH j AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key,
         json_extract_string(value, '$.fruit') AS fruit,
         CASE WHEN json_type(value, '$.number') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.number') AS INTEGER) END AS number,
         CASE WHEN json_type(value, '$.time') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) END AS time_ms
  FROM topic_messages
  WHERE topic = 'fruit-json' AND json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key,
         CASE WHEN topic = 'fruit-csv' THEN string_split(value, ',') ELSE string_split(value, ' ') END AS f
  FROM topic_messages WHERE topic IN ('fruit-kv', 'fruit-kv-1', 'fruit-csv') AND value IS NOT NULL),
k AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, f[1] AS fruit,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS number,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS time_ms
  FROM d WHERE len(f) = 3)
SELECT * FROM (SELECT * FROM j UNION ALL SELECT * FROM k)
WHERE fruit IS NOT NULL AND number IS NOT NULL AND time_ms IS NOT NULL
"""

FRUIT_WITH_LATEST_OF_OTHER_TOPIC = f"""
WITH fruit AS ({FRUIT_RECORDS}),
p AS (
  SELECT l.*, r.fruit AS right_fruit, r.number AS right_number, r.time_ms AS right_time_ms,
         row_number() OVER (PARTITION BY l.kafka_partition, l.kafka_offset
                            ORDER BY r.time_ms DESC NULLS LAST, r.kafka_partition DESC, r.kafka_offset DESC) AS nth
  FROM fruit l LEFT JOIN fruit r ON r.topic = 'fruit-kv-1' AND l.msg_key = r.msg_key AND r.time_ms <= l.time_ms
  WHERE l.topic = 'fruit-kv')
SELECT kafka_partition, kafka_offset, msg_key, fruit, number, time_ms, right_fruit, right_number, right_time_ms
FROM p WHERE nth = 1
"""

WORD_TOTALS = "SELECT word, sum(frequency) AS frequency FROM word_counts GROUP BY word"

WORDS_TOTALLING_TWO = ("SELECT word, sum(frequency) AS frequency FROM word_counts GROUP BY word "
                       "HAVING sum(frequency) = 2")

WORD_COUNT_ROWS = "SELECT id, word, frequency FROM word_counts"

_PAIR = r"(?:#([^#]*)#|([^ #][^ ]*)?) (?:#([^#]*)#|([^ #][^ ]*)?)"

HASH_QUOTED_PAIRS = f"""
SELECT line_no, regexp_extract(line, '^{_PAIR}$', 2) AS one,
       CASE WHEN starts_with(substr(line, strpos(line, ' ') + 1), '#')
            THEN regexp_extract(line, '^{_PAIR}$', 3) ELSE regexp_extract(line, '^{_PAIR}$', 4) END AS two
FROM word_file_lines
WHERE regexp_full_match(line, '{_PAIR}') AND NOT starts_with(line, '#')
"""

SECOND_COLUMN_COUNTS = f"""
SELECT two, count(*) AS count FROM ({HASH_QUOTED_PAIRS}) GROUP BY two
"""

LATEST_KEYED_MESSAGES = """
SELECT topic, msg_key, value, kafka_partition, kafka_offset, kafka_ts FROM (
    SELECT DISTINCT ON (topic, msg_key) * FROM topic_messages WHERE msg_key IS NOT NULL
    ORDER BY topic, msg_key, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC)
WHERE value IS NOT NULL
"""
