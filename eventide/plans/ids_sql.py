"""Reference SQL (DuckDB dialect) for the intrusion-detection jobs over ``ids_records``."""

# Valid records, one per (topic, partition, offset), with typed payload fields.
IDS_RECORDS = r"""
WITH p AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              THEN json_extract(value, '$.payload') END AS pl
  FROM ids_records),
q AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         json_extract_string(pl, '$.ruleid') AS r, json_extract_string(pl, '$.timestamp') AS t,
         json_extract_string(pl, '$.sport') AS sp, json_extract_string(pl, '$.dport') AS dp,
         regexp_replace(json_extract_string(pl, '$.sip'), '^\s+|\s+$', '', 'g') AS sip,
         regexp_replace(json_extract_string(pl, '$.dip'), '^\s+|\s+$', '', 'g') AS dip,
         json_extract_string(pl, '$.proto') AS proto, json_extract_string(pl, '$.sensor') AS sensor
  FROM p WHERE json_type(pl) = 'OBJECT'),
v AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN regexp_full_match(r, '[0-9]+') THEN TRY_CAST(r AS BIGINT) END AS ruleid,
         sip, dip,
         CASE WHEN regexp_full_match(sp, '[0-9]+') THEN TRY_CAST(sp AS INTEGER) END AS sport,
         CASE WHEN regexp_full_match(dp, '[0-9]+') THEN TRY_CAST(dp AS INTEGER) END AS dport,
         proto, sensor,
         CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS event_ms
  FROM q)
"""

IDS_TYPED = IDS_RECORDS + r"""
SELECT topic, kafka_partition, kafka_offset, kafka_ts, ruleid, sip, dip, sport, dport, proto, sensor,
       make_timestamp(event_ms * 1000) AS event_ts
FROM v
"""

# Scans and callbacks per host; cb is the next callback after each event.
SCANS_WITH_CALLBACK = IDS_RECORDS + r"""
, ev AS (
  SELECT dip AS host, 1 AS kind, event_ms, kafka_partition, kafka_offset, sip, dip FROM v
  WHERE ruleid = 41472 AND event_ms IS NOT NULL AND sip IS NOT NULL AND dip IS NOT NULL
  UNION ALL
  SELECT sip AS host, 0 AS kind, event_ms, kafka_partition, kafka_offset, sip, dip FROM v
  WHERE ruleid = 41533 AND event_ms IS NOT NULL AND sip IS NOT NULL AND dip IS NOT NULL),
o AS (
  SELECT *, first_value(CASE WHEN kind = 0 THEN {'ms': event_ms, 'p': kafka_partition,
                                                  'o': kafka_offset, 'dip': dip} END IGNORE NULLS)
              OVER (PARTITION BY host ORDER BY event_ms, kind, kafka_partition, kafka_offset
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cb
  FROM ev)
"""

SCAN_CALLBACK_ALERTS = SCANS_WITH_CALLBACK + r"""
SELECT min(event_ms) AS start_time, cb.ms AS end_time,
       arg_min(sip, {'a': event_ms, 'b': kafka_partition, 'c': kafka_offset}) AS sip,
       host AS dip, cb.dip AS info1,
       'target scanned for router backdoor, then sent botnet traffic' AS msg
FROM o WHERE kind = 1 AND cb IS NOT NULL AND cb.ms - event_ms < 1800000
GROUP BY host, cb
"""

RULE_COUNTS_PER_TEN_MINUTES = IDS_RECORDS + r"""
SELECT make_timestamp(w * 600000000) AS window_start, make_timestamp((w + 1) * 600000000) AS window_end,
       ruleid, count(*) AS events, count(DISTINCT sip) AS sources
FROM (SELECT *, floor(event_ms / 600000)::BIGINT AS w FROM v
      WHERE ruleid IS NOT NULL AND event_ms IS NOT NULL)
GROUP BY w, ruleid
"""

LATE_RECORDS = IDS_RECORDS + r"""
, s AS (
  SELECT *, max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
         floor(event_ms / 10000)::BIGINT * 10000 AS ws
  FROM v WHERE event_ms IS NOT NULL)
SELECT topic, kafka_partition, kafka_offset, make_timestamp(event_ms * 1000) AS event_ts, kafka_ts,
       make_timestamp(ws * 1000) AS window_start, make_timestamp(wm * 1000) AS watermark
FROM s WHERE ws + 10000 <= wm
"""

SCAN_SESSIONS = IDS_RECORDS + r"""
, s AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS brk
  FROM v WHERE ruleid = 41472 AND event_ms IS NOT NULL AND dip IS NOT NULL
  WINDOW w AS (PARTITION BY dip ORDER BY event_ms, kafka_partition, kafka_offset)),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY dip ORDER BY event_ms, kafka_partition, kafka_offset
                           ROWS UNBOUNDED PRECEDING) AS sid
  FROM s)
SELECT dip, make_timestamp(min(event_ms) * 1000) AS session_start,
       make_timestamp((max(event_ms) + 1800000) * 1000) AS session_end,
       count(*) AS scans, count(DISTINCT sip) AS scanners
FROM g GROUP BY dip, sid
"""

QUARANTINED_RECORDS = r"""
SELECT DISTINCT topic, kafka_partition, kafka_offset, value,
       CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'bad_json'
            ELSE 'no_payload' END AS reason
FROM ids_records
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR json_type(value, '$.payload') IS DISTINCT FROM 'OBJECT'
"""

SCANNERS_WITH_INFECTED_HOSTS = SCANS_WITH_CALLBACK + r"""
SELECT sip, count(*) AS scans, count(DISTINCT host) AS hosts,
       count(DISTINCT CASE WHEN cb.ms - event_ms < 1800000 THEN host END) AS infected_hosts,
       min(event_ms) AS first_scan, max(event_ms) AS last_scan
FROM o WHERE kind = 1 GROUP BY sip
"""

RULES_BEFORE_CALLBACKS = IDS_RECORDS + r"""
, u AS (SELECT * FROM v WHERE ruleid IS NOT NULL AND event_ms IS NOT NULL AND sip IS NOT NULL AND dip IS NOT NULL),
c AS (SELECT * FROM u WHERE ruleid = 41533),
m AS (
  SELECT DISTINCT u.ruleid, c.topic, c.kafka_partition, c.kafka_offset, c.sip
  FROM u JOIN c ON u.dip = c.sip AND u.event_ms < c.event_ms AND c.event_ms - u.event_ms < 1800000),
n AS (SELECT ruleid, count(*) AS records FROM u GROUP BY ruleid)
SELECT ruleid, count(*) AS callbacks, count(DISTINCT sip) AS hosts,
       count(*) / (SELECT count(*) FROM c) AS share, any_value(records) AS records
FROM m JOIN n USING (ruleid) GROUP BY ruleid
"""

INGESTED_MESSAGES_PER_PARTITION = r"""
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS n,
         any_value(CASE WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'bad_json'
                        WHEN json_type(value, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
                        ELSE 'typed' END) AS place
  FROM ids_records GROUP BY ALL)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS messages, sum(n)::BIGINT - count(*) AS copies,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (place = 'typed') AS typed, count(*) FILTER (place = 'bad_json') AS bad_json,
       count(*) FILTER (place = 'no_payload') AS no_payload
FROM m GROUP BY topic, kafka_partition
"""

ALERTS_BY_INCIDENT = f"""
WITH RECURSIVE found AS MATERIALIZED (SELECT * FROM ({SCAN_CALLBACK_ALERTS}) a),
linked AS MATERIALIZED (
    SELECT a.dip, a.end_time, b.dip AS other_dip, b.end_time AS other_end FROM found a JOIN found b
    ON abs(a.end_time - b.end_time) < 1800000 AND (a.sip = b.sip OR a.dip = b.dip OR a.info1 = b.info1)),
reached AS (
    SELECT dip, end_time, dip AS first_dip, end_time AS first_end FROM found
    UNION
    SELECT l.other_dip, l.other_end, r.first_dip, r.first_end FROM reached r JOIN linked l ON l.dip = r.dip AND l.end_time = r.end_time),
named AS (SELECT dip, end_time, min((first_end, first_dip)) AS first, count(*) AS alerts FROM reached GROUP BY ALL)
SELECT dip, end_time, first[2] AS first_dip, first[1] AS first_end, alerts FROM named
"""
