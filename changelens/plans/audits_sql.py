"""Reference SQL (DuckDB dialect) stating what the log audits and log-derived jobs return.

Messages are de-duplicated on ``(topic, partition, offset)``; ``j`` is the
value as JSON when it is a valid JSON object.
"""

from .stream_sql import STREAM_ENRICH_SQL
from .warehouse_sql import SERVING_UPSERT_SQL

_MSGS = """
{name} AS (
  SELECT topic, partition, "offset", timestamp, key, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j,
         coalesce(json_valid(value), false) AS valid
  FROM (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM {table}))"""

_EVENTS = _MSGS.format(name="em", table="engagement_topic")
_CONTENT = _MSGS.format(name="cm", table="content_topic")
_BOTH = _MSGS.format(
    name="bm", table="(SELECT * FROM content_topic UNION ALL SELECT * FROM engagement_topic)"
)

_INSERTS = f"""
{_EVENTS},
ins AS (
  SELECT *, TRY_CAST(j->>'$.after.event_ts' AS TIMESTAMPTZ) AS event_time,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.ts_ms' AS BIGINT) END AS ts_ms
  FROM em WHERE j IS NOT NULL AND j->>'$.op' = 'c')"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per AS (
  SELECT topic, partition, "offset", count(*) AS n
  FROM (SELECT * FROM content_topic UNION ALL SELECT * FROM engagement_topic) GROUP BY ALL)
SELECT topic, partition, sum(n) AS rows, count(*) AS messages,
       count(*) FILTER (WHERE n > 1) AS duplicated, sum(n) - count(*) AS extra_copies
FROM per GROUP BY topic, partition
"""

CHANGE_VOLUME_BY_DAY_SQL = f"""
WITH {_BOTH}
SELECT topic, CAST(timezone('UTC', timestamp) AS DATE) AS capture_date,
       CASE WHEN value IS NULL THEN 'null'
            WHEN j IS NULL THEN 'malformed'
            WHEN json_extract(j, '$.op') IS NULL THEN 'flat'
            ELSE j->>'$.op' END AS op_class,
       count(*) AS messages
FROM bm GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_INSERTS},
lags AS (SELECT event_time, (ts_ms * 1000 - epoch_us(event_time)) / 1e6 AS lag
         FROM ins WHERE event_time IS NOT NULL)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS messages,
       count(*) FILTER (WHERE lag > 3600) AS late,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share,
       max(lag) / 3600 AS max_lag_hours
FROM lags GROUP BY 1
"""

CAPTURE_LAG_PERCENTILES_SQL = f"""
WITH {_INSERTS},
lags AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS capture_date,
                (epoch_us(timestamp) - epoch_us(event_time)) / 1e6 AS lag
         FROM ins WHERE event_time IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY capture_date ORDER BY lag) AS rn,
                  count(*) OVER (PARTITION BY capture_date) AS n FROM lags)
SELECT capture_date, any_value(n) AS messages,
       max(lag) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
       max(lag) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95,
       max(lag) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99,
       max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 5) AS over_5s
FROM ranked GROUP BY capture_date
"""

STREAM_LAG_MONITOR_SQL = f"""
WITH {_EVENTS},
d AS (SELECT timestamp,
             CASE WHEN j IS NOT NULL AND json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN epoch_ms(timestamp) - CAST(j->>'$.ts_ms' AS DOUBLE) END AS delivery,
             CASE WHEN j IS NOT NULL AND json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN 1 END AS env
      FROM em)
SELECT to_timestamp((epoch_us(timestamp) // 60000000) * 60) AS minute, count(*) AS messages,
       count(env) AS envelopes, CAST(max(delivery) AS BIGINT) AS max_delivery_ms,
       avg(delivery) AS avg_delivery_ms
FROM d GROUP BY 1
"""

EVENTS_BEFORE_CONTENT_SQL = f"""
WITH {_EVENTS},
ev AS (SELECT CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.after.id' AS BIGINT) END AS id,
              j->>'$.after.content_id' AS content_id, timestamp AS event_time
       FROM em WHERE j IS NOT NULL AND j->>'$.op' = 'c' AND j->>'$.after.content_id' IS NOT NULL),
first AS (SELECT json_extract_string(key, '$.id') AS cid, min(timestamp) AS first_seen
          FROM content_topic GROUP BY 1)
SELECT ev.id, ev.content_id, ev.event_time, first.first_seen, first.first_seen IS NULL AS orphan
FROM ev LEFT JOIN first ON ev.content_id = first.cid
WHERE first.first_seen IS NULL OR ev.event_time < first.first_seen
"""

TABLE_INCLUDE_FILTER_SQL = """
SELECT DISTINCT topic, partition, "offset", value
FROM (SELECT * FROM content_topic UNION ALL SELECT * FROM engagement_topic)
WHERE topic IN ('pg.public.content')
"""

BACKFILL_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT * FROM (SELECT * FROM content_topic UNION ALL SELECT * FROM engagement_topic)),
p AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM m),
e AS (SELECT *, j->>'$.op' AS op FROM p WHERE j IS NOT NULL AND j->>'$.op' IN ('c', 'u', 'r', 'd')),
r AS (
  SELECT topic, partition, "offset", timestamp, op,
         CASE WHEN op = 'd' THEN j->>'$.before.id' ELSE j->>'$.after.id' END AS rid,
         CASE WHEN json_type(j, '$.after') = 'OBJECT'
              THEN list_sort(list_transform(json_keys(json_extract(j, '$.after')),
                   lambda k: k || '=' || json_extract(json_extract(j, '$.after'), '$."' || k || '"')::VARCHAR)) END AS img
  FROM e),
w AS (
  SELECT *, count(*) OVER prior AS n_before, last_value(img IGNORE NULLS) OVER prior AS prev_img
  FROM r WHERE rid IS NOT NULL
  WINDOW prior AS (PARTITION BY topic, rid ORDER BY timestamp, "offset", partition
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT topic, CAST(timezone('UTC', timestamp) AS DATE) AS capture_date, count(*) AS rereads,
       count(*) FILTER (WHERE prev_img IS NULL OR img IS DISTINCT FROM prev_img) AS changed,
       count(*) - count(*) FILTER (WHERE prev_img IS NULL OR img IS DISTINCT FROM prev_img) AS unchanged
FROM w WHERE op = 'r' AND n_before > 0 GROUP BY 1, 2
"""

COMPARE_PATHS_SQL = f"""
WITH w AS (SELECT CAST(string_split(doc_key, ':')[2] AS BIGINT) AS id, coalesce(content_type, '') AS content_type, coalesce(event_type, '') AS event_type,
                  trunc(coalesce(engagement_seconds, 0)) AS seconds FROM ({SERVING_UPSERT_SQL})),
s AS (SELECT id, coalesce(content_type, '') AS content_type, coalesce(event_type, '') AS event_type, trunc(coalesce(engagement_seconds, 0)) AS seconds
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY partition DESC, "offset" DESC) AS rn FROM ({STREAM_ENRICH_SQL}) WHERE id IS NOT NULL) WHERE rn = 1),
b AS (
  SELECT coalesce(w.id, s.id) AS id,
         CASE WHEN s.id IS NULL THEN 'only_warehouse' WHEN w.id IS NULL THEN 'only_stream' ELSE 'different' END AS status,
         list_filter([CASE WHEN w.content_type <> s.content_type THEN 'content_type' END, CASE WHEN w.event_type <> s.event_type THEN 'event_type' END,
                      CASE WHEN w.seconds <> s.seconds THEN 'engagement_seconds' END], lambda x: x IS NOT NULL) AS diff_columns,
         w.content_type AS warehouse_content_type, s.content_type AS stream_content_type,
         w.seconds AS warehouse_seconds, s.seconds AS stream_seconds
  FROM w FULL JOIN s ON w.id = s.id)
SELECT * FROM b WHERE status <> 'different' OR len(diff_columns) > 0
"""
