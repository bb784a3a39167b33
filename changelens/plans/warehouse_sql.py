"""Reference SQL (DuckDB dialect) for the warehouse path and the flagship ranking.

Landing keeps messages whose value is a JSON object with an object ``after``
and valid UUID ids; text defaults to '' and integers to 0.  Each event row
pairs with every landed version of its content; the serving document of an
engagement id is its record with the highest ``seq`` (event message, then
content message, unmatched first).
"""

_UUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"

_LANDED = f"""
msgs AS (
  SELECT topic, partition, "offset", timestamp,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM (SELECT DISTINCT * FROM (SELECT * FROM content_topic UNION ALL SELECT * FROM engagement_topic))),
lc AS (
  SELECT partition AS ct_partition, "offset" AS ct_offset, lower(j->>'$.after.id') AS id,
         coalesce(j->>'$.after.content_type', '') AS content_type,
         coalesce(CASE WHEN json_type(j, '$.after.length_seconds') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(j->>'$.after.length_seconds' AS INTEGER) END, 0) AS length_seconds
  FROM msgs WHERE topic = 'pg.public.content' AND j IS NOT NULL
    AND json_type(j, '$.after') = 'OBJECT' AND json_type(j, '$.after.id') = 'VARCHAR'
    AND regexp_matches(j->>'$.after.id', {_UUID})),
le AS (
  SELECT partition AS ev_partition, "offset" AS ev_offset,
         coalesce(CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.after.id' AS BIGINT) END, 0) AS engagement_id,
         lower(j->>'$.after.content_id') AS content_id,
         coalesce(CASE WHEN json_type(j, '$.after.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.after.duration_ms' AS BIGINT) END, 0) AS duration_ms,
         coalesce(j->>'$.after.event_type', '') AS event_type,
         coalesce(j->>'$.after.event_ts', '') AS event_ts
  FROM msgs WHERE topic = 'pg.public.engagement_events' AND j IS NOT NULL
    AND json_type(j, '$.after') = 'OBJECT'
    AND json_type(j, '$.after.content_id') = 'VARCHAR' AND regexp_matches(j->>'$.after.content_id', {_UUID})
    AND json_type(j, '$.after.user_id') = 'VARCHAR' AND regexp_matches(j->>'$.after.user_id', {_UUID})),
joined AS (
  SELECT le.*, lc.ct_partition, lc.ct_offset, lc.id AS cid,
         CASE WHEN lc.id IS NULL THEN '' ELSE lc.content_type END AS content_type,
         CAST(trunc(le.duration_ms / 1000.0) AS BIGINT) AS engagement_seconds
  FROM le LEFT JOIN lc ON le.content_id = lc.id)"""

SERVING_DOCS_CTE = f"""
{_LANDED},
docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY ev_partition DESC, ev_offset DESC,
                                 ct_partition DESC NULLS LAST, ct_offset DESC NULLS LAST) AS rn
    FROM joined) WHERE rn = 1)"""

ENGAGEMENT_LEADERBOARD_SQL = f"""
WITH {SERVING_DOCS_CTE}
SELECT content_type, count(*) AS total_events, CAST(sum(engagement_seconds) AS DOUBLE) AS total_engagement_seconds
FROM docs GROUP BY content_type ORDER BY total_engagement_seconds DESC, content_type
"""

_MSGS_ONE = """
m AS (
  SELECT topic, partition, "offset", timestamp, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM (SELECT DISTINCT * FROM {table}))"""



def _int(f: str, t: str) -> str:
    return f"CASE WHEN json_type(j, '$.after.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.after.{f}' AS {t}) END"


def _uuid_ok(f: str) -> str:
    return f"(json_type(j, '$.after.{f}') = 'VARCHAR' AND regexp_matches(j->>'$.after.{f}', {_UUID}))"


LAND_CONTENT_CHANGES_SQL = f"""
WITH {_MSGS_ONE.format(table="content_topic")}
SELECT partition, "offset", lower(j->>'$.after.id') AS id,
       coalesce(j->>'$.after.slug', '') AS slug, coalesce(j->>'$.after.title', '') AS title,
       coalesce(j->>'$.after.content_type', '') AS content_type,
       coalesce({_int("length_seconds", "INTEGER")}, 0) AS length_seconds,
       coalesce(j->>'$.after.publish_ts', '') AS publish_ts,
       coalesce(j->>'$.op', '') AS op,
       to_timestamp(coalesce(CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.ts_ms' AS BIGINT) END, 0) // 1000) AS ingest_from_kafka_ts
FROM m WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT' AND {_uuid_ok("id")}
"""

LAND_ENGAGEMENT_CHANGES_SQL = f"""
WITH {_MSGS_ONE.format(table="engagement_topic")}
SELECT partition, "offset",
       coalesce({_int("id", "BIGINT")}, 0) AS id,
       lower(j->>'$.after.content_id') AS content_id, lower(j->>'$.after.user_id') AS user_id,
       coalesce(j->>'$.after.event_type', '') AS event_type, coalesce(j->>'$.after.event_ts', '') AS event_ts,
       coalesce({_int("duration_ms", "BIGINT")}, 0) AS duration_ms,
       coalesce(j->>'$.after.device', '') AS device, coalesce(j->>'$.after.raw_payload', '') AS raw_payload,
       coalesce(j->>'$.op', '') AS op,
       to_timestamp(coalesce(CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.ts_ms' AS BIGINT) END, 0) // 1000) AS ingest_from_kafka_ts
FROM m WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT'
  AND {_uuid_ok("content_id")} AND {_uuid_ok("user_id")}
"""

WAREHOUSE_REJECTS_SQL = f"""
WITH {_MSGS_ONE.format(table="(SELECT * FROM content_topic UNION ALL SELECT * FROM engagement_topic)")},
r AS (
  SELECT topic, partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(json_type(j, '$.after'), 'NULL') <> 'OBJECT' THEN 'no_image'
              WHEN topic = 'pg.public.content' AND NOT coalesce({_uuid_ok("id")}, false) THEN 'bad_id'
              WHEN topic <> 'pg.public.content' AND NOT coalesce({_uuid_ok("content_id")}, false) THEN 'bad_content_id'
              WHEN topic <> 'pg.public.content' AND NOT coalesce({_uuid_ok("user_id")}, false) THEN 'bad_user_id'
         END AS reason
  FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
"""

SERVING_UPSERT_SQL = f"""
WITH {SERVING_DOCS_CTE}
SELECT 'ch.public.content_engagement_transformed:' || CAST(engagement_id AS VARCHAR) AS doc_key,
       content_type, event_type, event_ts, CAST(engagement_seconds AS DOUBLE) AS engagement_seconds,
       CAST(duration_ms AS DOUBLE) AS duration_ms
FROM docs
"""

WAREHOUSE_TRANSFORM_SQL = f"""
WITH {_MSGS_ONE.format(table="content_topic")},
lc AS (
  SELECT lower(j->>'$.after.id') AS id, coalesce(j->>'$.after.content_type', '') AS content_type,
         coalesce({_int("length_seconds", "INTEGER")}, 0) AS length_seconds
  FROM m WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT' AND {_uuid_ok("id")}),
em AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM (SELECT DISTINCT * FROM engagement_topic)),
le AS (
  SELECT coalesce({_int("id", "BIGINT")}, 0) AS engagement_id,
         lower(j->>'$.after.content_id') AS content_id, lower(j->>'$.after.user_id') AS user_id,
         coalesce(j->>'$.after.event_type', '') AS event_type, coalesce(j->>'$.after.event_ts', '') AS event_ts,
         coalesce({_int("duration_ms", "BIGINT")}, 0) AS duration_ms,
         coalesce(j->>'$.after.device', '') AS device, coalesce(j->>'$.after.raw_payload', '') AS raw_payload,
         to_timestamp(coalesce(CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.ts_ms' AS BIGINT) END, 0) // 1000) AS ingest_from_kafka_ts
  FROM em WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT'
    AND {_uuid_ok("content_id")} AND {_uuid_ok("user_id")})
SELECT le.engagement_id, le.user_id, le.event_type, le.event_ts, le.duration_ms, le.device, le.raw_payload,
       CASE WHEN lc.id IS NULL THEN '' ELSE lc.content_type END AS content_type,
       CAST(CASE WHEN lc.id IS NULL THEN 0 ELSE lc.length_seconds END AS BIGINT) AS length_seconds,
       CAST(trunc(le.duration_ms / 1000.0) AS BIGINT) AS engagement_seconds,
       CASE WHEN lc.id IS NULL THEN NULL
            WHEN lc.length_seconds = 0 THEN CASE WHEN le.duration_ms > 0 THEN 'inf'::FLOAT
                                                 WHEN le.duration_ms < 0 THEN '-inf'::FLOAT ELSE 'nan'::FLOAT END
            ELSE CAST(round_even(CAST(le.duration_ms AS DOUBLE) / 1000.0 / lc.length_seconds * 100, 0) / 100 AS FLOAT)
       END AS engagement_ratio,
       le.ingest_from_kafka_ts,
       TIMESTAMPTZ '2024-06-05 00:00:00+00' AS transform_ts,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2024-06-05 00:00:00+00') - epoch_us(le.ingest_from_kafka_ts)) / 1e6) AS BIGINT) AS ts_diff
FROM le LEFT JOIN lc ON le.content_id = lc.id
"""

SERVING_SCAN_SQL = SERVING_UPSERT_SQL

UNMATCHED_EVENTS_REPAIRED_SQL = f"""
WITH {_MSGS_ONE.format(table="content_topic")},
lc AS (SELECT lower(j->>'$.after.id') AS id, timestamp FROM m
       WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT' AND {_uuid_ok("id")}),
first_ct AS (SELECT id, min(timestamp) AS t FROM lc GROUP BY id),
em AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM (SELECT DISTINCT * FROM engagement_topic)),
le AS (
  SELECT partition, "offset", timestamp, coalesce({_int("id", "BIGINT")}, 0) AS id,
         lower(j->>'$.after.content_id') AS content_id
  FROM em WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT'
    AND {_uuid_ok("content_id")} AND {_uuid_ok("user_id")}),
marked AS (SELECT le.*, (f.t IS NULL OR f.t > le.timestamp) AS unmatched
           FROM le LEFT JOIN first_ct f ON le.content_id = f.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp, "offset", partition) AS rn FROM marked)
SELECT r.id, r.content_id, r.timestamp AS first_time,
       (SELECT min(x.timestamp) FROM marked x WHERE x.id = r.id AND NOT x.unmatched) AS repaired_time
FROM ranked r WHERE r.rn = 1 AND r.unmatched
"""

REPAIR_REJECTS_SQL = f"""
WITH {_MSGS_ONE.format(table="engagement_topic")},
refused AS (
  SELECT partition, "offset", j AS value,
         coalesce(j->>'$.after.content_id', j->>'$.after.contentId', j->>'$.content_id', j->>'$.contentId') AS content_key,
         json_object('after', CASE coalesce(json_type(j, '$.after'), 'NULL') WHEN 'OBJECT' THEN j->'$.after' WHEN 'NULL' THEN j END) AS j
  FROM m
  WHERE j IS NOT NULL AND coalesce(j->>'$.op', '') <> 'd'
    AND NOT coalesce(json_type(j, '$.after') = 'OBJECT' AND {_uuid_ok("content_id")} AND {_uuid_ok("user_id")}, false))
SELECT partition, "offset",
       coalesce({_int("id", "BIGINT")}, 0) AS id, lower(content_key) AS content_id, lower(j->>'$.after.user_id') AS user_id,
       coalesce(j->>'$.after.event_type', '') AS event_type, coalesce(j->>'$.after.event_ts', '') AS event_ts,
       coalesce({_int("duration_ms", "BIGINT")}, 0) AS duration_ms,
       coalesce(j->>'$.after.device', '') AS device, coalesce(j->>'$.after.raw_payload', '') AS raw_payload,
       coalesce(value->>'$.op', '') AS op,
       to_timestamp(coalesce(CASE WHEN json_type(value, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(value->>'$.ts_ms' AS BIGINT) END, 0) // 1000) AS ingest_from_kafka_ts
FROM refused WHERE regexp_matches(content_key, {_UUID}) AND {_uuid_ok("user_id")}
"""


def _id_in(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({j}->>'{path}' AS BIGINT) END"


ERASE_USERS_SQL = f"""
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, key, value FROM engagement_topic),
p AS (SELECT *, coalesce(contains(lower(value), '0b7c9e21-3d5a-4f60-8e12-fffe00000001'), false) AS named,
             CASE WHEN json_valid(value) THEN value::JSON END AS j, CASE WHEN json_valid(key) THEN key::JSON END AS k FROM m),
ids AS (SELECT partition, "offset", named,
               unnest([{_id_in("k", "$.id")}, {_id_in("j", "$.id")}, {_id_in("j", "$.after.id")}, {_id_in("j", "$.before.id")}]) AS id FROM p),
events AS (SELECT id FROM ids WHERE named UNION SELECT id FROM engagement_source WHERE lower(user_id) = '0b7c9e21-3d5a-4f60-8e12-fffe00000001'),
erased AS (SELECT partition, "offset" FROM ids WHERE named OR id IN (SELECT id FROM events WHERE id IS NOT NULL))
SELECT partition, "offset", timestamp, key, value FROM p ANTI JOIN erased USING (partition, "offset")
"""
