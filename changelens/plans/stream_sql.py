"""Reference SQL (DuckDB dialect) for the stream path: records, rejects, changelogs, enrichment.

Messages are de-duplicated on ``(partition, offset)``; ``j`` is the value as
JSON when it parses.  Content state at a point: the latest usable content
message of the id by (timestamp, offset), a delete or tombstone hiding it.
"""

_NAMED = "'id', 'user_id', 'event_type', 'event_ts', 'duration_ms', 'device', 'raw_payload', 'content_id', 'content_type', 'length_seconds'"


def _str(f: str) -> str:
    return f"CASE WHEN json_type(rec, '$.{f}') = 'VARCHAR' THEN rec->>'$.{f}' END AS {f}"


_RECORDS = f"""
m AS (SELECT DISTINCT partition, "offset", timestamp, value FROM engagement_topic),
p AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM m),
k AS (SELECT *, coalesce(j->>'$.after.content_id', j->>'$.after.contentId', j->>'$.content_id', j->>'$.contentId') AS content_key,
             json_type(j, '$.after') AS after_type FROM p),
kept AS (SELECT *, CASE WHEN after_type = 'OBJECT' THEN json_extract(j, '$.after') ELSE j END AS rec
         FROM k WHERE j IS NOT NULL AND content_key IS NOT NULL AND coalesce(after_type, 'NULL') IN ('NULL', 'OBJECT')),
recs AS (
  SELECT partition, "offset", timestamp, content_key,
         CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.op' END AS op,
         CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rec->>'$.id' AS BIGINT) END AS id,
         {_str("user_id")}, {_str("event_type")}, {_str("event_ts")},
         CASE WHEN json_type(rec, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(rec->>'$.duration_ms' AS DOUBLE) END AS duration_ms,
         {_str("device")}, {_str("raw_payload")},
         map_from_entries(coalesce(list_transform(
             list_filter(json_keys(rec), lambda x: x NOT IN ({_NAMED})),
             lambda x: {{'key': x, 'value': json_extract(rec, '$."' || x || '"')::VARCHAR}}), [])) AS other_fields
  FROM kept)"""

_RECORD_COLUMNS = "partition, \"offset\", content_key, id, user_id, event_type, event_ts, duration_ms, device, raw_payload, other_fields"

STREAM_EVENT_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT {_RECORD_COLUMNS} FROM recs
"""

STREAM_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", value FROM engagement_topic),
p AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM m),
r AS (
  SELECT partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(j->>'$.after.content_id', j->>'$.after.contentId', j->>'$.content_id', j->>'$.contentId') IS NULL THEN 'no_key'
              WHEN coalesce(json_type(j, '$.after'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'bad_image'
         END AS reason, value
  FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_CONTENT_STATES = """
cm AS (SELECT DISTINCT partition, "offset", timestamp, key, value FROM content_topic),
cp AS (SELECT *, json_extract_string(key, '$.id') AS id, CASE WHEN json_valid(value) THEN value::JSON END AS j
       FROM cm WHERE value IS NULL OR json_valid(value)),
cs AS (
  SELECT id, partition, "offset", timestamp,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.ts_ms' AS BIGINT) END AS ts_ms,
         (value IS NULL OR coalesce(CASE WHEN json_type(j) = 'OBJECT' THEN j->>'$.op' END, '') = 'd'
          OR coalesce(json_type(j, '$.after'), 'NULL') = 'NULL') AS deleted,
         j->>'$.after.slug' AS slug, j->>'$.after.title' AS title, j->>'$.after.content_type' AS content_type,
         TRY_CAST(j->>'$.after.length_seconds' AS INTEGER) AS length_seconds, j->>'$.after.publish_ts' AS publish_ts
  FROM cp WHERE id IS NOT NULL)"""

CONTENT_CHANGELOG_TABLE_SQL = f"""
WITH {_CONTENT_STATES},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, "offset" DESC, partition DESC) AS rn
                          FROM cs) WHERE rn = 1)
SELECT id, slug, title, content_type, length_seconds, publish_ts, "offset" AS version_offset, timestamp AS version_ts
FROM latest WHERE NOT deleted
"""

ENGAGEMENT_TABLE_MERGE_SQL = """
WITH m AS (SELECT DISTINCT * FROM engagement_topic),
p AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM m),
e AS (SELECT *, j->>'$.op' AS op FROM p WHERE j IS NOT NULL AND j->>'$.op' IN ('c', 'u', 'r', 'd')),
ids AS (
  SELECT *, CASE WHEN op = 'd'
                 THEN CASE WHEN json_type(j, '$.before.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.before.id' AS BIGINT) END
                 ELSE CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.after.id' AS BIGINT) END
            END AS id
  FROM e),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
                          FROM ids WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, j->>'$.after.content_id' AS content_id, j->>'$.after.user_id' AS user_id,
       j->>'$.after.event_type' AS event_type, TRY_CAST(j->>'$.after.event_ts' AS TIMESTAMPTZ) AS event_ts,
       CASE WHEN json_type(j, '$.after.duration_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.after.duration_ms' AS INTEGER) END AS duration_ms,
       j->>'$.after.device' AS device, j->>'$.after.raw_payload' AS raw_payload
FROM latest WHERE op <> 'd'
"""

_PCT = ("CASE WHEN {n} > 0 AND duration_ms IS NOT NULL THEN CAST(round(TRY_CAST(CAST(duration_ms / 1000.0 / {n} * 100 AS VARCHAR)"
        " AS DECIMAL(38, 20)), 2) AS DOUBLE) END")

_ENRICHED = f"""
WITH {_RECORDS}, {_CONTENT_STATES},
r2 AS (SELECT *, CAST(epoch_us(timestamp) AS HUGEINT) * 100000000 + 99999999 AS ord FROM recs),
c2 AS (SELECT *, CAST(epoch_us(timestamp) AS HUGEINT) * 100000000 + "offset" * 10 + partition AS ord FROM cs),
j AS (
  SELECT r2.*, CASE WHEN NOT c2.deleted THEN c2.content_type END AS content_type,
         CASE WHEN NOT c2.deleted THEN c2.length_seconds END AS length_seconds
  FROM r2 ASOF LEFT JOIN c2 ON r2.content_key = c2.id AND r2.ord >= c2.ord),
enriched AS (
  SELECT *, duration_ms / 1000.0 AS engagement_seconds, {_PCT.format(n="length_seconds")} AS engagement_pct FROM j)"""

STREAM_ENRICH_SQL = f"""
{_ENRICHED}
SELECT {_RECORD_COLUMNS}, content_type, length_seconds, engagement_seconds, engagement_pct FROM enriched
"""

ENRICH_LATE_CONTENT_SQL = f"""
{_ENRICHED},
arrivals AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp, "offset", partition) AS rn
             FROM cp WHERE json_type(j, '$.after') = 'OBJECT'),
firsts AS (SELECT id AS item, timestamp AS completed_at, j->>'$.after.content_type' AS first_type,
                  TRY_CAST(j->>'$.after.length_seconds' AS INTEGER) AS first_length FROM arrivals WHERE rn = 1)
SELECT partition, "offset", content_key, id, first_type AS content_type, first_length AS length_seconds,
       {_PCT.format(n="first_length")} AS engagement_pct, completed_at
FROM enriched JOIN firsts ON content_key = item AND completed_at > timestamp
"""

RUNNING_TOTALS_SQL = f"""
{_ENRICHED}
SELECT content_key, count(*) AS events, CAST(sum(coalesce(CAST(engagement_seconds AS DECIMAL(30, 6)), 0)) AS DOUBLE) AS engagement_seconds
FROM enriched WHERE op = 'c' GROUP BY content_key
"""

ENGAGEMENT_PCT_HISTOGRAM_SQL = f"""
{_ENRICHED}
SELECT content_type, CAST(floor(engagement_pct / 10) * 10 AS INTEGER) AS bucket, count(*) AS rows
FROM enriched WHERE engagement_pct IS NOT NULL GROUP BY 1, 2
"""

RESUME_AFTER_STOP_SQL = f"""
{_ENRICHED}
SELECT partition, "offset", content_key FROM enriched
"""

EXTERNAL_EXPORT_SQL = f"""
{_ENRICHED}
SELECT partition, "offset", content_key, CAST(timezone('UTC', TRY_CAST(event_ts AS TIMESTAMPTZ)) AS DATE) AS event_date
FROM enriched
"""

STREAM_STAGE_COUNTS_SQL = f"""
{_ENRICHED}
SELECT 'events_read' AS stage, (SELECT count(*) FROM (SELECT DISTINCT partition, "offset" FROM engagement_topic)) AS rows
UNION ALL SELECT 'content_read', (SELECT count(*) FROM (SELECT DISTINCT partition, "offset" FROM content_topic))
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched)
"""

_HISTORY = f"""
WITH {_RECORDS}, {_CONTENT_STATES},
r2 AS (SELECT *, CAST(epoch_us(TRY_CAST(event_ts AS TIMESTAMPTZ)) AS HUGEINT) * 100000000 + 99999999 AS ord FROM recs),
c2 AS (SELECT *, CAST(coalesce(ts_ms * 1000, -62135596800000000) AS HUGEINT) * 100000000 + "offset" * 10 + partition AS ord FROM cs),
hist AS (
  SELECT r2.partition, r2."offset", r2.content_key, r2.duration_ms,
         CASE WHEN NOT c2.deleted THEN c2.content_type END AS content_type,
         CASE WHEN NOT c2.deleted THEN c2.length_seconds END AS length_seconds
  FROM r2 ASOF LEFT JOIN c2 ON r2.content_key = c2.id AND r2.ord >= c2.ord)"""

ASOF_ENRICH_HISTORY_SQL = f"""
{_HISTORY}
SELECT partition, "offset", content_key, content_type, length_seconds, {_PCT.format(n="length_seconds")} AS engagement_pct
FROM hist
"""

CONTENT_TYPE_DRIFT_SQL = f"""
{_HISTORY},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, "offset" DESC, partition DESC) AS rn
                          FROM cs) WHERE rn = 1 AND NOT deleted)
SELECT h.partition, h."offset", h.content_key, h.content_type AS type_at_event, l.content_type AS type_now
FROM hist h LEFT JOIN latest l ON h.content_key = l.id
WHERE h.content_type IS DISTINCT FROM l.content_type
"""

TOP_CONTENT_RECENT_SQL = f"""
{_ENRICHED},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
                 FROM enriched WHERE id IS NOT NULL) WHERE rn = 1
  UNION ALL BY NAME SELECT *, 1 AS rn FROM enriched WHERE id IS NULL),
hit AS (SELECT * FROM one WHERE TRY_CAST(event_ts AS TIMESTAMPTZ) > TIMESTAMPTZ '2024-05-31 23:50:00+00'
                           AND TRY_CAST(event_ts AS TIMESTAMPTZ) <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
g AS (SELECT content_key AS group_value, count(*) AS events,
             CAST(sum(CAST(coalesce(engagement_seconds, 0) AS DECIMAL(30, 6))) AS DOUBLE) AS engagement_seconds
      FROM hit GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY engagement_seconds DESC, events DESC, group_value ASC NULLS LAST) AS INTEGER) AS rank,
       group_value, events, engagement_seconds
FROM g ORDER BY rank LIMIT 10
"""


def _windowed(span_minutes: int, slide_minutes: int, lateness_seconds: int, group: str) -> str:
    windows = span_minutes // slide_minutes
    return f"""
{_ENRICHED},
placed AS (
  SELECT e.*, epoch_us(TRY_CAST(event_ts AS TIMESTAMPTZ)) AS et FROM enriched e
  WHERE TRY_CAST(event_ts AS TIMESTAMPTZ) IS NOT NULL),
win AS (
  SELECT p.*, (p.et // {slide_minutes * 60_000_000} - k) * {slide_minutes * 60_000_000} AS ws
  FROM placed p, unnest(range(0, {windows})) AS t(k)),
ontime AS (SELECT * FROM win WHERE epoch_us(timestamp) <= ws + {span_minutes * 60_000_000} + {lateness_seconds * 1_000_000}),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ws, id ORDER BY timestamp, partition, "offset") AS rn
                 FROM ontime WHERE id IS NOT NULL) WHERE rn = 1
  UNION ALL BY NAME SELECT *, 1 AS rn FROM ontime WHERE id IS NULL),
totals AS (
  SELECT to_timestamp(ws / 1e6) AS window_start, to_timestamp((ws + {span_minutes * 60_000_000}) / 1e6) AS window_end,
         {group}, count(*) AS events,
         CAST(sum(CAST(coalesce(engagement_seconds, 0) AS DECIMAL(30, 6))) AS DOUBLE) AS engagement_seconds
  FROM firsts GROUP BY ws, {group})"""


TOP_CONTENT_WINDOWED_SQL = _windowed(10, 1, 600, "content_key") + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, content_key, events, engagement_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY engagement_seconds DESC, events DESC, content_key) AS rank
  FROM totals) WHERE rank <= 3
"""

WINDOWED_COUNTS_BY_TYPE_SQL = _windowed(60, 60, 7200, "content_type") + """
SELECT window_start, content_type, events, engagement_seconds FROM totals
"""

EVENT_CORRECTIONS_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT * FROM engagement_topic),
p AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM m),
e AS (SELECT *, j->>'$.op' AS op FROM p WHERE j IS NOT NULL AND j->>'$.op' IN ('c', 'u', 'r', 'd')),
ids AS (
  SELECT timestamp, "offset", partition, op,
         CASE WHEN op = 'd'
              THEN CASE WHEN json_type(j, '$.before.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.before.id' AS BIGINT) END
              ELSE CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.after.id' AS BIGINT) END
         END AS id,
         coalesce(json_type(j, '$.after') = 'OBJECT', false) AS has_after,
         CASE WHEN json_type(j, '$.after.duration_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.after.duration_ms' AS BIGINT) END AS dur,
         j->>'$.after.event_type' AS et
  FROM e),
g AS (
  SELECT id, list(op ORDER BY timestamp, "offset", partition) AS ops,
         list(dur ORDER BY timestamp, "offset", partition) FILTER (WHERE has_after) AS durs,
         list(et ORDER BY timestamp, "offset", partition) FILTER (WHERE has_after) AS ets
  FROM ids WHERE id IS NOT NULL GROUP BY id)
SELECT id, ops, durs[1] AS first_duration_ms, durs[-1] AS last_duration_ms,
       ets[1] AS first_event_type, ets[-1] AS last_event_type, ops[-1] = 'd' AS deleted
FROM g WHERE list_contains(ops, 'u') OR list_contains(ops, 'd')
"""

ENGAGEMENT_LOG_RECONCILIATION_SQL = f"""
WITH l AS ({ENGAGEMENT_TABLE_MERGE_SQL}),
j AS (SELECT l.id AS lid, s.id AS sid, l.*, s.content_id AS s_content_id, s.user_id AS s_user_id, s.event_type AS s_event_type,
             s.event_ts AS s_event_ts, s.duration_ms AS s_duration_ms, s.device AS s_device, s.raw_payload AS s_raw_payload
      FROM l FULL OUTER JOIN engagement_source s ON l.id = s.id),
d AS (
  SELECT coalesce(lid, sid) AS id, lid, sid,
         list_filter([
           CASE WHEN content_id IS DISTINCT FROM s_content_id THEN 'content_id' END,
           CASE WHEN user_id IS DISTINCT FROM s_user_id THEN 'user_id' END,
           CASE WHEN event_type IS DISTINCT FROM s_event_type THEN 'event_type' END,
           CASE WHEN event_ts IS DISTINCT FROM s_event_ts THEN 'event_ts' END,
           CASE WHEN duration_ms IS DISTINCT FROM s_duration_ms THEN 'duration_ms' END,
           CASE WHEN device IS DISTINCT FROM s_device THEN 'device' END,
           CASE WHEN raw_payload IS DISTINCT FROM s_raw_payload THEN 'raw_payload' END], lambda x: x IS NOT NULL) AS diffs
  FROM j)
SELECT id, CASE WHEN sid IS NULL THEN 'only_in_log' WHEN lid IS NULL THEN 'only_in_source' ELSE 'different' END AS status,
       CASE WHEN sid IS NOT NULL AND lid IS NOT NULL THEN diffs ELSE []::VARCHAR[] END AS diff_columns
FROM d WHERE sid IS NULL OR lid IS NULL OR len(diffs) > 0
"""

CONTENT_LOG_RECONCILIATION_SQL = f"""
WITH l AS ({CONTENT_CHANGELOG_TABLE_SQL}),
r AS (SELECT DISTINCT ON (id) * FROM content_snapshots WHERE snapshot_date = DATE '2024-06-01'),
j AS (SELECT l.id AS lid, r.id AS rid, l.slug AS ls, r.slug AS rs, l.title AS lt, r.title AS rt,
             l.content_type AS lc, r.content_type AS rc, l.length_seconds AS ll, r.length_seconds AS rl,
             TRY_CAST(l.publish_ts AS TIMESTAMPTZ) AS lp, r.publish_ts AS rp
      FROM l FULL OUTER JOIN r ON l.id = r.id),
d AS (
  SELECT coalesce(lid, rid) AS id, lid, rid,
         list_filter([
           CASE WHEN ls IS DISTINCT FROM rs THEN 'slug' END,
           CASE WHEN lt IS DISTINCT FROM rt THEN 'title' END,
           CASE WHEN lc IS DISTINCT FROM rc THEN 'content_type' END,
           CASE WHEN ll IS DISTINCT FROM rl THEN 'length_seconds' END,
           CASE WHEN lp IS DISTINCT FROM rp THEN 'publish_ts' END], lambda x: x IS NOT NULL) AS diffs
  FROM j)
SELECT id, CASE WHEN rid IS NULL THEN 'only_in_log' WHEN lid IS NULL THEN 'only_in_snapshot' ELSE 'different' END AS status,
       CASE WHEN rid IS NOT NULL AND lid IS NOT NULL THEN diffs ELSE []::VARCHAR[] END AS diff_columns
FROM d WHERE rid IS NULL OR lid IS NULL OR len(diffs) > 0
"""

CONTENT_VERSION_HISTORY_SQL = f"""
WITH {_CONTENT_STATES},
s AS (SELECT cs.*, (cp.j IS NOT NULL AND (CASE WHEN json_type(cp.j) = 'OBJECT' THEN cp.j->>'$.op' END IS NOT NULL
                                          OR json_type(cp.j, '$.after') = 'OBJECT')) AS usable
      FROM cs JOIN cp ON cs.partition = cp.partition AND cs."offset" = cp."offset"),
marked AS (
  SELECT *, lag(deleted) OVER w AS prev_deleted,
         lag(CASE WHEN NOT deleted THEN [slug, title, content_type, CAST(length_seconds AS VARCHAR), publish_ts] END) OVER w AS prev_img,
         CASE WHEN NOT deleted THEN [slug, title, content_type, CAST(length_seconds AS VARCHAR), publish_ts] END AS img
  FROM s WHERE usable WINDOW w AS (PARTITION BY id ORDER BY "offset", partition)),
opened AS (SELECT *, (NOT deleted AND (prev_deleted IS NULL OR prev_deleted OR img IS DISTINCT FROM prev_img)) AS opens FROM marked),
points AS (
  SELECT *, lead(ts_ms) OVER w2 AS next_ts, lead("offset") OVER w2 AS next_offset
  FROM opened WHERE opens OR deleted WINDOW w2 AS (PARTITION BY id ORDER BY "offset", partition))
SELECT id, make_timestamptz(ts_ms * 1000) AS valid_from, make_timestamptz(next_ts * 1000) AS valid_to,
       slug, title, content_type, length_seconds, publish_ts, next_offset IS NULL AS is_current
FROM points WHERE opens
"""
