"""Reference SQL (DuckDB dialect) stating what the quality jobs return."""

_UUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT id, content_id FROM engagement_source
WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT id FROM content_snapshots)
"""

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'content_snapshots' AS table_name, snapshot_date, 'id' AS column_name, id AS value, count(*) AS occurrences
FROM content_snapshots GROUP BY snapshot_date, id HAVING count(*) > 1
UNION ALL
SELECT 'content_snapshots', snapshot_date, 'slug', slug, count(DISTINCT id)
FROM content_snapshots GROUP BY snapshot_date, slug HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'engagement_source', NULL, 'id', CAST(id AS VARCHAR), count(*) FROM engagement_source
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'snapshot_signals', NULL, 'id', id, count(*) FROM snapshot_signals GROUP BY id HAVING count(*) > 1
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM content_snapshots),
e AS (SELECT DISTINCT * FROM engagement_source),
s AS (SELECT DISTINCT * FROM snapshot_signals),
cref AS (SELECT *, id || ' ' || strftime(snapshot_date, '%Y-%m-%d') AS row_ref FROM c)
SELECT 'content_snapshots' AS table_name, row_ref, 'slug' AS column_name, 'not_null' AS rule,
       NULL::VARCHAR AS value FROM cref WHERE slug IS NULL
UNION ALL SELECT 'content_snapshots', row_ref, 'title', 'not_null', NULL FROM cref WHERE title IS NULL
UNION ALL SELECT 'content_snapshots', row_ref, 'publish_ts', 'not_null', NULL FROM cref WHERE publish_ts IS NULL
UNION ALL SELECT 'content_snapshots', row_ref, 'id', 'uuid', id FROM cref
  WHERE NOT coalesce(regexp_matches(id, {_UUID}), false)
UNION ALL SELECT 'content_snapshots', row_ref, 'content_type', 'allowed_values', content_type FROM cref
  WHERE content_type IS NOT NULL AND content_type NOT IN ('podcast', 'newsletter', 'video')
UNION ALL SELECT 'engagement_source', CAST(id AS VARCHAR), 'event_ts', 'not_null', NULL FROM e WHERE event_ts IS NULL
UNION ALL SELECT 'engagement_source', CAST(id AS VARCHAR), 'content_id', 'uuid', content_id FROM e
  WHERE content_id IS NOT NULL AND NOT regexp_matches(content_id, {_UUID})
UNION ALL SELECT 'engagement_source', CAST(id AS VARCHAR), 'user_id', 'uuid', user_id FROM e
  WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, {_UUID})
UNION ALL SELECT 'engagement_source', CAST(id AS VARCHAR), 'event_type', 'allowed_values', event_type FROM e
  WHERE event_type IS NOT NULL AND event_type NOT IN ('play', 'pause', 'finish', 'click')
UNION ALL SELECT 'snapshot_signals', id, 'type', 'not_null', NULL FROM s WHERE type IS NULL
UNION ALL SELECT 'snapshot_signals', id, 'id', 'max_length', id FROM s WHERE length(id) > 255
UNION ALL SELECT 'snapshot_signals', id, 'type', 'max_length', type FROM s WHERE length(type) > 255
"""

DAILY_QUALITY_METRICS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM content_snapshots)
SELECT CAST(timezone('UTC', e.event_ts) AS DATE) AS event_date,
       count(*) AS rows,
       count(*) FILTER (WHERE e.content_id IS NULL) AS null_content_id,
       count(*) FILTER (WHERE e.content_id IS NOT NULL AND ids.id IS NULL) AS orphan_content_id,
       count(*) FILTER (WHERE e.user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE e.event_type IS NOT NULL
                        AND e.event_type NOT IN ('play', 'pause', 'finish', 'click')) AS bad_event_type,
       count(*) FILTER (WHERE e.duration_ms IS NULL) AS null_duration,
       count(*) FILTER (WHERE e.duration_ms < 0) AS negative_duration,
       count(*) FILTER (WHERE e.device IS NOT NULL
                        AND e.device NOT IN ('ios', 'android', 'web-safari', 'web-chrome')) AS bad_device
FROM engagement_source e LEFT JOIN ids ON e.content_id = ids.id GROUP BY 1
"""

CATALOG_CHANGE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (id) * FROM content_snapshots WHERE snapshot_date = DATE '2024-05-01'),
n AS (SELECT DISTINCT ON (id) * FROM content_snapshots WHERE snapshot_date = DATE '2024-06-01'),
j AS (
  SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
              WHEN o.slug IS DISTINCT FROM n.slug OR o.title IS DISTINCT FROM n.title
                OR o.content_type IS DISTINCT FROM n.content_type OR o.length_seconds IS DISTINCT FROM n.length_seconds
                OR o.publish_ts IS DISTINCT FROM n.publish_ts THEN 'u' END AS op,
         o.content_type AS ot, n.content_type AS nt
  FROM o FULL OUTER JOIN n ON o.id = n.id)
SELECT CASE WHEN op = 'd' THEN ot ELSE nt END AS content_type,
       count(*) FILTER (WHERE op = 'c') AS created, count(*) FILTER (WHERE op = 'u') AS updated,
       count(*) FILTER (WHERE op = 'd') AS deleted,
       count(*) FILTER (WHERE op = 'u' AND ot IS DISTINCT FROM nt) AS type_changed
FROM j WHERE op IS NOT NULL GROUP BY 1
"""

TABLE_APPEND_SQL = f"""
SELECT * FROM engagement_source e
WHERE event_ts IS NOT NULL
  AND (content_id IS NULL OR regexp_matches(content_id, {_UUID}))
  AND (user_id IS NULL OR regexp_matches(user_id, {_UUID}))
  AND (event_type IS NULL OR event_type IN ('play', 'pause', 'finish', 'click'))
  AND (content_id IS NULL OR content_id IN (SELECT id FROM content_snapshots))
"""
