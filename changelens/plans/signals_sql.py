"""Reference SQL (DuckDB dialect) for the backfill-signal jobs."""

PARSE_BACKFILL_SIGNALS_SQL = """
WITH s AS (
  SELECT id, type, data, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data::JSON END AS j
  FROM snapshot_signals),
usable AS (
  SELECT * FROM s WHERE type = 'execute-snapshot' AND j IS NOT NULL AND json_type(j, '$."data-collections"') = 'ARRAY'),
cols AS (
  SELECT DISTINCT id, j, unnest(CAST(json_extract(j, '$."data-collections"') AS VARCHAR[])) AS collection FROM usable),
conds AS (
  SELECT id, c->>'$."data-collection"' AS collection, c->>'$.filter' AS filter, row_number() OVER () AS pos
  FROM (SELECT id, unnest(CAST(json_extract(j, '$."additional-conditions"') AS JSON[])) AS c FROM usable
        WHERE json_type(j, '$."additional-conditions"') = 'ARRAY'))
SELECT cols.id AS signal_id, cols.collection, cols.j->>'$.type' AS snapshot_type,
       (SELECT filter FROM conds WHERE conds.id = cols.id AND conds.collection = cols.collection ORDER BY pos LIMIT 1) AS filter,
       CASE WHEN cols.collection IN ('public.content', 'public.engagement_events') THEN 'ok' ELSE 'unknown_table' END AS status
FROM cols
UNION ALL
SELECT id, NULL, NULL, NULL, CASE WHEN type = 'execute-snapshot' THEN 'bad_data' ELSE 'not_snapshot' END
FROM s WHERE id NOT IN (SELECT id FROM usable)
"""
