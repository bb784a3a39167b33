"""Reference SQL (DuckDB dialect) stating what the engagement jobs return.

Tables are views named as the Parquet tables.  Tests compare each job with
its statement; an item is the content row of the latest extract holding its id.
"""

_ITEMS = """
items AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS rn
    FROM content_snapshots) WHERE rn = 1
)"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       count(DISTINCT user_id) AS users,
       count(*) AS events,
       count(DISTINCT CASE WHEN event_type = 'finish' THEN user_id END) AS users_with_finish
FROM engagement_source GROUP BY 1
"""

ENGAGEMENT_BY_CONTENT_ITEM_SQL = f"""
WITH {_ITEMS}
SELECT e.content_id, any_value(i.content_type) AS content_type, count(*) AS events,
       count(DISTINCT e.user_id) AS users,
       count(*) FILTER (WHERE e.event_type = 'finish') AS finishes,
       sum(e.duration_ms / 1000.0) AS engagement_seconds,
       avg(CASE WHEN e.duration_ms IS NOT NULL AND i.length_seconds > 0
                THEN e.duration_ms / 1000.0 / i.length_seconds * 100 END) AS avg_pct
FROM engagement_source e LEFT JOIN items i ON e.content_id = i.id
WHERE e.content_id IS NOT NULL GROUP BY e.content_id
"""

COMPLETION_BY_CONTENT_TYPE_SQL = f"""
WITH {_ITEMS}
SELECT i.content_type,
       count(*) FILTER (WHERE e.event_type = 'play') AS plays,
       count(*) FILTER (WHERE e.event_type = 'finish') AS finishes,
       CASE WHEN count(*) FILTER (WHERE e.event_type = 'play') > 0
            THEN count(*) FILTER (WHERE e.event_type = 'finish')::DOUBLE
                 / count(*) FILTER (WHERE e.event_type = 'play') END AS completion_rate
FROM engagement_source e LEFT JOIN items i ON e.content_id = i.id GROUP BY 1
"""

DAILY_ENGAGEMENT_ROLLUP_SQL = f"""
WITH {_ITEMS}
SELECT CAST(timezone('UTC', e.event_ts) AS DATE) AS event_date, i.content_type, e.device,
       count(*) AS events, count(DISTINCT e.user_id) AS users,
       sum(e.duration_ms / 1000.0) AS engagement_seconds
FROM engagement_source e LEFT JOIN items i ON e.content_id = i.id GROUP BY 1, 2, 3
"""

CONTENT_AGE_COHORTS_SQL = f"""
WITH {_ITEMS},
aged AS (
  SELECT e.*, i.publish_ts AS item_publish,
         floor((epoch_us(e.event_ts) - epoch_us(i.publish_ts)) / 86400000000.0) AS age
  FROM engagement_source e LEFT JOIN items i ON e.content_id = i.id)
SELECT CASE WHEN item_publish IS NULL THEN NULL WHEN age < 0 THEN '<0' WHEN age <= 6 THEN '0-6'
            WHEN age <= 29 THEN '7-29' WHEN age <= 89 THEN '30-89' WHEN age <= 364 THEN '90-364'
            ELSE '365+' END AS cohort,
       count(*) AS events, count(DISTINCT content_id) AS items,
       sum(duration_ms / 1000.0) AS engagement_seconds
FROM aged GROUP BY 1
"""

USER_ENGAGEMENT_SUMMARY_SQL = """
SELECT user_id, count(*) AS events, count(DISTINCT content_id) AS items,
       sum(duration_ms / 1000.0) AS engagement_seconds,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       coalesce(list_sort(list(DISTINCT device) FILTER (WHERE device IS NOT NULL)), []) AS devices
FROM engagement_source WHERE user_id IS NOT NULL GROUP BY user_id
"""

TIME_TO_FIRST_ENGAGEMENT_SQL = f"""
WITH {_ITEMS},
firsts AS (SELECT content_id, min(event_ts) AS first_event_ts FROM engagement_source
           WHERE content_id IS NOT NULL GROUP BY 1)
SELECT i.id, i.publish_ts, f.first_event_ts,
       (epoch_us(f.first_event_ts) - epoch_us(i.publish_ts)) / 3600000000.0 AS hours_to_first
FROM items i LEFT JOIN firsts f ON f.content_id = i.id
"""

TOP_CONTENT_ALL_TIME_SQL = """
WITH per AS (SELECT content_id, count(*) AS events FROM engagement_source
             WHERE content_id IS NOT NULL GROUP BY 1),
tot AS (SELECT count(*) AS n FROM engagement_source)
SELECT CAST(row_number() OVER (ORDER BY events DESC, content_id) AS INTEGER) AS rank,
       content_id, events, events / n AS share
FROM per, tot ORDER BY events DESC, content_id LIMIT 10
"""

TRENDING_CONTENT_DAILY_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', event_ts) AS DATE) AS d FROM engagement_source),
ev AS (SELECT content_id, CAST(timezone('UTC', event_ts) AS DATE) AS d FROM engagement_source
       WHERE content_id IS NOT NULL),
win AS (SELECT days.d AS event_date, ev.content_id, count(*) AS events
        FROM days JOIN ev ON ev.d BETWEEN days.d - INTERVAL 6 DAY AND days.d GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, content_id) AS rank
           FROM win)
SELECT event_date, CAST(rank AS INTEGER) AS rank, content_id, events FROM ranked WHERE rank <= 5
"""

CONTENT_ENGAGEMENT_FUNNEL_SQL = """
WITH e AS (SELECT * FROM engagement_source WHERE content_id IS NOT NULL AND user_id IS NOT NULL),
paused AS (SELECT DISTINCT p.content_id, p.user_id, p.event_ts FROM e p JOIN e a USING (content_id, user_id)
           WHERE p.event_type = 'pause' AND a.event_type = 'play' AND p.event_ts > a.event_ts),
finished AS (SELECT DISTINCT f.content_id, f.user_id FROM e f JOIN paused p USING (content_id, user_id)
             WHERE f.event_type = 'finish' AND f.event_ts > p.event_ts)
SELECT i.content_id,
       (SELECT count(DISTINCT user_id) FROM e WHERE e.content_id = i.content_id AND event_type = 'play') AS played,
       (SELECT count(DISTINCT user_id) FROM paused p WHERE p.content_id = i.content_id) AS paused,
       (SELECT count(*) FROM finished f WHERE f.content_id = i.content_id) AS finished
FROM (SELECT DISTINCT content_id FROM engagement_source WHERE content_id IS NOT NULL) i
"""

USER_RETENTION_WEEKLY_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_ts)) AS DATE) AS week
           FROM engagement_source WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH o AS (SELECT *, CASE WHEN event_ts - lag(event_ts) OVER u <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM engagement_source WHERE user_id IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY event_ts)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM o)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT content_id) AS items, sum(duration_ms / 1000.0) AS engagement_seconds
FROM s GROUP BY user_id, session
"""

WATCH_NEXT_CONTENT_SQL = """
WITH m AS (SELECT content_id, lead(content_id) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS next_content_id
           FROM engagement_source WHERE user_id IS NOT NULL AND content_id IS NOT NULL),
p AS (SELECT content_id, next_content_id, count(*) AS transitions FROM m
      WHERE next_content_id <> content_id GROUP BY 1, 2),
r AS (SELECT *, transitions / sum(transitions) OVER (PARTITION BY content_id) AS share,
             row_number() OVER (PARTITION BY content_id ORDER BY transitions DESC, next_content_id) AS rank FROM p)
SELECT content_id, CAST(rank AS INTEGER) AS rank, next_content_id, transitions, share FROM r WHERE rank <= 5
"""
