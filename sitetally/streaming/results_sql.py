"""DuckDB reference queries for the streaming jobs' output after the full log is processed."""

from sitetally.operators.terms_sql import (
    AD_LINES,
    COUNTED,
    OVERVIEW_MEASURES,
    clean_url,
    relabelled_ctes,
    sessions,
)
from sitetally.stores.tables_sql import HIT_STATUS

_ON_TIME_HITS_CTE = (
    "timely AS (SELECT DISTINCT * FROM hits WHERE received_ts <= ts + INTERVAL 72 HOUR)"
)

STREAM_LOAD_HITS = f"""
SELECT DISTINCT hit_id, view_id, visitor_id, ts, received_ts, ts::DATE AS hit_date,
       {HIT_STATUS} AS status
FROM hits"""

STREAM_SESSIONS = f"""
WITH {_ON_TIME_HITS_CTE}, {sessions("timely")}
SELECT view_id, visitor_id, start_ts, end_ts, medium, source, device, landing_page, hit_count,
       page_depth, coalesce(array_to_string(goals, ','), '') AS goals
FROM sessions"""

STREAM_DAILY_OVERVIEW = f"""
WITH {COUNTED} SELECT brand, session_date, {OVERVIEW_MEASURES} FROM counted GROUP BY ALL"""

STREAM_CATALOG_PAGEVIEWS = f"""
WITH {_ON_TIME_HITS_CTE}
SELECT brand, date_trunc('hour', ts) AS hour_start, clean_url, title, count(*) AS pageviews
FROM (SELECT *, {clean_url("page_path")} AS clean_url FROM timely WHERE hit_type = 'pageview')
JOIN brands USING (view_id)
JOIN (SELECT brand_name, clean_url, min(title) AS title FROM page_catalog GROUP BY ALL)
     USING (brand_name, clean_url)
GROUP BY ALL"""

STREAM_ACTIVE_VISITORS = f"""
WITH {_ON_TIME_HITS_CTE}
SELECT view_id, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(back) AS window_start,
       count(DISTINCT visitor_id) AS active_visitors, count(*) AS hit_count
FROM timely, unnest([0, 10, 20]) AS offsets(back) WHERE visitor_id IS NOT NULL GROUP BY ALL"""

STREAM_UNKNOWN_MEDIUM_ALERTS = f"""
WITH viewed AS (
    SELECT DISTINCT hit_id AS row_id, * FROM hits JOIN brands USING (view_id)
    WHERE hit_type = 'pageview' AND medium IS NOT NULL),
{relabelled_ctes("viewed")}
SELECT brand, medium, hit_id, received_ts AS alerted_at, source,
       min(received_ts) OVER w AS first_received_ts
FROM relabelled WHERE NOT allowed
WINDOW w AS (PARTITION BY brand, medium ORDER BY received_ts, hit_id)
QUALIFY row_number() OVER w = 3"""

STREAM_PAID_MEDIA_GOALS = f"""
WITH {_ON_TIME_HITS_CTE}
SELECT g.hit_id AS goal_hit_id, brand, visitor_id, g.ts AS goal_ts, t.hit_id AS touch_hit_id,
       t.ts AS touch_ts, coalesce(t.campaign, '(not set)') AS campaign
FROM timely g JOIN brands USING (view_id) JOIN timely t USING (view_id, visitor_id)
WHERE g.hit_type = 'goal' AND g.goal_no = kpi_goal AND t.hit_type = 'pageview'
  AND regexp_matches(lower(t.medium), 'display|cpm|video')
  AND t.ts BETWEEN g.ts - INTERVAL 168 HOUR AND g.ts
QUALIFY row_number() OVER (PARTITION BY g.hit_id ORDER BY t.ts DESC, t.hit_id DESC) = 1"""

STREAM_AD_DELIVERY = f"""
WITH {AD_LINES}
SELECT brand, stat_date, count(*) AS line_count, coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
       coalesce(sum(ad_impressions), 0)::BIGINT AS ad_impressions
FROM ad_lines GROUP BY ALL"""

STREAM_VISITOR_ERASURE = f"""
WITH kept AS (
    FROM hits ANTI JOIN (FROM hits WHERE hit_type = 'goal' AND goal_no = 7) USING (visitor_id))
SELECT store, view_id, count(*) AS row_count, count(DISTINCT visitor_id) AS visitors,
       sum(n)::BIGINT AS hit_count
FROM (
    WITH hits AS (FROM kept)
    SELECT if(status = 'ok', 'hits', 'quarantine') AS store, view_id, visitor_id, 1 AS n
    FROM ({STREAM_LOAD_HITS})
    UNION ALL SELECT 'sessions', view_id, visitor_id, hit_count FROM ({STREAM_SESSIONS})
    UNION ALL SELECT 'goals', view_id, visitor_id, 1
    FROM ({STREAM_PAID_MEDIA_GOALS}) JOIN brands USING (brand))
GROUP BY ALL"""
