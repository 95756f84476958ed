"""DuckDB reference queries for the contents of the stored tables after all batches are applied."""

from sitetally.operators.terms_sql import sessions
from sitetally.plans.feed_sql import feed
from sitetally.plans.quality_sql import ROBOT_VISITORS
from sitetally.sources.placement_exports_sql import EXPORT_LINES

HIT_STATUS = """CASE WHEN visitor_id IS NULL THEN 'no_visitor'
                     WHEN view_id NOT IN (SELECT view_id FROM brands) THEN 'unknown_view'
                     ELSE 'ok' END"""

LOAD_HITS = f"""
SELECT view_id, hit_date, status, count(DISTINCT hit_id) AS hit_count,
       count(*) - count(DISTINCT hit_id) AS repeats,
       count(DISTINCT hit_id) FILTER (hit_type = 'pageview' AND page_path IS NULL
                                      OR hit_type = 'goal' AND goal_no IS NULL) AS incomplete
FROM (SELECT *, ts::DATE AS hit_date, {HIT_STATUS} AS status FROM hits) GROUP BY ALL"""


def _hits_received_before(day: str) -> str:
    return f"(FROM hits WHERE received_ts < DATE '{day}')"


def _session_table_sql(hits: str) -> str:
    return f"""WITH {sessions(hits)}
    SELECT * EXCLUDE (end_ts) REPLACE (coalesce(array_to_string(goals, ','), '') AS goals)
    FROM sessions"""


SESSION_TABLE = _session_table_sql("hits")

SESSION_TABLE_REFRESH = f"""
WITH after1 AS ({_session_table_sql(_hits_received_before("2017-11-01"))}),
after2 AS ({_session_table_sql(_hits_received_before("2017-11-16"))}),
after3 AS ({SESSION_TABLE}),
since2 AS (FROM after3 INTERSECT FROM after2)
SELECT *, 3 AS changed_in FROM (FROM after3 EXCEPT FROM after2)
UNION ALL SELECT *, 2 FROM (FROM since2 EXCEPT FROM after1)
UNION ALL SELECT *, 1 FROM (FROM since2 INTERSECT FROM after1)"""

VISITOR_TABLE_UPSERT = """
SELECT view_id, visitor_id, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(first(medium ORDER BY ts, hit_id), '(not set)') AS first_medium,
       coalesce(first(source ORDER BY ts, hit_id), '(not set)') AS first_source,
       coalesce(first(campaign ORDER BY ts, hit_id), '(not set)') AS first_campaign,
       count(DISTINCT hit_id) AS hit_count, strftime(min(received_ts), '%Y%m') AS first_batch
FROM hits WHERE visitor_id IS NOT NULL GROUP BY ALL"""

AD_STATS_UPSERT = """
SELECT *, count(DISTINCT loaded_at) OVER (PARTITION BY stat_id) AS versions FROM ad_stats
QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY loaded_at DESC) = 1"""

PLACEMENTS_UPSERT = f"""
WITH {EXPORT_LINES},
stored AS (
    SELECT placement_id, min(placement) AS placement FROM placements
    WHERE placement_id IS NOT NULL GROUP BY placement_id),
winners AS (
    SELECT * FROM export_lines WHERE placement IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY placement_id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1)
SELECT placement_id, coalesce(w.placement, s.placement) AS placement, s.placement AS old_placement,
       file_name,
       CASE WHEN w.placement_id IS NULL THEN 'kept' WHEN s.placement_id IS NULL THEN 'inserted'
            WHEN w.placement = s.placement THEN 'confirmed' ELSE 'updated' END AS outcome
FROM stored s FULL JOIN winners w USING (placement_id)"""

VISITOR_ERASURE = f"""
WITH kept AS (
    SELECT DISTINCT * FROM hits ANTI JOIN ({ROBOT_VISITORS}) USING (visitor_id)),
{sessions("kept")},
stored AS (
    SELECT if({HIT_STATUS} = 'ok', 'hits', 'quarantine') AS store, view_id, visitor_id, 1 AS n
    FROM kept
    UNION ALL SELECT 'sessions', view_id, visitor_id, hit_count FROM sessions
    UNION ALL SELECT 'visitors', view_id, visitor_id, count(*) FROM session_hits GROUP BY ALL)
SELECT store, view_id, count(*) AS row_count, count(DISTINCT visitor_id) AS visitors,
       sum(n)::BIGINT AS hit_count
FROM stored GROUP BY ALL"""

FEED_HISTORY_REFRESH = f"""
({feed("2017-11-01", "2017-11-30", _hits_received_before("2017-12-01"))})
UNION ALL
({feed("2017-10-01", "2017-10-31")})"""
