"""DuckDB SQL equivalents of the traffic drill-downs."""

from sitetally.operators.terms_sql import (
    AD_LINES,
    COUNTED,
    IN_DEFAULT_PERIOD,
    SESSIONS,
    measures,
)

_SESSION_COLUMNS = """view_id, visitor_id, start_ts, medium, source, campaign, keyword, ad_content, device,
            landing_page, page_depth"""

PERIOD_HITS = f"""
SELECT DISTINCT * FROM hits
WHERE ts::DATE {IN_DEFAULT_PERIOD} AND view_id IN (SELECT view_id FROM brands)"""

HITS_PER_DAY = """
SELECT view_id, strftime(ts, '%Y%m') AS month_of_year, strftime(ts, '%Y%m%d') AS report_date,
       count(DISTINCT hit_id) AS hit_count
FROM hits GROUP BY ALL"""

HIT_SESSIONS = (
    f"WITH {SESSIONS} SELECT hit_id, view_id, visitor_id, session_seq FROM session_hits"
)

ALL_SESSIONS = f"""
WITH {SESSIONS}
SELECT {_SESSION_COLUMNS}, end_ts, hit_count, duration_s, coalesce(array_to_string(goals, ','), '') AS goals
FROM sessions"""

TIMED_PAGEVIEWS = f"""
WITH {COUNTED}
SELECT visitor_id, view_id, session_seq, page_seq, page_s, clean_url, next_url FROM counted_pages"""

PATH_SPELLINGS = f"""
WITH {COUNTED}
SELECT brand, clean_url, coalesce(page_path, '(not set)') AS page, count(*) AS pageviews
FROM counted_pages GROUP BY ALL"""

OVERVIEW_SESSIONS = f"WITH {COUNTED} SELECT {_SESSION_COLUMNS} FROM counted"
PAID_MEDIA_SESSIONS = f"""{OVERVIEW_SESSIONS}
WHERE regexp_matches(lower(medium), 'display|cpm|video')"""
PARTNER_SESSIONS = f"{OVERVIEW_SESSIONS} WHERE contains(lower(source), 'partner1')"
TAGGED_REFERRAL_SESSIONS = f"""{OVERVIEW_SESSIONS}
WHERE contains(lower(medium), 'referral') AND contains(lower(landing_page), 'eng=3')"""

DEEP_SESSIONS = f"""
WITH {COUNTED} SELECT {_SESSION_COLUMNS}, is_excluded AS excluded FROM brand_sessions WHERE page_depth >= 2"""
DEEP_COUNTED_SESSIONS = (
    f"WITH {COUNTED} SELECT {_SESSION_COLUMNS} FROM counted WHERE page_depth >= 3"
)

SOCIAL_AD_LINES = """
SELECT stat_id, loaded_at, view_id, stat_date, ad_clicks, ad_impressions, placement_id,
       site_placement, medium
FROM ad_stats
QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY loaded_at DESC) = 1
    AND contains(lower(medium), 'social')"""

AD_HOC_REPORT = f"""
WITH {COUNTED}
SELECT brand, device, source, {measures("sessions uvs pages_per_session kpi_rate")} FROM counted
WHERE page_depth >= 2 AND regexp_matches(lower(medium), 'display|cpm|video')
GROUP BY ALL"""


def _build_daily_query(measure_names: str) -> str:
    return f"WITH {COUNTED} SELECT brand, session_date, {measures(measure_names)} FROM counted GROUP BY ALL"


DAILY_VISITS = _build_daily_query("sessions")
DAILY_USERS = _build_daily_query("uvs")
DAILY_NEW_USERS = _build_daily_query("new_users")
DAILY_BOUNCES = _build_daily_query("bounces bounce_rate")
DAILY_PAGEVIEWS = _build_daily_query("pageviews")
DAILY_DURATION = _build_daily_query("session_duration")
DAILY_PAGES_PER_SESSION = _build_daily_query("pages_per_session")
DAILY_TIME_ON_PAGE = _build_daily_query("avg_session_durations")
DAILY_DEEP_SESSIONS = _build_daily_query("pv2 pv3")

DAILY_GOALS = f"""
WITH {COUNTED}
SELECT brand, session_date, goal_no, count(DISTINCT (visitor_id, session_seq)) AS sessions
FROM counted_hits WHERE hit_type = 'goal' AND goal_no IS NOT NULL GROUP BY ALL"""

DAILY_AD_DELIVERY = f"""
WITH {AD_LINES}
SELECT brand, stat_date, coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
       coalesce(sum(ad_impressions), 0)::BIGINT AS ad_impressions
FROM ad_lines GROUP BY ALL"""
