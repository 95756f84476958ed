"""The data-quality checks in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED, counted_ctes, measures

LOOKUP_GAPS = f"""
WITH {COUNTED},
known_campaigns AS (
    SELECT lower(campaign) FROM indications WHERE campaign IS NOT NULL AND indication IS NOT NULL),
gaps AS (
    SELECT brand, session_date, campaign AS gap_value,
           if(lower(campaign) IN (FROM known_campaigns), 'campaign_case', 'campaign_missing') AS gap
    FROM counted
    WHERE use_indication AND campaign <> '(not set)' AND campaign NOT IN (FROM known_campaigns)
    UNION ALL
    SELECT brand, session_date, ad_content, 'placement_missing' FROM counted
    WHERE regexp_full_match(ad_content, '[0-9]+') AND NOT EXISTS (
        SELECT 1 FROM placements WHERE placement_id = ad_content AND placement IS NOT NULL))
SELECT brand, gap, gap_value, count(*) AS sessions, min(session_date) AS first_date,
       max(session_date) AS last_date
FROM gaps GROUP BY ALL"""

ROBOT_VISITORS = """
WITH rated AS (
    SELECT view_id, visitor_id, ts,
           count(*) OVER (PARTITION BY view_id, visitor_id, date_trunc('minute', ts)) AS in_minute,
           count(*) OVER (PARTITION BY view_id, visitor_id, ts::DATE) AS in_day,
           count(*) OVER (PARTITION BY view_id) AS in_view
    FROM (SELECT DISTINCT * FROM hits WHERE visitor_id IS NOT NULL))
SELECT view_id, visitor_id, max(in_minute) AS peak_minute_hits, max(in_day) AS peak_day_hits,
       count(*) AS hit_count, count(DISTINCT ts::DATE) AS active_days,
       count(*) / max(in_view) AS view_share
FROM rated GROUP BY ALL HAVING peak_minute_hits >= 20 OR peak_day_hits >= 500"""


def _daily_totals_sql(hits: str) -> str:
    return f"""WITH {counted_ctes(hits)}
    SELECT brand, session_date, {measures("sessions pageviews kpi")} FROM counted GROUP BY ALL"""


LATE_HIT_RESTATEMENT = f"""
SELECT brand, session_date,
       coalesce(e.sessions, 0) AS early_sessions, coalesce(f.sessions, 0) AS final_sessions,
       coalesce(e.pageviews, 0) AS early_pageviews, coalesce(f.pageviews, 0) AS final_pageviews,
       coalesce(e.kpi, 0) AS early_kpi, coalesce(f.kpi, 0) AS final_kpi
FROM ({_daily_totals_sql("(FROM hits WHERE received_ts < ts::DATE + INTERVAL 30 HOUR)")}) e
FULL JOIN ({_daily_totals_sql("hits")}) f USING (brand, session_date)"""

CHANNEL_USER_OVERCOUNT = f"""
WITH {COUNTED},
report_rows AS (
    SELECT brand, medium, device, count(DISTINCT visitor_id) AS uvs FROM counted
    GROUP BY brand, month_of_year, device, medium, source, campaign, ad_content)
SELECT *, summed_uvs / true_uvs AS overcount
FROM (SELECT brand, lower(medium) AS medium, device, count(DISTINCT visitor_id) AS true_uvs
      FROM counted GROUP BY ALL)
JOIN (SELECT brand, lower(medium) AS medium, device, sum(uvs)::BIGINT AS summed_uvs
      FROM report_rows GROUP BY ALL) USING (brand, medium, device)"""
