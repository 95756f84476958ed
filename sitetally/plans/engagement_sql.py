"""The engagement analyses in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED, SESSIONS, measures, sessions

SESSIONIZE_HITS = f"""
WITH {SESSIONS}
SELECT hit_id, view_id, visitor_id, session_seq,
       row_number() OVER (PARTITION BY view_id, visitor_id, session_seq ORDER BY ts, hit_id)
           AS hit_seq,
       CASE WHEN hit_type = 'pageview' THEN lead(sec) OVER (
           PARTITION BY view_id, visitor_id, session_seq, hit_type ORDER BY ts, hit_id) - sec
       END AS page_s
FROM session_hits"""

SESSION_TIMEOUT_SENSITIVITY = " UNION ALL ".join(
    f"""(WITH {sessions(timeout_s=60 * minutes)}
        SELECT view_id, {minutes} AS timeout_minutes,
               {measures("sessions bounces pv2 session_duration")}
        FROM sessions GROUP BY view_id)""" for minutes in (5, 15, 30, 60, 360)
)

SEGMENT_COMPARISON = f"""
WITH {COUNTED}
SELECT brand, month_of_year, segment, {measures("sessions uvs pageviews kpi")}
FROM brand_sessions
JOIN (VALUES ('all', 0, NULL), ('depth2', 2, NULL), ('depth3', 3, NULL), ('excluded', 0, true),
             ('counted', 0, false), ('counted_depth2', 2, false), ('counted_depth3', 3, false))
     AS segments(segment, min_depth, wants_excluded)
  ON page_depth >= min_depth AND coalesce(wants_excluded = is_excluded, true)
GROUP BY ALL"""

GOAL_COMPLETIONS = f"""
WITH {COUNTED}
SELECT brand, month_of_year, goal_no, count(*) AS goal_hits,
       count(DISTINCT (visitor_id, session_seq)) AS completions,
       count(DISTINCT visitor_id) AS converters, completions / all_sessions AS conversion_rate,
       goal_no = kpi_goal AS is_kpi
FROM counted_hits
JOIN (SELECT brand, month_of_year, count(*) AS all_sessions FROM counted GROUP BY ALL)
     USING (brand, month_of_year)
WHERE hit_type = 'goal' AND goal_no IS NOT NULL
GROUP BY brand, month_of_year, goal_no, kpi_goal, all_sessions"""

KPI_FUNNEL = f"""
WITH {COUNTED},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY view_id, visitor_id, session_seq ORDER BY ts, hit_id)
              AS place
    FROM counted_hits),
offers AS (
    SELECT view_id, visitor_id, session_seq, min(place) AS offer_at, min(sec) AS offer_sec
    FROM placed WHERE hit_type = 'pageview' AND clean_url = '/offer' GROUP BY ALL),
signups AS (
    SELECT view_id, visitor_id, session_seq, min(place) AS signup_at
    FROM placed JOIN offers USING (view_id, visitor_id, session_seq)
    WHERE hit_type = 'pageview' AND clean_url = '/signup' AND place > offer_at GROUP BY ALL),
finishes AS (
    SELECT view_id, visitor_id, session_seq, min(sec) AS goal_sec
    FROM placed JOIN signups USING (view_id, visitor_id, session_seq)
    WHERE hit_type = 'goal' AND goal_no = kpi_goal AND place > signup_at GROUP BY ALL)
SELECT brand, device, count(*) AS sessions, count(offer_at) AS reached_offer,
       count(signup_at) AS reached_signup, count(goal_sec) AS reached_kpi,
       avg(goal_sec - offer_sec) AS avg_seconds
FROM counted LEFT JOIN offers USING (view_id, visitor_id, session_seq)
LEFT JOIN signups USING (view_id, visitor_id, session_seq)
LEFT JOIN finishes USING (view_id, visitor_id, session_seq)
GROUP BY brand, device"""
