"""The trend analyses in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED, measures
from sitetally.plans.reports_sql import EXTRACT_REPORT

MONTHLY_TREND = f"""
WITH {COUNTED},
logged AS (
    SELECT brand, month_of_year, 'hits' AS origin, {measures("sessions kpi")}
    FROM counted GROUP BY ALL),
series AS (
    SELECT *, strptime(month_of_year, '%Y%m') AS first_day FROM (
        FROM logged
        UNION ALL
        SELECT brand, month_of_year, 'extracts', sum(sessions)::BIGINT, sum(kpi)::BIGINT
        FROM ({EXTRACT_REPORT}) ANTI JOIN logged USING (brand, month_of_year) GROUP BY ALL))
SELECT s.* EXCLUDE (first_day), (s.sessions - m.sessions) / nullif(m.sessions, 0) AS mom_change,
       (s.sessions - y.sessions) / nullif(y.sessions, 0) AS yoy_change,
       sum(s.sessions) OVER (PARTITION BY s.brand, year(s.first_day) ORDER BY s.first_day)::BIGINT
           AS ytd_sessions
FROM series s
LEFT JOIN series m ON m.brand = s.brand AND m.first_day = s.first_day - INTERVAL 1 MONTH
LEFT JOIN series y ON y.brand = s.brand AND y.first_day = s.first_day - INTERVAL 12 MONTH"""

DAILY_TRAFFIC_ANOMALIES = f"""
WITH {COUNTED},
calendar AS (
    SELECT brand, session_date FROM (SELECT DISTINCT brand FROM counted),
         (SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE
                 AS session_date FROM counted)),
daily AS (
    SELECT brand, session_date, count(visitor_id) AS sessions
    FROM calendar LEFT JOIN counted USING (brand, session_date) GROUP BY ALL),
compared AS (
    SELECT d.brand, d.session_date, d.sessions, median(e.sessions)::DOUBLE AS baseline
    FROM daily d JOIN daily e
      ON e.brand = d.brand AND d.session_date - e.session_date IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) = 4)
SELECT *, CASE WHEN sessions >= 2 * baseline AND sessions >= baseline + 5 THEN 'spike'
               WHEN sessions <= baseline / 2 AND sessions <= baseline - 5 THEN 'drop'
               ELSE 'normal' END AS verdict
FROM compared"""
