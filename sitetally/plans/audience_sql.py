"""The audience analyses in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED, measures

ROLLING_ACTIVE_USERS = f"""
WITH {COUNTED},
calendar AS (
    SELECT brand, report_day FROM (SELECT DISTINCT brand FROM counted),
         (SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE
                 AS report_day FROM counted))
SELECT c.brand, report_day,
       count(DISTINCT visitor_id) FILTER (session_date = report_day) AS uvs_1d,
       count(DISTINCT visitor_id) FILTER (session_date > report_day - 7) AS uvs_7d,
       count(DISTINCT visitor_id) AS uvs_28d
FROM calendar c LEFT JOIN counted s
  ON s.brand = c.brand AND session_date BETWEEN report_day - 27 AND report_day
GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {COUNTED},
members AS (
    SELECT brand, visitor_id, date_trunc('week', session_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY brand, date_trunc('week', session_date)) AS cohort_size
    FROM counted WHERE session_seq = 1)
SELECT brand, cohort_week, ((session_date - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT visitor_id) AS active_users,
       count(DISTINCT visitor_id) FILTER (reached_kpi) AS kpi_users,
       active_users / cohort_size AS retention
FROM counted JOIN members USING (brand, visitor_id)
GROUP BY brand, cohort_week, week_no, cohort_size"""

BRAND_AUDIENCE_OVERLAP = f"""
WITH {COUNTED},
audience AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS uvs
    FROM (SELECT DISTINCT brand, visitor_id FROM counted))
SELECT a.brand AS brand_a, b.brand AS brand_b, a.uvs AS uvs_a, b.uvs AS uvs_b,
       count(*) AS shared_uvs, count(*) / (a.uvs + b.uvs - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.visitor_id = b.visitor_id AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.uvs, b.uvs"""

PARENT_ROLLUP = f"""
WITH {COUNTED}
SELECT ['brand_month', 'brand', 'parent_month', 'parent']
           [1 + grouping(c.brand_name, c.month_of_year)] AS rollup_level,
       parent, coalesce(c.brand_name, '(all)') AS brand_name,
       coalesce(c.month_of_year, '(all)') AS month_of_year, {measures("sessions uvs pageviews kpi")}
FROM counted c JOIN brand_links ON list_contains(brand_names, c.brand_name)
GROUP BY parent, CUBE (c.brand_name, c.month_of_year)"""
