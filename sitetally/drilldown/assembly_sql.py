"""DuckDB SQL equivalents of the report and feed drill-downs."""

from sitetally.operators.terms_sql import (
    COUNTED,
    EXTRACT_ROWS,
    IN_DEFAULT_PERIOD,
    grid_ctes,
    measures,
    relabelled_ctes,
)
from sitetally.plans.feed_sql import FEED_OVERVIEW, FEED_TOP_PAGES, WEBSITE_FEED
from sitetally.plans.reports_sql import (
    EXTRACT_REPORT,
    REPORT_OVERVIEW,
    REPORT_PARTNER_A,
    REPORT_PARTNER_B,
    REPORT_TAGGED_REFERRAL,
)
from sitetally.sources.placement_exports_sql import EXPORT_LINES

VIEW_TOTALS = f"""
WITH {COUNTED}
SELECT view_id, brand, brand_name, {measures("sessions uvs")} FROM counted GROUP BY ALL"""

PERIOD_TOTALS = f"""
WITH {COUNTED}
SELECT brand, DATE '2017-10-01' AS start_date, DATE '2017-11-30' AS end_date,
       {measures("sessions uvs kpi")}
FROM counted WHERE session_date {IN_DEFAULT_PERIOD} GROUP BY ALL"""

DISPLAYED_OVERVIEW = f"""
SELECT * FROM ({REPORT_OVERVIEW}) AS overview(
    "Brand", "Month of Year", "Sessions", "UVs", "Bounces", "New Users", "Pageviews",
    "Session Duration", "KPI", "2+PV", "3+PV")"""

INDICATED_CAMPAIGNS = f"""
WITH {COUNTED}
SELECT brand, campaign, sessions, CASE WHEN NOT use_indication THEN 'N/A' ELSE (
    SELECT min(indication) FROM indications i WHERE lower(i.campaign) = c.campaign) END
    AS indication
FROM (SELECT brand, use_indication, campaign, count(*) AS sessions FROM counted GROUP BY ALL) c"""

APPENDED_REFERRALS = f"""
SELECT * FROM ({REPORT_TAGGED_REFERRAL})
WHERE brand IN (SELECT brand FROM brands WHERE add_referrals)"""

PARTNER_B_WITH_REFERRALS = f"({REPORT_PARTNER_B}) UNION ALL ({APPENDED_REFERRALS})"

ARCHIVED_KPI = f"""
SELECT brand, month_of_year, kpi_goal, sum(kpi)::BIGINT AS kpi
FROM ({EXTRACT_REPORT}) JOIN brands USING (brand) GROUP BY ALL"""

ARCHIVED_DEPTHS = f"""
WITH {EXTRACT_ROWS},
pulls AS (
    SELECT brand, year_month AS month_of_year, device, min_depth, sum(sessions)::BIGINT AS sessions
    FROM extract_rows GROUP BY ALL)
SELECT brand, month_of_year, device, base.sessions, coalesce(two.sessions, 0) AS pv2,
       coalesce(three.sessions, 0) AS pv3
FROM (FROM pulls WHERE min_depth = 0) base
LEFT JOIN (FROM pulls WHERE min_depth = 2) two USING (brand, month_of_year, device)
LEFT JOIN (FROM pulls WHERE min_depth = 3) three USING (brand, month_of_year, device)"""

ARCHIVED_SHALLOW_ROWS = f"SELECT * FROM ({EXTRACT_REPORT}) WHERE pv2 = 0 OR pv3 = 0"

ARCHIVED_BRANDS = f"""
SELECT brand, count(DISTINCT month_of_year) AS months, sum(sessions)::BIGINT AS sessions,
       sum(kpi)::BIGINT AS kpi
FROM ({EXTRACT_REPORT}) GROUP BY ALL"""

ARCHIVED_MEDIUM_FEED = f"""
(SELECT * FROM ({FEED_OVERVIEW}) WHERE false)
UNION ALL BY NAME
(WITH pulled AS MATERIALIZED (
     SELECT row_number() OVER () AS row_id, *, uvs AS users
     FROM ({EXTRACT_REPORT}) JOIN brands USING (brand)),
 {relabelled_ctes("pulled")}, {grid_ctes()}
 SELECT DATE '2016-01-01' AS media_date, brand_name AS brand, 'Website' AS data_type,
        medium AS category1, device AS category2, 'Medium' AS category3, sessions AS visits,
        users AS unique_visitors_custom, 'CWTest' AS data_source_id
 FROM grid)"""

MONTHLY_RETURNING_USERS = f"""
WITH {COUNTED}
SELECT brand, month_of_year, {measures("uvs new_users")}, uvs - new_users AS returning_users
FROM counted GROUP BY brand, month_of_year"""

CATALOG_PAGEVIEWS = f"""
WITH {COUNTED}
SELECT brand, clean_url, title, pageviews FROM page_catalog JOIN brands USING (brand_name)
LEFT JOIN (SELECT brand, clean_url, count(*) AS pageviews FROM counted_pages GROUP BY ALL)
     USING (brand, clean_url)"""

VISITED_CATALOG_PAGES = f"{CATALOG_PAGEVIEWS} WHERE pageviews IS NOT NULL"

FEED_PREVIEW = WEBSITE_FEED

OVERVIEW_BY_PARENT = f"""
SELECT parent, feed.* FROM ({FEED_OVERVIEW}) feed
JOIN brand_links ON list_contains(brand_names, feed.brand)"""

EXPECTED_OUTPUTS = f"""
WITH {COUNTED}
SELECT 'Overview-' || month_of_year || '01-' || strftime(last_day(session_date), '%Y%m%d')
           || '.csv' AS output_name,
       count(*) AS sessions
FROM counted GROUP BY ALL"""

EXPORTED_REPORT = REPORT_PARTNER_A
EXPORTED_TOP_PAGES = FEED_TOP_PAGES

EXPORTED_PLACEMENTS = f"""
WITH {EXPORT_LINES}
SELECT placement_id, placement, count(*) AS line_count, max(exported_at) AS last_exported_at
FROM export_lines GROUP BY ALL"""

EXPORT_OUTCOMES = f"""
WITH {EXPORT_LINES},
judged AS (
    SELECT e.file_name, e.exported_at,
           CASE WHEN coalesce(h.fields, ['']) = [''] THEN 'no header'
                WHEN NOT list_contains(h.fields, 'Placement ID') THEN 'no Placement ID column'
                WHEN NOT list_contains(h.fields, 'Placement') THEN 'no Placement column'
           END AS reason
    FROM placement_exports e LEFT JOIN split_fields h ON h.file_name = e.file_name AND line_no = 10)
SELECT j.file_name, j.exported_at, count(g.line_no) AS good_lines,
       count(l.line_no) - count(g.line_no) AS bad_lines, reason
FROM judged j
LEFT JOIN split_lines l
       ON l.file_name = j.file_name AND reason IS NULL AND l.line_no > 10 AND trim(line, ' ') <> ''
LEFT JOIN export_lines g ON g.file_name = l.file_name AND g.line_no = l.line_no
GROUP BY ALL"""
