"""The contents of the CSV bundles in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED
from sitetally.plans.reports_sql import REPORT_MEDIUM, REPORT_OVERVIEW, REPORT_PAGES

MONTHLY_BUNDLE = f"""
SELECT title || '-20171001-20171130.csv' AS file_name, brand, month_of_year, device, medium, source,
       campaign, ad_content, indication, page, page_title, sessions, uvs, bounces, new_users,
       pageviews, session_duration, kpi, pv2, pv3
FROM (SELECT 'Overview' AS title, * FROM ({REPORT_OVERVIEW})
      UNION ALL BY NAME SELECT 'Medium' AS title, * FROM ({REPORT_MEDIUM})
      UNION ALL BY NAME SELECT 'Pages' AS title, * FROM ({REPORT_PAGES}))"""

BUNDLE_BACKFILL_RESUME = f"""
WITH {COUNTED},
report_rows AS (
    SELECT 'Overview' AS title, brand, month_of_year, count(*) AS figure FROM counted GROUP BY ALL
    UNION ALL
    SELECT 'Medium', brand, month_of_year, count(*) FROM counted
    GROUP BY brand, month_of_year, device, medium, source, campaign, ad_content
    UNION ALL
    SELECT 'Pages', brand, month_of_year, count(*) FROM counted_pages
    GROUP BY brand, month_of_year, coalesce(page_path, '(not set)'),
             coalesce(page_title, '(not set)'))
SELECT title || '-' || month_of_year || '01-'
       || strftime(last_day(strptime(month_of_year, '%Y%m')), '%Y%m%d') || '.csv' AS file_name,
       brand, count(*) AS row_count, sum(figure)::BIGINT AS total
FROM report_rows GROUP BY ALL"""
