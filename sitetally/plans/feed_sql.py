"""The website feed in plain DuckDB SQL."""

from sitetally.operators.terms_sql import (
    OVERVIEW_MEASURES,
    counted_ctes,
    grid_ctes,
    relabelled_ctes,
)

_OVERVIEW = f"""
SELECT brand_name, 'Overview' AS category1, sessions AS visits, bounces,
       session_duration AS visit_duration, uvs AS unique_visitors_custom, new_users AS new_visits,
       uvs - new_users AS returning_visits, pageviews, pv2 AS pageviews_custom_2p,
       pv3 AS pageviews_custom_3p
FROM (SELECT view_id, brand_name, month_of_year, {OVERVIEW_MEASURES} FROM reported GROUP BY ALL)"""

_MEDIUM = """
SELECT brand_name, medium AS category1, device AS category2, 'Medium' AS category3,
       sessions AS visits, users AS unique_visitors_custom
FROM grid"""

_TOP_PAGES = """
SELECT brand_name, 'Top Pages' AS category1, title AS category2, clean_url AS category3, pageviews
FROM (SELECT view_id, brand_name, clean_url, count(*) AS pageviews
      FROM counted_pages SEMI JOIN reported USING (view_id, visitor_id, session_seq) GROUP BY ALL)
JOIN page_catalog USING (brand_name, clean_url)"""


def feed(
    start: str = "2017-10-01",
    end: str = "2017-11-30",
    hits: str = "hits",
    section: str = "%",
) -> str:
    return f"""
WITH {counted_ctes(hits)},
reported AS (FROM counted WHERE session_date BETWEEN DATE '{start}' AND DATE '{end}'),
medium_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, brand, brand_name, device, medium, source, ad_content,
           count(*) AS sessions, count(DISTINCT visitor_id) AS users
    FROM reported
    GROUP BY brand, brand_name, month_of_year, device, medium, source, campaign, ad_content),
{relabelled_ctes("medium_rows")},
{grid_ctes()}
SELECT DATE '{start}' AS media_date, brand_name AS brand, 'Website' AS data_type, category1,
       category2, category3, visits, bounces, visit_duration, unique_visitors_custom, new_visits,
       returning_visits, pageviews, pageviews_custom_2p, pageviews_custom_3p,
       'CWTest' AS data_source_id, NULL::BIGINT AS social_values, NULL::VARCHAR AS category4,
       NULL::BIGINT AS page_path_visits
FROM (SELECT 'overview' AS section, * FROM ({_OVERVIEW})
      UNION ALL BY NAME SELECT 'medium' AS section, * FROM ({_MEDIUM})
      UNION ALL BY NAME SELECT 'pages' AS section, * FROM ({_TOP_PAGES}))
WHERE section LIKE '{section}'"""


WEBSITE_FEED = feed()
FEED_OVERVIEW = feed(section="overview")
FEED_MEDIUM = feed(section="medium")
FEED_TOP_PAGES = feed(section="pages")

FEED_BY_PARENT = f"""
SELECT parent, feed.* FROM ({WEBSITE_FEED}) feed
JOIN brand_links ON list_contains(brand_names, feed.brand)"""
