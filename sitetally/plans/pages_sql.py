"""The page analyses in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED, clean_url, measures

CLEAN_URL_MAP = f"""
WITH viewed AS (
    SELECT DISTINCT *, {clean_url("page_path")} AS clean_url FROM hits WHERE hit_type = 'pageview'),
titles AS (
    SELECT view_id, clean_url, page_title AS clean_title FROM viewed WHERE page_title <> ''
    GROUP BY view_id, clean_url, page_title
    QUALIFY row_number() OVER (
        PARTITION BY view_id, clean_url ORDER BY count(*) DESC, page_title) = 1)
SELECT view_id, clean_url, count(*) AS pageviews, count(DISTINCT page_path) AS variants, clean_title
FROM viewed LEFT JOIN titles USING (view_id, clean_url) GROUP BY ALL"""

CATALOG_COVERAGE = f"""
WITH {COUNTED}
SELECT brand_name, clean_url,
       CASE WHEN seen IS NULL THEN 'unvisited' WHEN listings IS NULL THEN 'unlisted'
            ELSE 'listed' END AS status,
       coalesce(seen, 0) AS pageviews, coalesce(listings, 0) AS catalog_rows
FROM (SELECT brand_name, clean_url, count(*) AS seen FROM counted_pages GROUP BY ALL)
FULL JOIN (SELECT brand_name, clean_url, count(*) AS listings FROM page_catalog
           WHERE clean_url IS NOT NULL GROUP BY ALL) USING (brand_name, clean_url)"""

TOP_PAGES_RANKED = f"""
WITH {COUNTED},
ranked AS (
    SELECT brand, brand_name, month_of_year, clean_url, count(*) AS pageviews,
           row_number() OVER (PARTITION BY brand, month_of_year ORDER BY count(*) DESC, clean_url)
               AS page_rank,
           count(*) / sum(count(*)) OVER (PARTITION BY brand, month_of_year) AS share
    FROM counted_pages GROUP BY brand, brand_name, month_of_year, clean_url)
SELECT r.brand, r.month_of_year, r.page_rank, r.clean_url,
       (SELECT min(title) FROM page_catalog c
        WHERE c.brand_name = r.brand_name AND c.clean_url = r.clean_url) AS title,
       r.pageviews, r.share, p.page_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.brand = r.brand AND p.clean_url = r.clean_url
 AND strptime(p.month_of_year, '%Y%m') + INTERVAL 1 MONTH = strptime(r.month_of_year, '%Y%m')
WHERE r.page_rank <= 10"""

PAGE_ENGAGEMENT = f"""
WITH {COUNTED}
SELECT brand, clean_url, count(*) AS pageviews,
       count(DISTINCT (visitor_id, session_seq)) AS unique_pageviews,
       count(*) FILTER (page_seq = 1) AS entrances, count(*) FILTER (next_url IS NULL) AS exits,
       coalesce(avg(page_s), 0) AS avg_time_on_page
FROM counted_pages GROUP BY ALL"""

LANDING_PAGE_PERFORMANCE = f"""
WITH {COUNTED}
SELECT brand, {clean_url("landing_page")} AS landing_url, device,
       {measures("sessions new_users bounce_rate kpi_rate")},
       median(duration_s)::DOUBLE AS median_duration
FROM counted GROUP BY ALL"""

PAGE_TRANSITIONS = f"""
WITH {COUNTED}
SELECT brand, clean_url AS from_url, next_url AS to_url, count(*) AS moves,
       count(DISTINCT (visitor_id, session_seq)) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY brand, clean_url) AS share
FROM counted_pages WHERE next_url IS NOT NULL GROUP BY brand, clean_url, next_url"""
