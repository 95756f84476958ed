"""The analyst-defined reports in plain DuckDB SQL."""

from sitetally.operators.terms_sql import COUNTED, OVERVIEW_MEASURES

_DIMENSIONS = """['month', 'day', 'medium', 'source', 'campaign', 'keyword', 'ad_content', 'device',
                  'landing_page']"""
_METRICS = """['sessions', 'uvs', 'bounces', 'new_users', 'pageviews', 'session_duration', 'kpi',
               'pv2', 'pv3']"""

CUSTOM_REPORTS = f"""
WITH {COUNTED},
definitions AS (
    SELECT report_name, coalesce(dimensions, []) AS dimensions, coalesce(metrics, []) AS metrics,
           coalesce(filters, []) AS filters, coalesce(match_any, false) AS match_any,
           coalesce(min_depth, 0) AS min_depth, coalesce(only_brands, []) AS only_brands,
           try_strptime(start_date, '%Y-%m-%d')::DATE AS first_day,
           try_strptime(end_date, '%Y-%m-%d')::DATE AS last_day
    FROM report_definitions),
valid AS (
    SELECT * FROM definitions
    WHERE len([d FOR d IN dimensions IF d IN {_DIMENSIONS}]) = len(dimensions)
      AND len([m FOR m IN metrics IF m IN {_METRICS}]) = len(metrics)
      AND len([f FOR f IN filters IF f.dimension IN {_DIMENSIONS} AND f.match_text IS NOT NULL])
          = len(filters)),
tried AS (
    SELECT *, map({_DIMENSIONS}, [month_of_year, report_date, medium, source, campaign, keyword,
                                  ad_content, device, landing_page]) AS texts
    FROM counted JOIN valid ON session_date BETWEEN first_day AND last_day
    WHERE page_depth >= min_depth AND (len(only_brands) = 0 OR list_contains(only_brands, brand))),
figures AS (
    SELECT report_name, brand, metrics, [texts[d] FOR d IN dimensions] AS chosen,
           {OVERVIEW_MEASURES}
    FROM tried
    WHERE len([f FOR f IN filters IF contains(lower(texts[f.dimension]), lower(f.match_text))])
          >= if(match_any, least(len(filters), 1), len(filters))
    GROUP BY ALL)
SELECT report_name, brand, coalesce(array_to_string(chosen, '|'), '') AS dimension_values, metric,
       metric_value
FROM figures UNPIVOT (metric_value FOR metric IN (
    sessions, uvs, bounces, new_users, pageviews, session_duration, kpi, pv2, pv3))
WHERE list_contains(metrics, metric)"""
