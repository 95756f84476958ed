"""DuckDB SQL reference implementations of the ad analyses."""

from sitetally.operators.terms_sql import AD_LINES, COUNTED, measures

_PLACEMENT_NAMES = """
placement_names AS (SELECT placement_id, min(placement) AS placement FROM placements GROUP BY 1)"""

PLACEMENT_PATTERN_PREVIEW = f"""
WITH {AD_LINES}, {_PLACEMENT_NAMES},
tried AS (
    SELECT *, regexp_matches(placement, name_pattern) AS found
    FROM ad_lines LEFT JOIN placement_names USING (placement_id),
         unnest(['Skippable|NonSkip|Video', '[Vv]ideo', '[0-9]+x[0-9]+', '(15|30)s'])
             AS patterns(name_pattern))
SELECT brand, name_pattern, count(DISTINCT placement_id) FILTER (found) AS placement_count,
       coalesce(sum(ad_impressions) FILTER (found), 0)::BIGINT AS ad_impressions,
       coalesce(sum(ad_clicks) FILTER (found), 0)::BIGINT AS ad_clicks
FROM tried GROUP BY ALL"""

PLACEMENT_PERFORMANCE = f"""
WITH {COUNTED}, {AD_LINES}, {_PLACEMENT_NAMES},
delivery AS (
    SELECT brand, strftime(stat_date, '%Y%m') AS month_of_year, placement_id,
           sum(ad_impressions) AS ad_impressions, sum(ad_clicks) AS ad_clicks
    FROM ad_lines WHERE placement_id IS NOT NULL GROUP BY ALL),
site AS (
    SELECT brand, month_of_year, ad_content AS placement_id, {measures("sessions bounces kpi")}
    FROM counted WHERE regexp_full_match(ad_content, '[0-9]+') GROUP BY ALL),
sides AS (
    SELECT brand, month_of_year, placement_id, placement,
           coalesce(ad_impressions, 0)::BIGINT AS ad_impressions,
           coalesce(ad_clicks, 0)::BIGINT AS ad_clicks, coalesce(sessions, 0) AS sessions,
           coalesce(bounces, 0) AS bounces, coalesce(kpi, 0) AS kpi
    FROM delivery FULL JOIN site USING (brand, month_of_year, placement_id)
    LEFT JOIN placement_names USING (placement_id))
SELECT *, ad_clicks / nullif(ad_impressions, 0) AS click_rate,
       sessions / nullif(ad_clicks, 0) AS arrival_rate, kpi / nullif(sessions, 0) AS kpi_rate
FROM sides"""

INDICATION_PERFORMANCE = f"""
WITH {COUNTED},
indicated AS (
    SELECT *, coalesce((SELECT min(indication) FROM indications i
                        WHERE lower(i.campaign) = lower(c.campaign)), '(unmatched)') AS indication
    FROM counted c WHERE use_indication)
SELECT brand, month_of_year, indication, count(DISTINCT lower(campaign)) AS campaigns,
       {measures("sessions uvs pv2 kpi kpi_rate")}
FROM indicated GROUP BY ALL"""
