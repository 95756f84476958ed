"""The standard reports in plain DuckDB SQL."""

from sitetally.operators.terms_sql import (
    AD_LINES,
    COUNTED,
    EXTRACT_ROWS,
    IN_DEFAULT_PERIOD,
    OVERVIEW_MEASURES,
    measures,
)

_PERIOD_COLUMNS = "DATE '2017-10-01' AS start_date, DATE '2017-11-30' AS end_date"
_REPORTED = f"""{COUNTED},
reported AS (
    SELECT *, CASE WHEN NOT use_indication THEN 'N/A' ELSE (
        SELECT min(indication) FROM indications i WHERE lower(i.campaign) = c.campaign)
        END AS indication
    FROM counted c WHERE session_date {IN_DEFAULT_PERIOD})"""

REPORT_OVERVIEW = f"""
WITH {_REPORTED} SELECT brand, month_of_year, {OVERVIEW_MEASURES} FROM reported GROUP BY ALL"""

REPORT_MEDIUM = f"""
WITH {_REPORTED}
SELECT month_of_year, brand, device, medium, source, campaign, ad_content, indication,
       {measures("sessions uvs kpi")}
FROM reported GROUP BY ALL"""

REPORT_PAGES = f"""
WITH {COUNTED}
SELECT brand, month_of_year, coalesce(page_path, '(not set)') AS page,
       coalesce(page_title, '(not set)') AS page_title, count(*) AS pageviews
FROM counted_pages WHERE session_date {IN_DEFAULT_PERIOD} GROUP BY ALL"""

REPORT_PAID_MEDIA = f"""
WITH {_REPORTED}
SELECT brand, month_of_year, {_PERIOD_COLUMNS}, campaign, source, keyword, ad_content,
       {measures("sessions uvs bounces pageviews kpi pv2 pv3")}
FROM reported WHERE regexp_matches(lower(medium), 'display|cpm|video') GROUP BY ALL"""

REPORT_DISPLAY = f"""
SELECT brand, month_of_year, source, campaign, keyword, ad_content, sessions, uvs, bounces,
       pageviews, kpi, pv2, pv3
FROM ({REPORT_PAID_MEDIA})"""


def _partner_report_sql(source_substring: str) -> str:
    return f"""
WITH {_REPORTED}
SELECT brand, report_date, {_PERIOD_COLUMNS}, campaign, ad_content, device, keyword, indication,
       {measures("sessions new_users uvs pageviews bounces pages_per_session")},
       {measures("avg_session_durations kpi pv2")}
FROM reported WHERE contains(lower(source), '{source_substring}') GROUP BY ALL"""


REPORT_PARTNER_A = _partner_report_sql("partner1")
REPORT_PARTNER_B = _partner_report_sql("partner2")

REPORT_TAGGED_REFERRAL = f"""
WITH {_REPORTED}
SELECT brand, report_date, {_PERIOD_COLUMNS}, campaign, ad_content, device, NULL::VARCHAR AS keyword,
       'N/A' AS indication, {measures("sessions")}, NULL::BIGINT AS new_users, {measures("uvs")},
       NULL::BIGINT AS pageviews, NULL::BIGINT AS bounces, NULL::DOUBLE AS pages_per_session,
       NULL::DOUBLE AS avg_session_durations, NULL::BIGINT AS kpi, {measures("pv2")}
FROM reported WHERE contains(lower(medium), 'referral') AND contains(lower(landing_page), 'eng=3')
GROUP BY brand, source, landing_page, medium, report_date, campaign, ad_content, device"""

REPORT_PARTNER_A_WITH_REFERRALS = f"""
SELECT * FROM ({REPORT_PARTNER_A})
UNION ALL
SELECT * FROM ({REPORT_TAGGED_REFERRAL})
WHERE brand IN (SELECT brand FROM brands WHERE add_referrals)"""


def _placement_report_sql(condition: str) -> str:
    return f"""
WITH {AD_LINES}
SELECT brand, coalesce(site_placement, '(not set)') AS site_placement,
       coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
       coalesce(sum(ad_impressions), 0)::BIGINT AS ad_impressions
FROM ad_lines WHERE stat_date {IN_DEFAULT_PERIOD} AND {condition} GROUP BY ALL"""


REPORT_AD_PLACEMENTS = _placement_report_sql("true")
SOCIAL_AD_DELIVERY = _placement_report_sql("contains(lower(medium), 'social')")

EXTRACT_REPORT = f"""
WITH {EXTRACT_ROWS},
pulls AS (
    SELECT brand, year_month AS month_of_year, device, medium, source, campaign, ad_content,
           min_depth, sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS uvs,
           coalesce(sum(if(kpi_goal = 4, goal4_completions, goal16_completions)), 0)::BIGINT AS kpi
    FROM extract_rows GROUP BY ALL)
SELECT base.* EXCLUDE (min_depth), coalesce(two.sessions, 0) AS pv2,
       coalesce(three.sessions, 0) AS pv3
FROM (FROM pulls WHERE min_depth = 0) base
LEFT JOIN (FROM pulls WHERE min_depth = 2) two
     USING (brand, month_of_year, device, medium, source, campaign, ad_content)
LEFT JOIN (FROM pulls WHERE min_depth = 3) three
     USING (brand, month_of_year, device, medium, source, campaign, ad_content)"""
