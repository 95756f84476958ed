"""Matched-market ad tests in plain DuckDB SQL."""

MARKET_LIFT_TESTS = """
WITH daily AS (
    SELECT market_id, report_date,
           sum(if(kpi_goal = 4, goal4_completions, goal16_completions)) AS kpi
    FROM (SELECT DISTINCT * FROM market_traffic) JOIN markets USING (market_id)
    JOIN brands USING (view_id)
    WHERE strftime(report_date, '%Y%m') = '201804' GROUP BY ALL HAVING kpi IS NOT NULL),
compared AS (
    SELECT brand, lower(trim(m.test_medium, ' ')) AS medium, m.market_id,
           coalesce(sum(a.kpi) FILTER (b.kpi IS NOT NULL), 0) AS own,
           coalesce(sum(b.kpi), 0) AS twin
    FROM markets m JOIN brands USING (view_id)
    JOIN markets t ON t.market_id = m.twin_id AND t.view_id = m.view_id
    LEFT JOIN daily a ON a.market_id = m.market_id
    LEFT JOIN daily b ON b.market_id = t.market_id AND b.report_date = a.report_date
    WHERE m.test_medium IS NOT NULL AND t.market_id <> m.market_id GROUP BY ALL)
SELECT brand, medium, count(*) AS tests, sum(own)::BIGINT AS test_kpi,
       sum(twin)::BIGINT AS twin_kpi, sum(own - twin)::BIGINT AS lift,
       stddev_samp(own - twin) * sqrt(count(*)) AS lift_error
FROM compared GROUP BY ALL"""
