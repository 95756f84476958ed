"""The period-over-period comparison in plain DuckDB SQL."""

from sitetally.plans.attribution_sql import JOURNEYS

_BASE = "session_date BETWEEN DATE '2017-09-18' AND DATE '2017-10-22'"
_CURRENT = "session_date BETWEEN DATE '2017-10-23' AND DATE '2017-12-03'"

PERIOD_CHANGE_DRIVERS = f"""
WITH {JOURNEYS},
cells AS (
    SELECT brand, channel, device,
           count(*) FILTER ({_BASE}) AS base_sessions,
           count(*) FILTER ({_CURRENT}) AS current_sessions,
           count(DISTINCT visitor_id) FILTER ({_BASE}) AS base_uvs,
           count(DISTINCT visitor_id) FILTER ({_CURRENT}) AS current_uvs,
           count(*) FILTER (reached_kpi AND {_BASE}) AS base_kpi,
           count(*) FILTER (reached_kpi AND {_CURRENT}) AS current_kpi
    FROM steps WHERE {_BASE} OR {_CURRENT} GROUP BY ALL),
parts AS (
    SELECT *, base_sessions / nullif(sum(base_sessions) OVER of_brand, 0) AS s0,
           current_sessions / nullif(sum(current_sessions) OVER of_brand, 0) AS s1,
           if(base_sessions > 0, base_kpi / base_sessions, current_kpi / current_sessions) AS r0,
           if(current_sessions > 0, current_kpi / current_sessions, r0) AS r1
    FROM cells WINDOW of_brand AS (PARTITION BY brand))
SELECT * EXCLUDE (s0, s1, r0, r1), (s1 - s0) * (r0 + r1) / 2 AS mix_effect,
       (r1 - r0) * (s0 + s1) / 2 AS rate_effect
FROM parts"""
