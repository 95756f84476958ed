"""DuckDB SQL reference implementations of the attribution analyses."""

from sitetally.operators.terms_sql import COUNTED, relabelled_ctes

JOURNEYS = f"""{COUNTED},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM counted),
{relabelled_ctes("numbered")},
steps AS (
    SELECT *, if(allowed, medium, '(other)') AS channel,
           count(*) FILTER (reached_kpi) OVER (PARTITION BY brand, visitor_id ORDER BY session_seq)
               - reached_kpi::INT AS journey
    FROM relabelled),
journeys AS (
    SELECT brand, list(channel ORDER BY session_seq) AS channels, bool_or(reached_kpi) AS converts,
           max(session_date) - min(session_date) AS day_count
    FROM steps GROUP BY brand, visitor_id, journey)"""

KPI_ATTRIBUTION = f"""
WITH {JOURNEYS}
SELECT brand, channel, count(*) AS sessions,
       count(*) FILTER (converts AND place = 1) AS first_touch,
       count(*) FILTER (converts AND place = len(channels)) AS last_touch,
       coalesce(sum(1 / len(channels)) FILTER (converts), 0) AS linear_credit
FROM (SELECT *, unnest(channels) AS channel, generate_subscripts(channels, 1) AS place
      FROM journeys)
GROUP BY ALL"""

CONVERSION_PATHS = f"""
WITH {JOURNEYS}
SELECT brand,
       array_to_string([c FOR c, i IN channels IF i = 1 OR c <> channels[i - 1]], ' > ')
           AS channel_path,
       count(*) AS journeys, count(*) FILTER (converts) AS conversions,
       count(*) FILTER (converts) / count(*) AS conversion_rate,
       avg(day_count) FILTER (converts) AS avg_days
FROM journeys GROUP BY ALL"""
