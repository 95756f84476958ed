"""DuckDB SQL equivalents of the medium-cleaning drill-downs."""

from sitetally.operators.terms_sql import (
    EXTRACT_ROWS,
    RELABELLED_EXTRACTS,
    grid_ctes,
    relabelled_ctes,
)

_CLEANING_CTES = f"WITH {RELABELLED_EXTRACTS}, {grid_ctes()}"
_SUMS = "sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users"

CASE_VARIANTS = f"""
WITH {EXTRACT_ROWS}
SELECT lower(e.medium) AS medium, lower(e.source) AS source,
       count(DISTINCT (e.medium, e.source)) AS spellings, sum(sessions)::BIGINT AS sessions
FROM extract_rows e WHERE min_depth = 0 GROUP BY ALL"""

PLACEMENTS_MATCHING = """
SELECT *, coalesce(regexp_matches(placement, 'Skippable|NonSkip|Video'), false) AS is_match
FROM (SELECT placement_id, min(placement) AS placement FROM placements GROUP BY ALL)
WHERE placement_id IS NOT NULL"""

NAMED_ADS = f"{_CLEANING_CTES} SELECT row_id, ad_content, placement FROM relabelled"


def _build_rules_query(*fields: str) -> str:
    rules = f"(FROM medium_rules WHERE rule_field IN {list(fields)})"
    return f"""
WITH {EXTRACT_ROWS}, {relabelled_ctes("(FROM extract_rows WHERE min_depth = 0)", rules)}
SELECT row_id, source, placement, raw_medium, medium FROM relabelled"""


AFTER_MEDIUM_RULES = _build_rules_query("medium")
AFTER_SOURCE_RULES = _build_rules_query("medium", "source")
AFTER_PLACEMENT_RULES = _build_rules_query("placement")

ALLOWED_ROWS = f"""
{_CLEANING_CTES} SELECT row_id, brand, medium, sessions, users FROM relabelled WHERE allowed"""

VALUES_SEEN = f"""
{_CLEANING_CTES}
SELECT brand, 'medium' AS dimension, medium AS value FROM relabelled WHERE allowed
UNION SELECT brand, 'device', device FROM relabelled WHERE allowed"""

GROUP_WEIGHTS = f"""
{_CLEANING_CTES} SELECT brand, source, device, medium, sessions, users FROM medium_groups"""

GROUP_SHARES = f"""
{_CLEANING_CTES}
SELECT brand, source, device, medium, sessions,
       sessions / nullif(sum(sessions) OVER (PARTITION BY brand, source, device), 0) AS share
FROM medium_groups"""

ROUNDED_TRANSFERS = f"""
{_CLEANING_CTES},
exact AS (
    SELECT brand, source, device, d.medium AS donor_medium, g.medium, figure, size,
           weight / nullif(sum(weight) OVER (PARTITION BY d.row_id, figure), 0) * size
               AS exact_share
    FROM (FROM relabelled UNPIVOT (size FOR figure IN (sessions, users))) d
    JOIN (FROM medium_groups UNPIVOT (weight FOR figure IN (sessions, users))) g
         USING (brand, source, device, figure)
    WHERE NOT d.allowed AND d.medium <> g.medium)
SELECT * EXCLUDE (exact_share), count(*) AS donors, exact_share,
       round_even(exact_share, 0)::BIGINT AS share
FROM exact WHERE exact_share > 0.5 GROUP BY ALL"""

DONOR_FLOWS = f"""
SELECT brand, source, device, donor_medium, medium, figure, sum(share * donors)::BIGINT AS amount
FROM ({ROUNDED_TRANSFERS}) GROUP BY ALL"""

RECEIVED_TRAFFIC = f"""
{_CLEANING_CTES}
SELECT brand, medium, device, allowed, sum(extra_sessions)::BIGINT AS sessions,
       sum(extra_users)::BIGINT AS users
FROM shares WHERE extra_sessions + extra_users > 0 GROUP BY ALL"""

MEDIUM_DEVICE_TOTALS = f"""
{_CLEANING_CTES} SELECT brand, medium, device, allowed, {_SUMS} FROM relabelled GROUP BY ALL"""

GRID_BEFORE_SPREADING = f"""
WITH {RELABELLED_EXTRACTS}, {grid_ctes(receives="false")} SELECT * EXCLUDE (brand_name) FROM grid"""

BEFORE_AND_AFTER = f"""
{_CLEANING_CTES}
SELECT brand, medium, device, own.sessions AS base_sessions, own.users AS base_users, grid.sessions,
       grid.users
FROM (SELECT brand, medium, device, {_SUMS} FROM relabelled WHERE allowed GROUP BY ALL) own
JOIN grid USING (brand, medium, device)"""
