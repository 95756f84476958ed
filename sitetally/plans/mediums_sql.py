"""Medium cleaning and its audits in plain DuckDB SQL, pairing every donor with every recipient."""

from sitetally.operators.terms_sql import RELABELLED_EXTRACTS, grid_ctes

RELABEL_MEDIUMS = f"""
WITH {RELABELLED_EXTRACTS}
SELECT row_id, brand, device, source, raw_medium, placement, medium, rule_priority, allowed,
       sessions, users
FROM relabelled"""

CLEAN_MEDIUM = (
    f"WITH {RELABELLED_EXTRACTS}, {grid_ctes()} SELECT * EXCLUDE (brand_name) FROM grid"
)

CLEAN_MEDIUM_POOLED = f"""
WITH {RELABELLED_EXTRACTS}, {grid_ctes(donors="medium_groups", receives="g.allowed")}
SELECT * EXCLUDE (brand_name) FROM grid"""

CLEAN_MEDIUM_CONSERVING = f"""
WITH {RELABELLED_EXTRACTS},
amounts AS (
    SELECT brand, source, device, medium, allowed, figure, sum(amount) AS amount
    FROM relabelled UNPIVOT (amount FOR figure IN (sessions, users)) GROUP BY ALL),
cells AS (
    SELECT brand, source, device, figure, coalesce(sum(amount) FILTER (NOT allowed), 0) AS pool,
           coalesce(sum(amount) FILTER (allowed), 0) AS weights
    FROM amounts GROUP BY ALL),
quotas AS (
    SELECT *, amount * pool // weights AS quota, amount * pool % weights AS remainder
    FROM amounts JOIN cells USING (brand, source, device, figure) WHERE allowed AND weights > 0),
settled AS (
    SELECT brand, medium, device, figure,
           amount + quota + (row_number() OVER (cell ORDER BY remainder DESC, medium)
                             <= pool - sum(quota) OVER cell)::INT AS amount
    FROM quotas WINDOW cell AS (PARTITION BY brand, source, device, figure)
    UNION ALL SELECT brand, '(unassigned)', device, figure, pool FROM cells WHERE weights = 0)
SELECT brand, medium, device,
       coalesce(sum(amount) FILTER (figure = 'sessions'), 0)::BIGINT AS sessions,
       coalesce(sum(amount) FILTER (figure = 'users'), 0)::BIGINT AS users
FROM settled GROUP BY ALL HAVING sum(amount) > 0"""

REALLOCATE_UNKNOWN_MEDIUMS = f"""
WITH {RELABELLED_EXTRACTS}, {grid_ctes()}
SELECT brand, source, device, medium, allowed, sessions AS base_sessions, users AS base_users,
       count(*) AS donors, sum(extra_sessions)::BIGINT AS extra_sessions,
       sum(extra_users)::BIGINT AS extra_users
FROM shares GROUP BY ALL"""

REALLOCATION_AUDIT = f"""
WITH {RELABELLED_EXTRACTS}, {grid_ctes()},
taken AS (
    SELECT brand, sum(sessions)::BIGINT AS input_sessions,
           coalesce(sum(sessions) FILTER (allowed), 0)::BIGINT AS allowed_sessions,
           coalesce(sum(sessions) FILTER (NOT allowed), 0)::BIGINT AS donor_sessions,
           coalesce(sum(sessions) FILTER (NOT allowed AND donor_id IS NULL), 0)::BIGINT
               AS orphan_sessions
    FROM relabelled
    LEFT JOIN (SELECT DISTINCT donor_id FROM shares WHERE sessions > 0) ON donor_id = row_id
    GROUP BY brand),
given AS (
    SELECT brand, sum(extra_sessions) FILTER (allowed) AS returned,
           sum(extra_sessions) FILTER (NOT allowed) AS misdirected
    FROM shares GROUP BY brand)
SELECT taken.*, coalesce(returned, 0)::BIGINT AS returned_sessions,
       coalesce(misdirected, 0)::BIGINT AS misdirected_sessions,
       donor_sessions - orphan_sessions - returned_sessions - misdirected_sessions
           AS rounding_sessions,
       (donor_sessions - returned_sessions) / nullif(input_sessions, 0) AS lost_share
FROM taken LEFT JOIN given USING (brand)"""


def _as_bytes(text_expr: str) -> str:
    """Build SQL that encodes each character as one byte, based on its position in ``spelling``.

    This is needed because DuckDB computes edit distance over bytes rather than characters.
    """
    encoded_chars = f"[chr(1 + instr(spelling, c)::INT) FOR c IN regexp_extract_all({text_expr}, '(?s).')]"
    return f"coalesce(array_to_string({encoded_chars}, ''), '')"


UNKNOWN_MEDIUM_SUGGESTIONS = f"""
WITH {RELABELLED_EXTRACTS},
unknown_mediums AS (
    SELECT brand, brand_name, medium, count(*) AS row_count, sum(sessions)::BIGINT AS sessions
    FROM relabelled WHERE NOT allowed GROUP BY ALL),
spellings AS (
    SELECT brand_name, medium AS spelling FROM allowed_mediums
    UNION SELECT brand_name, lower(match_text) FROM medium_rules
    WHERE rule_field = 'medium' AND match_kind = 'equals'),
distances AS (
    SELECT brand, medium, spelling AS suggestion,
           levenshtein({_as_bytes("medium")}, {_as_bytes("spelling")})::INT AS distance
    FROM unknown_mediums u JOIN spellings s ON s.brand_name IS NULL OR s.brand_name = u.brand_name),
closest AS (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY brand, medium ORDER BY distance, suggestion) = 1)
SELECT brand, medium, row_count, sessions, suggestion, distance
FROM unknown_mediums LEFT JOIN closest USING (brand, medium)"""

MEDIUM_RULE_USAGE = f"""
WITH {RELABELLED_EXTRACTS}
SELECT priority, rule_field, match_text, m.medium, count(row_id) AS matched_rows,
       coalesce(sum(sessions), 0)::BIGINT AS matched_sessions,
       count(row_id) FILTER (priority = rule_priority) AS won_rows,
       coalesce(sum(sessions) FILTER (priority = rule_priority), 0)::BIGINT AS won_sessions
FROM medium_rules m LEFT JOIN rule_matches USING (priority) LEFT JOIN relabelled USING (row_id)
GROUP BY ALL"""
