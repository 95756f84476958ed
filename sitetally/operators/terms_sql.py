"""The library's shared definitions as DuckDB CTEs, written for clarity rather than performance."""


def clean_url(path: str) -> str:
    normalized = f"rtrim(regexp_replace(lower({path}), '(?s)[?#].*', ''), '/')"
    return f"CASE WHEN {path} IS NULL THEN '(not set)' WHEN {normalized} = '' THEN '/' ELSE {normalized} END"


def sessions(hits_table: str = "hits", timeout_s: int = 1800) -> str:
    """Return the ``session_hits`` and ``sessions`` CTEs."""
    tag_exprs = ", ".join(
        f"coalesce(first({tag} ORDER BY ts, hit_id), '(not set)') AS {tag}"
        for tag in ("medium", "source", "campaign", "keyword", "ad_content", "device")
    )
    return f"""
timed_hits AS (
    SELECT DISTINCT *, epoch(date_trunc('second', ts))::BIGINT AS sec
    FROM {hits_table} WHERE visitor_id IS NOT NULL),
marked_hits AS (
    SELECT *, coalesce(sec - lag(sec) OVER w > {timeout_s} OR ts::DATE <> lag(ts::DATE) OVER w,
                       true) AS opens
    FROM timed_hits WINDOW w AS (PARTITION BY view_id, visitor_id ORDER BY ts, hit_id)),
session_hits AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY view_id, visitor_id ORDER BY ts, hit_id)::BIGINT
              AS session_seq
    FROM marked_hits),
sessions AS (
    SELECT view_id, visitor_id, session_seq, min(ts)::DATE AS session_date, min(ts) AS start_ts,
           max(ts) AS end_ts, {tag_exprs},
           coalesce(first(page_path ORDER BY ts, hit_id) FILTER (hit_type = 'pageview'),
                    '(not set)') AS landing_page,
           count(*) AS hit_count,
           count(*) FILTER (hit_type = 'pageview') AS page_depth,
           max(sec) - min(sec) AS duration_s,
           coalesce(max(sec) FILTER (hit_type = 'pageview')
                    - min(sec) FILTER (hit_type = 'pageview'), 0) AS page_s,
           greatest(page_depth - 1, 0) AS timed_pages,
           coalesce(list_sort(list_distinct(list(goal_no) FILTER (hit_type = 'goal'))), []) AS goals
    FROM session_hits GROUP BY view_id, visitor_id, session_seq)"""


def counted_ctes(hits_table: str = "hits") -> str:
    """Return the session CTEs plus ``brand_sessions``, ``counted``, ``counted_hits`` and ``counted_pages``."""
    return f"""{sessions(hits_table)},
brand_sessions AS (
    SELECT s.*, b.* EXCLUDE (view_id), strftime(session_date, '%Y%m') AS month_of_year,
           strftime(session_date, '%Y%m%d') AS report_date,
           list_contains(goals, kpi_goal) AS reached_kpi,
           EXISTS (SELECT 1 FROM session_hits h
                   WHERE h.view_id = s.view_id AND h.visitor_id = s.visitor_id
                     AND h.session_seq = s.session_seq AND hit_type = 'pageview'
                     AND contains(lower(page_path), lower(b.exclude_path))) AS is_excluded
    FROM sessions s JOIN brands b USING (view_id)),
counted AS (SELECT * FROM brand_sessions WHERE NOT is_excluded),
counted_hits AS (
    SELECT h.*, brand, brand_name, kpi_goal, session_date, month_of_year,
           {clean_url("page_path")} AS clean_url
    FROM session_hits h JOIN counted USING (view_id, visitor_id, session_seq)),
counted_pages AS (
    SELECT *, row_number() OVER w AS page_seq, lead(sec) OVER w - sec AS page_s,
           lead(clean_url) OVER w AS next_url
    FROM counted_hits WHERE hit_type = 'pageview'
    WINDOW w AS (PARTITION BY view_id, visitor_id, session_seq ORDER BY ts, hit_id))"""


MEASURES = {
    "sessions": "count(*)",
    "uvs": "count(DISTINCT visitor_id)",
    "bounces": "count(*) FILTER (hit_count = 1)",
    "new_users": "count(*) FILTER (session_seq = 1)",
    "pageviews": "sum(page_depth)::BIGINT",
    "session_duration": "sum(duration_s)::BIGINT",
    "kpi": "count(*) FILTER (reached_kpi)",
    "pv2": "count(*) FILTER (page_depth >= 2)",
    "pv3": "count(*) FILTER (page_depth >= 3)",
    "pages_per_session": "sum(page_depth) / count(*)",
    "avg_session_durations": "coalesce(sum(page_s) / nullif(sum(timed_pages), 0), 0)",
    "bounce_rate": "count(*) FILTER (hit_count = 1) / count(*)",
    "kpi_rate": "count(*) FILTER (reached_kpi) / count(*)",
}


def measures(names: str) -> str:
    return ", ".join(f"{MEASURES[name]} AS {name}" for name in names.split())


def relabelled_ctes(relation: str, rules_table: str = "medium_rules") -> str:
    """Return the ``rule_matches`` and ``relabelled`` CTEs. ``relation`` must have a unique ``row_id``."""
    return f"""
tagged AS (
    SELECT r.* EXCLUDE (medium, source), lower(coalesce(medium, '(not set)')) AS raw_medium,
           lower(coalesce(source, '(not set)')) AS source,
           (SELECT min(placement) FROM placements
            WHERE placement_id = coalesce(r.ad_content, '(not set)')) AS placement
    FROM {relation} r),
rule_trials AS (
    SELECT row_id, priority, m.medium, match_kind,
           CASE rule_field WHEN 'medium' THEN raw_medium WHEN 'source' THEN source
                           WHEN 'placement' THEN placement END AS tried,
           CASE rule_field WHEN 'placement' THEN match_text ELSE lower(match_text) END AS wanted
    FROM tagged t JOIN {rules_table} m ON m.brand_name IS NULL OR m.brand_name = t.brand_name),
rule_matches AS (
    SELECT row_id, priority, medium FROM rule_trials
    WHERE match_kind = 'equals' AND tried = wanted
       OR match_kind = 'contains' AND contains(tried, wanted)),
ruled AS (
    SELECT t.*, coalesce(w.medium, raw_medium) AS medium, rule_priority
    FROM tagged t LEFT JOIN (
        SELECT row_id, arg_max(medium, priority) AS medium, max(priority) AS rule_priority
        FROM rule_matches GROUP BY row_id) w USING (row_id)),
relabelled AS (
    SELECT *, EXISTS (SELECT 1 FROM allowed_mediums a WHERE a.medium = r.medium
                      AND (a.brand_name IS NULL OR a.brand_name = r.brand_name)) AS allowed
    FROM ruled r)"""


def grid_ctes(donors: str = "relabelled", receives: str = "true") -> str:
    """Return the ``medium_groups``, ``shares`` and ``grid`` CTEs, which read from ``relabelled``."""
    share_exprs = ", ".join(
        f"""coalesce(round_even(g.{name}::DOUBLE / nullif(sum(g.{name}) OVER donor, 0)::DOUBLE
                                * d.{name}, 0), 0)::BIGINT AS extra_{name}"""
        for name in ("sessions", "users")
    )
    return f"""
medium_groups AS (
    SELECT brand, brand_name, source, device, medium, allowed, min(row_id) AS row_id,
           sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users
    FROM relabelled GROUP BY ALL),
shares AS (
    SELECT g.* EXCLUDE (row_id), d.row_id AS donor_id, {share_exprs}
    FROM {donors} d JOIN medium_groups g
      ON g.brand = d.brand AND g.source = d.source AND g.device = d.device AND g.medium <> d.medium
    WHERE NOT d.allowed AND {receives}
    WINDOW donor AS (PARTITION BY d.row_id)),
kept AS (
    SELECT brand, medium, device, sessions, users FROM medium_groups WHERE allowed
    UNION ALL SELECT brand, medium, device, extra_sessions, extra_users FROM shares WHERE allowed),
grid AS (
    SELECT brand, brand_name, medium, device, coalesce(sum(sessions), 0)::BIGINT AS sessions,
           coalesce(sum(users), 0)::BIGINT AS users
    FROM (SELECT DISTINCT brand, brand_name, medium FROM medium_groups WHERE allowed)
    JOIN (SELECT DISTINCT brand, device FROM medium_groups WHERE allowed) USING (brand)
    LEFT JOIN kept USING (brand, medium, device) GROUP BY ALL)"""


SESSIONS = sessions()
COUNTED = counted_ctes()
OVERVIEW_MEASURES = measures(
    "sessions uvs bounces new_users pageviews session_duration kpi pv2 pv3"
)
IN_DEFAULT_PERIOD = "BETWEEN DATE '2017-10-01' AND DATE '2017-11-30'"

EXTRACT_ROWS = """
extract_rows AS (
    SELECT DISTINCT * REPLACE (
        coalesce(device, '(not set)') AS device, coalesce(medium, '(not set)') AS medium,
        coalesce(source, '(not set)') AS source, coalesce(campaign, '(not set)') AS campaign,
        coalesce(ad_content, '(not set)') AS ad_content, coalesce(users, 0) AS users)
    FROM traffic_extracts JOIN brands USING (view_id))"""

RELABELLED_EXTRACTS = (
    f"{EXTRACT_ROWS}, {relabelled_ctes('(FROM extract_rows WHERE min_depth = 0)')}"
)

AD_LINES = """
ad_lines AS (
    SELECT * FROM (SELECT * FROM ad_stats
                   QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY loaded_at DESC) = 1)
    JOIN brands USING (view_id))"""
