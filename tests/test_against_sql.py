"""Compare each job with its reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sitetally.drilldown import (
    assembly,
    assembly_sql,
    cleaning,
    cleaning_sql,
    traffic,
    traffic_sql,
)
from sitetally.plans import (
    ads,
    ads_sql,
    attribution,
    attribution_sql,
    audience,
    audience_sql,
    bundle,
    bundle_sql,
    comparisons,
    comparisons_sql,
    custom,
    custom_sql,
    engagement,
    engagement_sql,
    feed,
    feed_sql,
    markets,
    markets_sql,
    mediums,
    mediums_sql,
    pages,
    pages_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    trends,
    trends_sql,
)
from sitetally.stores import (
    ad_lines,
    erasure,
    feed_history,
    hits,
    placements,
    sessions,
    tables_sql,
    visitors,
)
from sitetally.streaming import results_sql, signals, upkeep, windows
from tests.support import assert_matches_sql, sample_folder

SQL_BY_QUERY = {
    reports.report_overview: reports_sql.REPORT_OVERVIEW,
    reports.report_medium: reports_sql.REPORT_MEDIUM,
    reports.report_pages: reports_sql.REPORT_PAGES,
    reports.report_paid_media: reports_sql.REPORT_PAID_MEDIA,
    reports.report_display: reports_sql.REPORT_DISPLAY,
    reports.report_partner_a: reports_sql.REPORT_PARTNER_A,
    reports.report_partner_b: reports_sql.REPORT_PARTNER_B,
    reports.report_tagged_referral: reports_sql.REPORT_TAGGED_REFERRAL,
    reports.report_partner_a_with_referrals: reports_sql.REPORT_PARTNER_A_WITH_REFERRALS,
    reports.report_ad_placements: reports_sql.REPORT_AD_PLACEMENTS,
    reports.social_ad_delivery: reports_sql.SOCIAL_AD_DELIVERY,
    reports.extract_report: reports_sql.EXTRACT_REPORT,
    custom.custom_reports: custom_sql.CUSTOM_REPORTS,
    bundle.monthly_bundle: bundle_sql.MONTHLY_BUNDLE,
    bundle.bundle_backfill_resume: bundle_sql.BUNDLE_BACKFILL_RESUME,
    feed.website_feed: feed_sql.WEBSITE_FEED,
    feed.feed_by_parent: feed_sql.FEED_BY_PARENT,
    feed.feed_overview: feed_sql.FEED_OVERVIEW,
    feed.feed_medium: feed_sql.FEED_MEDIUM,
    feed.feed_top_pages: feed_sql.FEED_TOP_PAGES,
    mediums.relabel_mediums: mediums_sql.RELABEL_MEDIUMS,
    mediums.clean_medium: mediums_sql.CLEAN_MEDIUM,
    mediums.clean_medium_pooled: mediums_sql.CLEAN_MEDIUM_POOLED,
    mediums.clean_medium_conserving: mediums_sql.CLEAN_MEDIUM_CONSERVING,
    mediums.reallocate_unknown_mediums: mediums_sql.REALLOCATE_UNKNOWN_MEDIUMS,
    mediums.reallocation_audit: mediums_sql.REALLOCATION_AUDIT,
    mediums.unknown_medium_suggestions: mediums_sql.UNKNOWN_MEDIUM_SUGGESTIONS,
    mediums.medium_rule_usage: mediums_sql.MEDIUM_RULE_USAGE,
    ads.placement_pattern_preview: ads_sql.PLACEMENT_PATTERN_PREVIEW,
    ads.placement_performance: ads_sql.PLACEMENT_PERFORMANCE,
    ads.indication_performance: ads_sql.INDICATION_PERFORMANCE,
    engagement.sessionize_hits: engagement_sql.SESSIONIZE_HITS,
    engagement.session_timeout_sensitivity: engagement_sql.SESSION_TIMEOUT_SENSITIVITY,
    engagement.segment_comparison: engagement_sql.SEGMENT_COMPARISON,
    engagement.goal_completions: engagement_sql.GOAL_COMPLETIONS,
    engagement.kpi_funnel: engagement_sql.KPI_FUNNEL,
    pages.clean_url_map: pages_sql.CLEAN_URL_MAP,
    pages.catalog_coverage: pages_sql.CATALOG_COVERAGE,
    pages.top_pages_ranked: pages_sql.TOP_PAGES_RANKED,
    pages.page_engagement: pages_sql.PAGE_ENGAGEMENT,
    pages.landing_page_performance: pages_sql.LANDING_PAGE_PERFORMANCE,
    pages.page_transitions: pages_sql.PAGE_TRANSITIONS,
    audience.rolling_active_users: audience_sql.ROLLING_ACTIVE_USERS,
    audience.cohort_retention: audience_sql.COHORT_RETENTION,
    audience.brand_audience_overlap: audience_sql.BRAND_AUDIENCE_OVERLAP,
    audience.parent_rollup: audience_sql.PARENT_ROLLUP,
    trends.monthly_trend: trends_sql.MONTHLY_TREND,
    trends.daily_traffic_anomalies: trends_sql.DAILY_TRAFFIC_ANOMALIES,
    quality.lookup_gaps: quality_sql.LOOKUP_GAPS,
    quality.robot_visitors: quality_sql.ROBOT_VISITORS,
    quality.late_hit_restatement: quality_sql.LATE_HIT_RESTATEMENT,
    quality.channel_user_overcount: quality_sql.CHANNEL_USER_OVERCOUNT,
    attribution.kpi_attribution: attribution_sql.KPI_ATTRIBUTION,
    attribution.conversion_paths: attribution_sql.CONVERSION_PATHS,
    hits.load_hits: tables_sql.LOAD_HITS,
    sessions.session_table: tables_sql.SESSION_TABLE,
    sessions.session_table_refresh: tables_sql.SESSION_TABLE_REFRESH,
    visitors.visitor_table_upsert: tables_sql.VISITOR_TABLE_UPSERT,
    ad_lines.ad_stats_upsert: tables_sql.AD_STATS_UPSERT,
    placements.placements_upsert: tables_sql.PLACEMENTS_UPSERT,
    feed_history.feed_history_refresh: tables_sql.FEED_HISTORY_REFRESH,
    upkeep.stream_load_hits: results_sql.STREAM_LOAD_HITS,
    upkeep.stream_daily_overview: results_sql.STREAM_DAILY_OVERVIEW,
    upkeep.stream_ad_delivery: results_sql.STREAM_AD_DELIVERY,
    windows.stream_sessions: results_sql.STREAM_SESSIONS,
    windows.stream_catalog_pageviews: results_sql.STREAM_CATALOG_PAGEVIEWS,
    windows.stream_active_visitors: results_sql.STREAM_ACTIVE_VISITORS,
    signals.stream_unknown_medium_alerts: results_sql.STREAM_UNKNOWN_MEDIUM_ALERTS,
    signals.stream_paid_media_goals: results_sql.STREAM_PAID_MEDIA_GOALS,
    assembly.view_totals: assembly_sql.VIEW_TOTALS,
    assembly.period_totals: assembly_sql.PERIOD_TOTALS,
    assembly.displayed_overview: assembly_sql.DISPLAYED_OVERVIEW,
    assembly.indicated_campaigns: assembly_sql.INDICATED_CAMPAIGNS,
    assembly.appended_referrals: assembly_sql.APPENDED_REFERRALS,
    assembly.partner_b_with_referrals: assembly_sql.PARTNER_B_WITH_REFERRALS,
    assembly.archived_kpi: assembly_sql.ARCHIVED_KPI,
    assembly.archived_depths: assembly_sql.ARCHIVED_DEPTHS,
    assembly.archived_shallow_rows: assembly_sql.ARCHIVED_SHALLOW_ROWS,
    assembly.archived_brands: assembly_sql.ARCHIVED_BRANDS,
    assembly.archived_medium_feed: assembly_sql.ARCHIVED_MEDIUM_FEED,
    assembly.monthly_returning_users: assembly_sql.MONTHLY_RETURNING_USERS,
    assembly.catalog_pageviews: assembly_sql.CATALOG_PAGEVIEWS,
    assembly.visited_catalog_pages: assembly_sql.VISITED_CATALOG_PAGES,
    assembly.feed_preview: assembly_sql.FEED_PREVIEW,
    assembly.overview_by_parent: assembly_sql.OVERVIEW_BY_PARENT,
    assembly.expected_outputs: assembly_sql.EXPECTED_OUTPUTS,
    assembly.exported_report: assembly_sql.EXPORTED_REPORT,
    assembly.exported_top_pages: assembly_sql.EXPORTED_TOP_PAGES,
    assembly.exported_placements: assembly_sql.EXPORTED_PLACEMENTS,
    cleaning.case_variants: cleaning_sql.CASE_VARIANTS,
    cleaning.placements_matching: cleaning_sql.PLACEMENTS_MATCHING,
    cleaning.named_ads: cleaning_sql.NAMED_ADS,
    cleaning.after_medium_rules: cleaning_sql.AFTER_MEDIUM_RULES,
    cleaning.after_source_rules: cleaning_sql.AFTER_SOURCE_RULES,
    cleaning.after_placement_rules: cleaning_sql.AFTER_PLACEMENT_RULES,
    cleaning.allowed_rows: cleaning_sql.ALLOWED_ROWS,
    cleaning.values_seen: cleaning_sql.VALUES_SEEN,
    cleaning.group_weights: cleaning_sql.GROUP_WEIGHTS,
    cleaning.group_shares: cleaning_sql.GROUP_SHARES,
    cleaning.donor_flows: cleaning_sql.DONOR_FLOWS,
    cleaning.rounded_transfers: cleaning_sql.ROUNDED_TRANSFERS,
    cleaning.received_traffic: cleaning_sql.RECEIVED_TRAFFIC,
    cleaning.medium_device_totals: cleaning_sql.MEDIUM_DEVICE_TOTALS,
    cleaning.grid_before_spreading: cleaning_sql.GRID_BEFORE_SPREADING,
    cleaning.before_and_after: cleaning_sql.BEFORE_AND_AFTER,
    markets.market_lift_tests: markets_sql.MARKET_LIFT_TESTS,
    erasure.visitor_erasure: tables_sql.VISITOR_ERASURE,
    erasure.stream_visitor_erasure: results_sql.STREAM_VISITOR_ERASURE,
    comparisons.period_change_drivers: comparisons_sql.PERIOD_CHANGE_DRIVERS,
    assembly.export_outcomes: assembly_sql.EXPORT_OUTCOMES,
    traffic.period_hits: traffic_sql.PERIOD_HITS,
    traffic.hits_per_day: traffic_sql.HITS_PER_DAY,
    traffic.hit_sessions: traffic_sql.HIT_SESSIONS,
    traffic.all_sessions: traffic_sql.ALL_SESSIONS,
    traffic.timed_pageviews: traffic_sql.TIMED_PAGEVIEWS,
    traffic.path_spellings: traffic_sql.PATH_SPELLINGS,
    traffic.overview_sessions: traffic_sql.OVERVIEW_SESSIONS,
    traffic.paid_media_sessions: traffic_sql.PAID_MEDIA_SESSIONS,
    traffic.partner_sessions: traffic_sql.PARTNER_SESSIONS,
    traffic.tagged_referral_sessions: traffic_sql.TAGGED_REFERRAL_SESSIONS,
    traffic.deep_sessions: traffic_sql.DEEP_SESSIONS,
    traffic.deep_counted_sessions: traffic_sql.DEEP_COUNTED_SESSIONS,
    traffic.social_ad_lines: traffic_sql.SOCIAL_AD_LINES,
    traffic.ad_hoc_report: traffic_sql.AD_HOC_REPORT,
    traffic.daily_visits: traffic_sql.DAILY_VISITS,
    traffic.daily_users: traffic_sql.DAILY_USERS,
    traffic.daily_new_users: traffic_sql.DAILY_NEW_USERS,
    traffic.daily_bounces: traffic_sql.DAILY_BOUNCES,
    traffic.daily_pageviews: traffic_sql.DAILY_PAGEVIEWS,
    traffic.daily_duration: traffic_sql.DAILY_DURATION,
    traffic.daily_pages_per_session: traffic_sql.DAILY_PAGES_PER_SESSION,
    traffic.daily_time_on_page: traffic_sql.DAILY_TIME_ON_PAGE,
    traffic.daily_deep_sessions: traffic_sql.DAILY_DEEP_SESSIONS,
    traffic.daily_goals: traffic_sql.DAILY_GOALS,
    traffic.daily_ad_delivery: traffic_sql.DAILY_AD_DELIVERY,
}


@pytest.fixture(scope="module")
def running(request, spark, awkward_folder):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    folders = {"sample": sample_folder("sf0.001"), "awkward": awkward_folder}

    def compare(job, data):
        assert_matches_sql(job(spark, folders[data]), folders[data], SQL_BY_QUERY[job])

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {(case["job"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running, job, data):
    running[job, data].result()
