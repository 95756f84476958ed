"""Compare job output with hand-calculated results for the small dataset's eight synthetic visits."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sitetally.drilldown import assembly, cleaning, traffic
from sitetally.plans import (
    ads,
    attribution,
    audience,
    custom,
    engagement,
    feed,
    markets,
    mediums,
    pages,
    quality,
    reports,
    trends,
)
from sitetally.sources.tables import Tables
from tests.awkward import write_tables
from tests.small_world import SMALL_DATASET, day
from tests.support import assert_same_rows

ONE = "site 1"
TWO = "site 2"
UNSET = "(not set)"
PAID = "paid search"
PERIOD = day("10-01"), day("11-30")
PARTNER_A_ROW = (
    ONE,
    "20171005",
    *PERIOD,
    "launch",
    "text",
    "mobile",
    "pill",
    "Line A",
    2,
    1,
    2,
    4,
    1,
    2.0,
    90.0,
    1,
    1,
)
PARTNER_B_ROW = (
    TWO,
    "20171005",
    *PERIOD,
    "Launch",
    "8",
    "desktop",
    UNSET,
    "N/A",
    1,
    1,
    1,
    1,
    0,
    1.0,
    0.0,
    1,
    0,
)
REFERRAL_ROW = (
    ONE,
    "20171006",
    *PERIOD,
    "other",
    UNSET,
    "desktop",
    None,
    "N/A",
    1,
    None,
    1,
    *[None] * 5,
    1,
)
BRAND_DATE_KEYS = [
    (brand, day(text))
    for brand, texts in ((ONE, "09-28 10-05 10-06"), (TWO, "09-28 10-05 12-01"))
    for text in texts.split()
]


def single_column_rows(*values) -> list[tuple]:
    return [(value,) for value in values]


def expected_by_day(metric: str, *values) -> tuple[str, list[tuple]]:
    return f"brand session_date {metric}", [
        (*key, value) for key, value in zip(BRAND_DATE_KEYS, values)
    ]


def expected_mediums_by_row(*labels: str) -> tuple[str, list[tuple]]:
    return "row_id medium", list(zip((1, 2, 3, 4, 5, 8), labels))


# Maps each job to (columns to select, expected rows, optional filter condition).
EXPECTED = {
    reports.report_paid_media: (
        "*",
        [
            (
                TWO,
                "201710",
                *PERIOD,
                "Launch",
                "partner2",
                UNSET,
                "8",
                1,
                1,
                0,
                1,
                1,
                0,
                0,
            )
        ],
    ),
    reports.report_display: (
        "*",
        [(TWO, "201710", "partner2", "Launch", UNSET, "8", 1, 1, 0, 1, 1, 0, 0)],
    ),
    reports.report_partner_a: ("*", [PARTNER_A_ROW]),
    reports.report_partner_b: ("*", [PARTNER_B_ROW]),
    reports.report_tagged_referral: ("*", [REFERRAL_ROW]),
    reports.report_partner_a_with_referrals: ("*", [PARTNER_A_ROW, REFERRAL_ROW]),
    reports.report_ad_placements: ("*", [(ONE, "News", 2, 80), (TWO, UNSET, 1, 10)]),
    reports.extract_report: (
        "brand medium sessions uvs kpi pv2 pv3",
        [
            (ONE, "CPC", 6, 3, 2, 4, 1),
            (ONE, "email", 2, 1, 0, 0, 0),
            (ONE, "emial", 4, 2, 0, 0, 0),
            (TWO, "email", 3, 3, 1, 0, 0),
        ],
        "source = 'a'",
    ),
    custom.custom_reports: (
        "*",
        [
            ("deep", ONE, "mobile", "sessions", 1),
            ("deep", ONE, "mobile", "new_users", 0),
        ],
    ),
    feed.feed_top_pages: ("category2 pageviews", [("Home", 3), ("Offer", 2)]),
    feed.feed_by_parent: (
        "parent brand visits returning_visits",
        [("Group", "Brand 1", 3, 1), ("Group", "Brand 2", 1, 0)],
        "category1 = 'Overview'",
    ),
    mediums.relabel_mediums: (
        "row_id medium rule_priority allowed",
        [
            (1, "paid search", 1, True),
            (2, "email", None, True),
            (3, "emial", None, False),
            (4, "social", 2, True),
            (5, "video", 3, True),
            (8, "email", None, True),
        ],
    ),
    markets.market_lift_tests: ("*", [(ONE, "video", 2, 19, 8, 11, 1.0)]),
    engagement.goal_completions: (
        "*",
        [
            (ONE, "201710", 16, 2, 1, 1, 1 / 3, True),
            (TWO, "201710", 4, 1, 1, 1, 1.0, True),
        ],
    ),
    ads.placement_pattern_preview: (
        "name_pattern placement_count ad_impressions ad_clicks",
        [
            ("Skippable|NonSkip|Video", 1, 250, 6),
            ("(15|30)s", 1, 250, 6),
            ("[Vv]ideo", 1, 30, 0),
            ("[0-9]+x[0-9]+", 1, 30, 0),
        ],
        "placement_count > 0",
    ),
    ads.placement_performance: (
        "month_of_year placement_id sessions click_rate arrival_rate kpi_rate",
        [
            ("201709", "7", 1, 0.02, 0.25, 0.0),
            ("201710", "7", 0, 0.04, 0.0, None),
            ("201710", "8", 1, None, None, 1.0),
            ("201710", "9", 0, 0.0, None, None),
        ],
    ),
    ads.indication_performance: (
        "month_of_year indication sessions kpi_rate",
        [
            ("201709", "Line A", 1, 0.0),
            ("201710", "Line A", 2, 0.5),
            ("201710", "(unmatched)", 1, 0.0),
        ],
    ),
    audience.rolling_active_users: (
        "uvs_1d uvs_7d uvs_28d",
        [(2, 2, 2), (0, 1, 3), (0, 0, 1)],
        "brand = 'site 1' AND report_day IN ('2017-10-05', '2017-10-12', '2017-11-02')",
    ),
    audience.cohort_retention: (
        "cohort_week week_no cohort_size kpi_users",
        [(day("09-25"), 0, 1, 0), (day("09-25"), 1, 1, 1), (day("10-02"), 0, 2, 0)],
        "brand = 'site 1'",
    ),
    audience.brand_audience_overlap: ("*", [(ONE, TWO, 3, 3, 1, 0.2)]),
    audience.parent_rollup: (
        "brand_name sessions uvs pageviews kpi",
        [("(all)", 7, 5, 13, 2), ("Brand 1", 4, 3, 8, 1), ("Brand 2", 3, 3, 5, 1)],
        "month_of_year = '(all)'",
    ),
    trends.monthly_trend: (
        "month_of_year origin sessions mom_change yoy_change ytd_sessions",
        [
            ("201610", "extracts", 18, None, None, 18),
            ("201709", "hits", 1, None, None, 1),
            ("201710", "hits", 3, 2.0, -15 / 18, 4),
        ],
        "brand = 'site 1'",
    ),
    trends.daily_traffic_anomalies: (
        "*",
        [
            (ONE, day("10-26"), 0, 0.5, "normal"),
            (TWO, day("10-26"), 0, 0.5, "normal"),
            (TWO, day("12-01"), 1, 0.0, "normal"),
        ],
        "sessions + baseline > 0",
    ),
    pages.clean_url_map: (
        "clean_url pageviews variants clean_title",
        [
            ("/", 5, 1, "Start"),
            ("/offer", 3, 3, None),
            ("/signup", 1, 1, None),
            ("/hcp/a", 1, 1, None),
        ],
        "view_id = 1",
    ),
    pages.catalog_coverage: (
        "clean_url status pageviews",
        [
            ("/", "listed", 4),
            ("/offer", "listed", 3),
            ("/never", "unvisited", 0),
            ("/signup", "unlisted", 1),
        ],
        "brand_name = 'Brand 1'",
    ),
    pages.top_pages_ranked: (
        "page_rank clean_url title share previous_rank",
        [
            (1, "/", "Home", 0.5, 1),
            (2, "/offer", "Offer", 2 / 6, 2),
            (3, "/signup", None, 1 / 6, None),
        ],
        "brand = 'site 1' AND month_of_year = '201710'",
    ),
    pages.page_engagement: (
        "*",
        [
            (ONE, "/", 4, 4, 3, 2, 90.0),
            (ONE, "/offer", 3, 3, 1, 1, 60.0),
            (ONE, "/signup", 1, 1, 0, 1, 0.0),
        ],
        "brand = 'site 1'",
    ),
    pages.landing_page_performance: (
        "*",
        [
            (ONE, "/", "mobile", 3, 2, 1 / 3, 1 / 3, 60.0),
            (ONE, "/offer", "desktop", 1, 1, 0.0, 0.0, 60.0),
        ],
        "brand = 'site 1'",
    ),
    pages.page_transitions: (
        "from_url to_url moves share",
        [
            ("/", "/offer", 2, 1.0),
            ("/offer", "/signup", 1, 0.5),
            ("/offer", "/", 1, 0.5),
            ("/", "/a", 2, 1.0),
        ],
    ),
    quality.lookup_gaps: (
        "brand gap gap_value",
        [
            (ONE, "campaign_case", "Launch"),
            (ONE, "campaign_missing", "other"),
            (TWO, "placement_missing", "8"),
        ],
    ),
    quality.late_hit_restatement: (
        "*",
        [(ONE, day("10-05"), 2, 2, 4, 4, 0, 1)],
        "early_kpi <> final_kpi",
    ),
    quality.channel_user_overcount: (
        "medium true_uvs summed_uvs",
        [("cpc", 2, 2), ("video referral", 2, 2)],
        "summed_uvs > 1",
    ),
    attribution.kpi_attribution: (
        "*",
        [
            (ONE, "video", 1, 1, 0, 0.5),
            (ONE, "paid search", 2, 0, 1, 0.5),
            (ONE, "(other)", 1, 0, 0, 0.0),
            (TWO, "(other)", 3, 1, 1, 1.0),
        ],
    ),
    attribution.conversion_paths: (
        "*",
        [
            (ONE, "video > paid search", 1, 1, 1.0, 7.0),
            (TWO, "(other)", 3, 1, 1 / 3, 0.0),
        ],
        "conversions > 0",
    ),
    traffic.period_hits: ("visitor_id", single_column_rows(*[1] * 7, 2, 3, 3, 4, 4)),
    traffic.hits_per_day: (
        "report_date hit_count",
        [("20170928", 2), ("20171005", 8), ("20171006", 2)],
        "view_id = 1",
    ),
    traffic.hit_sessions: (
        "session_seq",
        single_column_rows(1, 1, *[2] * 5),
        "view_id = 1 AND visitor_id = 1",
    ),
    traffic.all_sessions: (
        "hit_count duration_s goals",
        [(2, 60, ""), (5, 300, "16"), (2, 60, "4")],
        "visitor_id = 1",
    ),
    traffic.timed_pageviews: (
        "page_seq page_s next_url",
        [(1, 120, "/offer"), (2, 60, "/signup"), (3, None, None)],
        "session_seq = 2",
    ),
    traffic.path_spellings: (
        "page",
        single_column_rows("/Offer/?x=1", "/offer", "/offer?eng=3"),
        "clean_url = '/offer'",
    ),
    traffic.overview_sessions: ("visitor_id", single_column_rows(1, 1, 1, 2, 4, 5, 6)),
    traffic.paid_media_sessions: ("visitor_id", single_column_rows(1, 1, 5, 6)),
    traffic.partner_sessions: ("visitor_id", single_column_rows(1, 2, 5, 6)),
    traffic.tagged_referral_sessions: ("visitor_id", single_column_rows(4, 5, 6)),
    traffic.ad_hoc_report: (
        "*",
        [
            (ONE, "mobile", "adnet", 1, 1, 2.0, 0.0),
            (TWO, "desktop", "partner1", 2, 2, 2.0, 0.0),
        ],
    ),
    traffic.deep_sessions: ("visitor_id", single_column_rows(1, 1, 3, 4, 5, 6)),
    traffic.deep_counted_sessions: ("visitor_id page_depth", [(1, 3)]),
    traffic.social_ad_lines: ("stat_id", single_column_rows(2)),
    traffic.daily_visits: expected_by_day("sessions", 1, 2, 1, 1, 1, 1),
    traffic.daily_users: expected_by_day("uvs", 1, 2, 1, 1, 1, 1),
    traffic.daily_new_users: expected_by_day("new_users", 1, 1, 1, 1, 1, 1),
    traffic.daily_bounces: expected_by_day("bounce_rate", 0.0, 0.5, 0.0, 0.0, 0.0, 0.0),
    traffic.daily_pageviews: expected_by_day("pageviews", 2, 4, 2, 2, 1, 2),
    traffic.daily_duration: expected_by_day(
        "session_duration", 60, 300, 60, 60, 60, 60
    ),
    traffic.daily_pages_per_session: expected_by_day(
        "pages_per_session", 2.0, 2.0, 2.0, 2.0, 1.0, 2.0
    ),
    traffic.daily_time_on_page: expected_by_day(
        "avg_session_durations", 60.0, 90.0, 60.0, 60.0, 0.0, 60.0
    ),
    traffic.daily_deep_sessions: expected_by_day("pv3", 0, 1, 0, 0, 0, 0),
    traffic.daily_goals: ("brand goal_no sessions", [(ONE, 16, 1), (TWO, 4, 1)]),
    traffic.daily_ad_delivery: (
        "ad_clicks ad_impressions",
        [(4, 200), (2, 50), (0, 30), (1, 10)],
    ),
    cleaning.case_variants: (
        "*",
        [
            ("cpc", "a", 1, 6),
            ("cpc", "friends", 2, 6),
            ("email", "a", 1, 5),
            ("emial", "a", 1, 4),
        ],
    ),
    cleaning.placements_matching: (
        "placement_id is_match",
        [("7", True), ("9", False)],
    ),
    cleaning.named_ads: (
        "row_id placement",
        [(5, "Skippable 15s")],
        "placement IS NOT NULL",
    ),
    cleaning.after_medium_rules: expected_mediums_by_row(
        PAID, "email", "emial", PAID, PAID, "email"
    ),
    cleaning.after_source_rules: expected_mediums_by_row(
        PAID, "email", "emial", "social", "social", "email"
    ),
    cleaning.after_placement_rules: expected_mediums_by_row(
        "cpc", "email", "emial", "cpc", "video", "email"
    ),
    cleaning.allowed_rows: ("row_id", single_column_rows(1, 2, 4, 5, 8)),
    cleaning.values_seen: (
        "value",
        single_column_rows("email", "desktop"),
        "brand = 'site 2'",
    ),
    cleaning.group_weights: (
        "medium sessions",
        [("social", 5), ("video", 1)],
        "source <> 'a'",
    ),
    cleaning.group_shares: (
        "medium share",
        [("social", 5 / 6), ("video", 1 / 6)],
        "source <> 'a'",
    ),
    cleaning.donor_flows: (
        "medium figure amount",
        [
            ("paid search", "sessions", 3),
            ("email", "sessions", 1),
            ("paid search", "users", 2),
        ],
    ),
    cleaning.rounded_transfers: ("share exact_share", [(3, 3.0), (1, 1.0), (2, 1.5)]),
    cleaning.received_traffic: (
        "medium sessions users",
        [("paid search", 3, 2), ("email", 1, 0)],
    ),
    cleaning.medium_device_totals: (
        "medium sessions users",
        [("emial", 4, 2)],
        "NOT allowed",
    ),
    cleaning.grid_before_spreading: (
        "sessions",
        single_column_rows(6, 2, 5, 1, 0, 0, 0, 0, 3),
    ),
    cleaning.before_and_after: (
        "base_sessions sessions",
        [(6, 9), (2, 3), (5, 5), (1, 1), (3, 3)],
    ),
    assembly.view_totals: (
        "brand_name sessions uvs",
        [("Brand 1", 4, 3), ("Brand 2", 3, 3)],
    ),
    assembly.period_totals: ("*", [(ONE, *PERIOD, 3, 3, 1), (TWO, *PERIOD, 1, 1, 1)]),
    assembly.displayed_overview: (
        "Brand Sessions 2+PV KPI",
        [(ONE, 3, 2, 1), (TWO, 1, 0, 1)],
    ),
    assembly.indicated_campaigns: (
        "campaign sessions indication",
        [("Launch", 1, None), ("launch", 2, "Line A"), ("other", 1, None)],
        "brand = 'site 1'",
    ),
    assembly.appended_referrals: ("*", [REFERRAL_ROW]),
    assembly.partner_b_with_referrals: ("*", [PARTNER_B_ROW, REFERRAL_ROW]),
    assembly.archived_kpi: ("*", [(ONE, "201610", 16, 2), (TWO, "201610", 4, 1)]),
    assembly.archived_depths: (
        "device sessions pv2 pv3",
        [("desktop", 12, 4, 1), ("mobile", 6, 0, 0), ("desktop", 3, 0, 0)],
    ),
    assembly.archived_shallow_rows: ("sessions", single_column_rows(2, 4, 5, 1, 3)),
    assembly.archived_brands: ("*", [(ONE, 1, 18, 2), (TWO, 1, 3, 1)]),
    assembly.archived_medium_feed: (
        "category1 visits unique_visitors_custom",
        [
            ("paid search", 9, 5),
            ("email", 3, 1),
            ("social", 5, 5),
            ("video", 1, 1),
            ("email", 3, 3),
        ],
        "visits > 0",
    ),
    assembly.monthly_returning_users: (
        "*",
        [(ONE, "201710", 3, 2, 1)],
        "returning_users > 0",
    ),
    assembly.catalog_pageviews: (
        "title pageviews",
        [("Home", 4), ("Offer", 3), ("Never", None)],
    ),
    assembly.visited_catalog_pages: ("title", single_column_rows("Home", "Offer")),
    assembly.feed_preview: (
        "category1",
        single_column_rows(*["Overview", "Top Pages"] * 2, "paid search"),
    ),
    assembly.overview_by_parent: ("parent visits", [("Group", 3), ("Group", 1)]),
    assembly.expected_outputs: (
        "*",
        [
            ("Overview-20170901-20170930.csv", 2),
            ("Overview-20171001-20171031.csv", 4),
            ("Overview-20171201-20171231.csv", 1),
        ],
    ),
    assembly.exported_report: ("*", [PARTNER_A_ROW]),
    assembly.exported_top_pages: ("category3 pageviews", [("/", 3), ("/offer", 2)]),
    assembly.exported_placements: (
        "placement_id placement line_count",
        [("7", "Banner", 2)],
    ),
    assembly.export_outcomes: (
        "file_name good_lines bad_lines reason",
        [("a.csv", 2, 1, None)],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    folder = tmp_path_factory.mktemp("small")
    write_tables(folder, SMALL_DATASET)
    tables = Tables(spark, str(folder))

    def compare(job, columns, expected_rows, condition="true"):
        result_df = job(spark, tables).where(condition).select(columns.split())
        assert_same_rows(result_df.collect(), expected_rows)

    selected = [item for item in request.session.items if item.module is request.module]
    jobs = [item.callspec.params["job"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(compare, job, *EXPECTED[job]) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_expected_rows(comparisons, job):
    comparisons[job].result()
