"""Synthetic test tables, small enough to compute every expected metric by hand."""

from datetime import date

from tests.support import at, brand, extract, goal, hit


def day(text: str) -> date:
    return at(text).date()


def _table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _tags(*values: str | None) -> dict:
    return dict(
        zip(("medium", "source", "device", "campaign", "ad_content", "keyword"), values)
    )


_DISPLAY_TAGS = _tags("Display", "adnet", "mobile", "Launch", "7")
_SEARCH_TAGS = _tags("cpc", "Partner1", "mobile", "launch", "text", "pill")
_ALL_SEGMENTS_TAGS = _tags("video referral", "partner1", "desktop")

_HITS = [
    hit(1, "09-28 10:00", page_title="Start", **_DISPLAY_TAGS),
    hit(1, "09-28 10:01", "/Offer/?x=1"),
    *[hit(1, "10-05 10:00", **_SEARCH_TAGS)] * 2,
    hit(1, "10-05 10:02", "/offer"),
    hit(1, "10-05 10:03", "/signup"),
    goal(1, "10-05 10:04", received="10-07 10:00"),
    goal(1, "10-05 10:05", received="10-07 10:00"),
    hit(2, "10-05 11:00", **_SEARCH_TAGS),
    hit(3, "10-05 12:00", **_tags("video", "adnet")),
    hit(3, "10-05 12:01", "/HCP/a"),
    hit(
        4,
        "10-06 09:00",
        "/offer?eng=3",
        **_tags("referral", "blog", "desktop", "other")
    ),
    hit(4, "10-06 09:01"),
    hit(
        1,
        "10-05 15:00",
        view_id=2,
        **_tags("cpm", "partner2", "desktop", "Launch", "8")
    ),
    goal(1, "10-05 15:01", 4, view_id=2),
    hit(5, "12-01 10:00", "/?eng=3", view_id=2, **_ALL_SEGMENTS_TAGS),
    hit(5, "12-01 10:01", "/a", view_id=2, **_ALL_SEGMENTS_TAGS),
    hit(6, "09-28 10:00", "/?eng=3", view_id=2, **_ALL_SEGMENTS_TAGS),
    hit(6, "09-28 10:01", "/a", view_id=2, **_ALL_SEGMENTS_TAGS),
]

_EXTRACTS = [
    extract("CPC", 6, 3, goal16_completions=2, goal4_completions=9),
    extract("email", 2, 1),
    extract("emial", 4, 2),
    extract("cpc", 5, 5, source="friends", device="mobile"),
    extract("CPC", 1, 1, source="Friends", device="mobile", ad_content="7"),
    extract("CPC", 4, min_depth=2),
    extract("CPC", 1, min_depth=3),
    extract("email", 3, 3, view_id=2, goal16_completions=5, goal4_completions=1),
]

SMALL_DATASET = {
    "hits": _HITS,
    "traffic_extracts": [
        {**row, "row_id": row_id, "year_month": "201610"}
        for row_id, row in enumerate(_EXTRACTS, 1)
    ],
    "brands": [
        brand(1, use_indication=True, exclude_path="/hcp/", add_referrals=True),
        brand(2, kpi_goal=4),
    ],
    "ad_stats": _table(
        "stat_id view_id stat_date placement_id site_placement medium ad_clicks ad_impressions"
        " loaded_at",
        (1, 1, day("09-28"), "7", "News", "display", 1, 100, at("09-29")),
        (1, 1, day("09-28"), "7", "News", "display", 4, 200, at("10-08")),
        (2, 1, day("10-05"), "7", "News", "Paid_Social", 2, 50, at("10-06")),
        (3, 1, day("10-06"), "9", "News", "display", None, 30, at("10-07")),
        (4, 2, day("10-05"), None, None, None, 1, 10, at("10-06")),
    ),
    "placements": _table(
        "placement_id placement",
        ("7", "Static"),
        ("7", "Skippable 15s"),
        ("9", "video 300x250"),
    ),
    "placement_exports": _table(
        "file_name exported_at file_text",
        (
            "a.csv",
            at("10-01"),
            "\n" * 9 + "Placement ID,Placement\n7,Banner\n7,Banner\nTotal,2",
        ),
    ),
    "medium_rules": _table(
        "priority brand_name rule_field match_kind match_text medium",
        (1, None, "medium", "equals", "CPC", "paid search"),
        (2, None, "source", "contains", "Friends", "social"),
        (3, "Brand 1", "placement", "contains", "Skippable", "video"),
    ),
    "allowed_mediums": [
        {"medium": name} for name in ("paid search", "social", "video", "email")
    ],
    "indications": _table("campaign indication", ("LAUNCH", "Line A")),
    "page_catalog": _table(
        "brand_name clean_url title",
        ("Brand 1", "/", "Home"),
        ("Brand 1", "/offer", "Offer"),
        ("Brand 1", "/never", "Never"),
    ),
    "brand_links": _table("parent brand_names", ("Group", ["Brand 1", "Brand 2"])),
    "report_definitions": _table(
        "report_name dimensions metrics min_depth start_date end_date only_brands",
        (
            "deep",
            ["device"],
            ["sessions", "new_users"],
            3,
            "2017-10-1",
            "2017-10-31",
            ["site 1"],
        ),
    ),
    "markets": _table(
        "market_id view_id audience test_medium twin_id",
        (1, 1, 100, " Video", 3),
        (2, 1, 100, "video", 3),
        (3, 1, 100, None, None),
    ),
    "market_traffic": _table(
        "row_id market_id report_date sessions goal16_completions",
        (1, 1, date(2018, 4, 1), 50, 9),
        (1, 1, date(2018, 4, 1), 50, 9),
        (2, 2, date(2018, 4, 1), 50, 10),
        (3, 3, date(2018, 4, 1), 50, 4),
        (4, 1, date(2018, 4, 2), 50, 7),
        (5, 3, date(2018, 4, 2), 50, None),
        (6, 1, date(2018, 3, 31), 50, 7),
        (7, 3, date(2018, 3, 31), 50, 1),
    ),
}
