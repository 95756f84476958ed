"""Small test tables covering many edge cases. All data is synthetic, including the
deliberately malformed strings and files."""

import csv
import io
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from sitetally.sources.schemas import SCHEMAS
from tests.support import arrow_table, brand

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "(not set)",
    "N/A",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#first",
    "a|b",
    "ÜNÏ",
    "日本",
    "\U0001f600",
    "～",
    "tab\t",
]
BRAND_NAMES = ["Alpha", "Alpha", 'A/B, "C"', "Bêta %41", " _x=*? ", "Quiet"]
MEDIUMS = [
    None,
    "",
    "(none)",
    "organic",
    "CPC",
    "cpm",
    "Display",
    "online_video",
    "referral",
    "email",
    "email",
    "emial",
    "émail",
    "social",
    "(unassigned)",
    "(other)",
    " email",
]
SOURCES = [
    None,
    "search",
    "Search",
    "PARTNER1",
    "partner1+partner2",
    "m.friends.example",
    "a,b",
]
CAMPAIGNS = [
    "launch",
    "Launch",
    "launch ",
    "lunch",
    "launchh",
    "otoño",
    "OTOÑO",
    "renew",
    *EDGE_CASE_TEXTS,
]
ADS = [None, "", "1", "2", "3", "4", "01", " 1", "1\n", "١", "99", "text ad"]
DEVICES = ["desktop", "desktop", "mobile", None, ""]
PATHS = [
    "/",
    "/",
    "",
    "//",
    "?a=1",
    "/offer",
    "/Offer/?eng=3",
    "/offer#x?y",
    "/signup",
    "/SIGNUP//",
    "/signup?ENG=30",
    "/a",
    "/a//b",
    "/b\n/",
    "/HCP/x",
    "/x?to=/hcp/",
    "/é",
    "/" + "long" * 2000,
    None,
    "(NOT SET)",
    " /",
]
GAPS_S = [
    0,
    0,
    0.001,
    1,
    5,
    20,
    60,
    299,
    300,
    301,
    900,
    1799.5,
    1800,
    1800.999,
    1801,
    21600,
]
DELAYS_S = [0, 0, 0, 1, 5, -30, 7200, 259200, 259200.001, 1500000]
START_TIMES = [
    "00:00:00",
    "09:59:59.999",
    "15:45:00",
    "23:20:00",
    "23:59:59.5",
    "02:10:00",
]
DAYS = [
    "09-20",
    "09-30",
    "10-01",
    "10-02",
    "10-18",
    "10-31",
    "11-01",
    "11-15",
    "11-30",
    "12-01",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    write_tables(
        output_dir,
        {
            "hits": _with_duplicates(rng, _generate_hits(rng)),
            "traffic_extracts": _with_duplicates(rng, _generate_extracts(rng)),
            "ad_stats": _with_duplicates(rng, _generate_ad_stats(rng)),
            "placement_exports": _generate_exports(rng),
            "report_definitions": _generate_report_definitions(),
            **_generate_lookups(rng),
            "markets": _generate_markets(rng),
            "market_traffic": _with_duplicates(rng, _generate_market_traffic(rng)),
        },
    )


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> None:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 50
    rng.shuffle(rows)
    return rows


def _generate_hits(rng: Random) -> list[dict]:
    choice, hits = rng.choice, []
    for visit in range(420):
        is_bot = visit < 2
        view_id = 3 if is_bot else choice([1, 2, 3, 4, 5, 9])
        visitor_id = 7 if is_bot else choice([None, -1, 0, 2**62, *range(1, 12)])
        ts = datetime.fromisoformat(f"2017-{choice(DAYS)} {choice(START_TIMES)}")
        for _ in range(250 if is_bot else rng.randint(1, 9)):
            delay = -900000 if rng.random() < 0.004 else choice(DELAYS_S)
            hits.append(
                {
                    "view_id": view_id,
                    "visitor_id": visitor_id,
                    "ts": ts,
                    "received_ts": ts + timedelta(seconds=delay),
                    "hit_type": choice(
                        ["pageview"] * 6 + ["goal", "goal", "event", "Pageview"]
                    ),
                    "goal_no": choice([None, 4, 16, 16, 2, -1, 100]),
                    "medium": choice(MEDIUMS),
                    "source": choice(SOURCES),
                    "campaign": choice(CAMPAIGNS),
                    "keyword": choice(EDGE_CASE_TEXTS),
                    "ad_content": choice(ADS),
                    "device": choice(DEVICES),
                    "page_path": choice(PATHS),
                    "page_title": choice(EDGE_CASE_TEXTS),
                }
            )
            ts += timedelta(seconds=choice(GAPS_S[:5] if is_bot else GAPS_S))
    hit_ids = rng.sample(range(-100, 10**6), len(hits))
    return [{"hit_id": hit_id, **hit} for hit_id, hit in zip(hit_ids, hits)]


def _generate_extracts(rng: Random) -> list[dict]:
    choice = rng.choice
    counts = [0, 0, 1, 1, 2, 3, 5, 8, 64, 1000, 10**12]
    return [
        {
            "row_id": row_id,
            "view_id": choice([1, 2, 3, 4, 9]),
            "year_month": choice(
                ["201610", "201612", "201701", "201705", "201708", "201710"]
            ),
            "min_depth": choice([0, 0, 0, 1, 2, 3]),
            "device": choice(DEVICES),
            "medium": choice(MEDIUMS),
            "source": choice(SOURCES),
            "campaign": choice([None, "(not set)"]),
            "ad_content": choice([None, None, None, "1", "2"]),
            "sessions": choice(counts),
            "users": choice([None, *counts]),
            "goal4_completions": choice([None, 0, 3]),
            "goal16_completions": choice([None, 0, 7]),
        }
        for row_id in range(1200)
    ]


def _generate_ad_stats(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "stat_id": stat_id,
            "view_id": choice([1, 2, 3, 6, 9]),
            "stat_date": datetime.fromisoformat(f"2017-{choice(DAYS)}").date(),
            "placement_id": choice(ADS),
            "site_placement": choice(EDGE_CASE_TEXTS),
            "medium": choice(["Paid_Social", *MEDIUMS]),
            "ad_clicks": choice([None, 0, 1, 9]),
            "ad_impressions": choice([None, 0, 500]),
            "loaded_at": datetime.fromisoformat(f"2017-{day}"),
        }
        for stat_id in range(150)
        for day in rng.sample(DAYS, choice([1, 1, 2, 4]))
    ]


def _generate_exports(rng: Random) -> list[dict]:
    choice = rng.choice
    values = [text for text in EDGE_CASE_TEXTS if text is not None and "\n" not in text]
    headers = [
        ["Placement ID", "Placement"],
        ["Site", "Placement", "Placement ID", "Placement"],
        ["Placement", "Cost, net", "Placement ID"],
        ["Placement ID", "placement"],
    ]
    file_texts = [None, "", "cut\nshort", "\n" * 9]
    for header in headers * 2:
        newline = choice(["\n", "\r\n"])
        buffer = io.StringIO()
        buffer.write(
            newline.join(
                choice(["", '"open', "Placement ID,Placement"]) for _ in range(9)
            )
        )
        buffer.write(newline)
        writer = csv.writer(
            buffer, lineterminator=newline, quoting=choice([0, csv.QUOTE_ALL])
        )
        writer.writerow(header)
        for _ in range(15):
            placement_id = choice(
                ["", "x1", " 2", "١", "01", "1", "3", "5", "6", "7", "8"]
            )
            row = [
                placement_id if name == "Placement ID" else choice(values)
                for name in header
            ]
            writer.writerow(choice([row] * 5 + [row[1:], [*row, "extra"], []]))
        file_texts.append(buffer.getvalue() + choice(["", "Grand Total:,---"]))
    return [
        {
            "file_name": f"{'_.e'[index % 3]}xport 10:{index}+é%20*.csv",
            "exported_at": datetime(2017, 10, choice([1, 2])),
            "file_text": text,
        }
        for index, text in enumerate(file_texts)
    ]


def _generate_markets(rng: Random) -> list[dict]:
    return [
        {
            "market_id": market_id,
            "view_id": rng.choice([1, 2, 2, 9]),
            "audience": 1000,
            "test_medium": rng.choice([None, "Video", " video ", "video\t", "", "ÜNÏ"]),
            "twin_id": rng.choice([None, market_id, 999, *range(12)]),
        }
        for market_id in range(80)
    ]


def _generate_market_traffic(rng: Random) -> list[dict]:
    days = ["2018-03-31", "2018-04-01", "2018-04-15", "2018-04-30", "2018-05-01"]
    return [
        {
            "row_id": row_id,
            "market_id": rng.randrange(85),
            "report_date": datetime.fromisoformat(rng.choice(days)).date(),
            "sessions": 50,
            "goal4_completions": rng.choice([None, 0, 3, 8]),
            "goal16_completions": rng.choice([None, 0, 7, 20]),
        }
        for row_id in range(500)
    ]


def _generate_report_definitions() -> list[dict]:
    defaults = {
        "metrics": ["sessions"],
        "start_date": "2017-9-1",
        "end_date": "2017-11-01",
    }
    mail_filter = {"dimension": "medium", "match_text": "MAIL"}
    offer_filter = {"dimension": "landing_page", "match_text": "/offer"}
    variants = {
        "totals": {
            "metrics": ["uvs", "new_users", "uvs", "session_duration", "bounces", "pv3"]
        },
        "bars": {
            "dimensions": ["keyword", "campaign", "keyword"],
            "metrics": ["kpi", "pv2"],
        },
        "all_filters": {"dimensions": ["day"], "filters": [mail_filter, offer_filter]},
        "any_filter": {
            "dimensions": ["month"],
            "filters": [mail_filter, offer_filter],
            "match_any": True,
        },
        "any_of_none": {"filters": [], "match_any": True, "min_depth": 3},
        "empty_text": {"filters": [{"dimension": "day", "match_text": ""}]},
        "some_brands": {"only_brands": ["site 1", "site 1", None, "gone"]},
        "null_brand": {"only_brands": [None]},
        "no_metrics": {"metrics": None},
        "backwards": {"end_date": "2017-1-1"},
        "bad_dimension": {"dimensions": ["Medium"]},
        "bad_metric": {"metrics": ["sessions", None]},
        "bad_filter": {"filters": [mail_filter, None], "match_any": True},
        "bad_dates": {"start_date": None, "end_date": "2017-11-31"},
        "bad_month_only": {"start_date": "2017-10"},
    }
    return [
        {"report_name": name, **defaults, **overrides}
        for name, overrides in variants.items()
    ]


def _generate_lookups(rng: Random) -> dict[str, list[dict]]:
    def make_rows(columns: str, *rows: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in rows]

    brand_overrides = {
        1: {"use_indication": True, "exclude_path": "/hcp/"},
        2: {"kpi_goal": 4, "add_referrals": True},
        3: {"use_indication": True, "add_referrals": True},
        4: {"exclude_path": "É"},
        5: {"exclude_path": ""},
    }
    urls = [None, "/", "/", "/offer", "/Offer", "/a", "/never", "(not set)", "/b\n"]
    return {
        "brands": [
            brand(view_id, brand_name=name, **brand_overrides.get(view_id, {}))
            for view_id, name in enumerate(BRAND_NAMES, 1)
        ],
        "indications": make_rows(
            "campaign indication",
            ("LAUNCH", "Line B"),
            ("launch", "Line A"),
            ("Launch", None),
            ("Otoño", ""),
            ("renew", None),
            (None, "Line C"),
            ("", "N/A"),
            ("(Not Set)", "Line D"),
        ),
        "placements": make_rows(
            "placement_id placement",
            ("1", "Skippable 15s"),
            ("1", "Static"),
            ("2", "Audio video 300x250"),
            ("3", None),
            ("4", "～"),
            ("4", "\U0001f600"),
            (None, "Video"),
            ("7", "N/A"),
        ),
        "page_catalog": [
            {"brand_name": name, "clean_url": url, "title": rng.choice(EDGE_CASE_TEXTS)}
            for name in [*BRAND_NAMES[1:], "No such brand", "007"]
            for url in urls
        ],
        "brand_links": make_rows(
            "parent brand_names",
            ("One/Two", ["Alpha", "Alpha", None, BRAND_NAMES[2]]),
            ("(all)", BRAND_NAMES[2:]),
            ("", ["Alpha"]),
            ("Empty", []),
            ("Null", None),
            ("Wrong case", ["ALPHA"]),
        ),
        "medium_rules": make_rows(
            "priority brand_name rule_field match_kind match_text medium",
            (-5, None, "medium", "equals", "(NONE)", "direct"),
            (2, None, "medium", "contains", "cp", "paid search"),
            (3, None, "medium", "equals", "direct", "chained"),
            (4, None, "source", "contains", "Friends.", "social"),
            (5, "Alpha", "placement", "contains", "Skippable", "video"),
            (6, "Alpha", "placement", "contains", "Video", "Banner"),
            (7, BRAND_NAMES[2], "placement", "contains", "", "banner"),
            (8, None, "campaign", "equals", "launch", "never"),
            (9, None, "medium", "regex", "email", "never"),
        ),
        "allowed_mediums": make_rows(
            "medium brand_name",
            ("direct", None),
            ("email", None),
            ("email", "Alpha"),
            ("paid search", None),
            ("social", None),
            ("video", "Alpha"),
            ("(unassigned)", BRAND_NAMES[2]),
            ("Display", None),
        ),
    }
