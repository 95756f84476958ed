import csv
from pathlib import Path

import pytest

from sitetally import (
    REPORTS,
    Period,
    Report,
    Tables,
    backfill_bundles,
    run_report,
    write_bundle,
)
from sitetally.drilldown.assembly import expected_outputs
from sitetally.operators.segments import Segment
from sitetally.plans.bundle import bundle_from_index, control_totals, read_bundles
from sitetally.plans.custom import rejected_definitions
from sitetally.plans.feed import write_feed
from sitetally.sources.outputs import FINISHED_MARKER
from tests.small_world import SMALL_DATASET
from tests.support import brand, make_df, hit, rows_of, make_tables

OCTOBER = Period.month("201710")
PARTNER_HEADERS = (
    "Brand,Date,Start Date,End Date,Campaign,Ad Content,Device,Keyword,Indication,Sessions,"
    "New Users,UVs,Pageviews,Bounces,Page/Sessions,Avg Session Durations,KPI,2+PV"
)
HEADERS = {
    "overview": "Brand,Month of Year,Sessions,UVs,Bounces,New Users,Pageviews,Session Duration,KPI,"
    "2+PV,3+PV",
    "medium": "Month of Year,Brand,Device,Medium,Source,Campaign,Ad Content,Indication,Sessions,"
    "UVs,KPI",
    "pages": "Brand,Month of Year,Page,Page Title,Pageviews",
    "display": "Brand,Month of Year,Source,Campaign,Keyword,Ad Content,Sessions,UVs,Bounces,"
    "Pageviews,KPI,2+PV,3+PV",
    "paid_media": "Brand,Month of Year,Start Date,End Date,Campaign,Source,Keyword,Ad Content,"
    "Sessions,UVs,Bounces,Pageviews,KPI,2+PV,3+PV",
    "partner_a": PARTNER_HEADERS,
    "partner_b": PARTNER_HEADERS,
    "tagged_referral": PARTNER_HEADERS,
    "ad_placements": "Brand,dcmlasteventsiteplacement,dcmClicks,dcmImpressions",
}


def read_csv_rows(folder: Path) -> list[dict]:
    """Read an output's part files with the standard library CSV reader."""
    rows = []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.parametrize("name", REPORTS)
def test_empty_brand_list_returns_empty_report_with_headers(
    spark, awkward_folder, name
):
    report_df = run_report(
        Tables(spark, awkward_folder), name, OCTOBER, [], display_names=True
    )
    assert ",".join(report_df.columns) == HEADERS[name]
    assert report_df.collect() == []


def test_bundle_report_totals_reconcile(spark, awkward_folder):
    tables = Tables(spark, awkward_folder)

    def get_monthly_totals(report: str, metric: str) -> list[tuple]:
        totals_df = (
            run_report(tables, report).groupBy("brand", "month_of_year").sum(metric)
        )
        return [row for row in rows_of(totals_df) if row[-1] > 0]

    assert get_monthly_totals("medium", "sessions") == get_monthly_totals(
        "overview", "sessions"
    )
    assert get_monthly_totals("pages", "pageviews") == get_monthly_totals(
        "overview", "pageviews"
    )


def test_report_is_unaffected_by_duplicates_row_order_and_other_brands(
    spark, awkward_folder
):
    tables = Tables(spark, awkward_folder)
    expected_df = run_report(tables, "overview").where("brand = 'site 1'")
    shuffled_tables = tables.replacing(
        hits=tables.hits.unionByName(tables.hits).repartition(7)
    )
    actual_rows = rows_of(run_report(shuffled_tables, "overview", brands=["site 1"]))
    assert actual_rows and actual_rows == rows_of(expected_df)


def test_ad_stat_reassigned_to_another_view_is_removed_from_original_brand(spark):
    original, corrected = (
        {**row, "view_id": n} for n, row in enumerate(SMALL_DATASET["ad_stats"][:2], 1)
    )
    tables = make_tables(
        spark, ad_stats=[original, corrected], brands=[brand(1), brand(2)]
    )
    reports = [
        run_report(tables, "ad_placements", None, [label])
        for label in ("site 1", "site 2")
    ]
    assert list(map(rows_of, reports)) == [[], [("site 2", "News", 4, 200)]]


def test_invalid_report_requests_raise_value_error(spark, awkward_folder):
    tables = Tables(spark, awkward_folder)
    with pytest.raises(ValueError, match="unknown report"):
        run_report(tables, "revenue")
    with pytest.raises(ValueError, match="unknown measures: revenue"):
        run_report(tables, Report(("device",), ("revenue",)))
    with pytest.raises(ValueError, match="can only measure pageviews"):
        Report(("page",), ("bounces",), grain="pageviews")
    with pytest.raises(ValueError, match="partner report"):
        run_report(tables, "pages", with_referrals=True)


def test_run_report_accepts_custom_report_definition(spark):
    hits = [
        hit(1, "10-05 10:00", device="mobile", medium="Email"),
        hit(1, "10-05 10:01"),
        hit(2, "10-05 10:00", device="mobile", medium="email"),
        hit(3, "10-05 10:00", device="mobile", medium="email", view_id=2),
        hit(3, "10-05 10:01", view_id=2),
    ]
    email_segment = Segment(contains={"medium": "MAIL"}, min_depth=2)
    report = Report(("device",), ("sessions", "pages_per_session"), email_segment)
    tables = make_tables(spark, hits=hits, brands=[brand(1), brand(2)])
    assert rows_of(run_report(tables, report, OCTOBER, ["site 1"])) == [
        ("site 1", "mobile", 1, 2)
    ]


@pytest.mark.parametrize("ignore_case, mixed_case", [(False, None), (True, "Line A")])
def test_indication_lookup_by_campaign(spark, ignore_case, mixed_case):
    tables = make_tables(
        spark,
        hits=[
            hit(1, "10-05 10:00", campaign="Launch"),
            hit(2, "10-05 10:00", campaign="launch"),
            hit(3, "10-05 10:00", campaign="launch", view_id=2),
        ],
        brands=[brand(1, use_indication=True), brand(2)],
        indications=[
            {"campaign": "LAUNCH", "indication": name} for name in ("Line B", "Line A")
        ],
    )
    report_df = run_report(tables, "medium", OCTOBER, ignore_campaign_case=ignore_case)
    assert rows_of(report_df, "brand", "campaign", "indication") == [
        ("site 1", "Launch", mixed_case),
        ("site 1", "launch", "Line A"),
        ("site 2", "launch", "N/A"),
    ]


def test_rejected_definitions_include_reasons(spark, awkward_folder):
    assert rows_of(
        rejected_definitions(Tables(spark, awkward_folder).report_definitions)
    ) == [
        ("bad_dates", "missing or invalid start date; missing or invalid end date"),
        ("bad_dimension", "unknown dimension"),
        ("bad_filter", "filter on an unknown dimension; filter without a text"),
        ("bad_metric", "unknown metric"),
        ("bad_month_only", "missing or invalid start date"),
    ]


def test_write_bundle_overwrites_only_its_own_outputs(spark, tmp_path):
    title = ' a,"b"\\\nc '
    hits = [hit(1, "10-05 10:00", page_title=title), hit(2, "10-05 10:00", view_id=2)]
    tables = make_tables(spark, hits=hits, brands=[brand(1), brand(2)])
    (tmp_path / "notes.txt").write_text("keep me")

    write_bundle(tables, OCTOBER, str(tmp_path))
    names = write_bundle(make_tables(spark, hits=hits), OCTOBER, str(tmp_path))

    assert names == [
        f"{name}-20171001-20171031.csv" for name in ("Overview", "Medium", "Pages")
    ]
    assert [
        (row["Brand"], row["Page Title"]) for row in read_csv_rows(tmp_path / names[2])
    ] == [("site 1", title)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_bundle_from_index_preserves_known_settings_and_flags_new_views(
    spark, tmp_path
):
    tables = make_tables(
        spark, **{**SMALL_DATASET, "brands": SMALL_DATASET["brands"][:1]}
    )
    (tmp_path / "index.csv").write_text("a,b,c\nknown,1,One\nnew,2,Two\n")
    assert rows_of(
        bundle_from_index(tables, f"{tmp_path}/index.csv", OCTOBER, str(tmp_path))
    ) == [
        ("known", "201710", "(unmatched)", "kept", 1, 1, 0),
        ("known", "201710", "Line A", "kept", 1, 2, 1),
        ("new", "201710", "N/A", "default", 1, 1, 0),
    ]


def test_backfill_skips_committed_outputs_and_rewrites_incomplete_ones(spark, tmp_path):
    tables = make_tables(spark, hits=[hit(1, "09-30 10:00"), hit(1, "11-05 10:00")])
    (first_name,) = backfill_bundles(tables, str(tmp_path), stop_after=1)
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / first_name).iterdir()
    }
    # Simulate a partial output left by a run that crashed mid-write.
    partial_dir = tmp_path / "Medium-20171101-20171130.csv"
    partial_dir.mkdir()
    (partial_dir / "part-0.csv").write_text("Month of Year,Bra")
    assert read_bundles(spark, str(tmp_path)).count() == 1

    resumed_names = backfill_bundles(tables, str(tmp_path))

    assert len(resumed_names) == 5 and first_name not in resumed_names
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / first_name).iterdir()
    }
    assert (partial_dir / FINISHED_MARKER).exists() and [
        row["Sessions"] for row in read_csv_rows(partial_dir)
    ] == ["1"]
    assert (
        read_csv_rows(tmp_path / "Overview-20171101-20171130.csv")[0]["New Users"]
        == "0"
    )
    assert backfill_bundles(tables, str(tmp_path)) == []


def test_feed_partitions_by_display_name_and_drops_stale_partitions(spark, tmp_path):
    tables = make_tables(
        spark,
        hits=[
            hit(1, "10-05 10:00", view_id=view_id, ad_content="7")
            for view_id in (1, 2, 3)
        ],
        brands=[
            brand(1, brand_name="A/B"),
            brand(2, brand_name="A/B"),
            brand(3, brand_name="C"),
        ],
        medium_rules=[
            {
                "priority": 1,
                "rule_field": "placement",
                "match_kind": "contains",
                "match_text": "Skippable",
                "medium": "video",
            }
        ],
        allowed_mediums=[{"medium": "video"}],
    )
    output = tmp_path / "Website-20171001-20171031"
    write_feed(tables, OCTOBER, str(tmp_path))
    assert sorted(path.name for path in output.glob("name=*")) == [
        "name=A%2FB",
        "name=C",
    ]

    placements_df = make_df(
        spark, "placements", [{"placement_id": "7", "placement": "Skippable 15s"}]
    )
    filtered_tables = tables.replacing(brands=tables.brands.where("view_id < 3"))
    write_feed(
        filtered_tables,
        OCTOBER,
        str(tmp_path),
        placements=placements_df,
        data_source_id="Live",
    )

    assert [path.name for path in output.glob("name=*")] == ["name=A%2FB"]
    rows = read_csv_rows(output / "name=A%2FB")
    assert ",".join(rows[0]) == (
        "MediaDate,Brand,Data Type,Category1,Category2,Category3,Visits,Bounces,VisitDuration,"
        "UniqueVisitorsCustom,NewVisits,ReturningVisits,Pageviews,PageViewsCustom2P,"
        "PageViewsCustom3P,DataSourceID,SocialValues,Category4,PagePathVisits"
    )
    assert sorted(row["Category1"] for row in rows) == [
        "Overview",
        "Overview",
        "video",
        "video",
    ]
    assert {(row["MediaDate"], row["DataSourceID"]) for row in rows} == {
        ("2017-10-01", "Live")
    }


def test_restatement_overwrites_only_selected_brand_rows(spark, tmp_path):
    hits = [
        hit(1, "09-05 10:00", "/hcp/"),
        hit(1, "10-05 10:00"),
        hit(2, "10-05 10:00", view_id=2),
    ]
    folder = str(tmp_path)
    tables = make_tables(spark, hits=hits, brands=[brand(1), brand(2)])
    assert len(backfill_bundles(tables, folder, brands=["site 2"])) == 3
    written_names = backfill_bundles(tables, folder)
    expected = rows_of(expected_outputs(spark, tables), "output_name")
    assert (
        len(written_names) == 6 and [(name,) for name in written_names[2:4]] == expected
    )

    updated_tables = make_tables(
        spark, hits=hits[:2], brands=[brand(1, exclude_path="/hcp/"), brand(2)]
    )
    assert backfill_bundles(updated_tables, folder, brands=[]) == []
    assert backfill_bundles(updated_tables, folder, brands=["site 1"]) == written_names
    assert rows_of(control_totals(spark, folder), "file_name", "brand", "total") == [
        (name, label, 1)
        for name in written_names[1::2]
        for label in ("site 1", "site 2")
    ]
    assert backfill_bundles(updated_tables, folder) == []


@pytest.mark.parametrize("by_parent", [False, True])
def test_feed_overwrites_only_selected_brand_partitions(spark, tmp_path, by_parent):
    names = {1: "A/B", 2: "A/B", 3: "C: gone", 4: "D"}
    lookups = {
        "brands": [brand(view_id, brand_name=name) for view_id, name in names.items()],
        "brand_links": [
            {"parent": name, "brand_names": [name]} for name in set(names.values())
        ],
    }
    hits = [hit(1, "10-05 10:00", view_id=view_id) for view_id in names]
    write_feed(
        make_tables(spark, hits=hits, **lookups),
        OCTOBER,
        str(tmp_path),
        by_parent=by_parent,
    )

    hits = [
        hit(visitor, "10-05 10:00", view_id=view_id)
        for view_id in (1, 2, 4)
        for visitor in (1, 2)
    ]
    tables = make_tables(spark, hits=hits, **lookups)
    feed_df = write_feed(
        tables, OCTOBER, str(tmp_path), ["site 1", "site 3"], by_parent=by_parent
    )
    assert rows_of(feed_df, "brand", "visits") == [("A/B", 2), ("A/B", 2), ("D", 1)]
