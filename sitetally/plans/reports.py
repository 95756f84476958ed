"""Standard reports, each defined as a ``Report`` and executed by ``run_report``."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitetally.functions.figures import totals
from sitetally.functions.text import coalesce_not_set
from sitetally.operators.ad_lines import DELIVERY, get_latest_ad_lines
from sitetally.operators.extracts import EXTRACT_TAGS, combine_extracts
from sitetally.operators.lookups import NOT_APPLICABLE, with_brand, with_indication
from sitetally.operators.measures import (
    OVERVIEW_MEASURES,
    RATIOS,
    aggregate_measures,
    get_required_columns,
    with_calendar,
)
from sitetally.operators.pageviews import count_pageviews, counted_pageviews
from sitetally.operators.segments import PAID_MEDIA, Segment, indexed_sessions
from sitetally.operators.sessions import TAGS, VISITOR_KEY
from sitetally.periods import DEFAULT_PERIOD, Period
from sitetally.runtime import materialize
from sitetally.sources.csv_files import with_display_headers
from sitetally.sources.tables import Source, Tables

# Display headers expected by report consumers.
HEADERS = {
    "brand": "Brand",
    "month_of_year": "Month of Year",
    "report_date": "Date",
    "start_date": "Start Date",
    "end_date": "End Date",
    "device": "Device",
    "medium": "Medium",
    "source": "Source",
    "campaign": "Campaign",
    "keyword": "Keyword",
    "ad_content": "Ad Content",
    "indication": "Indication",
    "page": "Page",
    "page_title": "Page Title",
    "sessions": "Sessions",
    "uvs": "UVs",
    "bounces": "Bounces",
    "new_users": "New Users",
    "pageviews": "Pageviews",
    "session_duration": "Session Duration",
    "pages_per_session": "Page/Sessions",
    "avg_session_durations": "Avg Session Durations",
    "kpi": "KPI",
    "pv2": "2+PV",
    "pv3": "3+PV",
    "site_placement": "dcmlasteventsiteplacement",
    "ad_clicks": "dcmClicks",
    "ad_impressions": "dcmImpressions",
}


@dataclass(frozen=True)
class Report:
    """A report definition: ``measures`` aggregated by brand and ``dimensions``.

    ``grain`` selects the input rows and ``segment`` filters them. ``layout`` sets the output column
    order, which defaults to brand, dimensions, measures. It may omit dimensions and may add
    ``start_date``, ``end_date`` and ``indication``. A ``padded`` report reuses another report's
    layout, with nulls in the columns it does not compute.
    """

    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    segment: Segment = Segment()
    layout: tuple[str, ...] | None = None
    grain: Literal["sessions", "pageviews", "ad_lines"] = "sessions"
    padded: bool = False

    def __post_init__(self) -> None:
        allowed = {"pageviews": ("pageviews",), "ad_lines": DELIVERY}.get(self.grain)
        if allowed and not set(self.measures) <= set(allowed):
            raise ValueError(
                f"a report on {self.grain} can only measure {' and '.join(allowed)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.layout or ("brand", *self.dimensions, *self.measures)

    @property
    def inputs(self) -> set[str]:
        return {*self.dimensions, *self.segment.columns}


_PAID_MEASURES = ("sessions", "uvs", "bounces", "pageviews", "kpi", "pv2", "pv3")
_DISPLAY = Report(
    dimensions=("month_of_year", "source", "campaign", "keyword", "ad_content"),
    measures=_PAID_MEASURES,
    segment=Segment(matches={"medium": PAID_MEDIA}),
)
_PARTNER_MEASURES = (
    "sessions",
    "new_users",
    "uvs",
    "pageviews",
    "bounces",
    "pages_per_session",
    "avg_session_durations",
    "kpi",
    "pv2",
)
_PARTNER = Report(
    dimensions=("report_date", "campaign", "ad_content", "device", "keyword"),
    measures=_PARTNER_MEASURES,
    layout=(
        "brand",
        "report_date",
        "start_date",
        "end_date",
        "campaign",
        "ad_content",
        "device",
        "keyword",
        "indication",
        *_PARTNER_MEASURES,
    ),
)

SOCIAL = Segment(matches={"medium": ("social",)})

REPORTS = {
    "overview": Report(("month_of_year",), OVERVIEW_MEASURES),
    "medium": Report(
        dimensions=("month_of_year", *EXTRACT_TAGS),
        measures=("sessions", "uvs", "kpi"),
        layout=(
            "month_of_year",
            "brand",
            *EXTRACT_TAGS,
            "indication",
            "sessions",
            "uvs",
            "kpi",
        ),
    ),
    "pages": Report(
        ("month_of_year", "page", "page_title"), ("pageviews",), grain="pageviews"
    ),
    "display": _DISPLAY,
    "paid_media": replace(
        _DISPLAY,
        layout=(
            "brand",
            "month_of_year",
            "start_date",
            "end_date",
            "campaign",
            "source",
            "keyword",
            "ad_content",
            *_PAID_MEASURES,
        ),
    ),
    "partner_a": replace(_PARTNER, segment=Segment(contains={"source": "partner1"})),
    "partner_b": replace(_PARTNER, segment=Segment(contains={"source": "partner2"})),
    "tagged_referral": Report(
        dimensions=(
            "report_date",
            "source",
            "medium",
            "landing_page",
            "campaign",
            "ad_content",
            "device",
        ),
        measures=("sessions", "uvs", "pv2"),
        segment=Segment(matches={"medium": ("referral",), "landing_page": ("eng=3",)}),
        layout=_PARTNER.layout,
        padded=True,
    ),
    "ad_placements": Report(("site_placement",), DELIVERY, grain="ad_lines"),
}


def get_standard_report(name: str) -> Report:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return REPORTS[name]


def run_report(
    tables: Tables,
    report: str | Report,
    period: Period | None = DEFAULT_PERIOD,
    brands: Iterable[str] | None = None,
    *,
    segment: Segment | None = None,
    with_referrals: bool = False,
    ignore_campaign_case: bool = False,
    display_names: bool = False,
) -> DataFrame:
    """Run a report, given as a ``Report`` or a key of ``REPORTS``, for all brands in one plan.

    :param period: the reporting period; ``None`` means all dates.
    :param brands: labels of the views to report on; ``None`` means all, and an empty list returns
        no rows.
    :param segment: overrides the report's segment.
    :param with_referrals: append the tagged referrals of the views marked ``add_referrals`` to a
        partner report.
    :param ignore_campaign_case: match campaigns case-insensitively in the indication lookup.
    :param display_names: rename the columns using ``HEADERS``.
    """
    if isinstance(report, str):
        report = get_standard_report(report)
    if segment is not None:
        report = replace(report, segment=segment)
    tables = tables.for_brands(brands)
    if with_referrals and report.layout != _PARTNER.layout:
        raise ValueError("referrals can only be appended to a partner report")
    reports = report, REPORTS["tagged_referral"]
    sessions = (
        materialize_shared_sessions(tables, period, reports) if with_referrals else None
    )
    measures_df = compute_report_measures(tables, report, period, sessions)
    report_df = format_report(report, measures_df, tables, period, ignore_campaign_case)
    if with_referrals:
        report_df = report_df.unionByName(referral_rows(tables, period, sessions))
    return with_display_headers(report_df, HEADERS) if display_names else report_df


def referral_rows(
    tables: Tables, period: Period | None, sessions: DataFrame | None = None
) -> DataFrame:
    """Return tagged referrals for views marked ``add_referrals``, padded to the partner layout."""
    referral_tables = tables.replacing(brands=tables.brands.where("add_referrals"))
    report = REPORTS["tagged_referral"]
    return format_report(
        report,
        compute_report_measures(referral_tables, report, period, sessions),
        referral_tables,
        period,
    )


def compute_report_measures(
    tables: Tables,
    report: Report,
    period: Period | None,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a report's measures by ``view_id`` and its dimensions.

    Covers all history if ``period`` is ``None``. Pass ``sessions`` from
    ``materialize_shared_sessions`` to avoid sessionizing the hit log again.
    """
    group_cols = ["view_id", *report.dimensions]
    segment_filter = report.segment.predicate()
    if report.grain == "pageviews":
        pageviews = counted_pageviews(tables.hits, tables.brands, period, sessions)
        return count_pageviews(pageviews.where(segment_filter), group_cols)
    if report.grain == "ad_lines":
        ad_lines = get_latest_ad_lines(tables.ad_stats, *sorted(report.inputs)).where(
            segment_filter
        )
        if period is not None:
            ad_lines = ad_lines.where(period.holds(col("stat_date")))
        filled_dims = {
            name: coalesce_not_set(col(name).cast("string"))
            for name in report.dimensions
        }
        return (
            ad_lines.withColumns(filled_dims)
            .groupBy(*group_cols)
            .agg(*totals(*report.measures))
        )
    if sessions is None:
        sessions = indexed_sessions(
            tables, [tag for tag in TAGS if tag in report.inputs], period
        )
    filtered_df = with_calendar(sessions).where(~col("excluded") & segment_filter)
    return aggregate_measures(filtered_df, group_cols, report.measures)


def materialize_shared_sessions(
    tables: Tables, period: Period | None, reports: Iterable[Report]
) -> DataFrame:
    """Materialize a period's sessions, keeping only the rows and columns the reports need."""
    session_reports = [report for report in reports if report.grain == "sessions"]
    required_cols = {
        *VISITOR_KEY,
        "session_date",
        "start_ts",
        "end_ts",
        "page_depth",
        "excluded",
    }
    for report in session_reports:
        required_cols |= report.inputs | get_required_columns(report.measures)
    sessions = indexed_sessions(
        tables, [tag for tag in TAGS if tag in required_cols], period
    )
    row_filter = reduce(
        or_, (report.segment.predicate() for report in session_reports), col("excluded")
    )
    columns = [name for name in sessions.columns if name in required_cols]
    return materialize(with_calendar(sessions).where(row_filter).select(columns))


def format_report(
    report: Report,
    measures_df: DataFrame,
    tables: Tables,
    period: Period | None,
    ignore_campaign_case: bool = False,
) -> DataFrame:
    """Add brand, period and indication columns to the measures and apply the report's layout."""
    period_bounds = {
        "start_date": period and period.start,
        "end_date": period and period.end,
    }
    df = measures_df.withColumns(
        {name: lit(day).cast("date") for name, day in period_bounds.items()}
    )
    if report.padded:
        df = with_brand(df.withColumn("indication", lit(NOT_APPLICABLE)), tables.brands)
        return pad_columns(df, report.columns)
    if "indication" in report.columns:
        df = with_indication(
            df, tables.brands, tables.indications, ignore_campaign_case
        )
    return with_brand(df, tables.brands).select(*report.columns)


def pad_columns(df: DataFrame, layout: Iterable[str]) -> DataFrame:
    """Select ``layout``, with typed nulls for the tags and measures missing from ``df``."""
    types = {**dict.fromkeys(TAGS, "string"), **dict.fromkeys(RATIOS, "double")}
    return df.select(
        [
            (
                name
                if name in df.columns
                else lit(None).cast(types.get(name, "long")).alias(name)
            )
            for name in layout
        ]
    )


def report_overview(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly site totals per brand."""
    return run_report(Tables.of(spark, source), "overview", period)


def report_medium(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly traffic by device, medium (not normalized), source, campaign and ad."""
    return run_report(Tables.of(spark, source), "medium", period)


def report_pages(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly pageviews by raw path and title."""
    return run_report(Tables.of(spark, source), "pages", period)


def report_paid_media(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly display and video traffic by campaign, with period start and end dates."""
    return run_report(Tables.of(spark, source), "paid_media", period)


def report_display(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the paid-media report with source before campaign and no period columns."""
    return run_report(Tables.of(spark, source), "display", period)


def report_partner_a(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily engagement for traffic from search partner A."""
    return run_report(Tables.of(spark, source), "partner_a", period)


def report_partner_b(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily engagement for traffic from search partner B."""
    return run_report(Tables.of(spark, source), "partner_b", period)


def report_tagged_referral(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily referrals to tagged landing pages in the partner layout; may have duplicates."""
    return run_report(Tables.of(spark, source), "tagged_referral", period)


def report_partner_a_with_referrals(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the partner A report plus tagged referrals for brands marked ``add_referrals``."""
    return run_report(
        Tables.of(spark, source), "partner_a", period, with_referrals=True
    )


def report_ad_placements(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return ad clicks and impressions by site placement."""
    return run_report(Tables.of(spark, source), "ad_placements", period)


def social_ad_delivery(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the placement report filtered to social mediums."""
    return run_report(Tables.of(spark, source), "ad_placements", period, segment=SOCIAL)


def extract_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly traffic by tags for archived months, combining their separate extracts."""
    tables = Tables.of(spark, source)
    measures_df = combine_extracts(tables.traffic_extracts, tables.brands, EXTRACT_TAGS)
    return with_brand(measures_df, tables.brands)
