"""Drill-downs into report and feed assembly: lookups, period columns, unions and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, last_day, least, lit, trunc

from sitetally.functions.figures import totals
from sitetally.functions.times import period_label
from sitetally.operators.extracts import EXTRACT_TAGS, combine_extracts
from sitetally.operators.lookups import catalog_by_view, with_brand, with_indication
from sitetally.operators.measures import aggregate_measures
from sitetally.operators.pageviews import count_pageviews, counted_pageviews
from sitetally.operators.segments import counted_sessions
from sitetally.periods import DEFAULT_PERIOD, Period
from sitetally.plans import feed
from sitetally.plans.report_files import OUTPUT_SUFFIX, ReportFile
from sitetally.plans.reports import (
    REPORTS,
    Report,
    referral_rows,
    compute_report_measures,
    run_report,
)
from sitetally.runtime import new_shared_path
from sitetally.sources.placement_exports import parse_exports
from sitetally.sources.tables import Source, Tables

# The months that the archived extracts cover.
ARCHIVE_PERIOD = Period.of("2016-01-01", "2017-08-31")


def view_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic totals per view, with its report label and feed display name."""
    tables = Tables.of(spark, source)
    metrics = aggregate_measures(
        counted_sessions(tables), ["view_id"], ["sessions", "uvs"]
    )
    return tables.brands.select("view_id", "brand", "brand_name").join(
        metrics, "view_id"
    )


def period_totals(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return period totals per brand with start and end dates, counting each visitor once."""
    measures = ("sessions", "uvs", "kpi")
    report = Report((), measures, layout=("brand", "start_date", "end_date", *measures))
    return run_report(Tables.of(spark, source), report, period)


def displayed_overview(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the overview report with display names as column headers."""
    return run_report(Tables.of(spark, source), "overview", period, display_names=True)


def indicated_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions per campaign, with the indication assigned to it in reports."""
    tables = Tables.of(spark, source)
    sessions = counted_sessions(tables, ["campaign"])
    campaigns = aggregate_measures(sessions, ["view_id", "campaign"], ["sessions"])
    return with_brand(
        with_indication(campaigns, tables.brands, tables.indications), tables.brands
    )


def appended_referrals(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Just the padded rows that ``with_referrals`` adds to a partner report."""
    return referral_rows(Tables.of(spark, source), period)


def partner_b_with_referrals(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ``partner_b`` report with the tagged referrals appended."""
    return run_report(
        Tables.of(spark, source), "partner_b", period, with_referrals=True
    )


def archived_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return the archived monthly KPI and the goal that defines it for each brand."""
    tables = Tables.of(spark, source)
    monthly = combine_extracts(tables.traffic_extracts, tables.brands, ())
    return monthly.join(tables.brands, "view_id").select(
        "brand", "month_of_year", "kpi_goal", "kpi"
    )


def archived_depths(spark: SparkSession, source: Source) -> DataFrame:
    """Return archived sessions by month and device, with counts from both page-depth extracts."""
    tables = Tables.of(spark, source)
    metrics = combine_extracts(tables.traffic_extracts, tables.brands, ["device"])
    return with_brand(metrics.drop("uvs", "kpi"), tables.brands)


def archived_shallow_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return archived rows that show 0 because a page-depth extract has no sessions for them."""
    tables = Tables.of(spark, source)
    metrics = combine_extracts(tables.traffic_extracts, tables.brands, EXTRACT_TAGS)
    return with_brand(metrics.where(least("pv2", "pv3") == 0), tables.brands)


def archived_brands(spark: SparkSession, source: Source) -> DataFrame:
    """Combine all brands' extracts and return the month count and totals per brand."""
    tables = Tables.of(spark, source)
    monthly = with_brand(
        combine_extracts(tables.traffic_extracts, tables.brands, ()), tables.brands
    )
    return monthly.groupBy("brand").agg(
        count("*").alias("months"), *totals("sessions", "kpi")
    )


def archived_medium_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the full archive and format it as the feed's medium section."""
    tables = Tables.of(spark, source)
    metrics = combine_extracts(tables.traffic_extracts, tables.brands, EXTRACT_TAGS)
    return feed.medium_section(metrics, tables, ARCHIVE_PERIOD)


def monthly_returning_users(spark: SparkSession, source: Source) -> DataFrame:
    """Split monthly visitors into new and returning, using the feed's definition."""
    tables = Tables.of(spark, source)
    monthly = with_brand(
        compute_report_measures(tables, REPORTS["overview"], None), tables.brands
    )
    returning = feed.returning_users().alias("returning_users")
    return monthly.select("brand", "month_of_year", "uvs", "new_users", returning)


def catalog_pageviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return each view's catalog rows with all-time pageviews, or null if never viewed."""
    tables = Tables.of(spark, source)
    join_keys = ["view_id", "clean_url"]
    pageview_counts = count_pageviews(
        counted_pageviews(tables.hits, tables.brands), join_keys
    )
    catalog = catalog_by_view(tables.page_catalog, tables.brands)
    return with_brand(catalog.join(pageview_counts, join_keys, "left"), tables.brands)


def visited_catalog_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return catalog rows with at least one pageview, which makes them eligible for a feed."""
    return catalog_pageviews(spark, source).where(col("pageviews").isNotNull())


def feed_preview(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the union of the three feed sections without writing it."""
    return feed.build_feed(Tables.of(spark, source), period)


def overview_by_parent(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join the feed's overview rows to every parent group that lists their brand."""
    tables = Tables.of(spark, source)
    return feed.join_parents(
        feed.feed_overview(spark, tables, period), tables.brand_links
    )


def expected_outputs(
    spark: SparkSession, source: Source, title: str = "Overview"
) -> DataFrame:
    """Return the name and expected session count of each monthly backfill output."""
    session_date = col("session_date")
    label = period_label(title, trunc(session_date, "month"), last_day(session_date))
    output_name = concat(label, lit(OUTPUT_SUFFIX))
    sessions = counted_sessions(Tables.of(spark, source)).withColumn(
        "output_name", output_name
    )
    return aggregate_measures(sessions, ["output_name"], ["sessions"])


def exported_report(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ``partner_a`` report after a CSV round trip, including dates and ratios."""
    report = ReportFile("partner_a", period)
    return report.write(Tables.of(spark, source), new_shared_path(spark, "report"))


def exported_top_pages(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the feed's top-pages section after a round trip through per-brand CSV files."""
    top_pages = feed.feed_top_pages(spark, source, period)
    return feed.write_partitioned_csv(
        top_pages, new_shared_path(spark, "feed"), "TopPages", "brand"
    )


def exported_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Return every name the ad server has exported per placement, with its latest export time."""
    lines = parse_exports(Tables.of(spark, source).placement_exports).placements
    return lines.groupBy("placement_id", "placement").agg(
        count("*").alias("line_count"), F.max("exported_at").alias("last_exported_at")
    )


def export_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid and invalid line counts per export file, or the reason it was rejected."""
    return parse_exports(Tables.of(spark, source).placement_exports).outcomes
