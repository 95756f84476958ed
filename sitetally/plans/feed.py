"""Build the website feed: overview, medium and top-pages sections for all brands in one schema."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitetally.operators.lookups import (
    catalog_by_view,
    filter_catalogued_pages,
    parent_links,
    with_brand,
)
from sitetally.operators.pageviews import count_pageviews, counted_pageviews
from sitetally.operators.reallocation import medium_grid
from sitetally.operators.relabelling import MediumRuleSet, relabel
from sitetally.periods import DEFAULT_PERIOD, Period
from sitetally.plans.reports import (
    REPORTS,
    compute_report_measures,
    materialize_shared_sessions,
)
from sitetally.runtime import (
    materialize,
    new_shared_path,
    releasing_intermediates,
    run_concurrently,
)
from sitetally.sources.outputs import OutputFolder
from sitetally.sources.tables import Source, Tables

# Feed columns in output order, mapped to the data type and CSV header the consumer expects.
LAYOUT = {
    "media_date": ("date", "MediaDate"),
    "brand": ("string", "Brand"),
    "data_type": ("string", "Data Type"),
    "category1": ("string", "Category1"),
    "category2": ("string", "Category2"),
    "category3": ("string", "Category3"),
    "visits": ("long", "Visits"),
    "bounces": ("long", "Bounces"),
    "visit_duration": ("long", "VisitDuration"),
    "unique_visitors_custom": ("long", "UniqueVisitorsCustom"),
    "new_visits": ("long", "NewVisits"),
    "returning_visits": ("long", "ReturningVisits"),
    "pageviews": ("long", "Pageviews"),
    "pageviews_custom_2p": ("long", "PageViewsCustom2P"),
    "pageviews_custom_3p": ("long", "PageViewsCustom3P"),
    "data_source_id": ("string", "DataSourceID"),
    "social_values": ("long", "SocialValues"),
    "category4": ("string", "Category4"),
    "page_path_visits": ("long", "PagePathVisits"),
}
HEADERS = {"parent": "Parent", **{name: header for name, (_, header) in LAYOUT.items()}}

# Identifiers the downstream consumer uses to distinguish this feed from others.
DATA_TYPE = "Website"
DATA_SOURCE_ID = "CWTest"


def conform_to_layout(
    df: DataFrame, brands: DataFrame, period: Period, **columns: Column
) -> DataFrame:
    """Project per-view rows onto the feed schema, filling missing columns with typed nulls."""
    columns = {
        "media_date": lit(period.start),
        "brand": col("brand"),
        "data_type": lit(DATA_TYPE),
        "data_source_id": lit(DATA_SOURCE_ID),
        **columns,
    }
    return with_brand(df, brands, "brand_name").select(
        [
            columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, (dtype, _) in LAYOUT.items()
        ]
    )


def overview_section(
    measures_df: DataFrame, tables: Tables, period: Period
) -> DataFrame:
    """Build one feed row per view and month from the overview report's measures."""
    return conform_to_layout(
        measures_df,
        tables.brands,
        period,
        category1=lit("Overview"),
        visits=col("sessions"),
        bounces=col("bounces"),
        visit_duration=col("session_duration"),
        unique_visitors_custom=col("uvs"),
        new_visits=col("new_users"),
        returning_visits=returning_users(),
        pageviews=col("pageviews"),
        pageviews_custom_2p=col("pv2"),
        pageviews_custom_3p=col("pv3"),
    )


def returning_users() -> Column:
    return col("uvs") - col("new_users")


def medium_section(measures_df: DataFrame, tables: Tables, period: Period) -> DataFrame:
    """Build one feed row per view, cleaned medium and device from the medium report's measures.

    Users are summed across report rows, so a visitor from two campaigns is counted twice.
    """
    relabelled_df = relabel(
        measures_df.withColumnRenamed("uvs", "users"), MediumRuleSet.of(tables)
    )
    return conform_to_layout(
        medium_grid(relabelled_df),
        tables.brands,
        period,
        category1=col("medium"),
        category2=col("device"),
        category3=lit("Medium"),
        visits=col("sessions"),
        unique_visitors_custom=col("users"),
    )


def top_pages_section(
    tables: Tables, period: Period, sessions: DataFrame | None = None
) -> DataFrame:
    """Build one feed row per view and catalog entry with at least one pageview."""
    page_key = ["view_id", "clean_url"]
    catalog_df = catalog_by_view(tables.page_catalog, tables.brands)
    pageviews_df = counted_pageviews(tables.hits, tables.brands, period, sessions)
    catalogued_df = filter_catalogued_pages(
        pageviews_df, tables.page_catalog, tables.brands
    )
    return conform_to_layout(
        count_pageviews(catalogued_df, page_key).join(catalog_df, page_key),
        tables.brands,
        period,
        category1=lit("Top Pages"),
        category2=col("title"),
        category3=col("clean_url"),
        pageviews=col("pageviews"),
    )


def build_feed(
    tables: Tables, period: Period, data_source_id: str = DATA_SOURCE_ID
) -> DataFrame:
    """Build all three sections for all brands. Views sharing a display name are not merged."""
    reports = REPORTS["overview"], REPORTS["medium"]
    sessions_df = materialize_shared_sessions(tables, period, reports)
    overview_df, medium_df = (
        compute_report_measures(tables, report, period, sessions_df)
        for report in reports
    )

    def build_other_sections() -> DataFrame:
        top_pages_df = top_pages_section(tables, period, sessions_df)
        return materialize(
            overview_section(overview_df, tables, period).unionByName(top_pages_df)
        )

    medium_section_df, other_sections_df = run_concurrently(
        tables.spark,
        lambda: medium_section(medium_df, tables, period),
        build_other_sections,
    )
    return other_sections_df.unionByName(medium_section_df).withColumn(
        "data_source_id", lit(data_source_id)
    )


def join_parents(feed: DataFrame, brand_links: DataFrame) -> DataFrame:
    """Join the feed to parent groups, emitting each row once per ``parent`` of its brand."""
    links_df = parent_links(brand_links).withColumnRenamed("brand_name", "brand")
    return feed.join(links_df, "brand").select("parent", *feed.columns)


def write_partitioned_csv(
    df: DataFrame,
    folder: str,
    name: str,
    partition_col: str,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Write feed rows as CSV partitioned by ``partition_col``, then read back all partitions."""
    output_folder = OutputFolder(df.sparkSession, folder)
    with output_folder.replacing([name]) as staging:
        staging.write(name, df, HEADERS, only, partition_col, split=True)
    return output_folder.read(name, df.schema, HEADERS)


@releasing_intermediates()
def write_feed(
    tables: Tables,
    period: Period,
    folder: str,
    brands: Iterable[str] | None = None,
    *,
    placements: DataFrame | None = None,
    by_parent: bool = False,
    data_source_id: str = DATA_SOURCE_ID,
) -> DataFrame:
    """Write a period's feed as CSV, overwriting any previous output, and read it back.

    Writes one partition per display name at ``<folder>/Website-<start>-<end>/name=<name>``, or with
    ``by_parent`` one per parent group under ``Parents-<start>-<end>``. ``placements`` overrides the
    stored lookup table, for example to use a fresh export.

    If ``brands`` is given, only partitions containing those brand labels are overwritten. Each is
    rewritten in full, including any other views in the same partition.
    """
    if placements is not None:
        tables = tables.replacing(placements=placements)
    partitions = None
    if brands is not None:
        partitions, brand_labels = _outputs_of(tables, set(brands), by_parent)
        tables = tables.for_brands(brand_labels)
    feed_df = build_feed(tables, period, data_source_id)
    if not by_parent:
        return write_partitioned_csv(
            feed_df, folder, period.label(DATA_TYPE), "brand", partitions
        )
    parent_feed_df = join_parents(feed_df, tables.brand_links)
    if partitions is not None:
        parent_feed_df = parent_feed_df.where(col("parent").isin(partitions))
    return write_partitioned_csv(
        parent_feed_df, folder, period.label("Parents"), "parent", partitions
    )


def _outputs_of(
    tables: Tables, brand_labels: set[str], by_parent: bool
) -> tuple[set[str], set[str]]:
    """Return the output partitions containing ``brand_labels``, and all brand labels in them."""
    views_df = tables.brands.select("brand", "brand_name")
    if by_parent:
        views_df = views_df.join(parent_links(tables.brand_links), "brand_name").select(
            "brand", "parent"
        )
    memberships = views_df.collect()
    partitions = {
        partition for label, partition in memberships if label in brand_labels
    }
    return partitions, {
        label for label, partition in memberships if partition in partitions
    }


def website_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Write the default period's feed per brand and return its rows."""
    return write_feed(
        Tables.of(spark, source), DEFAULT_PERIOD, new_shared_path(spark, "feed")
    )


def feed_by_parent(spark: SparkSession, source: Source) -> DataFrame:
    """Write the default period's feed per parent group and return its rows."""
    folder = new_shared_path(spark, "feed")
    return write_feed(Tables.of(spark, source), DEFAULT_PERIOD, folder, by_parent=True)


def feed_overview(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the overview section: site totals with new and returning visitors."""
    tables = Tables.of(spark, source)
    return overview_section(
        compute_report_measures(tables, REPORTS["overview"], period), tables, period
    )


def feed_medium(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the medium section: sessions and users by cleaned medium and device."""
    tables = Tables.of(spark, source)
    return medium_section(
        compute_report_measures(tables, REPORTS["medium"], period), tables, period
    )


def feed_top_pages(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top-pages section: pageviews of curated pages with their catalog titles."""
    return top_pages_section(Tables.of(spark, source), period)
