"""Page traffic, engagement and navigation graph analyses, keyed by clean URL."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    struct,
    when,
)

from sitetally.functions.figures import coalesce_zero, totals
from sitetally.functions.text import HOME_PAGE, clean_url
from sitetally.functions.times import month_index
from sitetally.operators.graphs import (
    EDGES_PER_SALT_BUCKET,
    compute_shortest_paths,
    solve_weighted_sums,
)
from sitetally.operators.joins import with_share
from sitetally.operators.lookups import with_brand, with_title
from sitetally.operators.measures import aggregate_measures
from sitetally.operators.pageviews import (
    count_pageviews,
    counted_pageviews,
    page_sequence,
)
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sessions import is_pageview
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables

PAGE_KEY = ["view_id", "clean_url"]


def clean_url_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return pageviews, raw path variant count and most frequent title per view and clean URL."""
    pageviews_df = Tables.of(spark, source).hits.where(is_pageview())
    path_keys = [*PAGE_KEY, "page_path"]
    title_keys = [*PAGE_KEY, "page_title"]
    title_sort_key = struct(-col("pageviews"), "page_title")
    return (
        count_pageviews(pageviews_df, ["view_id", "page_path", "page_title"])
        .withColumn("clean_url", clean_url("page_path"))
        .groupingSets([path_keys, title_keys], *path_keys, "page_title")
        .agg(*totals("pageviews"), (grouping("page_title") == 1).alias("by_path"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.sum(when(col("by_path"), col("pageviews"))).alias("pageviews"),
            count("page_path").alias("variants"),
            F.min(when(col("page_title") != "", title_sort_key))["page_title"].alias(
                "clean_title"
            ),
        )
    )


def catalog_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each brand's catalog with its traffic, marking pages listed, unvisited or unlisted."""
    tables = Tables.of(spark, source)
    visited_df = count_pageviews(
        counted_pageviews(tables.hits, tables.brands), PAGE_KEY
    )
    catalog_df = tables.page_catalog.dropna(subset="clean_url").withColumn(
        "catalog_rows", lit(1)
    )
    status = (
        when(col("pageviews") == 0, "unvisited")
        .when(col("catalog_rows") == 0, "unlisted")
        .otherwise("listed")
    )
    return (
        visited_df.join(tables.brands.select("view_id", "brand_name"), "view_id")
        .unionByName(catalog_df, allowMissingColumns=True)
        .groupBy("brand_name", "clean_url")
        .agg(*totals("pageviews", "catalog_rows"))
        .select(
            "brand_name",
            "clean_url",
            status.alias("status"),
            "pageviews",
            "catalog_rows",
        )
    )


def top_pages_ranked(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return each brand's most viewed pages per month, with their share, title and previous rank.

    Avoids a full sort of each brand's pages: the rank filter lets every task keep a local top N,
    and the previous rank is computed by counting the pages that ranked higher the month before.
    """
    tables = Tables.of(spark, source)
    month_keys = ["view_id", "month"]
    pages_df = materialize(
        count_pageviews(
            counted_pageviews(tables.hits, tables.brands), [*PAGE_KEY, "month_of_year"]
        )
    ).withColumn("month", month_index(col("month_of_year")))
    rank_window = Window.partitionBy(*month_keys).orderBy(
        desc("pageviews"), "clean_url"
    )
    top_pages_df = pages_df.withColumn(
        "page_rank", row_number().over(rank_window)
    ).where(col("page_rank") <= top)

    sort_key = struct((-col("pageviews")).alias("behind"), "clean_url")
    previous_month_df = pages_df.select(
        *PAGE_KEY, (col("month") + 1).alias("month"), sort_key.alias("standing")
    )
    comparison_df = previous_month_df.select(
        *month_keys, col("standing").alias("rival")
    )
    previous_ranks_df = (
        previous_month_df.join(top_pages_df, [*month_keys, "clean_url"], "left_semi")
        .join(comparison_df, month_keys)
        .groupBy(*month_keys, "clean_url")
        .agg(count_if(col("rival") <= col("standing")).alias("previous_rank"))
    )
    monthly_totals_df = pages_df.groupBy(*month_keys).agg(
        F.sum("pageviews").alias("all_views")
    )
    ranked_df = top_pages_df.join(monthly_totals_df, month_keys).join(
        previous_ranks_df, [*month_keys, "clean_url"], "left"
    )
    return with_brand(
        with_title(ranked_df, tables.page_catalog, tables.brands), tables.brands
    ).select(
        "brand",
        "month_of_year",
        col("page_rank").cast("long"),
        "clean_url",
        "title",
        "pageviews",
        (col("pageviews") / col("all_views")).alias("share"),
        "previous_rank",
    )


def page_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and unique pageviews, entrances, exits and mean time on page for each page."""
    tables = Tables.of(spark, source)
    measures_df = (
        page_sequence(tables.hits, tables.brands)
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("pageviews"),
            count_distinct("visitor_id", "session_seq").alias("unique_pageviews"),
            count_if(col("page_seq") == 1).alias("entrances"),
            count_if(col("page_s").isNull()).alias("exits"),
            coalesce_zero(avg("page_s")).alias("avg_time_on_page"),
        )
    )
    return with_brand(measures_df, tables.brands)


def landing_page_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bounce rate, KPI rate and exact median duration per landing page and device.

    The median uses a duration histogram, whose size per group is bounded by the seconds in a day.
    """
    tables = Tables.of(spark, source)
    group_keys = ["view_id", "landing_url", "device"]
    sessions_df = counted_sessions(tables, ["device"])
    landings_df = sessions_df.withColumn("landing_url", clean_url("landing_page"))
    window = Window.partitionBy(*group_keys)
    histogram_df = aggregate_measures(
        landings_df,
        [*group_keys, "duration_s"],
        ["sessions", "new_users", "bounces", "kpi"],
    ).withColumn(
        "past_half",
        2 * F.sum("sessions").over(window.orderBy("duration_s"))
        - F.sum("sessions").over(window),
    )
    lower_median = F.min(when(col("past_half") >= 0, col("duration_s")))
    upper_median = F.min(when(col("past_half") > 0, col("duration_s")))
    measures_df = histogram_df.groupBy(*group_keys).agg(
        *totals("sessions", "new_users"),
        (F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
        (F.sum("kpi") / F.sum("sessions")).alias("kpi_rate"),
        ((lower_median + upper_median) / 2).alias("median_duration"),
    )
    return with_brand(measures_df, tables.brands)


def page_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count page transitions within sessions, with each one's share of its source page's total."""
    tables = Tables.of(spark, source)
    transitions_df = materialize(
        page_sequence(tables.hits, tables.brands)
        .where(col("next_url").isNotNull())
        .groupBy(
            "view_id",
            col("clean_url").alias("from_url"),
            col("next_url").alias("to_url"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("visitor_id", "session_seq").alias("sessions"),
        )
    )
    return with_brand(
        with_share(transitions_df, ["view_id", "from_url"], "moves"), tables.brands
    )


def page_importance(
    spark: SparkSession,
    source: Source,
    damping: float = 0.85,
    lane_edges: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute PageRank on each site's navigation graph, weighted by transition count.

    Teleportation is uniform over all pages, including from dangling nodes. The scores are therefore
    the solution of ``x = 1 + damping * inflow``, normalized to sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    tables = Tables.of(spark, source)
    transitions_df = _count_page_transitions(tables).where(col("src") != col("dst"))
    pages_df = transitions_df.select(
        "view_id", explode(array("src", "dst")).alias("node")
    ).distinct()
    edges_df = with_share(transitions_df.hint("merge"), ["view_id", "src"], "moves")
    raw_scores_df = solve_weighted_sums(
        pages_df.withColumn("seed", lit(1)),
        edges_df.withColumn("weight", damping * col("share")),
        lane_edges,
    )
    scores_df = with_share(raw_scores_df, ["view_id"], "value").select(
        "view_id", col("node").alias("clean_url"), col("share").alias("score")
    )
    return with_brand(scores_df, tables.brands)


def page_click_distance(
    spark: SparkSession, source: Source, lane_edges: int = EDGES_PER_SALT_BUCKET
) -> DataFrame:
    """Return each page's shortest observed click distance from the home page and its predecessor."""
    tables = Tables.of(spark, source)
    transitions_df = _count_page_transitions(tables)
    edges_df = transitions_df.where(col("src") != col("dst"))
    pages_df = transitions_df.select("view_id", col("src").alias("node")).distinct()
    distances_df = compute_shortest_paths(
        pages_df.withColumn("seed", when(col("node") == HOME_PAGE, 0)),
        edges_df.withColumn("weight", lit(1)),
        lane_edges,
    ).select(
        "view_id", col("node").alias("src"), col("value").cast("int").alias("distance")
    )
    predecessors_df = (
        edges_df.join(distances_df, ["view_id", "src"])
        .withColumns({"clean_url": col("dst"), "distance": col("distance") + 1})
        .groupBy(*PAGE_KEY, "distance")
        .agg(F.min("src").alias("via_url"))
    )
    pages_df = distances_df.withColumnRenamed("src", "clean_url")
    return with_brand(
        pages_df.join(predecessors_df, [*PAGE_KEY, "distance"], "left"), tables.brands
    )


def _count_page_transitions(tables: Tables) -> DataFrame:
    """Count transitions from page ``src`` to page ``dst``, which is null for session exits."""
    return materialize(
        page_sequence(tables.hits, tables.brands)
        .groupBy("view_id", col("clean_url").alias("src"), col("next_url").alias("dst"))
        .agg(count("*").alias("moves"))
    )
