"""Analyses of ad delivery and the resulting site traffic and conversions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    struct,
    try_divide,
)

from sitetally.functions.figures import total, totals
from sitetally.functions.text import is_digits, matches
from sitetally.operators.ad_lines import get_latest_ad_lines
from sitetally.operators.lookups import with_brand, with_indication, with_placement
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.segments import counted_sessions
from sitetally.sources.tables import Source, Tables

# Candidate regexes for identifying video and banner formats from placement names.
FORMAT_PATTERNS = ("Skippable|NonSkip|Video", "[Vv]ideo", "[0-9]+x[0-9]+", "(15|30)s")
UNMATCHED = "(unmatched)"


def placement_pattern_preview(
    spark: SparkSession, source: Source, patterns: Sequence[str] = FORMAT_PATTERNS
) -> DataFrame:
    """Count the placements, impressions and clicks matched by each placement name regex, per brand."""
    if not patterns:
        raise ValueError("give at least one pattern to try")
    tables = Tables.of(spark, source)
    ad_measures = ("ad_impressions", "ad_clicks")
    placement_totals = (
        get_latest_ad_lines(tables.ad_stats, "placement_id")
        .groupBy("view_id", "placement_id")
        .agg(*totals(*ad_measures))
    )
    pattern_matches = [
        struct(
            lit(pattern).alias("name_pattern"),
            matches("placement", pattern).alias("found"),
        )
        for pattern in dict.fromkeys(patterns)
    ]
    preview = (
        with_placement(placement_totals, tables.placements, "placement_id")
        .select("*", inline(array(*pattern_matches)))
        .groupBy("view_id", "name_pattern")
        .agg(
            count_if("found").alias("placement_count"),
            *(total(name, col("found")).alias(name) for name in ad_measures),
        )
    )
    return with_brand(preview, tables.brands)


def placement_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report ad delivery and the resulting sessions per placement and month."""
    tables = Tables.of(spark, source)
    group_cols = ["view_id", "month_of_year", "placement_id"]
    ad_measures = ("ad_impressions", "ad_clicks")
    site_measures = ("sessions", "bounces", "kpi")
    ad_lines = with_calendar(
        get_latest_ad_lines(tables.ad_stats, "placement_id"), "stat_date"
    )
    ad_sessions = (
        with_calendar(counted_sessions(tables, ["ad_content"]))
        .where(is_digits("ad_content"))
        .withColumnRenamed("ad_content", "placement_id")
    )
    combined_totals = (
        ad_lines.where(col("placement_id").isNotNull())
        .select(*group_cols, *ad_measures)
        .unionByName(
            aggregate_measures(ad_sessions, group_cols, site_measures),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols)
        .agg(*totals(*ad_measures, *site_measures))
    )
    performance = with_placement(
        combined_totals, tables.placements, "placement_id"
    ).select(
        *group_cols,
        "placement",
        *ad_measures,
        *site_measures,
        try_divide("ad_clicks", "ad_impressions").alias("click_rate"),
        try_divide("sessions", "ad_clicks").alias("arrival_rate"),
        try_divide("kpi", "sessions").alias("kpi_rate"),
    )
    return with_brand(performance, tables.brands)


def indication_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly traffic and KPI rate per product line, matching campaigns case-insensitively."""
    tables = Tables.of(spark, source)
    brands = tables.brands.where("use_indication")
    sessions = with_calendar(
        counted_sessions(tables.replacing(brands=brands), ["campaign"])
    )
    visitor_totals = aggregate_measures(
        sessions.withColumn("campaign", lower("campaign")),
        ["visitor_id", "view_id", "month_of_year", "campaign"],
        ["sessions", "pv2", "kpi"],
    )
    performance = (
        with_indication(visitor_totals, brands, tables.indications)
        .fillna({"indication": UNMATCHED})
        .groupBy("view_id", "month_of_year", "indication")
        .agg(
            count_distinct("campaign").alias("campaigns"),
            *totals("sessions"),
            count_distinct("visitor_id").alias("uvs"),
            *totals("pv2", "kpi"),
        )
        .withColumn("kpi_rate", col("kpi") / col("sessions"))
    )
    return with_brand(performance, brands)
