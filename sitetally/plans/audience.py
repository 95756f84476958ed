"""Exact distinct visitor counts by time window, cohort, brand and parent group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from sitetally.functions.figures import total, totals
from sitetally.operators.calendars import fill_missing_days, get_date_range
from sitetally.operators.lookups import parent_links, with_brand
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.segments import counted_hits, counted_sessions
from sitetally.operators.sessions import VISITOR_KEY
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables

ALL = "(all)"

# Grouping columns for each level of the parent rollup, in addition to the parent.
ROLLUP_LEVELS = {
    "brand_month": ("brand_name", "month_of_year"),
    "brand": ("brand_name",),
    "parent_month": ("month_of_year",),
    "parent": (),
}


def rolling_active_users(
    spark: SparkSession, source: Source, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct visitors per brand over the trailing windows ending on each day.

    A visit keeps its visitor active until the window expires or the next visit occurs. Each visit
    emits +1 on its date and -1 on its expiry date, so a running sum gives the exact count without
    exploding the visit into one row per day of the window.
    """
    tables = Tables.of(spark, source)
    day = col("report_day")
    uv_columns = [f"uvs_{days}d" for days in window_days]
    next_visit = lead(day).over(Window.partitionBy(*VISITOR_KEY).orderBy(day))
    expiry_dates = [least(date_add(day, days), "next_visit") for days in window_days]
    is_visit = col("kind") == 0
    daily_deltas = materialize(
        counted_hits(tables.hits, tables.brands)
        .select(*VISITOR_KEY, to_date("ts").alias("report_day"))
        .distinct()
        .withColumn("next_visit", next_visit)
        .select(
            "view_id", posexplode(array(day, *expiry_dates)).alias("kind", "report_day")
        )
        .groupBy("view_id", day)
        .agg(
            count_if(is_visit).alias("visits"),
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(uv_columns, 1)
            ),
        )
    )
    period = get_date_range(daily_deltas.where(col("visits") > 0), "report_day")
    running_window = Window.partitionBy("view_id").orderBy(day)
    active_users = fill_missing_days(
        daily_deltas, ["view_id"], "report_day", period
    ).select(
        "view_id",
        day,
        *(
            F.sum(col("visits") - col(name)).over(running_window).alias(name)
            for name in uv_columns
        ),
    )
    return with_brand(active_users, tables.brands)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and KPI-converting users per week for each weekly cohort of new users."""
    tables = Tables.of(spark, source)
    sessions = counted_sessions(tables)
    weekly_activity = aggregate_measures(
        sessions.withColumn("week", trunc("session_date", "week")),
        [*VISITOR_KEY, "week"],
        ["new_users", "kpi"],
    )
    cohort_week = F.max(when(col("new_users") > 0, col("week")))
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("view_id", "cohort_week")
    )
    retention = (
        weekly_activity.withColumn(
            "cohort_week", cohort_week.over(Window.partitionBy(*VISITOR_KEY))
        )
        .where(col("cohort_week").isNotNull())
        .groupBy("view_id", "cohort_week", week_no.alias("week_no"))
        .agg(
            count("*").alias("active_users"),
            count_if(col("kpi") > 0).alias("kpi_users"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "view_id",
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "kpi_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
    return with_brand(retention, tables.brands)


def brand_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the visitors shared by each pair of brands.

    Visitors are pre-aggregated by the set of views they visited. Each set is bounded by the size of
    the brand index and is exploded once, regardless of its visitor count.
    """
    tables = Tables.of(spark, source)
    brand_labels = tables.brands.select("view_id", "brand")
    # A view's overlap with itself is the size of its audience.
    audience_size = F.max(when(col("view_a") == col("view_b"), col("shared_uvs")))
    union_size = col("uvs_a") + col("uvs_b") - col("shared_uvs")
    return (
        counted_hits(tables.hits, tables.brands)
        .groupBy("visitor_id")
        .agg(sort_array(collect_set("view_id")).alias("views"))
        .groupBy("views")
        .count()
        .withColumn("view_a", explode("views"))
        .withColumn("view_b", explode("views"))
        .groupBy("view_a", "view_b")
        .agg(total("count").alias("shared_uvs"))
        .withColumn("uvs_a", audience_size.over(Window.partitionBy("view_a")))
        .withColumn("uvs_b", audience_size.over(Window.partitionBy("view_b")))
        .join(brand_labels.toDF("view_a", "brand_a"), "view_a")
        .join(brand_labels.toDF("view_b", "brand_b"), "view_b")
        .where(col("brand_a") < col("brand_b"))
        .select("brand_a", "brand_b", "uvs_a", "uvs_b", "shared_uvs")
        .withColumn("jaccard", col("shared_uvs") / union_size)
    )


def parent_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up totals by parent group, brand and month, deduplicating visitors at each level."""
    tables = Tables.of(spark, source)
    sessions = with_calendar(counted_sessions(tables))
    visitors = aggregate_measures(
        sessions, [*VISITOR_KEY, "month_of_year"], ["sessions", "pageviews", "kpi"]
    )
    dimensions = ROLLUP_LEVELS["brand_month"]
    levels = [
        struct(
            lit(level).alias("rollup_level"),
            "parent",
            *(
                (col(name) if name in group_keys else lit(ALL)).alias(name)
                for name in dimensions
            ),
        )
        for level, group_keys in ROLLUP_LEVELS.items()
    ]
    return (
        visitors.join(tables.brands, "view_id")
        .join(parent_links(tables.brand_links), "brand_name")
        .select(inline(array(*levels)), "visitor_id", "sessions", "pageviews", "kpi")
        .groupBy("rollup_level", "parent", *dimensions)
        .agg(
            *totals("sessions"),
            count_distinct("visitor_id").alias("uvs"),
            *totals("pageviews", "kpi"),
        )
    )
