"""Clean and combine archived monthly extracts of aggregated traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when

from sitetally.functions.figures import coalesce_zero, total
from sitetally.functions.text import coalesce_not_set
from sitetally.operators.lookups import filter_indexed_views

EXTRACT_TAGS = ("device", "medium", "source", "campaign", "ad_content")


def fill_extract_nulls(extracts: DataFrame) -> DataFrame:
    filled_tags = {tag: coalesce_not_set(tag) for tag in EXTRACT_TAGS}
    return extracts.withColumns({**filled_tags, "users": coalesce_zero("users")})


def get_base_extract(
    extracts: DataFrame, brands: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return deduplicated all-session extract rows for indexed views, with ``extra_columns``."""
    base_df = filter_indexed_views(
        fill_extract_nulls(extracts).where(col("min_depth") == 0), brands
    )
    return base_df.select(
        "row_id",
        "view_id",
        "device",
        "medium",
        "source",
        "ad_content",
        "sessions",
        "users",
        *extra_columns
    ).distinct()


def combine_extracts(
    extracts: DataFrame, brands: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Pivot the all-session and page-depth extracts into one row per view, month and ``tags``.

    A single conditional aggregation avoids a join per extract. ``kpi`` uses each view's own goal.
    """
    group_keys = ["view_id", "month_of_year", *tags]
    goal_completions = when(col("kpi_goal") == 4, col("goal4_completions"))
    depth = col("min_depth")
    return (
        fill_extract_nulls(extracts)
        .withColumnRenamed("year_month", "month_of_year")
        .join(brands.select("view_id", "kpi_goal"), "view_id")
        .withColumn("kpi", goal_completions.otherwise(col("goal16_completions")))
        .select("row_id", *group_keys, depth, "sessions", "users", "kpi")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            total("sessions", depth == 0).alias("sessions"),
            total("users", depth == 0).alias("uvs"),
            total("kpi", depth == 0).alias("kpi"),
            total("sessions", depth == 2).alias("pv2"),
            total("sessions", depth == 3).alias("pv3"),
            bool_or(depth == 0).alias("in_base_pull"),
        )
        .where("in_base_pull")
        .drop("in_base_pull")
    )
