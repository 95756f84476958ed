"""Deduplicate ad server delivery lines, whose corrections arrive as later versions of a line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

LINE_COLUMNS = (
    "view_id",
    "stat_date",
    "placement_id",
    "site_placement",
    "medium",
    "ad_clicks",
    "ad_impressions",
)
DELIVERY = ("ad_clicks", "ad_impressions")


def latest_version(*columns: str) -> Column:
    """Aggregate to a struct of ``loaded_at`` and ``columns`` from a line's latest version."""
    return F.max(struct("loaded_at", *columns))


def get_latest_ad_lines(ad_stats: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each line, with its view, date, metrics and extra ``columns``.

    A correction may change any column, so apply filters after this step.
    """
    selected_columns = dict.fromkeys(["view_id", "stat_date", *DELIVERY, *columns])
    return (
        ad_stats.groupBy("stat_id")
        .agg(latest_version(*selected_columns).alias("line"))
        .select("stat_id", "line.*")
    )
