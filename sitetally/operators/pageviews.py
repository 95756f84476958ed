"""Pageview counts and page sequences for counted sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sitetally.functions.text import clean_url, coalesce_not_set
from sitetally.operators.measures import with_calendar
from sitetally.operators.segments import (
    brand_hits,
    counted_hits,
    filter_by_period,
    drop_excluded_hits,
    propagate_exclusion,
)
from sitetally.operators.sequences import sequence_hits
from sitetally.operators.sessions import (
    SLOT_KEY,
    VISITOR_KEY,
    deduplicate_hits,
    is_pageview,
    session_slots,
)
from sitetally.periods import Period


def counted_pageviews(
    hits: DataFrame,
    brands: DataFrame,
    period: Period | None = None,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Return counted pageviews, including duplicates, with page and time dimensions added.

    If the period's ``sessions`` are provided, hits are scanned once and not sessionized again.
    """
    hits = filter_by_period(hits, period)
    if sessions is None:
        included_hits = counted_hits(hits, brands)
    else:
        included_hits = drop_excluded_hits(brand_hits(hits, brands), sessions)
    return with_calendar(included_hits.where(is_pageview()), "ts").withColumns(
        {
            "page": coalesce_not_set("page_path"),
            "page_title": coalesce_not_set("page_title"),
            "clean_url": clean_url("page_path"),
        }
    )


def count_pageviews(pageviews: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    # If the rows were joined by slot, reuse the join's partitioning for deduplication.
    columns = (
        dict.fromkeys([*group_keys, *SLOT_KEY])
        if "slot" in pageviews.columns
        else group_keys
    )
    return (
        deduplicate_hits(pageviews, *columns)
        .groupBy(*group_keys)
        .agg(count("*").alias("pageviews"))
    )


def page_sequence(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each counted pageview with its session, position, time on page and next page."""
    hits = brand_hits(hits, brands).withColumn("page_path", clean_url("page_path"))
    slots = propagate_exclusion(session_slots(hits)).where(~col("excluded"))
    pageviews = deduplicate_hits(
        hits.where(is_pageview()), *VISITOR_KEY, "ts", "hit_type", "page_path"
    )
    return sequence_hits(pageviews, slots).select(
        *VISITOR_KEY,
        "session_seq",
        "page_seq",
        "page_s",
        col("page_path").alias("clean_url"),
        col("next_page_path").alias("next_url"),
    )
