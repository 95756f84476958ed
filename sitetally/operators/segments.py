"""Session exclusion rules and segment filters.

A session is *counted* if its view is in the brand index and none of its pageviews has a path that
contains the view's ``exclude_path``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, explode, lit, sequence

from sitetally.functions.text import contains_ignoring_case, matches_any_ignoring_case
from sitetally.functions.times import timestamp_ntz_lit
from sitetally.operators.joins import salted_join
from sitetally.operators.lookups import filter_indexed_views
from sitetally.operators.sessions import (
    LONG_SLOT_S,
    SESSION_KEY,
    SLOT_KEY,
    VISITOR_KEY,
    build_sessions,
    hit_fragments,
    is_goal,
    is_pageview,
    merge_fragments,
    assign_session_seq,
    time_slot,
)
from sitetally.periods import Period
from sitetally.sources.tables import Tables

# Mediums that identify paid display and video traffic.
PAID_MEDIA = ("display", "cpm", "video")


@dataclass(frozen=True)
class Segment:
    """Filter conditions combined with AND. String matching is unanchored and case-insensitive.

    ``matches`` maps columns to regular expressions, at least one of which must match; ``contains``
    maps columns to a literal substring; ``min_depth`` is the minimum pageview count per session.
    """

    matches: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    contains: Mapping[str, str] = field(default_factory=dict)
    min_depth: int = 0

    @property
    def columns(self) -> set[str]:
        return {*self.matches, *self.contains}

    def predicate(self) -> Column:
        conditions = [
            *(
                matches_any_ignoring_case(name, patterns)
                for name, patterns in self.matches.items()
            ),
            *(
                contains_ignoring_case(name, lit(text))
                for name, text in self.contains.items()
            ),
        ]
        if self.min_depth:
            conditions.append(col("page_depth") >= self.min_depth)
        return reduce(and_, conditions, lit(True))


def filter_by_period(
    df: DataFrame, period: Period | None, ts_col: str = "ts"
) -> DataFrame:
    """Filter to ``period`` with a predicate that is pushed down to the scan.

    Sessions never span two days, so the filter cannot split one.
    """
    if period is None:
        return df
    end_ts = datetime.combine(period.end, time.max)
    return df.where(
        col(ts_col).between(timestamp_ntz_lit(period.start), timestamp_ntz_lit(end_ts))
    )


def brand_hits(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Return hits with a visitor id in indexed views, flagged ``excluded`` and ``reached_kpi``."""
    is_excluded_path = contains_ignoring_case("page_path", col("exclude_path"))
    rules = brands.select("view_id", "kpi_goal", "exclude_path")
    salt_columns = ["visitor_id", time_slot(slot_s=LONG_SLOT_S)]
    return (
        salted_join(
            hits.where(col("visitor_id").isNotNull()), rules, "view_id", salt_columns
        )
        .withColumns(
            {
                "excluded": is_pageview() & is_excluded_path,
                "reached_kpi": is_goal() & (col("goal_no") == col("kpi_goal")),
            }
        )
        .drop("kpi_goal", "exclude_path")
    )


def brand_sessions(
    tables: Tables, tags: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    """Build sessions for indexed views, flagged ``excluded``, ``reached_kpi`` and ``is_new``.

    With a ``period``, only its hits are sessionized and ``session_seq`` is relative to it.
    Returning visitors are identified by the ``first_ts`` of stored visitors if available, or else
    by the visitor ids in earlier hits.
    """
    hits = brand_hits(tables.hits, tables.brands)
    visitors = tables.stored_visitors
    sessions = build_sessions(
        filter_by_period(hits, period), tags, distinct=tables.hits_are_distinct
    )
    is_first = col("session_seq") == 1
    if period is None:
        return sessions.withColumn("is_new", is_first)
    visitor_history = (
        hits if visitors is None else visitors.withColumnRenamed("first_ts", "ts")
    )
    prior_visitors = (
        visitor_history.where(col("ts") < timestamp_ntz_lit(period.start))
        .groupBy(*VISITOR_KEY)
        .agg(lit(True).alias("known"))
    )
    return (
        sessions.join(prior_visitors, list(VISITOR_KEY), "left")
        .withColumn("is_new", is_first & col("known").isNull())
        .drop("known")
    )


def indexed_sessions(
    tables: Tables, tags: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    """Return the stored sessions of indexed views, falling back to ``brand_sessions``."""
    stored_sessions = tables.stored_sessions
    if stored_sessions is None:
        return brand_sessions(tables, tags, period)
    if period is not None:
        stored_sessions = stored_sessions.where(period.holds(col("session_date")))
    return filter_indexed_views(stored_sessions, tables.brands).withColumn(
        "is_new", col("session_seq") == 1
    )


def counted_sessions(
    tables: Tables, tags: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    return indexed_sessions(tables, tags, period).where(~col("excluded"))


def propagate_exclusion(slots: DataFrame) -> DataFrame:
    """Flag all slots of a session as ``excluded`` if any of them is."""
    return slots.withColumn(
        "excluded", bool_or("excluded").over(Window.partitionBy(*SESSION_KEY))
    )


def counted_hits(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the hits of counted sessions, including duplicates.

    Only views with an ``exclude_path`` are sessionized, and the filter on their ids is pushed down
    to the scans. Hits from other views pass through without a shuffle.
    """
    exclusion_views = brands.where(col("exclude_path").isNotNull()).select("view_id")
    has_exclude_path = col("view_id").isin(
        [view_id for (view_id,) in exclusion_views.collect()]
    )
    candidate_hits = brand_hits(hits.where(has_exclude_path), brands).withColumn(
        "slot", time_slot()
    )
    slots = assign_session_seq(
        merge_fragments(hit_fragments(candidate_hits, (), "slot"), SLOT_KEY)
    )
    excluded_slots = propagate_exclusion(slots).where("excluded").select(*SLOT_KEY)
    included_hits = candidate_hits.join(
        excluded_slots, list(SLOT_KEY), "left_anti"
    ).drop("slot")
    return brand_hits(hits.where(~has_exclude_path), brands).unionByName(included_hits)


def drop_excluded_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add each hit's ``slot`` and drop hits that belong to ``sessions`` flagged ``excluded``."""
    slots = explode(sequence(time_slot(ts="start_ts"), time_slot(ts="end_ts"))).alias(
        "slot"
    )
    excluded_slots = sessions.where("excluded").select(*VISITOR_KEY, slots)
    return hits.withColumn("slot", time_slot()).join(
        excluded_slots, list(SLOT_KEY), "left_anti"
    )
