"""Sessionize raw hits.

A session is a sequence of one visitor's hits in one view; it ends at midnight or at a gap longer
than the timeout. Sorting each visitor's hits would send a bot's whole history to one task, so the
work is done on *fragments*: partial session aggregates that can be merged by further aggregation.

1. Each hit is a fragment. Hits in one five-minute *slot* always share a session, so they are
   pre-aggregated before the shuffle, leaving at most 288 rows per visitor per day. When hits are
   not joined back to their slots, slots are as long as the timeout allows, up to half an hour. Hits
   from oversized input splits are first repartitioned into smaller tasks.
2. A window over each visitor's slots finds the gaps and numbers the sessions.
3. The slots of each session are merged, reusing the window's partitioning.

A complete session is also a fragment, which is how late-arriving hits merge into stored sessions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    flatten,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from sitetally.functions.figures import coalesce_zero
from sitetally.functions.text import coalesce_not_set
from sitetally.functions.times import seconds_between, floor_to_seconds
from sitetally.sources.task_sizes import (
    repartition_for_dedup,
    repartition_for_aggregation,
)

TIMEOUT_S = 1800
SLOT_S = 300
LONG_SLOT_S = 1800

# visitor_id comes first because Spark's sorts compare the first key fastest.
VISITOR_KEY = ("visitor_id", "view_id")
SLOT_KEY = (*VISITOR_KEY, "slot")
SESSION_KEY = (*VISITOR_KEY, "session_seq")

# Attributes that a session inherits from its first hit.
TAGS = ("medium", "source", "campaign", "keyword", "ad_content", "device")

# Optional boolean columns on hits; a flag is true for a session if it is true for any of its hits.
FLAGS = ("excluded", "reached_kpi")

MERGE_AGGREGATES = {
    "start_ts": F.min,
    "end_ts": F.max,
    "first_page_ts": F.min,
    "last_page_ts": F.max,
    "hit_count": F.sum,
    "page_depth": F.sum,
    "first_hit": F.min,
    "first_page": F.min,
    "goals": lambda goals: array_distinct(flatten(collect_set(goals))),
    **dict.fromkeys(FLAGS, bool_or),
}


def is_pageview() -> Column:
    return col("hit_type") == "pageview"


def is_goal() -> Column:
    """Match goal hits with a non-null ``goal_no``; ``goal_no`` is ignored on other hit types."""
    return (col("hit_type") == "goal") & col("goal_no").isNotNull()


def deduplicate_hits(hits: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate hits, selecting only ``hit_id`` and ``columns`` to minimize the shuffle."""
    return repartition_for_dedup(hits.select("hit_id", *columns)).distinct()


def time_slot(
    timeout_s: int = TIMEOUT_S, ts: str = "ts", slot_s: int = SLOT_S
) -> Column:
    """Return the slot of ``ts``. Slots divide a day evenly and no session can time out within one."""
    if timeout_s < 0:
        raise ValueError("the session timeout cannot be negative")
    slot_length_s = max(
        n for n in range(1, min(slot_s, timeout_s + 1) + 1) if slot_s % n == 0
    )
    return floor(floor_to_seconds(col(ts)) / slot_length_s).alias("slot")


def hit_fragments(
    hits: DataFrame, tags: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Convert each row to a single-hit fragment."""
    page_ts = when(is_pageview(), col("ts"))
    return hits.select(
        *VISITOR_KEY,
        *extra_cols,
        col("ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        page_ts.alias("first_page_ts"),
        page_ts.alias("last_page_ts"),
        lit(1).cast("long").alias("hit_count"),
        is_pageview().cast("long").alias("page_depth"),
        struct("ts", "hit_id", *tags).alias("first_hit"),
        when(is_pageview(), struct("ts", "hit_id", "page_path")).alias("first_page"),
        when(is_goal(), array("goal_no")).alias("goals"),
        *(flag for flag in FLAGS if flag in hits.columns),
    )


def merge_fragments(
    fragments: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge fragments by ``keys``, adding any ``extra_aggs``. The optimizer prunes unused aggregates."""
    agg_cols = [name for name in fragments.columns if name in MERGE_AGGREGATES]
    return fragments.groupBy(*keys).agg(
        *(MERGE_AGGREGATES[name](name).alias(name) for name in agg_cols), *extra_aggs
    )


def slot_fragments(
    hits: DataFrame,
    tags: Sequence[str] = (),
    timeout_s: int = TIMEOUT_S,
    distinct: bool = False,
    slot_s: int = SLOT_S,
) -> DataFrame:
    """Aggregate raw hits into one fragment per visitor, view and slot, counting duplicates once.

    Duplicates only affect ``hit_count`` and ``page_depth``. Instead of shuffling full rows to
    deduplicate, a pass over a few numeric columns finds the duplicates and subtracts them. Set
    ``distinct`` to skip that pass when the hits are already deduplicated.
    """
    slot = time_slot(timeout_s, slot_s=slot_s)
    hits = hits.where(col("visitor_id").isNotNull()).withColumn("slot", slot)
    repartitioned = repartition_for_aggregation(hits, *SLOT_KEY)
    if distinct:
        # Grouping by the exact repartition columns would stop Spark from splitting a skewed partition.
        return merge_fragments(hit_fragments(repartitioned, tags, slot), SLOT_KEY)
    fragments = hit_fragments(repartitioned, tags, "slot")
    count_delta = 1 - col("count")
    corrections = (
        repartition_for_dedup(
            hits.select("hit_id", *SLOT_KEY, is_pageview().cast("long").alias("pages"))
        )
        .groupBy("hit_id", *SLOT_KEY, "pages")
        .count()
        .where(count_delta < 0)
        .select(
            *SLOT_KEY,
            count_delta.alias("hit_count"),
            (count_delta * col("pages")).alias("page_depth"),
        )
    )
    return merge_fragments(
        fragments.unionByName(corrections, allowMissingColumns=True), SLOT_KEY
    )


def assign_session_seq(
    fragments: DataFrame,
    timeout_s: int | Column = TIMEOUT_S,
    partition_cols: Sequence[str] = VISITOR_KEY,
) -> DataFrame:
    """Add ``session_seq``, numbering each visitor's sessions from 1. Fragments may overlap."""
    visitor_window = Window.partitionBy(*partition_cols).orderBy("start_ts")
    start = col("start_ts")
    last_seen = col("last_seen")
    is_same_session = (to_date(last_seen) == to_date(start)) & (
        seconds_between(last_seen, start) <= timeout_s
    )
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fragments.withColumn("last_seen", F.max("end_ts").over(preceding_window))
        .withColumn(
            "session_seq",
            F.sum(when(is_same_session, 0).otherwise(1)).over(visitor_window),
        )
        .drop("last_seen")
    )


def session_slots(
    hits: DataFrame, tags: Sequence[str] = (), timeout_s: int = TIMEOUT_S
) -> DataFrame:
    """Aggregate raw hits into slots and assign each slot its ``session_seq``."""
    return assign_session_seq(slot_fragments(hits, tags, timeout_s), timeout_s)


def flatten_sessions(merged_fragments: DataFrame) -> DataFrame:
    """Flatten fully merged session fragments into top-level columns."""
    tags = [
        tag
        for tag in merged_fragments.schema["first_hit"].dataType.names
        if tag in TAGS
    ]
    return merged_fragments.withColumns(
        {
            "session_date": to_date("start_ts"),
            **{tag: coalesce_not_set(f"first_hit.{tag}") for tag in tags},
            "landing_page": coalesce_not_set("first_page.page_path"),
            "duration_s": seconds_between(col("start_ts"), col("end_ts")),
            "page_s": coalesce_zero(
                seconds_between(col("first_page_ts"), col("last_page_ts"))
            ),
            "timed_pages": greatest(col("page_depth") - 1, lit(0)),
            "goals": sort_array("goals"),
            "first_hit_id": col("first_hit.hit_id"),
            "first_page_id": col("first_page.hit_id"),
        }
    ).drop("first_hit", "first_page")


def session_fragments(sessions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert sessions back to fragments so more hits can be merged in; inverts ``flatten_sessions``."""
    tags = [tag for tag in sessions.columns if tag in TAGS]
    first_hit = struct(
        col("start_ts").alias("ts"), col("first_hit_id").alias("hit_id"), *tags
    )
    first_page = struct(
        col("first_page_ts").alias("ts"),
        col("first_page_id").alias("hit_id"),
        col("landing_page").alias("page_path"),
    )
    return sessions.select(
        *VISITOR_KEY,
        *extra_cols,
        *(name for name in sessions.columns if name in MERGE_AGGREGATES),
        first_hit.alias("first_hit"),
        when(col("page_depth") > 0, first_page).alias("first_page"),
    )


def build_sessions(
    hits: DataFrame,
    tags: Sequence[str] = TAGS,
    timeout_s: int = TIMEOUT_S,
    distinct: bool = False,
) -> DataFrame:
    """Aggregate raw hits into one row per session. Pass only the needed ``tags`` to reduce shuffle size."""
    slots = assign_session_seq(
        slot_fragments(hits, tags, timeout_s, distinct, LONG_SLOT_S), timeout_s
    )
    return flatten_sessions(merge_fragments(slots, SESSION_KEY))


def goal_list() -> Column:
    """Format a session's goals as a comma-separated string, such as ``4,16``."""
    return array_join(col("goals").cast("array<string>"), ",")
