"""Session engagement analyses: hit sequences, segments, goals and funnels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, explode, lit, when

from sitetally.functions.text import clean_url, coalesce_not_set
from sitetally.functions.times import seconds_between
from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.segments import (
    Segment,
    brand_hits,
    indexed_sessions,
    drop_excluded_hits,
)
from sitetally.operators.sequences import match_funnel_steps, sequence_hits
from sitetally.operators.sessions import (
    SESSION_KEY,
    TIMEOUT_S,
    VISITOR_KEY,
    flatten_sessions,
    deduplicate_hits,
    is_goal,
    is_pageview,
    merge_fragments,
    assign_session_seq,
    session_slots,
    slot_fragments,
)
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables


def sessionize_hits(
    spark: SparkSession, source: Source, timeout_s: int = TIMEOUT_S
) -> DataFrame:
    """Return each hit with its session number, position in the session and time on page."""
    hits = Tables.of(spark, source).hits
    slots = session_slots(hits, timeout_s=timeout_s)
    sequenced = sequence_hits(
        deduplicate_hits(hits, *VISITOR_KEY, "ts", "hit_type"), slots, timeout_s
    )
    return sequenced.select(
        "hit_id", "view_id", "visitor_id", "session_seq", "hit_seq", "page_s"
    )


def session_timeout_sensitivity(
    spark: SparkSession,
    source: Source,
    timeout_minutes: Sequence[int] = (5, 15, 30, 60, 360),
) -> DataFrame:
    """Compute session metrics per view for several timeouts, shuffling the hit log only once.

    Each timeout reads the shuffle output in separate tasks, so no task holds a slot more than once.
    """
    hits = Tables.of(spark, source).hits
    slots = slot_fragments(hits, timeout_s=60 * min(timeout_minutes))
    metrics = ["sessions", "bounces", "pv2", "session_duration"]

    def aggregate_for_timeout(minutes: int) -> DataFrame:
        merged = merge_fragments(assign_session_seq(slots, 60 * minutes), SESSION_KEY)
        sessions = flatten_sessions(merged).withColumn("timeout_minutes", lit(minutes))
        return aggregate_measures(sessions, ["view_id", "timeout_minutes"], metrics)

    return reduce(
        DataFrame.unionByName, map(aggregate_for_timeout, sorted(set(timeout_minutes)))
    )


def segment_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly metrics for the depth segments, the path exclusion and their combinations."""
    tables = Tables.of(spark, source)
    is_counted = ~col("excluded")
    depth2 = Segment(min_depth=2).predicate()
    depth3 = Segment(min_depth=3).predicate()
    segments = {
        "all": lit(True),
        "depth2": depth2,
        "depth3": depth3,
        "excluded": ~is_counted,
        "counted": is_counted,
        "counted_depth2": is_counted & depth2,
        "counted_depth3": is_counted & depth3,
    }
    segment_names = array(
        *(when(predicate, name) for name, predicate in segments.items())
    )
    segment_sessions = (
        with_calendar(indexed_sessions(tables))
        .withColumn("segment", explode(segment_names))
        .where(col("segment").isNotNull())
    )
    group_keys = ["view_id", "month_of_year", "segment"]
    return with_brand(
        aggregate_measures(
            segment_sessions, group_keys, ["sessions", "uvs", "pageviews", "kpi"]
        ),
        tables.brands,
    )


def goal_completions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly hits, converting sessions, converters and conversion rate for each goal."""
    tables = Tables.of(spark, source)
    group_keys = ["view_id", "month_of_year", "goal_no"]
    session_columns = ("session_date", "start_ts", "end_ts", "goals", "excluded")
    sessions = materialize(
        indexed_sessions(tables).select(*VISITOR_KEY, *session_columns)
    )
    goals = drop_excluded_hits(
        brand_hits(tables.hits, tables.brands).where(is_goal()), sessions
    )
    goals = deduplicate_hits(with_calendar(goals, "ts"), *group_keys)
    goal_hits = goals.groupBy(*group_keys).agg(count("*").alias("goal_hits"))
    # Add a null goal to every session so that the null group holds the month's session total.
    session_goals = with_calendar(sessions.where(~col("excluded"))).withColumn(
        "goal_no", explode(concat("goals", array(lit(None))))
    )
    total_sessions = F.max("sessions").over(
        Window.partitionBy("view_id", "month_of_year")
    )
    return (
        aggregate_measures(session_goals, group_keys, ["sessions", "uvs"])
        .withColumn("conversion_rate", col("sessions") / total_sessions)
        .join(goal_hits, group_keys)
        .join(tables.brands, "view_id")
        .select(
            "brand",
            "month_of_year",
            "goal_no",
            "goal_hits",
            col("sessions").alias("completions"),
            col("uvs").alias("converters"),
            "conversion_rate",
            (col("goal_no") == col("kpi_goal")).alias("is_kpi"),
        )
    )


def kpi_funnel(
    spark: SparkSession,
    source: Source,
    offer_url: str = "/offer",
    signup_url: str = "/signup",
) -> DataFrame:
    """Count sessions reaching each funnel step (offer, sign-up, KPI) per brand and device."""
    tables = Tables.of(spark, source)
    hits = brand_hits(tables.hits, tables.brands)
    slots = materialize(
        session_slots(hits, ["device"]).select(
            *SESSION_KEY, "slot", "first_hit", "excluded"
        )
    )
    page_steps = [
        is_pageview() & (clean_url("page_path") == url)
        for url in (offer_url, signup_url)
    ]
    progress = match_funnel_steps(hits, slots, [*page_steps, col("reached_kpi")])
    funnel = (
        merge_fragments(slots, SESSION_KEY)
        .where(~col("excluded"))
        .join(progress, list(SESSION_KEY), "left")
        .groupBy("view_id", coalesce_not_set("first_hit.device").alias("device"))
        .agg(
            count("*").alias("sessions"),
            count("step1_ts").alias("reached_offer"),
            count("step2_ts").alias("reached_signup"),
            count("step3_ts").alias("reached_kpi"),
            avg(seconds_between(col("step1_ts"), col("step3_ts"))).alias("avg_seconds"),
        )
    )
    return with_brand(funnel, tables.brands)
