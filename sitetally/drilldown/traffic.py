"""Drill-downs into the hits and sessions behind a report, and daily aggregates of its measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from sitetally.functions.figures import totals
from sitetally.operators.ad_lines import DELIVERY, LINE_COLUMNS, get_latest_ad_lines
from sitetally.operators.lookups import filter_indexed_views, with_brand
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.pageviews import (
    count_pageviews,
    counted_pageviews,
    page_sequence,
)
from sitetally.operators.segments import (
    Segment,
    counted_sessions,
    filter_by_period,
    indexed_sessions,
)
from sitetally.operators.sessions import (
    SLOT_KEY,
    TAGS,
    VISITOR_KEY,
    build_sessions,
    deduplicate_hits,
    goal_list,
    session_slots,
    time_slot,
)
from sitetally.periods import DEFAULT_PERIOD, Period
from sitetally.plans.reports import REPORTS, SOCIAL, Report, run_report
from sitetally.sources.tables import Source, Tables
from sitetally.sources.task_sizes import repartition_for_dedup

SESSION_COLUMNS = (
    "view_id",
    "visitor_id",
    "start_ts",
    *TAGS,
    "landing_page",
    "page_depth",
)

ENGAGED_PAID_SOURCES = Report(
    dimensions=("device", "source"),
    measures=("sessions", "uvs", "pages_per_session", "kpi_rate"),
    segment=Segment(matches=REPORTS["paid_media"].segment.matches, min_depth=2),
)


def period_hits(
    spark: SparkSession, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the deduplicated hits of the indexed views within a period."""
    tables = Tables.of(spark, source)
    hits = filter_indexed_views(filter_by_period(tables.hits, period), tables.brands)
    return repartition_for_dedup(hits.select(tables.hits.columns)).distinct()


def hits_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct hits by view, report month and report date, to detect collection gaps."""
    group_cols = ["view_id", "month_of_year", "report_date"]
    hits = deduplicate_hits(
        with_calendar(Tables.of(spark, source).hits, "ts"), *group_cols
    )
    return hits.groupBy(*group_cols).agg(count("*").alias("hit_count"))


def hit_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Map each hit to its session. Unlike ``sessionize_hits``, this does not sort the hits."""
    hits = Tables.of(spark, source).hits
    sessionized = deduplicate_hits(hits, *VISITOR_KEY, time_slot()).join(
        session_slots(hits), list(SLOT_KEY)
    )
    return sessionized.select("hit_id", "view_id", "visitor_id", "session_seq")


def all_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all views' sessions with first-hit tags, time span and goals, without persisting."""
    sessions = build_sessions(Tables.of(spark, source).hits).withColumn(
        "goals", goal_list()
    )
    return sessions.select(
        *SESSION_COLUMNS, "end_ts", "hit_count", "duration_s", "goals"
    )


def timed_pageviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return each counted pageview with its time on page and next page."""
    tables = Tables.of(spark, source)
    return page_sequence(tables.hits, tables.brands)


def path_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw paths that normalize to each clean URL, with their counted pageviews."""
    tables = Tables.of(spark, source)
    pageviews = counted_pageviews(tables.hits, tables.brands)
    return with_brand(
        count_pageviews(pageviews, ["view_id", "clean_url", "page"]), tables.brands
    )


def get_report_sessions(
    tables: Tables, report: str, period: Period | None = None
) -> DataFrame:
    """Return the sessions in a standard report's segment, for all dates if ``period`` is None."""
    sessions = counted_sessions(tables, TAGS, period)
    return sessions.where(REPORTS[report].segment.predicate()).select(*SESSION_COLUMNS)


def overview_sessions(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return the sessions that did not view an excluded path."""
    return get_report_sessions(Tables.of(spark, source), "overview", period)


def paid_media_sessions(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return the sessions whose medium matches one of the paid-media patterns."""
    return get_report_sessions(Tables.of(spark, source), "paid_media", period)


def partner_sessions(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return the sessions whose source matches the first search partner."""
    return get_report_sessions(Tables.of(spark, source), "partner_a", period)


def tagged_referral_sessions(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return the referral sessions with a tagged landing page."""
    return get_report_sessions(Tables.of(spark, source), "tagged_referral", period)


def deep_sessions(spark: SparkSession, source: Source, min_depth: int = 2) -> DataFrame:
    """Return the sessions with at least ``min_depth`` pageviews, with their ``excluded`` flag."""
    sessions = indexed_sessions(Tables.of(spark, source), TAGS)
    filtered = sessions.where(Segment(min_depth=min_depth).predicate())
    return filtered.select(*SESSION_COLUMNS, "excluded")


def deep_counted_sessions(
    spark: SparkSession, source: Source, min_depth: int = 3
) -> DataFrame:
    """Return non-excluded sessions with at least ``min_depth`` pageviews (``3+PV`` by default)."""
    return (
        deep_sessions(spark, source, min_depth).where(~col("excluded")).drop("excluded")
    )


def social_ad_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ad lines whose latest version has a social medium."""
    return get_latest_ad_lines(Tables.of(spark, source).ad_stats, *LINE_COLUMNS).where(
        SOCIAL.predicate()
    )


def ad_hoc_report(
    spark: SparkSession,
    source: Source,
    report: Report = ENGAGED_PAID_SOURCES,
    period: Period | None = None,
) -> DataFrame:
    """Run a report with any measures, dimensions and segment. Defaults to engaged paid traffic."""
    return run_report(Tables.of(spark, source), report, period)


def _aggregate_daily(spark: SparkSession, source: Source, *measures: str) -> DataFrame:
    """Aggregate measures by brand and day. The optimizer prunes unused hit columns."""
    tables = Tables.of(spark, source)
    aggregated = aggregate_measures(
        counted_sessions(tables), ["view_id", "session_date"], measures
    )
    return with_brand(aggregated, tables.brands)


def daily_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions per day."""
    return _aggregate_daily(spark, source, "sessions")


def daily_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct visitors per day. Daily counts do not sum to the monthly count."""
    return _aggregate_daily(spark, source, "uvs")


def daily_new_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions per day that are the visitor's first ever in the view."""
    return _aggregate_daily(spark, source, "new_users")


def daily_bounces(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bounces (single-hit sessions) and the bounce rate per day."""
    return _aggregate_daily(spark, source, "bounces", "bounce_rate")


def daily_pageviews(spark: SparkSession, source: Source) -> DataFrame:
    """Count pageviews per day."""
    return _aggregate_daily(spark, source, "pageviews")


def daily_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Sum session durations (seconds from first to last hit) per day."""
    return _aggregate_daily(spark, source, "session_duration")


def daily_pages_per_session(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily average of pageviews per session."""
    return _aggregate_daily(spark, source, "pages_per_session")


def daily_time_on_page(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily average time between consecutive pageviews, in seconds."""
    return _aggregate_daily(spark, source, "avg_session_durations")


def daily_deep_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions per day with at least two and at least three pageviews."""
    return _aggregate_daily(spark, source, "pv2", "pv3")


def daily_goals(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions per day that completed each goal."""
    tables = Tables.of(spark, source)
    session_goals = counted_sessions(tables).withColumn("goal_no", explode("goals"))
    aggregated = aggregate_measures(
        session_goals, ["view_id", "session_date", "goal_no"], ["sessions"]
    )
    return with_brand(aggregated, tables.brands)


def daily_ad_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Sum ad clicks and impressions per day, using the latest version of each ad line."""
    tables = Tables.of(spark, source)
    ad_lines = get_latest_ad_lines(tables.ad_stats)
    return with_brand(
        ad_lines.groupBy("view_id", "stat_date").agg(*totals(*DELIVERY)), tables.brands
    )
