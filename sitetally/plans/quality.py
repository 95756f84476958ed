"""Data-quality checks for lookup gaps, typos, bot traffic, late-arriving hits and overcounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lit,
    lower,
    make_dt_interval,
    minute,
    struct,
    to_date,
    when,
)

from sitetally.functions.text import NOT_SET, is_digits
from sitetally.operators.extracts import EXTRACT_TAGS
from sitetally.operators.graphs import EDGES_PER_SALT_BUCKET
from sitetally.operators.joins import join_summary, with_share
from sitetally.operators.lookups import campaign_indications, with_brand, with_placement
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sessions import VISITOR_KEY, deduplicate_hits
from sitetally.operators.spellings import cluster_spellings
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables


def lookup_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaigns and placement IDs that have traffic but no matching lookup value."""
    tables = Tables.of(spark, source)
    tag_value = col("gap_value")
    is_campaign = col("tag") == "campaign"
    needs_lookup = when(is_campaign, col("use_indication") & (tag_value != NOT_SET))
    tag_usage_df = (
        counted_sessions(tables, ["campaign", "ad_content"])
        .unpivot(
            ["view_id", "session_date"], ["campaign", "ad_content"], "tag", "gap_value"
        )
        .join(tables.brands, "view_id")
        .where(needs_lookup.otherwise(is_digits(tag_value)))
        .groupBy("brand", "tag", tag_value)
        .agg(
            count("*").alias("sessions"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
        )
        .withColumn("campaign_key", lower(tag_value))
    )
    enriched_df = join_summary(
        tag_usage_df, campaign_indications(tables.indications), ["campaign_key"], "left"
    )
    gap_type = (
        when(~is_campaign & col("placement").isNull(), "placement_missing")
        .when(is_campaign & col("indication").isNull(), "campaign_missing")
        .when(is_campaign & (tag_value != col("campaign_key")), "campaign_case")
    )
    return (
        with_placement(enriched_df, tables.placements, "gap_value")
        .select(
            "brand",
            gap_type.alias("gap"),
            tag_value,
            "sessions",
            "first_date",
            "last_date",
        )
        .where(col("gap").isNotNull())
    )


def campaign_spelling_groups(
    spark: SparkSession,
    source: Source,
    min_length: int = 6,
    lane_edges: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Cluster similar campaign spellings per view and map each to its cluster's most frequent one."""
    campaign_hits_df = Tables.of(spark, source).hits.where(col("campaign") != "")
    spellings_df = (
        deduplicate_hits(
            campaign_hits_df, "view_id", lower("campaign").alias("spelling")
        )
        .groupBy("view_id", "spelling")
        .agg(count("*").alias("hit_count"))
    )
    clustered_df = cluster_spellings(spellings_df, min_length, lane_edges)
    cluster_summary_df = clustered_df.groupBy("group_id").agg(
        F.min(struct(-col("hit_count"), "spelling"))["spelling"].alias("canonical"),
        count("*").alias("group_size"),
    )
    return join_summary(
        clustered_df.hint("merge"), cluster_summary_df, ["group_id"]
    ).drop("group_id")


def robot_visitors(
    spark: SparkSession, source: Source, per_minute: int = 20, per_day: int = 500
) -> DataFrame:
    """Detect likely bots by peak hit rate and return them with their share of the view's hits."""
    hits_df = Tables.of(spark, source).hits.where(col("visitor_id").isNotNull())
    minute_of_day = hour("ts") * 60 + minute("ts")
    visitors_df = materialize(
        deduplicate_hits(
            hits_df,
            *VISITOR_KEY,
            to_date("ts").alias("day"),
            minute_of_day.alias("minute"),
        )
        .groupBy(*VISITOR_KEY, "day", "minute")
        .count()
        .groupBy(*VISITOR_KEY, "day")
        .agg(F.max("count").alias("peak"), F.sum("count").alias("hits"))
        .groupBy("view_id", "visitor_id")
        .agg(
            F.max("peak").alias("peak_minute_hits"),
            F.max("hits").alias("peak_day_hits"),
            F.sum("hits").alias("hit_count"),
            count("*").alias("active_days"),
        )
    )
    is_bot = (col("peak_minute_hits") >= per_minute) | (col("peak_day_hits") >= per_day)
    shares_df = with_share(visitors_df, ["view_id"], "hit_count")
    return shares_df.where(is_bot).withColumnRenamed("share", "view_share")


def late_hit_restatement(
    spark: SparkSession, source: Source, pull_hour: int = 6
) -> DataFrame:
    """Compare each day's measures as of ``pull_hour`` the next day with their final values."""
    tables = Tables.of(spark, source)
    group_keys = ["view_id", "session_date"]
    measures = ["sessions", "pageviews", "kpi"]
    midnight = to_date("ts").cast("timestamp_ntz")
    cutoff_ts = midnight + make_dt_interval(lit(1), lit(pull_hour))

    def aggregate_daily(hits: DataFrame, version: str) -> DataFrame:
        daily_df = aggregate_measures(
            counted_sessions(tables.replacing(hits=hits)), group_keys, measures
        )
        return daily_df.withColumnsRenamed(
            {name: f"{version}_{name}" for name in measures}
        )

    early_df = aggregate_daily(
        tables.hits.where(col("received_ts") < cutoff_ts), "early"
    )
    comparison_df = early_df.join(
        aggregate_daily(tables.hits, "final"), group_keys, "full"
    ).fillna(0)
    comparison_cols = [
        f"{version}_{name}" for name in measures for version in ("early", "final")
    ]
    return with_brand(
        comparison_df.select(*group_keys, *comparison_cols), tables.brands
    )


def channel_user_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Compare users summed across medium report rows, as in the feed, with distinct visitors."""
    tables = Tables.of(spark, source)
    channel_keys = ["view_id", "medium", "device"]
    overcount_df = (
        with_calendar(counted_sessions(tables, EXTRACT_TAGS))
        .select(*VISITOR_KEY, "month_of_year", *EXTRACT_TAGS)
        .distinct()
        .withColumn("medium", lower("medium"))
        .groupBy("visitor_id", *channel_keys)
        .agg(count("*").alias("report_rows"))
        .groupBy(*channel_keys)
        .agg(count("*").alias("true_uvs"), F.sum("report_rows").alias("summed_uvs"))
        .withColumn("overcount", col("summed_uvs") / col("true_uvs"))
    )
    return with_brand(overcount_df, tables.brands)
