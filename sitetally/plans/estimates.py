"""Approximate metrics from sketches and samples, for when exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from sitetally.functions.figures import totals
from sitetally.functions.text import NOT_SET
from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.segments import counted_hits, counted_sessions
from sitetally.runtime import new_shared_path
from sitetally.sources.tables import Source, Tables

# Sketches have 2**14 buckets, giving a standard error of about 0.8%.
SKETCH_BITS = 14

# Placeholder values of the keyword tag that indicate a missing keyword.
NO_KEYWORD = (NOT_SET, "(not provided)", "")


def daily_user_sketches(tables: Tables) -> DataFrame:
    """Compute the session count and a HyperLogLog sketch of visitors per brand and day."""
    daily_sketches = (
        counted_sessions(tables)
        .groupBy("view_id", "session_date")
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("visitor_id", SKETCH_BITS).alias("visitors"),
        )
    )
    return with_brand(daily_sketches, tables.brands)


def roll_up_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to sessions and estimated visitors by day, week, month and overall."""
    day = col("session_date")
    period_starts = create_map(
        *(lit("day"), day),
        *(lit("week"), trunc(day, "week")),
        *(lit("month"), trunc(day, "month")),
        *(lit("all"), lit(None)),
    )
    return (
        sketches.select("*", explode(period_starts).alias("grain", "start"))
        .groupBy("brand", "grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            *totals("sessions"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_uvs"),
        )
        .drop("start")
    )


def approx_users_rollup(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write the daily sketches to a new ``folder`` and roll up all periods using only those."""
    sketches = daily_user_sketches(Tables.of(spark, source))
    return roll_up_users(
        _write_and_reload(sketches, folder or new_shared_path(spark, "daily-users"))
    )


def audience_sketches(tables: Tables) -> DataFrame:
    """Build a Theta sketch of visitors per brand. Unlike HyperLogLog, it supports intersection."""
    audiences = (
        counted_hits(tables.hits, tables.brands)
        .groupBy("view_id")
        .agg(theta_sketch_agg("visitor_id", SKETCH_BITS).alias("audience"))
    )
    return with_brand(audiences, tables.brands)


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of brands in the index."""
    pairs = (
        sketches.agg(collect_set("brand").alias("labels"))
        .withColumn("brand_a", explode("labels"))
        .select("brand_a", explode("labels").alias("brand_b"))
        .where(col("brand_a") < col("brand_b"))
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        pairs.join(sketches.toDF("brand_a", "a"), "brand_a")
        .join(sketches.toDF("brand_b", "b"), "brand_b")
        .withColumn("approx_reach", union_size)
        .withColumn("approx_shared", least(intersection_size, "approx_reach"))
        .select("brand_a", "brand_b", "approx_reach", "approx_shared")
    )


def approx_audience_overlap(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write the audience sketches to a new ``folder`` and estimate pairwise overlaps from them."""
    sketches = audience_sketches(Tables.of(spark, source))
    return estimate_overlaps(
        _write_and_reload(sketches, folder or new_shared_path(spark, "audiences"))
    )


def approx_engagement_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate monthly session duration and depth percentiles with rank error <= 1/``accuracy``."""
    tables = Tables.of(spark, source)
    group_keys = ["view_id", "month_of_year"]
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    metrics_df = (
        with_calendar(counted_sessions(tables))
        .unpivot(group_keys, ["duration_s", "page_depth"], "measure", "value")
        .groupBy(*group_keys, "measure")
        .agg(
            count("*").alias("sessions"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )
    return with_brand(metrics_df, tables.brands)


def approx_frequent_keywords(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find all keywords with at least ``min_share`` of a brand's keyword sessions.

    A per-task frequent-items sketch avoids shuffling the long tail. The threshold is lowered by a
    quarter of ``min_share``, and the sketch is sized to keep the count error below that margin.
    Keywords slightly below ``min_share`` may therefore also be returned.
    """
    tables = Tables.of(spark, source)
    k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    top_k = call_function(
        "approx_top_k", col("keyword"), lit(k), lit(max_items_tracked)
    )
    keywords = (
        counted_sessions(tables, ["keyword"])
        .withColumn("keyword", lower("keyword"))
        .where(~col("keyword").isin(*NO_KEYWORD))
        .groupBy("view_id")
        .agg(top_k.alias("frequent"), count("*").alias("keyword_sessions"))
        .select(
            "view_id",
            inline("frequent").alias("keyword", "approx_sessions"),
            "keyword_sessions",
        )
        .where(col("approx_sessions") >= 0.75 * min_share * col("keyword_sessions"))
    )
    return with_brand(keywords, tables.brands)


def sampled_overview(
    spark: SparkSession, source: Source, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Extrapolate a monthly overview from a deterministic visitor sample taken at scan time."""
    tables = Tables.of(spark, source)
    group_keys = ["view_id", "month_of_year"]
    metrics = ["sessions", "uvs", "pageviews", "kpi"]
    in_sample = pmod(xxhash64("visitor_id", lit(seed)), lit(one_in)) == 0
    sample = with_calendar(
        counted_sessions(tables.replacing(hits=tables.hits.where(in_sample)))
    )
    estimates = aggregate_measures(sample, group_keys, metrics).select(
        *group_keys, *((col(name) * one_in).alias(f"est_{name}") for name in metrics)
    )
    return with_brand(estimates, tables.brands)


def _write_and_reload(sketches: DataFrame, path: str) -> DataFrame:
    sketches.write.parquet(path)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(path)
