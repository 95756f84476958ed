"""Cluster visitors into engagement segments shared by all brands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import aggregate_measures
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sessions import VISITOR_KEY
from sitetally.runtime import materialize, new_shared_path
from sitetally.sources.tables import Source, Tables

ENGAGEMENT_FEATURES = ("sessions", "pageviews", "session_duration", "kpi")

# A single initialization can waste a whole cluster on one bot, so keep the best of several.
NUM_INITIALIZATIONS = 3


def visitor_segments(
    spark: SparkSession, source: Source, folder: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster each brand's visitors by k-means on their standardized log engagement.

    Segments are numbered from least to most engaged. Their sizes and centroids are written to a new
    ``centres`` table in ``folder``.
    """
    tables = Tables.of(spark, source)
    sessions_df = counted_sessions(tables)
    visitors = materialize(
        with_brand(
            aggregate_measures(sessions_df, VISITOR_KEY, ENGAGEMENT_FEATURES),
            tables.brands,
        )
    )
    points_df = visitors.withColumn("point", _standardize_features(visitors))
    segmented_df = _with_segment(points_df, segments)
    segmented_df.groupBy("segment").agg(
        count("*").alias("visitors"),
        array(*(avg(F.col("point")[i]) for i in range(len(ENGAGEMENT_FEATURES)))).alias(
            "centre"
        ),
        *(avg(name).alias(f"mean_{name}") for name in ENGAGEMENT_FEATURES),
    ).write.parquet(f"{folder or new_shared_path(spark, 'visitor-segments')}/centres")
    return segmented_df.select(*visitors.columns, "segment")


def _standardize_features(visitors: DataFrame) -> Column:
    log_cols = [log1p(name) for name in ENGAGEMENT_FEATURES]
    stats = visitors.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return array(*scaled_cols)


def _with_segment(points_df: DataFrame, segments: int) -> DataFrame:
    features = array_to_vector("point").alias("features")
    # Engagement metrics are integers, so there are far fewer distinct points than visitors.
    distinct_df = materialize(points_df.groupBy("point").count()).select(
        features, "count"
    )
    if distinct_df.count() < 2:
        return points_df.withColumn("segment", lit(0))
    candidates = (
        KMeans(k=segments, seed=seed, weightCol="count", maxIter=100, tol=1e-3).fit(
            distinct_df
        )
        for seed in range(NUM_INITIALIZATIONS)
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    engagement = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(engagement)), key=engagement.__getitem__)
    segment = array_position(lit(cluster_order), F.col("prediction")).cast("int") - 1
    return model.transform(points_df.select("*", features)).withColumn(
        "segment", segment
    )
