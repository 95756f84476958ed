"""Traffic time series: long-term monthly trends and daily anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from sitetally.functions.times import month_index
from sitetally.operators.calendars import fill_missing_days, get_date_range
from sitetally.operators.extracts import combine_extracts
from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import aggregate_measures, with_calendar
from sitetally.operators.segments import counted_sessions
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables


def daily_sessions(tables: Tables) -> DataFrame:
    """Count non-excluded ``sessions`` per view and ``session_date``, materialized for reuse."""
    sessions = counted_sessions(tables)
    return materialize(
        aggregate_measures(sessions, ["view_id", "session_date"], ["sessions"])
    )


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Build a monthly time series per brand from the archived extracts and the hit log.

    The hit log takes precedence for months present in both.
    """
    tables = Tables.of(spark, source)
    group_cols = ["view_id", "month_of_year"]
    sessions = with_calendar(counted_sessions(tables))
    hit_log_df = aggregate_measures(
        sessions, group_cols, ["sessions", "kpi"]
    ).withColumn("origin", lit("hits"))
    archive_df = combine_extracts(
        tables.traffic_extracts, tables.brands, tags=()
    ).select(*group_cols, "sessions", "kpi", lit("extracts").alias("origin"))
    month = col("month_of_year")
    month_window = Window.partitionBy("view_id").orderBy(month_index(month))
    ytd_window = Window.partitionBy("view_id", month.substr(1, 4)).orderBy(month)

    def compute_growth_rate(months: int) -> Column:
        prior_sessions = F.sum("sessions").over(
            month_window.rangeBetween(-months, -months)
        )
        return try_divide(col("sessions") - prior_sessions, prior_sessions)

    preferred_measures = max_by(
        struct("origin", "sessions", "kpi"), col("origin") == "hits"
    )
    trend_df = (
        hit_log_df.unionByName(archive_df)
        .groupBy(*group_cols)
        .agg(preferred_measures.alias("figures"))
        .select(*group_cols, "figures.*")
        .withColumns(
            {
                "mom_change": compute_growth_rate(1),
                "yoy_change": compute_growth_rate(12),
                "ytd_sessions": F.sum("sessions").over(ytd_window),
            }
        )
    )
    return with_brand(trend_df, tables.brands)


def daily_traffic_anomalies(
    spark: SparkSession, source: Source, factor: float = 2.0, min_difference: int = 5
) -> DataFrame:
    """Flag daily spikes and drops against the same-weekday median of the previous four weeks."""
    tables = Tables.of(spark, source)
    daily_df = daily_sessions(tables)
    day_window = Window.partitionBy("view_id").orderBy("session_date")
    weekly_lags = sort_array(
        array(*(lag("sessions", 7 * n).over(day_window) for n in (1, 2, 3, 4)))
    )
    sessions = col("sessions")
    baseline = col("baseline")
    anomaly_label = (
        when(F.abs(sessions - baseline) < min_difference, "normal")
        .when(sessions >= baseline * factor, "spike")
        .when(sessions * factor <= baseline, "drop")
        .otherwise("normal")
    )
    labeled_df = (
        fill_missing_days(
            daily_df,
            ["view_id"],
            "session_date",
            get_date_range(daily_df, "session_date"),
        )
        .withColumn("weeks", weekly_lags)
        # Nulls sort first, so this keeps only days with a full four weeks of history.
        .where(col("weeks")[0].isNotNull())
        .withColumn("baseline", (col("weeks")[1] + col("weeks")[2]) / 2)
        .select(
            "view_id",
            "session_date",
            sessions,
            baseline,
            anomaly_label.alias("verdict"),
        )
    )
    return with_brand(labeled_df, tables.brands)
