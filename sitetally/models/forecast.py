"""Forecast each brand's daily sessions as a recent level times a weekday seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from sitetally.functions.figures import coalesce_zero
from sitetally.models.learning import write_model_metrics
from sitetally.operators.calendars import fill_missing_days, get_date_range
from sitetally.operators.lookups import with_brand
from sitetally.periods import Period, parse_date
from sitetally.plans.trends import daily_sessions
from sitetally.runtime import materialize, new_shared_path
from sitetally.sources.tables import Source, Tables

# Half-life of the exponential weights used to estimate the level.
HALF_LIFE_DAYS = 10
# Prior weight, in sessions, that shrinks a brand's weekday seasonality towards that of all brands.
POOLED_SESSIONS = 2000
# The baseline forecast is the mean over this many trailing days.
BASELINE_DAYS = 28


def with_forecast(days: DataFrame, train_end: date) -> DataFrame:
    """Add ``forecast`` and baseline ``yardstick`` columns, trained on ``sessions`` up to ``train_end``.

    The input has one row per view and day, with no gaps, so every window here is small.
    """
    day = col("session_date")
    observed = col("known")
    view_window = Window.partitionBy("view_id")
    weekday_window = Window.partitionBy(dayofweek(day))
    view_weekday_window = Window.partitionBy("view_id", dayofweek(day))
    age = datediff(lit(train_end), day)

    # Clip one-day spikes and outages to a band around the rolling median for the same weekday.
    median = percentile(observed, 0.5).over(
        view_weekday_window.orderBy(day).rowsBetween(-4, 4)
    )
    tolerance = 3 * sqrt(median + 1) + median / 4
    clipped = when(
        age >= 0, least(greatest(observed, median - tolerance), median + tolerance)
    )

    # A site with no traffic for a week, or not yet launched, carries no weekday signal.
    is_live = (age >= 0) & (
        F.sum(observed).over(view_window.orderBy(day).rowsBetween(-6, 0)) > 0
    )
    live_col = col("live")
    live_mean = when(live_col, avg(when(live_col, col("calmed"))).over(view_window))

    pooled_factor = coalesce(
        try_divide(
            F.sum("calmed").over(weekday_window), F.sum("flat").over(weekday_window)
        ),
        lit(1.0),
    )
    seasonal_factor = (
        coalesce_zero(F.sum("calmed").over(view_weekday_window))
        + POOLED_SESSIONS * pooled_factor
    ) / (coalesce_zero(F.sum("flat").over(view_weekday_window)) + POOLED_SESSIONS)
    weight = when(age >= 0, F.pow(0.5, age / HALF_LIFE_DAYS))
    level = try_divide(
        F.sum(weight * col("calmed")).over(view_window),
        F.sum(weight * col("pattern")).over(view_window),
    )
    return (
        days.withColumn("known", when(age >= 0, col("sessions")))
        .withColumns({"calmed": clipped, "live": is_live})
        .withColumn("flat", live_mean)
        .withColumn("pattern", seasonal_factor)
        .select(
            *days.columns,
            (coalesce_zero(level) * col("pattern")).alias("forecast"),
            avg(when(age < BASELINE_DAYS, observed))
            .over(view_window)
            .alias("yardstick"),
        )
    )


def daily_sessions_forecast(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    learn_until: str = "2017-11-19",
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual sessions for the days after ``learn_until``.

    The errors of the forecast and of a trailing-mean baseline are written to a new ``folder``.
    """
    tables = Tables.of(spark, source)
    train_end = parse_date(learn_until)
    day = col("session_date")
    daily_df = daily_sessions(tables)
    train_df = daily_df.where(day <= train_end)
    train_period = get_date_range(train_df, "session_date")
    full_period = train_period and Period(
        train_period.start, train_end + timedelta(days=horizon_days)
    )
    known_views_df = daily_df.join(train_df, "view_id", "left_semi")
    filled_df = fill_missing_days(
        known_views_df, ["view_id"], "session_date", full_period
    )
    forecast_df = materialize(
        with_forecast(filled_df, train_end).where(day > train_end)
    )

    metrics_df = forecast_df.agg(
        F.sum("sessions").alias("actual_sessions"),
        F.sum(F.abs(col("forecast") - col("sessions"))).alias("absolute_error"),
        F.sum(F.abs(col("yardstick") - col("sessions"))).alias(
            "yardstick_absolute_error"
        ),
    )
    write_model_metrics(
        spark, folder or new_shared_path(spark, "forecast"), metrics_df.first().asDict()
    )
    return with_brand(forecast_df, tables.brands).select(
        "brand", day.alias("forecast_date"), col("sessions").alias("actual"), "forecast"
    )
