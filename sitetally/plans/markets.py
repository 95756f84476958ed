"""Matched-market ad tests, pairing each test market with a control (``twin_id``) without ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, sqrt, stddev_samp, trim, when

from sitetally.functions.figures import totals
from sitetally.operators.joins import join_summary
from sitetally.operators.lookups import with_brand
from sitetally.periods import Period
from sitetally.sources.tables import Source, Tables

TEST_PERIOD = Period.month("201804")


def daily_market_kpi(tables: Tables, period: Period) -> DataFrame:
    """Sum ``kpi`` per market and day for views in the brands table, dropping null KPI rows."""
    kpi = when(col("kpi_goal") == 4, col("goal4_completions"))
    market_views_df = tables.markets.select("market_id", "view_id")
    return (
        tables.market_traffic.where(period.holds(col("report_date")))
        .join(market_views_df, "market_id")
        .join(tables.brands.select("view_id", "kpi_goal"), "view_id")
        .withColumn("kpi", kpi.otherwise(col("goal16_completions")))
        .select("row_id", "market_id", "report_date", "kpi")
        .dropna(subset="kpi")
        .distinct()
        .groupBy("market_id", "report_date")
        .agg(*totals("kpi"))
    )


def market_lift_tests(
    spark: SparkSession, source: Source, period: Period = TEST_PERIOD
) -> DataFrame:
    """Compute KPI session lift over control markets and its standard error per brand and medium.

    A test market and its control are compared only on days when both have a non-null KPI.
    """
    tables = Tables.of(spark, source)
    controls_df = tables.markets.select(col("market_id").alias("twin_id"), "view_id")
    tests_df = (
        tables.markets.where(col("twin_id") != col("market_id"))
        .select(
            "market_id",
            "twin_id",
            "view_id",
            lower(trim("test_medium")).alias("medium"),
        )
        .dropna(subset="medium")
        .join(controls_df, ["twin_id", "view_id"], "left_semi")
    )
    daily_kpi_df = daily_market_kpi(tables, period)
    test_daily_df = daily_kpi_df.toDF("market_id", "report_date", "test_kpi").join(
        tests_df, "market_id"
    )
    control_daily_df = daily_kpi_df.toDF("twin_id", "report_date", "twin_kpi")
    lift = col("test_kpi") - col("twin_kpi")
    lift_df = (
        join_summary(test_daily_df, control_daily_df, ["twin_id", "report_date"])
        .unionByName(tests_df, allowMissingColumns=True)
        .groupBy("view_id", "medium", "market_id")
        .agg(*totals("test_kpi", "twin_kpi"))
        .groupBy("view_id", "medium")
        .agg(
            count("*").alias("tests"),
            *totals("test_kpi", "twin_kpi"),
            F.sum(lift).alias("lift"),
            (stddev_samp(lift) * sqrt(count("*"))).alias("lift_error"),
        )
    )
    return with_brand(lift_df, tables.brands)
