"""Period-over-period comparison and mix/rate decomposition of the change in KPI rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from sitetally.functions.figures import total
from sitetally.operators.joins import join_summary
from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import aggregate_measures
from sitetally.operators.segments import counted_sessions
from sitetally.periods import Period
from sitetally.plans.attribution import CHANNEL_TAGS, with_channel
from sitetally.runtime import materialize
from sitetally.sources.tables import Source, Tables

BASE_PERIOD = Period.of("2017-09-18", "2017-10-22")
CURRENT_PERIOD = Period.of("2017-10-23", "2017-12-03")

PERIOD_LABELS = ("base", "current")
CELL_KEY = ("view_id", "channel", "device")
METRIC_COLUMNS = ("sessions", "uvs", "kpi")


def compare_periods(tables: Tables, base: Period, current: Period) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` per view, channel and device for both periods, defaulting to 0.

    Only the two periods are scanned, regardless of the gap between them. They may also overlap.
    """
    base_df, current_df = (
        counted_sessions(tables, [*CHANNEL_TAGS, "device"], period).withColumn(
            "side", lit(label)
        )
        for label, period in zip(PERIOD_LABELS, (base, current))
    )
    metrics_df = aggregate_measures(
        with_channel(base_df.unionByName(current_df), tables),
        [*CELL_KEY, "side"],
        METRIC_COLUMNS,
    )
    return metrics_df.groupBy(*CELL_KEY).agg(
        *(
            total(name, col("side") == label).alias(f"{label}_{name}")
            for name in METRIC_COLUMNS
            for label in PERIOD_LABELS
        )
    )


def period_change_drivers(
    spark: SparkSession,
    source: Source,
    base: Period = BASE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Decompose each brand's change in KPI rate into traffic mix and rate effects.

    A brand's rate is the sum of session share times KPI rate over its channels and devices.
    ``mix_effect`` is a row's change in share times the mean of its two rates, and ``rate_effect``
    is its change in rate times the mean of its two shares. The effects sum to the brand's total
    change. A row with no sessions in one period uses the other period's rate, so it has only a
    mix effect. Both effects are null if the brand has no sessions in one of the periods.
    """
    tables = Tables.of(spark, source)
    comparison = materialize(compare_periods(tables, base, current))
    brand_totals = (
        F.sum(f"{label}_sessions").alias(f"{label}_total") for label in PERIOD_LABELS
    )
    rates = [try_divide(f"{label}_kpi", f"{label}_sessions") for label in PERIOD_LABELS]
    rates = [coalesce(*rates), coalesce(*reversed(rates))]
    shares = [
        try_divide(f"{label}_sessions", f"{label}_total") for label in PERIOD_LABELS
    ]
    effects = join_summary(
        comparison, comparison.groupBy("view_id").agg(*brand_totals), ["view_id"]
    ).select(
        *comparison.columns,
        _midpoint_effect(shares, rates).alias("mix_effect"),
        _midpoint_effect(rates, shares).alias("rate_effect"),
    )
    return with_brand(effects, tables.brands)


def _midpoint_effect(values: list[Column], weights: list[Column]) -> Column:
    return (values[1] - values[0]) * ((weights[0] + weights[1]) / 2)
