"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from sitetally.functions.figures import totals
from sitetally.periods import Period


def get_date_range(df: DataFrame, date_col: str) -> Period | None:
    """Return the period from the earliest to the latest date, or ``None`` if there are no dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return Period(min_date, max_date) if min_date else None


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, period: Period | None
) -> DataFrame:
    """Return one row per ``keys`` combination and day of ``period``, summing all other columns."""
    if period is None:
        return df.limit(0)
    metric_columns = [name for name in df.columns if name not in (*keys, date_col)]
    dates = sequence(lit(period.start), lit(period.end))
    date_spine = df.select(*keys).distinct().withColumn(date_col, explode(dates))
    return (
        df.where(period.holds(col(date_col)))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(*totals(*metric_columns))
    )
