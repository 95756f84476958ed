"""Aggregate session traffic measures by arbitrary dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, try_divide

from sitetally.functions.figures import coalesce_zero, totals
from sitetally.functions.times import day_key, month_key

# Additive measures and their per-session SQL expressions. Each must start with the column it reads.
SUMS = {
    "sessions": "1",
    "bounces": "hit_count = 1",
    "new_users": "is_new",
    "pageviews": "page_depth",
    "session_duration": "duration_s",
    "kpi": "reached_kpi",
    "pv2": "page_depth >= 2",
    "pv3": "page_depth >= 3",
    "page_s": "page_s",
    "timed_pages": "timed_pages",
}

# Ratio measures as (numerator, denominator); a zero denominator gives 0. "avg_session_durations"
# is actually time on page, but keeps the name that report users know.
RATIOS = {
    "pages_per_session": ("pageviews", "sessions"),
    "avg_session_durations": ("page_s", "timed_pages"),
    "bounce_rate": ("bounces", "sessions"),
    "kpi_rate": ("kpi", "sessions"),
}

# Unique visitors, a non-additive measure.
UVS = "uvs"

OVERVIEW_MEASURES = (
    "sessions",
    "uvs",
    "bounces",
    "new_users",
    "pageviews",
    "session_duration",
    "kpi",
    "pv2",
    "pv3",
)


def with_calendar(df: DataFrame, date_col: str = "session_date") -> DataFrame:
    """Add the time dimensions ``month_of_year`` (yyyyMM) and ``report_date`` (yyyyMMdd)."""
    return df.withColumns(
        {"month_of_year": month_key(date_col), "report_date": day_key(date_col)}
    )


def aggregate_measures(
    sessions: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group sessions by ``group_keys`` and compute the requested measures.

    Unique visitors are counted by pre-aggregating per visitor. Sessions are already partitioned by
    visitor and view, so that step needs no shuffle when ``group_keys`` includes the view.
    """
    additive_measures = _required_sums(measures)
    df = sessions.withColumns(
        {name: expr(SUMS[name]).cast("long") for name in additive_measures}
    )
    if UVS in measures:
        df = df.groupBy(*dict.fromkeys(["visitor_id", *group_keys])).agg(
            *totals(*additive_measures)
        )
    df = df.groupBy(*group_keys).agg(*totals(*additive_measures), count("*").alias(UVS))
    return df.select(*group_keys, *map(_measure_column, measures))


def get_required_columns(measures: Sequence[str]) -> set[str]:
    """Return the session columns needed to compute ``measures``."""
    return {
        SUMS[name].split()[0] for name in _required_sums(measures) if name != "sessions"
    }


def _required_sums(measures: Sequence[str]) -> list[str]:
    if unknown := [name for name in measures if name not in {*SUMS, *RATIOS, UVS}]:
        raise ValueError(f"unknown measures: {', '.join(unknown)}")
    operands = (
        operand
        for name in measures
        for operand in RATIOS.get(name, [name])
        if operand != UVS
    )
    return list(dict.fromkeys(["sessions", *operands]))


def _measure_column(name: str) -> Column:
    return (
        coalesce_zero(try_divide(*RATIOS[name])).alias(name)
        if name in RATIOS
        else col(name)
    )
