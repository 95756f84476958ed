"""Expressions for dates and UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    to_date,
    unix_seconds,
)

UNIX_EPOCH = date(1970, 1, 1)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_to_seconds(ts: Column) -> Column:
    """Return whole seconds since year 1. That origin keeps values positive, so the cast floors."""
    return (ts - timestamp_ntz_lit(date.min)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, flooring each to whole seconds first."""
    return floor_to_seconds(end) - floor_to_seconds(start)


def to_instant(ts: Column, step_s: int = 1) -> Column:
    """Floor ``ts`` to a multiple of ``step_s``, as the zoned timestamp that watermarks require."""
    seconds = seconds_between(timestamp_ntz_lit(UNIX_EPOCH), ts)
    return timestamp_seconds(seconds - pmod(seconds, lit(step_s)))


def from_instant(instant: Column) -> Column:
    return timestamp_ntz_lit(UNIX_EPOCH) + unix_seconds(instant).cast("interval second")


def month_key(day: Column | str) -> Column:
    return date_format(to_date(day), "yyyyMM")


def day_key(day: Column | str) -> Column:
    return date_format(to_date(day), "yyyyMMdd")


def period_label(title: str, start: Column, end: Column) -> Column:
    """Build the equivalent of ``Period.label`` from start and end columns."""
    return concat_ws("-", lit(title), day_key(start), day_key(end))


def month_index(month_of_year: Column) -> Column:
    """Convert a yyyyMM key to a sequential index, so consecutive months differ by one."""
    return month_of_year.substr(1, 4).cast("int") * 12 + month_of_year.substr(
        5, 2
    ).cast("int")


def parse_date(text: Column | str) -> Column:
    """Parse a year-month-day string with optional zero padding. Return null for invalid dates."""
    date_str = regexp_extract(text, r"\A *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) *\z", 1)
    return date_str.try_cast("date")
