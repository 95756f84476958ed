"""Reporting periods."""

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column


def parse_date(value: str | date) -> date:
    """Parse a year-month-day string, with or without zero padding. Dates are returned unchanged."""
    return (
        value
        if isinstance(value, date)
        else datetime.strptime(value, "%Y-%m-%d").date()
    )


@dataclass(frozen=True, order=True)
class Period:
    """A date range, inclusive of both ``start`` and ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of(cls, start: str | date, end: str | date) -> Self:
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def month(cls, month_of_year: str) -> Self:
        """Return the period for a calendar month given as yyyyMM."""
        first_day = datetime.strptime(month_of_year, "%Y%m").date()
        return cls(
            first_day,
            first_day.replace(
                day=calendar.monthrange(first_day.year, first_day.month)[1]
            ),
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def split(self, split_dates: Iterable[str | date]) -> list[Self]:
        """Split into consecutive periods, starting a new one on each of ``split_dates``."""
        starts = [self.start, *sorted(map(parse_date, split_dates))]
        ends = [*(start - timedelta(days=1) for start in starts[1:]), self.end]
        return [type(self)(start, end) for start, end in zip(starts, ends)]

    def holds(self, date_col: Column) -> Column:
        return date_col.between(self.start, self.end)

    def label(self, title: str) -> str:
        """The name of an output for this period, such as ``Overview-20171001-20171130``."""
        return f"{title}-{self.start:%Y%m%d}-{self.end:%Y%m%d}"


ALL_TIME = Period(date.min, date.max)

# The period that reports and feeds cover when none is given.
DEFAULT_PERIOD = Period.of("2017-10-01", "2017-11-30")
