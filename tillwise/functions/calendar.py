"""Date ranges and calendar fields, independent of the session time zone and locale."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    element_at,
    get,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    year,
)

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
SATURDAY = DAY_NAMES.index("Saturday")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``; empty if ``last < first``."""

    first: date
    last: date

    @classmethod
    def ending(cls, end_date: date, days: int) -> Self:
        """Create a range of ``days`` days ending on ``end_date``, inclusive."""
        return cls(end_date - timedelta(days - 1), end_date)

    @classmethod
    def fromisoformat(cls, text: str) -> Self:
        """Parse an ISO 8601 interval produced by ``isoformat``."""
        return cls(*map(date.fromisoformat, text.split("/")))

    def isoformat(self) -> str:
        """Format the range as an ISO 8601 interval, such as 2026-01-01/2026-01-31."""
        return f"{self.first}/{self.last}"

    def __len__(self) -> int:
        return max(0, self.offset(self.last) + 1)

    def offset(self, day: date) -> int:
        """Return the number of days from ``first`` to ``day``."""
        return (day - self.first).days

    def skip(self, days: int) -> Self:
        """Return the range without its first ``days`` days."""
        return type(self)(self.first + timedelta(days), self.last)

    def before(self, cutoff_date: date) -> Self:
        """Return the subrange strictly before ``cutoff_date``."""
        return type(self)(self.first, min(self.last, cutoff_date - timedelta(1)))

    def covers(self, column: str) -> Column:
        """Return a predicate that is true where the date column falls within the range."""
        return col(column).between(self.first, self.last)


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return calendar attributes for reports, with English names and Monday as day 1."""
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "month_name": element_at(lit(MONTH_NAMES), month(date_col)),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "day_of_week": weekday(date_col) + 1,
        "day_name": get(lit(DAY_NAMES), weekday(date_col)),
        "is_weekend": weekday(date_col) >= SATURDAY,
    }


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Return integer calendar features for demand models, with Monday as day 0."""
    return {
        "day_of_week": weekday(date_col),
        "month": month(date_col),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "is_weekend": (weekday(date_col) >= SATURDAY).cast("int"),
    }
