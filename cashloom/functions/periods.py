"""Time-zone-independent expressions for days, Sunday-based weeks and calendar months.

Periods are represented as consecutive integer indexes, so that the next period is always
``index + 1`` and a range of periods is a ``sequence``.
"""

import calendar
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.schemas import DAY, TIME

# The Unix epoch falls on a Thursday, four days after the Sunday that starts week 0.
_EPOCH_WEEKDAY = 4


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast(DAY)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal without a time zone. Dates are treated as midnight."""
    return F.lit(value.isoformat()).cast(TIME)


def in_date_range(column: str, start: date, end: date) -> Column:
    """Match timestamps from ``start`` through the end of day on ``end``; supports pushdown."""
    return F.col(column).between(
        timestamp_literal(start), timestamp_literal(datetime.combine(end, time.max))
    )


def year_and_month(column: str) -> list[Column]:
    return [F.year(column).alias("year"), F.month(column).alias("month")]


def year_month(column: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(column) * 100 + F.month(column)


def year_month_day(column: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year_month(column) * 100 + F.dayofmonth(column)


def year_week(column: Column | str) -> Column:
    """Return the week as yyyyww: the year of its Sunday and that Sunday's ordinal in the year."""
    sunday = F.date_sub(F.next_day(column, "Sunday"), 7)
    return F.year(sunday) * 100 + F.ceil(F.dayofyear(sunday) / 7).cast("int")


def day_index(column: Column | str) -> Column:
    return F.unix_date(F.to_date(column))


def week_index(column: Column | str) -> Column:
    return F.floor((day_index(column) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_start(index: Column) -> Column:
    return F.date_from_unix_date(index * 7 - _EPOCH_WEEKDAY)


def month_index(column: Column | str) -> Column:
    return F.year(column) * 12 + F.month(column) - 1


def date_to_month_index(day: date) -> int:
    """Return the ``month_index`` value for a Python date."""
    return day.year * 12 + day.month - 1


def month_start(index: Column) -> Column:
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def _expand_to_full_weeks(start: date, end: date) -> tuple[date, date]:
    sunday = start.toordinal() - start.isoweekday() % 7
    saturday = end.toordinal() + 6 - end.isoweekday() % 7
    return date.fromordinal(max(sunday, 1)), date.fromordinal(
        min(saturday, date.max.toordinal())
    )


def _expand_to_full_months(start: date, end: date) -> tuple[date, date]:
    return start.replace(day=1), end.replace(
        day=calendar.monthrange(end.year, end.month)[1]
    )


@dataclass(frozen=True)
class Granularity:
    """A time grain and the functions that bucket dates into its periods."""

    unit: str
    index: Callable[[Column | str], Column]
    first_day: Callable[[Column], Column]
    label: Callable[[Column | str], Column]
    whole_periods: Callable[[date, date], tuple[date, date]]

    def last_day(self, index: Column) -> Column:
        return F.date_sub(self.first_day(index + 1), 1)


GRANULARITIES = {
    "daily": Granularity(
        "day",
        day_index,
        F.date_from_unix_date,
        year_month_day,
        lambda start, end: (start, end),
    ),
    "weekly": Granularity(
        "week", week_index, week_start, year_week, _expand_to_full_weeks
    ),
    "monthly": Granularity(
        "month", month_index, month_start, year_month, _expand_to_full_months
    ),
}
