"""Strict date parsing and calendar features. Results are independent of the session time zone."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    cos,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    hour,
    last_day,
    lit,
    make_date,
    make_timestamp_ntz,
    sin,
    to_date,
    to_timestamp_ntz,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from featureworks.functions.columns import ColumnLike, col
from featureworks.functions.numbers import flag

DAYS_PER_YEAR = 365.2425
FRIDAY, SUNDAY = 4, 6

# Regex for each datetime field, keyed by width. Spark's parser alone would also accept signs and extra digits.
_FIELD_PATTERNS = {4: "(?!0000)[0-9]{4}", 2: "[0-9]{2}", 1: "[0-9]{1,2}"}

CALENDAR_PARTS = ("year", "month", "week", "day", "weekday", "day_of_year")
BOUNDARY_FLAGS = (
    "month_start",
    "month_end",
    "quarter_start",
    "quarter_end",
    "year_start",
    "year_end",
)


def _period_start_flag(unit: str, day: Column) -> Column:
    return flag(trunc(day, unit) == to_date(day))


_PART_EXTRACTORS = {
    "year": year,
    "month": F.month,
    "week": weekofyear,
    "day": dayofmonth,
    "weekday": weekday,
    "day_of_year": dayofyear,
    "hour": hour,
    "season": lambda day: (F.month(day) % 12 / 3).cast("int") + 1,
    "elapsed": lambda day: unix_date(to_date(day)).cast("bigint") * 86_400,
    "days_left_in_month": lambda day: datediff(last_day(day), day),
    "month_start": lambda day: _period_start_flag("month", day),
    "month_end": lambda day: _period_start_flag("month", date_add(day, 1)),
    "quarter_start": lambda day: _period_start_flag("quarter", day),
    "quarter_end": lambda day: _period_start_flag("quarter", date_add(day, 1)),
    "year_start": lambda day: _period_start_flag("year", day),
    "year_end": lambda day: _period_start_flag("year", date_add(day, 1)),
}


def _matches_format(text: Column, pattern: str) -> Column:
    regex = re.sub(
        r"([yMdHms])\1*",
        lambda match: _FIELD_PATTERNS[len(match[0])],
        re.escape(pattern),
    )
    return text.rlike(rf"\A{regex}\z")


def fix_century(day: ColumnLike, latest_year: int) -> Column:
    """Move a date back by 100 years if its year is after ``latest_year``."""
    return add_months(col(day), flag(year(col(day)) > latest_year) * -1200)


def parse_date(column: ColumnLike, *patterns: str, latest_year: int = 2068) -> Column:
    """Parse a date using the first numeric pattern that matches exactly, such as ``dd/MM/yy`` or ``yyyy-M-d``.

    Two-digit years resolve to the 100-year window ending in ``latest_year``. Unmatched strings and
    invalid calendar dates return null.
    """
    text, candidates = col(column), []
    for pattern in patterns:
        parsed = when(_matches_format(text, pattern), try_to_date(text, pattern))
        candidates.append(
            parsed if "yyyy" in pattern else fix_century(parsed, latest_year)
        )
    return coalesce(*candidates)


def parse_timestamp(column: ColumnLike, pattern: str) -> Column:
    """Read text such as ``dd-MM-yyyy HH:mm`` as a timestamp without zone; null if it does not fit."""
    text = col(column)
    is_valid = (
        _matches_format(text, pattern)
        & try_to_timestamp(text, lit(pattern)).isNotNull()
    )
    return to_timestamp_ntz(when(is_valid, text), lit(pattern))


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    return datediff(col(end), col(start))


def age_years(birth_date: ColumnLike, as_of_date: ColumnLike) -> Column:
    """Return the age in whole years using the average year length. May be off by one near a birthday."""
    return floor(days_between(birth_date, as_of_date) / DAYS_PER_YEAR).cast("int")


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour."""
    ts = col(timestamp)
    zero = lit(0)
    return make_timestamp_ntz(
        year(ts), F.month(ts), dayofmonth(ts), hour(ts), zero, zero
    )


def to_period(day: ColumnLike) -> Column:
    """Convert a date to a ``yyyymm`` integer."""
    return year(col(day)) * 100 + F.month(col(day))


def period_year(period: ColumnLike) -> Column:
    return (col(period) / 100).cast("int")


def period_month(period: ColumnLike) -> Column:
    return col(period) % 100


def next_period(period: ColumnLike) -> Column:
    next_january = (period_year(period) + 1) * 100 + 1
    return when(period_month(period) >= 12, next_january).otherwise(col(period) + 1)


def date_parts(
    day: ColumnLike, parts: Iterable[str], prefix: str = ""
) -> dict[str, Column]:
    """Extract the requested parts of a date or timestamp.

    Supports ``CALENDAR_PARTS`` (ISO weeks; Monday is weekday 0), the 0/1 ``BOUNDARY_FLAGS``, ``hour``,
    ``season`` (1 for December to February), ``days_left_in_month`` and ``elapsed`` (Unix epoch seconds
    at the start of the day).
    """
    return {prefix + part: _PART_EXTRACTORS[part](col(day)) for part in parts}


def cyclic_date_parts(column: ColumnLike) -> dict[str, Column]:
    """Encode a date's position in its week, month and year as sine/cosine pairs, so each cycle wraps around."""
    day = col(column)
    year_end = make_date(year(day), lit(12), lit(31))
    phases = {
        "weekday": weekday(day) / 7,
        "day": (dayofmonth(day) - 1) / dayofmonth(last_day(day)),
        "month": (F.month(day) - 1) / 12,
        "day_of_year": (dayofyear(day) - 1) / dayofyear(year_end),
    }
    return {
        f"{name}_{trig_fn.__name__}": trig_fn(2 * math.pi * phase)
        for name, phase in phases.items()
        for trig_fn in (sin, cos)
    }


@dataclass(frozen=True)
class Holiday:
    """A holiday that recurs annually on fixed ``(month, day)`` dates, or lasts ``days`` days from each start date."""

    name: str
    every_year: Sequence[tuple[int, int]] = ()
    starts: Sequence[str] = ()
    days: int = 1

    def falls_on(self, column: ColumnLike) -> Column:
        day = col(column)
        recurring_dates = [
            100 * month + day_of_month for month, day_of_month in self.every_year
        ]
        explicit_dates = [
            date.fromisoformat(start) + timedelta(n)
            for start in self.starts
            for n in range(self.days)
        ]
        return (100 * F.month(day) + dayofmonth(day)).isin(recurring_dates) | day.isin(
            explicit_dates
        )


def holiday_flags(day: ColumnLike, holidays: Iterable[Holiday]) -> dict[str, Column]:
    return {holiday.name: flag(holiday.falls_on(day)) for holiday in holidays}
