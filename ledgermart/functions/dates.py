"""Calendar arithmetic on date columns.

Every attribute is computed from the date alone. It needs no window or calendar table, works
for any year, and does not depend on the session's locale or time zone. Weeks start on Sunday,
except for ISO weeks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    concat,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    element_at,
    floor,
    hour,
    lit,
    lpad,
    minute,
    month,
    quarter,
    second,
    split,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    weekofyear,
    when,
    year,
)

# English names in calendar order.
WEEKDAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
MONTH_NAMES = "January February March April May June July August September October November December"
QUARTER_NAMES = "First Second Third Fourth"

MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting range, in full calendar years."""

    first_year: int = 2000
    years: int = 30

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.first_year + self.years - 1, 12, 31)

    def covers(self, column: str) -> Column:
        return col(column).between(self.first_day, self.last_day)


CALENDAR = Calendar()


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``lit`` would depend on the session time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(moment: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole seconds since 1970-01-01 00:00, with no time zone adjustment."""
    hours = unix_date(to_date(moment)).cast("bigint") * 24 + hour(moment)
    return (hours * 60 + minute(moment)) * 60 + second(moment)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``. The inverse of :func:`to_epoch_seconds`."""
    return timestamp_add("SECOND", seconds, wall_clock(datetime(1970, 1, 1)))


def to_date(moment: str) -> Column:
    return col(moment).cast("date")


def period_start(day: Column | str, unit: str) -> Column:
    """Return the start date of the month, quarter or year containing ``day``."""
    return trunc(day, unit)


def period_end(day: Column | str, unit: str) -> Column:
    """Return the end date of the period (day, month, quarter or year) containing ``day``."""
    if unit == "day":
        return F.to_date(day)
    if unit == "month":
        return F.last_day(day)
    return F.last_day(add_months(trunc(day, unit), MONTHS_PER_UNIT[unit] - 1))


def period_number(day: Column | str, unit: str) -> Column:
    """Return the sequential index of the date's day, month, quarter or year."""
    if unit == "day":
        return unix_date(day)
    return floor((year(day) * 12 + month(day) - 1) / MONTHS_PER_UNIT[unit]).cast("int")


def add_periods(day: Column | str, unit: str, count: Column | int) -> Column:
    """Add ``count`` periods to a date, clamping to month end if the target month is too short."""
    return (
        date_add(day, count)
        if unit == "day"
        else add_months(day, count * MONTHS_PER_UNIT[unit])
    )


def period_diff(start_date: Column | str, end_date: Column | str, unit: str) -> Column:
    """Count period boundaries crossed, not elapsed time: 31 December to 1 January is one day, month and year."""
    return period_number(end_date, unit) - period_number(start_date, unit)


def week_of_period(day: Column | str, unit: str) -> Column:
    """Return the week of the month or year. Week 1 starts on the first day and later weeks start on Sunday."""
    start = trunc(day, unit)
    return ceil((datediff(day, start) + dayofweek(start)) / 7).cast("tinyint")


def weekday_occurrence(day: Column | str) -> Column:
    """Return the weekday's occurrence within the month, e.g. 2 for the second Monday."""
    return ceil(dayofmonth(day) / 7).cast("tinyint")


def ordinal_suffix(day: Column | str) -> Column:
    day_of_month = dayofmonth(day)
    return (
        when(day_of_month.isin(1, 21, 31), "st")
        .when(day_of_month.isin(2, 22), "nd")
        .when(day_of_month.isin(3, 23), "rd")
        .otherwise("th")
    )


def _name_at(names: str, position: Column) -> Column:
    return element_at(split(lit(names), " "), position)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def weekday_name(day: Column | str) -> Column:
    return _name_at(WEEKDAY_NAMES, dayofweek(day))


def month_name(day: Column | str) -> Column:
    return _name_at(MONTH_NAMES, month(day))


def day_label(day: Column | str) -> Column:
    """Format a date as a label, e.g. ``Saturday 2nd March``."""
    ordinal = concat(dayofmonth(day).cast("string"), ordinal_suffix(day))
    return concat(weekday_name(day), lit(" "), ordinal, lit(" "), month_name(day))


def compact_date(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, e.g. ``20240302``."""
    return _zero_pad(year(day) * 10_000 + month(day) * 100 + dayofmonth(day), 8)


def us_date(day: Column | str) -> Column:
    """Format a date as ``MM/dd/yyyy``, e.g. ``03/02/2024``."""
    slash = lit("/")
    return concat(
        _zero_pad(month(day), 2),
        slash,
        _zero_pad(dayofmonth(day), 2),
        slash,
        _zero_pad(year(day), 4),
    )


DATE_ATTRIBUTES: dict[str, Callable[[str], Column]] = {
    "day": lambda day: dayofmonth(day).cast("tinyint"),
    "day_suffix": ordinal_suffix,
    "day_of_year": lambda day: dayofyear(day).cast("smallint"),
    "weekday": lambda day: dayofweek(day).cast("tinyint"),
    "weekday_name": weekday_name,
    "is_weekend": lambda day: dayofweek(day).isin(1, 7),
    "dow_in_month": weekday_occurrence,
    "week_of_month": lambda day: week_of_period(day, "month"),
    "week_of_year": lambda day: week_of_period(day, "year"),
    "iso_week_of_year": lambda day: weekofyear(day).cast("tinyint"),
    "month": lambda day: month(day).cast("tinyint"),
    "month_name": month_name,
    "quarter": lambda day: quarter(day).cast("tinyint"),
    "quarter_name": lambda day: _name_at(QUARTER_NAMES, quarter(day)),
    "year": year,
    "day_label": day_label,
    "compact_date": compact_date,
    "us_date": us_date,
    "mmyyyy": lambda day: _zero_pad(month(day) * 10_000 + year(day), 6),
    "month_year": lambda day: concat(
        substring(month_name(day), 1, 3), _zero_pad(year(day), 4)
    ),
}


def date_attributes(day: str, *names: str) -> list[Column]:
    """Return the requested :data:`DATE_ATTRIBUTES` of a date column, each aliased to its attribute name."""
    return [DATE_ATTRIBUTES[name](day).alias(name) for name in names]
