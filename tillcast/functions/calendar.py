"""Date parts, cyclical encodings, flags and labels, all independent of the session locale and time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    cos,
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    get,
    last_day,
    lit,
    lpad,
    make_date,
    next_day,
    quarter,
    sin,
    trunc,
    unix_seconds,
    weekofyear,
)

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
MONDAY, SATURDAY, SUNDAY = 0, 5, 6
SECONDS_PER_DAY = 86_400


def weekday_label(weekday: Column) -> Column:
    """Return the English name of a weekday number (Monday = 0)."""
    return get(lit(DAY_NAMES), weekday)


def month_label(month: Column) -> Column:
    """Return the English name of a month number (January = 1)."""
    return get(lit(MONTH_NAMES), month - 1)


def day_name(date_col: Column | str) -> Column:
    """Return the English weekday name of a date."""
    return weekday_label(F.weekday(date_col))


def month_day_number(date_col: Column | str) -> Column:
    """Encode month and day as a sortable integer, e.g. 1224 for 24 December."""
    return F.month(date_col) * 100 + dayofmonth(date_col)


def month_day(date_col: Column | str) -> Column:
    """Format a date as ``MM-dd``."""
    return concat(
        _zero_pad(F.month(date_col), 2), lit("-"), _zero_pad(dayofmonth(date_col), 2)
    )


def format_forecast_id(date_col: str, group_col: str) -> Column:
    """Build the ID used in forecast files: the date as ``yyMMdd``, followed by the group number."""
    date_key = F.year(date_col) % 100 * 10_000 + month_day_number(date_col)
    return concat(_zero_pad(date_key, 6), col(group_col).cast("string"))


def week_of_month_index(date_col: Column | str) -> Column:
    """Return the zero-based week of the month, with weeks starting on Monday."""
    first_weekday = F.weekday(trunc(date_col, "month"))
    return _floor_divide(first_weekday + dayofmonth(date_col) - 1, 7)


def is_weekend(date_col: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date_col) >= SATURDAY).cast("int")


def cyclical_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as ``<name>_sin`` and ``<name>_cos``, so the end of a cycle is close to its start."""
    angle = value * (2 * math.pi) / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def weekly_and_yearly_encodings(date_col: Column | str) -> dict[str, Column]:
    """Return cyclical day-of-week and day-of-year encodings. The yearly period is 365 days, even in leap years."""
    return cyclical_encoding("dow", F.weekday(date_col), 7) | cyclical_encoding(
        "doy", dayofyear(date_col), 365
    )


def calendar_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the 19 numeric calendar features of a date, keyed by column name.

    ``season`` ranges from 1 (December to February) to 4 (September to November). The holiday season runs from
    20 December to 6 January. The Easter period covers every Saturday, Sunday and Monday in March and April; see
    :func:`easter_sunday` for the exact date.
    """
    month = F.month(date_col)
    weekday = F.weekday(date_col)
    return {
        "year": F.year(date_col),
        "month": month,
        "day": dayofmonth(date_col),
        "day_of_week": weekday,
        "day_of_year": dayofyear(date_col),
        "iso_week": weekofyear(date_col),
        "quarter": quarter(date_col),
        "season": _floor_divide(month % 12, 3) + 1,
        **cyclical_encoding("month", month, 12),
        **weekly_and_yearly_encodings(date_col),
        "is_weekend": is_weekend(date_col),
        "is_month_start": (dayofmonth(date_col) == 1).cast("int"),
        "is_month_end": (datediff(last_day(date_col), date_col) == 0).cast("int"),
        "is_holiday_season": (~month_day_number(date_col).between(107, 1219)).cast(
            "int"
        ),
        "is_easter_period": (
            month.isin(3, 4) & weekday.isin(SATURDAY, SUNDAY, MONDAY)
        ).cast("int"),
    }


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, with the Gauss-Lichtenberg algorithm."""
    century = _floor_divide(year, 100)
    metonic_year = year % 19
    lunar_shift = (
        15 + _floor_divide(3 * century + 3, 4) - _floor_divide(8 * century + 13, 25)
    )
    full_moon_offset = (19 * metonic_year + lunar_shift) % 30
    correction = _floor_divide(full_moon_offset + _floor_divide(metonic_year, 11), 29)
    equinox = make_date(year, lit(3), lit(21))
    return next_day(
        date_add(equinox, (full_moon_offset - correction).cast("int")), "Sunday"
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_floor_divide(unix_seconds(instant), SECONDS_PER_DAY))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return floor(dividend / divisor).cast("int")


def _zero_pad(value: Column, width: int) -> Column:
    return lpad(value.cast("string"), width, "0")
