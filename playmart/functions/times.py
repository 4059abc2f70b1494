"""UTC date and time expressions for epoch milliseconds.

Date parts are derived with integer arithmetic and date functions, never from local timestamps,
so results do not depend on the session or system time zone.
"""

from __future__ import annotations

import datetime as dt
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    lit,
    month,
    pmod,
    timestamp_millis,
    trunc,
    weekofyear,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


class WeekdayNumbering(Enum):
    """Numbering conventions for the days of the week."""

    MONDAY_0 = "monday_0"
    SUNDAY_0 = "sunday_0"
    SUNDAY_1 = "sunday_1"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` towards negative infinity to a multiple of ``step``."""
    long_value = as_column(value).cast("bigint")
    return long_value - pmod(long_value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. The result is exact over the full 64-bit range."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def midnight_ms(day: dt.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def ms_to_timestamp(ms: Column | str, step_ms: int = 1) -> Column:
    """Convert ``ms`` to a timestamp, floored to a multiple of ``step_ms``."""
    return timestamp_millis(ms if step_ms == 1 else floor_to(ms, step_ms))


def utc_date(ms: Column | str) -> Column:
    """Return the UTC date of ``ms``."""
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor_div(ms, HOUR_MS), lit(24)).cast("int")


def week_start(ms: Column | str) -> Column:
    """Return the UTC Monday on or before ``ms``."""
    return trunc(utc_date(ms), "week")


def month_start(ms: Column | str) -> Column:
    """Return the first day of the UTC month containing ``ms``."""
    return trunc(utc_date(ms), "month")


def weekday(
    ms: Column | str, numbering: WeekdayNumbering = WeekdayNumbering.MONDAY_0
) -> Column:
    """Return the UTC day of the week in the given numbering."""
    day = utc_date(ms)
    if numbering is WeekdayNumbering.MONDAY_0:
        return F.weekday(day)
    return (
        dayofweek(day) - 1 if numbering is WeekdayNumbering.SUNDAY_0 else dayofweek(day)
    )


def month_parts(ms: Column | str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns for ``ms``."""
    day = utc_date(ms)
    return {"year": year(day), "month": month(day)}


def time_parts(ms: Column | str, numbering: WeekdayNumbering) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, ``year`` the calendar year."""
    day = utc_date(ms)
    return {
        "hour": utc_hour(ms),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "weekday": weekday(ms, numbering),
    }
