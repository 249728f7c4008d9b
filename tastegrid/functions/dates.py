"""Date helpers for UTC epoch seconds. All are independent of the session time zone and locale."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    extract,
    get,
    hour,
    last_day,
    lit,
    minute,
    unix_date,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY = -719_162
LAST_DAY = 2_932_896

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND = ("Saturday", "Sunday")


def epoch_day(seconds: Column) -> Column:
    """Return the number of days since 1970-01-01, rounded down, using exact integer arithmetic."""
    truncated_days = call_function("div", seconds, lit(SECONDS_PER_DAY))
    return truncated_days - (seconds % SECONDS_PER_DAY < 0).cast("long")


def date_of_day(day: Column) -> Column:
    """Convert an epoch day to a date, or null outside the years 1 to 9999."""
    return when(day.between(FIRST_DAY, LAST_DAY), date_from_unix_date(day.cast("int")))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return date_of_day(epoch_day(seconds))


def utc_month_end(seconds: Column) -> Column:
    """Return the last day of the UTC month for the given epoch seconds."""
    return last_day(utc_date(seconds))


def day_name(date: Column) -> Column:
    """Return the English weekday name of a date."""
    return get(lit(list(DAY_NAMES)), weekday(date))


def is_day_of_week_in(date: Column, days: Sequence[str] = WEEKEND) -> Column:
    """Return whether a date falls on one of the given days of the week."""
    return weekday(date).isin([DAY_NAMES.index(day) for day in days])


def epoch_seconds(ts_ntz: Column) -> Column:
    """Convert a timestamp without time zone, interpreted as UTC, to exact decimal epoch seconds."""
    minutes = (
        unix_date(ts_ntz.cast("date")).cast("long") * 24 + hour(ts_ntz)
    ) * 60 + minute(ts_ntz)
    return minutes * 60 + extract(lit("SECOND"), ts_ntz)
