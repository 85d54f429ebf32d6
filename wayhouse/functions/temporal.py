"""Strict parsing of date and time strings, and calendar arithmetic.

A time of day is stored as an ``HH:mm:ss`` string, which sorts and compares correctly. Nothing here
depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    datediff,
    dayofmonth,
    lit,
    month,
    regexp_extract,
    rpad,
    substring,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
DURATION_PATTERN = r"\A([0-9]{1,3})h ([0-9]{1,2})m\z"

# Time zone of the timestamps in the audit columns.
AUDIT_TIMEZONE = "Asia/Jakarta"

FIRST_DAY_HOUR, LAST_DAY_HOUR = 6, 17
SECONDS_PER_DAY = 86_400


def parse_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    date_str = col(column)
    return when(date_str.rlike(DATE_PATTERN), date_str.try_cast("date"))


def is_malformed_date(column: str) -> Column:
    """Check whether the value is non-null but rejected by ``parse_date``."""
    return col(column).isNotNull() & parse_date(column).isNull()


def is_malformed_time(column: str) -> Column:
    """Check whether the value is non-null but not a valid ``H:mm`` or ``H:mm:ss`` time."""
    return col(column).isNotNull() & ~col(column).rlike(TIME_PATTERN)


def normalize_time(column: str) -> Column:
    """Normalise a well-formed time to ``HH:mm:ss``, so that ``8:30`` and ``08:30:00`` compare equal."""
    time_str = col(column)
    padded_time = when(
        substring(time_str, 2, 1) == ":", concat(lit("0"), time_str)
    ).otherwise(time_str)
    return rpad(padded_time, 8, ":00")


def extract_hour(time_column: str) -> Column:
    """Extract the hour from an ``HH:mm:ss`` time."""
    return substring(time_column, 1, 2).cast("int")


def second_of_day(time_column: str) -> Column:
    """Convert an ``HH:mm:ss`` time to seconds since midnight."""
    minute, second = (substring(time_column, start, 2).cast("int") for start in (4, 7))
    return extract_hour(time_column) * 3600 + minute * 60 + second


def epoch_seconds(date_column: str, time_column: str) -> Column:
    """Convert a date and ``HH:mm:ss`` time to seconds since the Unix epoch, ignoring daylight saving time."""
    return unix_date(date_column).cast("bigint") * SECONDS_PER_DAY + second_of_day(
        time_column
    )


def parse_duration_minutes(column: str) -> Column:
    """Parse a duration such as ``135`` or ``2h 15m`` into minutes, returning null for other formats."""
    numeric_minutes = col(column).try_cast("smallint")
    hours, minutes = (
        regexp_extract(column, DURATION_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return when(numeric_minutes >= 0, numeric_minutes).otherwise(60 * hours + minutes)


def day_or_night(hour: Column) -> Column:
    """Return ``Day`` from 06:00 to 17:59, ``Night`` for other hours, and null if the hour is null."""
    return when(hour.between(FIRST_DAY_HOUR, LAST_DAY_HOUR), "Day").when(
        hour.isNotNull(), "Night"
    )


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def nights_booked() -> Column:
    """Return the days from check-in to check-out, which may be zero or negative; null if either date is null."""
    return datediff("check_out_date", "check_in_date")


def age_in_years(birthdate: Column | str, as_of: Column | str) -> Column:
    """Return the age in whole years on ``as_of``. In non-leap years, a 29 February birthday falls on 1 March."""

    def month_and_day(day: Column | str) -> Column:
        return month(day) * 100 + dayofmonth(day)

    return (
        year(as_of)
        - year(birthdate)
        - (month_and_day(as_of) < month_and_day(birthdate)).cast("int")
    )


def to_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to UTC. Naive datetimes are ambiguous and raise ``ValueError``."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(timezone.utc)


def audit_columns(run_time: datetime, time_zone: str = AUDIT_TIMEZONE) -> list[Column]:
    """Return ``created_at`` and ``updated_at`` columns set to the run time as local time in ``time_zone``."""
    utc_timestamp = lit(to_utc(run_time).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    local_timestamp = convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)
    return [local_timestamp.alias("created_at"), local_timestamp.alias("updated_at")]
