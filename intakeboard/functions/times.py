"""Date and time arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    hour,
    lit,
    minute,
    substring_index,
    to_date,
    trunc,
    unix_date,
)

from intakeboard.settings import Settings

MINUTE, HOUR, DAY = 60, 3600, 86400
DAYS_PER_WEEK = 7


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat(' ')}'")


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours} HOURS")


def explode_dates(dates: Sequence[date]) -> Column:
    """Return a column that expands each input row into one row per date."""
    return lit(dates[0]) if len(dates) == 1 else explode(lit(list(dates)))


def at_time(date_col: str, time_of_day: time) -> Column:
    """Combine a date column and a time of day into a timestamp."""
    return col(date_col).cast("timestamp_ntz") + expr(
        f"INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND"
    )


def days_between(start: Column | str | date, end: Column | str | date) -> Column:
    """Return the number of calendar days from the date of `start` to the date of `end`."""
    start, end = (
        lit(value) if isinstance(value, date) else to_date(value)
        for value in (start, end)
    )
    return datediff(end, start).cast("bigint")


def elapsed_time(start: str, end: str, unit_seconds: int) -> Column:
    """Return the fractional time from `start` to `end` in MINUTE, HOUR or DAY units, with microsecond precision."""
    return (col(end) - col(start)).cast("decimal(18,6)").cast("double") / unit_seconds


def epoch_minutes(timestamp_col: str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return (
        unix_date(to_date(timestamp_col)).cast("bigint") * 24 + hour(timestamp_col)
    ) * 60 + minute(timestamp_col)


def local_date(timestamp_col: str, settings: Settings) -> Column:
    return to_date(col(timestamp_col) + hours_interval(settings.utc_offset_hours))


def report_date(timestamp_col: str, settings: Settings) -> Column:
    """Return the first report date that includes a timestamp: the date of the first cutoff strictly after it."""
    return to_date(col(timestamp_col) + hours_interval(24 - settings.cutoff_utc_hour))


def to_week_start(date_col: Column) -> Column:
    return trunc(date_col, "week")


def to_year_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return substring_index(to_date(date_col).cast("string"), "-", 2)
