"""Date and time column expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 52 weeks, so a one-year lag lands on the same weekday and nearly the same date.
RETAIL_YEAR_DAYS = 364


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day, "month")


def validate_horizon(days: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is negative."""
    if days < 0:
        raise ValueError(f"a horizon cannot be negative, got {days}")


def days_after(day: Column | str, n_days: int) -> Column:
    """Return an array of the ``n_days`` calendar days after ``day``."""
    validate_horizon(n_days)
    return F.slice(F.sequence(day, F.date_add(day, n_days)), 2, n_days)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp_ltz``, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp_ltz")
