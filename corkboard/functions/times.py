"""Parse, format and bucket timestamps in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# (first year, last year), both inclusive.
YearRange = tuple[int, int]

# Components of the accepted ISO-8601 formats.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_microseconds(duration)} microseconds"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset. Invalid input returns null.

    The format is validated first because a plain cast also accepts strings such as ``12:30``, using today's date.
    """
    text = F.trim(text)
    with_zone = (
        F.when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast(TimestampType())


def format_iso_time(time: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss`` in UTC, with six fractional digits only if the fraction is non-zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch)
    text = F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the bucket index of ``time``, counted from the Unix epoch. ``width`` must be whole seconds."""
    return F.floor(F.unix_seconds(time) / width.total_seconds())


def utc_date(time: Column) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(time_bucket(time, timedelta(days=1)).cast("int"))


def utc_year(time: Column) -> Column:
    """Return the calendar year of ``time`` in UTC."""
    return F.year(utc_date(time))


def in_year_range(year_column: str, years: YearRange) -> Column:
    """Return true if ``year_column`` is within the inclusive range ``years``."""
    first_year, last_year = years
    # Predicate pushdown inlines the timestamp parsing; ``isin`` then evaluates it once, ``between`` three times.
    return F.col(year_column).isin(*range(first_year, last_year + 1))


def timestamp_in_year_range(time_column: str, years: YearRange) -> Column:
    """Like ``in_year_range``, but for a stored timestamp. Uses a range predicate to allow file skipping."""
    start, end_exclusive = (
        F.lit(f"{year:04}-01-01T00:00:00Z").cast(TimestampType())
        for year in (years[0], years[1] + 1)
    )
    return (F.col(time_column) >= start) & (F.col(time_column) < end_exclusive)


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1
