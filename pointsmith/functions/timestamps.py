"""Parsing of source timestamp strings, and timestamp arithmetic.

All timestamps are ``timestamp_ntz`` and are never cast to a timezone-aware type, so results are
independent of the session time zone and daylight saving time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, lit, substring, unix_date, when

SECONDS_PER_DAY = 86_400

# Spark's casts are lenient and accept values such as '2024-3-7'. These patterns enforce a strict
# format and rely on the cast to reject out-of-range dates and times.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)? *\z"

_EPOCH = datetime(1970, 1, 1)


def parse_date(column: str) -> Column:
    """Parse the first 10 characters of a string column as a date, or null if invalid."""
    return when(
        col(column).rlike(_DATE_PATTERN), substring(column, 1, 10).try_cast("date")
    )


def parse_timestamp(column: str) -> Column:
    """Parse the first 19 characters of a string column as ``timestamp_ntz``, or null if invalid.

    Fractional seconds and zone suffixes are truncated without conversion, and a date-only value
    parses as midnight. A valid date with a malformed time returns null, although
    :func:`parse_date` still accepts it.
    """
    prefix = substring(column, 1, 19)
    return when(prefix.rlike(_TIMESTAMP_PATTERN), prefix.try_cast("timestamp_ntz"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, truncated to seconds."""
    return lit(timestamp.isoformat(timespec="seconds")).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch, rounding down."""
    return floor((timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + seconds.cast("interval second")


def day_start_seconds(date_col: Column) -> Column:
    """Return the epoch seconds of midnight at the start of a date."""
    return unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def age_in_days(
    date_col: str, as_of: datetime, as_of_date: Column | None = None
) -> Column:
    """Return fractional days from the start of ``date_col`` to ``as_of``, negative for later dates.

    If given, ``as_of_date`` overrides the date part of ``as_of`` per row, keeping its time of day.
    """
    end_date = lit(as_of.date()) if as_of_date is None else as_of_date
    seconds_since_midnight = as_of.hour * 3600 + as_of.minute * 60 + as_of.second
    return datediff(end_date, date_col) + lit(seconds_since_midnight / SECONDS_PER_DAY)
