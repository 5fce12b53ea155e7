"""Calendar attributes: weekdays, periods of the day, months and recency bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofweek, lit, month, trunc, when, year

# Weekday codes, Sunday to Saturday.
WEEKDAY_CODES = ("0", "1", "2", "3", "4", "5", "6")

# Published time-of-day labels with inclusive hour ranges. All other hours map to EARLY_MORNING.
DAYTIME_PERIODS = {"Manhã": (7, 12), "Tarde": (13, 18), "Noite": (19, 23)}
EARLY_MORNING = "Madrugada"
DAY_PERIODS = (*DAYTIME_PERIODS, EARLY_MORNING)

LAPSED = "lapsed"


def weekday_code(timestamp: Column | str) -> Column:
    """Return the weekday as a string, from '0' for Sunday to '6' for Saturday."""
    return (dayofweek(timestamp) - 1).cast("string")


def day_period(timestamp: Column | str) -> Column:
    """Return the time-of-day label. Null timestamps map to ``EARLY_MORNING``."""
    hour = F.hour(timestamp)
    daytime = (
        when(hour.between(*hours), period) for period, hours in DAYTIME_PERIODS.items()
    )
    return coalesce(*daytime, lit(EARLY_MORNING))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    months = (year(end) - year(start)) * 12 + month(end) - month(start)
    return months.cast("bigint")


def recency_band(days_inactive: Column, thresholds: Sequence[int]) -> Column:
    """Return 'dN' for the smallest threshold N above ``days_inactive``, or 'lapsed' if none is.

    Null input returns null.
    """
    band = when(days_inactive >= max(thresholds), LAPSED)
    for threshold in sorted(thresholds):
        band = band.when(days_inactive < threshold, f"d{threshold}")
    return band
