"""The reporting calendar: as-of times, trailing windows and month boundaries."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

# The last closed reporting period and the cutoff for subsequent change feeds. Jobs called from
# Python default to these values so that results are reproducible. The CLI defaults to the
# current time.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = datetime(2025, 6, 30, 18)
FEED_CUTOFF = PERIOD_END + timedelta(days=14)

# Trailing window lengths for the customer profile, in days, and the length used for "recent".
WINDOW_DAYS = (56, 28, 14, 7)
RECENT_DAYS = 28
MAX_WINDOW_DAYS = max(WINDOW_DAYS)

# Maps column suffix to window length, starting with the unbounded lifetime window.
WINDOWS: dict[str, int | None] = {
    "life": None,
    **{f"d{days}": days for days in WINDOW_DAYS},
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def window_start(as_of: datetime, days: int) -> date:
    """Return the earliest date that starts at most ``days`` days before ``as_of``.

    Age is measured from midnight, so the window covers ``days`` dates including the as-of date,
    or ``days + 1`` dates when ``as_of`` is exactly midnight.
    """
    at_midnight = as_of.time().replace(microsecond=0) == time.min
    return as_of.date() - timedelta(days=days if at_midnight else days - 1)


def next_month_start(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return all month-end dates from ``start_date`` to ``end_date``, inclusive."""
    dates = []
    next_month = next_month_start(start_date)
    while (month_end := next_month - timedelta(days=1)) <= end_date:
        dates.append(month_end)
        next_month = next_month_start(next_month)
    return dates
