"""Date arithmetic for job parameters. See ``daymark.functions.calendar`` for the column equivalents."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

CUTOFF_HOUR = 6
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def epoch_ms(timestamp: datetime) -> int:
    """Return whole milliseconds since the Unix epoch. ``timestamp`` must be timezone-aware."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def business_date_at(now: datetime, cutoff_hour: int = CUTOFF_HOUR) -> date:
    """Return the latest weekday whose cutoff hour (UTC) has been reached."""
    day = (now.astimezone(UTC) - cutoff_hour * HOUR).date()
    return day - max(0, day.weekday() - 4) * DAY
