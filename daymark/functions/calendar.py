"""Column expressions for UTC dates, weekday (Monday to Friday) arithmetic and business date labels.

All calculations use epoch offsets, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_from_unix_date,
    date_sub,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from daymark.clock import DAY, HOUR
from daymark.functions.numbers import floor_div

SECONDS_PER_DAY = 86_400
# Inclusive epoch millisecond bounds for the years 1 to 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999

_FIRST_MONDAY = 4  # 1970-01-05, in days since the epoch
_SLASHED_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_DURATION = r"\A\s*([0-9]{1,9})([dhm]?)\s*\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, Spark's timestamp resolution."""
    return duration // timedelta(microseconds=1)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(ts), to_micros(DAY)).cast("int"))


def midnight_seconds(day: Column) -> Column:
    """Return the start of ``day`` (UTC) in epoch seconds."""
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def midnight(day: Column) -> Column:
    """Return the start of ``day`` (UTC) as a timestamp."""
    return timestamp_seconds(midnight_seconds(day))


def is_valid_epoch_ms(ms: Column) -> Column:
    """Check whether an epoch millisecond value falls in the years 1 to 9999."""
    return ms.between(EARLIEST_MS, LATEST_MS)


def in_lookback(ts: Column, now: datetime, lookback: timedelta) -> Column:
    """Check whether ``ts`` falls in the window (now - lookback, now]."""
    return (ts > lit(now - lookback)) & (ts <= lit(now))


def ceil_to_step(ts: Column, step: timedelta, origin: Column | None = None) -> Column:
    """Round ``ts`` up to a multiple of ``step`` from ``origin``, which defaults to the epoch."""
    ts_micros = unix_micros(ts)
    origin_offset = -ts_micros if origin is None else unix_micros(origin) - ts_micros
    return timestamp_micros(ts_micros + pmod(origin_offset, lit(to_micros(step))))


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return weekday(day) < 5


def weekday_number(day: Column) -> Column:
    """Return a sequential weekday index. Saturday and Sunday map to the preceding Friday."""
    days = unix_date(day) - _FIRST_MONDAY
    return floor_div(days, 7) * 5 + least(pmod(days, lit(7)), lit(4))


def weekday_at(number: Column) -> Column:
    """Convert a ``weekday_number`` index back to a date."""
    days = floor_div(number, 5) * 7 + pmod(number, lit(5)) + _FIRST_MONDAY
    return date_from_unix_date(days.cast("int"))


def add_weekdays(day: Column, count: int) -> Column:
    """Add ``count`` weekdays to ``day``. Return ``day`` unchanged if ``count`` is not positive."""
    return weekday_at(weekday_number(day) + count) if count > 0 else day


def subtract_weekdays(day: Column, count: int) -> Column:
    """Subtract ``count`` weekdays from ``day``. Return ``day`` unchanged if ``count`` is not positive."""
    return (
        weekday_at(weekday_number(date_sub(day, 1)) + 1 - count) if count > 0 else day
    )


def count_weekdays(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays from ``start_date`` to ``end_date``, inclusive."""
    return greatest(
        weekday_number(end_date) - weekday_number(date_sub(start_date, 1)), lit(0)
    )


def next_weekdays(day: Column, count: Column) -> Column:
    """Return an array of the next ``count`` weekdays after ``day``."""
    start = weekday_number(day)
    days = transform(sequence(start + 1, start + count), weekday_at)
    return when(count > 0, days).otherwise(array())


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of the weekdays from ``start_date`` to ``end_date``, inclusive."""
    return next_weekdays(date_sub(start_date, 1), count_weekdays(start_date, end_date))


def business_date(ts: Column, cutoff_hour: Column) -> Column:
    """Return the UTC date of ``ts`` if it is a weekday at or after the cutoff hour, otherwise the previous weekday."""
    hour = floor_div(pmod(unix_micros(ts), lit(to_micros(DAY))), to_micros(HOUR))
    return weekday_at(
        weekday_number(date_sub(utc_day(ts), (hour < cutoff_hour).cast("int")))
    )


def _parse_slashed_date(text: Column, iso_replacement: str) -> Column:
    return when(
        text.rlike(_SLASHED_DATE),
        regexp_replace(text, _SLASHED_DATE, iso_replacement).try_cast("date"),
    )


def parse_biz_date(text: Column) -> Column:
    """Parse a day/month/year date, returning null if it is invalid or has surrounding characters."""
    return _parse_slashed_date(text, "$3-$2-$1")


def parse_date_with_format(text: Column) -> dict[str, Column]:
    """Return the detected ``date_format`` and parsed ``biz_date``, preferring day-first when ambiguous."""
    day_first = parse_biz_date(text)
    month_first = _parse_slashed_date(text, "$3-$1-$2")
    date_format = (
        when(day_first.isNotNull() & month_first.isNotNull(), "ddmm_ambiguous")
        .when(day_first.isNotNull(), "ddmm")
        .when(month_first.isNotNull(), "mmdd")
        .otherwise("invalid")
    )
    return {"date_format": date_format, "biz_date": coalesce(day_first, month_first)}


def duration_seconds(text: Column, default: timedelta) -> Column:
    """Parse a duration such as ``30d``, ``2h``, ``10m`` or ``90`` into seconds, falling back to ``default``."""
    amount = regexp_extract(lower(text), _DURATION, 1).try_cast("bigint")
    unit = regexp_extract(lower(text), _DURATION, 2)
    factor = (
        when(unit == "d", SECONDS_PER_DAY)
        .when(unit == "h", 3600)
        .when(unit == "m", 60)
        .otherwise(1)
    )
    return coalesce(amount * factor, lit(int(default.total_seconds())))
