"""Time helpers computed from epoch microseconds, so results are UTC whatever the session zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (value if value.tzinfo else value.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)


def utc(text: str) -> Column:
    """Literal instant from ISO-8601 text with an offset or ``Z``."""
    return F.lit(_instant(text)).cast("timestamp")


def micros(text: str) -> int:
    """Epoch microseconds of ISO-8601 text with an offset or ``Z``."""
    return (_instant(text) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_MINUTE))


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC, independent of the session time zone."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    in_day = us - day * F.lit(MICROS_PER_DAY)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        date_text,
        (in_day / F.lit(MICROS_PER_HOUR)).cast("int"),
        (F.pmod(in_day, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int"),
        (F.pmod(in_day, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int"),
        F.pmod(in_day, F.lit(MICROS_PER_SECOND)).cast("int"),
    )
