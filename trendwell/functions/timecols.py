"""Time bucketing on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
BATCH_SECONDS = 30


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _floor_micros(ts: Column, step_micros: int) -> Column:
    us = _micros(ts)
    return us - F.pmod(us, F.lit(step_micros))


def window_end(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """End of the epoch-aligned window ``[end - seconds, end)`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(_floor_micros(ts, step) + F.lit(step))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, seconds * MICROS_PER_SECOND))


def batch_end(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """The batch time of a message: the end of its 30-second arrival window."""
    return window_end(ts, seconds)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the UTC hour."""
    return window_start(ts, 3600)


def hour_ceil(ts: Column) -> Column:
    """The first whole UTC hour at or after ``ts``."""
    step = 3600 * MICROS_PER_SECOND
    us = _micros(ts)
    return F.timestamp_micros(us + F.pmod(F.lit(step) - F.pmod(us, F.lit(step)), F.lit(step)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    step = 86_400 * MICROS_PER_SECOND
    return F.date_from_unix_date((_floor_micros(ts, step) / F.lit(step)).cast("int"))


def parse_instant(value: str | datetime) -> datetime:
    """Read ``value`` as a UTC instant; naive values and strings are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace(" ", "T", 1))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def report_bounds(as_of: str | datetime, lookback: timedelta, tz: str = "UTC") -> tuple[datetime, datetime]:
    """Inclusive ``(lower, upper)`` bounds of a trailing report period.

    The upper bound is the wall-clock time in zone ``tz`` at the instant
    ``as_of`` (read as UTC), compared against stored UTC batch times; the lower
    bound is that minus ``lookback``.  With ``tz='UTC'`` the bound is ``as_of``.
    """
    instant = parse_instant(as_of)
    wall = instant.astimezone(ZoneInfo(tz)).replace(tzinfo=timezone.utc)
    return wall - lookback, wall


def ts_literal(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond."""
    micros = (value - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
