"""Evaluation instants and exact time arithmetic.

Reports depend on the instant they are evaluated at. Every job takes it as an
argument (``at``); ``None`` means the current time, resolved once per call so
that all parts of one job agree.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def resolve_instant(at: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime; naive values and strings are read as UTC."""
    if at is None:
        return datetime.now(timezone.utc)
    if isinstance(at, str):
        at = datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        return at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc)


def instant_sql(at: datetime | str | None) -> str:
    """SQL literal of an instant, independent of the session time zone."""
    value = resolve_instant(at)
    return f"TIMESTAMP'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}+00:00'"


def instant_lit(at: datetime | str | None) -> Column:
    return F.expr(instant_sql(at))


def resolve_duration(value: timedelta | float | int, name: str) -> timedelta:
    """A duration given as a timedelta or as seconds."""
    if isinstance(value, timedelta):
        return value
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return timedelta(seconds=value)
    raise ValueError(f"{name} must be a timedelta or a number of seconds")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def rounded_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, halves rounded away from zero, exactly."""
    d = micros_between(later, earlier)
    magnitude = F.floor((F.abs(d) + F.lit(MICROS_PER_SECOND // 2)).cast("decimal(20,0)")
                        / F.lit(MICROS_PER_SECOND))
    return F.when(d >= 0, magnitude).otherwise(-magnitude).cast("long")


def floored_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, floored, exactly."""
    micros = micros_between(later, earlier).cast("decimal(20,0)")
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("long")


def day_interval(days: Column) -> Column:
    """An exact interval of ``days`` times 24 hours."""
    return F.make_dt_interval(days)
