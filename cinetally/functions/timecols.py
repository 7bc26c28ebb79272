"""Time helpers: whole-second rounding and interval arithmetic on TIMESTAMP columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_div(col: Column, width: int) -> Column:
    """Exact integer floor of ``col / width`` (also for negative values)."""
    w = F.lit(int(width)).cast("long")
    return ((col - F.pmod(col, w)) / w).cast("long")


def from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def floor_second(col: str | Column) -> Column:
    """Timestamp truncated down to its whole second."""
    return F.date_trunc("second", F.col(col) if isinstance(col, str) else col)


def ceil_second(col: str | Column) -> Column:
    """Timestamp rounded up to a whole second (unchanged when already whole)."""
    us = micros(col)
    return from_micros(F.ceil(us.cast("decimal(20,0)") / F.lit(MICROS)).cast("long") * MICROS)


def plus_seconds(col: str | Column, seconds: float) -> Column:
    return from_micros(micros(col) + F.lit(int(round(seconds * MICROS))))


def seconds_of(interval: float | int | str) -> float:
    """Accept 30, 30.0, '30 seconds', '1 minute', '5 minutes', '1 hour', '1 day'."""
    if isinstance(interval, (int, float)):
        return float(interval)
    amount, unit = interval.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return float(amount) * scale
