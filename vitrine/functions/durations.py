"""Elapsed-time measures between wall-clock timestamps.

Durations are computed from the exact microsecond difference, never from
calendar dates: a delivery 23:00 -> 01:00 the next day took 0 whole days, and
one hour before a deadline is -1 day (whole 24-hour periods, rounded down).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; NULL if either is NULL.

    Subtracting wall-clock times involves no time zone, so clock changes of the session's don't count.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward minus infinity."""
    d = micros_between(start, end)
    return ((d - F.pmod(d, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end`` (90 minutes is 1.5)."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def is_late(actual: Column, promised: Column) -> Column:
    """Strictly later than promised; false when either time is missing."""
    return F.coalesce(actual > promised, F.lit(False))


def delay_days(actual: Column, promised: Column) -> Column:
    """Whole days late, clipped at 0; NULL when either time is missing."""
    d = elapsed_days(promised, actual)
    return F.when(d < 0, F.lit(0)).otherwise(d)
