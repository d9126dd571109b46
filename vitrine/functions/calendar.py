"""Calendar expressions: integer date keys, month keys, weekdays and holidays.

All of them work on ``date``, ``timestamp`` and ``timestamp_ntz`` columns and
read the wall-clock fields only, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date Brazilian national holidays as MM-DD (movable feasts excluded):
# New Year, Tiradentes, Labour Day, Independence, Our Lady Aparecida,
# All Souls, Proclamation of the Republic, Christmas.
BRAZIL_FIXED_HOLIDAYS = ("01-01", "04-21", "05-01", "09-07", "10-12", "11-02", "11-15", "12-25")

# Default calendar range of the date dimension.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` as an integer; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def to_month_key(c: Column | str) -> Column:
    """``yyyyMM`` as an integer (year x 100 + month); NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def iso_day_of_week(c: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7 (``dayofweek`` would start on Sunday)."""
    return (F.weekday(_col(c)) + 1).cast("int")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_col(c)) >= 5


def month_day_number(c: Column | str) -> Column:
    """Month x 100 + day, e.g. 1225 for Christmas."""
    c = _col(c)
    return F.month(c) * 100 + F.dayofmonth(c)


def is_fixed_holiday(c: Column | str, holidays: tuple[str, ...] = BRAZIL_FIXED_HOLIDAYS) -> Column:
    """True when the month and day of ``c`` is one of ``holidays`` (MM-DD)."""
    numbers = [int(h[:2]) * 100 + int(h[3:]) for h in holidays]
    return month_day_number(c).isin(numbers)


def calendar_months_between(start_month_key: Column, end_month_key: Column) -> Column:
    """Whole calendar months from one ``yyyyMM`` key to another."""
    return ((F.floor(end_month_key / 100) - F.floor(start_month_key / 100)) * 12
            + (end_month_key % 100) - (start_month_key % 100)).cast("int")
