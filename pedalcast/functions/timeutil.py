"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Ride and weather times are local wall-clock readings without a zone.  Some
Spark functions (``date_trunc``, ``timestampdiff``, ``unix_timestamp``) go
through the session time zone and shift hours around daylight-saving
changes, so everything here is built from calendar fields instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DATE = dt.date(1970, 1, 1)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, fraction dropped."""
    return (
        F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE)).cast("long") * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )


def whole_second_duration(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``; negative when end is earlier.

    08:00:00.9 to 08:01:00.1 is 60 and 08:00:00 to 08:00:59.999 is 59.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def floor_to_hour(ts: Column) -> Column:
    """The wall-clock hour containing ``ts`` as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("long")


def day_of_week(ts: Column) -> Column:
    """0 = Sunday through 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("long")


def month_of_year(ts: Column) -> Column:
    return F.month(ts).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts`` as a DATE."""
    return F.trunc(F.to_date(ts), "MM")


def year_month_key(ts: Column) -> Column:
    """Integer partition key ``yyyyMM`` for the calendar month of ``ts``."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def previous_month(as_of: dt.date) -> tuple[int, int]:
    """The calendar month before the month of ``as_of``, as (year, month)."""
    first = as_of.replace(day=1)
    last_of_previous = first - dt.timedelta(days=1)
    return last_of_previous.year, last_of_previous.month


def shift_month(year: int, month: int, months: int) -> tuple[int, int]:
    index = year * 12 + (month - 1) + months
    return index // 12, index % 12 + 1


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open wall-clock range [first midnight, next month's first midnight)."""
    ny, nm = shift_month(year, month, 1)
    return dt.datetime(year, month, 1), dt.datetime(ny, nm, 1)


def in_month(ts: Column, year: int, month: int) -> Column:
    """Plain range predicate, so Parquet statistics and partition filters apply."""
    start, end = month_bounds(year, month)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def parse_month(value: str | tuple[int, int]) -> tuple[int, int]:
    """Accept ``'2025-01'`` or ``(2025, 1)``."""
    if isinstance(value, tuple):
        return int(value[0]), int(value[1])
    year, month = value.split("-")[:2]
    return int(year), int(month)
