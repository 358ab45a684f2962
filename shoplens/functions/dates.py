"""Date arithmetic around an explicit ``as_of`` instant.

Jobs never read the clock: ``as_of`` stands for "now", and a date given as
``as_of`` means its midnight. Facts at or after ``as_of`` are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    raise ValueError(f"not a date or time: {value!r}")


def ntz(value) -> Column:
    """A wall-clock instant as a timestamp_ntz literal.

    Built from its text: a Python ``datetime`` literal would pass through
    the driver's and the session's time zones on its way to timestamp_ntz
    and could shift by hours; text cast to timestamp_ntz never does.
    """
    return F.lit(_to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def wall_micros(col: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp_ntz column's wall-clock value, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(
        F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                         F.date_part(F.lit("SECOND"), c), F.lit("UTC"))
    )


def as_of_ts(value) -> Column:
    """``as_of`` as a timestamp_ntz literal."""
    return ntz(value)


def day_start(value) -> Column:
    """Midnight of the given day as timestamp_ntz."""
    d = _to_datetime(value)
    return ntz(dt.datetime(d.year, d.month, d.day))


def next_day_start(value) -> Column:
    """Midnight after the given day: the exclusive bound that includes the whole day."""
    d = _to_datetime(value)
    return ntz(dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1))


def months_back(value, months: int) -> Column:
    """``value`` minus whole calendar months, as timestamp_ntz (month-end clamped)."""
    d = _to_datetime(value)
    return ntz(_shift_months(d, -months))


def _shift_months(d: dt.datetime, months: int) -> dt.datetime:
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    # Clamp the day to the last day of the target month.
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return d.replace(year=year, month=month, day=min(d.day, last_day))


def shift_months(value, months: int) -> dt.datetime:
    """Python-side month arithmetic with month-end clamping (for building literals)."""
    return _shift_months(_to_datetime(value), months)


def to_datetime(value) -> dt.datetime:
    return _to_datetime(value)
