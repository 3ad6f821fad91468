"""Calendar fields and date parsing with explicit, engine-independent conventions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c) -> Column:
    """Read 'd/M/yy' text (one- or two-digit day and month) as a date in 20yy; null if invalid."""
    return F.try_to_date(_col(c), "d/M/yy")


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def iso_week(c) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c))


def day_of_year_week(c) -> Column:
    """Week number counted from 1 January: days 1..7 are week 1."""
    return (F.call_function("div", F.dayofyear(_col(c)) - 1, F.lit(7)) + 1).cast("int")


def weekday_sunday0(c) -> Column:
    """Day of week with Sunday 0, Monday 1 .. Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def weekday_name_padded(c, width: int = 9) -> Column:
    """English weekday name right-padded with spaces, e.g. 'Friday   '."""
    return F.rpad(F.date_format(_col(c), "EEEE"), width, " ")


def anchored_period(c, origin: dt.date, days: int = 7) -> Column:
    """1-based index of the ``days``-long period containing the date, counted from ``origin``.

    The day difference is divided with truncation toward zero, so the ``days - 1`` days before
    the origin also fall in period 1.
    """
    diff = F.datediff(_col(c), F.lit(origin))
    return (F.call_function("div", diff, F.lit(days)) + 1).cast("int")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def add_calendar(df, col, fields=("year", "month", "week", "dow", "hour", "month_start"), prefix=""):
    """Add calendar columns derived from ``col`` (a date or timestamp)."""
    c = F.col(col)
    makers = {
        "year": lambda: F.year(c),
        "month": lambda: F.month(c),
        "week": lambda: iso_week(c),
        "dow": lambda: weekday_sunday0(c),
        "hour": lambda: F.hour(c),
        "month_start": lambda: month_start(c),
    }
    for f in fields:
        df = df.withColumn(prefix + f, makers[f]())
    return df
