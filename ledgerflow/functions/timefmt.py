"""Time and text helpers: UTC arithmetic, calendar boundaries, Python-style list text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(_col(c))


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of ``unit`` boundaries crossed from start to end (negative backwards).

    Both ends are truncated to the unit first, so 00:00:59 to 00:01:00 is one
    minute, as calendar-style date differences count.
    """
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    s = F.floor(epoch_seconds(start) / seconds)
    e = F.floor(epoch_seconds(end) / seconds)
    return (e - s).cast("long")


def ts_text(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text (the session is UTC)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def year_month(c: Column | str) -> Column:
    """Month partition value year * 100 + month of a UTC timestamp."""
    return (F.year(_col(c)) * 100 + F.month(_col(c))).cast("int")


def python_list_text(arr: Column) -> Column:
    """An array of strings printed the way Python prints a list: ['a', 'b']."""
    return F.concat(F.lit("['"), F.array_join(arr, "', '"), F.lit("']"))
