"""Calendar columns and date-range predicates.

Year filters are written as a range on the ``date`` column with literal
bounds, so Parquet receives them as pushed filters; ``year(date) BETWEEN``
would not reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_years(first: int, last: int, col: str = "date") -> Column:
    """True for dates in calendar years ``first`` to ``last``, both included."""
    return F.col(col).between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))


def seconds_of_day(col: str = "time", legacy: bool = False) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text.

    ``legacy`` reads only the first digit of the seconds field, so
    ``00:00:45`` counts as 4 seconds, as the original forecast script does.
    """
    t = F.col(col)
    secs = F.substring(t, 7, 1 if legacy else 2).cast("int")
    return F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60 + secs


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` of the ``date`` column."""
    return df.withColumns(
        {"year": F.year("date"), "month": F.month("date"), "day": F.dayofmonth("date")}
    )


def reading_calendar_parts(readings: DataFrame) -> DataFrame:
    """Readings with year, month, day and the time of day in seconds."""
    return calendar_parts(readings.select("station", "date", "time", "value")).withColumn(
        "seconds", seconds_of_day("time")
    )


def slot_text(seconds: int) -> str:
    """``HH:MM:SS`` text of a number of seconds since midnight."""
    return f"{seconds // 3600:02d}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"
