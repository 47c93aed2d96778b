"""Grouped aggregates of readings.

Sums of measures are exact: values are cast to ``DECIMAL(18,6)`` and stay
decimal through every level, and only the final sum is cast to double
before dividing.  A plain double sum depends on row order, which can move a
total across a band edge and makes repeated runs disagree in the last digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact representation of one-decimal measures; six decimals leave headroom.
MEASURE_DECIMAL = "decimal(18,6)"


def exact(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MEASURE_DECIMAL)


def exact_sum(col) -> Column:
    """Exact decimal sum of a double measure."""
    return F.sum(exact(col))


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def daily_min_max(readings: DataFrame) -> DataFrame:
    """(station, date, min_temp, max_temp) over each station's readings of a day."""
    return readings.groupBy("station", "date").agg(
        F.min("value").alias("min_temp"), F.max("value").alias("max_temp")
    )


def monthly_mean_of_days(daily: DataFrame) -> DataFrame:
    """Mean of daily midranges per station and month.

    ``daily`` holds (station, date, min_temp, max_temp).  Days without
    readings are absent from ``daily`` and so left out of the divisor.
    Returns (year, month, station, monthly_avg).
    """
    return (
        with_year_month(daily)
        .groupBy("year", "month", "station")
        .agg(
            F.sum(exact("min_temp") + exact("max_temp")).alias("_mid2"),
            F.count(F.lit(1)).alias("_days"),
        )
        .select(
            "year",
            "month",
            "station",
            (F.col("_mid2").cast("double") / (F.col("_days") * 2.0)).alias("monthly_avg"),
        )
    )


def daily_total(readings: DataFrame, name: str = "daily_preci") -> DataFrame:
    """(station, date, total) with the exact decimal sum of the day's values."""
    return readings.groupBy("station", "date").agg(exact_sum("value").alias(name))


def monthly_total(readings: DataFrame, name: str = "total_preci") -> DataFrame:
    """(year, month, station, total) with the exact decimal monthly sum."""
    return with_year_month(readings).groupBy("year", "month", "station").agg(exact_sum("value").alias(name))


def mean_across_stations(totals: DataFrame, total_col: str = "total_preci", name: str = "avg_preci") -> DataFrame:
    """Mean over the stations that reported each month; silent stations are not zeros."""
    return totals.groupBy("year", "month").agg(
        (F.sum(total_col).cast("double") / F.count(F.lit(1))).alias(name)
    )


def to_double(df: DataFrame, *cols: str) -> DataFrame:
    """Cast exact decimal results to double for output."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})
