"""Joins of readings to station lists and to the station registry.

Station tables are dimension tables: a registry or a region's list.  They
are joined without hints, so Spark broadcasts them only when its size
estimate (or, with adaptive execution, the measured size) is under the
broadcast threshold, and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_when_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows; else leave it to a shuffle join.

    Counting stops after ``max_rows + 1`` rows.  Use it on tables that are
    cheap to count, such as ones derived from a checkpointed result.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def listed_stations(regional: DataFrame, region: str) -> DataFrame:
    """Distinct station ids listed under ``region`` (exact text match)."""
    return regional.filter(F.col("region") == F.lit(region)).select("station").distinct()


def semi_join_listed(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose station appears in ``stations``; repeats in the list change nothing."""
    return readings.join(stations.select("station"), "station", "left_semi")


def join_listed(readings: DataFrame, listing: DataFrame) -> DataFrame:
    """Readings joined to every listing row: a station listed k times gives k copies."""
    return readings.join(listing.select("station"), "station", "inner")


def coordinates_lookup(stations: DataFrame) -> DataFrame:
    """(station, lat, lon) with one row per id; a repeated id fails the job.

    The check is a filter over every registry row, so a repeated id raises
    whichever columns are read and whether or not a reading uses it.
    """
    grouped = stations.groupBy("station").agg(
        F.count(F.lit(1)).alias("_n"), F.first("lat").alias("lat"), F.first("lon").alias("lon")
    )
    repeated = F.col("_n") > 1
    msg = F.concat(F.lit("station id listed more than once in the registry: "), F.col("station"))
    return grouped.where(F.when(repeated, F.raise_error(msg).cast("boolean")).otherwise(True)).select("station", "lat", "lon")


def attach_coordinates(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` of each reading's station; an unknown station fails the job."""
    joined = readings.join(lookup.withColumn("_known", F.lit(True)), "station", "left")
    msg = F.concat(F.lit("reading of a station missing from the registry: "), F.col("station"))
    known = F.col("_known").isNotNull()
    return joined.where(F.when(known, True).otherwise(F.raise_error(msg).cast("boolean"))).drop("_known")
