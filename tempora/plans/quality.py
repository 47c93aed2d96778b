"""Data-quality checks of the registry, the regional lists, readings and requests.

Readings of both kinds are checked together as one table with a ``kind``
column.  Checks aggregate first and join small results afterwards, so the
readings are scanned once and shuffled at most once per check.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.schemas import PRECIPITATION, TEMPERATURE

# Readings of one task of a check that compares the rows of a slot: what a task holds doesn't grow with the tables.
READINGS_A_TASK = 500_000

# A date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def with_kind(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Both kinds of readings in one table: kind, station, date, time, value, quality."""
    cols = ["station", "date", "time", "value", "quality"]
    return temps.select(F.lit(TEMPERATURE).alias("kind"), *cols).unionByName(
        precip.select(F.lit(PRECIPITATION).alias("kind"), *cols)
    )


def iso_date(col: str) -> Column:
    """The date of a ``YYYY-MM-DD`` text, or null when it is not a real date."""
    c = F.col(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def station_registry_issues(stations: DataFrame) -> DataFrame:
    """(station, issue): repeated_id, bad_position or bad_dates, one row per row and problem."""
    ids = stations.groupBy("station").agg(F.count(F.lit(1)).alias("_n"))
    lat, lon = F.col("lat"), F.col("lon")
    bad_position = (
        lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
        | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    )
    start, end = iso_date("read_from"), iso_date("read_to")
    bad_dates = start.isNull() | end.isNull() | (start > end)
    issues = F.array(
        F.when(F.col("_n") > 1, F.lit("repeated_id")),
        F.when(bad_position, F.lit("bad_position")),
        F.when(bad_dates, F.lit("bad_dates")),
    )
    return (
        stations.join(ids, "station", "left")
        .select("station", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


STATION_REGISTRY_ISSUES_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY station) AS n,
                  CASE WHEN regexp_full_match(read_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(read_from, '%Y-%m-%d') END AS f,
                  CASE WHEN regexp_full_match(read_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(read_to, '%Y-%m-%d') END AS t
           FROM weather_stations)
SELECT station, 'repeated_id' AS issue FROM s WHERE n > 1
UNION ALL
SELECT station, 'bad_position' FROM s
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
UNION ALL
SELECT station, 'bad_dates' FROM s WHERE f IS NULL OR t IS NULL OR f > t
"""


def _by_slot(readings: DataFrame) -> DataFrame:
    """``readings`` hash-partitioned on (kind, station, date, time), with as many tasks as they need.

    That partitioning serves every later grouping on those keys, so per-slot
    checks need no second shuffle.
    """
    tasks = max(1, math.ceil(readings.count() / READINGS_A_TASK))
    return readings.repartition(tasks, "kind", "station", "date", "time")


def _distinct_rows(readings: DataFrame) -> DataFrame:
    """Distinct reading rows with their number of copies, partitioned by slot."""
    return (
        _by_slot(readings)
        .groupBy("kind", "station", "date", "time", "value", "quality")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def duplicate_readings(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Rows stored two or more times, identical in every column, with their count."""
    return _distinct_rows(with_kind(temps, precip)).filter(F.col("copies") >= 2)


DUPLICATE_READINGS_SQL = """
WITH r AS (SELECT 'temperature' AS kind, * FROM temperature_readings
           UNION ALL SELECT 'precipitation', * FROM precipitation_readings)
SELECT kind, station, date, time, value, quality, count(*) AS copies
FROM r GROUP BY ALL HAVING count(*) >= 2
"""


def conflicting_readings(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Station, date and time slots carrying two or more distinct values."""
    slot = ["kind", "station", "date", "time"]
    return (
        _by_slot(with_kind(temps, precip).select(*slot, "value"))
        .distinct()
        .groupBy(*slot)
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("n_values") >= 2)
    )


CONFLICTING_READINGS_SQL = """
WITH r AS (SELECT 'temperature' AS kind, * FROM temperature_readings
           UNION ALL SELECT 'precipitation', * FROM precipitation_readings)
SELECT kind, station, date, time, count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM r GROUP BY ALL HAVING count(DISTINCT value) >= 2
"""


def readings_quality_profile(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Per kind and station: volume, repeats, quality flags, date span and conflicting slots."""
    rows = _distinct_rows(with_kind(temps, precip))
    slots = rows.groupBy("kind", "station", "date", "time").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(F.col("quality").isNull(), F.col("copies")).otherwise(0)).alias("n_null_quality"),
        F.sum(F.when(F.col("quality") == "Y", F.col("copies")).otherwise(0)).alias("n_y_quality"),
        (F.min("value") < F.max("value")).alias("conflicting"),
    )
    return slots.groupBy("kind", "station").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeated"),
        F.sum("n_null_quality").alias("n_null_quality"),
        F.sum("n_y_quality").alias("n_y_quality"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if("conflicting").alias("n_conflicts"),
    )


READINGS_QUALITY_PROFILE_SQL = """
WITH r AS (SELECT 'temperature' AS kind, * FROM temperature_readings
           UNION ALL SELECT 'precipitation', * FROM precipitation_readings),
slots AS (SELECT kind, station, date, time, count(DISTINCT value) AS n_values FROM r GROUP BY ALL),
d AS (SELECT kind, station, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY ALL),
c AS (SELECT kind, station, count(*) FILTER (WHERE n_values >= 2) AS n_conflicts FROM slots GROUP BY ALL)
SELECT kind, station, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_repeated,
       count(*) FILTER (WHERE quality IS NULL) AS n_null_quality,
       count(*) FILTER (WHERE quality = 'Y') AS n_y_quality,
       min(date) AS first_date, max(date) AS last_date, any_value(c.n_conflicts) AS n_conflicts
FROM r JOIN d USING (kind, station) JOIN c USING (kind, station)
GROUP BY kind, station
"""


def orphan_station_readings(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids in readings but not in the registry, with row counts and date span.

    Readings are reduced to one row per kind and station before the
    anti join, so the join sees only a handful of rows.
    """
    per_station = with_kind(temps, precip).groupBy("kind", "station").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    known = stations.select("station").distinct()
    return per_station.join(known, "station", "left_anti").select("kind", "station", "n_rows", "first_date", "last_date")


ORPHAN_STATION_READINGS_SQL = """
WITH r AS (SELECT 'temperature' AS kind, * FROM temperature_readings
           UNION ALL SELECT 'precipitation', * FROM precipitation_readings)
SELECT kind, station, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM r WHERE station NOT IN (SELECT station FROM weather_stations)
GROUP BY kind, station
"""


def readings_outside_service(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Per kind and known station, readings dated before or after its service period."""
    service = stations.select("station", iso_date("read_from").alias("_from"), iso_date("read_to").alias("_to")).filter(
        F.col("_from").isNotNull() & F.col("_to").isNotNull()
    )
    joined = with_kind(temps, precip).select("kind", "station", "date").join(service, "station")
    return (
        joined.groupBy("kind", "station")
        .agg(
            F.count(F.when(F.col("date") < F.col("_from"), True)).alias("n_before"),
            F.count(F.when(F.col("date") > F.col("_to"), True)).alias("n_after"),
        )
        .filter((F.col("n_before") > 0) | (F.col("n_after") > 0))
    )


READINGS_OUTSIDE_SERVICE_SQL = """
WITH r AS (SELECT 'temperature' AS kind, * FROM temperature_readings
           UNION ALL SELECT 'precipitation', * FROM precipitation_readings),
s AS (SELECT station, CAST(try_strptime(read_from, '%Y-%m-%d') AS DATE) AS f,
             CAST(try_strptime(read_to, '%Y-%m-%d') AS DATE) AS t FROM weather_stations)
SELECT kind, r.station, count(*) FILTER (WHERE r.date < s.f) AS n_before, count(*) FILTER (WHERE r.date > s.t) AS n_after
FROM r JOIN s ON r.station = s.station WHERE s.f IS NOT NULL AND s.t IS NOT NULL
GROUP BY kind, r.station
HAVING count(*) FILTER (WHERE r.date < s.f) > 0 OR count(*) FILTER (WHERE r.date > s.t) > 0
"""


def regional_list_issues(regional: DataFrame, stations: DataFrame) -> DataFrame:
    """Region and station pairs listed more than once or unknown to the registry."""
    listed = regional.groupBy("region", "station").agg(F.count(F.lit(1)).alias("listings"))
    known = stations.select("station").distinct().withColumn("known", F.lit(True))
    return (
        listed.join(known, "station", "left")
        .select("region", "station", "listings", F.coalesce("known", F.lit(False)).alias("known"))
        .filter((F.col("listings") > 1) | ~F.col("known"))
    )


REGIONAL_LIST_ISSUES_SQL = """
SELECT region, station, count(*) AS listings,
       station IN (SELECT station FROM weather_stations) AS known
FROM regional_stations GROUP BY region, station
HAVING count(*) > 1 OR NOT (station IN (SELECT station FROM weather_stations))
"""


def repeated_forecast_requests(requests: DataFrame) -> DataFrame:
    """Requests sharing position and date with another, with the group's first id and size.

    Groups are aggregated map-side and joined back, so a place asked for
    very often is never gathered into a single window partition.
    """
    keys = ["lat", "lon", "target_date"]
    groups = (
        requests.groupBy(*keys)
        .agg(F.min("request_id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return requests.join(groups, keys).select("request_id", "first_id", "group_size")


REPEATED_FORECAST_REQUESTS_SQL = """
SELECT request_id, min(request_id) OVER w AS first_id, count(*) OVER w AS group_size
FROM forecast_requests
WINDOW w AS (PARTITION BY lat, lon, target_date)
QUALIFY count(*) OVER w >= 2
"""
