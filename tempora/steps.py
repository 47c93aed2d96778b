"""Building-block jobs: each runs one operator over the tables of a folder.

The analyses in :mod:`tempora.jobs` compose these operators; running one
on its own shows what it contributes, and lets a data team inspect or test
a single step on real tables.  Every function has the signature
``step(spark, folder) -> DataFrame`` and uses the analyses' defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora import schemas
from tempora.functions.calendar import seconds_of_day
from tempora.functions.geo import place_distance_km
from tempora.functions.kernels import H_DATE_DAYS, H_DISTANCE_KM, folded_day_gap, gaussian
from tempora.operators import aggregates as agg
from tempora.operators.extremes import rows_at_extreme
from tempora.operators.filters import keep_above, keep_band, keep_years
from tempora.operators.joins import join_listed
from tempora.operators.ordering import newest_first, order_by_measure, top_rows
from tempora.plans import climate, forecast
from tempora.sources import tables
from tempora.sources.text_table import lines_to_table as split_lines
from tempora.sources.tuple_text import write_tuple_text
from tempora.workspace import fresh_dir


def _temps(spark, folder):
    return tables.read_temperature(spark, folder)


def _precip(spark, folder):
    return tables.read_precipitation(spark, folder)


# --- Sources and sinks --------------------------------------------------------


def lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered text lines split into the readings' named, typed columns."""
    return split_lines(tables.read_reading_lines(spark, folder).select("line"), schemas.READINGS)


def sink_tuple_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the yearly maxima as tuple text to a new folder and read the lines back."""
    path = fresh_dir(spark, "tuple_text")
    write_tuple_text(climate.yearly_max_temperature(_temps(spark, folder)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# --- Projections and filters ----------------------------------------------------


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Readings reduced to (year, station, temp)."""
    return _temps(spark, folder).select(F.year("date").alias("year"), "station", F.col("value").alias("temp"))


def filter_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dated 1950 to 2014, both years included."""
    return keep_years(_temps(spark, folder), 1950, 2014)


def filter_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of 1950 to 2014 strictly above 10 degrees."""
    return keep_above(keep_years(_temps(spark, folder), 1950, 2014), 10.0)


def _station_maxima(spark, folder):
    return _temps(spark, folder).groupBy("station").agg(F.max("value").alias("max_temp"))


def filter_band_open(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose maximum lies strictly between 25 and 30."""
    return keep_band(_station_maxima(spark, folder), "max_temp", 25.0, 30.0, inclusive=False)


def filter_band_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose maximum lies between 25 and 30, bounds included."""
    return keep_band(_station_maxima(spark, folder), "max_temp", 25.0, 30.0, inclusive=True)


def filter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a forecast for 2013-07-04 may learn from: those dated before it."""
    return _temps(spark, folder).filter(F.col("date") < F.lit(forecast.DEFAULT_TARGET_DATE))


# --- Joins ---------------------------------------------------------------------------


def join_station_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's highest temperature beside its wettest day, for stations with both."""
    t = _station_maxima(spark, folder)
    p = agg.daily_total(_precip(spark, folder), "_day").groupBy("station").agg(F.max("_day").cast("double").alias("max_preci"))
    return t.join(p, "station", "inner")


def rows_at_year_extreme(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading equal to its year's maximum, over all years."""
    t = _temps(spark, folder).select(F.year("date").alias("year"), "station", F.col("value").alias("temp"))
    return rows_at_extreme(t, ["year"], "temp", "max")


def semi_join_region(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation readings of the region's stations, each once."""
    return climate.regional_readings(_precip(spark, folder), tables.read_regional_stations(spark, folder))


def inner_join_region(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation readings joined to every listing of their station in the region."""
    listing = tables.read_regional_stations(spark, folder).filter(F.col("region") == F.lit(climate.DEFAULT_REGION))
    return join_listed(_precip(spark, folder), listing)


def cross_join_time_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Each history reading of the default forecast paired with each of its eleven slots."""
    w = forecast.history_kernel_weights(_temps(spark, folder), tables.read_stations(spark, folder))
    return w.select("station", "date", "time", "value", "slot")


# --- Aggregates ----------------------------------------------------------------------


def max_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Highest reading of every year."""
    return _temps(spark, folder).groupBy(F.year("date").alias("year")).agg(F.max("value").alias("temp"))


def min_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest reading of every year."""
    return _temps(spark, folder).groupBy(F.year("date").alias("year")).agg(F.min("value").alias("temp"))


def max_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Highest reading of every station."""
    return _station_maxima(spark, folder)


def count_stations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations reporting in every month."""
    t = agg.with_year_month(_temps(spark, folder))
    return t.groupBy("year", "month").agg(F.count_distinct("station").alias("count"))


def daily_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest reading of every station and day."""
    return agg.daily_min_max(_temps(spark, folder))


def monthly_mean_of_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of daily midranges per station and month, all years."""
    return climate.monthly_means(_temps(spark, folder))


def max_daily_total(spark: SparkSession, folder: str) -> DataFrame:
    """Largest daily precipitation total of every station."""
    days = agg.daily_total(_precip(spark, folder))
    return days.groupBy("station").agg(F.max("daily_preci").cast("double").alias("max_preci"))


def mean_across_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the stations' monthly precipitation totals per month, over the stations reporting."""
    return agg.mean_across_stations(agg.monthly_total(_precip(spark, folder)))


def weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel-weighted mean temperature per slot for the default place and date, both weightings."""
    return forecast.forecast_place(_temps(spark, folder), tables.read_stations(spark, folder))


# --- Ordering --------------------------------------------------------------------------


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly maxima, warmest first, ties by year."""
    return order_by_measure(max_by_year(spark, folder), "temp", "year")


def sort_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean precipitation across stations, newest month first."""
    return newest_first(mean_across_stations(spark, folder))


def top_rows_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 warmest years by their maximum."""
    return top_rows(sort_by_measure(spark, folder), 20)


# --- Column functions ------------------------------------------------------------------


def seconds_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's time of day in seconds, read in full and, as the original script did, with one seconds digit."""
    return _temps(spark, folder).select(
        "station", "date", "time", seconds_of_day("time").alias("seconds"), seconds_of_day("time", legacy=True).alias("legacy_seconds")
    )


def gaussian_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's distance to the default place and its Gaussian weight, h = 30 km."""
    st = tables.read_stations(spark, folder)
    km = place_distance_km(forecast.DEFAULT_LAT, forecast.DEFAULT_LON, F.col("lat"), F.col("lon"))
    return st.select("station", km.alias("distance_km")).withColumn("weight", gaussian(F.col("distance_km"), H_DISTANCE_KM))


def distance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's distance weight for the default place, normally and with swapped axes."""
    st = tables.read_stations(spark, folder)
    normal = place_distance_km(forecast.DEFAULT_LAT, forecast.DEFAULT_LON, F.col("lat"), F.col("lon"))
    swapped = place_distance_km(forecast.DEFAULT_LAT, forecast.DEFAULT_LON, F.col("lat"), F.col("lon"), legacy=True)
    return st.select(
        "station", gaussian(normal, H_DISTANCE_KM).alias("w_dist"), gaussian(swapped, H_DISTANCE_KM).alias("w_dist_legacy")
    )


def _weights(spark, folder):
    return forecast.history_kernel_weights(_temps(spark, folder), tables.read_stations(spark, folder))


def date_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each history reading's date weight for the default target date."""
    target = forecast.DEFAULT_TARGET_DATE
    hist = _temps(spark, folder).filter(F.col("date") < F.lit(target))
    return hist.select("station", "date", "time", "value", gaussian(folded_day_gap(F.col("date"), F.lit(target)), H_DATE_DAYS).alias("w_date"))


def time_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each history reading's time weight for every default slot."""
    return _weights(spark, folder).select("station", "date", "time", "value", "slot", "w_time")


def combine_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each history reading's three weights per slot with their sum and product."""
    return _weights(spark, folder).drop("slot_idx")



# --- SQL definitions ---------------------------------------------------------------------

LINES_TO_TABLE_SQL = r"""
WITH s AS (SELECT string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM reading_lines)
SELECT NULLIF(f[1], '') AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS date, NULLIF(f[3], '') AS time,
       TRY_CAST(f[4] AS DOUBLE) AS value, NULLIF(f[5], '') AS quality
FROM s
"""

PROJECT_COLUMNS_SQL = "SELECT CAST(year(date) AS INTEGER) AS year, station, value AS temp FROM temperature_readings"
FILTER_YEAR_RANGE_SQL = """
SELECT station, date, time, value, quality FROM temperature_readings
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
"""
FILTER_ABOVE_THRESHOLD_SQL = FILTER_YEAR_RANGE_SQL.rstrip() + " AND value > 10.0\n"
_MAXIMA = "SELECT station, max(value) AS max_temp FROM temperature_readings GROUP BY station"
FILTER_BAND_OPEN_SQL = f"SELECT * FROM ({_MAXIMA}) WHERE max_temp > 25.0 AND max_temp < 30.0"
FILTER_BAND_CLOSED_SQL = f"SELECT * FROM ({_MAXIMA}) WHERE max_temp BETWEEN 25.0 AND 30.0"
FILTER_HISTORY_SQL = "SELECT station, date, time, value, quality FROM temperature_readings WHERE date < DATE '2013-07-04'"

JOIN_STATION_SUMMARIES_SQL = f"""
SELECT t.station, t.max_temp, CAST(p.max_preci AS DOUBLE) AS max_preci FROM ({_MAXIMA}) t JOIN (
  SELECT station, max(d) AS max_preci FROM (
    SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS d FROM precipitation_readings GROUP BY 1, 2)
  GROUP BY station) p ON t.station = p.station
"""
ROWS_AT_YEAR_EXTREME_SQL = """
WITH t AS (SELECT CAST(year(date) AS INTEGER) AS year, station, value AS temp FROM temperature_readings)
SELECT t.year, t.station, t.temp FROM t JOIN (SELECT year, max(temp) AS temp FROM t GROUP BY year) m USING (year, temp)
"""
SEMI_JOIN_REGION_SQL = """
SELECT station, date, time, value, quality FROM precipitation_readings
WHERE station IN (SELECT station FROM regional_stations WHERE region = 'Östra Slättbygden')
"""
INNER_JOIN_REGION_SQL = """
SELECT p.station, p.date, p.time, p.value, p.quality FROM precipitation_readings p
JOIN (SELECT station FROM regional_stations WHERE region = 'Östra Slättbygden') r ON p.station = r.station
"""

MAX_BY_YEAR_SQL = "SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS temp FROM temperature_readings GROUP BY 1"
MIN_BY_YEAR_SQL = "SELECT CAST(year(date) AS INTEGER) AS year, min(value) AS temp FROM temperature_readings GROUP BY 1"
MAX_BY_STATION_SQL = _MAXIMA
COUNT_STATIONS_BY_MONTH_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(DISTINCT station) AS count
FROM temperature_readings GROUP BY 1, 2
"""
DAILY_MIN_MAX_SQL = "SELECT station, date, min(value) AS min_temp, max(value) AS max_temp FROM temperature_readings GROUP BY 1, 2"
MONTHLY_MEAN_OF_DAYS_SQL = """
WITH daily AS (SELECT station, date, min(value) AS lo, max(value) AS hi FROM temperature_readings GROUP BY station, date)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(lo AS DECIMAL(18,6)) + CAST(hi AS DECIMAL(18,6))) AS DOUBLE) / (2.0 * count(*)) AS monthly_avg
FROM daily GROUP BY 1, 2, 3
"""
MAX_DAILY_TOTAL_SQL = """
SELECT station, CAST(max(d) AS DOUBLE) AS max_preci FROM (
  SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS d FROM precipitation_readings GROUP BY 1, 2)
GROUP BY station
"""
MEAN_ACROSS_STATIONS_SQL = """
WITH totals AS (
  SELECT year(date) AS year, month(date) AS month, station, sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM precipitation_readings GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(total) AS DOUBLE) / count(*) AS avg_preci
FROM totals GROUP BY 1, 2
"""
SORT_BY_MEASURE_SQL = MAX_BY_YEAR_SQL + " ORDER BY temp DESC, year"
SORT_BY_PERIOD_SQL = MEAN_ACROSS_STATIONS_SQL.rstrip() + " ORDER BY year DESC, month DESC\n"
TOP_ROWS_BY_MEASURE_SQL = SORT_BY_MEASURE_SQL + " LIMIT 20"

SECONDS_OF_TIME_SQL = """
SELECT station, date, time,
  CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60 + CAST(substr(time, 7, 2) AS INTEGER) AS seconds,
  CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60 + CAST(substr(time, 7, 1) AS INTEGER) AS legacy_seconds
FROM temperature_readings
"""
_KM = """2 * 6367.0 * asin(sqrt(least(1.0,
    pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"""
_KM_NORMAL = _KM.format(lat1="58.4274", lon1="14.826", lat2="lat", lon2="lon")
_KM_SWAPPED = _KM.format(lat1="14.826", lon1="58.4274", lat2="lon", lon2="lat")
GAUSSIAN_WEIGHTS_SQL = f"""
SELECT station, {_KM_NORMAL} AS distance_km, exp(-pow({_KM_NORMAL} / 30.0, 2)) AS weight FROM weather_stations
"""
DISTANCE_WEIGHTS_SQL = f"""
SELECT station, exp(-pow({_KM_NORMAL} / 30.0, 2)) AS w_dist, exp(-pow({_KM_SWAPPED} / 30.0, 2)) AS w_dist_legacy
FROM weather_stations
"""
DATE_WEIGHTS_SQL = """
SELECT station, date, time, value,
  exp(-pow((CASE WHEN abs(date_diff('day', date, DATE '2013-07-04')) <= 182 THEN abs(date_diff('day', date, DATE '2013-07-04'))
                 ELSE 365 - abs(date_diff('day', date, DATE '2013-07-04')) END) / 3.0, 2)) AS w_date
FROM temperature_readings WHERE date < DATE '2013-07-04'
"""
