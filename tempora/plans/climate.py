"""Climate analyses of temperature and precipitation readings.

Each function takes typed DataFrames (see :mod:`tempora.schemas`) and the
analysis parameters, and returns a lazily planned DataFrame.  Defaults are
the parameters of the original climate questions.  Next to each analysis
stands its definition as SQL over the tables, used by the tests to check
the DataFrame plan against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.calendar import reading_calendar_parts as _calendar_parts
from tempora.functions.geo import haversine_km
from tempora.operators import aggregates as agg
from tempora.operators.extremes import rows_at_extreme
from tempora.operators.filters import keep_above, keep_band, keep_years
from tempora.operators.joins import (
    attach_coordinates,
    coordinates_lookup,
    listed_stations,
    semi_join_listed,
)
from tempora.operators.ordering import newest_first, order_by_measure, top_rows

# Region of the original regional questions.
DEFAULT_REGION = "Östra Slättbygden"
# Target place of the original forecast: latitude, longitude in degrees.
DEFAULT_PLACE = (58.4274, 14.826)


def _year_months(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


# --- Yearly extremes ------------------------------------------------------


def _yearly_extreme(temps: DataFrame, first: int, last: int, which: str) -> DataFrame:
    kept = keep_years(temps, first, last)
    fn = F.max if which == "max" else F.min
    out = kept.groupBy(F.year("date").alias("year")).agg(fn("value").alias("temp"))
    return order_by_measure(out, "temp", "year")


def yearly_max_temperature(temps: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """Largest reading of each year in ``first``..``last``, warmest first."""
    return _yearly_extreme(temps, first, last, "max")


def yearly_min_temperature(temps: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """Smallest reading of each year, also ordered warmest first."""
    return _yearly_extreme(temps, first, last, "min")


YEARLY_MAX_TEMPERATURE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS temp
FROM temperature_readings
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1 ORDER BY temp DESC, year
"""

YEARLY_MIN_TEMPERATURE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, min(value) AS temp
FROM temperature_readings
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1 ORDER BY temp DESC, year
"""


def _yearly_extreme_rows(temps: DataFrame, first: int, last: int, which: str) -> DataFrame:
    kept = keep_years(temps, first, last).select(F.year("date").alias("year"), "station", F.col("value").alias("temp"))
    rows = rows_at_extreme(kept, ["year"], "temp", which, max_groups=last - first + 1)
    return order_by_measure(rows.select("year", "station", "temp"), "temp", "year", "station")


def yearly_max_with_station(temps: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """Every reading equal to its year's maximum, with its station; ties and repeats kept."""
    return _yearly_extreme_rows(temps, first, last, "max")


def yearly_min_with_station(temps: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """Every reading equal to its year's minimum, with its station; ties and repeats kept."""
    return _yearly_extreme_rows(temps, first, last, "min")


YEARLY_MAX_WITH_STATION_SQL = """
WITH kept AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value AS temp
  FROM temperature_readings WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31')
SELECT k.year, k.station, k.temp FROM kept k
JOIN (SELECT year, max(temp) AS temp FROM kept GROUP BY year) m USING (year, temp)
ORDER BY temp DESC, year, station
"""

YEARLY_MIN_WITH_STATION_SQL = """
WITH kept AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value AS temp
  FROM temperature_readings WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31')
SELECT k.year, k.station, k.temp FROM kept k
JOIN (SELECT year, min(temp) AS temp FROM kept GROUP BY year) m USING (year, temp)
ORDER BY temp DESC, year, station
"""


def station_yearly_extremes(temps: DataFrame) -> DataFrame:
    """Highest and lowest reading and reading count of each station and year."""
    return temps.groupBy("station", F.year("date").alias("year")).agg(
        F.max("value").alias("max_temp"), F.min("value").alias("min_temp"), F.count(F.lit(1)).alias("n_readings")
    )


STATION_YEARLY_EXTREMES_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, max(value) AS max_temp, min(value) AS min_temp,
       count(*) AS n_readings
FROM temperature_readings GROUP BY station, year(date)
"""


def station_temperature_records(temps: DataFrame) -> DataFrame:
    """All-time highest, lowest, first and last day and reading count of each station."""
    return temps.groupBy("station").agg(
        F.max("value").alias("max_temp"),
        F.min("value").alias("min_temp"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_readings"),
    )


STATION_TEMPERATURE_RECORDS_SQL = """
SELECT station, max(value) AS max_temp, min(value) AS min_temp, min(date) AS first_date,
       max(date) AS last_date, count(*) AS n_readings
FROM temperature_readings GROUP BY station
"""


def regional_yearly_extremes_with_station(temps: DataFrame, regional: DataFrame) -> DataFrame:
    """Per region and year, every reading of its stations equal to the region's maximum.

    A station listed twice in a region counts once; a station in several
    regions contributes to each.
    """
    membership = regional.select("region", "station").distinct()
    tagged = temps.join(membership, "station").select(
        "region", F.year("date").alias("year"), "station", F.col("value").alias("temp")
    )
    return rows_at_extreme(tagged, ["region", "year"], "temp", "max").select("region", "year", "station", "temp")


REGIONAL_YEARLY_EXTREMES_WITH_STATION_SQL = """
WITH tagged AS (
  SELECT m.region, CAST(year(t.date) AS INTEGER) AS year, t.station, t.value AS temp
  FROM temperature_readings t JOIN (SELECT DISTINCT region, station FROM regional_stations) m
    ON t.station = m.station)
SELECT g.region, g.year, g.station, g.temp FROM tagged g
JOIN (SELECT region, year, max(temp) AS temp FROM tagged GROUP BY region, year) x
  USING (region, year, temp)
"""


# --- Monthly counts -------------------------------------------------------


def _warm(temps: DataFrame, first: int, last: int, threshold: float) -> DataFrame:
    return keep_above(keep_years(temps, first, last), threshold)


def monthly_warm_readings(temps: DataFrame, first: int = 1950, last: int = 2014, threshold: float = 10.0) -> DataFrame:
    """Readings strictly above ``threshold`` per month, largest count first."""
    out = _year_months(_warm(temps, first, last, threshold)).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("count")
    )
    return order_by_measure(out, "count", "year", "month")


def monthly_warm_stations(temps: DataFrame, first: int = 1950, last: int = 2014, threshold: float = 10.0) -> DataFrame:
    """Distinct stations with a reading strictly above ``threshold`` per month."""
    out = _year_months(_warm(temps, first, last, threshold)).groupBy("year", "month").agg(
        F.count_distinct("station").alias("count")
    )
    return order_by_measure(out, "count", "year", "month")


def approx_monthly_warm_stations(
    temps: DataFrame, first: int = 1950, last: int = 2014, threshold: float = 10.0, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of :func:`monthly_warm_stations` in a single shuffle.

    Each task keeps a fixed-size sketch per month instead of the set of
    stations, so memory does not grow with the number of distinct stations.
    """
    return _year_months(_warm(temps, first, last, threshold)).groupBy("year", "month").agg(
        F.approx_count_distinct("station", rsd).alias("approx_count")
    )


def busiest_warm_months_top20(temps: DataFrame, first: int = 1950, last: int = 2014, threshold: float = 10.0) -> DataFrame:
    """The 20 months with most readings above ``threshold``, as a top-k."""
    return top_rows(monthly_warm_readings(temps, first, last, threshold), 20)


MONTHLY_WARM_READINGS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS count
FROM temperature_readings
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value > 10.0
GROUP BY 1, 2 ORDER BY count DESC, year, month
"""

MONTHLY_WARM_STATIONS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT station) AS count
FROM temperature_readings
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value > 10.0
GROUP BY 1, 2 ORDER BY count DESC, year, month
"""

BUSIEST_WARM_MONTHS_TOP20_SQL = MONTHLY_WARM_READINGS_SQL.rstrip() + " LIMIT 20\n"


def monthly_reading_counts(temps: DataFrame) -> DataFrame:
    """Readings per calendar month, all years, repeats counting."""
    return _year_months(temps).groupBy("year", "month").agg(F.count(F.lit(1)).alias("count"))


MONTHLY_READING_COUNTS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS count
FROM temperature_readings GROUP BY 1, 2
"""


def active_station_months(temps: DataFrame) -> DataFrame:
    """Distinct (year, month, station) with at least one reading."""
    return _year_months(temps).select("year", "month", "station").distinct()


ACTIVE_STATION_MONTHS_SQL = """
SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station
FROM temperature_readings
"""


# --- Monthly means of daily midranges -------------------------------------


def monthly_means(temps: DataFrame) -> DataFrame:
    """(year, month, station, monthly_avg) over all given readings."""
    return agg.monthly_mean_of_days(agg.daily_min_max(temps))


def monthly_mean_temperature(temps: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """Mean of daily midranges per station and month, warmest first.

    A day's midrange is (lowest + highest reading) / 2; days without
    readings are left out of the month's divisor.
    """
    return order_by_measure(monthly_means(keep_years(temps, first, last)), "monthly_avg", "year", "month", "station")


def warmest_station_months_top20(temps: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """The 20 warmest station-months, as a top-k of the monthly means."""
    return top_rows(monthly_mean_temperature(temps, first, last), 20)


MONTHLY_MEAN_TEMPERATURE_SQL = """
WITH daily AS (
  SELECT station, date, min(value) AS lo, max(value) AS hi FROM temperature_readings
  WHERE date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' GROUP BY station, date)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(lo AS DECIMAL(18,6)) + CAST(hi AS DECIMAL(18,6))) AS DOUBLE) / (2.0 * count(*)) AS monthly_avg
FROM daily GROUP BY 1, 2, 3
ORDER BY monthly_avg DESC, year, month, station
"""

WARMEST_STATION_MONTHS_TOP20_SQL = MONTHLY_MEAN_TEMPERATURE_SQL.rstrip() + " LIMIT 20\n"


def _monthly_avg_decimal(temps: DataFrame) -> DataFrame:
    """(year, month, station, avg_dec) with the monthly mean as a wide decimal."""
    daily = agg.daily_min_max(temps)
    return (
        _year_months(daily)
        .groupBy("year", "month", "station")
        .agg(
            F.sum(agg.exact("min_temp") + agg.exact("max_temp")).alias("_mid2"),
            F.count(F.lit(1)).alias("_days"),
        )
        .select(
            "year",
            "month",
            "station",
            (F.col("_mid2").cast("double") / (F.col("_days") * 2.0)).alias("monthly_avg"),
            (F.col("_mid2") / (F.col("_days") * 2)).alias("_avg_dec"),
        )
    )


def regional_monthly_mean_temperature(
    temps: DataFrame, regional: DataFrame, region: str = DEFAULT_REGION, first: int = 1960, last: int = 2014
) -> DataFrame:
    """Mean over a region's stations of their monthly means of daily midranges, newest first."""
    kept = semi_join_listed(keep_years(temps, first, last), listed_stations(regional, region))
    out = _monthly_avg_decimal(kept).groupBy("year", "month").agg(
        (F.sum("_avg_dec").cast("double") / F.count(F.lit(1))).alias("avg_temp"),
        F.count(F.lit(1)).alias("n_stations"),
    )
    return newest_first(out)


REGIONAL_MONTHLY_MEAN_TEMPERATURE_SQL = """
WITH kept AS (
  SELECT * FROM temperature_readings
  WHERE date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
    AND station IN (SELECT station FROM regional_stations WHERE region = 'Östra Slättbygden')),
daily AS (SELECT station, date, min(value) AS lo, max(value) AS hi FROM kept GROUP BY station, date),
monthly AS (
  SELECT year(date) AS year, month(date) AS month, station,
         CAST(sum(CAST(lo AS DECIMAL(18,6)) + CAST(hi AS DECIMAL(18,6))) AS DOUBLE) / (2.0 * count(*)) AS avg
  FROM daily GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, avg(avg) AS avg_temp,
       count(*) AS n_stations
FROM monthly GROUP BY year, month ORDER BY year DESC, month DESC
"""


def monthly_temperature_anomaly(temps: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """Each station-month's mean against the station's mean for that calendar month.

    ``normal`` averages the station's monthly means of the same calendar
    month over the years in range, each year weighing once.  The window is
    partitioned by station and calendar month, so a partition holds at most
    one row per year.
    """
    monthly = _monthly_avg_decimal(keep_years(temps, first, last))
    w = Window.partitionBy("station", "month")
    normal_dec = F.avg("_avg_dec").over(w)
    return monthly.select(
        "year",
        "month",
        "station",
        "monthly_avg",
        normal_dec.cast("double").alias("normal"),
        (F.col("_avg_dec") - normal_dec).cast("double").alias("anomaly"),
    )


MONTHLY_TEMPERATURE_ANOMALY_SQL = """
WITH daily AS (
  SELECT station, date, min(value) AS lo, max(value) AS hi FROM temperature_readings
  WHERE date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' GROUP BY station, date),
monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         CAST(sum(CAST(lo AS DECIMAL(18,6)) + CAST(hi AS DECIMAL(18,6))) AS DOUBLE) / (2.0 * count(*)) AS monthly_avg
  FROM daily GROUP BY 1, 2, 3)
SELECT year, month, station, monthly_avg,
       avg(monthly_avg) OVER (PARTITION BY station, month) AS normal,
       monthly_avg - avg(monthly_avg) OVER (PARTITION BY station, month) AS anomaly
FROM monthly
"""


def daily_temperature_range(temps: DataFrame) -> DataFrame:
    """Lowest, highest and midrange reading of each station and day."""
    return agg.daily_min_max(temps).withColumn("midrange", (F.col("min_temp") + F.col("max_temp")) / 2.0)


DAILY_TEMPERATURE_RANGE_SQL = """
SELECT station, date, min(value) AS min_temp, max(value) AS max_temp, (min(value) + max(value)) / 2.0 AS midrange
FROM temperature_readings GROUP BY station, date
"""


# --- Precipitation --------------------------------------------------------


def daily_precipitation(precip: DataFrame) -> DataFrame:
    """Exact total precipitation of each station and day."""
    return agg.to_double(agg.daily_total(precip), "daily_preci")


DAILY_PRECIPITATION_SQL = """
SELECT station, date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_preci
FROM precipitation_readings GROUP BY station, date
"""


def station_monthly_precipitation(precip: DataFrame) -> DataFrame:
    """Exact total precipitation of each station and calendar month."""
    return agg.to_double(agg.monthly_total(precip), "total_preci")


STATION_MONTHLY_PRECIPITATION_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total_preci
FROM precipitation_readings GROUP BY 1, 2, 3
"""


def monthly_wet_days(precip: DataFrame) -> DataFrame:
    """Days reported, days with precipitation above zero and total, per station and month."""
    daily = agg.daily_total(precip, "_day")
    return (
        _year_months(daily)
        .groupBy("year", "month", "station")
        .agg(
            F.count(F.lit(1)).alias("days_reported"),
            F.count(F.when(F.col("_day") > 0, True)).alias("wet_days"),
            F.sum("_day").cast("double").alias("total_preci"),
        )
    )


MONTHLY_WET_DAYS_SQL = """
WITH daily AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS d FROM precipitation_readings GROUP BY station, date)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       count(*) AS days_reported, count(*) FILTER (WHERE d > 0) AS wet_days, CAST(sum(d) AS DOUBLE) AS total_preci
FROM daily GROUP BY 1, 2, 3
"""


def station_daily_weather(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Temperature range and precipitation total per station and day having both kinds.

    Readings of both kinds go through one aggregation, so a day's are brought
    together without sorting and joining two tables of days.
    """
    key, none = ["station", "date"], F.lit(None).cast("double")
    both = temps.select(*key, F.lit(True).alias("warmth"), F.col("value").alias("temp"), none.alias("preci")).unionByName(
        precip.select(*key, F.lit(False).alias("warmth"), none.alias("temp"), F.col("value").alias("preci"))
    )
    days = both.where(F.col("station").isNotNull() & F.col("date").isNotNull()).groupBy(*key).agg(
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"), agg.exact_sum("preci").cast("double").alias("daily_preci"),
        F.max("warmth").alias("_temps"), F.min("warmth").alias("_only_temps"),
    )
    return days.where(F.col("_temps") & ~F.col("_only_temps")).drop("_temps", "_only_temps")


STATION_DAILY_WEATHER_SQL = """
SELECT t.station, t.date, t.min_temp, t.max_temp, p.daily_preci FROM
  (SELECT station, date, min(value) AS min_temp, max(value) AS max_temp FROM temperature_readings GROUP BY 1, 2) t
JOIN
  (SELECT station, date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_preci
   FROM precipitation_readings GROUP BY 1, 2) p
ON t.station = p.station AND t.date = p.date
"""


# --- Stations within bands ------------------------------------------------


def _max_temp_by_station(temps: DataFrame) -> DataFrame:
    return temps.groupBy("station").agg(F.max("value").alias("max_temp"))


def _max_daily_precip_by_station(precip: DataFrame) -> DataFrame:
    return agg.daily_total(precip, "_day").groupBy("station").agg(F.max("_day").alias("max_preci"))


def _decimal_band(df: DataFrame, col: str, lo: float, hi: float, inclusive: bool) -> DataFrame:
    c = F.col(col)
    lo_c, hi_c = F.lit(lo).cast(agg.MEASURE_DECIMAL), F.lit(hi).cast(agg.MEASURE_DECIMAL)
    return df.filter(c.between(lo_c, hi_c) if inclusive else (c > lo_c) & (c < hi_c))


def stations_in_temperature_band(temps: DataFrame, lo: float = 25.0, hi: float = 30.0, inclusive: bool = True) -> DataFrame:
    """Stations whose all-time maximum temperature lies in the band."""
    return keep_band(_max_temp_by_station(temps), "max_temp", lo, hi, inclusive)


def stations_in_precipitation_band(
    precip: DataFrame, lo: float = 100.0, hi: float = 200.0, inclusive: bool = True
) -> DataFrame:
    """Stations whose wettest day (exact daily total) lies in the band."""
    banded = _decimal_band(_max_daily_precip_by_station(precip), "max_preci", lo, hi, inclusive)
    return agg.to_double(banded, "max_preci")


def stations_in_bands(
    temps: DataFrame,
    precip: DataFrame,
    temp_band: tuple[float, float] = (25.0, 30.0),
    precip_band: tuple[float, float] = (100.0, 200.0),
    inclusive: bool = True,
) -> DataFrame:
    """Stations in both bands, with both maxima; ``inclusive`` decides the bounds.

    Both sides are reduced to one row per station before the join.
    """
    t = stations_in_temperature_band(temps, *temp_band, inclusive=inclusive)
    p = stations_in_precipitation_band(precip, *precip_band, inclusive=inclusive)
    return t.join(p, "station", "inner").select("station", "max_temp", "max_preci")


def stations_in_bands_closed(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Stations with 25 <= max_temp <= 30 and 100 <= max_preci <= 200."""
    return stations_in_bands(temps, precip, inclusive=True)


def stations_in_bands_open(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Stations with 25 < max_temp < 30 and 100 < max_preci < 200."""
    return stations_in_bands(temps, precip, inclusive=False)


STATIONS_IN_TEMPERATURE_BAND_SQL = """
SELECT station, max(value) AS max_temp FROM temperature_readings GROUP BY station
HAVING max(value) BETWEEN 25.0 AND 30.0
"""

_MAX_PRECI_SQL = """
SELECT station, max(d) AS max_preci FROM
  (SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS d FROM precipitation_readings GROUP BY 1, 2)
GROUP BY station
"""

STATIONS_IN_PRECIPITATION_BAND_SQL = f"""
SELECT station, CAST(max_preci AS DOUBLE) AS max_preci FROM ({_MAX_PRECI_SQL})
WHERE max_preci BETWEEN 100.0 AND 200.0
"""

STATIONS_IN_BANDS_CLOSED_SQL = f"""
SELECT t.station, t.max_temp, CAST(p.max_preci AS DOUBLE) AS max_preci
FROM (SELECT station, max(value) AS max_temp FROM temperature_readings GROUP BY station) t
JOIN ({_MAX_PRECI_SQL}) p ON t.station = p.station
WHERE t.max_temp BETWEEN 25.0 AND 30.0 AND p.max_preci BETWEEN 100.0 AND 200.0
"""

STATIONS_IN_BANDS_OPEN_SQL = f"""
SELECT t.station, t.max_temp, CAST(p.max_preci AS DOUBLE) AS max_preci
FROM (SELECT station, max(value) AS max_temp FROM temperature_readings GROUP BY station) t
JOIN ({_MAX_PRECI_SQL}) p ON t.station = p.station
WHERE t.max_temp > 25.0 AND t.max_temp < 30.0 AND p.max_preci > 100.0 AND p.max_preci < 200.0
"""


# --- Regional precipitation -----------------------------------------------


def regional_readings(precip: DataFrame, regional: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Readings of the stations listed under ``region``, each reading once."""
    return semi_join_listed(precip, listed_stations(regional, region)).select(
        "station", "date", "time", "value", "quality"
    )


REGIONAL_READINGS_SQL = """
SELECT station, date, time, value, quality FROM precipitation_readings
WHERE station IN (SELECT station FROM regional_stations WHERE region = 'Östra Slättbygden')
"""


def regional_monthly_precipitation(
    precip: DataFrame,
    regional: DataFrame,
    region: str = DEFAULT_REGION,
    first: int = 1993,
    last: int = 2016,
    count_listings: bool = False,
) -> DataFrame:
    """Mean of the region's per-station monthly totals, newest month first.

    A station listed twice counts once.  ``count_listings`` instead weighs
    each station's total by how often it is listed (it still counts once in
    the divisor), which is what an inner join with the list computes.  The
    listing count is joined onto the readings rather than multiplying them.
    """
    listing = regional.filter(F.col("region") == F.lit(region)).groupBy("station").agg(
        F.count(F.lit(1)).alias("_listed")
    )
    kept = keep_years(precip, first, last).join(listing, "station")
    totals = _year_months(kept).groupBy("year", "month", "station", "_listed").agg(
        agg.exact_sum("value").alias("total_preci")
    )
    if count_listings:
        totals = totals.withColumn("total_preci", F.col("total_preci") * F.col("_listed"))
    return newest_first(agg.mean_across_stations(totals))


def regional_monthly_precipitation_inner(
    precip: DataFrame, regional: DataFrame, region: str = DEFAULT_REGION, first: int = 1993, last: int = 2016
) -> DataFrame:
    """Regional monthly precipitation where each listing of a station adds its total."""
    return regional_monthly_precipitation(precip, regional, region, first, last, count_listings=True)


def newest_regional_months_top20(
    precip: DataFrame, regional: DataFrame, region: str = DEFAULT_REGION, first: int = 1993, last: int = 2016
) -> DataFrame:
    """The 20 most recent months of the regional precipitation mean."""
    return top_rows(regional_monthly_precipitation(precip, regional, region, first, last), 20)


REGIONAL_MONTHLY_PRECIPITATION_SQL = """
WITH totals AS (
  SELECT year(date) AS year, month(date) AS month, station, sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM precipitation_readings
  WHERE date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
    AND station IN (SELECT station FROM regional_stations WHERE region = 'Östra Slättbygden')
  GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_preci
FROM totals GROUP BY 1, 2 ORDER BY year DESC, month DESC
"""

REGIONAL_MONTHLY_PRECIPITATION_INNER_SQL = """
WITH listing AS (
  SELECT station, count(*) AS k FROM regional_stations WHERE region = 'Östra Slättbygden' GROUP BY station),
totals AS (
  SELECT year(p.date) AS year, month(p.date) AS month, p.station, sum(CAST(p.value AS DECIMAL(18,6))) * l.k AS total
  FROM precipitation_readings p JOIN listing l ON p.station = l.station
  WHERE p.date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3, l.k)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_preci
FROM totals GROUP BY 1, 2 ORDER BY year DESC, month DESC
"""

NEWEST_REGIONAL_MONTHS_TOP20_SQL = REGIONAL_MONTHLY_PRECIPITATION_SQL.rstrip() + " LIMIT 20\n"


# --- Stations and positions -----------------------------------------------


def station_coordinates(stations: DataFrame) -> DataFrame:
    """(station, lat, lon) lookup; fails when an id appears on two rows."""
    return coordinates_lookup(stations)


STATION_COORDINATES_SQL = """
SELECT station, lat, lon FROM weather_stations
"""


def station_distances(stations: DataFrame, lat: float = DEFAULT_PLACE[0], lon: float = DEFAULT_PLACE[1]) -> DataFrame:
    """Great-circle distance in km from a place to every station row."""
    return stations.select("station", haversine_km(lat, lon, F.col("lat"), F.col("lon")).alias("distance_km"))


STATION_DISTANCES_SQL = """
SELECT station,
  2 * 6367.0 * asin(sqrt(least(1.0,
    pow(sin((radians(lat) - radians(58.4274)) / 2), 2)
    + cos(radians(58.4274)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(14.826)) / 2), 2)))) AS distance_km
FROM weather_stations
"""


def readings_with_coordinates(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """Each reading with its station's position; unknown or repeated ids fail the job."""
    return attach_coordinates(temps.select("station", "date", "time", "value"), coordinates_lookup(stations))


READINGS_WITH_COORDINATES_SQL = """
SELECT t.station, t.date, t.time, t.value, s.lat, s.lon
FROM temperature_readings t JOIN weather_stations s ON t.station = s.station
"""


def reading_calendar_parts(temps: DataFrame) -> DataFrame:
    """Readings with year, month, day and time of day in seconds."""
    return _calendar_parts(temps)


READING_CALENDAR_PARTS_SQL = """
SELECT station, date, time, value, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
         + CAST(substr(time, 7, 2) AS INTEGER) AS seconds
FROM temperature_readings
"""


# --- Trends and precipitation anomalies -------------------------------------


def station_temperature_trend(temps: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """Least-squares trend of each station's monthly mean temperature, in degrees per decade.

    The regression runs over the station's monthly means of daily midranges
    against the month's midpoint in years; months without readings are left
    out.  One row per station with at least two months: station, n_months,
    first_year, last_year, trend_per_decade.
    """
    monthly = monthly_means(keep_years(temps, first, last))
    t = F.col("year") + (F.col("month") - 0.5) / 12.0
    return (
        monthly.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope(F.col("monthly_avg"), t) * 10.0).alias("trend_per_decade"),
        )
        .filter(F.col("n_months") >= 2)
    )


STATION_TEMPERATURE_TREND_SQL = """
WITH daily AS (
  SELECT station, date, min(value) AS lo, max(value) AS hi FROM temperature_readings
  WHERE date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' GROUP BY station, date),
monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         CAST(sum(CAST(lo AS DECIMAL(18,6)) + CAST(hi AS DECIMAL(18,6))) AS DOUBLE) / (2.0 * count(*)) AS monthly_avg
  FROM daily GROUP BY 1, 2, 3)
SELECT station, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
       regr_slope(monthly_avg, year + (month - 0.5) / 12.0) * 10.0 AS trend_per_decade
FROM monthly GROUP BY station HAVING count(*) >= 2
"""


def monthly_precipitation_anomaly(precip: DataFrame, first: int = 1993, last: int = 2016) -> DataFrame:
    """Each station-month's precipitation total against the station's mean for that calendar month.

    Totals are exact decimal sums cast to double; ``normal`` averages the station's totals
    of the same calendar month over the years in range, each year weighing
    once; the window is partitioned by station and calendar month, so a
    partition holds at most one row per year.
    """
    totals = agg.to_double(agg.monthly_total(keep_years(precip, first, last)), "total_preci")
    normal = F.avg("total_preci").over(Window.partitionBy("station", "month"))
    return totals.select(
        "year",
        "month",
        "station",
        "total_preci",
        normal.alias("normal"),
        (F.col("total_preci") - normal).alias("anomaly"),
    )


MONTHLY_PRECIPITATION_ANOMALY_SQL = """
WITH totals AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM precipitation_readings WHERE date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3)
SELECT year, month, station, CAST(total AS DOUBLE) AS total_preci,
       CAST(avg(total) OVER (PARTITION BY station, month) AS DOUBLE) AS normal,
       CAST(total - avg(total) OVER (PARTITION BY station, month) AS DOUBLE) AS anomaly
FROM totals
"""
