"""Snow and rain, dry spells and wet days."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.calendar import seconds_of_day
from tempora.operators import aggregates as agg

#: How long a temperature tells whether precipitation fell as snow.
MAX_AGE_HOURS = 6


def monthly_snow_and_rain(precip: DataFrame, temps: DataFrame, max_age_hours: int = MAX_AGE_HOURS, freezing: float = 0.0) -> DataFrame:
    """(year, month, station, snow_mm, rain_mm, unknown_mm): monthly precipitation by the temperature last measured before it.

    Each precipitation reading takes the station's latest temperature at or
    before its own moment and at most ``max_age_hours`` older; the lowest, if
    several share that moment.  It is snow at ``freezing`` or below, rain
    above, and unknown without such a temperature.

    Time is cut into windows of ``max_age_hours``.  A temperature is laid into
    its own window and the next, so whatever a precipitation reading may need
    is in its own, and no task sorts more than two windows of a station at once.
    """
    age = max_age_hours * 3600
    moment = F.unix_date("date").cast("long") * 86400 + seconds_of_day("time")
    own = F.floor(F.col("moment") / age)
    measured = temps.select("station", moment.alias("moment"), F.col("value").alias("temp")).select(
        "station", "moment", "temp", F.explode(F.array(own, own + 1)).alias("window"), F.lit(None).cast("date").alias("date"), F.lit(None).cast(agg.MEASURE_DECIMAL).alias("mm")
    )
    fallen = precip.select("station", moment.alias("moment"), "date", agg.exact("value").alias("mm")).select(
        "station", "moment", F.lit(None).cast("double").alias("temp"), own.alias("window"), "date", "mm"
    )
    # At one moment temperatures come first, the lowest of them last.
    order = [F.asc("moment"), F.col("date").isNotNull().asc(), F.desc("temp")]
    before = Window.partitionBy("station", "window").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("temp").isNotNull(), F.struct("moment", "temp")), ignorenulls=True).over(before)
    judged = measured.unionByName(fallen).withColumn("last", last).where(F.col("date").isNotNull())
    temp = F.when(F.col("moment") - F.col("last.moment") <= age, F.col("last.temp"))
    by_kind = {"snow_mm": temp <= freezing, "rain_mm": temp > freezing, "unknown_mm": temp.isNull()}
    sums = [F.coalesce(F.sum(F.when(is_kind, F.col("mm"))).cast("double"), F.lit(0.0)).alias(name) for name, is_kind in by_kind.items()]
    return agg.with_year_month(judged).groupBy("year", "month", "station").agg(*sums)


def station_dry_spells(precip: DataFrame) -> DataFrame:
    """(station, first_day, last_day, days) of every unbroken run of days measured without precipitation.

    A day without readings ends a spell as a wet one does.  Readings are
    reduced to days first, so a station's window holds one row a day at most.
    """
    dry = precip.groupBy("station", "date").agg(F.bool_and(F.col("value") == 0.0).alias("dry")).where("dry")
    nth = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    # Days that follow one another are all equally many days after their own number.
    return dry.withColumn("spell", F.date_sub("date", nth)).groupBy("station", "spell").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days")
    ).drop("spell")


def regional_wet_day_share(precip: DataFrame, regional: DataFrame) -> DataFrame:
    """(region, year, month, station_days, wet_days, wet_share) over the days that a region's stations measured.

    A station listed in several regions counts in each, and once in each.
    """
    days = precip.groupBy("station", "date").agg((F.max("value") > 0.0).alias("wet"))
    monthly = agg.with_year_month(days).groupBy("station", "year", "month").agg(
        F.count(F.lit(1)).alias("station_days"), F.count_if("wet").alias("wet_days")
    )
    listed = regional.select("region", "station").distinct()
    shares = monthly.join(listed, "station").groupBy("region", "year", "month").agg(
        F.sum("station_days").alias("station_days"), F.sum("wet_days").alias("wet_days")
    )
    return shares.withColumn("wet_share", F.col("wet_days") / F.col("station_days"))


#: The Euler-Mascheroni constant, the mean of the standard Gumbel distribution.
GUMBEL_MEAN = 0.5772156649


def precipitation_return_levels(precip: DataFrame, years: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """(station, years, level_10, ...): the daily total a station must expect once in so many years.

    A Gumbel distribution is fitted by L-moments to the largest daily total of
    each year with readings.  Stations with a single such year have no row.
    """
    maxima = agg.daily_total(precip, "mm").groupBy("station", F.year("date").alias("year")).agg(F.max("mm").cast("double").alias("x"))
    # One row a year at most in each window.
    ranked = maxima.withColumn("below", F.row_number().over(Window.partitionBy("station").orderBy("x")) - 1)
    n = F.col("years")
    moments = ranked.groupBy("station").agg(
        F.count(F.lit(1)).alias("years"), F.avg("x").alias("mean"), F.sum(F.col("below") * F.col("x")).alias("weighted")
    ).where(n >= 2)
    scale = (2 * F.col("weighted") / (n * (n - 1)) - F.col("mean")) / math.log(2)
    fitted = moments.withColumn("scale", scale).withColumn("location", F.col("mean") - GUMBEL_MEAN * F.col("scale"))
    levels = [(F.col("location") - F.col("scale") * math.log(-math.log(1 - 1 / t))).alias(f"level_{t}") for t in years]
    return fitted.select("station", "years", *levels)


# --- SQL definitions --------------------------------------------------------------

MONTHLY_SNOW_AND_RAIN_SQL = """
WITH temps AS (
  SELECT station, CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) AS moment, min(value) AS temp
  FROM temperature_readings GROUP BY 1, 2),
fallen AS (
  SELECT station, date, CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) AS moment, CAST(value AS DECIMAL(18,6)) AS mm
  FROM precipitation_readings),
judged AS (
  SELECT f.station, f.date, f.mm, CASE WHEN f.moment - t.moment <= INTERVAL 6 HOUR THEN t.temp END AS temp
  FROM fallen f ASOF LEFT JOIN temps t ON f.station = t.station AND f.moment >= t.moment)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(coalesce(sum(mm) FILTER (temp <= 0), 0) AS DOUBLE) AS snow_mm,
       CAST(coalesce(sum(mm) FILTER (temp > 0), 0) AS DOUBLE) AS rain_mm,
       CAST(coalesce(sum(mm) FILTER (temp IS NULL), 0) AS DOUBLE) AS unknown_mm
FROM judged GROUP BY 1, 2, 3
"""

STATION_DRY_SPELLS_SQL = """
WITH days AS (SELECT station, date FROM precipitation_readings GROUP BY 1, 2 HAVING bool_and(value = 0)),
marked AS (
  SELECT *, date - lag(date) OVER (PARTITION BY station ORDER BY date) IS DISTINCT FROM 1 AS begins FROM days),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station ORDER BY date) AS spell FROM marked)
SELECT station, min(date) AS first_day, max(date) AS last_day, count(*) AS days FROM numbered GROUP BY station, spell
"""

REGIONAL_WET_DAY_SHARE_SQL = """
WITH days AS (SELECT station, date, bool_or(value > 0) AS wet FROM precipitation_readings GROUP BY 1, 2),
listed AS (SELECT DISTINCT region, station FROM regional_stations)
SELECT region, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS station_days,
       count(*) FILTER (wet) AS wet_days, count(*) FILTER (wet) / count(*) AS wet_share
FROM days JOIN listed USING (station) GROUP BY 1, 2, 3
"""

PRECIPITATION_RETURN_LEVELS_SQL = """
WITH totals AS (SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS mm FROM precipitation_readings GROUP BY 1, 2),
maxima AS (SELECT station, CAST(max(mm) AS DOUBLE) AS x FROM totals GROUP BY station, year(date)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY x) AS i FROM maxima),
moments AS (
  SELECT station, count(*) AS n, avg(x) AS m, sum((i - 1) * x) / (count(*) * (count(*) - 1)) AS b
  FROM ranked GROUP BY station HAVING count(*) > 1),
fitted AS (SELECT *, (2 * b - m) / ln(2) AS scale FROM moments),
placed AS (SELECT *, m - 0.5772156649 * scale AS location FROM fitted)
SELECT station, n AS years, location - scale * ln(-ln(1 - 1 / 10.0)) AS level_10,
       location - scale * ln(-ln(1 - 1 / 50.0)) AS level_50, location - scale * ln(-ln(1 - 1 / 100.0)) AS level_100
FROM placed
"""
