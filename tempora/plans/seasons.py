"""The course of the year at each station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators import aggregates as agg
from tempora.plans.neighbours import FILL_MISSING_DAYS_SQL, fill_missing_days



def station_first_frost(temps: DataFrame, first_month: int = 9, last_month: int = 11) -> DataFrame:
    """(station, year, first_frost, min_temp): each autumn's first day with a reading below zero, and its lowest.

    Years without frost between the two months, both included, have no row.
    """
    frost = temps.where(F.month("date").between(first_month, last_month) & (F.col("value") < 0.0))
    # The coldest reading below zero of a day is its coldest reading.
    daily = frost.groupBy("station", "date").agg(F.min("value").alias("min_temp"))
    first = daily.groupBy("station", F.year("date").alias("year")).agg(F.min(F.struct("date", "min_temp")).alias("first"))
    return first.select("station", "year", F.col("first.date").alias("first_frost"), "first.min_temp")


def season_arrivals(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """(station, year, spring, summer, autumn, winter): the day each season arrived, null if it didn't.

    A season arrives on the first day of its window that begins enough days on
    end of its temperature: spring seven days above 0 and below 10 degrees,
    summer five of 10 or more, autumn five above 0 and below 10, winter five
    of 0 or less.  Spring and summer are looked for from 15 February to 31
    July, autumn and winter from then to 14 February, which counts to the year
    before.  Days without readings take their neighbours' temperature, or end
    a stretch if there is none.
    """
    t = F.round("daily_avg", 6)
    days = fill_missing_days(temps, stations).select("station", "date", t.alias("t"))
    month_day = F.month("date") * 100 + F.dayofmonth("date")
    early = month_day.between(215, 731)
    mild = (F.col("t") > 0) & (F.col("t") < 10)
    rules = {
        "spring": (mild, 7, early), "summer": (F.col("t") >= 10, 5, early),
        "autumn": (mild, 5, ~early), "winter": (F.col("t") <= 0, 5, ~early),
    }
    # Every day between a station's first and last has a row, so rows on end are days on end.
    order = Window.partitionBy("station").orderBy("date")
    begins = {
        name: F.when(window & (F.count_if(fits).over(order.rowsBetween(0, length - 1)) == length), F.col("date"))
        for name, (fits, length, window) in rules.items()
    }
    year = (F.year("date") - F.when(month_day < 215, 1).otherwise(0)).alias("year")
    found = days.select("station", year, *[c.alias(name) for name, c in begins.items()]).where(F.coalesce(*rules).isNotNull())
    return found.groupBy("station", "year").agg(*[F.min(name).alias(name) for name in rules])


def climate_extreme_indices(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Yearly indices of frost, heat, heavy rain and drought for every station and calendar year with readings.

    Totals of a day are exact sums.  ``max_5day`` is the largest sum over five
    days on end within the year, ``longest_dry`` the longest run of measured
    days with under 1 mm, and ``wet_intensity`` the mean total of the days with
    1 mm or more.  Indices of a kind without readings that year are null.
    """
    key = ["station", "year"]
    daily = agg.daily_min_max(temps).withColumn("year", F.year("date"))
    low, high = F.col("min_temp"), F.col("max_temp")
    heat = daily.groupBy(*key).agg(
        F.count(F.lit(1)).alias("temp_days"), F.count_if(low < 0).alias("frost_days"), F.count_if(high < 0).alias("ice_days"),
        F.count_if(high > 25).alias("summer_days"), F.count_if(low > 20).alias("tropical_nights"),
    )
    mm, day = F.col("mm"), F.unix_date("date")
    totals = agg.daily_total(precip, "mm").withColumn("year", F.year("date"))
    # A year's window holds a row a day at most.
    year = Window.partitionBy(*key)
    five_days = F.sum("mm").over(year.orderBy(day).rangeBetween(-4, 0))
    # Dry days on end are all equally many days after their own number among the year's dry days.
    spell = F.when(mm < 1, day - F.count_if(mm < 1).over(year.orderBy(day)))
    marked = totals.withColumns({"five_days": five_days, "spell": spell})
    in_spell = F.when(F.col("spell").isNotNull(), F.count(F.lit(1)).over(Window.partitionBy(*key, "spell"))).otherwise(0)
    rain = marked.withColumn("in_spell", in_spell).groupBy(*key).agg(
        F.count(F.lit(1)).alias("preci_days"), F.count_if(mm >= 1).alias("wet_days"), F.count_if(mm >= 10).alias("heavy_days"),
        F.max("mm").cast("double").alias("max_1day"), F.max("five_days").cast("double").alias("max_5day"), F.max("in_spell").alias("longest_dry"),
        (F.sum(F.when(mm >= 1, mm)).cast("double") / F.count_if(mm >= 1)).alias("wet_intensity"),
    )
    both = heat.join(rain, key, "full")
    return both.select(*key, *[F.coalesce(c, F.lit(0)).alias(c) if c in ("temp_days", "preci_days") else c for c in both.columns[2:]])


# --- SQL definitions --------------------------------------------------------------

STATION_FIRST_FROST_SQL = """
WITH days AS (SELECT station, date, min(value) AS low FROM temperature_readings GROUP BY 1, 2)
SELECT station, CAST(year(date) AS INTEGER) AS year, min(date) AS first_frost, arg_min(low, date) AS min_temp
FROM days WHERE month(date) BETWEEN 9 AND 11 AND low < 0 GROUP BY 1, 2
"""

SEASON_ARRIVALS_SQL = f"""
WITH filled AS ({FILL_MISSING_DAYS_SQL}),
days AS (SELECT station, date, round(daily_avg, 6) AS t, month(date) * 100 + day(date) AS md FROM filled),
begun AS (
  SELECT station, date, md,
    count(*) FILTER (t > 0 AND t < 10) OVER seven = 7 AS spring, count(*) FILTER (t >= 10) OVER five = 5 AS summer,
    count(*) FILTER (t > 0 AND t < 10) OVER five = 5 AS autumn, count(*) FILTER (t <= 0) OVER five = 5 AS winter
  FROM days WINDOW
    five AS (PARTITION BY station ORDER BY date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING),
    seven AS (PARTITION BY station ORDER BY date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)),
arrived AS (
  SELECT station, CAST(year(date) - (md < 215)::INTEGER AS INTEGER) AS year,
    min(date) FILTER (spring AND md BETWEEN 215 AND 731) AS spring, min(date) FILTER (summer AND md BETWEEN 215 AND 731) AS summer,
    min(date) FILTER (autumn AND md NOT BETWEEN 215 AND 731) AS autumn, min(date) FILTER (winter AND md NOT BETWEEN 215 AND 731) AS winter
  FROM begun GROUP BY 1, 2)
SELECT * FROM arrived WHERE coalesce(spring, summer, autumn, winter) IS NOT NULL
"""

CLIMATE_EXTREME_INDICES_SQL = """
WITH temps AS (SELECT station, date, min(value) AS low, max(value) AS high FROM temperature_readings GROUP BY 1, 2),
heat AS (
  SELECT station, year(date) AS year, count(*) AS temp_days, count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
         count(*) FILTER (high > 25) AS summer_days, count(*) FILTER (low > 20) AS tropical_nights
  FROM temps GROUP BY 1, 2),
totals AS (
  SELECT station, date, year(date) AS year, sum(CAST(value AS DECIMAL(18,6))) AS mm FROM precipitation_readings GROUP BY 1, 2, 3),
sums AS (
  SELECT *, sum(mm) OVER (PARTITION BY station, year ORDER BY date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) AS five FROM totals),
dry AS (SELECT station, year, date - CAST(row_number() OVER (PARTITION BY station, year ORDER BY date) AS INTEGER) AS spell FROM totals WHERE mm < 1),
longest AS (SELECT station, year, max(n) AS n FROM (SELECT station, year, count(*) AS n FROM dry GROUP BY station, year, spell) GROUP BY 1, 2),
rain AS (
  SELECT station, year, count(*) AS preci_days, count(*) FILTER (mm >= 1) AS wet_days, count(*) FILTER (mm >= 10) AS heavy_days,
         CAST(max(mm) AS DOUBLE) AS max_1day, CAST(max(five) AS DOUBLE) AS max_5day,
         CAST(sum(mm) FILTER (mm >= 1) AS DOUBLE) / count(*) FILTER (mm >= 1) AS wet_intensity
  FROM sums GROUP BY 1, 2)
SELECT station, CAST(year AS INTEGER) AS year, coalesce(temp_days, 0) AS temp_days, frost_days, ice_days, summer_days, tropical_nights,
       coalesce(preci_days, 0) AS preci_days, wet_days, heavy_days, max_1day, max_5day,
       CASE WHEN preci_days IS NOT NULL THEN coalesce(n, 0) END AS longest_dry, wet_intensity
FROM heat FULL JOIN rain USING (station, year) LEFT JOIN longest USING (station, year)
"""
