"""Readings judged and completed by what nearby stations measured.

Stations are near each other by their registered positions; a station that
the registry lacks is near no other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.geo import EARTH_RADIUS_KM
from tempora.functions.kernels import H_DISTANCE_KM
from tempora.operators import aggregates as agg
from tempora.operators.joins import coordinates_lookup
from tempora.operators.kernel_sums import dealt, km_between, weight
from tempora.operators.nearby import station_neighbours
from tempora.plans.climate import MONTHLY_TEMPERATURE_ANOMALY_SQL, monthly_temperature_anomaly

NEAR_KM = 100.0


# Days of one block: what a task holds at once is a row per station and day of a block.
FILL_DAYS, SUSPECT_DAYS = 128, 8
# Stations estimated in one step inside a task.
STATIONS_AT_ONCE = 256


def _estimates(midranges: np.ndarray, lat: np.ndarray, lon: np.ndarray, reach_km: float) -> np.ndarray:
    """Each station's distance-weighted mean of the others' midranges within reach, day by day; NaN where there is none.

    ``midranges`` has a row per station and a column per day, NaN for a day
    without readings.  Stations come ordered by latitude, so each step meets
    only a strip of them.
    """
    measured = ~np.isnan(midranges)
    values, found = np.where(measured, midranges, 0.0), np.full(midranges.shape, np.nan)
    strip = np.degrees(reach_km / EARTH_RADIUS_KM) * (1 + 1e-6) + 1e-9
    for start in range(0, len(lat), STATIONS_AT_ONCE):
        some = slice(start, start + STATIONS_AT_ONCE)
        near = slice(np.searchsorted(lat, lat[some][0] - strip), np.searchsorted(lat, lat[some][-1] + strip, "right"))
        km = km_between(lat[some], lon[some], lat[near], lon[near])
        other = np.arange(len(lat))[some, None] != np.arange(len(lat))[near]
        w = np.where((km <= reach_km) & other, weight(km, H_DISTANCE_KM), 0.0)
        total = w @ measured[near].astype(float)
        found[some] = np.divide(w @ values[near], total, out=np.full(total.shape, np.nan), where=total > 0)
    return found


def fill_missing_days(temps: DataFrame, stations: DataFrame, reach_km: float = NEAR_KM) -> DataFrame:
    """(station, date, daily_avg, estimated) for every day from a station's first reading to its last.

    A day with readings has its midrange.  A day without has the mean of the
    midranges measured that day at stations within ``reach_km``, weighted by
    distance, or null if there are none; estimates never enter other estimates.

    Days are dealt into blocks, and a block's estimates are products of the
    stations' weights and their midranges: no station's day is copied to its
    neighbours.
    """
    day = F.unix_date("date")
    block = F.floor(day / FILL_DAYS).cast("int")
    daily = agg.daily_min_max(temps).select(
        F.col("station").alias("measured_at"), day.alias("day"), block.alias("block"), ((agg.exact("min_temp") + agg.exact("max_temp")).cast("double") / 2).alias("midrange")
    )
    spans = temps.groupBy("station").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    blocks = F.sequence(F.floor(F.col("first") / FILL_DAYS).cast("int"), F.floor(F.col("last") / FILL_DAYS).cast("int"))
    series = spans.join(coordinates_lookup(stations), "station", "left").select("*", F.explode(blocks).alias("block"))

    def fill(key: tuple, spans: pd.DataFrame, measured: pd.DataFrame) -> pd.DataFrame:
        # Stations without a position come last, out of every strip.
        spans = spans.sort_values("lat", ignore_index=True)
        placed, days = int(spans["lat"].notna().sum()), key[0] * FILL_DAYS + np.arange(FILL_DAYS)
        midranges = np.full((len(spans), FILL_DAYS), np.nan)
        midranges[pd.Index(spans["station"]).get_indexer(measured["measured_at"]), measured["day"] - days[0]] = measured["midrange"]
        filled = midranges.copy()
        lat, lon = spans["lat"].to_numpy(float)[:placed], spans["lon"].to_numpy(float)[:placed]
        filled[:placed] = np.where(np.isnan(midranges[:placed]), _estimates(midranges[:placed], lat, lon, reach_km), midranges[:placed])
        row, at = np.nonzero((days >= spans["first"].to_numpy()[:, None]) & (days <= spans["last"].to_numpy()[:, None]))
        return pd.DataFrame({
            "station": spans["station"].to_numpy()[row], "day": days[at], "daily_avg": filled[row, at], "estimated": np.isnan(midranges[row, at])
        })

    filled = series.groupBy("block").cogroup(daily.groupBy("block")).applyInPandas(fill, "station string, day int, daily_avg double, estimated boolean")
    return filled.select("station", F.date_from_unix_date("day").alias("date"), F.nanvl("daily_avg", F.lit(None).cast("double")).alias("daily_avg"), "estimated")


def _within(lat: np.ndarray, lon: np.ndarray, reach_km: float) -> np.ndarray:
    """Which of the places lie at most ``reach_km`` apart, none near itself.

    The angle between two places is read from the product of their unit
    vectors; a pair too close to the edge to tell that way is measured.
    """
    a, b = np.radians(lat), np.radians(lon)
    unit = np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)], axis=1)
    over = unit @ unit.T - np.cos(reach_km / EARTH_RADIUS_KM)
    near = over > 0
    for i, j in np.argwhere(np.abs(over) < 1e-12):
        near[i, j] = km_between(lat[[i]], lon[[i]], lat[[j]], lon[[j]])[0, 0] <= reach_km
    np.fill_diagonal(near, False)
    return near


def _far_off(readings: pd.DataFrame, reach_km: float, tolerance: float) -> pd.DataFrame:
    """The readings of some days that lie ``tolerance`` or more from their neighbours' median of the hour."""
    readings = readings.drop_duplicates(["station", "day", "time", "value"])
    station = pd.factorize(readings["station"])[0]
    hour = readings["day"].to_numpy() * 100 + readings["hour"].to_numpy()
    value, lat, lon = (readings[c].to_numpy(float) for c in ("value", "lat", "lon"))
    order = np.lexsort((value, hour))
    edges = np.append(np.flatnonzero(np.diff(hour[order], prepend=-1 - abs(hour).max())), len(order))
    rows, medians, numbers = [], [], []
    for start, end in zip(edges[:-1], edges[1:]):
        some = order[start:end]
        values = value[some]
        # No median lies outside the hour's own range.
        if values[-1] - values[0] < tolerance:
            continue
        _, first, own = np.unique(station[some], return_index=True, return_inverse=True)
        # For each station, how many of its neighbours' readings come up to each value.
        upto = np.cumsum(_within(lat[some][first], lon[some][first], reach_km)[:, own], axis=1, dtype=np.int32)
        number = upto[:, -1]
        middle = [values[np.argmax(upto > n[:, None], axis=1)] for n in ((number - 1) // 2, number // 2)]
        median = (middle[0] + middle[1]) / 2
        off = np.flatnonzero((number[own] > 0) & (np.abs(values - median[own]) >= tolerance))
        rows.append(some[off])
        medians.append(median[own[off]])
        numbers.append(number[own[off]])
    found = readings.iloc[np.concatenate(rows) if rows else []][["station", "day", "time", "value"]]
    return found.assign(expected=np.concatenate(medians) if rows else 0.0, neighbours=np.concatenate(numbers) if rows else 0)


def suspect_temperature_readings(temps: DataFrame, stations: DataFrame, reach_km: float = NEAR_KM, tolerance: float = 10.0) -> DataFrame:
    """(station, date, time, value, expected, neighbours) of readings far from what was measured nearby.

    ``expected`` is the median of all readings of other stations within
    ``reach_km`` in the same hour of the same day, and ``neighbours`` their
    number.  Listed are readings more than ``tolerance`` above or below it.
    Rows equal in station, date, time and value are one reading.

    Days are dealt into blocks; inside, the values of an hour are sorted once
    for all stations, so no reading is copied to its neighbours.
    """
    # Only stations of the registry have neighbours.
    placed = temps.select("station", "date", "time", "value").join(coordinates_lookup(stations), "station")
    day = F.unix_date("date")
    rows = placed.select(
        F.floor(day / SUSPECT_DAYS).cast("int").alias("block"), "station", "lat", "lon", day.alias("day"), "time",
        F.substring("time", 1, 2).cast("int").alias("hour"), "value",
    )
    # A little more than asked for is taken here; the last word is that of exact decimals.
    far = dealt(rows, "block").groupBy("block").applyInPandas(
        lambda readings: _far_off(readings, reach_km, tolerance - 1e-6),
        "station string, day int, time string, value double, expected double, neighbours long",
    )
    off = F.abs(agg.exact("value") - F.col("expected").cast("decimal(20,8)"))
    return far.where(off > F.lit(tolerance).cast("decimal(20,8)")).select(
        "station", F.date_from_unix_date("day").alias("date"), "time", "value", "expected", "neighbours"
    )


def station_series_breaks(temps: DataFrame, stations: DataFrame, reach_km: float = NEAR_KM, margin: int = 12) -> DataFrame:
    """(station, months, break_month, statistic, shift): where a station's temperature jumps against its neighbours.

    A station's gap in a month is its anomaly less the mean anomaly of the
    stations within ``reach_km``.  The standard normal homogeneity test splits
    the series of gaps, standardised, at every month with ``margin`` gaps or
    more on both sides; ``statistic`` is its largest value, ``break_month`` the
    first month after that split and ``shift`` how far the mean gap rises
    there, in degrees.  Series with fewer gaps, or without any change, have no
    row.  A station's window holds one row a month.
    """
    anomalies = monthly_temperature_anomaly(temps).select("station", F.make_date("year", "month", F.lit(1)).alias("month"), "anomaly")
    near = station_neighbours(coordinates_lookup(stations), reach_km).select("station", "other")
    around = anomalies.select(F.col("station").alias("other"), "month", F.col("anomaly").alias("theirs")).join(near, "other")
    expected = around.groupBy("station", "month").agg(F.avg("theirs").alias("expected"))
    gaps = anomalies.join(expected, ["station", "month"]).select("station", "month", (F.col("anomaly") - F.col("expected")).alias("gap"))

    series = Window.partitionBy("station")
    ordered = series.orderBy("month")
    n, k, gap = F.col("n"), F.col("k"), F.col("gap")
    # k gaps come before each month; a split there puts the month first behind it.
    splits = gaps.select(
        "station", "month", "gap", F.count(F.lit(1)).over(series).alias("n"), F.avg(gap).over(series).alias("mean"),
        F.stddev_pop(gap).over(series).alias("spread"), (F.max(gap).over(series) - F.min(gap).over(series)).alias("range"),
        (F.row_number().over(ordered) - 1).alias("k"), F.sum(gap).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum(gap).over(ordered.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    ).where((F.col("range") > 1e-9) & k.between(margin, n - margin))
    first, rest = F.col("before") / k, F.col("after") / (n - k)

    def standard(mean):
        return (mean - F.col("mean")) / F.col("spread")

    tested = splits.select(
        "station", "month", "n", "k", (k * standard(first) ** 2 + (n - k) * standard(rest) ** 2).alias("t"), (rest - first).alias("shift")
    ).withColumn("largest", F.max("t").over(series))
    found = tested.where(F.col("t") >= F.col("largest") - 1e-9).groupBy("station").agg(F.min(F.struct("k", "month", "n", "t", "shift")).alias("b"))
    return found.select("station", F.col("b.n").alias("months"), F.col("b.month").alias("break_month"), F.col("b.t").alias("statistic"), "b.shift")


# --- SQL definitions --------------------------------------------------------------

_NEAR_SQL = """
near AS (
  SELECT * FROM (
    SELECT a.station, b.station AS other,
      2 * 6367.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
    FROM weather_stations a JOIN weather_stations b ON a.station <> b.station)
  WHERE km <= 100)"""

FILL_MISSING_DAYS_SQL = f"""WITH {_NEAR_SQL},
daily AS (SELECT station, date, (min(value) + max(value)) / 2 AS mid FROM temperature_readings GROUP BY 1, 2),
days AS (
  SELECT station, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM temperature_readings GROUP BY station),
estimates AS (
  SELECT n.station, date, sum(exp(-pow(km / 30, 2)) * mid) / sum(exp(-pow(km / 30, 2))) AS estimate
  FROM near n JOIN daily d ON n.other = d.station GROUP BY 1, 2)
SELECT station, date, coalesce(mid, estimate) AS daily_avg, mid IS NULL AS estimated
FROM days LEFT JOIN daily USING (station, date) LEFT JOIN estimates USING (station, date)
"""

SUSPECT_TEMPERATURE_READINGS_SQL = f"""WITH {_NEAR_SQL},
readings AS (SELECT DISTINCT station, date, time, value, substr(time, 1, 2) AS hour FROM temperature_readings),
expected AS (
  SELECT n.station, date, hour, median(value) AS expected, count(*) AS neighbours
  FROM near n JOIN readings r ON n.other = r.station GROUP BY 1, 2, 3)
SELECT station, date, time, value, expected, neighbours
FROM readings JOIN expected USING (station, date, hour)
WHERE abs(CAST(value AS DECIMAL(20,8)) - CAST(expected AS DECIMAL(20,8))) > 10
"""

STATION_SERIES_BREAKS_SQL = f"""WITH {_NEAR_SQL},
anomalies AS ({MONTHLY_TEMPERATURE_ANOMALY_SQL}),
gaps AS (
  SELECT a.station, make_date(a.year, a.month, 1) AS month, any_value(a.anomaly) - avg(b.anomaly) AS gap
  FROM anomalies a JOIN near n ON a.station = n.station JOIN anomalies b ON b.station = n.other AND a.year = b.year AND a.month = b.month
  GROUP BY 1, 2),
series AS (
  SELECT station, list(gap ORDER BY month) AS g, list(month ORDER BY month) AS months, avg(gap) AS mean, stddev_pop(gap) AS sd
  FROM gaps GROUP BY station HAVING count(*) >= 24 AND max(gap) - min(gap) > 1e-9),
splits AS (SELECT *, unnest(generate_series(12, len(g) - 12)) AS k FROM series),
means AS (SELECT *, list_avg(g[1:k]) AS a, list_avg(g[k + 1:]) AS b FROM splits),
tested AS (SELECT *, k * pow((a - mean) / sd, 2) + (len(g) - k) * pow((b - mean) / sd, 2) AS t FROM means),
largest AS (SELECT station, max(t) AS top FROM tested GROUP BY station)
SELECT station, len(g) AS months, months[k + 1] AS break_month, t AS statistic, b - a AS shift
FROM tested JOIN largest USING (station) WHERE t >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY station ORDER BY k) = 1
"""
