"""Edge cases of the precipitation, neighbour, season and model analyses; all readings are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tempora import schemas
from tempora.plans import forecast, neighbours, precipitation, seasons, temperature_model
from tempora.workspace import fresh_dir

DAY = dt.date(2013, 7, 4)


def readings(spark, *rows):
    """Rows of (station, day of July 2013, time, value)."""
    return spark.createDataFrame([(s, dt.date(2013, 6, 30) + dt.timedelta(days=d), t, float(v), None) for s, d, t, v in rows], schemas.READINGS)


def stations(spark, **places):
    return spark.createDataFrame([(s[1:], s, "2.0", lat, lon, "1950-01-01", "2020-01-01", None) for s, (lat, lon) in places.items()], schemas.STATIONS)


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6367 * math.asin(min(1, math.sqrt(h)))


def test_snow_needs_a_temperature_of_the_last_six_hours(spark):
    temps = readings(
        spark, ("1", 1, "22:00:00", -1), ("1", 1, "22:00:00", 3), ("1", 2, "12:00:00", 0), ("1", 2, "12:00:01", 0.1), ("2", 2, "06:00:00", 5)
    )
    precip = readings(
        spark,
        ("1", 1, "21:59:59", 1),  # nothing measured yet
        ("1", 2, "04:00:00", 2),  # exactly six hours later, past midnight; the lower of two values counts
        ("1", 2, "04:00:01", 4),  # a second too late
        ("1", 2, "12:00:00", 8),  # at the same moment, at zero
        ("1", 2, "12:00:01", 16), ("1", 2, "12:00:01", 16),  # just above zero, sent twice
        ("2", 2, "05:00:00", 32),  # measured only afterwards
    )
    found = {r.station: (r.snow_mm, r.rain_mm, r.unknown_mm) for r in precipitation.monthly_snow_and_rain(precip, temps).collect()}
    assert found == {"1": (10.0, 32.0, 5.0), "2": (0.0, 0.0, 32.0)}


def test_dry_spells_end_at_wet_days_and_at_gaps(spark):
    days = [(30, 0), (31, 0), (32, 0), (33, 0.1), (34, 0), (36, 0), (37, 0), (37, 0.2)]
    rows = precipitation.station_dry_spells(readings(spark, *[("1", d, "06:00:00", v) for d, v in days])).collect()
    spells = {(r.first_day, r.last_day, r.days) for r in rows}
    assert spells == {(dt.date(2013, 7, 30), dt.date(2013, 8, 1), 3), (dt.date(2013, 8, 3),) * 2 + (1,), (dt.date(2013, 8, 5),) * 2 + (1,)}


def test_missing_days_are_estimated_from_measured_ones_only(spark):
    places = stations(spark, s1=(58.0, 15.0), s2=(58.2, 15.0), s3=(58.0, 15.5), s4=(65.0, 15.0))
    temps = readings(
        spark, ("1", 1, "06:00:00", 0), ("1", 1, "18:00:00", 10), ("1", 4, "12:00:00", 4),
        ("2", 2, "12:00:00", 8), ("2", 4, "12:00:00", 9), ("3", 2, "12:00:00", 2), ("4", 3, "12:00:00", 7), ("9", 3, "12:00:00", 7),
    )
    found = {(r.station, r.date.day): (r.daily_avg, r.estimated) for r in neighbours.fill_missing_days(temps, places).collect()}
    near, far = (math.exp(-((km(58, 15, *p) / 30) ** 2)) for p in ((58.2, 15), (58, 15.5)))
    assert found["1", 1] == (5.0, False) and found["1", 3] == (None, True) == found["2", 3]
    assert found["1", 2][0] == pytest.approx((8 * near + 2 * far) / (near + far))
    assert len(found) == 4 + 3 + 1 + 1 + 1


def test_suspect_readings_are_over_ten_degrees_off(spark):
    places = stations(spark, s1=(58.0, 15.0), s2=(58.2, 15.0), s3=(58.0, 15.5))
    temps = readings(
        spark, ("1", 1, "12:00:00", 20.1), ("1", 1, "12:30:00", 20.2), ("1", 1, "12:30:00", 20.2), ("1", 1, "13:00:00", 99),
        ("2", 1, "12:00:00", 10.0), ("3", 1, "12:59:59", 10.2), ("9", 1, "12:00:00", 60),
    )
    (r,) = neighbours.suspect_temperature_readings(temps, places).where("station = '1'").collect()
    # 20.1 is exactly 10 off the median of 10.0 and 10.2; 99 has no neighbours in its hour.
    assert (r.station, r.time, r.expected, r.neighbours) == ("1", "12:30:00", pytest.approx(10.1), 2)


def test_first_frost_is_of_autumn_and_below_zero(spark):
    rows = [(-1 + 62, -9), (63, 0), (70, -2), (70, -3), (71, -8), (200, -9)]
    (r,) = seasons.station_first_frost(readings(spark, *[("1", d, "06:00:00", v) for d, v in rows])).collect()
    assert (r.year, r.first_frost, r.min_temp) == (2013, dt.date(2013, 9, 8), -3.0)


def test_request_accuracy_takes_the_nearest_station_that_measured(spark):
    places = stations(spark, s1=(58.0, 15.0), s2=(58.1, 15.0), s3=(58.1, 15.0), s4=(58.05, 15.0))
    temps = readings(
        spark, ("1", 1, "12:00:00", 3), ("2", 2, "07:30:00", 5), ("3", 1, "23:15:00", 9), ("4", 1, "08:00:00", 6),
        ("2", 4, "12:07:00", 10), ("2", 4, "12:07:00", 12), ("2", 4, "18:00:00", 9), ("3", 4, "12:00:00", 1),
    )
    asked = [(1, None, 58.05, 15.0, DAY, None), (2, None, 58.05, 15.0, dt.date(2013, 7, 3), None), (3, None, 60.0, 15.0, DAY, None), (4, None, 58.0, 15.0, dt.date(2013, 7, 1), None)]
    requests = spark.createDataFrame(asked, schemas.FORECAST_REQUESTS)
    found = {(r.request_id, r.time): r for r in forecast.forecast_requests_accuracy(temps, places, requests).collect()}
    # Stations 2 and 3 are equally near; station 4, the nearest, didn't measure that day.
    assert set(found) == {(1, "12:07:00"), (1, "18:00:00"), (4, "12:00:00")}
    assert {found[1, t].station for t in ("12:07:00", "18:00:00")} == {"2"} and found[1, "12:07:00"].actual == 11.0
    assert found[4, "12:00:00"].pred_sum is None and found[4, "12:00:00"].error_product is None
    for time in ("12:07:00", "18:00:00"):
        (alone,) = forecast.forecast_place(temps, places, 58.05, 15.0, DAY, [time]).collect()
        r = found[1, time]
        assert (r.pred_sum, r.pred_product) == (pytest.approx(alone.pred_sum), pytest.approx(alone.pred_product))
        assert r.error_sum == pytest.approx(abs(r.actual - alone.pred_sum))


def test_temperature_model(spark, sf0001):
    temps = spark.read.parquet(f"{sf0001}/temperature_readings.parquet")
    places = spark.read.parquet(f"{sf0001}/weather_stations.parquet")
    split, path = temperature_model.DEFAULT_SPLIT, fresh_dir(spark, "model")
    model = temperature_model.train_temperature_model(temps, places, path)
    later = temps.where(F.col("date") >= F.lit(split))
    found = temperature_model.predict_temperatures(model, later, places)
    means = temps.where(F.col("date") < F.lit(split)).groupBy(F.month("date").alias("month")).agg(F.avg("value").alias("mean"))
    errors = found.withColumn("month", F.month("date")).join(means, "month").agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("value")) ** 2)).alias("model"), F.sqrt(F.avg((F.col("mean") - F.col("value")) ** 2)).alias("months")
    ).first()
    assert found.count() == later.count() and errors.model < 0.8 * errors.months
    # The saved model predicts the same, and later readings change nothing.
    again = temperature_model.predict_temperatures(PipelineModel.load(path), later, places)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))
    changed = temps.withColumn("value", F.when(F.col("date") >= F.lit(split), 99.0).otherwise(F.col("value")))
    other = temperature_model.train_temperature_model(changed, places, fresh_dir(spark, "model"))
    assert other.stages[-1].coefficients.toArray() == pytest.approx(model.stages[-1].coefficients.toArray(), abs=1e-9)
