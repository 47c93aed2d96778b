import pytest

from tempora.plans import climate
from tests import fixtures as fx


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def temps(spark):
    return fx.temperature(spark)


@pytest.fixture(scope="module")
def precip(spark):
    return fx.precipitation(spark)


def test_yearly_max_inclusive_bounds(temps):
    assert rows(climate.yearly_max_temperature(temps)) == [(2014, 27.5), (2013, 25.0), (1950, -5.0)]


def test_yearly_min_sorts_descending(temps):
    assert rows(climate.yearly_min_temperature(temps)) == [(2014, 27.5), (2013, 10.0), (1950, -5.0)]


def test_yearly_max_with_station_keeps_ties_and_repeats(temps):
    assert rows(climate.yearly_max_with_station(temps)) == [
        (2014, "2", 27.5), (2013, "1", 25.0), (2013, "1", 25.0), (2013, "2", 25.0), (1950, "1", -5.0),
    ]


def test_yearly_min_with_station(temps):
    assert rows(climate.yearly_min_with_station(temps)) == [(2014, "2", 27.5), (2013, "1", 10.0), (1950, "1", -5.0)]


def test_monthly_warm_readings_strict_threshold(temps):
    assert rows(climate.monthly_warm_readings(temps)) == [(2013, 7, 5), (2014, 12, 1)]


def test_monthly_warm_stations_count_once(temps):
    assert rows(climate.monthly_warm_stations(temps)) == [(2013, 7, 2), (2014, 12, 1)]


def test_monthly_mean_is_mean_of_daily_midranges(temps):
    assert rows(climate.monthly_mean_temperature(temps)) == [(2014, 12, "2", 27.5), (2013, 7, "2", 23.0), (2013, 7, "1", 14.75)]


def test_temperature_band_closed_no_year_filter(temps):
    assert sorted(rows(climate.stations_in_temperature_band(temps))) == [("1", 25.0), ("2", 27.5), ("3", 30.0)]


def test_precipitation_band_uses_daily_sums(precip):
    assert sorted(rows(climate.stations_in_precipitation_band(precip))) == [("1", 100.0), ("2", 150.0)]


def test_bands_closed_and_open(temps, precip):
    assert sorted(rows(climate.stations_in_bands_closed(temps, precip))) == [("1", 25.0, 100.0), ("2", 27.5, 150.0)]
    assert rows(climate.stations_in_bands_open(temps, precip)) == [("2", 27.5, 150.0)]


def test_regional_precipitation_ignores_silent_stations(spark, precip):
    out = climate.regional_monthly_precipitation(precip, fx.regional(spark), fx.REGION)
    assert rows(out) == [(2016, 12, 0.0), (2013, 7, 125.0), (1993, 1, 4.0)]


def test_repeated_listing_semi_versus_inner(spark, precip):
    reg = fx.regional(spark, repeat_station_2=True)
    semi = dict(((y, m), v) for y, m, v in rows(climate.regional_monthly_precipitation(precip, reg, fx.REGION)))
    inner = dict(((y, m), v) for y, m, v in rows(climate.regional_monthly_precipitation_inner(precip, reg, fx.REGION)))
    assert semi[(2013, 7)] == 125.0
    assert inner[(2013, 7)] == 200.0
    assert climate.regional_readings(precip, reg, fx.REGION).count() == 8


def test_station_coordinates_rejects_repeated_id(spark):
    st = fx.stations(spark)
    twice = st.unionByName(st.limit(1))
    assert climate.station_coordinates(st).count() == 3
    with pytest.raises(Exception, match="more than once"):
        climate.station_coordinates(twice).collect()
    with pytest.raises(Exception, match="more than once"):
        climate.station_coordinates(twice).count()


def test_readings_with_coordinates_fails_on_unknown_station(spark, temps):
    known = fx.stations(spark).filter("station != '3'")
    with pytest.raises(Exception, match="missing from the registry"):
        climate.readings_with_coordinates(temps, known).collect()
    with pytest.raises(Exception, match="missing from the registry"):
        climate.readings_with_coordinates(temps, known).count()
    assert climate.readings_with_coordinates(temps, fx.stations(spark)).count() == 10


def test_calendar_parts_reads_two_second_digits(spark):
    from pyspark.sql import functions as F

    t = fx.temperature(spark).limit(1).withColumn("time", F.lit("06:00:45"))
    (r,) = climate.reading_calendar_parts(t).collect()
    assert (r.year, r.month, r.day, r.seconds) == (1949, 12, 31, 21645)


def test_anomaly_is_zero_for_single_year(temps):
    out = climate.monthly_temperature_anomaly(temps).collect()
    assert all(r.anomaly == 0.0 for r in out)
