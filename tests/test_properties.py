"""Relations between results that must hold on any data."""

from pyspark.sql import functions as F

from tempora.plans import climate
from tempora.sources import tables


def test_stations_never_exceed_readings(spark, sf001):
    t = tables.read_temperature(spark, sf001)
    r = {(a, b): c for a, b, c in climate.monthly_warm_readings(t).collect()}
    s = {(a, b): c for a, b, c in climate.monthly_warm_stations(t).collect()}
    assert r.keys() == s.keys() and all(s[k] <= r[k] for k in r)


def test_open_bands_within_closed(spark, sf001):
    t, p = tables.read_temperature(spark, sf001), tables.read_precipitation(spark, sf001)
    closed = set(map(tuple, climate.stations_in_bands_closed(t, p).collect()))
    opened = set(map(tuple, climate.stations_in_bands_open(t, p).collect()))
    assert opened <= closed


def test_extreme_rows_agree_with_yearly_extremes(spark, sf001):
    t = tables.read_temperature(spark, sf001)
    ys = {(r.year, r.temp) for r in climate.yearly_max_with_station(t).collect()}
    assert ys == set(map(tuple, climate.yearly_max_temperature(t).collect()))


def test_repartitioning_changes_nothing(spark, sf001):
    t = tables.read_temperature(spark, sf001)
    a = climate.monthly_mean_temperature(t).collect()
    b = climate.monthly_mean_temperature(t.repartition(13, F.rand(7))).collect()
    assert a == b


def test_approx_stations_within_bounds(spark, sf001):
    t = tables.read_temperature(spark, sf001)
    exact = {(a, b): c for a, b, c in climate.monthly_warm_stations(t).collect()}
    approx = {(r.year, r.month): r.approx_count for r in climate.approx_monthly_warm_stations(t).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] and approx[k] >= 1 for k in exact)
