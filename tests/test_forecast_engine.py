"""The many-target forecast plan agrees with the direct single-place plan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora import schemas
from tempora.plans import forecast as fc
from tempora.sources import tables
from tests import fixtures as fx

TARGETS = [
    (1, 58.4274, 14.826, dt.date(2013, 7, 4)),
    (2, 57.1, 16.2, dt.date(1990, 2, 28)),
    (3, 63.0, 18.0, dt.date(2001, 12, 31)),
    (4, 58.0, 15.0, dt.date(1930, 1, 1)),
]
SLOTS = ["23:00:00", "12:00:00", "00:00:00", "06:30:15"]


@pytest.fixture(scope="module")
def data(spark, sf0001):
    return tables.read_temperature(spark, sf0001), tables.read_stations(spark, sf0001)


def _direct(temps, stations, legacy=False, exclude=None, bw=fc.DEFAULT_BANDWIDTHS):
    out = {}
    for tid, lat, lon, day in TARGETS:
        t = temps if exclude is None else temps.filter(F.col("station") != exclude)
        for r in fc.forecast_place(t, stations, lat, lon, day, SLOTS, bw, legacy).collect():
            out[(tid, r.slot)] = (r.pred_sum, r.pred_product)
    return out


def _engine(spark, temps, stations, **kw):
    targets = spark.createDataFrame(TARGETS, "tid long, lat double, lon double, target_date date")
    df = fc.forecast_targets(temps, stations, targets, ["tid"], SLOTS, **kw)
    return {(r.tid, r.slot): (r.pred_sum, r.pred_product) for r in df.collect()}


def _one_date(spark, temps, stations, day, places, exclude=None, legacy=False):
    rows = [(tid, lat, lon, s, exclude) for tid, lat, lon in places for s in SLOTS]
    targets = spark.createDataFrame(rows, "tid long, lat double, lon double, slot string, ex string")
    history = fc.date_history(temps, day, fc.H_DATE_DAYS, legacy)
    df = fc.forecast_on_date(history, stations, targets, ["tid"], legacy=legacy, exclude_col="ex" if exclude else None)
    return {(r.tid, r.slot): (r.pred_sum, r.pred_product) for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None) == (y is None), k
            if x is not None:
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12), k


@pytest.mark.parametrize("legacy", [False, True])
def test_engine_matches_direct(spark, data, legacy):
    temps, stations = data
    _same(_engine(spark, temps, stations, legacy=legacy), _direct(temps, stations, legacy=legacy))


def test_engine_leave_station_out(spark, data):
    temps, stations = data
    station = temps.groupBy("station").count().orderBy(F.desc("count"), "station").first().station
    got = {}
    for tid, lat, lon, day in TARGETS:
        got |= _one_date(spark, temps, stations, day, [(tid, lat, lon)], exclude=station)
    _same(got, _direct(temps, stations, exclude=station))


def test_engine_other_bandwidths(spark, data):
    temps, stations = data
    bw = (100.0, 10.0, 3.0)
    _same(_engine(spark, temps, stations, bandwidths=bw), _direct(temps, stations, bw=bw))


def test_no_history_target_has_no_rows(spark, data):
    temps, stations = data
    got = _engine(spark, temps, stations)
    assert not any(k[0] == 4 for k in got)


@pytest.mark.parametrize("legacy", [False, True])
def test_one_date_matches_direct(spark, data, legacy):
    temps, stations = data
    day = dt.date(1995, 6, 15)
    places = [(10, 58.4274, 14.826), (11, 60.0, 17.5), (12, 56.0, 13.0)]
    got = _one_date(spark, temps, stations, day, places, legacy=legacy)
    want = {}
    for tid, lat, lon in places:
        for r in fc.forecast_place(temps, stations, lat, lon, day, SLOTS, legacy=legacy).collect():
            want[(tid, r.slot)] = (r.pred_sum, r.pred_product)
    _same(got, want)


def test_stored_requests_match_direct_forecasts(spark, data, sf0001):
    temps, stations = data
    requests = tables.read_forecast_requests(spark, sf0001)
    got = {(r.request_id, r.slot): (r.pred_sum, r.pred_product)
           for r in fc.batch_forecast_requests(temps, stations, requests).collect()}
    want = {}
    for q in requests.collect():
        for r in fc.forecast_place(temps, stations, q.lat, q.lon, q.target_date).collect():
            want[(q.request_id, r.slot)] = (r.pred_sum, r.pred_product)
    _same(got, want)


def test_approximate_requests_within_bound(spark, data, sf0001):
    temps, stations = data
    requests = tables.read_forecast_requests(spark, sf0001)
    exact = {(r.request_id, r.slot): r for r in fc.batch_forecast_requests(temps, stations, requests).collect()}
    approx = {(r.request_id, r.slot): r for r in fc.approx_forecast_requests(temps, stations, requests).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for col in ("pred_sum", "pred_product"):
            x, y = getattr(e, col), getattr(a, col)
            if x is None:
                continue
            assert y is None or y == pytest.approx(x, rel=1e-6, abs=1e-9), (k, col)


def test_leaving_out_the_station_that_holds_nearly_all_weight(spark):
    """A million readings of one station must not blur what the other station says."""
    day = dt.date(2013, 7, 4)
    busy = spark.range(1_000_000).select(
        F.lit("1").alias("station"), F.lit(dt.date(2013, 7, 3)).alias("date"), F.lit("12:00:00").alias("time"), F.lit(30.1).alias("value")
    )
    quiet = spark.createDataFrame([("3", dt.date(2013, 3, 1), "00:00:00", 7.3)], busy.schema)
    temps = busy.unionByName(quiet)
    got = _one_date(spark, temps, fx.stations(spark), day, [(1, 58.4274, 14.826)], exclude="1")
    assert got[(1, "23:00:00")][0] == pytest.approx(7.3, rel=1e-12)


def test_bandwidth_search_by_hand(spark):
    """One station, one earlier reading: every triple forecasts that reading's value."""
    rows = [("1", dt.date(2013, 7, 3), "12:00:00", 10.0, "G"), ("1", dt.date(2013, 7, 4), "12:00:00", 12.5, "G")]
    temps = spark.createDataFrame(rows, schemas.READINGS)
    found = fc.bandwidth_search(temps, fx.stations(spark)).collect()
    assert len(found) == 27
    assert all((r.mae_sum, r.mae_product) == (2.5, 2.5) for r in found)
    assert [(r.h_distance, r.h_date, r.h_time) for r in found if r.best] == [(10.0, 1.0, 0.75)]
    summary = fc.forecast_error_summary(temps, fx.stations(spark)).first()
    assert (summary.n_cases, summary.mae_sum, summary.rmse_product) == (1, 2.5, 2.5)
