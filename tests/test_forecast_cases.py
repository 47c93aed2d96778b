import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tempora import schemas
from tempora.functions.geo import place_distance_km
from tempora.functions.kernels import folded_day_gap, gaussian, nonzero_day_offsets
from tempora.plans import forecast as fc
from tests import fixtures as fx


def test_distance_and_legacy_axes(spark):
    st = fx.stations(spark).filter("station = '2'")
    normal, legacy = st.select(
        place_distance_km(58.4274, 14.826, F.col("lat"), F.col("lon")),
        place_distance_km(58.4274, 14.826, F.col("lat"), F.col("lon"), legacy=True),
    ).first()
    assert round(normal, 3) == 29.091
    assert round(legacy, 3) == 55.563


def test_history_size_normal_and_legacy(spark):
    t, s = fx.temperature(spark), fx.stations(spark)
    assert fc.history_kernel_weights(t, s, slots=["12:00:00"]).count() == 7
    assert fc.history_kernel_weights(t, s, slots=["12:00:00"], legacy=True).count() == 8


def test_day_gap_folds_once(spark):
    target = dt.date(2013, 7, 4)
    gaps = [0, 182, 183, 365, 730]
    df = spark.createDataFrame([(target - dt.timedelta(days=g),) for g in gaps], "date date")
    got = [r[0] for r in df.select(folded_day_gap(F.col("date"), F.lit(target))).collect()]
    assert got == [0, 182, 182, 0, -365]


def test_time_weight_has_no_midnight_wrap_and_seconds(spark):
    t = spark.createDataFrame(
        [("1", dt.date(2013, 7, 1), "23:00:00", 1.0, "G"), ("1", dt.date(2013, 7, 1), "00:00:45", 1.0, "G")],
        "station string, date date, time string, value double, quality string",
    )
    w = fc.history_kernel_weights(t, fx.stations(spark), slots=["00:00:00"]).orderBy("time").collect()
    assert w[0].w_time == pytest.approx(math.exp(-((45 / 3600 / 1.5) ** 2)))
    assert w[1].w_time == pytest.approx(math.exp(-((23 / 1.5) ** 2)))
    legacy = fc.history_kernel_weights(t, fx.stations(spark), slots=["00:00:00"], legacy=True).orderBy("time").first()
    assert legacy.w_time == pytest.approx(math.exp(-((4 / 3600 / 1.5) ** 2)))


def test_every_reading_meets_every_slot_with_both_weights(spark):
    """Each history reading has a row for each slot, with the sum and the product of its three weights."""
    slots = ["06:00:00", "12:00:00", "18:30:00"]
    rows = fc.history_kernel_weights(fx.temperature(spark), fx.stations(spark), slots=slots).collect()
    history = fx.temperature(spark).where(F.col("date") < F.lit(fc.DEFAULT_TARGET_DATE)).collect()
    assert sorted((r.station, r.date, r.time, r.slot) for r in rows) == sorted((h.station, h.date, h.time, s) for h in history for s in slots)
    hours = {s: int(s[:2]) + int(s[3:5]) / 60 for s in [*slots, "12:00:00", "18:00:00"]}
    for r in rows:
        gap = (fc.DEFAULT_TARGET_DATE - r.date).days
        days = gap if gap <= 182 else 365 - gap
        km = {"1": 0.0, "2": 29.091}[r.station]
        weights = [math.exp(-((km / 30) ** 2)), math.exp(-((days / 3) ** 2)), math.exp(-(((hours[r.time] - hours[r.slot]) / 1.5) ** 2))]
        assert (r.w_dist, r.w_date, r.w_time) == pytest.approx(weights, rel=1e-4)
        assert r.w_sum == pytest.approx(sum(weights), rel=1e-4) and r.w_product == pytest.approx(math.prod(weights), rel=1e-4)


def test_weight_at_bandwidth_is_inverse_e(spark):
    (w,) = spark.range(1).select(gaussian(F.lit(30.0), 30.0)).first()
    assert round(w, 6) == 0.367879


def test_far_station_gives_null_product(spark):
    t = fx.temperature(spark).filter("station = '3'")
    out = fc.forecast_place(t, fx.stations(spark), target_date=dt.date(2015, 1, 2), slots=["12:00:00"]).first()
    assert out.pred_sum == pytest.approx(30.0)
    assert out.pred_product is None


def test_no_history_gives_no_rows(spark):
    out = fc.forecast_place(fx.temperature(spark), fx.stations(spark), target_date=dt.date(1940, 1, 1))
    assert out.count() == 0


def test_unknown_history_station_fails(spark):
    known = fx.stations(spark).filter("station != '1'")
    with pytest.raises(Exception, match="missing from the registry"):
        fc.forecast_place(fx.temperature(spark), known).collect()


def test_repeated_registry_id_fails(spark):
    st = fx.stations(spark)
    with pytest.raises(Exception, match="more than once"):
        fc.forecast_place(fx.temperature(spark), st.unionByName(st.limit(1))).collect()


def test_offsets_cover_every_nonzero_date_weight():
    offs = set(nonzero_day_offsets(3.0))
    for off in range(-1000, 1001):
        g = abs(off)
        days = g if g <= 182 else 365 - g
        if math.exp(-((days / 3.0) ** 2)) != 0.0:
            assert off in offs


def test_forecasts_without_anything_to_forecast(spark):
    temps, stations = fx.temperature(spark), fx.stations(spark)
    requests = spark.createDataFrame([], schemas.FORECAST_REQUESTS)
    assert fc.batch_forecast_requests(temps, stations, requests).count() == 0
    no_readings = dt.date(1999, 1, 1)
    (row,) = fc.forecast_error_summary(temps, stations, no_readings).collect()
    assert (row.n_cases, row.mae_sum, row.rmse_product) == (0, None, None)
    found = fc.bandwidth_search(temps, stations, no_readings).collect()
    assert len(found) == 27
    assert all(r.mae_sum is None and r.mae_product is None for r in found)
