"""Physical plans: filters reach the scan, no Python evaluation, no shuffle of readings for extremes."""

import math

import pytest

from tempora import jobs
from tempora.plans import climate, forecast, quality
from tempora.sources import tables
from tests import fixtures as fx


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_parquet(spark, sf0001):
    p = plan(climate.monthly_mean_temperature(tables.read_temperature(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1960-01-01), LessThanOrEqual(date,2014-12-31)]" in p


def test_only_needed_columns_are_read(spark, sf0001):
    p = plan(climate.yearly_max_temperature(tables.read_temperature(spark, sf0001)))
    assert "ReadSchema: struct<date:date,value:double>" in p


def test_extreme_rows_broadcast_the_yearly_aggregate(spark, sf0001):
    p = plan(climate.yearly_max_with_station(tables.read_temperature(spark, sf0001)))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "Window" not in p


def test_no_python_evaluation_anywhere(spark, sf0001):
    t, s = tables.read_temperature(spark, sf0001), tables.read_stations(spark, sf0001)
    for df in (
        forecast.forecast_place(t, s),
        forecast.batch_forecast_requests(t, s, tables.read_forecast_requests(spark, sf0001)),
        jobs.ingest_reading_lines(spark, sf0001),
        jobs.readings_quality_profile(spark, sf0001),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_single_place_forecast_reads_history_once(spark, sf0001):
    p = plan(forecast.forecast_place(tables.read_temperature(spark, sf0001), tables.read_stations(spark, sf0001)))
    assert p.count("temperature_readings") == 1


def test_slots_are_compared_after_one_shuffle_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(quality, "READINGS_A_TASK", 2)
    t, p = fx.temperature(spark), fx.precipitation(spark)
    for check in (quality.conflicting_readings, quality.duplicate_readings):
        found = check(t, p)
        assert plan(found).count("Exchange hashpartitioning") == 1
        assert found.rdd.getNumPartitions() == 10


def test_readings_of_other_dates_are_not_shuffled(spark):
    temps = fx.temperature(spark)
    days = temps.select("station", "date").hint("merge")
    steps = plan(forecast.measured_on(temps, days))
    shuffled = steps.index("Exchange hashpartitioning(station")
    assert "BroadcastHashJoin [date" in steps[shuffled:].splitlines()[1]


def test_days_of_both_kinds_meet_without_a_join(spark):
    p = plan(climate.station_daily_weather(fx.temperature(spark), fx.precipitation(spark)))
    assert "Join" not in p and p.count("Exchange hashpartitioning") == 1


def test_time_of_day_is_read_once_a_reading(spark):
    weights = forecast.history_kernel_weights(fx.temperature(spark), fx.stations(spark))
    per_slot, _, per_reading = weights._jdf.queryExecution().optimizedPlan().toString().partition("Generate")
    assert "substring(time" not in per_slot and "substring(time" in per_reading


def test_bandwidth_search_evaluates_no_point_twice(spark, monkeypatch):
    asked = []

    def errors(cases, history, stations, bandwidths):
        asked.extend(bandwidths)
        rows = [(*map(float, b), 0.0, sum(abs(math.log(h / best)) for h, best in zip(b, (100.0, 3.0, 1.0))), 1, 1) for b in bandwidths]
        return spark.createDataFrame(rows, "h_distance double, h_date double, h_time double, mae_sum double, mae_product double, n_product long, n_cases long")

    monkeypatch.setattr(forecast, "bandwidth_errors", errors)
    found = forecast.bandwidth_optimization(fx.temperature(spark), fx.stations(spark)).where("final").first()
    assert len(asked) == len({tuple(round(math.log(h), 6) for h in b) for b in asked})
    assert (found.h_distance, found.h_date, found.h_time) == pytest.approx((100, 3, 1), rel=0.15)
