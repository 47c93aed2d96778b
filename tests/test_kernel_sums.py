"""Blockwise weighing: small steps change nothing, and no table of target and station pairs is written."""

import datetime as dt
import glob

import numpy as np
import pandas as pd
import pytest

from tempora import schemas
from tempora.plans import forecast
from tempora.workspace import shared_dir


def _network(spark, n, days):
    """``n`` made-up stations in a row, each with a reading on every one of the ``days``."""
    places = [(str(i), "x", "2.0", 58.0 + i / 50, 15.0, "1949-01-01", "2017-12-31", "1.0") for i in range(n)]
    rows = [(str(i), d, "12:00:00", float(i % 7), "G") for i in range(n) for d in days]
    return spark.createDataFrame(rows, schemas.READINGS), spark.createDataFrame(places, schemas.STATIONS)


def _rows_written(spark, job):
    """Rows of all tables that ``job`` writes under the shared folder."""
    root = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/forecast*"))
    job().collect()
    return sum(spark.read.parquet(t).count() for run in set(glob.glob(f"{root}/forecast*")) - before for t in glob.glob(f"{run}/*"))


def test_requests_write_no_row_per_date_and_station(spark):
    days = [dt.date(2013, 6, 1) + dt.timedelta(i) for i in range(20)]
    temps, stations = _network(spark, 30, days)
    asked = spark.createDataFrame([(i, 58.1, 15.0, d) for i, d in enumerate(days[1:])], "request_id long, lat double, lon double, target_date date")
    slots = len(forecast.DEFAULT_SLOTS)
    assert _rows_written(spark, lambda: forecast.batch_forecast_requests(temps, stations, asked)) <= 19 * slots


def test_back_test_writes_no_row_per_station_slot_and_bandwidth(spark):
    day = forecast.DEFAULT_TARGET_DATE
    temps, stations = _network(spark, 30, [day - dt.timedelta(1), day])
    # The reduced history and the cases have a row per station.
    assert _rows_written(spark, lambda: forecast.bandwidth_search(temps, stations)) <= 2 * 30
