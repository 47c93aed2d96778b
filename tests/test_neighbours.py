"""Stations are compared in steps, without a row for each pair of neighbours' readings."""

import numpy as np
import pytest

from tempora import jobs
from tempora.plans import neighbours


@pytest.mark.parametrize("job", [jobs.fill_missing_days, jobs.suspect_temperature_readings, jobs.season_arrivals])
def test_no_reading_is_joined_to_its_neighbours(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "site_lat" not in plan
