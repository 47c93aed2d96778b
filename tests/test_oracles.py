"""Every job that has a SQL definition returns the rows DuckDB computes from it."""

import pytest

from tempora import jobs, steps
from tempora.plans import climate, forecast, ingest, neighbours, precipitation, quality, seasons
from tests.oracle import assert_same_rows, duck

CASES = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module, names in (
        (climate, [
            "yearly_max_temperature", "yearly_min_temperature", "yearly_max_with_station", "yearly_min_with_station",
            "monthly_warm_readings", "monthly_warm_stations", "monthly_mean_temperature", "warmest_station_months_top20",
            "busiest_warm_months_top20", "monthly_reading_counts", "active_station_months", "station_yearly_extremes",
            "station_temperature_records", "regional_yearly_extremes_with_station", "regional_monthly_mean_temperature",
            "monthly_temperature_anomaly", "daily_temperature_range", "daily_precipitation",
            "station_monthly_precipitation", "monthly_wet_days", "station_daily_weather", "stations_in_temperature_band",
            "stations_in_precipitation_band", "stations_in_bands_closed", "stations_in_bands_open", "regional_readings",
            "regional_monthly_precipitation", "regional_monthly_precipitation_inner", "newest_regional_months_top20",
            "station_coordinates", "station_distances", "readings_with_coordinates", "reading_calendar_parts",
            "station_temperature_trend", "monthly_precipitation_anomaly",
        ]),
        (quality, [
            "station_registry_issues", "readings_quality_profile", "duplicate_readings", "conflicting_readings",
            "orphan_station_readings", "readings_outside_service", "regional_list_issues", "repeated_forecast_requests",
        ]),
        (forecast, ["forecast_kernel_sum", "forecast_kernel_product", "forecast_kernel_legacy", "forecast_hourly"]),
        (neighbours, ["fill_missing_days", "suspect_temperature_readings", "station_series_breaks"]),
        (precipitation, ["monthly_snow_and_rain", "station_dry_spells", "regional_wet_day_share", "precipitation_return_levels"]),
        (seasons, ["station_first_frost", "season_arrivals", "climate_extreme_indices"]),
        (ingest, ["ingest_reading_lines", "merge_reading_deliveries", "refresh_monthly_means", "reading_versions"]),
    )
    for name in names
}

STEPS = {
    name: getattr(steps, f"{name.upper()}_SQL")
    for name in [
        "lines_to_table", "project_columns", "filter_year_range", "filter_above_threshold", "filter_band_open", "filter_band_closed",
        "filter_history", "join_station_summaries", "rows_at_year_extreme", "semi_join_region", "inner_join_region",
        "max_by_year", "min_by_year", "max_by_station", "count_stations_by_month", "daily_min_max",
        "monthly_mean_of_days", "max_daily_total", "mean_across_stations", "sort_by_measure", "sort_by_period",
        "top_rows_by_measure", "seconds_of_time", "gaussian_weights", "distance_weights", "date_weights",
    ]
}

ORDERED = {n for n, sql in {**CASES, **STEPS}.items() if "LIMIT" in sql}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, CASES[name], rel=1e-9, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_matches_sql(spark, folder, con, name):
    df = getattr(steps, name)(spark, folder)
    assert_same_rows(df, con, STEPS[name], rel=1e-9, ordered=name in ORDERED)


def test_quarantine_is_the_complement_of_ingest(spark, folder, con):
    df = jobs.quarantine_bad_lines(spark, folder).select("file", "line_no", "line", "received_at")
    assert_same_rows(df, con, f"SELECT file, line_no, line, received_at FROM ({ingest.QUARANTINE_BAD_LINES_SQL})")
