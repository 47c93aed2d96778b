"""Runnable jobs: each reads the tables of a folder and runs one analysis.

Every job has the signature ``job(spark, folder) -> DataFrame`` where
``folder`` holds the library's Parquet tables (``temperature_readings``,
``weather_stations`` and so on).  Parameters are the analyses' defaults;
call the functions in :mod:`tempora.plans` directly for other values.

Jobs that export results write them under the session's shared folder
(``spark.checkpoint.dir``): the typed result first, as Parquet, which cuts
the lineage so the analysis runs once, then the tuple text beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.plans import climate, forecast, ingest, neighbours, precipitation, quality, seasons, temperature_model, zones
from tempora.plans.store import ReadingStore
from tempora.sources import tables
from tempora.sources.tuple_text import write_tuple_text
from tempora.workspace import fresh_dir


def export_result(spark: SparkSession, df: DataFrame, name: str, order: list | None = None) -> DataFrame:
    """Store ``df`` as Parquet, write it as tuple text to a new folder, return the stored rows.

    Both folders are new; the text write refuses an existing folder.
    """
    base = fresh_dir(spark, name)
    df.write.mode("error").parquet(f"{base}/table")
    stored = spark.read.parquet(f"{base}/table")
    if order:
        stored = stored.orderBy(*order)
    write_tuple_text(stored, f"{base}/text")
    return stored


def _temps(spark, folder):
    return tables.read_temperature(spark, folder)


def _precip(spark, folder):
    return tables.read_precipitation(spark, folder)


def _stations(spark, folder):
    return tables.read_stations(spark, folder)


def _regional(spark, folder):
    return tables.read_regional_stations(spark, folder)


def _exported(spark, df, name, *order):
    return export_result(spark, df, name, list(order))


# --- Climate ----------------------------------------------------------------


def yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, climate.yearly_max_temperature(_temps(spark, folder)), "yearly_max_temperature", F.desc("temp"), "year")


def yearly_min_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, climate.yearly_min_temperature(_temps(spark, folder)), "yearly_min_temperature", F.desc("temp"), "year")


def yearly_max_with_station(spark: SparkSession, folder: str) -> DataFrame:
    return climate.yearly_max_with_station(_temps(spark, folder))


def yearly_min_with_station(spark: SparkSession, folder: str) -> DataFrame:
    return climate.yearly_min_with_station(_temps(spark, folder))


def monthly_warm_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, climate.monthly_warm_readings(_temps(spark, folder)), "monthly_warm_readings", F.desc("count"), "year", "month")


def monthly_warm_stations(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, climate.monthly_warm_stations(_temps(spark, folder)), "monthly_warm_stations", F.desc("count"), "year", "month")


def approx_monthly_warm_stations(spark: SparkSession, folder: str) -> DataFrame:
    return climate.approx_monthly_warm_stations(_temps(spark, folder))


def monthly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, climate.monthly_mean_temperature(_temps(spark, folder)), "monthly_mean_temperature", F.desc("monthly_avg"), "year", "month", "station")


def tuple_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly means as tuple text to a new folder and read the lines back."""
    path = fresh_dir(spark, "tuple_text_export")
    write_tuple_text(climate.monthly_mean_temperature(_temps(spark, folder)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def warmest_station_months_top20(spark: SparkSession, folder: str) -> DataFrame:
    return climate.warmest_station_months_top20(_temps(spark, folder))


def busiest_warm_months_top20(spark: SparkSession, folder: str) -> DataFrame:
    return climate.busiest_warm_months_top20(_temps(spark, folder))


def monthly_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    return climate.monthly_reading_counts(_temps(spark, folder))


def active_station_months(spark: SparkSession, folder: str) -> DataFrame:
    return climate.active_station_months(_temps(spark, folder))


def station_yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_yearly_extremes(_temps(spark, folder))


def station_temperature_records(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_temperature_records(_temps(spark, folder))


def regional_yearly_extremes_with_station(spark: SparkSession, folder: str) -> DataFrame:
    return climate.regional_yearly_extremes_with_station(_temps(spark, folder), _regional(spark, folder))


def regional_monthly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return climate.regional_monthly_mean_temperature(_temps(spark, folder), _regional(spark, folder))


def monthly_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return climate.monthly_temperature_anomaly(_temps(spark, folder))


def daily_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    return climate.daily_temperature_range(_temps(spark, folder))


def daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    return climate.daily_precipitation(_precip(spark, folder))


def station_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_monthly_precipitation(_precip(spark, folder))


def monthly_wet_days(spark: SparkSession, folder: str) -> DataFrame:
    return climate.monthly_wet_days(_precip(spark, folder))


def station_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_daily_weather(_temps(spark, folder), _precip(spark, folder))


def stations_in_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    return climate.stations_in_temperature_band(_temps(spark, folder))


def stations_in_precipitation_band(spark: SparkSession, folder: str) -> DataFrame:
    return climate.stations_in_precipitation_band(_precip(spark, folder))


def stations_in_bands_closed(spark: SparkSession, folder: str) -> DataFrame:
    return climate.stations_in_bands_closed(_temps(spark, folder), _precip(spark, folder))


def stations_in_bands_open(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(
        spark, climate.stations_in_bands_open(_temps(spark, folder), _precip(spark, folder)), "stations_in_bands_open", "station"
    )


def regional_readings(spark: SparkSession, folder: str) -> DataFrame:
    return climate.regional_readings(_precip(spark, folder), _regional(spark, folder))


def regional_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    df = climate.regional_monthly_precipitation(_precip(spark, folder), _regional(spark, folder))
    return _exported(spark, df, "regional_monthly_precipitation", F.desc("year"), F.desc("month"))


def regional_monthly_precipitation_inner(spark: SparkSession, folder: str) -> DataFrame:
    return climate.regional_monthly_precipitation_inner(_precip(spark, folder), _regional(spark, folder))


def newest_regional_months_top20(spark: SparkSession, folder: str) -> DataFrame:
    return climate.newest_regional_months_top20(_precip(spark, folder), _regional(spark, folder))


def station_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_coordinates(_stations(spark, folder))


def station_distances(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_distances(_stations(spark, folder))


def readings_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return climate.readings_with_coordinates(_temps(spark, folder), _stations(spark, folder))


def reading_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return climate.reading_calendar_parts(_temps(spark, folder))


# --- Data quality -----------------------------------------------------------


def station_registry_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_registry_issues(_stations(spark, folder))


def readings_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.readings_quality_profile(_temps(spark, folder), _precip(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_readings(_temps(spark, folder), _precip(spark, folder))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_readings(_temps(spark, folder), _precip(spark, folder))


def orphan_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_station_readings(_temps(spark, folder), _precip(spark, folder), _stations(spark, folder))


def readings_outside_service(spark: SparkSession, folder: str) -> DataFrame:
    return quality.readings_outside_service(_temps(spark, folder), _precip(spark, folder), _stations(spark, folder))


def regional_list_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.regional_list_issues(_regional(spark, folder), _stations(spark, folder))


def repeated_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_forecast_requests(tables.read_forecast_requests(spark, folder))


# --- Forecasts ----------------------------------------------------------------


def forecast_kernel_sum(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_kernel_sum(_temps(spark, folder), _stations(spark, folder))


def forecast_kernel_product(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_kernel_product(_temps(spark, folder), _stations(spark, folder))


def forecast_kernel_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_kernel_legacy(_temps(spark, folder), _stations(spark, folder))


def forecast_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_hourly(_temps(spark, folder), _stations(spark, folder))


def history_kernel_weights(spark: SparkSession, folder: str) -> DataFrame:
    w = forecast.history_kernel_weights(_temps(spark, folder), _stations(spark, folder))
    return w.drop("slot_idx")


def forecast_grid_map(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_grid_map(_temps(spark, folder), _stations(spark, folder))


def batch_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every stored request and store the result as a table keyed by request and slot."""
    df = forecast.batch_forecast_requests(
        _temps(spark, folder), _stations(spark, folder), tables.read_forecast_requests(spark, folder)
    )
    path = fresh_dir(spark, "batch_forecast_requests")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def approx_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.approx_forecast_requests(
        _temps(spark, folder), _stations(spark, folder), tables.read_forecast_requests(spark, folder)
    )


def forecast_at_stations(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_at_stations(_temps(spark, folder), _stations(spark, folder))


def forecast_leave_station_out(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_leave_station_out(_temps(spark, folder), _stations(spark, folder))


def forecast_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_error_summary(_temps(spark, folder), _stations(spark, folder))


def bandwidth_search(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.bandwidth_search(_temps(spark, folder), _stations(spark, folder))


# --- Delivery ingest ------------------------------------------------------------


def _lines(spark, folder):
    return tables.read_reading_lines(spark, folder)


def _delivered(spark: SparkSession, folder: str) -> tuple[ReadingStore, str]:
    """A new store beside the folder's readings, with its delivered lines ingested, and their run."""
    kinds = quality.with_kind(_temps(spark, folder), _precip(spark, folder))
    store = ReadingStore(spark, fresh_dir(spark, "reading_store"), kinds)
    return store, store.ingest(_lines(spark, folder), _stations(spark, folder))


def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivered lines, the invalid ones in quarantine, and read the valid ones back."""
    return _delivered(spark, folder)[0].valid_lines().drop("run")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivered lines and read the quarantine back."""
    return _delivered(spark, folder)[0].quarantine()


def merge_reading_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries into the stored readings and read all of them back."""
    store, run = _delivered(spark, folder)
    store.merge(run)
    return store.readings().drop("year", "month")


def refresh_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries, then store new means for the months they touched."""
    store, run = _delivered(spark, folder)
    store.merge(run)
    return store.refresh_means(run)


def write_readings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store both kinds of readings partitioned by kind, year and month; read the store back."""
    path = fresh_dir(spark, "readings_by_month")
    ingest.write_readings_by_month(quality.with_kind(_temps(spark, folder), _precip(spark, folder)), path)
    return ingest.read_store(spark, path)


def bandwidth_optimization(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.bandwidth_optimization(_temps(spark, folder), _stations(spark, folder))


def station_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_temperature_trend(_temps(spark, folder))


def monthly_precipitation_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return climate.monthly_precipitation_anomaly(_precip(spark, folder))


# --- Seasons, neighbours and models -----------------------------------------------


def monthly_snow_and_rain(spark: SparkSession, folder: str) -> DataFrame:
    return precipitation.monthly_snow_and_rain(_precip(spark, folder), _temps(spark, folder))


def station_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    return precipitation.station_dry_spells(_precip(spark, folder))


def regional_wet_day_share(spark: SparkSession, folder: str) -> DataFrame:
    return precipitation.regional_wet_day_share(_precip(spark, folder), _regional(spark, folder))


def station_first_frost(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.station_first_frost(_temps(spark, folder))


def fill_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.fill_missing_days(_temps(spark, folder), _stations(spark, folder))


def suspect_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.suspect_temperature_readings(_temps(spark, folder), _stations(spark, folder))


def station_series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.station_series_breaks(_temps(spark, folder), _stations(spark, folder))


def season_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.season_arrivals(_temps(spark, folder), _stations(spark, folder))


def climate_extreme_indices(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.climate_extreme_indices(_temps(spark, folder), _precip(spark, folder))


def precipitation_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    return precipitation.precipitation_return_levels(_precip(spark, folder))


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    return zones.climate_zones(_temps(spark, folder), _precip(spark, folder))


def reading_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivered lines and the histories of their readings, and read the histories back."""
    store, run = _delivered(spark, folder)
    store.extend_versions(run)
    return store.versions()


def forecast_requests_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_requests_accuracy(
        _temps(spark, folder), _stations(spark, folder), tables.read_forecast_requests(spark, folder)
    )


def train_temperature_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the readings before the default split date, save it, and predict all later readings with it."""
    temps, stations = _temps(spark, folder), _stations(spark, folder)
    model = temperature_model.train_temperature_model(temps, stations, fresh_dir(spark, "temperature_model"))
    later = temps.where(F.col("date") >= F.lit(temperature_model.DEFAULT_SPLIT))
    return temperature_model.predict_temperatures(model, later, stations)
