"""Read the library's tables with their declared schemas.

Tables are Parquet datasets named ``<folder>/<name>.parquet``.  Reading with
a declared schema (never inference) keeps types stable and lets Catalyst push
date filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora import schemas
from tempora.sources.text_table import lines_to_table


def read_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings: station, date, time, value, quality."""
    return read_table(spark, folder, "temperature_readings", schemas.READINGS)


def read_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation readings, in the same layout as temperature readings."""
    return read_table(spark, folder, "precipitation_readings", schemas.READINGS)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station registry with all eight columns."""
    return read_table(spark, folder, "weather_stations", schemas.STATIONS)


def read_regional_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Regional station lists: region followed by the registry's columns."""
    return read_table(spark, folder, "regional_stations", schemas.REGIONAL_STATIONS)


def read_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered raw text lines with file, line number and arrival time."""
    return read_table(spark, folder, "reading_lines", schemas.READING_LINES)


def read_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecast requests: id, place, position, target date."""
    return read_table(spark, folder, "forecast_requests", schemas.FORECAST_REQUESTS)


def read_readings_text(spark: SparkSession, path: str, allow_empty: bool = False) -> DataFrame:
    """Read a `;`-separated readings file (station;date;time;value;quality).

    The file has no header and no quoting.  A line with the wrong number of
    fields, an unparsable date or a non-numeric value fails the read
    (FAILFAST); an empty or NaN value fails when the value is used, because
    a measure must be a number.  With ``allow_empty``, an empty value is null.
    """
    df = spark.read.csv(
        path,
        schema=schemas.READINGS,
        sep=";",
        quote="",
        escape="",
        header=False,
        mode="FAILFAST",
        dateFormat="yyyy-MM-dd",
        nanValue="NaN",
    )
    bad = F.isnan("value") if allow_empty else F.col("value").isNull() | F.isnan("value")
    return df.withColumn(
        "value",
        F.when(bad, F.raise_error(F.lit("reading without a numeric value"))).otherwise(F.col("value")),
    )


def read_stations_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a `;`-separated station file with the registry's eight fields."""
    return spark.read.csv(
        path, schema=schemas.STATIONS, sep=";", quote="", escape="", header=False, mode="FAILFAST"
    )


def read_regional_stations_text(spark: SparkSession, path: str, region: str) -> DataFrame:
    """Read one region's `;`-separated station file and tag it with the region name."""
    return read_stations_text(spark, path).select(F.lit(region).alias("region"), "*")


def load_text_files(
    spark: SparkSession, folder: str, temperature: str, precipitation: str, stations: str, regions: Mapping[str, str]
) -> None:
    """Turn `;`-separated text files into the tables of a new ``folder``, for every job to read.

    ``regions`` names each region's station file.  A reading's fields after the
    fifth are ignored; any other malformed line stops the load.  A table that
    exists already is not touched.
    """
    listed = [read_regional_stations_text(spark, path, region) for region, path in regions.items()]

    def readings(path: str) -> DataFrame:
        return lines_to_table(spark.read.text(path), schemas.READINGS, col="value", strict=True)

    for name, df in {
        "temperature_readings": readings(temperature),
        "precipitation_readings": readings(precipitation),
        "weather_stations": read_stations_text(spark, stations),
        "regional_stations": reduce(DataFrame.unionByName, listed, spark.createDataFrame([], schemas.REGIONAL_STATIONS)),
    }.items():
        df.write.mode("error").parquet(f"{folder.rstrip('/')}/{name}.parquet")
