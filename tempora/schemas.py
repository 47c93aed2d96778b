"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One reading of a station: temperature in degrees Celsius or precipitation in mm.
READINGS = StructType(
    [
        StructField("station", StringType()),
        StructField("date", DateType()),
        StructField("time", StringType()),
        StructField("value", DoubleType()),
        StructField("quality", StringType()),
    ]
)

# The station registry, in the column order of the station files.
STATIONS = StructType(
    [
        StructField("station", StringType()),
        StructField("name", StringType()),
        StructField("height", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("read_from", StringType()),
        StructField("read_to", StringType()),
        StructField("elev", StringType()),
    ]
)

# Station lists of named regions: the registry columns with the region first.
REGIONAL_STATIONS = StructType([StructField("region", StringType())] + STATIONS.fields)

# Raw delivered text lines, one row per line of a delivery file.
READING_LINES = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

# Places and dates a temperature forecast was asked for.
FORECAST_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("place", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("target_date", DateType()),
        StructField("requested_at", TimestampType()),
    ]
)

TEMPERATURE = "temperature"
PRECIPITATION = "precipitation"

# Valid delivered lines as typed readings that keep where they came from.
DELIVERED_READINGS = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("kind", StringType()),
        StructField("station", StringType()),
        StructField("date", DateType()),
        StructField("time", StringType()),
        StructField("value", DoubleType()),
        StructField("quality", StringType()),
        StructField("received_at", TimestampType()),
    ]
)
