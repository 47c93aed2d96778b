"""Ingest of delivered reading lines: validation, quarantine and merge.

Deliveries are `;`-separated text files whose names start with
``temperature-readings`` or ``precipitation-readings``.  Each line is
validated with Spark expressions only; a valid line becomes a typed
reading that keeps its file, line number and arrival time, and an invalid
line goes to quarantine as received, with the first check it failed.

The latest delivery of a reading (kind, station, date, time) wins: the
greatest (received_at, file, line_no).  Merging replaces every stored row
of such a reading by the winner and leaves all other rows as they are;
:mod:`tempora.plans.store` keeps the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.schemas import PRECIPITATION, TEMPERATURE

# File name prefixes that give the kind of every line of a delivery.
KIND_PREFIXES = (("temperature-readings", TEMPERATURE), ("precipitation-readings", PRECIPITATION))

STATION_PATTERN = r"^[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
VALUE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

READING_KEY = ["kind", "station", "date", "time"]
LINE_COLUMNS = ["file", "line_no", "kind", "station", "date", "time", "value", "quality", "received_at"]
QUARANTINE_COLUMNS = ["file", "line_no", "line", "received_at", "reason"]
STORE_PARTITIONS = ["kind", "year", "month"]


def _kind_of(file: Column) -> Column:
    expr = F.lit(None).cast("string")
    for prefix, kind in reversed(KIND_PREFIXES):
        expr = F.when(file.startswith(prefix), F.lit(kind)).otherwise(expr)
    return expr


def parse_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Every delivered line with its parsed fields and ``reason`` (null when valid).

    Works on batch and streaming DataFrames alike; the registry join is a
    stream-static join.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, ";", -1)
    parsed = lines.select(
        "file", "line_no", "line", "received_at",
        _kind_of(F.col("file")).alias("kind"),
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("_station"),
        F.get(fields, 1).alias("_date"),
        F.get(fields, 2).alias("_time"),
        F.get(fields, 3).alias("_value"),
        F.get(fields, 4).alias("_quality"),
    )
    known = stations.select(F.col("station").alias("_station")).distinct().withColumn("_known", F.lit(True))
    parsed = parsed.join(known, "_station", "left")
    date = F.try_to_date(F.col("_date"), "yyyy-MM-dd")
    checks = [
        (F.col("kind").isNull(), "file name gives no kind"),
        (F.col("_n") < 5, "fewer than five fields"),
        (~F.col("_station").rlike(STATION_PATTERN), "station is not a digit string"),
        (~F.col("_date").rlike(DATE_PATTERN) | date.isNull(), "date is not a real YYYY-MM-DD date"),
        (~F.col("_time").rlike(TIME_PATTERN), "time is not HH:MM:SS"),
        (~F.col("_value").rlike(VALUE_PATTERN), "value is not a decimal number"),
        ((F.col("kind") == TEMPERATURE) & F.col("_known").isNull(), "station missing from the registry"),
    ]
    reason = F.lit(None).cast("string")
    for failed, why in reversed(checks):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    return parsed.select(
        "file", "line_no", "line", "received_at", "kind",
        F.col("_station").alias("station"),
        date.alias("date"),
        F.col("_time").alias("time"),
        F.col("_value").try_cast("double").alias("value"),
        F.when(F.col("_quality") != "", F.col("_quality")).alias("quality"),
        reason.alias("reason"),
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    """The valid lines as typed readings with their origin."""
    return parsed.filter(F.col("reason").isNull()).select(*LINE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The invalid lines exactly as received, with the first failed check."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_reading_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """One typed row per valid delivered line."""
    return valid_readings(parse_lines(lines, stations))


def quarantine_bad_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per invalid delivered line, with its reason."""
    return quarantined_lines(parse_lines(lines, stations))


def _delivery_order() -> Column:
    return F.struct("received_at", "file", "line_no")


def latest_deliveries(valid: DataFrame) -> DataFrame:
    """The winning line per reading: latest received_at, then greater file name, then line.

    Aggregated with ``max_by`` so each task pre-reduces its lines before
    the shuffle; no per-key window is materialised.
    """
    payload = F.struct("value", "quality", "received_at", "file", "line_no")
    won = valid.groupBy(*READING_KEY).agg(F.max_by(payload, _delivery_order()).alias("_w"))
    return won.select(*READING_KEY, "_w.value", "_w.quality", "_w.received_at", "_w.file", "_w.line_no")


def reading_versions(valid: DataFrame) -> DataFrame:
    """(kind, station, date, time, version, value, quality, valid_from, valid_to): what each reading has been, in order.

    Of deliveries that arrived together, the last line of the greatest file
    counts.  One that changes neither value nor quality begins no version; a
    value that comes back after a correction does.
    """
    at_once = valid.groupBy(*READING_KEY, "received_at").agg(
        F.max_by(F.struct("value", "quality"), F.struct("file", "line_no")).alias("is")
    )
    order = Window.partitionBy(*READING_KEY).orderBy("received_at")
    changed = at_once.withColumn("was", F.lag("is").over(order)).where(
        F.col("was").isNull() | (F.col("was.value") != F.col("is.value")) | ~F.col("was.quality").eqNullSafe(F.col("is.quality"))
    )
    return changed.select(
        *READING_KEY, F.row_number().over(order).alias("version"), "is.value", "is.quality",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"),
    )


def merge_deliveries(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows with every delivered reading replaced by its winner.

    ``base`` has kind, station, date, time, value, quality; rows whose
    reading has no delivery stay as they are, repeats included.
    """
    keep = base.join(winners.select(*READING_KEY), READING_KEY, "left_anti")
    return keep.unionByName(winners.select(*READING_KEY, "value", "quality"))


# --- Stores ---------------------------------------------------------------------


def with_store_partitions(readings: DataFrame) -> DataFrame:
    """Readings with the year and month columns of the store layout."""
    return readings.withColumns({"year": F.year("date"), "month": F.month("date")})


def write_readings_by_month(readings: DataFrame, path: str) -> None:
    """Write kind-tagged readings partitioned by kind, year and month.

    Only the partitions present in ``readings`` are replaced (dynamic
    partition overwrite); others are left untouched.  Rows are dealt out by
    month first, small months together and large ones in parts, so the number
    of files follows the size of the data.
    """
    (
        with_store_partitions(readings)
        .hint("rebalance", *STORE_PARTITIONS)
        .sortWithinPartitions(*STORE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings store in the column order of the kind-tagged readings."""
    readings = "station string, date date, time string, value double, quality string, kind string, year int, month int"
    return spark.read.schema(readings).parquet(path).select(
        "kind", "station", "date", "time", "value", "quality", "year", "month"
    )


# --- SQL definitions --------------------------------------------------------------

_PARSED_SQL = r"""
parsed AS (
  SELECT file, line_no, line, received_at,
         CASE WHEN starts_with(file, 'temperature-readings') THEN 'temperature'
              WHEN starts_with(file, 'precipitation-readings') THEN 'precipitation' END AS kind,
         string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM reading_lines),
checked AS (
  SELECT *, len(f) >= 5 AND kind IS NOT NULL
            AND regexp_full_match(f[1], '[0-9]+')
            AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL
            AND regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
            AND (kind <> 'temperature' OR f[1] IN (SELECT station FROM weather_stations)) AS ok
  FROM parsed),
valid AS (
  SELECT file, line_no, kind, f[1] AS station, CAST(f[2] AS DATE) AS date, f[3] AS time,
         CAST(f[4] AS DOUBLE) AS value, NULLIF(f[5], '') AS quality, received_at
  FROM checked WHERE ok)"""

INGEST_READING_LINES_SQL = f"WITH {_PARSED_SQL}\nSELECT * FROM valid\n"

QUARANTINE_BAD_LINES_SQL = f"""WITH {_PARSED_SQL}
SELECT file, line_no, line, received_at, 'invalid' AS reason FROM checked WHERE NOT coalesce(ok, false)
"""

_WINNERS_SQL = """
winners AS (
  SELECT kind, station, date, time, value, quality FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, station, date, time
                                 ORDER BY received_at DESC, file DESC, line_no DESC) AS rn FROM valid)
  WHERE rn = 1),
base AS (
  SELECT 'temperature' AS kind, station, date, time, value, quality FROM temperature_readings
  UNION ALL SELECT 'precipitation', station, date, time, value, quality FROM precipitation_readings),
merged AS (
  SELECT * FROM base b WHERE NOT EXISTS (
    SELECT 1 FROM winners w WHERE w.kind = b.kind AND w.station = b.station AND w.date = b.date AND w.time = b.time)
  UNION ALL SELECT * FROM winners)"""

MERGE_READING_DELIVERIES_SQL = f"WITH {_PARSED_SQL},{_WINNERS_SQL}\nSELECT * FROM merged\n"

REFRESH_MONTHLY_MEANS_SQL = f"""WITH {_PARSED_SQL},{_WINNERS_SQL},
touched AS (SELECT DISTINCT station, year(date) AS y, month(date) AS m FROM valid WHERE kind = 'temperature'),
daily AS (
  SELECT station, date, min(value) AS lo, max(value) AS hi FROM merged
  WHERE kind = 'temperature' AND (station, year(date), month(date)) IN (SELECT (station, y, m) FROM touched)
  GROUP BY station, date)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(lo AS DECIMAL(18,6)) + CAST(hi AS DECIMAL(18,6))) AS DOUBLE) / (2.0 * count(*)) AS monthly_avg
FROM daily GROUP BY 1, 2, 3
"""

READING_VERSIONS_SQL = f"""WITH {_PARSED_SQL},
deliveries AS (
  SELECT kind, station, date, time, received_at, value, quality FROM valid
  QUALIFY row_number() OVER (PARTITION BY kind, station, date, time, received_at ORDER BY file DESC, line_no DESC) = 1),
changes AS (
  SELECT * FROM deliveries
  WINDOW w AS (PARTITION BY kind, station, date, time ORDER BY received_at)
  QUALIFY row_number() OVER w = 1 OR value <> lag(value) OVER w OR quality IS DISTINCT FROM lag(quality) OVER w)
SELECT kind, station, date, time, CAST(row_number() OVER w AS INTEGER) AS version, value, quality, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY kind, station, date, time ORDER BY received_at)
"""
