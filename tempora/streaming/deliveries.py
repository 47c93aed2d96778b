"""Structured Streaming ingest of delivery files into tables that are current after every batch.

Delivery files land in a folder as Parquet files of raw lines (file,
line_no, line, received_at), oldest first.  One streaming query parses each
batch once and keeps, under a store folder:

* ``lines``: every line as parsed, valid or not, by batch;
* ``current``: the latest delivery of each reading, by kind, year and month;
* ``daily``: the lowest and highest current temperature of each station and day;
* ``warm_counts``: for each batch, the new counts of warm readings in the months it changed.

For every reading (kind, station, date, time) the line with the latest
received_at wins, whenever it arrived, so late and corrected lines take effect
however the stream was split into batches.  A batch rewrites the months it
delivers readings of and no others.

A query stopped at any moment and started again repeats the batch it was in.
That changes nothing twice: a batch's lines replace those of its first
attempt, and the months it changes are written in full beside the tables
before they replace the old ones, from where a second attempt takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora import schemas
from tempora.operators import aggregates as agg
from tempora.operators.joins import listed_stations, semi_join_listed
from tempora.plans.ingest import LINE_COLUMNS, QUARANTINE_COLUMNS, STORE_PARTITIONS, latest_deliveries, parse_lines, with_store_partitions
from tempora.schemas import PRECIPITATION, TEMPERATURE

LINES = (
    "file string, line_no long, line string, received_at timestamp, kind string, station string, date date, time string, "
    "value double, quality string, reason string, batch long, accepted boolean"
)
CURRENT = (
    "station string, date date, time string, value double, quality string, received_at timestamp, file string, line_no long, "
    "kind string, year int, month int"
)
DAILY = "station string, date date, min_temp double, max_temp double, year int, month int"
WARM_COUNTS = "year int, month int, count long, batch long"
WARM_ABOVE = 10.0


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Delivered lines as a stream, reading the oldest landed files first."""
    return (
        spark.readStream.schema(schemas.READING_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


class DeliveryStore:
    """The tables that a delivery stream keeps under ``path``.

    Open the same path again to go on with an earlier store.  One stream at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema, parts in (
            ("lines", LINES, ["batch", "accepted"]),
            ("current", CURRENT, STORE_PARTITIONS),
            ("daily", DAILY, ["year", "month"]),
            ("warm_counts", WARM_COUNTS, ["batch"]),
        ):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(f"{path}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def valid_lines(self) -> DataFrame:
        """Every valid delivered line so far, typed."""
        return self._read("lines", LINES).where("accepted").select(*LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every invalid delivered line so far, as received, with the first check it failed."""
        return self._read("lines", LINES).where("NOT accepted").select(*QUARANTINE_COLUMNS)

    def current_readings(self) -> DataFrame:
        """One row per reading: the value, quality and arrival of its latest delivery."""
        return self._read("current", CURRENT).select("kind", "station", "date", "time", "value", "quality", "received_at")

    def daily_min_max(self) -> DataFrame:
        """Lowest and highest current temperature of each station and day."""
        return self._read("daily", DAILY).select("station", "date", "min_temp", "max_temp")

    def warm_count_updates(self) -> DataFrame:
        """(batch, year, month, count): the new count of every month that a batch changed, 0 included."""
        return self._read("warm_counts", WARM_COUNTS).select("batch", "year", "month", "count")

    def monthly_warm_readings(self) -> DataFrame:
        """Current temperature readings above 10 degrees per calendar month that has any."""
        latest = self.warm_count_updates().groupBy("year", "month").agg(F.max_by("count", "batch").alias("count"))
        return latest.where("count > 0")

    def take_batch(self, lines: DataFrame, batch: int, stations: DataFrame) -> None:
        """Bring the tables up to date with the delivered ``lines`` of one batch; taking it again changes nothing."""
        parsed = parse_lines(lines, stations).withColumn("accepted", F.col("reason").isNull())
        parsed.write.mode("overwrite").partitionBy("accepted").parquet(f"{self.path}/lines/batch={batch}")
        delivered = with_store_partitions(self._read("lines", LINES).where((F.col("batch") == batch) & F.col("accepted")))
        # At most one for each kind and calendar month.
        months = [tuple(r) for r in delivered.select(*STORE_PARTITIONS).distinct().collect()]
        if months:
            changed = self._changed_months(delivered, batch, months)
            self._replace(changed, "current", STORE_PARTITIONS)
            self._update_temperatures(changed.where(F.col("kind") == TEMPERATURE), batch, [m[1:] for m in months if m[0] == TEMPERATURE])

    def _changed_months(self, delivered: DataFrame, batch: int, months: list[tuple]) -> DataFrame:
        """The months as they are after a batch, from its earlier attempt if that got as far as writing them all."""
        folder = f"{self.path}/changed"
        if not {"_SUCCESS", f"batch={batch}"} <= set(_listed(self.spark, folder)):
            named = F.concat_ws("/", *STORE_PARTITIONS).isin(["/".join(map(str, m)) for m in months])
            columns = [*LINE_COLUMNS]
            before = self._read("current", CURRENT).where(named).select(*columns)
            merged = with_store_partitions(latest_deliveries(before.unionByName(delivered.select(*columns))))
            merged.withColumn("batch", F.lit(batch)).write.mode("overwrite").partitionBy("batch", *STORE_PARTITIONS).parquet(folder)
        return self.spark.read.schema(f"{CURRENT}, batch long").parquet(folder).drop("batch")

    def _replace(self, rows: DataFrame, name: str, partitions: list[str]) -> None:
        """Write ``rows`` in place of the partitions of a table that they belong to."""
        rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(f"{self.path}/{name}")

    def _update_temperatures(self, temps: DataFrame, batch: int, months: list[tuple]) -> None:
        self._replace(agg.with_year_month(agg.daily_min_max(temps)), "daily", ["year", "month"])
        touched = self.spark.createDataFrame(months, "year int, month int")
        warm = temps.groupBy("year", "month").agg(F.count_if(F.col("value") > WARM_ABOVE).alias("count"))
        counts = touched.join(warm, ["year", "month"], "left").na.fill(0)
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/warm_counts/batch={batch}")


def never_committed(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a checkpoint holds files but no batch.

    A query stopped inside its first batch can leave a temporary file where
    batches are recorded, and Spark refuses to start from there.  Nothing was
    committed then, so a start from a new folder loses and repeats nothing.
    """
    names = _listed(spark, f"{checkpoint}/offsets")
    return bool(names) and not any(n.isdigit() for n in names)


def checkpoint_in_use(spark: SparkSession, folder: str) -> str:
    """The query's checkpoint folder, passing over those of starts that recorded no batch."""
    k = 0
    while never_committed(spark, path := f"{folder}-{k}" if k else folder):
        k += 1
    return path


def start_delivery_ingest(
    store: DeliveryStore,
    landing_dir: str,
    stations: DataFrame,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the query that keeps the store's tables current; returns it running.

    ``available_now`` processes what has landed and stops; otherwise the
    query polls the landing folder every ``processing_time``.
    """
    writer = (
        delivery_stream(store.spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda lines, batch: store.take_batch(lines, batch, stations))
        .option("checkpointLocation", checkpoint_in_use(store.spark, f"{store.path}/_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_delivery_ingest(store: DeliveryStore, landing_dir: str, stations: DataFrame, max_files_per_trigger: int = 1) -> None:
    """Ingest everything that has landed, then return."""
    start_delivery_ingest(store, landing_dir, stations, max_files_per_trigger).awaitTermination()


def late_readings(lines: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Valid lines that arrived more than ``max_lag_days`` after the day they were measured.

    The arrival day is the UTC calendar date of received_at, computed from
    epoch seconds so it does not depend on the session time zone.
    """
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    lag = F.datediff(arrival_day, F.col("date"))
    return lines.select(
        "file", "line_no", "kind", "station", "date", "received_at", lag.cast("int").alias("lag_days")
    ).filter(F.col("lag_days") > max_lag_days)


def station_latest(current: DataFrame) -> DataFrame:
    """Per kind and station, the current reading with the greatest date, then time text."""
    latest = current.groupBy("kind", "station").agg(
        F.max_by(F.struct("date", "time", "value"), F.struct("date", "time")).alias("_r")
    )
    return latest.select("kind", "station", "_r.date", "_r.time", "_r.value")


def quarantine_counts(lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per delivered file, lines received and lines that failed validation."""
    both = lines.select("file", F.lit(0).alias("_bad")).unionByName(quarantined.select("file", F.lit(1).alias("_bad")))
    return both.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_bad").cast("long").alias("n_invalid")
    )


def regional_precipitation(current: DataFrame, regional: DataFrame, region: str) -> DataFrame:
    """Mean over a region's reporting stations of their monthly precipitation totals, all years."""
    precip = semi_join_listed(current.filter(F.col("kind") == PRECIPITATION), listed_stations(regional, region))
    return agg.mean_across_stations(agg.monthly_total(precip))

