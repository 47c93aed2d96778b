"""Stored readings kept current from deliveries, beside tables that never change.

A store is a folder next to the original reading tables.  It holds every
delivered line, the months of readings that deliveries changed, monthly means,
and every value that delivered readings have had.  A month that no delivery touched is read from the original tables, so
a merge costs what the touched months hold, however large the tables are.

Each ingest writes its lines under a run of its own and records the run's
files last.  Lines of a run that stopped before that are never read, and
their files are taken again by the next ingest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import aggregates as agg
from tempora.plans.ingest import (
    LINE_COLUMNS,
    QUARANTINE_COLUMNS,
    STORE_PARTITIONS,
    latest_deliveries,
    merge_deliveries,
    parse_lines,
    read_store,
    reading_versions,
    with_store_partitions,
    write_readings_by_month,
)
from tempora.schemas import TEMPERATURE
from tempora.workspace import RunFolder

LINES = (
    "file string, line_no long, line string, received_at timestamp, station string, date date, time string, "
    "value double, quality string, reason string, run string, accepted boolean, kind string"
)
FILES = "file string, run string"
READINGS = "station string, date date, time string, value double, quality string, kind string, year int, month int"
MEANS = "station string, monthly_avg double, year int, month int"
VERSIONS = (
    "station string, date date, time string, version int, value double, quality string, valid_from timestamp, valid_to timestamp, "
    "kind string, year int, month int"
)


class ReadingStore:
    """The readings of ``base`` (with kind) and what deliveries made of them, under ``path``.

    Open the same path again to go on with an earlier store.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame):
        self.spark, self.path, self.base = spark, path, base
        for name, schema, parts in (
            ("lines", LINES, ["run", "accepted", "kind"]),
            ("files", FILES, ["run"]),
            ("readings", READINGS, STORE_PARTITIONS),
            ("means", MEANS, ["year", "month"]),
            ("versions", VERSIONS, STORE_PARTITIONS),
        ):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(f"{path}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _lines(self) -> DataFrame:
        return self._read("lines", LINES).join(self._read("files", FILES).select("run").distinct(), "run", "left_semi")

    def valid_lines(self) -> DataFrame:
        """Every valid line ingested so far, typed."""
        return self._lines().where("accepted").select("run", *LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every invalid line ingested so far, as received, with the first check it failed."""
        return self._lines().where("NOT accepted").select(*QUARANTINE_COLUMNS)

    def ingest(self, lines: DataFrame, stations: DataFrame) -> str:
        """Add the lines of files not yet ingested; returns the run they are stored under."""
        run = uuid.uuid4().hex
        new = lines.join(self._read("files", FILES).select("file").distinct(), "file", "left_anti")
        parsed = parse_lines(new, stations).withColumn("accepted", F.col("reason").isNull())
        parsed = parsed.withColumn("line", F.when(~F.col("accepted"), F.col("line")))
        parsed.write.partitionBy("accepted", "kind").parquet(f"{self.path}/lines/run={run}")
        files = self._read("lines", LINES).where(F.col("run") == run).select("file").distinct()
        files.coalesce(1).write.parquet(f"{self.path}/files/run={run}")
        return run

    def touched_months(self, run: str) -> DataFrame:
        """Kind, year and month of the readings that a run delivered."""
        return with_store_partitions(self.valid_lines().where(F.col("run") == run)).select(*STORE_PARTITIONS).distinct()

    def readings(self) -> DataFrame:
        """All current readings: changed months from the store, the others from the original tables."""
        changed = read_store(self.spark, f"{self.path}/readings")
        # One row for each kind and calendar month at most.
        months = F.broadcast(changed.select(*STORE_PARTITIONS).distinct())
        kept = with_store_partitions(self.base).join(months, STORE_PARTITIONS, "left_anti")
        return kept.select(*changed.columns).unionByName(changed)

    def _of_months(self, months: DataFrame) -> DataFrame:
        """Current readings of some months, whose range of dates reaches the scans."""
        day = F.make_date("year", "month", F.lit(1))
        first, last = months.agg(F.min(day), F.max(F.last_day(day))).first()
        between = F.col("date").between(F.lit(first), F.lit(last))
        return self.readings().where(between).join(F.broadcast(months), STORE_PARTITIONS, "left_semi")

    def merge(self, run: str) -> None:
        """Rewrite the months a run touched, each reading with its latest delivery of all runs.

        Merging a run again writes the same rows.
        """
        work = RunFolder(self.spark, "merge")
        months = work.write(self.touched_months(run), "months")
        delivered = with_store_partitions(self.valid_lines()).join(F.broadcast(months), STORE_PARTITIONS, "left_semi")
        winners = work.write(latest_deliveries(delivered), "winners")
        before = self._of_months(months).drop("year", "month")
        write_readings_by_month(work.write(merge_deliveries(before, winners), "merged"), f"{self.path}/readings")
        work.drop("merged")

    def refresh_means(self, run: str) -> DataFrame:
        """Recompute the stored monthly mean temperatures of the months a run touched.

        Returns those of the station-months that the run delivered readings of.
        """
        months = self.touched_months(run).where(F.col("kind") == TEMPERATURE)
        means = agg.monthly_mean_of_days(agg.daily_min_max(self._of_months(months)))
        (
            means.hint("rebalance", "year", "month").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(f"{self.path}/means")
        )
        delivered = with_store_partitions(self.valid_lines().where((F.col("run") == run) & (F.col("kind") == TEMPERATURE)))
        touched = delivered.select("year", "month", "station").distinct()
        return self.monthly_means().join(touched, ["year", "month", "station"], "left_semi")

    def monthly_means(self) -> DataFrame:
        """The stored monthly means: of every month that a refresh has covered."""
        return self._read("means", MEANS).select("year", "month", "station", "monthly_avg")

    def extend_versions(self, run: str) -> None:
        """Rewrite the histories of the months a run delivered readings of; doing it again writes the same rows."""
        # One row for each kind and calendar month at most.
        months = F.broadcast(self.touched_months(run))
        delivered = with_store_partitions(self.valid_lines()).join(months, STORE_PARTITIONS, "left_semi")
        (
            with_store_partitions(reading_versions(delivered)).hint("rebalance", *STORE_PARTITIONS).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*STORE_PARTITIONS).parquet(f"{self.path}/versions")
        )

    def versions(self) -> DataFrame:
        """Every value that a delivered reading has had, and from when to when."""
        return self._read("versions", VERSIONS).select(
            "kind", "station", "date", "time", "version", "value", "quality", "valid_from", "valid_to"
        )
