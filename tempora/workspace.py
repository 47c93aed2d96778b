"""Shared working folders for jobs that write intermediate or exported tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a path every executor can reach), never under a machine-local temporary
folder.  Each run takes a fresh, uniquely named sub-folder and may remove
what it wrote there itself, nothing else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session without one cannot run jobs that write."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage in a single pass (a reliable RDD checkpoint would
    compute the plan twice) and gives the planner real file sizes for the
    tables that several branches of a job read.
    """
    return RunFolder(df.sparkSession, purpose).write(df, "table")


class RunFolder:
    """One run's folder of intermediate tables, each written once and read back.

    ``path`` may be removed by the caller when the run's result is no longer
    read.  ``drop`` frees a table that no later step of the run reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = fresh_dir(spark, purpose)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("error").parquet(f"{self.path}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote."""
        if name not in self._written:
            raise ValueError(f"{name} was not written by this run")
        self._written.remove(name)
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
