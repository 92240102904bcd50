"""Where jobs keep what they write, and how they cut lineage.

Jobs write below the session's checkpoint folder: ``spark.checkpoint.dir``, or
the folder given to ``SparkContext.setCheckpointDir``. Only when neither is set
do they use ``spark.sql.warehouse.dir``, which a cluster must then be able to
share. Every run takes a fresh sub-folder, so a retried or concurrent run never
sees another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def base_dir(spark: SparkSession) -> str:
    """The shared folder of the session; an error if a cluster would write to a machine's own disk."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local[") and path.startswith(("file:", "/")):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {path} is on one machine")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of job ``name``."""
    return f"{base_dir(spark)}/tablewright/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, as Parquet in a fresh run folder, and return a DataFrame reading it.

    The files survive the loss of executors, and readers take only the columns they need.
    """
    spark = spark or df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Scratch:
    """Intermediate tables of one run, removed when the run ends.

    >>> with Scratch(spark, "job") as scratch:
    ...     parts = scratch.store(wide)
    ...     return materialize(parts.groupBy("key").count())
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = run_dir(spark, name)
        self._stored = 0

    def __enter__(self) -> Scratch:
        return self

    def store(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once and return a DataFrame reading the stored result."""
        self._stored += 1
        path = f"{self.folder}/{self._stored}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_: object) -> None:
        remove_own(self.spark, self.folder)
