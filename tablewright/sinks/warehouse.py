"""The keyed warehouse table on plain Parquet files, partitioned by edition.

``upsert_table`` rewrites only the partitions a batch touches.  The partition
columns must be part of the key, so a key never moves between partitions and
the merge of one partition needs only that partition's rows.  The merged
partitions are first written to a staging folder, then swapped in with a
dynamic partition overwrite; untouched partitions keep their files.

Spark replaces partition folders one by one, so a run that dies in between would
leave some editions old and one perhaps missing.  The table therefore notes
below ``_swaps`` which staging folder is going in.  The next run finds the note
and finishes that swap before anything else.  One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.workspace import remove_own, run_dir


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path`` with its columns in the order of ``schema``
    (a partitioned read would otherwise put partition columns last)."""
    names = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).parquet(path).select(*names)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when the path is absent."""
    try:
        return _read(spark, path, schema)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType | str, partition_by: Sequence[str]) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` unless one exists; return it.

    The new table is one file without rows that names all columns and their types,
    so whoever opens the folder sees them; rows later go to partition folders beside it.
    An existing table and its rows are left as they are, so repeating the step
    changes nothing.  A swap that a dead run left half done is finished first."""
    _finish_swaps(spark, path, schema, partition_by)
    existing = read_table(spark, path, schema)
    if existing is not None:
        return existing
    empty = spark.createDataFrame([], schema)
    empty.coalesce(1).write.mode("ignore").parquet(path)
    return _read(spark, path, schema)


def upsert_table(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: T.StructType | str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    replace_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the partitioned table at ``path`` and return the table.

    Only partitions holding a batch key are rewritten; in them, target rows
    whose key is in the batch are replaced by the batch rows.  ``replace_keys``
    (a relation of ``keys``) widens the replaced keys: their target rows go
    even when the batch holds no row for them."""
    if not set(partition_by) <= set(keys):
        raise ValueError("partition columns must be part of the key")
    target = ensure_table(spark, path, schema, partition_by)
    cols = target.columns
    batch = batch.select(*cols)
    gone = batch.select(*keys)
    if replace_keys is not None:
        gone = gone.unionByName(replace_keys.select(*keys))
    gone = gone.distinct()
    touched = gone.select(*partition_by).distinct()
    in_touched = target.join(touched, list(partition_by), "left_semi")
    merged = in_touched.join(gone, list(keys), "left_anti").select(*cols).unionByName(batch)
    replace_partitions(spark, merged, path, schema, partition_by, touched)
    return _read(spark, path, schema)


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType | str,
    partition_by: Sequence[str],
    touched: DataFrame | None = None,
) -> None:
    """Make ``rows`` the whole content of the partitions they fall in; other
    partitions of the table at ``path`` keep their files.

    ``touched`` lists more partitions to replace: one that gets no row ends up
    empty.  The rows are first written to a fresh staging folder, because they are
    usually computed from the very partitions being replaced.  They are dealt by
    partition into files of a good size, several for a large partition."""
    staging = run_dir(spark, "partition_staging")
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(staging)
    emptied = []
    if touched is not None:
        filled = _read(spark, staging, schema).select(*partition_by).distinct()
        emptied = _folders(spark, path, schema, touched.join(filled, list(partition_by), "left_anti"), partition_by)
    note = f"{path}/_swaps/{uuid.uuid4().hex}"
    spark.createDataFrame([(staging, emptied)], _SWAP).coalesce(1).write.parquet(note)
    _swap_in(spark, staging, emptied, path, schema, partition_by)
    remove_own(spark, note)
    remove_own(spark, staging)


_SWAP = "staging string, emptied array<string>"


def _folders(
    spark: SparkSession, path: str, schema: T.StructType | str, partitions: DataFrame, partition_by: Sequence[str]
) -> list[str]:
    """The folders that hold rows of the given partitions."""
    stored = spark.read.schema(schema).parquet(path)
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]+$", 1).alias("folder")
    held = stored.select(*partition_by, folder).join(partitions, list(partition_by), "left_semi")
    return [unquote(r.folder) for r in held.select("folder").distinct().collect()]


def _swap_in(
    spark: SparkSession,
    staging: str,
    emptied: Sequence[str],
    path: str,
    schema: T.StructType | str,
    partition_by: Sequence[str],
) -> None:
    """Put the staged partitions in place; doing it again gives the same table."""
    staged = _read(spark, staging, schema)
    (
        staged.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    # a dynamic overwrite leaves partitions without new rows alone
    empty = spark.createDataFrame([], staged.drop(*partition_by).schema)
    for folder in emptied:
        empty.write.mode("overwrite").parquet(folder)


def _finish_swaps(spark: SparkSession, path: str, schema: T.StructType | str, partition_by: Sequence[str]) -> None:
    """Finish the swaps that dead runs have noted but not completed."""
    notes = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_swaps/*/_SUCCESS")
    found = notes.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(notes) or []
    names = {status.getPath().getParent().getName() for status in found}
    for name in sorted(n for n in names if not n.endswith("_done") and f"{n}_done" not in names):
        swap = spark.read.schema(_SWAP).parquet(f"{path}/_swaps/{name}").first()
        _swap_in(spark, swap.staging, swap.emptied, path, schema, partition_by)
        spark.createDataFrame([(swap.staging, [])], _SWAP).write.parquet(f"{path}/_swaps/{name}_done")


def append_table(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows without key checks; the folder and table appear on first use
    with the schema of the rows written."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def write_clustered(
    df: DataFrame,
    name: str,
    path: str,
    key: str,
    sort_keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Store ``df`` as table ``name`` at ``path``, bucketed by ``key`` and sorted by
    ``sort_keys`` within each bucket file, so a lookup by key reads one bucket.

    The rows are first dealt by the key into as many tasks as buckets, so that
    each bucket is one file."""
    (
        df.repartition(buckets, key)
        .write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(*sort_keys)
        .option("path", path)
        .format("parquet")
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)
