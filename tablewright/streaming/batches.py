"""Shared pieces of the streaming jobs: file sources and replay-safe batch output.

Every streaming job here is a ``foreachBatch`` sink.  Spark records a
micro-batch's offsets in the checkpoint before running it and may run the same
batch id again after a failure, so each sink writes its output of batch ``N``
into the folder ``batch_id=N`` of its store, replacing whatever an earlier try
of that batch left there.  Readers see the store as one partitioned table.
Outputs that must not repeat across batches (the same notice due twice) are
removed by an anti-join against the other batches' folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "batch_id"


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def batch_folder(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Write ``df`` as the output of one batch, replacing an earlier try's output."""
    df.write.mode("overwrite").parquet(batch_folder(store, batch_id))


def read_store(spark: SparkSession, store: str, schema: T.StructType | str) -> DataFrame:
    """All batches of a store (without the batch column); empty when nothing was written."""
    names = spark.createDataFrame([], schema).columns
    try:
        return spark.read.schema(schema).parquet(store).select(*names)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


def other_batches(spark: SparkSession, store: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
    """Output of every batch except ``batch_id`` (empty when there is none)."""
    full = T.StructType(list(spark.createDataFrame([], schema).schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    names = [f.name for f in full.fields]
    try:
        df = spark.read.schema(full).parquet(store)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], full).drop(BATCH_COL)
        raise
    return df.select(*names).where(df[BATCH_COL] != batch_id).drop(BATCH_COL)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state may outgrow memory: it lies in RocksDB.

    A query keeps the setting it starts with, and so does its checkpoint; the session's own is put back."""
    old = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        return writer.start()
    finally:
        if old is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, old)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
