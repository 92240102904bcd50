"""Parse the tables of page snapshots as they arrive into a tables store.

Each micro-batch parses its usable snapshots once (see
:func:`tablewright.operators.webtables.parse_pages`) and writes their tables
into the batch's own folder of the store.  A snapshot reaches the store once:
a re-run of a batch replaces its folder, and Spark's state store remembers the ids
of all snapshots that have arrived, so a file that lands twice, in one batch or
in two, is parsed once.  No batch reads what earlier ones have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.webtables import TABLE_TYPE, explode_tables, parse_pages
from tablewright.sources.pages import usable
from tablewright.streaming.batches import read_store, run_until_caught_up, start_with_state_on_disk, write_batch

TABLE_COLUMNS = ("snapshot_id", "table_idx", "header", "header_depth", "rows", "texts")
STORE_SCHEMA = "snapshot_id BIGINT, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in TABLE_TYPE.fields
)


def _sink(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        tables = explode_tables(parse_pages(batch)).select(*TABLE_COLUMNS)
        write_batch(tables, store, batch_id)

    return run


def start_table_extraction(snapshots: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``snapshots`` (a streaming DataFrame of page
    snapshots) into the store at ``store``; progress is kept in ``checkpoint``."""
    pages = usable(snapshots).select("snapshot_id", "html").dropDuplicates(["snapshot_id"])
    writer = pages.writeStream.foreachBatch(_sink(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state_on_disk(snapshots.sparkSession, writer)


def extract_tables_stream(snapshots: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Process every snapshot that has arrived, then stop."""
    return run_until_caught_up(start_table_extraction(snapshots, store, checkpoint))


def read_tables_store(spark, store: str) -> DataFrame:
    return read_store(spark, store, STORE_SCHEMA)
