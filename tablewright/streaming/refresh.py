"""Keep the warehouse table fresh from page snapshots arriving as a stream.

For each key ``(team, edition)``, the standings rows of the newest snapshot
holding the key (greatest ``fetched_at``, then ``snapshot_id``) replace every
earlier row of the key, rows already in the table included; a late, older
snapshot never wins.  Each row is enriched with the ranking snapshot that was
newest at the row's own ``fetched_at``, and rows left with a missing value are
dropped.  Keys no snapshot produced keep their rows.

Next to the table, the job keeps two stores under ``state``:

* ``standings``: the winning standings rows of every key, partitioned by
  edition; a batch rewrites only the editions it brings keys for;
* ``ranking``: the typed ranking rows of every ranking snapshot, per batch.

A micro-batch re-enriches the keys it brings and, when it brings ranking
snapshots, the keys whose winning snapshot is not older than the oldest of
them (a late ranking snapshot can change their ranking), and replaces exactly
those keys in the table.  Everything is recomputed from the stores, so a batch
that runs again after a failure or restart writes the same result, and the end
result does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans import extraction as X
from tablewright.plans import worldcup as W
from tablewright.plans.enrichment import enrich_asof
from tablewright.plans.workspace import materialize
from tablewright.sinks.warehouse import ensure_table, replace_partitions, upsert_table
from tablewright.streaming.batches import read_store, run_until_caught_up, write_batch

KEYS = list(W.TARGET_KEYS)
STANDINGS_STATE = (
    "team STRING, edition INT, snapshot_id BIGINT, fetched_at TIMESTAMP_NTZ, table_idx INT, row_idx INT, "
    "points INT, played INT, won INT, drawn INT, lost INT, goals_for INT, goals_against INT, goal_diff STRING"
)
RANKING_STATE = (
    "snapshot_id BIGINT, fetched_at TIMESTAMP_NTZ, row_idx INT, rank_position DOUBLE, movement STRING, "
    "team STRING, continent STRING, confederation STRING, rank_points DOUBLE"
)
_ROW_ID = ["team", "edition", "snapshot_id", "table_idx", "row_idx"]


def _names(spark: SparkSession, ddl: str) -> list[str]:
    return spark.createDataFrame([], ddl).columns


def merge_winners(state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per key, the rows of the newest snapshot among ``state`` and ``new_rows``.

    Rows met twice (a batch run again) count once."""
    cand = state.unionByName(new_rows)
    version = F.struct("fetched_at", "snapshot_id")
    win = cand.groupBy(*KEYS).agg(F.max(version).alias("_win"))
    return cand.join(win, KEYS).where(version == F.col("_win")).drop("_win").dropDuplicates(_ROW_ID)


def _sink(target: str, state: str):
    standings_path = f"{state.rstrip('/')}/standings"
    ranking_store = f"{state.rstrip('/')}/ranking"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ex = materialize(X.page_extracts(batch), spark, "refresh_extracts")
        new_std = X.extract_standings(ex).select(*_names(spark, STANDINGS_STATE))
        new_rank = X.extract_ranking(ex).select(*_names(spark, RANKING_STATE))
        write_batch(new_rank, ranking_store, batch_id)

        # winners of the editions this batch brings keys for
        std_state = ensure_table(spark, standings_path, STANDINGS_STATE, ("edition",))
        batch_keys = new_std.select(*KEYS).distinct()
        touched = std_state.join(batch_keys.select("edition").distinct(), "edition", "left_semi")
        replace_partitions(spark, merge_winners(touched, new_std), standings_path, STANDINGS_STATE, ("edition",))
        std_state = ensure_table(spark, standings_path, STANDINGS_STATE, ("edition",))

        # rows to enrich again: those of the batch's keys, and those a new ranking may affect
        again = F.col("_arrived").isNotNull()
        oldest_ranking = new_rank.agg(F.min("fetched_at")).first()[0]
        if oldest_ranking is not None:
            again = again | (F.col("fetched_at") >= F.lit(oldest_ranking))
        marked = std_state.join(batch_keys.withColumn("_arrived", F.lit(True)), KEYS, "left")
        rows = materialize(marked.where(again).drop("_arrived"), spark, "refresh_rows")

        ranking = read_store(spark, ranking_store, RANKING_STATE)
        # stored, since the upsert reads its batch several times
        enriched = materialize(enrich_asof(rows, ranking), spark, "refresh_enriched")
        upsert_table(spark, enriched, target, W.TARGET_DDL, W.TARGET_KEYS, ("edition",), replace_keys=rows.select(*KEYS))

    return run


def start_refresh(
    snapshots: DataFrame, target: str, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start folding the snapshot stream into the warehouse table at ``target``."""
    writer = snapshots.writeStream.foreachBatch(_sink(target, state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_refresh(snapshots: DataFrame, target: str, state: str, checkpoint: str) -> StreamingQuery:
    """Fold every snapshot that has arrived into the table, then stop."""
    return run_until_caught_up(start_refresh(snapshots, target, state, checkpoint))
