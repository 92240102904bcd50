"""The notification outbox, produced continuously from the run log as a stream.

Two streaming queries read the same log:

* **retries**: each micro-batch turns its retry events into retry alerts; an
  alert already in the outbox (a redelivered event) is left out;
* **final load states**: a streaming aggregation keeps, per run, the latest load
  event received so far (``max_by`` over ``logged_at, event_id``) in Spark's
  checkpointed state store.  In ``update`` mode every batch hands over the runs
  whose state changed; those whose latest load state is final give their load
  failure alert and run outcome, unless the outbox has them already.

Both sinks write per batch folder (see :mod:`tablewright.streaming.batches`),
so a batch that runs again after a failure or a restart replaces its own output
and no notice is ever emitted twice.  The outbox is the union of both stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.alerts import EXTRACT_TASKS, LOAD_TASK, OUTBOX_COLUMNS, outbox_from_finals, retry_alerts
from tablewright.streaming.batches import other_batches, read_store, run_until_caught_up, write_batch

OUTBOX_SCHEMA = (
    "run_id BIGINT, kind STRING, task_id STRING, attempt INT, at TIMESTAMP_NTZ, subject STRING, message STRING"
)
NOTICE_KEY = ("run_id", "kind", "task_id", "attempt")
FINAL_STATES = ("success", "failed", "upstream_failed")


def _new_only(notices: DataFrame, emitted: DataFrame) -> DataFrame:
    """Notices whose key (NULLs equal) is not among those already emitted."""
    cond: Column | None = None
    for k in NOTICE_KEY:
        c = notices[k].eqNullSafe(emitted[k])
        cond = c if cond is None else cond & c
    return notices.join(emitted, cond, "left_anti")


def _emit(notices: DataFrame, store: str, batch_id: int) -> None:
    spark = notices.sparkSession
    emitted = other_batches(spark, store, OUTBOX_SCHEMA, batch_id).select(*NOTICE_KEY)
    fresh = _new_only(notices.dropDuplicates(list(NOTICE_KEY)), emitted)
    write_batch(fresh.select(*OUTBOX_COLUMNS), store, batch_id)


def _retry_sink(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        alerts = retry_alerts(batch).select(
            "run_id", F.lit("retry").alias("kind"), "task_id", "attempt", "at", "subject", "message"
        )
        _emit(alerts, store, batch_id)

    return run


def _final_sink(store: str, task: str):
    def run(changed: DataFrame, batch_id: int) -> None:
        finals = changed.select("run_id", "last.*").where(F.col("state").isin(*FINAL_STATES))
        _emit(outbox_from_finals(finals, task), store, batch_id)

    return run


def load_state_changes(events: DataFrame, task: str = LOAD_TASK) -> DataFrame:
    """Streaming aggregate: per run, the latest ``task`` event received so far."""
    e = events.where(F.col("task_id") == task)
    last = F.max_by(F.struct("state", "try_number", "logged_at"), F.struct("logged_at", "event_id"))
    return e.groupBy("run_id").agg(last.alias("last"))


def start_alert_streams(
    events: DataFrame,
    outbox: str,
    checkpoint: str,
    task: str = LOAD_TASK,
    tasks=EXTRACT_TASKS,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both queries over ``events`` (a streaming DataFrame of the run log)."""
    root = outbox.rstrip("/")
    cp = checkpoint.rstrip("/")
    retries = (
        events.where((F.col("state") == "up_for_retry") & F.col("task_id").isin(*tasks))
        .writeStream.foreachBatch(_retry_sink(f"{root}/retries"))
        .option("checkpointLocation", f"{cp}/retries")
    )
    finals = (
        load_state_changes(events, task)
        .writeStream.outputMode("update")
        .foreachBatch(_final_sink(f"{root}/finals", task))
        .option("checkpointLocation", f"{cp}/finals")
    )
    started = []
    for w in (retries, finals):
        started.append((w.trigger(availableNow=True) if available_now else w).start())
    return started


def streaming_alerts(events: DataFrame, outbox: str, checkpoint: str) -> list[StreamingQuery]:
    """Process every event that has arrived, then stop."""
    return [run_until_caught_up(q) for q in start_alert_streams(events, outbox, checkpoint)]


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Every notice emitted so far."""
    root = outbox.rstrip("/")
    return read_store(spark, f"{root}/retries", OUTBOX_SCHEMA).unionByName(
        read_store(spark, f"{root}/finals", OUTBOX_SCHEMA)
    )
