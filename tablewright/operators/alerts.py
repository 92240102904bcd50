"""Alert rules over a scheduler run log.

The log holds one row per task state change: ``event_id, run_id, dag_id,
task_id, try_number, state, logged_at, received_at, hostname, message``.  A
redelivered event repeats its whole row, so rules that count or list events keep one row per
``event_id``; a final state is the same with and without the copies.  A task's final state in a run is the state of its event with the
greatest ``logged_at``, then greatest ``event_id``; arrival order plays no part.

Each rule is a grouped aggregate or a filter; the ``max_by`` aggregates combine
map-side, so a run or task with very many events costs no single task more
than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_TASKS = ("extract_standings", "extract_ranking")
LOAD_TASK = "load"

# Wording of the notices.
SUBJECT = "Daily web-table ETL"
RETRY_MESSAGE = "Task %s is being retried; attempts so far: %s"
LOAD_FAILURE_MESSAGE = "Task %s failed after %s attempts; the warehouse table was not updated"
SUCCESS_MESSAGE = "Run %d finished: the warehouse table was updated"
FAILURE_MESSAGE = "Run %d failed: the warehouse table was not updated"

OUTBOX_COLUMNS = ("run_id", "kind", "task_id", "attempt", "at", "subject", "message")


def _count_text(try_number) -> F.Column:
    """A try number as text; an event without one says ``unknown``."""
    return F.coalesce(F.col(try_number).cast("string"), F.lit("unknown"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (copies of an event are whole-row equal)."""
    return events.dropDuplicates(["event_id"])


def _last(value) -> F.Column:
    return F.max_by(value, F.struct("logged_at", "event_id"))


def task_final_states(events: DataFrame) -> DataFrame:
    """Per ``(run_id, task_id)``: final state, its try number and time, and the
    number of distinct events."""
    e = distinct_events(events)
    return (
        e.groupBy("run_id", "task_id")
        .agg(
            _last(F.struct("state", "try_number", "logged_at")).alias("last"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select("run_id", "task_id", "last.state", "last.try_number", F.col("last.logged_at").alias("at"), "n_events")
    )


def task_attempts(events: DataFrame) -> DataFrame:
    """Per ``(run_id, task_id)`` with a try number: attempts, retries, first and last time."""
    e = distinct_events(events)
    return (
        e.groupBy("run_id", "task_id")
        .agg(
            F.max("try_number").alias("attempts"),
            F.count_if(F.col("state") == "up_for_retry").alias("retries"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.count("try_number").alias("_n_try"),
        )
        .where(F.col("_n_try") > 0)
        .drop("_n_try")
    )


def retry_alerts(events: DataFrame, tasks: Sequence[str] = EXTRACT_TASKS) -> DataFrame:
    """One alert per retry event of the given tasks, with the attempts so far."""
    e = distinct_events(events.where((F.col("state") == "up_for_retry") & F.col("task_id").isin(*tasks)))
    return e.select(
        "run_id",
        "task_id",
        F.col("try_number").alias("attempt"),
        F.col("logged_at").alias("at"),
        F.lit(SUBJECT).alias("subject"),
        F.format_string(RETRY_MESSAGE, F.col("task_id"), _count_text("try_number")).alias("message"),
    )


def _load_final(events: DataFrame, task: str) -> DataFrame:
    return (
        events.where(F.col("task_id") == task)
        .groupBy("run_id")
        .agg(_last(F.struct("state", "try_number", "logged_at", "dag_id")).alias("last"))
        .select("run_id", "last.*")
    )


def load_failure_alerts(events: DataFrame, task: str = LOAD_TASK) -> DataFrame:
    """One alert per run whose load task finally failed by itself."""
    f = _load_final(events, task).where(F.col("state") == "failed")
    return f.select(
        "run_id",
        F.col("try_number").alias("attempts"),
        F.col("logged_at").alias("at"),
        F.lit(SUBJECT).alias("subject"),
        F.format_string(LOAD_FAILURE_MESSAGE, F.lit(task), _count_text("try_number")).alias("message"),
    )


def run_outcomes(events: DataFrame, task: str = LOAD_TASK) -> DataFrame:
    """One success or failure notice per run whose load reached a final state."""
    f = _load_final(events, task).where(F.col("state").isin("success", "failed", "upstream_failed"))
    outcome = F.when(F.col("state") == "success", F.lit("success")).otherwise(F.lit("failure"))
    message = F.when(F.col("state") == "success", F.format_string(SUCCESS_MESSAGE, F.col("run_id"))).otherwise(
        F.format_string(FAILURE_MESSAGE, F.col("run_id"))
    )
    return f.select(
        "run_id",
        "dag_id",
        outcome.alias("outcome"),
        F.col("logged_at").alias("at"),
        F.lit(SUBJECT).alias("subject"),
        message.alias("message"),
    )


def notification_outbox(events: DataFrame, task: str = LOAD_TASK, tasks: Sequence[str] = EXTRACT_TASKS) -> DataFrame:
    """Retry alerts, load failure alerts and run outcomes in one table."""
    retries = retry_alerts(events, tasks).select(
        "run_id", F.lit("retry").alias("kind"), "task_id", "attempt", "at", "subject", "message"
    )
    finals = _load_final(events, task).where(F.col("state").isin("success", "failed", "upstream_failed"))
    return retries.unionByName(outbox_from_finals(finals, task))


def outbox_from_finals(finals: DataFrame, task: str = LOAD_TASK) -> DataFrame:
    """Load failure and outcome notices from final load states
    ``(run_id, state, try_number, logged_at)``."""
    failed = finals.where(F.col("state") == "failed").select(
        "run_id",
        F.lit("load_failure").alias("kind"),
        F.lit(task).alias("task_id"),
        F.col("try_number").alias("attempt"),
        F.col("logged_at").alias("at"),
        F.lit(SUBJECT).alias("subject"),
        F.format_string(LOAD_FAILURE_MESSAGE, F.lit(task), _count_text("try_number")).alias("message"),
    )
    success = F.col("state") == "success"
    outcomes = finals.select(
        "run_id",
        F.when(success, F.lit("success")).otherwise(F.lit("failure")).alias("kind"),
        F.lit(None).cast("string").alias("task_id"),
        F.lit(None).cast("int").alias("attempt"),
        F.col("logged_at").alias("at"),
        F.lit(SUBJECT).alias("subject"),
        F.when(success, F.format_string(SUCCESS_MESSAGE, F.col("run_id")))
        .otherwise(F.format_string(FAILURE_MESSAGE, F.col("run_id")))
        .alias("message"),
    )
    return failed.unionByName(outcomes)


def delivery_state(outbox: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per notice of the outbox, whether a mail for it was sent.

    A notice is known by its run, kind, task and attempt; missing values equal
    each other.  The rows with ``sent`` false are the mails still to send."""
    notice = ["run_id", "kind", "task_id", "attempt"]
    sent = F.col("status") == "sent"
    rows = outbox.select(*notice, "at", F.lit(True).alias("called_for")).unionByName(
        deliveries.select(*notice, "sent_at", "status", F.lit(1).alias("tried")), allowMissingColumns=True
    )
    per = rows.groupBy(*notice).agg(
        F.min("at").alias("at"),
        F.max("called_for").alias("called_for"),
        F.min(F.when(sent, F.col("sent_at"))).alias("first_sent_at"),
        F.count("tried").alias("n_tries"),
        F.count_if(sent).alias("n_sent"),
    )
    return per.where("called_for").select(
        *notice, "at", (F.col("n_sent") > 0).alias("sent"), "first_sent_at", "n_tries", "n_sent"
    )


def unfinished_runs(events: DataFrame, runs: DataFrame, task: str = LOAD_TASK) -> DataFrame:
    """Runs without an outcome notice, with their last event and event count."""
    e = distinct_events(events)
    last = e.groupBy("run_id").agg(
        _last(F.struct(F.col("task_id").alias("last_task"), F.col("state").alias("last_state"))).alias("last"),
        F.count(F.lit(1)).alias("n_events"),
    )
    decided = run_outcomes(events, task).select("run_id")
    return (
        runs.select("run_id", "dag_id", "logical_date")
        .join(decided, "run_id", "left_anti")
        .join(last, "run_id", "left")
        .select("run_id", "dag_id", "logical_date", "last.last_task", "last.last_state",
                F.coalesce("n_events", F.lit(0)).alias("n_events"))
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Events present in more than one row, with their number of copies."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.first("run_id").alias("run_id"),
            F.first("task_id").alias("task_id"),
            F.first("state").alias("state"),
        )
        .where(F.col("n_copies") > 1)
        .select("event_id", "run_id", "task_id", "state", "n_copies")
    )


def late_events(events: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Distinct events received more than ``lag_seconds`` after they were logged."""
    e = distinct_events(events)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("received_at"))
    return e.where(lag_us > F.lit(lag_seconds * 1_000_000)).select(
        "event_id", "run_id", "task_id", "state", F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")
    )


def daily_run_summary(events: DataFrame, runs: DataFrame, task: str = LOAD_TASK) -> DataFrame:
    """Per workflow and day: runs, successes, failures, open runs and retry alerts."""
    outcomes = run_outcomes(events, task).select("run_id", "outcome")
    retries = retry_alerts(events).groupBy("run_id").agg(F.count(F.lit(1)).alias("_retries"))
    per_run = (
        runs.select("run_id", "dag_id", "logical_date")
        .join(outcomes, "run_id", "left")
        .join(retries, "run_id", "left")
    )
    return (
        per_run.groupBy("dag_id", "logical_date")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_if(F.col("outcome") == "success").alias("n_success"),
            F.count_if(F.col("outcome") == "failure").alias("n_failure"),
            F.coalesce(F.sum("_retries"), F.lit(0)).cast("bigint").alias("n_retry_alerts"),
        )
        .withColumn("n_open", F.col("n_runs") - F.col("n_success") - F.col("n_failure"))
        .select("dag_id", "logical_date", "n_runs", "n_success", "n_failure", "n_open", "n_retry_alerts")
    )


def retry_budget_exhausted(events: DataFrame) -> DataFrame:
    """Tasks whose final state is ``failed``, with the try number and the sorted
    distinct error messages of the pair."""
    e = distinct_events(events)
    return (
        e.groupBy("run_id", "task_id")
        .agg(
            _last(F.struct("state", "try_number")).alias("last"),
            F.array_sort(F.collect_set("message")).alias("messages"),
        )
        .where(F.col("last.state") == "failed")
        .select("run_id", "task_id", F.col("last.try_number").alias("tries"), "messages")
    )
