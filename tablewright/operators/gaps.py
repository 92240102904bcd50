"""Stretches of days on which a daily job did not do its work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_gaps(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per workflow, the longest stretches of days without a successful load.

    ``runs`` has ``run_id, dag_id, logical_date`` and ``outcomes`` has ``run_id,
    outcome``. A workflow spans all days from its first to its last run. A day
    counts as loaded if any run for it succeeded, whatever started that run.

    Runs are added up by day first. What a task then sees of a workflow is one
    row for each day of its calendar, however many runs there were."""
    day = F.to_date("logical_date").alias("day")
    ended = runs.select("run_id", "dag_id", day).join(outcomes.select("run_id", "outcome"), "run_id", "left")
    days = ended.groupBy("dag_id", "day").agg(
        F.count("*").alias("runs"), F.count_if(F.col("outcome") == "failure").alias("failed"), F.count_if(F.col("outcome") == "success").alias("loaded")
    )
    span = days.groupBy("dag_id").agg(F.sequence(F.min("day"), F.max("day")).alias("calendar"))
    calendar = span.select("dag_id", F.explode("calendar").alias("day")).join(days, ["dag_id", "day"], "left")
    calendar = calendar.fillna(0, ["runs", "failed", "loaded"])
    # Days between the same two loaded days share the number of loaded days before them.
    so_far = Window.partitionBy("dag_id").orderBy("day")
    calendar = calendar.withColumn("stretch", F.count_if(F.col("loaded") > 0).over(so_far))
    return (
        calendar.where("loaded = 0")
        .groupBy("dag_id", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("runs").alias("n_runs"),
            F.sum("failed").alias("n_failed"),
        )
        .drop("stretch")
    )
