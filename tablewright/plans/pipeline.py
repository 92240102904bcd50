"""The daily run as one job: extract, enrich, audit, conform and upsert.

Pages are parsed once; the compact per-snapshot extract is materialised and
both extractions read it.  The enriched rows are materialised too, because the
audit, the quarantine and the load all read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import alerts as A
from tablewright.operators import relational as R
from tablewright.operators import staging as S
from tablewright.plans import enrichment as E
from tablewright.plans import extraction as X
from tablewright.plans import worldcup as W
from tablewright.plans.workspace import materialize
from tablewright.sinks import warehouse
from tablewright.sources.stage_files import read_stage_files

_STAGE_HEADER = {v: k for k, v in W.STAGE_NAMES.items()}


def standings_stage_view(rows: DataFrame) -> DataFrame:
    """Standings rows under the stage-file header names."""
    cols = list(W.STANDINGS_COLUMNS) + ["edition"]
    return rows.select(*[F.col(c).alias(_STAGE_HEADER[c]) for c in cols])


def enriched_stage_view(rows: DataFrame) -> DataFrame:
    """Enriched rows under the stage-file header names."""
    return rows.select(*[F.col(c).alias(_STAGE_HEADER[c]) for c in W.ENRICHED_COLUMNS])


def load_batch(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of the staged enriched files.

    Accepted rows have every value readable and fit the warehouse widths; they
    carry a NULL ``fetched_at``.  Rejected rows keep their file and record number.

    The typed batch is computed once and stored: the rejects, the upsert's
    batch keys, its touched editions and its merged rows all read it."""
    accepted, rejected = judged_loads(records)
    return accepted.drop("file_path"), rejected


def judged_loads(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`load_batch`, the accepted ones with the ``file_path`` they come from."""
    b = materialize(S.enriched_batch(records), name="load_batch")
    ok = F.col("_complete") & E.fits_widths()
    accepted = b.where(ok).select(
        "file_path", *W.ENRICHED_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("fetched_at")
    )
    rejected = b.where(~ok).select(
        "file_path",
        "record_no",
        F.when(~F.col("_complete"), F.lit("missing_or_type")).otherwise(F.lit("width")).alias("reason"),
    )
    return accepted, rejected


def rebuild_table(spark: SparkSession, lines: DataFrame, path: str, rejects: str) -> DataFrame:
    """Build the warehouse table at the new location ``path`` from all staged loads, and return it.

    The result is what upserting the loads one after another would leave, in the
    order they were written (then by path): of each key, the rows of the last load that
    has it. That load is the greatest in one aggregate, so the table is written once,
    however many loads there were. Refused records go to ``rejects`` and displace nothing."""
    if warehouse.read_table(spark, path, W.TARGET_DDL) is not None:
        raise ValueError(f"there is a table at {path} already")
    warehouse.ensure_table(spark, path, W.TARGET_DDL, ("edition",))
    accepted, rejected = judged_loads(read_stage_files(lines, (S.ENRICHED_FILE,)))
    rejected.write.parquet(rejects)
    written = lines.groupBy("file_path").agg(F.max("written_at").alias("written_at"))
    keys = list(W.TARGET_KEYS)
    # Each load's keys, once: narrow rows decide, and the full ones are joined by key and file.
    holders = accepted.select(*keys, "file_path").distinct().join(written, "file_path")
    last = holders.groupBy(*keys).agg(F.max(F.struct("written_at", "file_path")).alias("load"))
    last = last.select(*keys, F.col("load.file_path").alias("file_path"))
    rows = accepted.join(last, [*keys, "file_path"], "left_semi").select(*W.TARGET_COLUMNS)
    rows.hint("rebalance", "edition").write.mode("append").partitionBy("edition").parquet(path)
    return spark.read.parquet(path).select(*W.TARGET_COLUMNS)


def run_etl_job(
    spark: SparkSession,
    snapshots: DataFrame,
    target_path: str,
    events: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run the whole flow against the warehouse table at ``target_path`` and return it.

    Fails before writing anything when either extraction yields no rows."""
    return load_run(spark, run_rows(spark, snapshots), target_path, events, out)


def run_rows(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """The enriched rows of one run, stored; an error when either extraction yields none."""
    ex = materialize(X.page_extracts(snapshots), spark, "page_extracts")
    if X.extract_standings(ex).isEmpty():
        raise ValueError("no standings rows were extracted")
    if X.extract_ranking(ex).isEmpty():
        raise ValueError("no ranking rows were extracted")
    return materialize(E.enriched_rows(X.current_standings_rows(ex), X.ranking_latest(ex)), spark, "enriched")


def load_run(
    spark: SparkSession, rows: DataFrame, target_path: str, events: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Write a run's audit, rejects and notices, upsert its rows and return the table."""
    if out:
        R.duplicate_audit(rows.select(*W.ENRICHED_COLUMNS)).write.parquet(f"{out}/audit")
        E.width_violations(rows).write.parquet(f"{out}/rejects")
        if events is not None:
            A.notification_outbox(events).write.parquet(f"{out}/outbox")
    batch = E.conform_rows(rows)
    return warehouse.upsert_table(spark, batch, target_path, W.TARGET_DDL, W.TARGET_KEYS, ("edition",))
