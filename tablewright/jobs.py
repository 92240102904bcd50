"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per name (``page_snapshots.parquet``,
``task_events.parquet``, ``dag_runs.parquet``, ``stage_lines.parquet``,
``group_target.parquet``).  Every job returns a DataFrame; jobs that have
outputs of their own (stage files, rejects, the warehouse table) write them to
a fresh folder under the session's shared work folder (see
:mod:`tablewright.plans.workspace`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import alerts as A
from tablewright.operators import gaps
from tablewright.operators.agreement import rank_agreement
from tablewright.operators.fidelity import table_fidelity
from tablewright.operators import relational as R
from tablewright.operators import staging as S
from tablewright.operators.nearest_names import nearest_names
from tablewright.operators.webtables import explode_tables, header_signatures as _signatures, parse_pages
from tablewright.plans import enrichment as E
from tablewright.plans import extraction as X
from tablewright.plans import history as H
from tablewright.plans import results
from tablewright.plans import worldcup as W
from tablewright.plans.pipeline import (
    enriched_stage_view,
    load_batch,
    load_run,
    rebuild_table,
    run_etl_job,
    run_rows,
    standings_stage_view,
)
from tablewright.plans.reconciliation import load_reconciliation as _load_reconciliation
from tablewright.plans.workspace import materialize, run_dir
from tablewright.sinks import delimited, jdbc, warehouse
from tablewright.sources import pages as P
from tablewright.sources.stage_files import read_stage_files as _read_stage_files
from tablewright.sources.stage_files import truncated_files as _truncated_files


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _snapshots(spark, folder):
    return table(spark, folder, "page_snapshots")


def _extracts(spark, folder, keep: bool = False):
    ex = X.page_extracts(_snapshots(spark, folder))
    return materialize(ex, spark, "page_extracts") if keep else ex


def _current(spark, folder):
    """Current standings and ranking from one parse of the corpus."""
    ex = _extracts(spark, folder, keep=True)
    return X.current_standings_rows(ex), X.ranking_latest(ex)


def _events(spark, folder):
    return table(spark, folder, "task_events")


def _records(spark, folder, *kinds):
    return _read_stage_files(table(spark, folder, "stage_lines"), kinds)


def _target(spark, folder):
    return table(spark, folder, "group_target")


# -- page snapshots ------------------------------------------------------------

def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.scan_pages(_snapshots(spark, folder))


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_snapshots(_snapshots(spark, folder))


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    return P.fetch_failures(_snapshots(spark, folder))


def late_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_snapshots(_snapshots(spark, folder))


def extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    pages = P.usable(_snapshots(spark, folder)).select("snapshot_id", "html")
    return explode_tables(parse_pages(pages)).select(
        "snapshot_id", "table_idx", "header", "header_depth", "rows", "texts"
    )


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    pages = P.usable(_snapshots(spark, folder)).select("snapshot_id", "html")
    return parse_pages(pages).select("snapshot_id", "title")


def html_table_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    """Per table of every usable snapshot, where its cell text differs from
    what a reader of the page sees (see :mod:`tablewright.operators.fidelity`)."""
    pages = P.usable(_snapshots(spark, folder)).select("snapshot_id", "html")
    return table_fidelity(parse_pages(pages))


def header_signatures(spark: SparkSession, folder: str) -> DataFrame:
    pages = P.usable(_snapshots(spark, folder)).select("snapshot_id", "url", "html")
    return _signatures(explode_tables(parse_pages(pages)))


def _tables(spark, folder):
    pages = P.usable(_snapshots(spark, folder)).select("snapshot_id", "html")
    return explode_tables(parse_pages(pages))


def tables_matching(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return t.where(F.exists("texts", lambda x: x.rlike(W.STANDINGS_PATTERN))).select("snapshot_id", "table_idx")


def tables_with_header(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    target = F.array(*[F.lit(h) for h in W.STANDINGS_HEADER])
    return t.where((F.col("header_depth") == 1) & (F.col("header") == target)).select(
        "snapshot_id", "table_idx", F.size("rows").cast("int").alias("n_rows")
    )


def table_rows(spark: SparkSession, folder: str) -> DataFrame:
    ex = _extracts(spark, folder)
    t = ex.select("snapshot_id", F.explode("standings").alias("t"))
    r = t.select("snapshot_id", F.col("t.table_idx").alias("table_idx"), F.posexplode("t.rows").alias("row_idx", "cells"))
    return r.select(
        "snapshot_id", "table_idx", F.col("row_idx").cast("int").alias("row_idx"),
        *[F.get(F.col("cells"), i).alias(f"c{i}") for i in range(9)],
    )


def first_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.first_table(_extracts(spark, folder))


def page_editions(spark: SparkSession, folder: str) -> DataFrame:
    return X.page_editions(_extracts(spark, folder))


def title_failures(spark: SparkSession, folder: str) -> DataFrame:
    return X.title_failures(_extracts(spark, folder))


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return X.extraction_coverage(_extracts(spark, folder))


def ranking_missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return X.ranking_missing_pages(_extracts(spark, folder))


def parse_ranking_points(spark: SparkSession, folder: str) -> DataFrame:
    return X.parse_ranking_points(_extracts(spark, folder))


def extract_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Standings rows; writes the rejects and the ``;``-separated standings stage file."""
    ex = _extracts(spark, folder, keep=True)
    out = run_dir(spark, "extract_standings")
    X.title_failures(ex).write.parquet(f"{out}/rejects")
    rows = materialize(X.extract_standings(ex), spark, "standings")
    delimited.write_delimited(standings_stage_view(rows), f"{out}/standings.csv")
    return rows


def extract_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking rows; writes the ``;``-separated ranking stage file."""
    rows = materialize(X.extract_ranking(_extracts(spark, folder)), spark, "ranking")
    out = run_dir(spark, "extract_ranking")
    staged = rows.select(*[F.col(c).alias(h) for c, h in zip(W.RANKING_COLUMNS, W.RANKING_HEADER)])
    delimited.write_delimited(staged, f"{out}/ranking.csv")
    return rows


def standings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched version of each team's standings row, paired with the one before."""
    return H.standings_history(X.extract_standings(_extracts(spark, folder)))


def ranking_latest(spark: SparkSession, folder: str) -> DataFrame:
    return X.ranking_latest(_extracts(spark, folder))


def standings_current(spark: SparkSession, folder: str) -> DataFrame:
    return X.standings_current(_extracts(spark, folder))


def standings_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Current standings that contradict themselves, by the rule they break."""
    return results.standings_errors(materialize(X.standings_current(_extracts(spark, folder)), spark, "standings"))


def mirror_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Teams for which pages about one edition show different results, of which a load would keep all."""
    return results.mirror_conflicts(materialize(X.current_standings_rows(_extracts(spark, folder)), spark, "standings"))


# -- enrichment -----------------------------------------------------------------

def left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return E.left_enrich(*_current(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return E.drop_incomplete(E.left_enrich(*_current(spark, folder)))


def enrich_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows ordered by rank; writes the duplicate audit and the enriched stage file."""
    rows = materialize(E.enrich_standings(*_current(spark, folder)), spark, "enriched")
    out = run_dir(spark, "enrich_standings")
    R.duplicate_audit(rows).write.parquet(f"{out}/audit")
    delimited.write_delimited(enriched_stage_view(rows), f"{out}/enriched.csv")
    return R.sort_rows(rows, "rank_position", ("team", "edition"))


def ranking_asof_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every standings row of every snapshot, enriched with the ranking that was
    newest when its page was fetched (complete rows only)."""
    ex = _extracts(spark, folder, keep=True)
    return E.enrich_asof(X.extract_standings(ex), X.extract_ranking(ex))


def unranked_teams(spark: SparkSession, folder: str) -> DataFrame:
    return E.unranked_teams(*_current(spark, folder))


def ranking_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each team that the ranking lacks, the most similar name there and how many rows it would mend."""
    standings, ranking = (materialize(df, spark, "teams") for df in _current(spark, folder))
    lost = E.unranked_teams(standings, ranking).where("team is not null").groupBy("team").agg(F.count("*").alias("n_rows"))
    found = nearest_names(lost.select(F.col("team").alias("name")), ranking.select(F.col("team").alias("name")))
    return found.join(lost, found["name"] == lost["team"]).select(
        F.col("name").alias("standings_team"), F.col("nearest").alias("ranking_team"), "distance", "n_rows"
    )


def case_only_matches(spark: SparkSession, folder: str) -> DataFrame:
    return E.case_only_matches(*_current(spark, folder))


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return E.incomplete_rows(*_current(spark, folder))


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Over-wide rows of the enrichment; also writes them to a quarantine folder."""
    rows = E.enriched_rows(*_current(spark, folder))
    bad = materialize(E.width_violations(rows), spark, "width_violations")
    return bad


def conform_rows(spark: SparkSession, folder: str) -> DataFrame:
    return E.conform_rows(E.enriched_rows(*_current(spark, folder)))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: a copy of the warehouse table is upserted with the enriched pages."""
    target_path = f"{run_dir(spark, 'run_etl')}/target"
    warehouse.append_table(spark, _target(spark, folder), target_path, ("edition",))
    return run_etl_job(
        spark,
        _snapshots(spark, folder),
        target_path,
        events=_events(spark, folder),
        out=run_dir(spark, "run_etl_outputs"),
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily run into a copy of the warehouse table, then count per edition
    which of its rows the stored table holds, lacks or holds with other values."""
    path = f"{run_dir(spark, 'load_reconciliation')}/target"
    warehouse.append_table(spark, _target(spark, folder), path, ("edition",))
    rows = run_rows(spark, _snapshots(spark, folder))
    return _load_reconciliation(rows, load_run(spark, rows, path))


# -- warehouse table ------------------------------------------------------------

def sort_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = _target(spark, folder).select("team", "edition", "rank_position")
    order = [F.asc_nulls_last("rank_position"), F.asc("team"), F.asc("edition")]
    return R.number_rows(t, order).select("pos", "team", "edition", "rank_position")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_rows(_target(spark, folder))


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_audit(_target(spark, folder))


def duplicate_audit_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_audit_approx(_target(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_groups(_target(spark, folder), ("team", "edition", "points", "rank_position", "fetched_at"))


def target_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return R.key_conflicts(_target(spark, folder), W.TARGET_KEYS)


def ensure_target(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the warehouse table to a new location, then ensure the table there (twice)."""
    path = f"{run_dir(spark, 'ensure_target')}/target"
    warehouse.append_table(spark, _target(spark, folder), path, ("edition",))
    warehouse.ensure_table(spark, path, W.TARGET_DDL, ("edition",))
    return warehouse.ensure_table(spark, path, W.TARGET_DDL, ("edition",)).select(*W.TARGET_COLUMNS)


def rebuild_target(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse table built anew from all staged loads, as after losing it."""
    out = run_dir(spark, "rebuild_target")
    return rebuild_table(spark, table(spark, folder, "stage_lines"), f"{out}/target", f"{out}/rejects")


def ranking_vs_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition, whether better-ranked teams won more points: 1 if always, -1 if the reverse holds."""
    rows = R.distinct_rows(_target(spark, folder)).where(~F.isnan("rank_position"))
    return rank_agreement(rows, "edition", "rank_position", "points")


def all_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """All teams by their results over all editions in the warehouse table."""
    return results.all_time_table(_target(spark, folder))


def write_clustered(spark: SparkSession, folder: str, buckets: int = 8) -> DataFrame:
    """Store the warehouse table by team; choose ``buckets`` so that a file fits in a task's memory."""
    out = run_dir(spark, "write_clustered")
    name = "clustered_" + out.rsplit("/", 1)[-1]
    return warehouse.write_clustered(
        _target(spark, folder), name, out, "team", ("team", "rank_position", "edition"), buckets=buckets
    ).select(*W.TARGET_COLUMNS)


# -- stage files ------------------------------------------------------------------

def read_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).drop("n_fields")


def truncated_files(spark: SparkSession, folder: str) -> DataFrame:
    return _truncated_files(table(spark, folder, "stage_lines"))


def stage_standings(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_standings(_records(spark, folder, S.STANDINGS_FILE))


def stage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_ranking(_records(spark, folder, S.RANKING_FILE))


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return S.null_tokens(_records(spark, folder))


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    return S.infer_types(_records(spark, folder))


def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every stage file, read with the type that its column's values call for."""
    return S.typed_cells(materialize(_records(spark, folder), spark, "stage_records"))


def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_cells(_records(spark, folder))


def stage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_rejects(_records(spark, folder, S.STANDINGS_FILE, S.ENRICHED_FILE))


def stage_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged standings rows as a delimited folder and read them back."""
    rows = S.stage_standings(_records(spark, folder, S.STANDINGS_FILE)).drop("file_path", "record_no")
    path = f"{run_dir(spark, 'stage_roundtrip')}/standings"
    delimited.write_delimited(rows, path)
    return delimited.read_delimited(spark, path, rows.schema)


def union_stages(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["team", *W.STANDINGS_INT_COLUMNS, "goal_diff", "edition"]
    staged = S.stage_standings(_records(spark, folder, S.STANDINGS_FILE)).select(F.lit("stage").alias("source"), *cols)
    pages = X.extract_standings(_extracts(spark, folder)).select(F.lit("pages").alias("source"), *cols)
    return R.union_all(staged, pages)


def _batch(spark, folder):
    accepted, _ = load_batch(_records(spark, folder, S.ENRICHED_FILE))
    return accepted


def merge_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return R.merge_by_key(_target(spark, folder), _batch(spark, folder), W.TARGET_KEYS)


def load_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged enriched files into a copy of the warehouse table."""
    out = run_dir(spark, "load_standings")
    path = f"{out}/target"
    warehouse.append_table(spark, _target(spark, folder), path, ("edition",))
    accepted, rejected = load_batch(_records(spark, folder, S.ENRICHED_FILE))
    rejected.write.parquet(f"{out}/rejects")
    return warehouse.upsert_table(spark, accepted, path, W.TARGET_DDL, W.TARGET_KEYS, ("edition",))


def upsert_target(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_dir(spark, 'upsert_target')}/target"
    warehouse.append_table(spark, _target(spark, folder), path, ("edition",))
    return warehouse.upsert_table(spark, _batch(spark, folder), path, W.TARGET_DDL, W.TARGET_KEYS, ("edition",))


def append_target(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_dir(spark, 'append_target')}/target"
    warehouse.append_table(spark, _target(spark, folder), path, ("edition",))
    return warehouse.append_table(spark, _batch(spark, folder), path, ("edition",)).select(*W.TARGET_COLUMNS)


_JDBC_TYPES = (
    "team VARCHAR(30), points INT, played INT, won INT, drawn INT, lost INT, goals_for INT, "
    "goals_against INT, goal_diff VARCHAR(5), edition INT, rank_position DOUBLE, continent VARCHAR(30), "
    "confederation VARCHAR(30), rank_points DOUBLE, fetched_at TIMESTAMP"
)


def upsert_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into a table of an in-process database that starts as the warehouse table."""
    name = run_dir(spark, "db").rsplit("/", 1)[-1]
    url = f"jdbc:derby:memory:tw{name};create=true"
    table_name = "WAREHOUSE.GROUP_STANDINGS"
    jdbc.ensure_jdbc_table(spark, url, table_name, _JDBC_TYPES, schema="WAREHOUSE")
    target = _target(spark, folder).select(*W.TARGET_COLUMNS)
    target.write.mode("append").jdbc(url, table_name, properties={})
    jdbc.upsert_jdbc(spark, _batch(spark, folder), url, table_name, W.TARGET_KEYS, column_types=_JDBC_TYPES)
    stored = spark.read.jdbc(url, table_name, properties={})
    return materialize(
        stored.select(*[F.col(c.upper()).alias(c) for c in W.TARGET_COLUMNS]).withColumn(
            "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
        ),
        spark,
        "jdbc_table",
    )


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    target = _target(spark, folder)
    batch = _batch(spark, folder)
    keys = list(W.TARGET_KEYS)
    tk = target.select(*keys).distinct().withColumn("_in_target", F.lit(True))
    bk = batch.select(*keys).distinct().withColumn("_in_batch", F.lit(True))
    t = target.select(*keys).join(bk, keys, "left").groupBy("edition").agg(
        F.count_if(F.col("_in_batch").isNull()).alias("kept"), F.count_if(F.col("_in_batch")).alias("replaced")
    )
    b = batch.select(*keys).join(tk, keys, "left").groupBy("edition").agg(
        F.count_if(F.col("_in_target").isNull()).alias("inserted"), F.count_if(F.col("_in_target")).alias("updated")
    )
    j = t.join(b, "edition", "full")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("kept", "replaced", "inserted", "updated")]
    j = j.select("edition", *z)
    return j.withColumn("total_after", F.col("kept") + F.col("inserted") + F.col("updated"))


# -- run log --------------------------------------------------------------------

def task_final_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.task_final_states(_events(spark, folder))


def task_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return A.task_attempts(_events(spark, folder))


def retry_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return A.retry_alerts(_events(spark, folder))


def load_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return A.load_failure_alerts(_events(spark, folder))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return A.run_outcomes(_events(spark, folder))


def notification_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return A.notification_outbox(_events(spark, folder))


def outbox_delivery_state(spark: SparkSession, folder: str) -> DataFrame:
    """For every notice the run log calls for, whether its mail was sent."""
    return A.delivery_state(A.notification_outbox(_events(spark, folder)), table(spark, folder, "notice_deliveries"))


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    return A.unfinished_runs(_events(spark, folder), table(spark, folder, "dag_runs"))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_events(_events(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_events(_events(spark, folder))


def load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days that no run loaded, as ranges to run again."""
    return gaps.load_gaps(table(spark, folder, "dag_runs"), A.run_outcomes(_events(spark, folder)))


def daily_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_run_summary(_events(spark, folder), table(spark, folder, "dag_runs"))


def retry_budget_exhausted(spark: SparkSession, folder: str) -> DataFrame:
    return A.retry_budget_exhausted(_events(spark, folder))
