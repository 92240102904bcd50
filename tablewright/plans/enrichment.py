"""Enrichment of current standings with the current ranking, and its audits.

``standings`` is :func:`tablewright.plans.extraction.current_standings_rows` and
``ranking`` is :func:`tablewright.plans.extraction.ranking_latest`: one version
of each tournament page and one ranking snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.cells import clean_cell
from tablewright.operators import relational as R
from tablewright.operators.asof import asof_versions
from tablewright.plans import worldcup as W

_RANKING_SIDE = ("team", "rank_position", "movement", "continent", "confederation", "rank_points")
_STANDINGS_SIDE = ("url", "fetched_at") + W.ENRICHED_COLUMNS[:10]


def _joined(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    right = ranking.select(*_RANKING_SIDE).withColumn("_matched", F.lit(True))
    return R.left_enrich(standings.select(*_STANDINGS_SIDE), right, "team")


def left_enrich(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    """Every current standings row with the ranking columns of each ranking row
    carrying exactly the same team text; rows without one keep NULLs."""
    cols = ["url"] + list(W.ENRICHED_COLUMNS[:10]) + ["rank_position", "movement", "continent", "confederation", "rank_points"]
    return _joined(standings, ranking).select(*cols)


def complete(cols=W.ENRICHED_COLUMNS, doubles=("rank_position", "rank_points")) -> F.Column:
    """True when no column is NULL and no double is NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in doubles:
        cond = cond & ~F.isnan(c)
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Project to the fourteen output columns, then keep rows with every value.

    ``movement`` is gone before the check, so it drops nothing.  Written as
    explicit NOT NULL filters, the check lets the optimizer turn a preceding
    left join into an inner join."""
    return df.select(*W.ENRICHED_COLUMNS).where(complete())


def enriched_rows(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    """Complete enriched rows with the standings snapshot's ``fetched_at``, unordered."""
    j = _joined(standings, ranking)
    return j.select(*W.ENRICHED_COLUMNS, "fetched_at").where(complete())


def enrich_asof(rows: DataFrame, ranking: DataFrame) -> DataFrame:
    """Standings ``rows`` (with ``snapshot_id, fetched_at``) joined by exact team
    name to the ranking snapshot that was newest at each row's ``fetched_at``;
    rows left with a missing value are dropped.  ``ranking`` holds the typed
    rows of any number of ranking snapshots (``snapshot_id, fetched_at, team``
    and the ranking columns)."""
    asof = asof_versions(rows.select("snapshot_id", "fetched_at"), ranking.select("snapshot_id", "fetched_at"))
    r = ranking.select(
        F.col("snapshot_id").alias("asof_id"), "team", "rank_position", "continent", "confederation", "rank_points"
    )
    j = rows.join(asof.select("snapshot_id", "asof_id"), "snapshot_id").join(r, ["asof_id", "team"])
    return j.select(*W.ENRICHED_COLUMNS, "fetched_at").where(complete())


def enrich_standings(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    """Complete rows, best rank first (ties by team, then edition)."""
    rows = enriched_rows(standings, ranking).select(*W.ENRICHED_COLUMNS)
    return R.sort_rows(rows, "rank_position", ("team", "edition"))


def _norm(col) -> F.Column:
    return F.lower(clean_cell(col))


def unranked_teams(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    """Standings rows whose team text equals no ranking team, with
    ``near_match`` when one equals it after case folding and space cleanup."""
    teams = ranking.select("team").where(F.col("team").isNotNull()).distinct()
    near = teams.select(_norm("team").alias("_norm")).distinct().withColumn("near_match", F.lit(True))
    lost = standings.join(teams, "team", "left_anti")
    return (
        lost.withColumn("_norm", _norm("team"))
        .join(near, "_norm", "left")
        .select("url", "team", "edition", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def case_only_matches(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    """Distinct pairs of standings and ranking team names that differ but are
    equal after lower-casing and space cleanup, with the standings row count."""
    s = standings.groupBy("team").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_norm", _norm("team"))
    r = ranking.select(F.col("team").alias("ranking_team")).where(F.col("ranking_team").isNotNull()).distinct()
    r = r.withColumn("_norm", _norm("ranking_team"))
    return (
        s.join(r, "_norm")
        .where(F.col("team") != F.col("ranking_team"))
        .select(F.col("team").alias("standings_team"), "ranking_team", "n_rows")
    )


def incomplete_rows(standings: DataFrame, ranking: DataFrame) -> DataFrame:
    """Matched rows that only a missing value drops, listing the missing columns."""
    j = _joined(standings, ranking).where(F.col("_matched"))
    flags = []
    for c in W.ENRICHED_COLUMNS:
        missing = F.col(c).isNull()
        if c in ("rank_position", "rank_points"):
            missing = missing | F.isnan(c)
        flags.append(F.when(missing, F.lit(c)))
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return j.select("url", "team", "edition", names.alias("missing")).where(F.size("missing") > 0)


def width_violations(df: DataFrame, widths=W.TARGET_WIDTHS) -> DataFrame:
    """One row per row and text column whose UTF-8 length exceeds its width."""
    checks = F.array(
        *[F.struct(F.lit(c).alias("column"), F.octet_length(c).cast("int").alias("n_bytes"), F.lit(n).alias("limit")) for c, n in widths]
    )
    over = F.filter(checks, lambda x: x["n_bytes"] > x["limit"])
    return df.select("team", "edition", F.explode(over).alias("v")).select("team", "edition", "v.column", "v.n_bytes")


def fits_widths(widths=W.TARGET_WIDTHS) -> F.Column:
    cond = F.lit(True)
    for c, n in widths:
        cond = cond & (F.coalesce(F.octet_length(c), F.lit(0)) <= n)
    return cond


_TARGET_TYPES = (
    ("team", "string"), ("points", "int"), ("played", "int"), ("won", "int"), ("drawn", "int"),
    ("lost", "int"), ("goals_for", "int"), ("goals_against", "int"), ("goal_diff", "string"),
    ("edition", "int"), ("rank_position", "double"), ("continent", "string"),
    ("confederation", "string"), ("rank_points", "double"), ("fetched_at", "timestamp_ntz"),
)


def conform_rows(df: DataFrame) -> DataFrame:
    """Rows that fit the warehouse widths, cast to the warehouse column types."""
    return df.where(fits_widths()).select(*[F.col(c).cast(t).alias(c) for c, t in _TARGET_TYPES])
