"""How each standings row changed from one fetch of its page to the next.

A version of a key ``(team, edition)`` is what one snapshot says about it (its
first row there, by table and row position, when a snapshot holds the key more
than once).  Versions are ordered by ``fetched_at``, then ``snapshot_id``; each
is paired with the one before it and flagged when any number or the goal
difference differs.

The previous version comes from a running maximum of ``(fetched_at,
snapshot_id)`` over a global sort (see
:func:`tablewright.operators.prefix.running_max_before`), not from a ``lag``
window over the whole key, so a team fetched very often still spreads over
many tasks; the pairing is then a join on the previous snapshot's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.prefix import running_max_before
from tablewright.plans import worldcup as W

_STATS = (*W.STANDINGS_INT_COLUMNS, "goal_diff")
_KEYS = ("team", "edition")


def standings_versions(standings: DataFrame) -> DataFrame:
    """One row per ``(team, edition, snapshot_id)``: the key's first row in that snapshot."""
    first = F.min_by(
        F.struct("fetched_at", *_STATS), F.struct("table_idx", "row_idx")
    )
    return (
        standings.groupBy(*_KEYS, "snapshot_id")
        .agg(first.alias("v"), F.count(F.lit(1)).alias("n_rows"))
        .select(*_KEYS, "snapshot_id", "v.*", "n_rows")
    )


def standings_history(standings: DataFrame) -> DataFrame:
    """Every version of every key with the previous version's id, time and
    points, and ``changed`` (true for a key's first version)."""
    v = standings_versions(standings).withColumn("_key", F.struct(*_KEYS))
    v = v.withColumn("_version", F.struct("fetched_at", "snapshot_id"))
    v = running_max_before(v, "_key", "fetched_at", "_version", "_prev", tiebreak="snapshot_id")
    prev = v.select(
        *[F.col(k).alias(f"_p_{k}") for k in _KEYS],
        F.col("snapshot_id").alias("prev_snapshot_id"),
        *[F.col(c).alias(f"_p_{c}") for c in _STATS],
    )
    on = [v[k].eqNullSafe(prev[f"_p_{k}"]) for k in _KEYS] + [v["_prev.snapshot_id"] == prev["prev_snapshot_id"]]
    j = v.join(prev, on, "left")
    same = F.lit(True)
    for c in _STATS:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    return j.select(
        *_KEYS,
        "snapshot_id",
        "fetched_at",
        *_STATS,
        "n_rows",
        F.col("_prev.snapshot_id").alias("prev_snapshot_id"),
        F.col("_prev.fetched_at").alias("prev_fetched_at"),
        F.col("_p_points").alias("prev_points"),
        (F.col("_prev").isNull() | ~same).alias("changed"),
    )
