"""What group results say when they are taken together: their errors, conflicts and sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import number_rows
from tablewright.plans import worldcup as W

_RESULTS = W.STANDINGS_INT_COLUMNS


def _row_errors() -> dict[str, Column]:
    """Rules that a row breaks by itself. A rule is NULL, and so not broken, where a value it needs is missing."""
    n = {c: F.col(c).cast("bigint") for c in _RESULTS}
    difference = F.when(F.col("goal_diff").rlike(r"^[+\-−]?[0-9]+$"), F.replace("goal_diff", F.lit("−"), F.lit("-")).try_cast("decimal(38,0)"))
    goals = n["goals_for"] - n["goals_against"]
    return {
        "played": n["played"] != n["won"] + n["drawn"] + n["lost"],
        # A win has been worth two points and three.
        "points": (n["points"] != 3 * n["won"] + n["drawn"]) & (n["points"] != 2 * n["won"] + n["drawn"]),
        "goal_diff": F.when(F.col("goal_diff").isNotNull() & goals.isNotNull(), F.coalesce(difference != goals, F.lit(True))),
    }


def standings_errors(standings: DataFrame) -> DataFrame:
    """One row for each rule that a current standings row, or a whole table, breaks.

    The teams of a table only meet each other, so as many matches are won as lost, and as
    many goals scored as conceded. These rules need every row's values; their
    rows have no ``row_idx`` and no ``team``."""
    broken = F.array(*[F.when(error, F.lit(rule)) for rule, error in _row_errors().items()])
    rule = F.explode(F.array_compact(broken)).alias("rule")
    rows = standings.select("url", "snapshot_id", "table_idx", "row_idx", rule, "team", "edition")

    def uneven(one: str, other: str) -> Column:
        known = F.bool_and(F.col(one).isNotNull() & F.col(other).isNotNull())
        return known & (F.sum(F.col(one).cast("bigint")) != F.sum(F.col(other).cast("bigint")))

    sums = standings.groupBy("url", "snapshot_id", "table_idx", "edition").agg(
        F.array_compact(
            F.array(F.when(uneven("won", "lost"), F.lit("won")), F.when(uneven("goals_for", "goals_against"), F.lit("goals")))
        ).alias("rules")
    )
    tables = sums.select(
        "url", "snapshot_id", "table_idx", F.lit(None).cast("int").alias("row_idx"), F.explode("rules").alias("rule"),
        F.lit(None).cast("string").alias("team"), "edition",
    )
    return rows.unionByName(tables)


def mirror_conflicts(standings: DataFrame) -> DataFrame:
    """Every version of the results of a team whose pages about one edition don't all show the same.

    ``n_pages`` pages show the version, of ``of_pages`` that show the team at all. A
    team that each page lists twice, as with two group rounds, is no conflict."""
    known = standings.where("team is not null")
    versions = known.groupBy("team", "edition", *_RESULTS).agg(
        F.count_distinct("url").alias("n_pages"), F.max("fetched_at").alias("last_fetched_at")
    )
    teams = known.groupBy("team", "edition").agg(F.count_distinct("url").alias("of_pages"))
    partly = versions.groupBy("team", "edition").agg(F.min("n_pages").alias("least"))
    torn = teams.join(partly, ["team", "edition"]).where("least < of_pages").drop("least")
    return versions.join(torn, ["team", "edition"]).select("team", "edition", *_RESULTS, "n_pages", "of_pages", "last_fetched_at")


def all_time_table(target: DataFrame) -> DataFrame:
    """Each team's results summed over all editions, best first by points, goal difference and goals.

    Rows that differ in nothing but other columns count once. Teams equal in all three
    share a place, and the places after them stay empty. The teams are put in
    order by a range-partitioned sort, so no task holds them all."""
    rows = target.select("team", "edition", *_RESULTS).distinct()
    teams = rows.groupBy("team").agg(
        F.count_distinct("edition").alias("editions"), *[F.sum(F.col(c).cast("bigint")).alias(c) for c in _RESULTS]
    )
    merit = {"points": F.col("points"), "difference": F.col("goals_for") - F.col("goals_against"), "goals_for": F.col("goals_for")}
    numbered = number_rows(teams.withColumn("difference", merit["difference"]), [F.desc(c) for c in merit])
    places = numbered.groupBy(*merit).agg(F.min("pos").alias("place"))
    return numbered.join(places, list(merit)).select("place", "team", "editions", *_RESULTS)
