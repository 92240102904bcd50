"""Errors, conflicts and sums of made-up group results."""

import datetime as dt

from tablewright.plans.results import all_time_table, mirror_conflicts, standings_errors

SCHEMA = (
    "url string, snapshot_id long, fetched_at timestamp_ntz, table_idx int, row_idx int, team string, points int, played int, "
    "won int, drawn int, lost int, goals_for int, goals_against int, goal_diff string, edition int"
)
T0 = dt.datetime(2024, 5, 1)


def standing(url, row, team, results, goal_diff="0", table=0, day=0):
    return (url, 7, T0 + dt.timedelta(days=day), table, row, team, *results, goal_diff, 1990)


def test_rules_that_rows_and_tables_break(spark):
    rows = [
        standing("a", 0, "fine", (7, 3, 2, 1, 0, 5, 2), "+3"),
        standing("a", 1, "old points", (2, 3, 1, 0, 2, 3, 4), "−1"),
        standing("a", 2, "wrong", (9, 4, 0, 1, 1, 1, 3), ""),
        standing("b", 0, "uneven", (3, 1, 1, 0, 0, 2, 0), "2", table=1),
        standing("c", 0, "unknown", (3, None, 1, 0, None, 2, 0), None),
        standing("c", 1, None, (3, 1, 1, 0, 0, 0, 0), "x", table=0),
    ]
    found = {(r.url, r.table_idx, r.row_idx, r.rule, r.team) for r in standings_errors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("a", 0, 2, "played", "wrong"), ("a", 0, 2, "points", "wrong"), ("a", 0, 2, "goal_diff", "wrong"),
        ("b", 1, None, "won", None), ("b", 1, None, "goals", None),
        ("c", 0, 1, "goal_diff", None), ("c", 0, None, "goals", None),
    }


def test_pages_that_disagree_about_a_team(spark):
    first, second = (3, 1, 1, 0, 0, 2, 0), (0, 1, 0, 0, 1, 0, 2)
    rows = [standing(url, i, "two rounds", r) for url in "ab" for i, r in enumerate((first, second))]
    rows += [standing("a", 2, "torn", first), standing("a", 3, "torn", first), standing("b", 2, "torn", second, day=2), standing("c", 2, "torn", second)]
    rows += [standing("a", 4, "part", first), standing("b", 4, "part", first), standing("b", 5, "part", (None, *second[1:])), standing("a", 6, None, first)]
    found = {(r.team, r.points, r.n_pages, r.of_pages, (r.last_fetched_at - T0).days) for r in mirror_conflicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("torn", 3, 1, 3, 0), ("torn", 0, 2, 3, 2), ("part", 3, 2, 2, 0), ("part", None, 1, 2, 0)}


def test_equal_teams_share_a_place(spark):
    rows = [
        ("a", 1990, 6, 3, 2, 0, 1, 5, 3, "x"), ("a", 1990, 6, 3, 2, 0, 1, 5, 3, "y"), ("a", 1990, 3, 3, 1, 0, 2, 1, 3, "x"),
        ("b", 1994, 9, 6, 3, 0, 3, 6, 6, "x"), ("c", 1994, 9, 6, 3, 0, 3, 7, 7, "x"), ("d", 1998, 1, 3, 0, 1, 2, 0, 9, "x"),
    ]
    schema = "team string, edition int, points int, played int, won int, drawn int, lost int, goals_for int, goals_against int, continent string"
    found = {r.team: (r.place, r.editions, r.points, r.goals_for) for r in all_time_table(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"c": (1, 1, 9, 7), "a": (2, 1, 9, 6), "b": (2, 1, 9, 6), "d": (4, 1, 1, 0)}
