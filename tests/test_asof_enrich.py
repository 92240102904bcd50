"""Enrichment with the ranking newest at each row's fetch time."""

import datetime as dt

from table_rows import rows

from tablewright.plans.enrichment import enrich_asof

T0 = dt.datetime(2024, 1, 1)
STD = (
    "snapshot_id long, fetched_at timestamp_ntz, team string, points int, played int, won int, drawn int, "
    "lost int, goals_for int, goals_against int, goal_diff string, edition int"
)
RANK = (
    "snapshot_id long, fetched_at timestamp_ntz, team string, rank_position double, continent string, "
    "confederation string, rank_points double"
)


def _h(h):
    return T0 + dt.timedelta(hours=h)


def test_each_row_meets_the_ranking_of_its_time(spark):
    # made-up rankings fetched at hours 10, 30 and 50
    ranking = spark.createDataFrame(
        [
            (100, _h(10), "Brasil", 1.0, "S", "C", 1800.0),
            (100, _h(10), "Chile", 5.0, "S", "C", 1500.0),
            (200, _h(30), "Brasil", 2.0, "S", "C", 1790.0),
            (300, _h(50), "Brasil", 3.0, "S", "C", 1780.0),
            (300, _h(50), "Chile", 4.0, "S", None, 1600.0),
        ],
        RANK,
    )
    standings = spark.createDataFrame(
        [
            (1, _h(5), "Brasil", 3, 1, 1, 0, 0, 2, 0, "+2", 2014),  # before any ranking
            (2, _h(10), "Brasil", 4, 2, 1, 1, 0, 3, 1, "+2", 2014),  # same time as a ranking
            (2, _h(10), "Chile", 1, 2, 0, 1, 1, 1, 2, "-1", 2014),
            (3, _h(40), "Brasil", 7, 3, 2, 1, 0, 5, 1, "+4", 2014),
            (3, _h(40), "Chile", 1, 3, 0, 1, 2, 1, 4, "-3", 2014),  # not in the ranking of hour 30
            (4, _h(60), "Chile", 2, 3, 0, 2, 1, 2, 4, "-2", 2014),  # ranking of hour 50 lacks its confederation
        ],
        STD,
    )
    got = enrich_asof(standings, ranking).select("team", "points", "rank_position", "rank_points", "fetched_at")
    assert rows(got) == [
        ("Brasil", 4, 1.0, 1800.0, _h(10)),
        ("Brasil", 7, 2.0, 1790.0, _h(40)),
        ("Chile", 1, 5.0, 1500.0, _h(10)),
    ]
