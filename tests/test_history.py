"""Version history of standings rows against a brute-force pairing."""

import datetime as dt
import random

from tablewright.plans.history import standings_history

SCHEMA = (
    "snapshot_id long, url string, fetched_at timestamp_ntz, table_idx int, row_idx int, team string, "
    "points int, played int, won int, drawn int, lost int, goals_for int, goals_against int, goal_diff string, edition int"
)
T0 = dt.datetime(2024, 6, 1)


def test_history_matches_brute_force(spark, many_parts):
    rnd = random.Random(7)
    data = []
    for sid in range(1, 61):
        # equal fetch times happen: snapshot ids break the tie
        t = T0 + dt.timedelta(hours=rnd.randrange(0, 96))
        for team in ("Brasil", "Chile", None):
            pts = rnd.choice([3, 3, 4, None])
            data.append((sid, "u", t, 0, 0, team, pts, 3, 1, 0, 2, 2, 3, "-1", 2014))
        if sid % 7 == 0:  # a key held twice in one snapshot: its first row counts
            data.append((sid, "u", t, 1, 5, "Chile", 99, 3, 1, 0, 2, 2, 3, "-1", 2014))
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.team, r.snapshot_id): r for r in standings_history(df).collect()}

    first = {}
    for row in sorted(data, key=lambda r: (r[3], r[4])):
        first.setdefault((row[5], row[0]), row)
    by_key = {}
    for (team, sid), row in first.items():
        by_key.setdefault(team, []).append(row)
    assert len(got) == len(first)
    for team, rows in by_key.items():
        rows.sort(key=lambda r: (r[2], r[0]))
        for i, row in enumerate(rows):
            g = got[(team, row[0])]
            assert g.points == row[6]
            if i == 0:
                assert g.prev_snapshot_id is None and g.changed
            else:
                p = rows[i - 1]
                assert (g.prev_snapshot_id, g.prev_fetched_at, g.prev_points) == (p[0], p[2], p[6])
                assert g.changed == (row[6:14] != p[6:14])
