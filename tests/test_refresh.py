"""The warehouse table kept fresh from a stream of made-up pages."""

import datetime as dt

from table_rows import rows

from tablewright.plans import worldcup as W
from tablewright.sinks.warehouse import append_table, ensure_table
from tablewright.streaming import refresh
from tablewright.streaming.batches import file_stream

SNAPSHOTS = (
    "snapshot_id long, url string, fetched_at timestamp_ntz, ingested_at timestamp_ntz, "
    "http_status int, content_type string, html string"
)
T0 = dt.datetime(2024, 1, 1)


def _h(h):
    return T0 + dt.timedelta(hours=h)


def _page(number, hour, title, header, body):
    lines = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in line) + "</tr>" for line in [header, *body])
    html = f"<title>{title}</title><table>{lines.replace('td>', 'th>', 2 * len(header))}</table>"
    return (number, f"u{number}", _h(hour), _h(hour), 200, "text/html", html)


def _standings(number, hour, edition, **points):
    body = [(team, n, 3, 1, 1, 1, 4, 4, "0") for team, n in points.items()]
    return _page(number, hour, f"{W.TITLE_PREFIX}{edition}{W.TITLE_SUFFIX}", W.STANDINGS_HEADER, body)


def _ranking(number, hour, **places):
    body = [(n, "=", team, "S", "C", 1000 + n) for team, n in places.items()]
    return _page(number, hour, "Ranking", W.RANKING_HEADER, body)


def _refresh(spark, scratch, *legs):
    """The target after each leg of pages has landed and the stream has caught up."""
    target = f"{scratch}/target"
    old = [(t, 0, 0, 0, 0, 0, 0, 0, "0", e, 9.0, "S", "C", 1.0, _h(0)) for t, e in [("Peru", 2014), ("Chile", 2014), ("Chile", 2018)]]
    append_table(spark, spark.createDataFrame(old, W.TARGET_DDL), target, ("edition",))
    for pages in legs:
        landed = spark.createDataFrame(pages, SNAPSHOTS)
        landed.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = file_stream(spark, f"{scratch}/landing", landed.schema)
        refresh.incremental_refresh(stream, target, f"{scratch}/state", f"{scratch}/checkpoint")
    table = ensure_table(spark, target, W.TARGET_DDL, ("edition",))
    return rows(table.select("team", "edition", "points", "rank_position", "fetched_at"))


FIRST = [_ranking(1, 1, Brasil=1, Chile=2), _standings(2, 10, 2014, Brasil=7, Chile=4), _standings(3, 20, 2018, Brasil=5)]
SECOND = [
    _standings(4, 5, 2014, Brasil=1),  # arrives late
    _ranking(5, 15, Brasil=3),  # arrives late, and changes the ranking of page 3
    _standings(6, 30, 2014, Chile=6),  # no longer ranked, so the row goes
    _standings(6, 30, 2014, Chile=6),  # delivered twice
]


def test_late_pages_and_late_rankings(spark, scratch):
    assert _refresh(spark, scratch, FIRST, SECOND) == [
        ("Brasil", 2014, 7, 1.0, _h(10)),
        ("Brasil", 2018, 5, 3.0, _h(20)),
        ("Chile", 2018, 0, 9.0, _h(0)),
        ("Peru", 2014, 0, 9.0, _h(0)),
    ]


def test_the_upsert_does_not_look_up_rankings_again(spark, scratch, monkeypatch):
    read = []

    def upsert(spark, batch, *args, replace_keys):
        read.extend([*batch.inputFiles(), *replace_keys.inputFiles()])

    monkeypatch.setattr(refresh, "upsert_table", upsert)
    _refresh(spark, scratch, FIRST)
    assert read
    assert not [path for path in read if path.startswith(f"file://{scratch}/state/")]


def test_winners_of_a_key(spark):
    # made-up rows: one repeated, one without a team, one of an older snapshot
    names = ["team", "edition", "snapshot_id", "fetched_at", "table_idx", "row_idx"]
    kinds = "team string, edition int, snapshot_id long, fetched_at timestamp_ntz, table_idx int, row_idx int"
    state = spark.createDataFrame([("Brasil", 2014, 2, _h(2), 0, 0), ("Chile", 2014, 1, _h(1), 0, 1)], kinds)
    new = [("Brasil", 2014, 1, _h(1), 0, 0), *[("Chile", 2014, 3, _h(3), 0, 1)] * 2, ("Chile", 2014, 3, _h(3), 1, 0), (None, 2014, 3, _h(3), 0, 2)]
    won = refresh.merge_winners(state, spark.createDataFrame(new, kinds))
    assert rows(won.select(*names)) == [
        ("Brasil", 2014, 2, _h(2), 0, 0),
        ("Chile", 2014, 3, _h(3), 0, 1),
        ("Chile", 2014, 3, _h(3), 1, 0),
    ]
