"""Extraction and enrichment over made-up tournament and ranking pages."""

import datetime as dt

import pytest

from tablewright.plans import enrichment as E
from tablewright.plans import extraction as X
from tablewright.plans import worldcup as W

SCHEMA = (
    "snapshot_id long, url string, fetched_at timestamp_ntz, ingested_at timestamp_ntz, "
    "http_status int, content_type string, html string"
)
T0 = dt.datetime(2024, 5, 1)
SUFFIX = " - Wikipedia, la enciclopedia libre"


def _standings(rows):
    head = "".join(f"<th>{h}</th>" for h in W.STANDINGS_HEADER)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table><tr>{head}</tr>{body}</table>"


def _ranking(rows):
    head = "".join(f"<th>{h}</th>" for h in W.RANKING_HEADER)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table><tr>{head}</tr>{body}</table>"


def _cup(year, rows, other=""):
    title = f"Copa Mundial de Fútbol de {year}{SUFFIX}" if year else f"Copa Mundial de Fútbol{SUFFIX}"
    return f"<html><head><title>{title}</title></head><body>{other}{_standings(rows)}</body></html>"


LONG_NAME = "Ñ" * 16  # 32 bytes in UTF-8, over the 30-byte width


@pytest.fixture(scope="module")
def extracts(spark):
    # made-up pages for the test
    cup_old = _cup(2014, [("Brasil", 5, 3, 1, 2, 0, 5, 2, "+3")])
    cup_new = _cup(
        2014,
        [("Brasil", 7, 3, 2, 1, 0, 7, 2, "+5"), ("costa rica", 4, 3, 1, 1, 1, 3, 3, "0")],
        other="<table><tr><th>Fecha</th></tr><tr><td>x</td></tr></table>",
    )
    cup_2018 = _cup(2018, [("Chile", 3, 3, 1, 0, 2, 2, 4, "-2"), (LONG_NAME, 1, 3, 0, 1, 2, 1, 5, "-4")])
    no_year = _cup(None, [("Peru", 1, 3, 0, 1, 2, 1, 4, "-3")])
    ranking = (
        "<title>Clasificación mundial</title>"
        + _ranking(
            [
                ("1", "=", "Brasil", "Sudamérica", "CONMEBOL", "1,843.73"),
                ("2", "$Null$", "Costa Rica", "Norteamérica", "CONCACAF", "1,500"),
                ("3", "+1", "Chile", "Sudamérica", "$Null$", "1,400.5"),
                ("4", "-1", LONG_NAME, "Sudamérica", "CONMEBOL", "1,300"),
            ]
        )
        + _ranking([("9", "=", "Brasil", "X", "Y", "1")])
    )
    data = [
        (1, "es/cup2014", T0, T0, 200, "text/html", cup_old),
        (2, "es/cup2014", T0 + dt.timedelta(days=1), T0, 200, "text/html", cup_new),
        (3, "es/cup2018", T0, T0, 200, "text/html", cup_2018),
        (4, "es/cup", T0, T0, 200, "text/html", no_year),
        (5, "es/Clasificación", T0, T0, 200, "text/html", ranking),
        (6, "es/Clasificación", T0 + dt.timedelta(days=2), T0, 500, "text/html", None),
    ]
    return X.page_extracts(spark.createDataFrame(data, SCHEMA)).cache()


def test_standings_rows_are_typed_and_tagged(extracts):
    rows = {(r.snapshot_id, r.team): r for r in X.extract_standings(extracts).collect()}
    assert set(rows) == {(1, "Brasil"), (2, "Brasil"), (2, "costa rica"), (3, "Chile"), (3, LONG_NAME)}
    b = rows[(2, "Brasil")]
    assert (b.points, b.played, b.won, b.goals_for, b.goal_diff, b.edition) == (7, 3, 2, 7, "+5", 2014)


def test_current_standings_keep_the_newest_version_per_page(extracts):
    cur = {(r.url, r.snapshot_id) for r in X.standings_current(extracts).collect()}
    assert cur == {("es/cup2014", 2), ("es/cup2018", 3)}


def test_page_without_year_is_quarantined(extracts):
    (r,) = X.title_failures(extracts).collect()
    assert (r.snapshot_id, r.reason, r.n_tables) == (4, "not_a_year", 1)


def test_ranking_uses_first_table_with_tokens_and_separators(extracts):
    rows = sorted(X.ranking_latest(extracts).collect(), key=lambda r: r.row_idx)
    assert [r.team for r in rows] == ["Brasil", "Costa Rica", "Chile", LONG_NAME]
    assert rows[0].rank_points == pytest.approx(1843.73)
    assert rows[1].movement is None and rows[1].rank_points == 1500.0
    assert rows[2].confederation is None
    (f,) = X.first_table(extracts).collect()
    assert (f.snapshot_id, f.table_idx, f.n_matching, f.n_rows) == (5, 0, 2, 4)


def test_enrichment_and_its_audits(extracts):
    std, rank = X.current_standings_rows(extracts), X.ranking_latest(extracts)
    enriched = E.enrich_standings(std, rank).collect()
    # costa rica differs in case, Chile lacks a confederation
    assert [(r.team, r.rank_position) for r in enriched] == [("Brasil", 1.0), (LONG_NAME, 4.0)]
    lost = {(r.team, r.near_match) for r in E.unranked_teams(std, rank).collect()}
    assert lost == {("costa rica", True)}
    pairs = {(r.standings_team, r.ranking_team) for r in E.case_only_matches(std, rank).collect()}
    assert pairs == {("costa rica", "Costa Rica")}
    missing = {(r.team, tuple(r.missing)) for r in E.incomplete_rows(std, rank).collect()}
    assert missing == {("Chile", ("confederation",))}


def test_width_checks_count_bytes(extracts):
    rows = E.enriched_rows(X.current_standings_rows(extracts), X.ranking_latest(extracts))
    over = {(r.team, r.column, r.n_bytes) for r in E.width_violations(rows).collect()}
    assert over == {(LONG_NAME, "team", 32)}
    conformed = E.conform_rows(rows)
    assert [r.team for r in conformed.collect()] == ["Brasil"]
    assert conformed.columns == list(W.TARGET_COLUMNS)
