"""Extraction of group standings and the world ranking from page snapshots.

Every page is parsed once by :func:`page_extracts`, which keeps per snapshot
only what the later steps use: the title, the edition read from it, the
qualifying standings tables and the first ranking table, plus the counts that
the coverage reports need.  This compact relation is much smaller than the
HTML, so a job that needs it twice materialises it (see
:func:`tablewright.plans.workspace.materialize`) instead of parsing again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.cells import RANKING_NULL_TOKENS, null_if_token, parse_int, parse_number, strip_literals
from tablewright.operators.webtables import header_is, parse_pages, tables_where, text_matches
from tablewright.plans import worldcup as W
from tablewright.sources.pages import newest_first_key, usable


def edition_from_title(title, suffix: str = W.TITLE_SUFFIX, prefix: str = W.TITLE_PREFIX):
    """``(stripped, edition)``: the title without every suffix and then every prefix,
    and that remainder read as an integer (NULL if it is not one)."""
    stripped = strip_literals(title, suffix, prefix)
    return stripped, parse_int(stripped)


def page_extracts(
    snapshots: DataFrame,
    standings_header: Sequence[str] = W.STANDINGS_HEADER,
    standings_pattern: str = W.STANDINGS_PATTERN,
    ranking_header: Sequence[str] = W.RANKING_HEADER,
) -> DataFrame:
    """One row per usable snapshot with its title, edition and selected tables.

    Columns: ``snapshot_id, url, fetched_at, title, stripped, edition, n_tables,
    n_matching`` (tables whose text matches the pattern), ``n_header`` (those also
    carrying the standings header), ``standings`` (array of ``struct(table_idx,
    rows)`` of those tables), ``n_ranking`` (tables with the ranking header) and
    ``ranking`` (the first of them as ``struct(table_idx, rows)``, or NULL).
    """
    parsed = parse_pages(usable(snapshots).select("snapshot_id", "url", "fetched_at", "html"))
    matching = tables_where("tables", lambda t: text_matches(t, standings_pattern))
    standings = F.filter(matching, lambda t: header_is(t, standings_header))
    ranking = tables_where("tables", lambda t: header_is(t, ranking_header))
    stripped, edition = edition_from_title(F.col("title"))
    return parsed.select(
        "snapshot_id",
        "url",
        "fetched_at",
        "title",
        stripped.alias("stripped"),
        edition.alias("edition"),
        F.size("tables").cast("int").alias("n_tables"),
        F.size(matching).cast("int").alias("n_matching"),
        F.size(standings).cast("int").alias("n_header"),
        F.transform(standings, _slim).alias("standings"),
        F.size(ranking).cast("int").alias("n_ranking"),
        F.when(F.size(ranking) > 0, _slim(F.element_at(ranking, 1))).alias("ranking"),
    )


def _slim(t: F.Column) -> F.Column:
    return F.struct(t["table_idx"].alias("table_idx"), t["rows"].alias("rows"))


def _typed_standings(cells: F.Column) -> list[F.Column]:
    cols = [F.get(cells, 0).alias("team")]
    for i, name in enumerate(W.STANDINGS_INT_COLUMNS, start=1):
        cols.append(parse_int(F.get(cells, i)).alias(name))
    cols.append(F.get(cells, 8).alias("goal_diff"))
    return cols


def standings_rows(extracts: DataFrame, keep: Sequence[str] = ("snapshot_id", "url", "fetched_at")) -> DataFrame:
    """Typed rows of every qualifying standings table of pages with an edition."""
    t = extracts.where(F.col("edition").isNotNull()).select(*keep, "edition", F.explode("standings").alias("t"))
    r = t.select(*keep, "edition", F.col("t.table_idx").alias("table_idx"), F.posexplode("t.rows").alias("row_idx", "cells"))
    return r.select(
        *keep,
        "table_idx",
        F.col("row_idx").cast("int").alias("row_idx"),
        *_typed_standings(F.col("cells")),
        "edition",
    )


def extract_standings(extracts: DataFrame) -> DataFrame:
    """Group standings rows tagged with the page's edition, keyed by
    ``(snapshot_id, table_idx, row_idx)``; repeated snapshots repeat rows."""
    return standings_rows(extracts)


def title_failures(extracts: DataFrame) -> DataFrame:
    """Snapshots with qualifying standings tables whose title yields no edition."""
    return extracts.where((F.col("n_header") > 0) & F.col("edition").isNull()).select(
        "snapshot_id",
        "url",
        "title",
        F.when(F.col("title").isNull(), F.lit("no_title")).otherwise(F.lit("not_a_year")).alias("reason"),
        F.col("n_header").alias("n_tables"),
    )


def _typed_ranking(cells: F.Column) -> list[F.Column]:
    def cell(i: int) -> F.Column:
        return null_if_token(F.get(cells, i), RANKING_NULL_TOKENS)

    return [
        parse_number(cell(0)).alias("rank_position"),
        cell(1).alias("movement"),
        cell(2).alias("team"),
        cell(3).alias("continent"),
        cell(4).alias("confederation"),
        parse_number(cell(5)).alias("rank_points"),
    ]


def extract_ranking(extracts: DataFrame) -> DataFrame:
    """Typed rows of each snapshot's first ranking table, keyed by ``(snapshot_id, row_idx)``."""
    r = extracts.where(F.col("ranking").isNotNull()).select(
        "snapshot_id", "fetched_at", F.posexplode("ranking.rows").alias("row_idx", "cells")
    )
    return r.select("snapshot_id", "fetched_at", F.col("row_idx").cast("int").alias("row_idx"), *_typed_ranking(F.col("cells")))


def gives_standings() -> F.Column:
    return F.col("edition").isNotNull() & F.exists("standings", lambda t: F.size(t["rows"]) > 0)


def gives_ranking() -> F.Column:
    return F.col("ranking").isNotNull() & (F.size("ranking.rows") > 0)


def current_standings_pages(extracts: DataFrame) -> DataFrame:
    """Per URL, the newest snapshot that gives standings rows (one row per URL).

    A grouped ``max_by`` carrying the snapshot's tables: it combines map-side,
    so a URL with many snapshots never gathers them in one task."""
    chosen = F.max_by(
        F.struct("snapshot_id", "fetched_at", "edition", "standings"), newest_first_key()
    )
    return (
        extracts.where(gives_standings())
        .groupBy("url")
        .agg(chosen.alias("p"))
        .select("url", "p.*")
    )


def current_standings_rows(extracts: DataFrame) -> DataFrame:
    """Standings rows of the newest snapshot of each tournament page, with the
    snapshot's ``fetched_at`` (what enrichment and the load carry on)."""
    pages = current_standings_pages(extracts)
    return standings_rows(pages, keep=("url", "snapshot_id", "fetched_at"))


def standings_current(extracts: DataFrame) -> DataFrame:
    """Standings rows of the newest snapshot of each tournament page."""
    return current_standings_rows(extracts).drop("fetched_at")


def latest_ranking_page(extracts: DataFrame) -> DataFrame:
    """The single newest snapshot that gives ranking rows, as one row."""
    chosen = F.max_by(F.struct("snapshot_id", "fetched_at", "ranking"), newest_first_key())
    return extracts.where(gives_ranking()).agg(chosen.alias("p")).where(F.col("p").isNotNull()).select("p.*")


def ranking_latest(extracts: DataFrame) -> DataFrame:
    """Ranking rows of the newest snapshot that yields any; repeats stay."""
    return extract_ranking(latest_ranking_page(extracts)).drop("fetched_at")


def page_editions(extracts: DataFrame, marker: str = "Copa Mundial") -> DataFrame:
    """Title remainder and edition of pages whose title mentions the tournament."""
    return extracts.where(F.col("title").contains(marker)).select("snapshot_id", "stripped", "edition")


def extraction_coverage(extracts: DataFrame, marker: str = W.TITLE_PREFIX.strip()) -> DataFrame:
    """Per tournament snapshot: tables, tables passing each check, rows given, edition."""
    n_rows = F.when(
        F.col("edition").isNotNull(),
        F.aggregate("standings", F.lit(0), lambda acc, t: acc + F.size(t["rows"])),
    ).otherwise(F.lit(0))
    return extracts.where(F.col("title").contains(marker) | (F.col("n_matching") > 0)).select(
        "snapshot_id", "url", "n_tables", "n_matching", "n_header", n_rows.cast("int").alias("n_rows"), "edition"
    )


def ranking_missing_pages(extracts: DataFrame, url_part: str = W.RANKING_URL_PART) -> DataFrame:
    """Ranking-page snapshots without a table carrying the ranking header."""
    return extracts.where(F.col("url").contains(url_part) & F.col("ranking").isNull()).select(
        "snapshot_id", "url", "n_tables"
    )


def first_table(extracts: DataFrame) -> DataFrame:
    """Per snapshot with a ranking table: the first one's index, how many carry
    the header and the chosen table's body rows."""
    return extracts.where(F.col("ranking").isNotNull()).select(
        "snapshot_id",
        F.col("ranking.table_idx").alias("table_idx"),
        F.col("n_ranking").alias("n_matching"),
        F.size("ranking.rows").cast("int").alias("n_rows"),
    )


def parse_ranking_points(extracts: DataFrame, position: int = 5) -> DataFrame:
    """Raw points cell of every chosen ranking row and its value as a number."""
    r = extracts.where(F.col("ranking").isNotNull()).select(
        "snapshot_id", F.posexplode("ranking.rows").alias("row_idx", "cells")
    )
    raw = F.get(F.col("cells"), position)
    return r.select(
        "snapshot_id",
        F.col("row_idx").cast("int").alias("row_idx"),
        raw.alias("raw"),
        parse_number(null_if_token(raw, RANKING_NULL_TOKENS)).alias("value"),
    )
