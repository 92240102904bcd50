"""Typing, profiling and quarantine of stage-file records.

Input is :func:`tablewright.sources.stage_files.read_stage_files`: one row per
record with its file's ``header`` and its ``fields``.  Fields are bound to our
column names by header name, so a file with reordered columns reads the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.cells import (
    DEFAULT_NULL_TOKENS,
    RANKING_NULL_TOKEN,
    RANKING_NULL_TOKENS,
    clean_cell,
    column_type,
    holds_integer,
    holds_number,
    null_if_token,
    parse_number,
    parse_whole_number,
    read_double,
)
from tablewright.plans import worldcup as W

STANDINGS_FILE = "standings.csv"
RANKING_FILE = "ranking.csv"
ENRICHED_FILE = "enriched.csv"

_INT_NAMES = ("Pts", "PJ", "PG", "PE", "PP", "GF", "GC", "copa_del_mundo")
_DOUBLE_NAMES = ("Pos.", "Total puntos")


def of_kind(records: DataFrame, suffix: str) -> DataFrame:
    return records.where(F.col("file_path").endswith(suffix))


def field(name: str) -> F.Column:
    """The record's field under header ``name`` (NULL when the header lacks it)."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def tokens_for(file_path: F.Column) -> F.Column:
    """True when the file's null tokens include the ranking marker."""
    return file_path.endswith(RANKING_FILE)


def stage_standings(records: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Typed rows of the standings files; goal difference stays text."""
    s = of_kind(records, STANDINGS_FILE)
    names = {v: k for k, v in W.STAGE_NAMES.items()}
    cols = [null_if_token(field(names["team"]), tokens).alias("team")]
    for c in W.STANDINGS_INT_COLUMNS:
        cols.append(parse_whole_number(null_if_token(field(names[c]), tokens)).alias(c))
    cols.append(null_if_token(field(names["goal_diff"]), tokens).alias("goal_diff"))
    cols.append(parse_whole_number(null_if_token(field("copa_del_mundo"), tokens)).alias("edition"))
    return s.select("file_path", "record_no", *cols)


def stage_ranking(records: DataFrame, tokens: Sequence[str] = RANKING_NULL_TOKENS) -> DataFrame:
    """Typed rows of the ranking files."""
    s = of_kind(records, RANKING_FILE)
    names = {v: k for k, v in W.STAGE_NAMES.items()}

    def f(c: str) -> F.Column:
        return null_if_token(field(names[c]), tokens)

    return s.select(
        "file_path",
        "record_no",
        parse_number(f("rank_position")).alias("rank_position"),
        f("movement").alias("movement"),
        f("team").alias("team"),
        f("continent").alias("continent"),
        f("confederation").alias("confederation"),
        parse_number(f("rank_points")).alias("rank_points"),
    )


def _is_token(raw: F.Column, ranking_file: F.Column) -> F.Column:
    plain = raw.isin(*DEFAULT_NULL_TOKENS)
    return plain | (ranking_file & (raw == F.lit(RANKING_NULL_TOKEN)))


def _cells(records: DataFrame) -> DataFrame:
    """One row per header column of each record: ``position, column, raw``."""
    return records.select(
        "file_path",
        "record_no",
        F.posexplode(F.arrays_zip(F.col("header").alias("column"), F.slice("fields", 1, F.size("header")).alias("raw"))).alias(
            "position", "cell"
        ),
    ).select("file_path", "record_no", F.col("position").cast("int").alias("position"), "cell.column", "cell.raw")


def null_tokens(records: DataFrame) -> DataFrame:
    """Fields read as missing: empty or exactly a null token (``$Null$`` in ranking files only)."""
    c = _cells(records)
    return c.where(F.col("raw").isNotNull() & _is_token(F.col("raw"), tokens_for(F.col("file_path")))).select(
        "file_path", "record_no", "column", F.col("raw").alias("token")
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Per file and header column: ``bigint`` if every non-null field is an
    integer, else ``double`` if every one is a number, else ``string``."""
    c = _cells(records)
    is_null = _is_missing()
    as_int = holds_integer("raw")
    as_double = holds_number("raw")
    g = c.groupBy("file_path", "position").agg(
        F.first("column").alias("column"),
        F.bool_and(is_null | as_int).alias("_int"),
        F.bool_and(is_null | as_double).alias("_double"),
        F.count_if(~is_null).alias("_n_values"),
        F.count_if(is_null).alias("n_null"),
    )
    inferred = column_type("_n_values", "_int", "_double")
    return g.select("file_path", "position", "column", inferred.alias("inferred"), "n_null")


def _is_missing() -> F.Column:
    return F.col("raw").isNull() | _is_token(F.col("raw"), tokens_for(F.col("file_path")))


def typed_cells(records: DataFrame) -> DataFrame:
    """One row per record and header column, read with the type its column has in its file.

    Returns ``file_path, record_no, position, column, type``, the ``text`` (NULL if
    absent or a null token), and the value as ``long_value`` in a ``bigint``
    column and ``double_value`` in any numeric one. The types come from one
    aggregate over all files; there is one row for each file and column, which meets the
    cells by both, so a large file stays spread over tasks by Spark's split of skewed joins."""
    types = infer_types(records).select("file_path", "position", F.col("inferred").alias("type"))
    text = F.when(~_is_missing(), F.col("raw"))
    cells = _cells(records).withColumn("text", text).join(types, ["file_path", "position"])
    return cells.select(
        "file_path",
        "record_no",
        "position",
        "column",
        "type",
        "text",
        F.when(F.col("type") == "bigint", F.col("text").try_cast("bigint")).alias("long_value"),
        F.when(F.col("type") != "string", read_double("text")).alias("double_value"),
    )


def typed_table(records: DataFrame, file_path: str) -> DataFrame:
    """One stage file as a table: its header's columns, with the types their values call for.

    An integer beyond 64 bits reads as NULL. Repeated header names stay repeated."""
    own = records.where(F.col("file_path") == file_path)
    columns = []
    for c in sorted(infer_types(own).collect(), key=lambda c: c.position):
        raw = null_if_token(F.get("fields", F.lit(c.position)), RANKING_NULL_TOKENS if file_path.endswith(RANKING_FILE) else DEFAULT_NULL_TOKENS)
        value = {"bigint": raw.try_cast("bigint"), "double": read_double(raw), "string": raw}[c.inferred]
        columns.append(value.alias(c.column))
    return own.select(*columns)


def clean_cells(records: DataFrame) -> DataFrame:
    """Every field with its white-space-normalised text."""
    r = records.select("file_path", "record_no", F.posexplode("fields").alias("position", "raw"))
    return r.select("file_path", "record_no", F.col("position").cast("int").alias("position"), "raw", clean_cell("raw").alias("clean"))


def _first_named(flags: Sequence[tuple[str, F.Column]]) -> F.Column:
    out = F.lit(None).cast("string")
    for name, bad in reversed(flags):
        out = F.when(bad, F.lit(name)).otherwise(out)
    return out


def stage_rejects(records: DataFrame, suffixes: Sequence[str] = (STANDINGS_FILE, ENRICHED_FILE)) -> DataFrame:
    """Records that cannot be typed or are incomplete, with the first reason
    (``width``, ``missing`` or ``type``) and the first offending column."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("file_path").endswith(s)
    r = records.where(cond)
    cells = F.arrays_zip(F.col("header").alias("column"), F.slice("fields", 1, F.size("header")).alias("raw"))
    token = F.array(*[F.lit(t) for t in DEFAULT_NULL_TOKENS])

    def missing(x):
        return x["raw"].isNull() | F.array_contains(token, x["raw"])

    def bad_type(x):
        raw = x["raw"]
        int_col = F.array_contains(F.array(*[F.lit(n) for n in _INT_NAMES]), x["column"])
        dbl_col = F.array_contains(F.array(*[F.lit(n) for n in _DOUBLE_NAMES]), x["column"])
        return ~missing(x) & (
            (int_col & parse_whole_number(raw).isNull()) | (dbl_col & parse_number(raw).isNull())
        )

    first_missing = F.get(F.filter(cells, missing), 0)["column"]
    first_bad = F.get(F.filter(cells, bad_type), 0)["column"]
    width = F.col("n_fields") != F.size("header")
    reason = (
        F.when(width, F.lit("width"))
        .when(first_missing.isNotNull(), F.lit("missing"))
        .when(first_bad.isNotNull(), F.lit("type"))
    )
    column = F.when(width, F.lit(None).cast("string")).when(first_missing.isNotNull(), first_missing).otherwise(first_bad)
    return r.select("file_path", "record_no", reason.alias("reason"), column.alias("column")).where(F.col("reason").isNotNull())


def enriched_batch(records: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS, names: Mapping[str, str] = W.STAGE_NAMES):
    """Typed rows of the enriched files bound by header name to the warehouse
    columns, with ``_complete`` false for a missing or unreadable value."""
    e = of_kind(records, ENRICHED_FILE)
    by_ours = {v: k for k, v in names.items()}
    cols = []
    ok = F.lit(True)
    for c in W.ENRICHED_COLUMNS:
        raw = null_if_token(field(by_ours[c]), tokens)
        if c in W.STANDINGS_INT_COLUMNS or c == "edition":
            v = parse_whole_number(raw)
        elif c in ("rank_position", "rank_points"):
            v = parse_number(raw)
        else:
            v = raw
        ok = ok & v.isNotNull()
        cols.append(v.alias(c))
    return e.select("file_path", "record_no", *cols, ok.alias("_complete"))
