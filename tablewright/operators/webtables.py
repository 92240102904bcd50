"""HTML tables of a page corpus as a relation, and the checks that select them.

``parse_pages`` is the only place where Python touches page text.  It runs the
single-page parser of :mod:`tablewright.functions.html_tables` inside
``mapInArrow``: pages stream to Python workers in Arrow batches, every page is
parsed once for both its title and its tables, and the result comes back as one
row per page with a nested ``tables`` array.  One shuffle before it spreads the
pages over all cores; everything downstream (explode, filters, checks) is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import html_tables
from tablewright.functions.html_tables import TableTooLarge, parse_page

# The parser travels with the task, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(html_tables)

TABLE_TYPE = T.StructType(
    [
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("header_depth", T.IntegerType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ]
)

_ARROW_TABLE = pa.struct(
    [
        pa.field("table_idx", pa.int32()),
        pa.field("header", pa.list_(pa.string())),
        pa.field("header_depth", pa.int32()),
        pa.field("rows", pa.list_(pa.list_(pa.string()))),
        pa.field("texts", pa.list_(pa.string())),
    ]
)

# Pages are parsed in slices of this many rows so that a batch of large pages
# never builds one huge output batch in the Python worker.
_SLICE = 64

# Session setting: deal pages over this many tasks before parsing them.
PARTITIONS_SETTING = "tablewright.pages.partitions"

# Without the setting: tasks for each core, so that none idles long while the last ones end.
_TASKS_PER_CORE = 4


def _parser(carry: Sequence[str], html_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                titles, tables = [], []
                for row, html in enumerate(part.column(html_col).to_pylist()):
                    try:
                        title, found = parse_page(html)
                    except TableTooLarge as e:
                        page = {c: part.column(c)[row].as_py() for c in carry}
                        raise ValueError(f"page {page}: {e}") from e
                    titles.append(title)
                    tables.append(found)
                cols = [part.column(c) for c in carry]
                cols.append(pa.array(titles, pa.string()))
                cols.append(pa.array(tables, pa.list_(_ARROW_TABLE)))
                yield pa.RecordBatch.from_arrays(cols, names=list(carry) + ["title", "tables"])

    return run


def _parse_tasks(spark: SparkSession) -> int:
    chosen = spark.conf.get(PARTITIONS_SETTING, None)
    return int(chosen) if chosen else _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def parse_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Parse every page once: all other columns pass through, ``html`` becomes
    ``title STRING`` (last title element, entities decoded; NULL if none) and
    ``tables ARRAY<STRUCT<table_idx, header, header_depth, rows, texts>>``.

    Select only the columns needed downstream before calling this: the scan
    below a Python stage cannot prune columns the stage receives.

    A scan has no more tasks than its files have row groups, and one row group may
    hold a hundred thousand pages. Parsing takes far longer than reading, so the pages
    are dealt over all cores first, by the other columns, which need no sort. The session setting
    ``tablewright.pages.partitions`` gives the number of tasks; a very large corpus needs more.
    """
    carry = [f.name for f in pages.schema.fields if f.name != html_col]
    pages = pages.repartition(_parse_tasks(pages.sparkSession), *carry)
    schema = T.StructType(
        [f for f in pages.schema.fields if f.name != html_col]
        + [T.StructField("title", T.StringType()), T.StructField("tables", T.ArrayType(TABLE_TYPE))]
    )
    return pages.mapInArrow(_parser(carry, html_col), schema)


def explode_tables(parsed: DataFrame) -> DataFrame:
    """One row per table: page columns, ``title`` and the table's fields."""
    page_cols = [c for c in parsed.columns if c != "tables"]
    return parsed.select(*page_cols, F.explode("tables").alias("t")).select(*page_cols, "t.*")


def extract_tables(pages: DataFrame) -> DataFrame:
    """Every table of every page, in document order, as
    ``snapshot_id, table_idx, header, header_depth, rows, texts``."""
    parsed = parse_pages(pages.select("snapshot_id", "html"))
    return explode_tables(parsed).select("snapshot_id", "table_idx", "header", "header_depth", "rows", "texts")


def extract_titles(pages: DataFrame) -> DataFrame:
    """``snapshot_id, title`` of every page."""
    parsed = parse_pages(pages.select("snapshot_id", "html"))
    return parsed.select("snapshot_id", "title")


def matches_text(pattern: str) -> F.Column:
    """True when some text node of the table matches the regular expression."""
    return F.exists("texts", lambda t: t.rlike(pattern))


def has_header(header: Sequence[str]) -> F.Column:
    """True for a single header row equal to ``header`` in width, order and text."""
    target = F.array(*[F.lit(h) for h in header])
    return (F.col("header_depth") == 1) & (F.col("header") == target)


def tables_matching(tables: DataFrame, pattern: str) -> DataFrame:
    """Tables where some text node matches ``pattern``."""
    return tables.where(matches_text(pattern))


def tables_with_header(tables: DataFrame, header: Sequence[str]) -> DataFrame:
    """Tables whose one header row equals ``header`` exactly, with ``n_rows``."""
    return tables.where(has_header(header)).withColumn("n_rows", F.size("rows"))


def table_rows(tables: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per body row (``row_idx`` from 0) with cells taken by position as ``names``."""
    keep = list(keep) or [c for c in tables.columns if c not in ("rows", "header", "texts", "header_depth")]
    exploded = tables.select(*keep, F.posexplode("rows").alias("row_idx", "cells"))
    return exploded.select(
        *keep,
        F.col("row_idx").cast("int").alias("row_idx"),
        *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)],
    )


def first_table(tables: DataFrame, header: Sequence[str], page_key: str = "snapshot_id") -> DataFrame:
    """Per page, the first table (smallest ``table_idx``) with the header, how many
    tables carry it and the chosen table's body row count.  The grouped ``min`` of
    a struct combines map-side, so the shuffle holds one small row per page and task."""
    m = tables.where(has_header(header))
    return m.groupBy(page_key).agg(
        F.min(F.struct("table_idx", F.size("rows").alias("n_rows"))).alias("first"),
        F.count(F.lit(1)).cast("int").alias("n_matching"),
    ).select(page_key, F.col("first.table_idx").alias("table_idx"), "n_matching", F.col("first.n_rows").cast("int").alias("n_rows"))


def tables_where(tables_col: str, pred) -> F.Column:
    """The page's tables (an array column) that satisfy ``pred``, in document order.

    Works on the nested ``tables`` array of :func:`parse_pages`, so choosing a page's
    tables needs no shuffle."""
    return F.filter(F.col(tables_col), pred)


def text_matches(t: F.Column, pattern: str) -> F.Column:
    return F.exists(t["texts"], lambda x: x.rlike(pattern))


def header_is(t: F.Column, header: Sequence[str]) -> F.Column:
    target = F.array(*[F.lit(h) for h in header])
    return (t["header_depth"] == 1) & (t["header"] == target)


def header_signatures(tables: DataFrame) -> DataFrame:
    """How many tables, pages and URLs carry each distinct ``(header, header_depth)``.

    A snapshot belongs to one URL, so the tables are counted per header, URL
    and snapshot, then per header and URL, then per header.  Every step is a
    count or a sum that combines map-side, so a header carried by a large share
    of all tables costs no single task more than its share."""
    sig = ["header", "header_depth"]
    per_snapshot = tables.groupBy(*sig, "url", "snapshot_id").agg(F.count(F.lit(1)).alias("_n"))
    per_url = per_snapshot.groupBy(*sig, "url").agg(
        F.sum("_n").alias("_n"), F.count("snapshot_id").alias("_snapshots")
    )
    return per_url.groupBy(*sig).agg(
        F.sum("_n").cast("bigint").alias("n_tables"),
        F.sum("_snapshots").cast("bigint").alias("n_snapshots"),
        F.count("url").alias("n_urls"),
    )
