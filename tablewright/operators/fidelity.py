"""Checks that the cell text read from a page's tables is what a reader sees.

A browser shows every visible text node of a table inside some cell, with
entities decoded, no markup, and white space collapsed.  Given pages parsed by
:func:`tablewright.operators.webtables.parse_pages`, ``table_fidelity`` reports
per table where the extracted cells break these rules:

* ``lost_texts``: visible text nodes of the table found in no cell or header of
  any table of the page (text of a nested table may sit in the nested table's
  cells, so the whole page's cells are searched);
* ``n_undecoded``: cells still holding a character or entity reference;
* ``n_markup``: cells holding something that looks like a tag;
* ``n_unclean``: cells with leading or trailing white space, a run of white
  space, or a white-space character other than the plain space;
* ``n_ragged``: body rows whose width differs from the table's widest row.

Everything is computed per page row with array functions, so the check needs
no shuffle.  The page's cells are joined into one string once, and each text
node is looked up in it, which keeps the work linear in the page size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.html_tables import WHITESPACE_CLASS

_SEP = "\u0001"
ENTITY_PATTERN = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
MARKUP_PATTERN = r"<[A-Za-z/!][^<>]*>"
UNCLEAN_PATTERN = r"^ | $|  |(?! )" + WHITESPACE_CLASS


def _cells(t) -> F.Column:
    """Header and body cells of one table, NULL cells left out."""
    cells = F.concat(F.coalesce(t["header"], F.array()), F.flatten(F.coalesce(t["rows"], F.array())))
    return F.filter(cells, lambda c: c.isNotNull())


def table_fidelity(parsed: DataFrame, page_key: str = "snapshot_id") -> DataFrame:
    """One row per table of each parsed page with the counts described above
    and ``faithful`` (no problem found)."""
    page_cells = F.array_join(F.flatten(F.transform("tables", _cells)), _SEP)
    pages = parsed.select(page_key, page_cells.alias("_page_text"), "tables")
    t = pages.select(page_key, "_page_text", F.explode("tables").alias("t"))
    cells = _cells(F.col("t"))
    width = F.aggregate(F.col("t.rows"), F.lit(0), lambda acc, r: F.greatest(acc, F.size(r)))
    out = t.select(
        page_key,
        F.col("t.table_idx").alias("table_idx"),
        F.size("t.rows").alias("n_rows"),
        F.size(cells).alias("n_cells"),
        F.size("t.texts").alias("n_texts"),
        F.filter("t.texts", lambda x: F.instr(F.col("_page_text"), x) == 0).alias("lost_texts"),
        F.size(F.filter(cells, lambda c: c.rlike(ENTITY_PATTERN))).alias("n_undecoded"),
        F.size(F.filter(cells, lambda c: c.rlike(MARKUP_PATTERN))).alias("n_markup"),
        F.size(F.filter(cells, lambda c: c.rlike(UNCLEAN_PATTERN))).alias("n_unclean"),
        F.size(F.filter("t.rows", lambda r: F.size(r) != width)).alias("n_ragged"),
    )
    problems = (
        (F.size("lost_texts") > 0)
        | (F.col("n_undecoded") > 0)
        | (F.col("n_markup") > 0)
        | (F.col("n_unclean") > 0)
        | (F.col("n_ragged") > 0)
    )
    return out.withColumn("faithful", ~problems)
