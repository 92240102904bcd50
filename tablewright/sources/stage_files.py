"""Semicolon-separated stage files stored as a table of text lines.

A stage file is the lines of one ``file_path`` in ``line_no`` order.  Reading
it as records follows the usual delimited-text rules: a leading byte-order mark
and carriage returns before line breaks are dropped, fields are separated by
``;``, a field starting with ``"`` is quoted, ends at the next lone ``"``, may
span lines, and ``""`` inside it stands for ``"``.  The first record is the
header.

A record starts at each line that no open quoted field runs into.  Whether a
line ends inside a quoted field depends only on its text and on whether it
starts inside one, so every line is read for both cases on its own: it ends
outside or inside whatever came before, or it keeps or flips the state.  The
state before a line then follows from the last line that sets it and the number
of flips since, which are running aggregates over one stored global sort by file
and line (:mod:`tablewright.operators.prefix`); one very large file still
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.prefix import max_before, sorted_parts, sum_so_far

# Text inside quotes, doubled quotes included. Possessive, so that long fields need no stack.
_INSIDE = r'(?:[^"]++|"")*+'
# One field: a quoted part and whatever follows it up to the next separator, or
# unquoted text up to the next separator.
_FIELD = rf';("{_INSIDE}"[^;]*+|[^;]*+)'
_QUOTED = rf'^"({_INSIDE})"([^;]*+)\z'
# From the start of a field to the end of the line, which lies inside a quoted field.
_LEFT_OPEN = rf'(?:(?:"{_INSIDE}"[^;]*+|[^";][^;]*+|);)*+"{_INSIDE}\z'
_OPENS = rf"^{_LEFT_OPEN}"
_STAYS_OPEN = rf'^{_INSIDE}(?:\z|"[^;]*+;{_LEFT_OPEN})'


def _clean_lines(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.dropDuplicates(["file_path", "line_no"]).select("file_path", "line_no", text.alias("text"))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Sorted parts of ``lines`` with ``_inside`` and ``_ends_inside``: whether
    the line starts and ends inside a quoted field."""
    d = lines.withColumn("_opens", F.col("text").rlike(_OPENS)).withColumn("_stays", F.col("text").rlike(_STAYS_OPEN))
    flips = F.col("_opens") & ~F.col("_stays")
    d = sorted_parts(d.withColumn("_flip", flips.cast("bigint")), "file_path", ["line_no"], "stage_lines")
    d = sum_so_far(d, "file_path", "line_no", "_flip", "_flips")
    # a line that sets the state, with the state less the flips before it as the last bit
    sets = F.when(
        F.col("_opens") == F.col("_stays"),
        F.col("line_no").cast("bigint") * 2 + (F.col("_opens").cast("bigint") + F.col("_flips")) % 2,
    )
    d = max_before(d.withColumn("_set", sets), "file_path", "line_no", "_set", "_last_set")
    inside = (F.coalesce("_last_set", F.lit(0)) + F.col("_flips") - F.col("_flip")) % 2 == 1
    d = d.withColumn("_inside", inside)
    d = d.withColumn("_ends_inside", F.when(F.col("_inside"), F.col("_stays")).otherwise(F.col("_opens")))
    return d.select("__part", "file_path", "line_no", "text", "_inside", "_ends_inside")


def stage_line_records(lines: DataFrame) -> DataFrame:
    """Group lines into records: ``file_path, record_seq`` (1 for the header),
    ``first_line, last_line, n_lines, text, closed`` (False when the record ends
    inside an open quoted field)."""
    d = _with_quote_state(_clean_lines(lines))
    # empty lines that start a record are empty records: they are skipped
    d = d.where(F.col("_inside") | (F.col("text") != ""))
    d = d.withColumn("_new", (~F.col("_inside")).cast("bigint"))
    d = sum_so_far(d, "file_path", "line_no", "_new", "record_seq")
    return d.groupBy("file_path", "record_seq").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n"
        ).alias("text"),
        (~F.max_by("_ends_inside", "line_no")).alias("closed"),
    )


def split_fields(text) -> F.Column:
    """Fields of one record text, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(_FIELD), 1)

    def unquote(f):
        inner = F.regexp_extract(f, _QUOTED, 1)
        rest = F.regexp_extract(f, _QUOTED, 2)
        return F.when(f.rlike(_QUOTED), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)

    return F.transform(raw, unquote)


def read_stage_files(lines: DataFrame, kinds: Sequence[str] = ()) -> DataFrame:
    """One row per complete, non-empty record after the header:
    ``file_path, record_no`` (from 1), ``header``, ``fields`` (padded with NULLs
    to the header's width; extra fields kept).  A record left open by a file cut
    inside a quoted field is dropped.  ``kinds`` reads only the files whose path
    ends in one of these names."""
    if kinds:
        lines = lines.where(reduce(or_, [F.col("file_path").endswith(kind) for kind in kinds]))
    rec = stage_line_records(lines).where(F.col("closed"))
    rec = rec.withColumn("fields", split_fields(F.col("text")))
    header = rec.where(F.col("record_seq") == 1).select("file_path", F.col("fields").alias("header"))
    body = rec.where(F.col("record_seq") > 1)
    pad = F.greatest(F.size("header") - F.size("fields"), F.lit(0))
    padded = F.concat(F.col("fields"), F.array_repeat(F.lit(None).cast("string"), pad))
    return body.join(header, "file_path").select(
        "file_path",
        (F.col("record_seq") - 1).cast("int").alias("record_no"),
        "header",
        padded.alias("fields"),
        F.size("fields").cast("int").alias("n_fields"),
    )


def truncated_files(lines: DataFrame) -> DataFrame:
    """Files whose last record has fewer fields than the header or is left open."""
    rec = stage_line_records(lines)
    rec = rec.withColumn("n_fields", F.size(split_fields(F.col("text"))))
    per_file = rec.groupBy("file_path").agg(
        F.max_by(F.struct("n_fields", "closed"), "record_seq").alias("last"),
        F.min_by("n_fields", "record_seq").alias("header_width"),
    )
    # copies of a line are alike, so one per (file_path, line_no) is kept before
    # counting; the count and max_by then combine map-side even for a huge file
    lines_per_file = (
        lines.where(F.col("line_no").isNotNull())
        .dropDuplicates(["file_path", "line_no"])
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).cast("int").alias("n_lines"), F.max_by("line", "line_no").alias("last_line"))
    )
    bad = per_file.where(~F.col("last.closed") | (F.col("last.n_fields") < F.col("header_width")))
    return bad.join(lines_per_file, "file_path").select("file_path", "n_lines", "last_line")
