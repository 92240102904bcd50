"""Delimited stage files stored as lines: quoting, byte-order marks, cut files."""

import datetime as dt

from tablewright.plans import worldcup as W
from tablewright.plans.pipeline import load_batch
from tablewright.sources.stage_files import read_stage_files, truncated_files

SCHEMA = "file_path string, line_no int, line string, written_at timestamp_ntz"
WRITTEN = dt.datetime(2024, 1, 1)


def _lines(spark, files):
    data = [(path, i + 1, line, WRITTEN) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, SCHEMA)


def test_quoted_fields_span_lines_and_undouble_quotes(spark):
    lines = _lines(
        spark,
        {
            "a/standings.csv": [
                "﻿team;Pts;note\r",
                'Brasil;9;"says ""hi"""',
                '"Costa; Rica";3;"two',
                'lines"',
                "",
                "Chile;1",
            ]
        },
    )
    # a line delivered twice counts once
    lines = lines.unionByName(lines.where("line_no = 2"))
    got = sorted((r.record_no, r.header, r.fields) for r in read_stage_files(lines).collect())
    assert got == [
        (1, ["team", "Pts", "note"], ["Brasil", "9", 'says "hi"']),
        (2, ["team", "Pts", "note"], ["Costa; Rica", "3", "two\nlines"]),
        (3, ["team", "Pts", "note"], ["Chile", "1", None]),
    ]


def test_truncated_files_are_found_and_open_records_dropped(spark):
    lines = _lines(
        spark,
        {
            "ok/standings.csv": ["team;Pts", "Brasil;9"],
            "cut/standings.csv": ["team;Pts;GF", "Brasil;9;4", "Chile;1"],
            "open/standings.csv": ["team;Pts", "Peru;2", '"Ecua'],
        },
    )
    assert sorted(r.file_path for r in truncated_files(lines).collect()) == ["cut/standings.csv", "open/standings.csv"]
    recs = {(r.file_path, r.record_no) for r in read_stage_files(lines).collect()}
    assert ("open/standings.csv", 2) not in recs
    assert ("open/standings.csv", 1) in recs


def _fields(spark, lines):
    return [r.fields for r in read_stage_files(_lines(spark, {"a/standings.csv": lines})).orderBy("record_no").collect()]


def test_a_quote_inside_an_unquoted_field_is_text(spark):
    got = _fields(spark, ["team;Pts", 'Brasil 5" x;1', 'Chile;2', '"a;b";"3"'])
    assert got == [['Brasil 5" x', "1"], ["Chile", "2"], ["a;b", "3"]]


def test_quote_states_carry_over_lines_and_partitions(spark, many_parts):
    lines = ["team;note"]
    for i in range(40):
        # a field over three lines whose middle line closes one field and opens the next
        lines += [f'{i};"x', f'y";"z {i}', 'end"', f'{i} 5";plain']
    want = []
    for i in range(40):
        want += [[str(i), "x\ny", f"z {i}\nend"], [f'{i} 5"', "plain"]]
    assert _fields(spark, lines) == want


def test_very_long_quoted_field_and_empty_first_field(spark):
    long = 'x""' * 50_000
    assert _fields(spark, ["team;Pts", f'"{long}";1', ";2"]) == [['x"' * 50_000, "1"], ["", "2"]]


def test_a_file_cut_inside_its_header_is_truncated(spark):
    lines = _lines(spark, {"cut/standings.csv": ['team;"Pt'], "ok/standings.csv": ["team;Pts"]})
    assert [tuple(r) for r in truncated_files(lines).collect()] == [("cut/standings.csv", 1, 'team;"Pt')]


def test_only_files_of_the_asked_kind_are_read(spark):
    lines = _lines(spark, {"a/standings.csv": ["t", "1"], "a/ranking.csv": ["t", "2"]})
    assert [r.fields for r in read_stage_files(lines, ["ranking.csv"]).collect()] == [["2"]]


def test_a_record_with_an_extra_field_loads(spark):
    header = list(W.STAGE_NAMES)
    values = {c: "1" for c in header}
    lines = [";".join(header), ";".join(values.values()) + ";more", ";".join(["1"] * (len(header) - 2))]
    accepted, rejected = load_batch(read_stage_files(_lines(spark, {"a/enriched.csv": lines})))
    assert accepted.count() == 1
    assert [r.record_no for r in rejected.collect()] == [2]
