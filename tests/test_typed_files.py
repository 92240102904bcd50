"""Delimited files read with the types that their values call for. All rows are made up."""

import math

import pytest
from pyspark.sql import types as T

from tablewright.operators.staging import typed_cells, typed_table
from tablewright.sources.stage_files import read_stage_files

STANDINGS = ["﻿name;n;big;x;mixed;none", "a;1;9223372036854775807;1.5;1;", 'b;-2;9223372036854775808; 3 ;"x;y";NaN', "c;+3;0;inf;;NULL", "d;N/A;1"]
RANKING = ["name;n", "a;$Null$", "b;7"]


@pytest.fixture
def records(spark):
    files = {"s/standings.csv": STANDINGS, "s/ranking.csv": RANKING, "t/standings.csv": RANKING}
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, start=1)]
    return read_stage_files(spark.createDataFrame(rows, "file_path string, line_no int, line string"))


def test_cells_have_the_type_of_their_column_in_their_file(records):
    found = {(r.file_path, r.record_no, r.column): r for r in typed_cells(records).collect()}
    types = {(path, column): r.type for (path, _, column), r in found.items()}
    assert [types["s/standings.csv", c] for c in ("name", "n", "big", "x", "mixed", "none")] == ["string", "bigint", "bigint", "double", "string", "double"]
    # The ranking marker means "missing" in ranking files only.
    assert types["s/ranking.csv", "n"] == "bigint" and types["t/standings.csv", "n"] == "string"
    assert len(found) == 4 * 6 + 2 * 2 + 2 * 2

    def values(number, column, path="s/standings.csv"):
        r = found[path, number, column]
        return r.text, r.long_value, r.double_value

    assert values(1, "big") == ("9223372036854775807", 2**63 - 1, float(2**63))
    assert values(2, "big") == ("9223372036854775808", None, float(2**63))
    assert values(2, "x") == (" 3 ", None, 3.0) and values(3, "x") == ("inf", None, math.inf)
    assert values(2, "mixed") == ("x;y", None, None) and values(3, "n") == ("+3", 3, 3.0)
    assert values(4, "n") == values(4, "x") == values(3, "mixed") == (None, None, None)


def test_one_file_is_a_typed_table(records):
    table = typed_table(records, "s/standings.csv")
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [
        ("name", "string"), ("n", "bigint"), ("big", "bigint"), ("x", "double"), ("mixed", "string"), ("none", "double")
    ]
    assert sorted(r.n or 0 for r in table.collect()) == [-2, 0, 1, 3]
