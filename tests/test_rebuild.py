"""The warehouse table built from made-up staged loads, against the loads run one by one."""

import datetime as dt

import pytest

from tablewright.plans import worldcup as W
from tablewright.plans.pipeline import load_batch, rebuild_table
from tablewright.sinks import warehouse
from tablewright.sources.stage_files import read_stage_files

HEADER = "Selección;Pts;PJ;PG;PE;PP;GF;GC;Dif;copa_del_mundo;Pos.;Continente;Confederación;Total puntos"


def record(team, points, edition, rank="1.0"):
    return f"{team};{points};3;1;1;1;2;2;0;{edition};{rank};Europa;UEFA;1500.5"


#: The second file was written last, and two were written at one time.
LOADS = {
    "a/enriched.csv": (5, [record("Norte", 1, 1990), record("Sur", 1, 1990), record("Sur", 2, 1990)]),
    "b/enriched.csv": (9, [record("Norte", 7, 1990), record("Este", 3, 1994), record("x" * 31, 3, 1994)]),
    "c/enriched.csv": (5, [record("Sur", 4, 1990), record("Norte", 5, 1990), record("Oeste", 5, 1998, "?")]),
    "d/standings.csv": (10, [record("Norte", 9, 1990)]),
}


def stage_lines(spark, loads):
    rows = []
    for path, (hour, records) in loads.items():
        for number, line in enumerate([HEADER, *records], start=1):
            rows.append((path, number, line, dt.datetime(2024, 1, 1, hour - (number == 1))))
    return spark.createDataFrame(rows, "file_path string, line_no int, line string, written_at timestamp_ntz")


def contents(table):
    return sorted(tuple(r) for r in table.select("team", "points", "edition").collect())


def test_rebuilt_table_equals_loads_in_the_order_written(spark, scratch):
    lines = stage_lines(spark, LOADS)
    rebuilt = rebuild_table(spark, lines, f"{scratch}/target", f"{scratch}/rejects")
    for path in ("a/enriched.csv", "c/enriched.csv", "b/enriched.csv"):
        accepted, _ = load_batch(read_stage_files(lines.where(f"file_path = '{path}'")))
        replayed = warehouse.upsert_table(spark, accepted, f"{scratch}/replayed", W.TARGET_DDL, W.TARGET_KEYS, ("edition",))
    assert contents(rebuilt) == contents(replayed) == [("Este", 3, 1994), ("Norte", 7, 1990), ("Sur", 4, 1990)]
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2
    with pytest.raises(ValueError, match="already"):
        rebuild_table(spark, lines, f"{scratch}/target", f"{scratch}/more")


def test_a_table_without_rows_shows_its_columns_to_anyone(spark, scratch):
    refused = {"a/enriched.csv": (5, [record("Norte", "many", 1990)])}
    rebuild_table(spark, stage_lines(spark, refused), f"{scratch}/target", f"{scratch}/rejects")
    plain = spark.read.parquet(f"{scratch}/target")
    wanted = spark.createDataFrame([], W.TARGET_DDL)
    assert sorted(plain.dtypes) == sorted(wanted.dtypes) and plain.count() == 0
    accepted, _ = load_batch(read_stage_files(stage_lines(spark, LOADS)))
    warehouse.upsert_table(spark, accepted, f"{scratch}/target", W.TARGET_DDL, W.TARGET_KEYS, ("edition",))
    plain = spark.read.parquet(f"{scratch}/target")
    assert sorted(plain.dtypes) == sorted(wanted.dtypes) and plain.count() == accepted.count() == 7
