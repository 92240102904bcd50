"""Upsert into the edition-partitioned Parquet table."""

import glob
import os
import uuid

import pytest
from table_rows import rows

from tablewright.operators.relational import merge_by_key
from tablewright.plans.reconciliation import load_reconciliation
from tablewright.plans import worldcup as W
from tablewright.sinks import warehouse
from tablewright.sinks.warehouse import ensure_table, upsert_table, write_clustered

DDL = "team string, edition int, points int"


def _files(path, edition):
    return sorted(glob.glob(os.path.join(path, f"edition={edition}", "*.parquet")))


def test_upsert_rewrites_only_touched_editions_and_repeats_cleanly(spark, scratch):
    path = f"{scratch}/target"
    ensure_table(spark, path, DDL, ["edition"])
    target = spark.createDataFrame(
        [("Brasil", 2014, 7), ("Chile", 2014, 4), ("Peru", 2018, 1), ("Chile", 2018, 3)], DDL
    )
    upsert_table(spark, target, path, DDL, ["team", "edition"], ["edition"])
    untouched = _files(path, 2018)

    batch = spark.createDataFrame([("Chile", 2014, 6), ("Ghana", 2014, 2)], DDL)
    out = upsert_table(spark, batch, path, DDL, ["team", "edition"], ["edition"])
    assert out.columns == ["team", "edition", "points"]
    merged = rows(out)
    assert merged == rows(merge_by_key(target, batch, ["team", "edition"]))
    assert _files(path, 2018) == untouched

    # the returned frame reads the table as it is now; collect before writing again
    again = upsert_table(spark, batch, path, DDL, ["team", "edition"], ["edition"])
    assert rows(again) == merged


def test_replace_keys_removes_rows_without_a_new_row(spark, scratch):
    path = f"{scratch}/target"
    start = spark.createDataFrame([("Brasil", 2014, 7), ("Chile", 2014, 4)], DDL)
    upsert_table(spark, start, path, DDL, ["team", "edition"], ["edition"])
    gone = spark.createDataFrame([("Chile", 2014)], "team string, edition int")
    out = upsert_table(spark, spark.createDataFrame([], DDL), path, DDL, ["team", "edition"], ["edition"], gone)
    assert rows(out) == [("Brasil", 2014, 7)]


def test_an_edition_that_loses_all_rows_is_empty(spark, scratch):
    path = f"{scratch}/target"
    start = spark.createDataFrame([("Brasil", 2014, 7), ("Chile", 2018, 4)], DDL)
    upsert_table(spark, start, path, DDL, ["team", "edition"], ["edition"])
    gone = spark.createDataFrame([("Chile", 2018)], "team string, edition int")
    out = upsert_table(spark, spark.createDataFrame([], DDL), path, DDL, ["team", "edition"], ["edition"], gone)
    assert rows(out) == [("Brasil", 2014, 7)]
    again = spark.createDataFrame([("Peru", 2018, 1)], DDL)
    assert rows(upsert_table(spark, again, path, DDL, ["team", "edition"], ["edition"])) == [
        ("Brasil", 2014, 7), ("Peru", 2018, 1)
    ]


def test_the_next_run_finishes_an_interrupted_swap(spark, scratch, monkeypatch):
    path = f"{scratch}/target"
    start = spark.createDataFrame([("Brasil", 2014, 7), ("Chile", 2018, 4)], DDL)
    upsert_table(spark, start, path, DDL, ["team", "edition"], ["edition"])

    def die(*_):
        raise RuntimeError("stopped before the swap")

    batch = spark.createDataFrame([("Chile", 2018, 6)], DDL)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(warehouse, "_swap_in", die)
        upsert_table(spark, batch, path, DDL, ["team", "edition"], ["edition"])
    want = [("Brasil", 2014, 7), ("Chile", 2018, 6)]
    assert rows(ensure_table(spark, path, DDL, ["edition"])) == want
    # finished once: a later change stays
    upsert_table(spark, start, path, DDL, ["team", "edition"], ["edition"])
    assert rows(ensure_table(spark, path, DDL, ["edition"])) == rows(start)


def test_each_team_lies_in_one_file(spark, scratch):
    df = spark.createDataFrame([(f"team {i % 7}", 1990 + i, i) for i in range(70)], DDL).repartition(4)
    out = write_clustered(df, f"clustered_{uuid.uuid4().hex}", f"{scratch}/clustered", "team", ["team", "edition"], 3)
    files = out.selectExpr("team", "_metadata.file_path AS file").distinct()
    assert files.count() == 7
    assert rows(out) == rows(df)


def test_reconciliation_pairs_copies_and_counts_what_is_left(spark):
    columns = list(W.ENRICHED_COLUMNS)

    def frame(data):
        made = [[{"team": t, "edition": e, "points": p}.get(c, 1) for c in columns] for t, e, p in data]
        return spark.createDataFrame([[str(v) for v in r] for r in made], columns)

    enriched = frame([("A", 1, 5), ("A", 1, 5), ("B", 1, 6), ("C", 1, 7), ("D", 2, 8)])
    table = frame([("A", 1, 5), ("B", 1, 9), ("B", 1, 10), ("E", 3, 1)])
    assert rows(load_reconciliation(enriched, table)) == [
        ("1", 4, 3, 1, 1, 2, 1), ("2", 1, 0, 0, 0, 1, 0), ("3", 0, 1, 0, 0, 0, 1)
    ]
