"""Selecting and exploding tables of the parsed relation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import webtables as WT

SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType()), T.StructField("url", T.StringType())]
    + list(WT.TABLE_TYPE.fields)
)


def _tables(spark):
    # made-up tables of two pages
    data = [
        (1, "u1", 0, ["Team", "Pts"], 1, [["A", "3"], ["B", None]], ["Team", "Pts", "A", "3", "B", "Dif"]),
        (1, "u1", 1, ["team", "Pts"], 1, [["C", "1"]], ["team", "Pts", "C", "1"]),
        (1, "u1", 2, ["Team", "Pts"], 1, [["D", "0"]], ["Team", "Pts", "D", "0"]),
        (2, "u2", 0, ["Team", "Pts"], 2, [["E", "2"]], ["Team", "Pts", "E", "2"]),
        (2, "u2", 1, [], 0, [["x"]], ["x"]),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_matching_header_rows_and_first_table(spark):
    t = _tables(spark)
    assert [r.table_idx for r in WT.tables_matching(t, "^Dif$").collect()] == [0]
    exact = WT.tables_with_header(t, ["Team", "Pts"])
    assert sorted((r.snapshot_id, r.table_idx, r.n_rows) for r in exact.collect()) == [(1, 0, 2), (1, 2, 1)]
    rows = WT.table_rows(exact.drop("n_rows"), ["team", "points"], keep=["snapshot_id", "table_idx"]).collect()
    assert sorted((r.table_idx, r.row_idx, r.team, r.points) for r in rows) == [(0, 0, "A", "3"), (0, 1, "B", None), (2, 0, "D", "0")]
    (f,) = WT.first_table(t, ["Team", "Pts"]).collect()
    assert (f.snapshot_id, f.table_idx, f.n_matching, f.n_rows) == (1, 0, 2, 2)


def test_header_signatures_count_tables_pages_and_urls(spark):
    sig = {(tuple(r.header), r.header_depth): (r.n_tables, r.n_snapshots, r.n_urls) for r in WT.header_signatures(_tables(spark)).collect()}
    assert sig == {
        (("Team", "Pts"), 1): (2, 1, 1),
        (("team", "Pts"), 1): (1, 1, 1),
        (("Team", "Pts"), 2): (1, 1, 1),
        ((), 0): (1, 1, 1),
    }


def test_a_page_that_cannot_be_built_is_named(spark):
    pages = spark.createDataFrame([(77, "<table><tr><td colspan=99999999999>s</table>")], "snapshot_id long, html string")
    with pytest.raises(Exception, match="'snapshot_id': 77"):
        WT.parse_pages(pages).collect()


def test_pages_of_one_file_are_parsed_on_all_cores(spark):
    pages = spark.range(400).coalesce(1).select(F.col("id").alias("snapshot_id"), F.lit("<title>A</title>").alias("html"))
    parsed = WT.parse_pages(pages)
    assert parsed.where("title = 'A'").count() == 400
    assert parsed.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism
