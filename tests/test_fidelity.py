"""The table fidelity check flags each kind of unfaithful cell text."""

from tablewright.operators.fidelity import table_fidelity
from tablewright.operators.webtables import TABLE_TYPE, parse_pages

from pyspark.sql import types as T


def _parsed(spark, tables):
    schema = T.StructType([T.StructField("snapshot_id", T.LongType()), T.StructField("tables", T.ArrayType(TABLE_TYPE))])
    return spark.createDataFrame([(1, tables)], schema)


def test_each_flaw_is_reported(spark):
    # made-up extraction results, each table with one flaw
    tables = [
        (0, ["a", "b"], 1, [["x", "y"]], ["a", "b", "x", "y", "gone"]),
        (1, [], 0, [["Costa &amp; Rica", "1"]], ["Costa &amp; Rica", "1"]),
        (2, [], 0, [["<b>bold</b>", "1"]], ["bold", "1"]),
        (3, [], 0, [[" padded", "two  spaces", "no\u00a0break"]], ["padded"]),
        (4, [], 0, [["1", "2"], ["3"]], ["1", "2", "3"]),
        (5, ["h"], 1, [["fine"]], ["h", "fine"]),
    ]
    got = {r.table_idx: r for r in table_fidelity(_parsed(spark, tables)).collect()}
    assert got[0].lost_texts == ["gone"] and not got[0].faithful
    assert got[1].n_undecoded == 1 and not got[1].faithful
    assert got[2].n_markup == 1 and not got[2].faithful
    assert got[3].n_unclean == 3 and not got[3].faithful
    assert got[4].n_ragged == 1 and not got[4].faithful
    assert got[5].faithful and got[5].n_cells == 2


def test_untidy_markup_reads_faithfully(spark):
    html = """<table><tr><th>Team<th>Pts
      <tr><td>Costa&nbsp;Rica<br>CRC<td>&#57;
      <tr><td colspan=2><table><tr><td>inner</table></td>
      <tr><td><span style="display:none">secret</span>shown<td>1
    </table>"""
    pages = spark.createDataFrame([(7, html)], "snapshot_id long, html string")
    rows = table_fidelity(parse_pages(pages)).collect()
    assert len(rows) == 2
    assert all(r.faithful for r in rows), rows
