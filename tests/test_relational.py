"""Keyed merge, duplicate audits and global numbering."""

from table_rows import rows
from pyspark.sql import functions as F

from tablewright.operators import relational as R


def test_merge_by_key_keeps_batch_rows_and_unmatched_target_rows(spark):
    target = spark.createDataFrame(
        [("a", 1, 10), ("b", 1, 20), ("a", 2, 30), (None, 1, 40)], "team string, edition int, v int"
    )
    batch = spark.createDataFrame([("a", 1, 11), ("a", 1, 12), ("c", 1, 50)], "team string, edition int, v int")
    merged = R.merge_by_key(target, batch, ["team", "edition"])
    assert rows(merged) == rows(
        spark.createDataFrame(
            [("a", 1, 11), ("a", 1, 12), ("b", 1, 20), ("a", 2, 30), (None, 1, 40), ("c", 1, 50)],
            "team string, edition int, v int",
        )
    )
    # merging the same batch again changes nothing
    assert rows(R.merge_by_key(merged, batch, ["team", "edition"])) == rows(merged)


def test_duplicate_audit_counts_rows_with_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), (None, None)], "x string, y int")
    (r,) = R.duplicate_audit(df).collect()
    assert (r.n_rows, r.n_distinct, r.has_duplicates) == (4, 3, True)
    (r,) = R.duplicate_audit(df.distinct()).collect()
    assert (r.n_rows, r.n_distinct, r.has_duplicates) == (3, 3, False)


def test_duplicate_audit_approx_is_close(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("k"), F.lit("x").alias("s"))
    (r,) = R.duplicate_audit_approx(df).collect()
    assert r.n_rows == 20000
    assert abs(r.n_distinct_est - 5000) <= 0.05 * 5000


def test_duplicate_groups_and_key_conflicts(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 1.0), ("a", 1, 2.0), ("b", 2, None), ("b", 2, None), ("c", 3, 1.0)],
        "team string, edition int, r double",
    )
    assert rows(R.duplicate_groups(df, ["team", "edition", "r"])) == [("a", 1, 1.0, 2), ("b", 2, None, 2)]
    conflicts = {(r.team, r.edition): (r.n_rows, r.n_distinct) for r in R.key_conflicts(df, ["team", "edition"]).collect()}
    assert conflicts == {("a", 1): (3, 2), ("b", 2): (2, 1)}


def test_number_rows_matches_a_sort_even_with_one_hot_key(spark):
    # a third of the rows share one ordering value
    data = [(i % 3 == 0 and 5 or i, i) for i in range(3000)]
    df = spark.createDataFrame(data, "k int, id int").repartition(7)
    out = R.number_rows(df, [F.col("k"), F.col("id")]).select("k", "id", "pos").collect()
    expect = sorted(data)
    got = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, len(data) + 1))
    assert [(r.k, r.id) for r in got] == expect


def test_sort_rows_puts_nulls_last_with_tiebreak(spark):
    df = spark.createDataFrame([("b", None), ("a", 2.0), ("c", 1.0), ("a", 1.0)], "team string, r double")
    assert [tuple(r) for r in R.sort_rows(df, "r", ["team"]).collect()] == [
        ("a", 1.0), ("c", 1.0), ("a", 2.0), ("b", None)
    ]
