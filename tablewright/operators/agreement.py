"""How well two orders of the same rows agree, group by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _places(cells: DataFrame, group: str, order: Column, name: str, out: str) -> DataFrame:
    """For each value of a group, twice the distance of its rows' mean place from the middle."""
    values = cells.groupBy(group, name).agg(F.sum("rows").alias("same"))
    upto = Window.partitionBy(group).orderBy(order)
    total = F.sum("same").over(Window.partitionBy(group))
    # Rows with one value hold the places up to ``upto``, and share the mean of theirs.
    return values.select(group, name, (2 * F.sum("same").over(upto) - F.col("same") - total).cast("double").alias(out))


def rank_agreement(rows: DataFrame, group: str, first: str, second: str) -> DataFrame:
    """Spearman's rank correlation of two columns: ``group, n_rows, agreement``.

    ``first`` ranks from its smallest value and ``second`` from its greatest, and equal
    values share their mean place. The result is rounded to six decimals, and NULL
    where all rows of a group have one value in either column.

    Rows are first counted by both values. The places then follow from running sums over
    distinct values, so a group with very many rows is never sorted in one task."""
    cells = rows.groupBy(group, first, second).agg(F.count("*").alias("rows"))
    x = _places(cells, group, F.col(first).asc(), first, "x")
    y = _places(cells, group, F.col(second).desc(), second, "y")
    placed = cells.join(x, [group, first]).join(y, [group, second])

    def total(value: Column) -> Column:
        return F.sum(F.col("rows") * value)

    sums = placed.groupBy(group).agg(
        F.sum("rows").alias("n_rows"),
        total(F.col("x") * F.col("y")).alias("xy"),
        total(F.col("x") * F.col("x")).alias("xx"),
        total(F.col("y") * F.col("y")).alias("yy"),
    )
    varied = (F.col("xx") > 0) & (F.col("yy") > 0)
    agreement = F.when(varied, F.round(F.col("xy") / F.sqrt("xx") / F.sqrt("yy"), 6))
    return sums.select(group, "n_rows", agreement.alias("agreement"))
