"""Relational building blocks: keyed merge, duplicate audits, ordering, stacking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import materialize


def left_enrich(facts: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join: every fact row meets each lookup row with equal keys (NULL
    never matches); facts without a match appear once with NULL lookup columns.

    No broadcast is forced: adaptive execution turns the join into a broadcast
    once it has measured the lookup side, and otherwise splits skewed keys."""
    return facts.join(lookup, on, "left")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What an upsert leaves: every batch row, plus every target row whose key
    equals no batch key.  Repeated batch keys all stay; target keys absent from
    the batch are never removed; merging the same batch again changes nothing."""
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack relations by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULLs equal)."""
    return df.distinct()


def _whole_row(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row ``(n_rows, n_distinct, has_duplicates)``; nothing is removed.

    Counting distinct whole rows as a struct treats NULLs as equal (a bare
    multi-column ``count(DISTINCT a, b)`` would skip rows with a NULL), and the
    distinct step deduplicates map-side before its shuffle."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(_whole_row(df)).alias("n_distinct"),
    ).withColumn("has_duplicates", F.col("n_rows") > F.col("n_distinct"))


def duplicate_audit_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(n_rows, n_distinct_est, excess_est)`` with a HyperLogLog++ sketch.

    ``rsd`` 0.01 keeps the relative error within 2% in about 95% of runs; the
    sketch has a fixed size, so the aggregate needs no shuffle of rows."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.xxhash64(_whole_row(df)), rsd).alias("n_distinct_est"),
    ).withColumn("excess_est", F.col("n_rows") - F.col("n_distinct_est"))


def duplicate_groups(df: DataFrame, show: Sequence[str]) -> DataFrame:
    """Each whole row occurring at least twice, as ``show`` columns and ``n``."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(*show, "n")
    )


def key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by at least two rows, with the row count and distinct row count.

    Rows are first counted per distinct whole row (NULLs equal), then per key:
    the key's rows are the sum of those counts and its distinct rows their
    number.  Both steps are counts and sums that combine map-side, so a key
    holding a large share of the rows is never gathered in one task."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


def sort_rows(df: DataFrame, by: str, tiebreak: Sequence[str]) -> DataFrame:
    """Ascending by ``by`` with NULLs last, ties broken by ``tiebreak``."""
    return df.orderBy(F.asc_nulls_last(by), *[F.asc(c) for c in tiebreak])


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Number rows 1..n in a global order without gathering them in one task.

    The rows are range-partitioned and sorted (a row id taken before the sort
    breaks remaining ties, so even a key shared by many rows is split over
    partitions), each sorted partition numbers its rows locally, and the sizes
    of earlier partitions, a relation of one row per partition, are added."""
    ordered = (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .orderBy(*order, F.col("__tie"))
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__id"), 33))
        .withColumn("__local", F.col("__id") - F.shiftleft(F.col("__part"), 33))
    )
    ordered = materialize(ordered, name="numbered")
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        ordered.join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__offset") + F.col("__local") + 1).cast("bigint"))
        .drop("__tie", "__id", "__part", "__local", "__offset")
    )
