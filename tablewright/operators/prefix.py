"""Running aggregates in a per-key order that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
When a single key can hold a large share of the data, these helpers sort the
rows globally by ``(key, order)`` instead: the sort range-partitions them on
sampled bounds, so a hot key spreads over many partitions, and the sorted
result is stored so that each row's partition is fixed.  Each partition
aggregates its share of every key with a window per ``(partition, key)``; the
totals of a key's earlier partitions, one summary row per partition and key,
are carried over with a small window.  Rows with equal sort values always land
in the same partition, so ties behave as in a single window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import materialize

_EPOCH = _dt.datetime(1970, 1, 1)


def micros(col: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, as BIGINT."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c.cast("timestamp_ntz"))


def sorted_parts(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``df`` sorted by ``key, *order`` and stored, with its partition as ``__part``,
    for any number of :func:`sum_so_far` and :func:`max_before` columns."""
    ordered = df.orderBy(key, *order).withColumn("__part", F.spark_partition_id())
    return materialize(ordered, name=name)


def running_max_before(
    df: DataFrame, key: str, order: str, value: str, out: str, tiebreak: str | None = None
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same ``key`` with a smaller ``order``.

    ``order`` is a timestamp column.  Rows with equal ``order`` do not see each
    other, unless ``tiebreak`` names a column that orders them: then a row sees
    the rows with a smaller ``(order, tiebreak)``.
    """
    sort = ["__t"] + ([tiebreak] if tiebreak else [])
    d = sorted_parts(df.withColumn("__t", micros(order)), key, sort, "running_max")
    per = d.groupBy("__part", key).agg(F.max(value).alias("__pmax"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("__part", key, F.max("__pmax").over(earlier).alias("__prior"))
    if tiebreak is None:
        within = Window.partitionBy("__part", key).orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    else:
        within = Window.partitionBy("__part", key).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__inner", F.max(value).over(within))
    return (
        d.join(per, ["__part", key], "left")
        .withColumn(out, F.greatest("__prior", "__inner"))
        .drop("__part", "__t", "__prior", "__inner")
    )


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: inclusive running sum of ``value`` per ``key`` in ``order``.

    ``order`` must not repeat within a key."""
    return sum_so_far(sorted_parts(df, key, [order], "running_sum"), key, order, value, out).drop("__part")


def max_before(d: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` to sorted parts: max of ``value`` over the earlier rows of the key."""
    per = d.groupBy("__part", key).agg(F.max(value).alias("__pmax"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("__part", key, F.max("__pmax").over(earlier).alias("__prior"))
    within = Window.partitionBy("__part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__inner", F.max(value).over(within))
    return d.join(per, ["__part", key], "left").withColumn(out, F.greatest("__prior", "__inner")).drop("__prior", "__inner")


def sum_so_far(d: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` to sorted parts: sum of ``value`` over the key's rows up to this one."""
    per = d.groupBy("__part", key).agg(F.sum(value).alias("__psum"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("__part", key, F.coalesce(F.sum("__psum").over(earlier), F.lit(0)).alias("__prior"))
    within = Window.partitionBy("__part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__inner", F.sum(value).over(within))
    return (
        d.join(per, ["__part", key], "left")
        .withColumn(out, (F.col("__prior") + F.col("__inner")).cast("bigint"))
        .drop("__prior", "__inner")
    )
