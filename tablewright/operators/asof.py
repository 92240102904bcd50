"""As-of lookup of versions: for each left version, the newest right version
not later than it.

Both sides are relations of versions ``(id, time)``, one row per version (for
page snapshots: ``snapshot_id, fetched_at``).  The answer for a left version is
the right version with the greatest ``(time, id)`` whose ``time`` is not later.

Both sides are first reduced to distinct times (the newest right version per
time comes from a grouped maximum that combines map-side), so many versions
sharing one time never meet in one task; the answers are joined back to the
left versions by time.

The distinct times are then sorted globally.  The sort range-partitions them on
sampled bounds, so the partitions stay balanced however the times cluster, and
the sorted result is stored so that the partition of each time is fixed.  A
running maximum within each partition, with right before left at equal times,
answers the left times of the partition; the newest right version of all
earlier partitions comes from a running maximum over one summary row per
partition, a relation as small as the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import materialize


def asof_versions(
    left: DataFrame,
    right: DataFrame,
    id_col: str = "snapshot_id",
    time_col: str = "fetched_at",
    out_id: str = "asof_id",
    out_time: str = "asof_time",
) -> DataFrame:
    """``left`` (distinct ``id_col, time_col``) with ``out_id, out_time`` of the
    newest right version not later than it; NULL when there is none."""
    l_ = left.select(F.col(id_col).alias("_id"), F.col(time_col).alias("_t")).distinct()
    version = F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"))
    # the newest right version at each right time: many versions sharing a
    # time combine map-side into one row
    r_t = right.groupBy(F.col(time_col).alias("_t")).agg(F.max(version).alias("_v"))
    l_t = l_.select("_t").distinct()
    none = F.lit(None).cast(r_t.schema["_v"].dataType)
    both = l_t.select("_t", F.lit(1).alias("_side"), none.alias("_v")).unionByName(
        r_t.select("_t", F.lit(0).alias("_side"), "_v")
    )
    ordered = materialize(
        both.orderBy("_t", "_side").withColumn("_part", F.spark_partition_id()), name="asof_order"
    )

    # newest right version of every earlier partition; one row per partition
    per_part = ordered.groupBy("_part").agg(F.max("_v").alias("_newest"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_part.select("_part", F.max("_newest").over(earlier).alias("_prior"))

    # within the partition: at most one right and one left row per time, right first
    within = (
        Window.partitionBy("_part")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answers = ordered.withColumn("_inner", F.max("_v").over(within)).where(F.col("_side") == 1)
    answers = answers.join(F.broadcast(prior), "_part", "left").select(
        "_t", F.greatest("_inner", "_prior").alias("_best")
    )
    return l_.join(answers, "_t", "left").select(
        F.col("_id").alias(id_col),
        F.col("_t").alias(time_col),
        F.col("_best.id").alias(out_id),
        F.col("_best.t").alias(out_time),
    )
