"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.workspace import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has the long columns ``a`` and ``b``. Each round first ties every
    node's larger neighbours to its smallest, then its smaller ones, until
    nothing changes; the number of rounds grows with the logarithm of the
    longest path. Each round is stored, so a lost executor costs one round at
    most. Joins on a node with very many links are split by Spark at run time.
    """
    ties = scratch.store(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while True:
        both = ties.unionByName(ties.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        larger = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        larger = scratch.store(larger.distinct())
        root = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        ties = scratch.store(smaller.unionByName(root.withColumnRenamed("root", "low")).distinct())
        # Equal tables have equal sums; each round only lowers them.
        now = ties.agg(F.count("*"), F.sum(F.col("low").cast("decimal(38,0)")), F.sum(F.col("node").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = ties.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return scratch.store(ties.select("node", F.col("low").alias("component")).unionByName(roots))
