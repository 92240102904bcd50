"""Mix a corpus from its sources in set proportions.

Each source is to give a share of the words by its weight, but no text may be
repeated more often than ``max_repeats`` times. Sources that would exceed that
are held at it, and what they can't give is shared out among the others by
weight, until no source is above its cap. That fixed point has a closed form:
a common level ``L`` with ``target = least(cap, L * weight)``.

Whole repetitions are given to every text. The fractional one goes to texts
chosen by a seeded hash, taken in hash order until the source's target is met.
Only DataFrame operations are used; a source of any size is summed in parallel,
and later steps see one row per source and hash slot.

Null or empty texts have no words, and are taken as often as their source's
share says. A null source is a source of its own, the last. Repeated rows share
their choice. Columns that the input has beside those read are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import materialize

#: Hash slots per source; a source's taken words miss its target by less than a slot holds.
SLOTS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slot_of(doc_id: str, seed: int) -> Column:
    """The hash slot of a document, by its id."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(SLOTS)).cast("int")


def sized(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One narrow row per document: ``doc_id, source, size, slot``."""
    return docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        slot_of("doc_id", seed).alias("slot"),
    )


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, in code point order and null last, ``weights`` in turn.

    The window orders one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source").distinct().select("source", turn.cast("double").alias("weight"))


def plan_mix(slots: DataFrame, weights: DataFrame, max_repeats: float = 3.0, total: float | None = None) -> DataFrame:
    """How often each source's texts are taken.

    ``slots`` holds ``source, slot, size`` (the words of each hash slot) and
    ``weights`` a positive weight for every source. ``total`` is the number of
    words wanted, all words of the sources if None. Returns ``source,
    source_size, target, whole`` (repetitions that every text gets) and
    ``last_slot`` (texts of slots up to it in hash order get one more).
    """
    sizes = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    # One row per source, those that reach their cap first before the others.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) if total is None else F.lit(float(total))
    left_over = wanted - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    targets = (
        sizes.withColumn("cap", cap)
        .withColumn("level", left_over / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        # A share a rounding error below a whole number counts as that number.
        .withColumn("whole", F.floor(F.col("share") + 1e-9))
        .select("source", "source_size", "target", "whole")
    )
    upto = Window.partitionBy("source").orderBy("slot")
    wanted_more = F.col("target") - F.col("whole") * F.col("source_size")
    chosen = (
        slots.withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("reached", F.sum("size").over(upto) - F.col("size") / 2)
        .where((F.col("reached") < wanted_more) & (F.col("size") > 0))
        .groupBy(F.col("of"))
        .agg(F.max("slot").alias("last_slot"))
    )
    return (
        targets.join(chosen, F.col("source").eqNullSafe(F.col("of")), "left")
        .drop("of")
        .withColumn("last_slot", F.coalesce("last_slot", F.lit(-1)))
    )


def mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``repeats`` to rows with ``source`` and ``slot``.

    The plan has one row per source. Spark broadcasts it if its stored size
    allows, and else splits the join on large sources at run time.
    """
    repeats = F.col("whole") + F.when(F.col("slot") <= F.col("last_slot"), 1).otherwise(0)
    return (
        rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("repeats", repeats.cast("int"))
        .drop("of", "whole", "last_slot")
    )


def mixed_corpus(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    The sources get ``weights`` in turn and share as many words as there are."""
    sizes = sized(docs, seed)
    slots = materialize(sizes.groupBy("source", "slot").agg(F.sum("size").alias("size")), name="mix_slots")
    plan = materialize(plan_mix(slots, repeating_weights(slots, weights), max_repeats), name="mix_plan")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), slot_of("doc_id", seed).alias("slot"))
    taken = mix(rows, plan).where("repeats > 0")
    return taken.withColumn("turn", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc.*")
