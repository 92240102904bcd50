"""The most similar name of a list for each of many names, by edit distance.

Nearly all misspelt names are within two edits of the right one. Those pairs
are found by a join: two edits leave one of a name's three parts as it is, at most
two places from where it was. Only names without such a neighbour are
compared with the whole list, which lies in blocks of a bounded size, so that no row for each pair arises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.cells import clean_cell
from tablewright.plans.workspace import materialize

#: Edits within which neighbours are found by their parts.
NEAR = 2
#: Names of the list that are compared in one row.
BLOCK = 1000


def folded(name: str | Column) -> Column:
    """A name without what never counts as an edit: case, and the amount of white space."""
    return F.lower(clean_cell(name))


def _part(text: str, length: Column, number: Column, shift: Column | int) -> Column:
    """A text's part that lies where part ``number`` of a text of ``length`` does, moved by ``shift``."""
    start = F.floor(number * length / (NEAR + 1))
    end = F.floor((number + 1) * length / (NEAR + 1))
    return F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))


def _parts(text: str, lengths: Column, shifts: Column) -> Column:
    """Every part as ``length, number, part``, for a text that may have changed to one of the lengths."""
    numbers = F.sequence(F.lit(0), F.lit(NEAR))

    def part(length: Column, number: Column, shift: Column) -> Column:
        return F.struct(length.alias("length"), number.alias("number"), _part(text, length, number, shift).alias("part"))

    each = F.transform(lengths, lambda n: F.flatten(F.transform(numbers, lambda i: F.transform(shifts, lambda s: part(n, i, s)))))
    return F.explode(F.array_distinct(F.flatten(each)))


def nearest_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """``name, nearest, distance`` for each distinct name, however far the nearest of the list is.

    Both inputs have the column ``name``; nulls and repeated names don't matter.
    Distance is the number of characters to insert, delete or replace after
    folding case and white space. Of equally near names the first by code points
    is taken. An empty list gives no rows."""
    spark = names.sparkSession
    names = materialize(names.where("name is not null").select("name", folded("name").alias("text")).distinct(), spark, "names")
    listed = listed.where("name is not null").select(F.col("name").alias("nearest"), folded("name").alias("other")).distinct()
    listed = materialize(listed, spark, "listed_names")

    around = F.sequence(F.lit(-NEAR), F.lit(NEAR))
    lengths = F.filter(F.transform(around, lambda d: F.length("text") + d), lambda n: n >= 0)
    left = names.select("*", _parts("text", lengths, around).alias("key"))
    right = listed.select("*", _parts("other", F.array(F.length("other")), F.array(F.lit(0))).alias("key"))
    pairs = left.join(right, "key").select("name", "text", "nearest", "other").distinct()
    best = F.min(F.struct(F.levenshtein("text", "other").alias("distance"), "nearest")).alias("best")
    near = pairs.groupBy("name").agg(best).where(F.col("best.distance") <= NEAR)
    near = materialize(near, spark, "near_names")

    blocks = -(-listed.count() // BLOCK)
    if not blocks:
        return near.select("name", "best.nearest", "best.distance")
    rest = names.join(near, "name", "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("nearest"), F.lit(blocks)).cast("int")
    held = listed.groupBy(block.alias("block")).agg(F.collect_list(F.struct("nearest", "other")).alias("others"))
    distances = F.transform("others", lambda o: F.struct(F.levenshtein("text", o["other"]).alias("distance"), o["nearest"].alias("nearest")))
    far = rest.join(held, "block").groupBy("name").agg(F.min(F.array_min(distances)).alias("best"))
    return near.unionByName(far).select("name", "best.nearest", "best.distance")
