"""Split a corpus into shards of nearly equal size without parting equal texts.

All copies of a text are one atomic group. The groups stand in the order of a
hash of their text, and every shard takes a run of them. The shards' capacity
is the smallest that any such division allows: it is found by binary search,
and each candidate is checked by filling one shard after another greedily.

The order can hold billions of groups, so the search sees it in pieces. It
starts with a few thousand equal ranges of the hash. From the pieces follow a
capacity that is certainly enough (no piece is cut) and one that is certainly
needed (every piece of several groups may be cut anywhere). While the two
differ, only the pieces in which a cut may fall are summed again, in finer
ranges. The session's driver holds a few thousand numbers, however many texts there are.

The cuts then lie as evenly as that capacity allows, so that one very large
group does not leave other shards empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import Scratch

#: Pieces into which the order of the groups, and later its unsettled parts, are divided.
PIECES = 4096
#: Places are hashes without their sign.
LAST_PLACE = (1 << 63) - 1


class Piece(NamedTuple):
    """Groups that follow each other: their first and last place and all their bytes. One place can't be cut."""

    first: int
    last: int
    size: int


def _edges(pieces: list[Piece]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([p.size for p in pieces], dtype=np.int64)])


def _fill(pieces: list[Piece], shards: int, capacity: int, divisible: bool) -> list[int]:
    """How many bytes lie before the end of each shard if it takes all that fits.

    ``divisible`` allows cuts anywhere within pieces of several groups."""
    edges = _edges(pieces)
    ends, end = [], 0
    for _ in range(shards):
        reach = min(end + capacity, int(edges[-1]))
        i = int(np.searchsorted(edges, reach, side="right")) - 1
        whole = reach == edges[i] or (divisible and pieces[i].first < pieces[i].last)
        end = reach if whole else max(end, int(edges[i]))
        ends.append(end)
    return ends


def least_capacity(pieces: list[Piece], shards: int, divisible: bool = False) -> int:
    """The smallest capacity with which ``shards`` shards hold all pieces in order."""
    total = sum(p.size for p in pieces)
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if _fill(pieces, shards, middle, divisible)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def _open_pieces(pieces: list[Piece], shards: int, least: int, most: int) -> set[Piece]:
    """Pieces of several groups that a cut may fall in while the capacity is between ``least`` and ``most``."""
    edges = _edges(pieces)
    found: set[Piece] = set()
    for early, late in zip(_fill(pieces, shards, least, False)[:-1], _fill(pieces, shards, most, True)[:-1]):
        first = int(np.searchsorted(edges, early, side="right")) - 1
        last = int(np.searchsorted(edges, late, side="left"))
        found.update(p for p in pieces[first:last] if p.first < p.last)
    return found


def _divide(groups: DataFrame, pieces: list[Piece]) -> list[Piece]:
    """The groups of the pieces, each divided into ranges of equal width: about ``PIECES`` in all, two of each piece at least."""
    parts = max(2, PIECES // len(pieces))
    firsts, lasts, widths = (F.lit(list(c)).cast("array<long>") for c in zip(*[(p.first, p.last, (p.last - p.first) // parts + 1) for p in sorted(pieces)]))
    rows = groups.withColumn("piece", F.size(F.filter(firsts, lambda first: first <= F.col("place"))))
    rows = rows.where((F.col("piece") > 0) & (F.col("place") <= F.get(lasts, F.col("piece") - 1)))
    rows = rows.withColumns({"offset": F.col("place") - F.get(firsts, F.col("piece") - 1), "width": F.get(widths, F.col("piece") - 1)})
    sums = rows.groupBy("piece", F.expr("offset div width")).agg(F.min("place").alias("first"), F.max("place").alias("last"), F.sum("size").alias("size"))
    return [Piece(r["first"], r["last"], r["size"]) for r in sums.collect()]


def plan_shards(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The least capacity of ``shards`` shards, and the last place of each but the last.

    ``groups`` has rows with a ``place`` from 0 to ``LAST_PLACE`` and a ``size``;
    rows with one place stay together. It is read once for each refinement."""
    pieces = sorted(_divide(groups, [Piece(0, LAST_PLACE, 0)]))
    if not pieces:
        return 0, [LAST_PLACE] * (shards - 1)
    while (least := least_capacity(pieces, shards, divisible=True)) < (most := least_capacity(pieces, shards)):
        unsettled = _open_pieces(pieces, shards, least, most)
        pieces = sorted([p for p in pieces if p not in unsettled] + _divide(groups, list(unsettled)))
    return most, _even_cuts(pieces, shards, most)


def _even_cuts(pieces: list[Piece], shards: int, capacity: int) -> list[int]:
    """Cut where the rest is shared most evenly, with no shard above the capacity."""
    edges = _edges(pieces)
    # From the back: where a shard must begin at the latest for the rest to fit.
    latest = _fill([Piece(-p.last, -p.first, p.size) for p in reversed(pieces)], shards, capacity, False)
    cuts, start = [], 0
    for shard in range(shards - 1):
        left = shards - 1 - shard
        goal = edges[start] + (edges[-1] - edges[start]) / (left + 1)
        lowest = max(start, int(np.searchsorted(edges, edges[-1] - latest[left - 1])))
        highest = int(np.searchsorted(edges, edges[start] + capacity, side="right")) - 1
        start = lowest + int(np.argmin(np.abs(edges[lowest : highest + 1] - goal)))
        cuts.append(pieces[start - 1].last if start else -1)
    return cuts


def place_of(text: str | Column) -> Column:
    """Where a text's group stands in the order; a null text counts as an empty one."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1)


def size_of(text: str | Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 form and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, folder: str, shards: int) -> int:
    """Write the documents below ``folder``, split by their ``text``, and return the shards' capacity in bytes.

    Files of shard ``s`` lie in ``documents/shard=s``. They hold each document
    with all its columns as ``doc``, so no name can clash. A large shard has
    several files, dealt by Spark while it writes. Null and empty texts are one
    group. Repeated rows are all kept. A shard stays empty where there are fewer
    groups than shards, and all do if there are no documents."""
    spark = docs.sparkSession
    with Scratch(spark, "shard_groups") as scratch:
        groups = scratch.store(docs.select(place_of("text").alias("place"), size_of("text").alias("size")))
        capacity, cuts = plan_shards(groups, shards)
    shard = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut < F.col("place")))
    rows = docs.select(F.struct("*").alias("doc"), place_of("text").alias("place")).withColumn("shard", shard).drop("place")
    # The id names the task that writes a row and the row's turn in it; a task's rows of one shard follow each other.
    rows = rows.hint("rebalance", "shard").sortWithinPartitions("shard").withColumn("turn", F.monotonically_increasing_id())
    # A first file without rows names the columns, even if there are no documents.
    rows.limit(0).drop("shard").write.parquet(f"{folder}/documents/shard=0")
    rows.write.mode("append").partitionBy("shard").parquet(f"{folder}/documents")
    written = spark.read.schema("turn long, shard int").parquet(f"{folder}/documents")
    parts = written.groupBy("shard", _part()).agg(F.min("turn").alias("first_turn"), F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("first_slot", F.coalesce(F.sum("rows").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return capacity


def _part() -> Column:
    return F.shiftright("turn", 33).alias("part")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The written documents as ``shard, slot, doc``; the slots of a shard count from 0 without a gap."""
    documents = spark.read.parquet(f"{folder}/documents").withColumn("part", _part())
    parts = spark.read.parquet(f"{folder}/parts").select("shard", "part", "first_turn", "first_slot")
    slot = F.col("first_slot") + F.col("turn") - F.col("first_turn")
    return documents.join(parts, ["shard", "part"]).select("shard", slot.alias("slot"), "doc")
