"""Audit how the filters of a corpus overlap, in every order they may run in.

Filters remove much the same documents, so what one removes depends on those
that ran before it. The audit counts that for all orders at once. Documents are
first counted by the set of filters they fail, a cell for each set. What a set
of active filters lets through is the sum of the cells that fail none of them. A Gray
code walks through all sets of active filters and switches one filter at a
time: each cell keeps count of the active filters it fails, and enters or
leaves the running survivors when that count leaves or reaches zero. The
stored survivors of each set give every step of every order by subtraction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is counted in every cell: all documents, good ones and toxic ones.
COUNTS = ["docs", "good", "toxic"]

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def survivors(cells: Mapping[int, np.ndarray], filters: int) -> np.ndarray:
    """What each set of active filters lets through, as an array of one row for each set.

    ``cells`` maps the bits of failed filters to counts."""
    masks = np.array(list(cells), dtype=np.int64)
    counts = np.array(list(cells.values()))
    failing = np.zeros(len(masks), dtype=np.int64)
    running = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    states[0] = running
    active = 0
    for turn in range(1, 1 << filters):
        switched = (turn & -turn).bit_length() - 1
        active ^= 1 << switched
        concerned = (masks >> switched) & 1 == 1
        if active >> switched & 1:
            running = running - counts[concerned & (failing == 0)].sum(axis=0)
            failing += concerned
        else:
            failing -= concerned
            running = running + counts[concerned & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def walk_orders(cells: Mapping[int, np.ndarray], names: str) -> Iterator[tuple[str, int, int, int, int, int, int, int, int]]:
    """For each order of the filters and each step: the order, the step, and the counts of ``AUDIT_SCHEMA``."""
    states = survivors(cells, len(names))
    fails = [sum(int(n[0]) for mask, n in cells.items() if mask >> i & 1) for i in range(len(names))]
    alone = [int(cells[1 << i][0]) if 1 << i in cells else 0 for i in range(len(names))]
    steps, shapley = [], [0] * len(names)
    for order in permutations(range(len(names))):
        active = 0
        for step, i in enumerate(order, start=1):
            lost = (states[active] - states[active | 1 << i]).tolist()
            active |= 1 << i
            shapley[i] += lost[0]
            steps.append(("".join(names[k] for k in order), step, i, int(states[active][0]), lost))
    for order, step, i, kept, (removed, good, toxic) in steps:
        yield order, step, kept, removed, fails[i] - removed, alone[i], good, toxic, shapley[i]


def audit_filters(rows: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters, for each ``part`` of the rows.

    ``rows`` has ``part``, ``mask`` (bit i is set if the row fails the filter
    with the i-th letter of ``names``), ``good`` and ``toxic`` (booleans). Rows
    are counted by part and mask before they move, so a task gets at most one row for each
    set of filters. A part without rows gives none, so an empty table gives no row."""
    cells = rows.groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(mask): counts for mask, counts in zip(part["mask"], part[COUNTS].to_numpy(dtype=np.int64))}
        rows = [(part["part"].iloc[0], *row) for row in walk_orders(by_mask, names)]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")])

    return cells.groupBy("part").applyInPandas(walk, AUDIT_SCHEMA)


#: Filters that look at a text alone, as conditions on its ``measures`` under which it fails.
TEXT_FILTERS: dict[str, Callable[[], Column]] = {
    "A": lambda: F.col("words") < 200,
    "B": lambda: 100 * F.col("distinct_words") < 50 * F.col("words"),
    "C": lambda: 100 * F.col("capitals") > 3 * F.col("characters"),
    "D": lambda: F.col("has_symbol"),
}
#: The filter that removes copies of a text in a row with a smaller id.
COPIES = "E"


def measures(text: Column) -> dict[str, Column]:
    """What the text filters look at. Words lie between white space; ``A`` and ``a`` differ."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "words": F.size(words),
        "distinct_words": F.size(F.array_distinct(words)),
        "capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "characters": F.length(text),
        "has_symbol": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, filters: Sequence[str] = (*TEXT_FILTERS, COPIES)) -> DataFrame:
    """For every document ``doc_id, part`` (its language) and ``mask`` (bits of the filters it fails).

    Null texts count as empty, and a null language as an empty name. The text
    with the smallest id is the original of its copies; rows that repeat that id
    are too, and rows without an id are neither copies nor originals. Copies are
    found by a SHA-256 of the text: the smallest id of each is one aggregate, and it
    meets its row again by hash and id, so a text of very many copies stays spread."""
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("part"), text.alias("text"))
    known = known.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("hash"), *[c.alias(n) for n, c in measures(F.col("text")).items()])
    mask = sum((F.when(TEXT_FILTERS[f](), 1 << i).otherwise(0) for i, f in enumerate(filters) if f != COPIES), F.lit(0))
    known = known.select("doc_id", "part", "hash", mask.alias("mask"))
    if COPIES not in filters:
        return known.drop("hash")
    bit = 1 << list(filters).index(COPIES)
    originals = known.groupBy("hash").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    copied = F.when(F.col("original").isNull() & F.col("doc_id").isNotNull(), bit).otherwise(0)
    return known.join(originals, ["hash", "doc_id"], "left").select("doc_id", "part", (F.col("mask") + copied).alias("mask"))


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic``: whether a label of the row's ``doc_id`` says quality 1 or toxic 1."""
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
