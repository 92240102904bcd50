"""Bounded samples of labelled rows, for training on the session's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = 2000, seed: int = 1) -> DataFrame:
    """``text`` and ``label`` of at most ``size`` documents with label 0 and as many with label 1.

    The documents are chosen by a hash of ``doc_id`` before any text is read, so
    only chosen texts move: their ids are broadcast, at most twice ``size``. Null
    texts, other labels and documents without one are never chosen. Repeated
    rows count once, and an empty table gives no row."""
    usable = docs.where("text is not null").select("doc_id").distinct()
    marked = labels.where(F.col(label).isin(0, 1)).select("doc_id", label).distinct()
    turn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**30)) / 2**30
    ids = usable.join(marked, "doc_id").withColumn("turn", turn)
    counts = {row[label]: row["count"] for row in ids.groupBy(label).count().collect()}
    chosen = ids.select("doc_id", label).limit(0)
    for value, n in counts.items():
        # about twice as many as needed are ranked, however many there are
        near = ids.where((F.col(label) == value) & (F.col("turn") < 2 * size / n))
        chosen = chosen.union(near.orderBy("turn", "doc_id").limit(size).select("doc_id", label))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(label, "text").distinct()


def sample_rows(rows: DataFrame, size: int, seed: int) -> list[Row]:
    """At most ``size`` rows, chosen by a hash of their text, in a fixed order.

    Hashes are ranked first, so that no task sends texts that aren't chosen.
    Copies of a text are chosen together."""
    hashed = rows.withColumn("turn", F.xxhash64(F.lit(seed), "text"))
    last = hashed.select("turn").orderBy("turn").limit(size).agg(F.max("turn")).first()[0]
    if last is None:
        return []
    return sorted(hashed.where(F.col("turn") <= last).limit(size).collect(), key=lambda r: r.turn)
